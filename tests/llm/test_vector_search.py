import numpy as np

from cosim.llm.vector_search import nearest_vectors, usable_vectors


def test_recall_against_brute_force_with_odd_rows(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(1200, 16)).astype(np.float32)
    vectors[100:140] = vectors[0]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16), (5004, [float("inf")] * 16)]
    table = usable_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"))
    got = {}
    for r in nearest_vectors(table, table.where("id % 20 = 0"), 10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    exact = vectors.astype(float) @ vectors.T.astype(float)
    np.fill_diagonal(exact, -np.inf)
    found = [len(set(got[q]) & set(np.argsort(-exact[q], kind="stable")[:10].tolist())) / 10 for q in range(20, 1200, 20) if not 100 <= q < 140]
    assert np.mean(found) >= 0.9
    assert got[0] == list(range(100, 110))
    assert all(len(ids) == 10 for ids in got.values())
