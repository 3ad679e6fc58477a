"""Clusters kept month by month equal those of all pairs so far."""

import pytest

from cosim.operators.records import valid_records
from cosim.plans.built import month_scores
from cosim.plans.history import cluster_history_by_month
from cosim.sources import tables
from tests.conftest import data_root
from tests.test_spanning import clusters


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_each_month_equals_all_pairs_so_far(spark, tmp_path, scale):
    data, root = f"{data_root()}/{scale}", str(tmp_path / "history")
    history = {}
    for r in cluster_history_by_month(spark, data, root).collect():
        history.setdefault(r.month, {})[r.label] = (r.cluster, r["size"], r.previous_cluster)
    seen = {(r.observed_at.strftime("%Y-%m"), label) for r in valid_records(tables.pair_records(spark, data)).collect()
            for label in (r.context, r.focus)}
    pairs = [(r.month, r.label_i, r.label_j) for r in month_scores(spark, data).where("similarity > 0.701").collect()]
    assert sorted(history) == sorted({month for month, _ in seen})
    before = {}
    for month in sorted(history):
        labels = {label for m, label in seen if m <= month}
        now = clusters(labels, [(a, b) for m, a, b in pairs if m <= month])
        assert history[month] == {v: (*now[v], before[v][0] if v in before else None) for v in labels}
        before = now
