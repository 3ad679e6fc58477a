"""Plan shape: no Python per row and no Cartesian products in the scoring jobs."""

import pytest

from cosim.plans import built, corpora, supplied
from cosim.sources import tables
from tests.conftest import data_root


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    built.capped_scores, built.exact_similarity_unpruned, built.score_similarity_weight_range,
    supplied.score_supplied_graph_capped, supplied.score_supplied_graph_weight_range,
    corpora.word_context_similarity,
])
def test_scoring_plans_stay_in_the_jvm(spark, job):
    plan = physical(job(spark, f"{data_root()}/sf0.001"))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan


def test_scan_prunes_columns(spark):
    df = built.capped_scores(spark, f"{data_root()}/sf0.001")
    plan = physical(df)
    assert "observed_at" not in plan and "loaded_at" not in plan


def test_word_extraction_runs_once_per_text(spark):
    docs = tables.read_table(spark, f"{data_root()}/sf0.001", "documents", "text")
    plan = physical(corpora.word_bigrams(docs))
    assert plan.count("regexp_extract_all") == 1
