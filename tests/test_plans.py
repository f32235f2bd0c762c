"""Plan checks: no row-at-a-time Python, pruned scans, broadcast of the small category dimension."""

import os

import pytest

from reviewlake.plans import analytics, documents, graph, incremental, warehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [warehouse.businesses_per_category, documents.review_documents,
                                 incremental.merge_reviews_latest, graph.friend_graph_edges,
                                 analytics.category_rating_summary, analytics.review_reference_check],
                         ids=lambda j: j.__name__)
def test_no_row_at_a_time_python(spark, job):
    plan = _plan(job(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")))
    assert "BatchEvalPython" not in plan


def test_scans_read_only_needed_columns(spark):
    df = documents.rating_over_time(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "text:string" not in plan and "latitude" not in plan
    assert "IsNotNull(date)" in plan


def test_category_dimension_join_is_broadcast_when_small(spark):
    df = warehouse.category_bridge(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    df.collect()
    assert "BroadcastHashJoin" in df._jdf.queryExecution().executedPlan().toString()
