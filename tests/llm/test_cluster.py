"""Tests for joining texts with key sets that are too large to broadcast."""

import pytest

from supplyloom.llm import cluster


def rows_per_shuffle(plan):
    """Yield the number of rows written by each shuffle in an executed plan."""
    if plan.nodeName() == "Exchange":
        yield plan.metrics().apply("shuffleRecordsWritten").value()
    if plan.nodeName() == "AdaptiveSparkPlan":
        yield from rows_per_shuffle(plan.executedPlan())
    elif plan.nodeName().endswith("QueryStage"):
        yield from rows_per_shuffle(plan.plan())
    for child_index in range(plan.children().size()):
        yield from rows_per_shuffle(plan.children().apply(child_index))


@pytest.mark.parametrize("how", ["inner", "semi", "anti"])
def test_unmatched_rows_are_not_shuffled(spark, many_partitions, monkeypatch, how):
    monkeypatch.setattr(cluster, "BROADCAST_KEYS", 10)
    df = spark.range(20_000).selectExpr(
        "id", "string(id) AS row", "1 AS maybe", "2 AS _bits"
    )
    keys_df = spark.range(-100, 20_000, 100)
    joined_df = cluster.join_with_keys(df, keys_df, "id", how)
    assert sorted(joined_df.collect()) == sorted(df.join(keys_df, "id", how).collect())
    assert (
        200
        <= max(rows_per_shuffle(joined_df._jdf.queryExecution().executedPlan()))
        < 220
    )
