"""Test that top-k queries are correct at any merge tree depth and preserve input parallelism."""

import pytest
from pyspark.sql import functions as F

from kgrank.operators.scores import top_k_with_ties, top, top_k_labelled
from kgrank.plans import ordering
from kgrank.plans.checkpoints import materialize
from kgrank.plans.ordering import tree_merge_top_k
from kgrank.session import LISTS_PER_MERGE
from tests.comparing import assert_rows
from tests.settings import overriding

N_ROWS, N_PARTITIONS = 3000, 30
IDS_BY_SCORE_DESC = sorted(range(N_ROWS), key=lambda n: (-(n * 37 % 100), n))


@pytest.fixture
def scores(spark):
    """Return a DataFrame with 100 distinct scores, each shared by 30 rows."""
    df = spark.range(N_ROWS, numPartitions=N_PARTITIONS)
    return df.withColumn("score", F.col("id") * 37 % 100 / 7 - 5)


@pytest.fixture
def levels(monkeypatch):
    """Record the output row count and physical plan of each merge tree level."""
    recorded = []

    def materialize_and_record(df, **metrics):
        materialized = materialize(df, **metrics)
        recorded.append(
            (materialized.count, df._jdf.queryExecution().executedPlan().toString())
        )
        return materialized

    monkeypatch.setattr(ordering, "materialize", materialize_and_record)
    return recorded


@pytest.mark.parametrize(
    "fan_in, k", [(2, 1), (3, 45), (6, 2500), (64, 45), (64, 5000)]
)
def test_top_k_result_is_independent_of_fan_in(spark, scores, fan_in, k):
    with overriding(spark, {LISTS_PER_MERGE.key: str(fan_in)}):
        assert [
            row.id for row in top(scores, ["id"], k).collect()
        ] == IDS_BY_SCORE_DESC[:k]


def test_each_merge_level_has_bounded_fan_in(spark, scores, levels, shared_files):
    files_before = shared_files()
    with overriding(spark, {LISTS_PER_MERGE.key: "4"}):
        top(scores, ["id"], k=10)
    assert [count for count, _ in levels] == [80, 20, 10]
    assert len({path.rpartition("/")[0] for path in shared_files() - files_before}) == 1


def test_top_k_preserves_input_partitions_and_limits_before_shuffle(spark, levels):
    df = spark.range(14_000, numPartitions=70).withColumn("score", F.col("id") / 3)
    top_df = top(df.withColumn("task", F.spark_partition_id()), ["id"], k=10_000)
    assert [row.task for row in top_df.collect()] == [
        n // 200 for n in range(13_999, 3999, -1)
    ]
    plan = levels[0][1].partition("== Initial Plan ==")[0]
    assert "Coalesce" not in plan and plan.count("Exchange ") == 1
    assert "10000, Partial" in plan.partition("Exchange ")[2]


def test_tree_merge_handles_groups_of_different_sizes(spark, scores):
    grouped = scores.withColumn(
        "key", F.when(F.col("id") % 3 > 0, F.least("id", F.lit(4)))
    )
    with overriding(spark, {LISTS_PER_MERGE.key: "4"}):
        result = tree_merge_top_k(grouped, ["key"], [F.desc("score"), "id"], 40).rows
    key_by_id = {n: min(n, 4) if n % 3 else None for n in IDS_BY_SCORE_DESC}
    top_ids_per_group = (
        [n for n in key_by_id if key_by_id[n] == key][:40]
        for key in set(key_by_id.values())
    )
    expected = [
        (n, rank)
        for top_ids in top_ids_per_group
        for rank, n in enumerate(top_ids, start=1)
    ]
    assert_rows(result.select("id", "place"), expected)


def test_top_k_handles_empty_input_and_rejects_zero_k(scores):
    assert top(scores.filter(F.col("id") < 0), ["id"]).collect() == []
    with pytest.raises(ValueError, match="at least one"):
        top(scores, ["id"], k=0)


def test_top_k_with_ties_includes_all_ties_at_cutoff(scores):
    assert {
        row.id for row in top_k_with_ties(materialize(scores), 31).rows.collect()
    } == {*IDS_BY_SCORE_DESC[:60]}


def test_candidate_set_expands_only_until_k_rows_are_labelled(scores):
    candidate_counts = []

    def label_candidates(candidates):
        candidate_counts.append(candidates.count)
        return candidates.rows.filter(~F.col("id").isin(IDS_BY_SCORE_DESC[:100]))

    top_df = top_k_labelled(materialize(scores), label_candidates, ["id"], k=5)
    assert [row.id for row in top_df.collect()] == IDS_BY_SCORE_DESC[100:105]
    assert candidate_counts == [30, 240]
