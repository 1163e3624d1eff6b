"""Test that joins avoid shuffling all triple text when tables exceed the broadcast limit."""

import pytest
from pyspark.sql import functions as F

from kgrank.analysis.summaries import select_above_mean_triples
from kgrank.functions.terms import STANDARD_VOCABULARY
from kgrank.learning.grades import build_triple_features
from kgrank.operators.components import merge_aliases
from kgrank.operators.graph import build_graph
from kgrank.operators.ranking import RankSettings
from kgrank.operators.walk import rank_by_walk
from kgrank.plans.checkpoints import measure, stage
from kgrank.plans.joins import BloomFilter
from kgrank.session import BROADCAST_LIMIT
from tests.comparing import assert_rows
from tests.settings import overriding
from tests.test_plans import shuffle_files

N_TRIPLES = 8000
N_SUBJECTS = 499
N_PICKED = 300
SUBJECT_BYTES = 1024
TOTAL_TEXT_BYTES = N_TRIPLES * SUBJECT_BYTES
ONE_STEP = RankSettings(max_steps=1)
# A Bloom filter over the selected rows fits within this limit, but their IDs do not.
LOW_BROADCAST_LIMIT_CONF = {
    BROADCAST_LIMIT.key: "4096",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="module")
def facts(spark):
    """Return distinct triples with long subjects, built from hashes so they compress poorly."""
    subject_id = (F.col("id") % N_SUBJECTS).cast("string")
    s = F.concat(*(F.sha2(F.concat(subject_id, F.lit(f"/{k}")), 512) for k in range(8)))
    df = spark.range(N_TRIPLES, numPartitions=1).select(
        s.alias("s"),
        F.lit("p").alias("p"),
        F.format_string("o%04d", F.col("id") % 4000).alias("o"),
        F.lit("d").alias("dataset"),
    )
    return stage(df).rows


@pytest.fixture(scope="module")
def picked():
    """Return a filter condition that matches ``N_PICKED`` of the triples in ``facts``."""
    return F.col("o") < f"o{N_PICKED // 2:04d}"


@pytest.fixture
def shuffled(spark):
    """Provide a function that runs a query with a low broadcast limit.

    The function returns the staged result and the number of shuffle bytes written.
    """

    def run(build_df):
        files_before = shuffle_files(spark)
        with overriding(spark, LOW_BROADCAST_LIMIT_CONF):
            staged_df = stage(build_df()).rows
        return staged_df, sum(
            file.stat().st_size for file in shuffle_files(spark) - files_before
        )

    return run


@pytest.mark.parametrize("limit", [0, 4096])
def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(
    spark, table, limit
):
    df = table([(None,), *((n,) for n in range(2000))], "k int")
    with overriding(spark, {BROADCAST_LIMIT.key: str(limit)}):
        candidates_df, unmatched_df = BloomFilter(
            measure(spark.range(0, 2000, 10))
        ).split(df, ["k"])
    assert_rows(candidates_df.union(unmatched_df), df.collect())
    assert unmatched_df.filter(F.col("k") % 10 == 0).isEmpty()
    assert not limit or candidates_df.count() < 300


def test_merge_aliases_shuffles_only_triples_with_aliases(facts, picked, shuffled):
    alias_df = facts.filter(picked).select(
        F.col("o").alias("alias"), F.lit("one").alias("term")
    )
    aliases = measure(stage(alias_df.distinct()).rows)
    merged, shuffle_bytes = shuffled(
        lambda: merge_aliases(facts, aliases, STANDARD_VOCABULARY)
    )
    expected = facts.select(
        "s", "p", F.when(picked, "one").otherwise(F.col("o")), F.lit(1)
    )
    assert sorted(map(tuple, merged.collect())) == sorted(
        map(tuple, expected.collect())
    )
    assert shuffle_bytes < TOTAL_TEXT_BYTES / 2


def test_triple_scoring_does_not_shuffle_all_text(facts, shuffled):
    scored, shuffle_bytes = shuffled(
        lambda: rank_by_walk(build_graph(facts, keep_text=True), ONE_STEP).triples()
    )
    assert scored.join(facts, ["s", "p", "o"], "semi").distinct().count() == N_TRIPLES
    assert shuffle_bytes < TOTAL_TEXT_BYTES * 0.75


def test_above_mean_selection_does_not_shuffle_all_text(facts, shuffled):
    ranking = rank_by_walk(build_graph(facts), ONE_STEP)
    selected, shuffle_bytes = shuffled(
        lambda: select_above_mean_triples(ranking, facts)
    )
    expected = sorted(select_above_mean_triples(ranking, facts).collect())
    assert len(expected) > N_PICKED and sorted(selected.collect()) == expected
    assert shuffle_bytes < TOTAL_TEXT_BYTES / 2


def test_feature_extraction_does_not_shuffle_all_text(facts, shuffled):
    features, shuffle_bytes = shuffled(
        lambda: build_triple_features(facts, facts.limit(0))
    )
    assert features.join(facts, ["s", "p", "o"], "semi").distinct().count() == N_TRIPLES
    assert shuffle_bytes < TOTAL_TEXT_BYTES * 0.75
