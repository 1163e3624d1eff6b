"""Test that a large graph's text is shuffled into blocks once and reports run within each block."""

import pytest
from pyspark.sql import functions as F

from kgrank.analysis import blockwise, search, summaries
from kgrank.operators.graph import build_graph
from kgrank.operators.ranking import RankSettings
from kgrank.operators.walk import rank_by_walk
from kgrank.plans.checkpoints import stage
from kgrank.session import MAX_LINKS_PER_TASK, get_shuffle_partitions
from tests.comparing import assert_rows
from tests.model import DenseGraph
from tests.samples import random_triples
from tests.settings import overriding
from tests.test_blocks import BLOCKED_CONF

ONE_STEP = RankSettings(max_steps=1)
N_SUBJECTS, SUBJECT_BYTES = 2000, 1024
# Hex strings compress to half their size.
COMPRESSED_TEXT_BYTES = N_SUBJECTS * SUBJECT_BYTES / 2

# Synthetic data: a hub subject that spans all blocks, many tied scores, and unusual strings.
EDGE_CASE_ROWS = [
    *random_triples(seed=7),
    *(("<hub>", f"<p{n % 7}>", f'"Wörd {n % 40} wörd"@x{n}') for n in range(120)),
    *((f"<s{n}>", "<p>", o) for n in range(150) for o in ("<hub>", f'"{n % 3} İ\\nb"')),
    *(
        ("<ties>", "<p>", o)
        for o in ("<é>", "<z>", "<Z>", "<\U0001f600>", "<￮>", "", '"')
    ),
    *(("<s0>", "<p>", o) for o in ('"B b"', '"b"@en', '""')),
    *(50 * [("<a>", "<a>", "<a>")]),
]


@pytest.fixture(scope="module")
def odd(spark, table):
    """Return a multi-block ranking of the edge-case rows and the reference model's triple scores."""
    scores = DenseGraph(EDGE_CASE_ROWS).walk(max_steps=1).triples
    expected = [(*triple, float(score)) for triple, score in scores.items()]
    with overriding(spark, {**BLOCKED_CONF, MAX_LINKS_PER_TASK.key: "900"}):
        df = table(
            [*EDGE_CASE_ROWS, (None, "<p>", "<o>"), ("<s>", "<p>", None)]
        ).repartition(3)
        ranking = rank_by_walk(build_graph(df, keep_text=True), ONE_STEP)
    return ranking, table(expected, "s string, p string, o string, score double")


@pytest.fixture(scope="module")
def shuffled(spark):
    """Provide a helper that calls a function and returns its result and shuffle write bytes."""
    jvm_context = spark.sparkContext._jsc.sc()

    def get_shuffle_write_bytes():
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().executorSummary("driver").totalShuffleWrite()

    def measure_shuffle(func):
        bytes_before = get_shuffle_write_bytes()
        with overriding(spark, BLOCKED_CONF):
            return func(), get_shuffle_write_bytes() - bytes_before

    return measure_shuffle


@pytest.fixture(scope="module")
def long_subjects(spark, shuffled):
    """Rank a graph with long hex-digest subjects and return the ranking and its shuffle bytes."""
    subject_id = F.floor(F.col("id") / 2).cast("string")
    s = F.concat(*(F.sha2(F.concat(subject_id, F.lit(f"/{k}")), 512) for k in range(8)))
    o = F.format_string('"word %d"', F.col("id") % 2)
    df = spark.range(2 * N_SUBJECTS, numPartitions=1).select(s, F.lit("<p>"), o)
    staged_df = stage(df.toDF("s", "p", "o")).rows
    return shuffled(
        lambda: rank_by_walk(build_graph(staged_df, keep_text=True), ONE_STEP)
    )


def test_ranking_and_sampling_shuffle_text_only_once(long_subjects, shuffled):
    ranking, ranking_bytes = long_subjects
    mean = ranking.total / ranking.graph.n_triples
    sample, sample_bytes = shuffled(
        lambda: summaries.sample_by_score(ranking.triples(), mean).collect()
    )
    assert len(sample) == pytest.approx(0.2 * N_SUBJECTS, rel=0.25)
    assert (
        COMPRESSED_TEXT_BYTES
        < ranking_bytes + sample_bytes
        < 1.5 * COMPRESSED_TEXT_BYTES
    )


def test_blocked_graph_has_same_terms_and_triples_as_unblocked(odd, table):
    ranking, expected_df = odd
    graph = ranking.graph
    unblocked = build_graph(table(EDGE_CASE_ROWS))
    assert graph.layout
    for attr in ("n_triples", "n_terms", "n_occurrences"):
        assert getattr(graph, attr) == getattr(unblocked, attr)
    assert_rows(graph.terms.rows.drop("id"), unblocked.terms.rows.drop("id").collect())
    encoded_df = (
        graph.encode(table(EDGE_CASE_ROWS)).groupBy("s_id", "p_id", "o_id").count()
    )
    assert_rows(graph.triples, encoded_df.collect())
    assert_rows(ranking.triples().select(*expected_df.columns), expected_df.collect())


def test_ranking_is_empty_without_complete_triples(spark, table):
    with overriding(spark, BLOCKED_CONF):
        graph = build_graph(table([("<s>", None, "<o>")]), keep_text=True)
        assert rank_by_walk(graph).triples().isEmpty()


def test_explain_terms_does_not_shuffle_text(long_subjects, shuffled):
    rows, shuffle_bytes = shuffled(
        lambda: summaries.explain_terms(long_subjects[0]).collect()
    )
    assert len(rows) == N_SUBJECTS + 3
    assert shuffle_bytes < COMPRESSED_TEXT_BYTES / 20


@pytest.mark.parametrize("k", [1, 3])
def test_blockwise_explain_terms_matches_reference(odd, k):
    actual_df, expected_df = (summaries.explain_terms(scored, k) for scored in odd)
    assert actual_df.dtypes == expected_df.dtypes
    assert_rows(actual_df, expected_df.collect())


def test_best_facts_per_subject_does_not_shuffle_triples(long_subjects, shuffled):
    rows, shuffle_bytes = shuffled(
        lambda: summaries.best_facts_per_subject(long_subjects[0]).collect()
    )
    assert len(rows) == 2 * N_SUBJECTS
    assert shuffle_bytes < COMPRESSED_TEXT_BYTES / 20


@pytest.mark.parametrize("k", [1, 5])
def test_blockwise_best_facts_per_subject_matches_reference(odd, k):
    actual_df, expected_df = (
        summaries.best_facts_per_subject(scored, k) for scored in odd
    )
    assert actual_df.dtypes == expected_df.dtypes
    assert_rows(actual_df, expected_df.collect())


def test_keyword_postings_do_not_shuffle_subjects(long_subjects, shuffled):
    rows, shuffle_bytes = shuffled(
        lambda: search.keyword_postings(long_subjects[0]).collect()
    )
    assert len(rows) == 3 * N_SUBJECTS
    assert shuffle_bytes < COMPRESSED_TEXT_BYTES / 20


@pytest.mark.parametrize("literals_per_row", [2, 1024])
def test_blockwise_keyword_postings_match_reference(odd, monkeypatch, literals_per_row):
    monkeypatch.setattr(blockwise, "_LITERALS_PER_ROW", literals_per_row)
    actual_df, expected_df = map(search.keyword_postings, odd)
    assert actual_df.dtypes == expected_df.dtypes
    assert_rows(actual_df, expected_df.collect())


def test_large_index_is_sorted_into_more_range_partitions(
    spark, table, odd, tmp_path, monkeypatch
):
    monkeypatch.setattr(search, "_RANGE_BYTES", 4000)
    with overriding(spark, BLOCKED_CONF):
        index_df = search.index_keywords(
            table(EDGE_CASE_ROWS), str(tmp_path / "index"), ONE_STEP
        )
    assert_rows(index_df, search.keyword_postings(odd[1]).collect())
    files = sorted(index_df.inputFiles())
    assert len(files) > get_shuffle_partitions(spark)
    words = [row.word for file in files for row in spark.read.parquet(file).collect()]
    assert words == sorted(words)
