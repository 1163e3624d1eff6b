"""Test that block-partitioned ranking of large graphs gives the same results with less shuffle."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from kgrank.analysis import summaries
from kgrank.analysis.evaluation import compare_rankings
from kgrank.analysis.search import keyword_postings
from kgrank.functions.terms import STANDARD_VOCABULARY
from kgrank.learning import links
from kgrank.operators import blocks
from kgrank.operators.graph import TripleGraph, build_graph
from kgrank.operators.ranking import RankSettings
from kgrank.operators.walk import rank_by_walk
from kgrank.plans import parcels
from kgrank.plans.checkpoints import materialize
from kgrank.plans.parcels import delivered, pack_values, unpack_values
from kgrank.session import MAX_LINKS_PER_TASK, MIN_BLOCKED_LINKS
from kgrank.streaming import changes
from kgrank.streaming.changes import LiveRanking
from tests.comparing import assert_rows
from tests.model import DenseGraph
from tests.samples import random_triples
from tests.settings import LARGE_SCALE_CONF, overriding
from tests.test_rankers import assert_ranking

BLOCKED_CONF = {**LARGE_SCALE_CONF, MIN_BLOCKED_LINKS.key: "0"}


@pytest.fixture
def in_blocks(spark):
    with overriding(spark, BLOCKED_CONF):
        yield


@pytest.fixture
def posted(monkeypatch):
    """Record the total payload size, in bytes, of each message exchange between blocks."""
    payload_sizes = []

    def delivered_spy(outgoing, *args):
        messages_df = outgoing.rows.select(F.inline("outbox"))
        payload_sizes.append(
            messages_df.agg(F.sum(F.octet_length("parcel"))).first()[0] or 0
        )
        return delivered(outgoing, *args)

    monkeypatch.setattr(blocks, "delivered", delivered_spy)
    return payload_sizes


@pytest.mark.parametrize("shape", [(2, 0), (1, 1), (3, 50)])
def test_pack_unpack_round_trip_is_lossless(shape):
    values = np.random.default_rng(0).normal(size=shape)
    assert np.array_equal(unpack_values(pack_values(values)), values)


@pytest.mark.parametrize(
    "rows",
    [random_triples(seed=1), 2 * [("<a>", "<a>", "<a>")]],
    ids=["random", "one term"],
)
def test_blocked_walk_matches_reference_model(spark, table, in_blocks, rows):
    with overriding(spark, {MAX_LINKS_PER_TASK.key: "200"}):
        graph = build_graph(table(rows), keep_text=True, hash_bits=4)
        ranking = rank_by_walk(graph, RankSettings(max_steps=2))
        assert_ranking(ranking, DenseGraph(rows).walk(max_steps=2))


def test_iteration_shuffles_only_shared_term_values(
    spark, in_blocks, posted, monkeypatch, capsys
):
    def explain_and_materialize(df, **metrics):
        df.explain()
        return materialize(df, **metrics)

    monkeypatch.setattr(parcels, "materialize", explain_and_materialize)
    n = F.col("id")
    stars_df = (
        spark.range(20_000)
        .select(F.floor(F.sqrt(n)), F.lit(-1), n + 1000)
        .toDF("s", "p", "o")
    )
    graph = build_graph(
        stars_df.select(*(F.col(name).cast("string") for name in stars_df.columns))
    )
    rank_by_walk(graph, RankSettings(tolerance=0, max_steps=1))
    assert 0 < sum(posted[-2:]) < graph.n_terms
    plans = capsys.readouterr().out.split("== Physical Plan ==")
    assert [plan.count("Exchange") for plan in plans[-2:]] == [1, 1]


def test_live_ranking_encodes_initial_table_without_text_join(
    spark, table, tmp_path, in_blocks, monkeypatch
):
    rows = random_triples(seed=2)
    job = LiveRanking(spark, str(tmp_path), RankSettings(max_steps=1))
    monkeypatch.setattr(
        changes, "lookup_each", lambda *_, **__: pytest.fail("Joined all text")
    )
    job.initialize(table(rows))
    monkeypatch.setattr(
        changes, "build_graph", lambda *_: pytest.fail("Numbered the terms again")
    )
    assert_rows(job.read(), DenseGraph(rows).walk(max_steps=1).terms.items())


@pytest.mark.parametrize("share, n_needed", [(0, 0), (0.5, 30), (1, 100)])
def test_coverage_selection_sorts_only_top_triples(table, monkeypatch, share, n_needed):
    original_running_totals = summaries.running_totals
    sorted_counts = []

    def running_totals_spy(df, *args, **kwargs):
        sorted_counts.append(df.count())
        return original_running_totals(df, *args, **kwargs)

    monkeypatch.setattr(summaries, "running_totals", running_totals_spy)
    rows = [(f"<s{n}>", "<p>", "<o>", float(n)) for n in range(100, 0, -1)]
    scored_df = table(rows, "s string, p string, o string, score double")
    selected_df = summaries.select_triples_by_coverage(scored_df, share)
    coverage = np.cumsum([row[3] for row in rows]) / 5050
    assert_rows(
        selected_df, [(*row, x) for row, x in zip(rows[:n_needed], coverage.tolist())]
    )
    assert sorted_counts[0] <= n_needed + 1


def test_link_prediction_learns_on_ids_and_breaks_ties_by_text(
    table, either_size, monkeypatch
):
    original_lookup, term_dtypes = links.lookup, set()

    def lookup_spy(df, *args, **kwargs):
        term_dtypes.update(
            dtype for name, dtype in df.dtypes if name in ("s", "p", "o")
        )
        return original_lookup(df, *args, **kwargs)

    monkeypatch.setattr(links, "lookup", lookup_spy)
    rows = [(s, STANDARD_VOCABULARY.type, "<C>") for s in ("<a>", "<b>", "<c>")]
    rows += [(s, "<likes>", o) for s in ("<a>", "<b>") for o in ("<é>", "<z>", "<Z>")]
    rows += [
        (s, "<knows>", o) for s, o in [("<x>", "<y>"), ("<y>", "<x>"), ("<w>", "<x>")]
    ]
    rows += [('"literal"', "<knows>", "<x>")]
    predictions_df = links.predict_links(
        table(rows), table([("<c>",), ("<x>",)], "s string"), k=2
    )
    expected = [
        ("<c>", "<likes>", o, 2 / 8, "class", n) for n, o in [(1, "<Z>"), (2, "<z>")]
    ]
    assert_rows(
        predictions_df, [*expected, ("<x>", "<knows>", "<w>", 2 / 8, "mutual", 1)]
    )
    assert term_dtypes == {"bigint"}


def test_plan_size_estimate_stays_bounded_across_iterations(table, in_blocks):
    def identity_step(terms, *_):
        return blocks.StepResult([terms.inflow], [terms.inflow])

    with blocks.in_blocks(build_graph(table(random_triples(seed=0)))) as blocked_graph:
        blocked_graph.start(identity_step)
        for _ in range(4):
            blocked_graph.advance(identity_step)
    plan = blocked_graph._state.rows._jdf.queryExecution().optimizedPlan()
    assert len(str(plan.stats().sizeInBytes())) < 60


@pytest.fixture(scope="module")
def scored_both_ways(spark, table):
    """Score the same triples with the dense reference model and in blocks, without a text join."""
    rows = [
        *random_triples(seed=6),
        ("<a>", "<p>", '"Two wörds"'),
        ("<b>", "<p>", '"two"'),
    ]
    scores = DenseGraph(rows).walk(max_steps=1).triples
    expected = [(*triple, float(score)) for triple, score in scores.items()]
    with overriding(spark, BLOCKED_CONF), pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            TripleGraph, "spread", lambda *_, **__: pytest.fail("Shuffled all triples")
        )
        ranking = rank_by_walk(
            build_graph(table(rows), keep_text=True), RankSettings(max_steps=1)
        )
        return (
            table(expected, "s string, p string, o string, score double"),
            ranking.triples(),
        )


def test_explain_terms_on_blocked_triples_matches_reference(scored_both_ways):
    expected_df, actual_df = map(summaries.explain_terms, scored_both_ways)
    assert_rows(actual_df, expected_df.collect())


def test_best_facts_per_subject_on_blocked_triples_matches_reference(scored_both_ways):
    expected_df, actual_df = map(summaries.best_facts_per_subject, scored_both_ways)
    assert_rows(actual_df, expected_df.collect())


def test_sample_by_score_on_blocked_triples_matches_reference(scored_both_ways):
    expected_df, actual_df = (
        summaries.sample_by_score(df, 0.002) for df in scored_both_ways
    )
    assert not actual_df.isEmpty()
    assert_rows(actual_df, expected_df.collect())


def test_keyword_postings_on_blocked_triples_match_reference(scored_both_ways):
    expected_df, actual_df = map(keyword_postings, scored_both_ways)
    assert_rows(actual_df, expected_df.collect())
