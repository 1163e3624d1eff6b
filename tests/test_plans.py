"""Tests for the join, ordering and checkpoint primitives that handle skew and failures."""

import os
import random
from collections import defaultdict
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from kgrank.functions.numeric import exceeds_mean, quantize_score
from kgrank.operators import propagation
from kgrank.operators.graph import build_graph
from kgrank.operators.matrix import sum_duplicate_cells
from kgrank.operators.propagation import Message, propagating
from kgrank.operators.ranking import RankSettings
from kgrank.operators.scores import filter_above_mean, top_k_per_run
from kgrank.operators.triples import (
    compute_degrees,
    join_by_triple,
    join_term_attributes,
)
from kgrank.operators.variations import sweep_damping
from kgrank.operators.walk import Walk, rank_by_walk, run_walks
from kgrank.plans.checkpoints import (
    materialize,
    measure,
    allocate_scratch_dir,
    stage,
    temporary_checkpoints,
)
from kgrank.plans.joins import balanced_join, fits_broadcast, lookup
from kgrank.plans.ordering import (
    add_row_numbers,
    add_group_positions,
    running_totals,
    top_k_per_group,
)
from kgrank.queries import files
from kgrank.session import BROADCAST_LIMIT, MIN_HUB_DEGREE
from tests.comparing import assert_rows
from tests.model import DenseGraph
from tests.samples import random_triples
from tests.settings import overriding

# Keep AQE enabled, but lower its size targets so the small test tables span multiple tasks.
MANY_TASKS_CONF = {
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256b",
}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows have key 0 and some have a null key."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 0).when(row_id % 100 != 1, row_id % 1000)
    return spark.range(6000).withColumn("key", key)


def max_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def shuffle_files(spark):
    """Return the shuffle files in the local directories of the session's block manager."""
    manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(local_dir.getPath()) for local_dir in manager.localDirs()]
    return {file for local_dir in local_dirs for file in local_dir.glob("*/shuffle_*")}


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_matches_plain_join(spark, skewed, either_size, how):
    lookup_df = spark.range(0, 1000, 2).toDF("key").withColumn("value", -F.col("key"))
    expected = skewed.join(lookup_df, "key", how).collect()
    assert_rows(lookup(skewed, measure(lookup_df), ["key"], how), expected)


def test_lookup_balances_hot_key_with_identical_rows(spark, skewed, as_if_huge):
    lookup_table = measure(
        spark.range(1000).toDF("key").withColumn("value", -F.col("key"))
    )
    with overriding(spark, MANY_TASKS_CONF):
        assert (
            max_partition_fraction(lookup(skewed.drop("id"), lookup_table, ["key"]))
            < 0.15
        )


def test_duplicate_triples_do_not_skew_partitions(spark, as_if_huge):
    s = F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string"))
    df = spark.range(6000, numPartitions=1).select(s, F.lit("p"), F.lit("o"))
    single_file_table = stage(df.toDF("s", "p", "o"))
    triples = single_file_table.rows
    terms = measure(compute_degrees(triples))
    distinct = measure(triples.distinct())
    with overriding(spark, MANY_TASKS_CONF):
        for joined in (
            join_term_attributes(triples, terms),
            join_by_triple(triples, distinct, "semi"),
        ):
            assert max_partition_fraction(joined) < 0.15
            assert_rows(joined.agg(F.sum("copies")), [(6000,)])


def test_balanced_join_handles_many_to_many_hot_key(spark, skewed, as_if_huge):
    key = F.when(F.col("id") < 20, 0).otherwise(F.col("id"))
    right = spark.range(60).select(key.alias("key"), F.col("id").alias("partner"))
    with overriding(spark, MANY_TASKS_CONF):
        joined = balanced_join(skewed, measure(right), ["key"])
        assert max_partition_fraction(joined) < 0.15
        assert_rows(joined, skewed.join(right, "key").collect())


def test_outer_product_of_small_vectors_is_balanced(spark, either_size):
    def build_matrix(i, j):
        cells = (
            spark.range(2000, numPartitions=1)
            .select(i, j, F.lit(1.0))
            .toDF("i", "j", "val")
        )
        return sum_duplicate_cells(stage(cells).rows)

    with overriding(spark, {"spark.sql.shuffle.partitions": "24"}):
        zero = F.lit(0).cast("long")
        column = build_matrix("id", zero).toDF("i", "k", "a")
        row = build_matrix(zero, "id").toDF("k", "j", "b")
        pairs = balanced_join(column, materialize(row), ["k"])
        assert pairs.count() == 2000**2 and max_partition_fraction(pairs) < 0.15


def test_balanced_join_shuffles_only_high_fanout_keys(spark):
    left = spark.range(4000, numPartitions=4).select(
        "id", (F.col("id") % 100).alias("key")
    )
    right = spark.range(150).select(
        F.least("id", F.lit(99)).alias("key"), F.col("id").alias("b")
    )
    with overriding(spark, MANY_TASKS_CONF):
        joined = balanced_join(left, measure(right), ["key"])
        rows = joined.withColumn("task", F.spark_partition_id()).collect()
    assert_rows((row[:3] for row in rows), left.join(right, "key").collect())
    assert all(row.task == row.id // 1000 for row in rows if row.key < 99)
    assert len({row.task for row in rows if row.key == 99}) > 12


def test_only_measured_small_tables_are_broadcast(spark):
    with overriding(spark, {BROADCAST_LIMIT.key: "1000"}):
        long_text = measure(spark.range(2).withColumn("text", F.lit("x" * 600)))
        assert not fits_broadcast(long_text)
        assert fits_broadcast(long_text.project("id"))
        assert fits_broadcast(measure(spark.range(1).select(F.array("id"))))
        assert not fits_broadcast(
            measure(spark.range(1).select(F.array_repeat("id", 200)))
        )
        assert not fits_broadcast(
            measure(spark.range(1).select(F.array(F.array("id"))))
        )


def test_row_numbers_have_no_gaps(skewed):
    with overriding(skewed.sparkSession, MANY_TASKS_CONF):
        ordered_df = add_row_numbers(skewed, "n", start=5, order_by=[F.desc("id")]).rows
        unordered_df = add_row_numbers(skewed.repartition("key"), "n").rows
    assert_rows(ordered_df.select("id", "n"), [(i, 6004 - i) for i in range(6000)])
    assert_rows(unordered_df.select("n"), [(n,) for n in range(6000)])


def test_skipped_rows_leave_no_gaps_in_row_numbers(skewed):
    numbered = add_row_numbers(skewed, "n", unless=F.col("key").isNull())
    rows = numbered.rows.collect()
    assert len(rows) == 6000 and all(
        (row.key is None) == (row.n is None) for row in rows
    )
    assert sorted(row.n for row in rows if row.n is not None) == list(range(5960))
    assert numbered.metrics["numbered"] == 5960


def test_group_positions_balance_skewed_group(skewed, either_size):
    df = skewed.filter(F.col("key").isNotNull())
    groups = defaultdict(list)
    for value, key in sorted(df.collect(), reverse=True):
        groups[key].append(value)
    expected = [
        (v, key, n, len(values))
        for key, values in groups.items()
        for n, v in enumerate(values)
    ]
    with overriding(df.sparkSession, MANY_TASKS_CONF):
        positions_df, max_group_size = add_group_positions(df, "key", [F.desc("id")])
        assert_rows(positions_df, expected)
        assert (
            max_group_size == len(groups[0])
            and max_partition_fraction(positions_df) < 0.2
        )


def test_running_totals_span_partitions(skewed):
    df = skewed.filter(F.col("key").isNotNull())
    totals, expected = defaultdict(int), []
    for value, key in sorted(df.collect()):
        totals[key] += value
        expected.append((value, key, totals[key]))
    with overriding(df.sparkSession, MANY_TASKS_CONF):
        result = running_totals(df, ["key"], ["id"], held="id")
        assert_rows(result, [(*row, totals[row[1]]) for row in expected])


@pytest.mark.parametrize("k", [2, 1500])
def test_top_k_per_group(skewed, k):
    groups = defaultdict(list)
    for value, key in sorted(skewed.collect(), reverse=True):
        groups[key].append((value, key, len(groups[key]) + 1))
    expected = [row for rows in groups.values() for row in rows[:k]]
    assert_rows(top_k_per_group(skewed, ["key"], [F.desc("id")], k), expected)


def test_top_k_per_run_orders_by_score_or_label(table):
    rows = [(0, "a", 0.9), (0, "b", 0.5), (0, "z", 0.1)]
    scores = table(rows, "run_no int, term string, score double")
    assert_rows(top_k_per_run(scores, k=2), [(0, 1, "a", 0.9), (0, 2, "b", 0.5)])
    assert_rows(
        top_k_per_run(scores, k=2, by_label=True), [(0, 1, "z", 0.1), (0, 2, "b", 0.5)]
    )


def test_quantized_scores_sort_like_rounded_scores(table):
    rng = random.Random(0)
    scores = [0.0, 0.1, 0.3 - 0.2, 0.99999999996, 1.0, 1.00000001, -1.0, 1e-300]
    scores += [rng.uniform(-1, 1) * 10 ** rng.randint(-20, 20) for _ in range(200)]
    quantized_df = table([(s,) for s in scores], "score double").select(
        "score", quantize_score("score")
    )
    pairs = sorted(
        (float(f"{score:.8e}"), key) for score, key in quantized_df.collect()
    )
    assert all(
        (a == b) == (x == y) and x <= y for (a, x), (b, y) in zip(pairs, pairs[1:])
    )


def test_tied_scores_are_never_above_their_mean(spark):
    assert (
        filter_above_mean(spark.range(3_000_000).select(F.lit(0.1).alias("score")))[
            0
        ].count()
        == 0
    )
    assert (
        spark.range(1).filter(exceeds_mean(F.lit(-0.1 + 1e-17), F.lit(-0.1))).count()
        == 0
    )


@pytest.mark.parametrize("save", [materialize, stage])
def test_metrics_ignore_failed_task_attempts(spark, save):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("This executor is lost")

    saved = save(spark.range(100).mapInArrow(fail_once, "id bigint"), total=F.sum("id"))
    assert (saved.count, saved.metrics["total"], saved.rows.count()) == (100, 4950, 100)


def test_walk_survives_loss_of_cache_and_shuffle_files(
    spark, table, as_if_huge, monkeypatch
):
    def drop_cache_and_shuffle_files(*progress):
        spark.catalog.clearCache()
        files_to_delete = shuffle_files(spark)
        assert files_to_delete
        for file in files_to_delete:
            file.unlink(missing_ok=True)

    # Disable shuffle cleanup so that each iteration leaves files for the callback to delete.
    cleanup_conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    monkeypatch.setitem(propagation._LOOP_SETTINGS, cleanup_conf_key, "false")
    rows = random_triples(seed=0)
    graph = build_graph(table(rows))
    walks = {"score": Walk.uniform(graph, RankSettings(max_steps=3))}
    state, _ = run_walks(
        graph.transition(), walks, after_step=drop_cache_and_shuffle_files
    )
    scores = graph.label_terms(state.project("id", "score"))
    assert_rows(scores, DenseGraph(rows).walk(max_steps=3).terms.items())


def test_iteration_shuffles_only_partial_sums(table, as_if_huge, capsys):
    transition = build_graph(table(random_triples(seed=0))).transition()
    with propagating(transition, F.lit(1.0).alias("score")) as propagator:
        propagator.advance(propagator.receive({"first": Message(F.col("score"))}))
        propagator.receive({"second": Message(F.col("first"))}).explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("Exchange hashpartitioning") == plan.count("BroadcastExchange") == 1
    )
    assert "InMemoryTableScan" in plan and "Sort [" not in plan


def test_receiver_reads_latest_state_and_preserves_partitioning(
    table, as_if_huge, capsys
):
    rows = random_triples(seed=0)
    graph = build_graph(table(rows))
    model = DenseGraph(rows)
    with propagating(graph.transition(), F.lit(1.0).alias("score")) as propagator:
        receive = propagator.receiver({"arrived": Message(F.col("score"))})
        for _ in range(2):
            propagator.advance(
                receive().select(*propagator.carried, F.col("arrived").alias("score"))
            )
        receive().explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    expected_scores = (model.f @ model.w @ model.f @ model.w).sum(axis=0)
    scores = graph.label_terms(propagator.result().project("id", "score"))
    assert_rows(scores, zip(model.terms, expected_scores.tolist()))


def test_state_is_read_from_checkpoint_only_once(spark, table, as_if_huge):
    def get_cached_rdd_ids():
        return set(spark.sparkContext._jsc.getPersistentRDDs())

    graph = build_graph(table(random_triples(seed=0)))
    cached_before = get_cached_rdd_ids()
    with propagating(graph.transition(), F.lit(1.0).alias("score")) as propagator:
        propagator.advance(propagator.receive({"first": Message(F.col("score"))}))
        propagator.state.count()
        propagator.checkpoint.release()
        metrics = propagator.advance(
            propagator.receive({"second": Message(F.col("first"))}),
            total=F.sum("second"),
        )
    assert metrics["total"] == pytest.approx(graph.n_terms)
    assert get_cached_rdd_ids() <= cached_before


@pytest.mark.parametrize("limit", [0, 1500])
def test_hubs_of_wide_state_fit_broadcast_limit(spark, table, limit):
    transition = build_graph(table(random_triples(seed=0))).transition()
    messages = {f"sum{k}": Message(F.col(f"v{k}")) for k in range(16)}
    with (
        overriding(spark, {BROADCAST_LIMIT.key: str(limit), MIN_HUB_DEGREE.key: "1"}),
        propagating(
            transition, *(F.lit(1.0).alias(f"v{k}") for k in range(16))
        ) as propagator,
    ):
        assert (propagator._hub_degree is not None) == bool(limit)
        if limit:
            shares = propagator.state.withColumns(
                {name: m.share for name, m in messages.items()}
            )
            assert (
                0
                < measure(propagator._route(messages).hub_shares(shares)).size_bytes
                <= limit
            )


def test_long_run_retains_one_checkpoint_and_preserves_session_conf(
    spark, table, as_if_huge
):
    graph = build_graph(table(random_triples(seed=0)))
    checkpoint_dir = urlparse(spark.sparkContext.getCheckpointDir()).path
    files_before = set(os.listdir(checkpoint_dir))
    conf_before = spark.conf.getAll
    rank_by_walk(graph, RankSettings(tolerance=0, max_steps=40))
    assert len(set(os.listdir(checkpoint_dir)) - files_before) == 1
    assert spark.conf.getAll == conf_before


def test_iterations_do_not_accumulate_shuffle_files(spark, table):
    files_per_step = []

    def record_shuffle_files(*progress):
        files_per_step.append(shuffle_files(spark))

    graph = build_graph(table(random_triples(seed=0)))
    walks = {"score": Walk.uniform(graph, RankSettings(tolerance=0, max_steps=10))}
    run_walks(graph.transition(), walks, after_step=record_shuffle_files)
    assert files_per_step[0]
    assert (
        len(
            {file.name.split("_")[1] for file in files_per_step[-1] - files_per_step[0]}
        )
        <= 2
    )


def test_propagation_inherits_session_conf_without_modifying_it(
    spark, table, as_if_huge
):
    conf_before = spark.conf.getAll
    transition = build_graph(table(random_triples(seed=0))).transition()
    with propagating(transition, F.lit(1.0).alias("x")) as propagator:
        assert spark.conf.getAll == conf_before
        assert BROADCAST_LIMIT.get(propagator.state.sparkSession) == 1024
    assert propagator.result().rows.sparkSession is spark


def test_scratch_files_are_deleted_with_checkpoints(spark, odd_tables, shared_files):
    files_before = shared_files()
    with temporary_checkpoints():
        assert files.read_ntriples(spark, odd_tables).count() > 0
        assert not shared_files() <= files_before
    assert shared_files() <= files_before


def test_scratch_dir_is_under_configured_checkpoint_dir(spark):
    assert str(Path(allocate_scratch_dir(spark, "test")).parent) == spark.conf.get(
        "spark.checkpoint.dir"
    )
