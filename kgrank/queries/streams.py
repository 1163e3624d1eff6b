"""Queries that run the streaming jobs to completion by replaying archives in micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kgrank.plans.checkpoints import allocate_scratch_dir
from kgrank.queries import shared_sql as sql
from kgrank.sources.archives import restore_dump
from kgrank.sources.tables import SCHEMAS
from kgrank.streaming.changes import HourlyActivity, LiveRanking, LiveTriples
from kgrank.streaming.dumps import TermDegrees, TripleCounts
from kgrank.streaming.feeds import replay_changes, replay_dump

_NUM_BATCHES = 3


def stream_ingest_ntriples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream dump files into a table of triple counts, with exactly-once semantics.

    Returns ``(s, p, o, copies, first_file)``: the stored table after all input is processed.
    """
    job = TripleCounts(spark, allocate_scratch_dir(spark, "ingest"))
    lines = spark.read.schema(SCHEMAS["nt_lines"]).parquet(
        f"{data_dir}/nt_lines.parquet"
    )
    dump = restore_dump(lines, allocate_scratch_dir(spark, "dump"))
    job.start(replay_dump(spark, dump, _NUM_BATCHES)).awaitTermination()
    return job.table.read()


COUNTED_DUMP_SQL = f"""
WITH {sql.DUMP}
SELECT s, p, o, count(*) AS copies, min(file_name) AS first_file FROM dump GROUP BY ALL"""


def stream_term_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the term dictionary and term degrees from a stream of dump lines.

    Returns ``(term, term_id, degree)``: ids are contiguous from 0 and stable across batches.
    """
    job = TermDegrees(spark, allocate_scratch_dir(spark, "degrees"))
    lines = spark.read.schema(SCHEMAS["nt_lines"]).parquet(
        f"{data_dir}/nt_lines.parquet"
    )
    dump = restore_dump(lines, allocate_scratch_dir(spark, "dump"))
    job.start(replay_dump(spark, dump, _NUM_BATCHES)).awaitTermination()
    return job.table.read()


def stream_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply adds and deletes to a stored triple table, handling late and duplicate events.

    Returns ``(s, p, o, copies, change_id)``: the final set of triples, each with the id of its
    latest change, if any.
    """
    job = LiveTriples(spark, allocate_scratch_dir(spark, "live-triples"))
    triples = spark.read.schema(SCHEMAS["triples"]).parquet(
        f"{data_dir}/triples.parquet"
    )
    job.initialize(triples)
    job.start(_replay_change_feed(spark, data_dir)).awaitTermination()
    return job.read()


CHANGED_TRIPLES_SQL = f"""
WITH {sql.CHANGED_TRIPLES} SELECT s, p, o, count(*) AS copies, change_id FROM changed GROUP BY ALL"""


def stream_change_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes per predicate in hourly windows, to help decide when to rerank.

    Returns ``(hour_start, p, n_adds, n_deletes, n_late)``: a change is late if it was published
    more than an hour after its event time.
    """
    job = HourlyActivity(spark, allocate_scratch_dir(spark, "activity"))
    job.start(_replay_change_feed(spark, data_dir)).awaitTermination()
    return job.table.read()


HOURLY_ACTIVITY_SQL = f"""
WITH {sql.VALID_CHANGES}
SELECT date_trunc('hour', make_timestamp(epoch_us(changed_at))) AS hour_start, p,
       count(*) FILTER (op = 'add') AS n_adds, count(*) FILTER (op = 'delete') AS n_deletes,
       count(*) FILTER (epoch_us(published_at) - epoch_us(changed_at) > 3600000000) AS n_late
FROM valid_changes GROUP BY ALL"""


def stream_rerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the published ranking of the top 10,000 terms from the change feed.

    Returns ``(term, score)``: the most recently published ranking.
    """
    job = LiveRanking(spark, allocate_scratch_dir(spark, "live-ranking"))
    triples = spark.read.schema(SCHEMAS["triples"]).parquet(
        f"{data_dir}/triples.parquet"
    )
    job.initialize(triples)
    job.start(_replay_change_feed(spark, data_dir)).awaitTermination()
    return job.read()


TOP_TERMS_AFTER_CHANGES_SQL = f"""
WITH RECURSIVE {sql.CHANGED_TRIPLES}, {sql.graph_ctes("SELECT 0 AS g, s, p, o FROM changed")}, {sql.walk()}
SELECT term, score FROM walk_terms ORDER BY {sql.round_score("score")} DESC, term LIMIT 10000"""


def _replay_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    changes = spark.read.schema(SCHEMAS["triple_changes"]).parquet(
        f"{data_dir}/triple_changes.parquet"
    )
    return replay_changes(changes, allocate_scratch_dir(spark, "feed"), _NUM_BATCHES)
