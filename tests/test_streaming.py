"""Test how the streaming jobs handle restarts, replayed batches and late data."""

from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from kgrank.operators.ranking import RankSettings
from kgrank.queries import streams
from kgrank.queries import shared_sql as sql
from kgrank.sources.tables import SCHEMAS
from kgrank.streaming.changes import HourlyActivity, LiveRanking, LiveTriples
from kgrank.streaming.dumps import TermDegrees, TripleCounts
from kgrank.streaming.feeds import UpsertTable, stream_changes, stream_dump
from tests.comparing import assert_matches_sql, assert_rows
from tests.model import DenseGraph
from tests.samples import SOCIAL_GRAPH_TRIPLES, feed_timestamp


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def deliver(table, inbox):
    def write_changes(*changes):
        df = table(changes, SCHEMAS["triple_changes"])
        df.coalesce(1).write.parquet(str(inbox), mode="append")

    return write_changes


@pytest.fixture
def crash_and_restart(monkeypatch):
    """Provide a function that fails a job between upsert and batch commit, then restarts it."""
    original_upsert = UpsertTable.upsert

    def upsert_and_crash(*args):
        original_upsert(*args)
        raise OSError("The job is stopped")

    def run(job, stream):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(UpsertTable, "upsert", upsert_and_crash)
            job.start(stream).awaitTermination()
        job.start(stream).awaitTermination()

    return run


def test_files_are_counted_exactly_once(spark, inbox, folder, crash_and_restart):
    job = TripleCounts(spark, folder)
    lines = stream_dump(spark, str(inbox), files_per_batch=1)
    (inbox / "m.nt").write_text("<a> <p> <b> .\n<a> <p> <c> .\n")
    job.start(lines).awaitTermination()
    # The malformed line is synthetic test data.
    (inbox / "a.nt").write_text("<a><p><b>.\nmade-up broken line\n")
    (inbox / "z.nt").write_text("<a> <p> <c> .\n")
    crash_and_restart(job, lines)

    expected = [("<a>", "<p>", "<b>", 2, "a.nt"), ("<a>", "<p>", "<c>", 2, "m.nt")]
    assert_rows(job.table.read(), expected)
    quarantined = spark.read.parquet(f"{folder}/quarantine").select("file_name", "line")
    assert_rows(quarantined, [("a.nt", "made-up broken line")])


def test_term_ids_are_stable_across_restarts(spark, inbox, folder, crash_and_restart):
    job = TermDegrees(spark, folder)
    lines = stream_dump(spark, str(inbox))
    (inbox / "1.nt").write_text("<z> <p> <z> .\n")
    job.start(lines).awaitTermination()
    ids = dict(job.table.read().select("term", "term_id").collect())
    (inbox / "2.nt").write_text("<a> <p> <z> .\n")
    crash_and_restart(job, lines)

    assert sorted(ids.values()) == [0, 1]
    assert_rows(
        job.table.read(),
        [("<z>", ids["<z>"], 3), ("<p>", ids["<p>"], 2), ("<a>", 2, 1)],
    )


def test_streamed_term_degrees_match_reference_sql(spark, small_tables):
    terms = streams.stream_term_degrees(spark, small_tables)
    degrees_sql = f"""WITH {sql.DUMP} SELECT term, count(*) AS degree
                  FROM (SELECT unnest([s, p, o]) AS term FROM dump) GROUP BY term"""
    assert_matches_sql(terms.drop("term_id"), degrees_sql, small_tables)
    assert_rows(terms.select("term_id"), [(n,) for n in range(terms.count())])


def test_older_change_does_not_overwrite_newer(
    spark, table, inbox, folder, deliver, crash_and_restart
):
    job = LiveTriples(spark, folder)
    changes = stream_changes(spark, str(inbox))
    job.initialize(table(SOCIAL_GRAPH_TRIPLES[:3] * 2))
    deliver(
        (7, "delete", *SOCIAL_GRAPH_TRIPLES[0], feed_timestamp(5), feed_timestamp(5)),
        (8, "add", *SOCIAL_GRAPH_TRIPLES[1], feed_timestamp(5), feed_timestamp(5)),
    )
    job.start(changes).awaitTermination()
    deliver(
        (9, "add", *SOCIAL_GRAPH_TRIPLES[0], feed_timestamp(4), feed_timestamp(99)),
        (2, "delete", *SOCIAL_GRAPH_TRIPLES[1], feed_timestamp(5), feed_timestamp(99)),
        (10, "drop", *SOCIAL_GRAPH_TRIPLES[2], feed_timestamp(6), feed_timestamp(99)),
    )
    crash_and_restart(job, changes)

    assert_rows(
        job.read(),
        [(*SOCIAL_GRAPH_TRIPLES[1], 1, 8), (*SOCIAL_GRAPH_TRIPLES[2], 2, None)],
    )
    assert_rows(spark.read.parquet(f"{folder}/quarantine").select("change_id"), [(10,)])


def test_late_changes_update_hourly_counts_exactly_once(
    spark, inbox, folder, deliver, crash_and_restart
):
    job = HourlyActivity(spark, folder)
    changes = stream_changes(spark, str(inbox))
    first_change = (
        1,
        "add",
        *SOCIAL_GRAPH_TRIPLES[0],
        feed_timestamp(0),
        feed_timestamp(1),
    )
    late_change = (
        3,
        "delete",
        *SOCIAL_GRAPH_TRIPLES[0],
        feed_timestamp(0.9),
        feed_timestamp(500),
    )
    deliver(
        first_change,
        (2, "add", *SOCIAL_GRAPH_TRIPLES[0], feed_timestamp(400), feed_timestamp(400)),
    )
    job.start(changes).awaitTermination()
    deliver(first_change, late_change)
    crash_and_restart(job, changes)
    deliver(
        late_change,
        (4, "add", *SOCIAL_GRAPH_TRIPLES[1], feed_timestamp(0.5), feed_timestamp(600)),
    )
    job.start(changes).awaitTermination()

    counts = job.table.read().withColumn("hour_start", F.unix_seconds("hour_start"))
    expected = [
        (feed_timestamp(0), "<knows>", 2, 1, 2),
        (feed_timestamp(400), "<knows>", 1, 0, 0),
    ]
    assert_rows(counts, [(int(hour.timestamp()), *rest) for hour, *rest in expected])


def test_changes_are_deduplicated_by_stored_id_only(spark, table, folder):
    job = HourlyActivity(spark, folder)
    old = (1, "add", *SOCIAL_GRAPH_TRIPLES[0], feed_timestamp(0), feed_timestamp(0))
    recent = (
        2,
        "add",
        *SOCIAL_GRAPH_TRIPLES[0],
        feed_timestamp(1e5),
        feed_timestamp(1e5),
    )
    batches = [
        [recent, recent],
        [old, recent],
        [
            old,
            (
                3,
                "delete",
                *SOCIAL_GRAPH_TRIPLES[0],
                feed_timestamp(0),
                feed_timestamp(1e5),
            ),
        ],
    ]
    for batch_id in (0, 1, 1, 2):
        job.apply(table(batches[batch_id], SCHEMAS["triple_changes"]), batch_id)
    assert_rows(job.table.read().agg(F.sum("n_adds"), F.sum("n_deletes")), [(2, 1)])
    assert_rows(spark.read.parquet(f"{folder}/change_ids/*"), [(1,), (2,), (3,)])


def test_batches_clean_up_temporary_checkpoint_files(
    spark, inbox, folder, shared_files
):
    files_before = shared_files()
    (inbox / "1.nt").write_text("<a> <p> <b> .\n")
    TermDegrees(spark, folder).start(stream_dump(spark, str(inbox))).awaitTermination()
    assert shared_files() <= files_before


def test_live_ranking_applies_change_feed_from_empty_state(
    spark, inbox, folder, deliver, crash_and_restart
):
    job = LiveRanking(spark, folder, RankSettings(max_steps=2))
    changes = stream_changes(spark, str(inbox))
    deliver(
        *(
            (n, "add", *triple, feed_timestamp(1), feed_timestamp(1))
            for n, triple in enumerate(SOCIAL_GRAPH_TRIPLES)
        )
    )
    job.start(changes).awaitTermination()
    assert_rows(
        job.read(), DenseGraph(SOCIAL_GRAPH_TRIPLES).walk(max_steps=2).terms.items()
    )

    deliver(
        (9, "delete", *SOCIAL_GRAPH_TRIPLES[4], feed_timestamp(2), feed_timestamp(2))
    )
    crash_and_restart(job, changes)
    assert_rows(
        job.read(), DenseGraph(SOCIAL_GRAPH_TRIPLES[:4]).walk(max_steps=2).terms.items()
    )
    assert_rows(
        spark.read.parquet(f"{folder}/terms/*").select("term_id"),
        [(n,) for n in range(8)],
    )


def test_compaction_preserves_data_and_bounds_segment_count(spark, table, folder):
    def merge(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    schema, expected = "key int, n bigint", Counter()
    upsert_table = UpsertTable(spark, folder, schema, merge, fan_in=3)
    for batch_id in range(10):
        batch_df = table([(batch_id % 4, batch_id)], schema)
        expected[batch_id % 4] += batch_id
        upsert_table.upsert(batch_id, lambda batch_df=batch_df: batch_df)
        upsert_table.upsert(
            batch_id, lambda: pytest.fail("A stored batch is not computed again")
        )
    assert_rows(upsert_table.read(), expected.items())
    assert (
        len({path.rsplit("/", 1)[0] for path in upsert_table.read().inputFiles()}) == 2
    )
    assert len(upsert_table.superseded()) == 12
