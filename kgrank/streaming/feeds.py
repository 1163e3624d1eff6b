"""Streaming file sources, and sink tables that upsert each micro-batch exactly once."""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from kgrank.plans.checkpoints import temporary_checkpoints
from kgrank.sources.files import (
    count_glob_matches,
    exists,
    list_names,
    publishing,
    require_path_absent,
)
from kgrank.sources.ntriples import scan_dump
from kgrank.sources.tables import SCHEMAS


def stream_dump(
    spark: SparkSession,
    folder: str,
    files_per_batch: int | None = None,
    in_parts: bool = False,
) -> DataFrame:
    """Stream N-Triples files as ``(file_name, line)`` as they arrive in a folder or its subfolders.

    Names that start with ``_`` or a dot mark uploads in progress; they are read once renamed.
    """
    return scan_dump(_create_stream_reader(spark, files_per_batch), folder, in_parts)


def stream_changes(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files of changes as they arrive in a folder."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS["triple_changes"])
        .parquet(folder)
    )


def replay_dump(spark: SparkSession, folder: str, n_batches: int) -> DataFrame:
    """Stream a restored dump in roughly ``n_batches`` batches, to backfill a job."""
    n_files = count_glob_matches(spark, f"{folder}/file_name=*/part-*")
    return stream_dump(
        spark, folder, _items_per_batch(n_files, n_batches), in_parts=n_files > 0
    )


def replay_changes(changes: DataFrame, folder: str, n_batches: int) -> DataFrame:
    """Write archived changes to a new folder, and stream them in roughly ``n_batches`` batches."""
    spark = changes.sparkSession
    require_path_absent(spark, folder)
    changes.write.option(
        "maxRecordsPerFile", _items_per_batch(changes.count(), n_batches)
    ).parquet(folder)
    return stream_changes(
        spark,
        folder,
        _items_per_batch(count_glob_matches(spark, f"{folder}/part-*"), n_batches),
    )


def start_batch_consumer(
    stream: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query for a job that stores its data under ``folder``.

    The streaming checkpoint is stored there too, so a restart replays at most the last batch, with
    the same rows and batch id. With an ``interval`` such as ``1 minute`` the query runs until it is
    stopped; without one it stops after processing all available data. DataFrame checkpoints created
    during a batch are released when the batch ends.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    handle_with_cleanup = temporary_checkpoints()(handle_batch)
    writer = stream.writeStream.foreachBatch(handle_with_cleanup)
    return writer.trigger(**trigger).start(checkpointLocation=f"{folder}/progress")


def _items_per_batch(total: int, n_batches: int) -> int:
    return max(1, math.ceil(total / n_batches))


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def write_once(df: DataFrame, folder: str) -> None:
    """Atomically write a batch as Parquet, unless an earlier attempt already published it."""
    if not exists(df.sparkSession, folder):
        with publishing(df.sparkSession, folder) as staging_path:
            df.write.parquet(staging_path)


def quarantine_once(rejects: DataFrame, job_folder: str, batch_id: int) -> None:
    """Idempotently write a batch's invalid rows to its partition of the ``quarantine`` table."""
    write_once(rejects, f"{job_folder}/quarantine/batch={batch_id}")


@dataclass(frozen=True)
class UpsertTable:
    """A keyed merge-on-read table. Each batch appends a segment instead of rewriting the table.

    ``merge`` reduces rows to one per key and must be commutative and associative; reads apply it
    across segments. Every ``fan_in`` segments that span equally many batches are compacted into
    one, so the number of segments to read grows only logarithmically.
    """

    spark: SparkSession
    folder: str
    schema: str
    merge: Callable[[DataFrame], DataFrame]
    fan_in: int = 8

    def upsert(self, batch_id: int, compute_batch: Callable[[], DataFrame]) -> None:
        """Write a batch's rows, one per key. Skip ``compute_batch`` if it is already committed."""
        if not any(batch_id in span for span in self._live_spans()):
            write_once(compute_batch(), self._path(range(batch_id, batch_id + 1)))
        self._compact()

    def read(self) -> DataFrame:
        """Return the table as of the last committed batch."""
        return self.merge(self.read_unmerged())

    def read_unmerged(self) -> DataFrame:
        """Return the unmerged segment rows, which avoids a shuffle but may repeat keys."""
        return self._read(self._live_spans())

    def superseded(self) -> list[str]:
        """List the segment folders superseded by compaction, for a retention policy to remove."""
        live_spans = self._live_spans()
        return [self._path(span) for span in self._spans() if span not in live_spans]

    def _compact(self) -> None:
        while True:
            latest_spans = self._live_spans()[-self.fan_in :]
            if len(latest_spans) < self.fan_in or len(latest_spans[0]) > len(
                latest_spans[-1]
            ):
                return
            merged_span = range(latest_spans[0].start, latest_spans[-1].stop)
            write_once(self.merge(self._read(latest_spans)), self._path(merged_span))

    def _read(self, spans: list[range]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*map(self._path, spans))

    def _spans(self) -> list[range]:
        names = list_names(self.spark, self.folder)
        matches = (re.fullmatch(r"batches-(\d+)-(\d+)", name) for name in names)
        return [range(int(match[1]), int(match[2]) + 1) for match in matches if match]

    def _live_spans(self) -> list[range]:
        live_spans: list[range] = []
        for span in sorted(self._spans(), key=lambda span: (span.start, -span.stop)):
            if not live_spans or span.start >= live_spans[-1].stop:
                live_spans.append(span)
        return live_spans

    def _path(self, span: range) -> str:
        return f"{self.folder}/batches-{span[0]:08d}-{span[-1]:08d}"
