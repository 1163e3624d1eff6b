"""Exact deduplication by Grace hashing.

Records are partitioned by a hash of their content, and each bucket is loaded into an
open-addressing hash table that compares the full content. A bucket that overflows its table is
spilled to the shared directory and repartitioned with a new hash seed, until every bucket fits.
Duplicates within an input partition are merged before the first shuffle to limit skew: a text that
makes up a third of the corpus still shuffles only one record per hash table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from kgrank.llm.documents import SCHEMAS, with_row_keys
from kgrank.llm.text_arrays import SLICE_BYTES
from kgrank.plans.checkpoints import Checkpoint, stage
from kgrank.session import get_shuffle_partitions

WHITESPACE = b" \t\n\v\f\r"

# Memory per hash table record, excluding its content. This also caps the records per table.
_RECORD_OVERHEAD_BYTES = 512
_BUCKETS_PER_TASK = 4

# Record columns, followed by the columns of its duplicate group. A finalized group has a digest.
# In a pending group, the leader keeps the content and represents the whole group in the next pass.
_SPILL_SCHEMA = pa.schema(
    {
        "row_key": pa.int64(),
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "n_chars": pa.int64(),
        "leader_key": pa.int64(),
        "keep_id": pa.int64(),
        "group_size": pa.int64(),
        "text_sha256": pa.string(),
        "content": pa.binary(),
    }
)
_RECORD_COLUMNS = ("row_key", "doc_id", "text_hash")
_GROUP_COLUMNS = ("leader_key", "keep_id", "group_size", "text_sha256")

DUPLICATE_GROUPS_SQL = r"""
WITH compared AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY content ORDER BY n_chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       doc_id = keep_id AS kept,
       sha256(content) AS text_sha256
FROM compared
"""


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical ignoring whitespace, and pick one to keep per group.

    Returns ``(doc_id, keep_id, group_size, kept, text_sha256)``.
    """
    docs = spark.read.schema(SCHEMAS["documents"]).parquet(
        f"{data_dir}/documents.parquet"
    )
    return find_exact_duplicates(docs).drop("text_hash")


def find_exact_duplicates(
    docs: DataFrame, ignored: bytes = WHITESPACE, table_bytes: int = 64 * 2**20
) -> DataFrame:
    """Group documents whose texts are identical after removing the ``ignored`` ASCII characters.

    Each group keeps the row with the most code points in its original text. Ties go to the smallest
    id, nulls last, and exactly one row is kept even if rows are fully identical. Null, empty and
    blank texts form one group. A text larger than ``table_bytes`` gets its own hash table. Empty
    input returns an empty result.

    Returns:
        One row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` of
        the normalized content, and ``text_hash``.
    """
    if table_bytes < 4 * _RECORD_OVERHEAD_BYTES:
        raise ValueError(f"table_bytes must be at least {4 * _RECORD_OVERHEAD_BYTES}")

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _merge_duplicates(batches, table_bytes, ignored, holds_all_copies=False)

    records = with_row_keys(docs).select(
        *_RECORD_COLUMNS,
        F.length("text").alias("n_chars"),
        F.lit(1).cast("long").alias("group_size"),
        F.col("text").cast("binary").alias("content"),
    )
    spills = [
        _spill(records.mapInArrow(merge_partition, from_arrow_schema(_SPILL_SCHEMA)))
    ]
    while spills[-1].metrics["open_bytes"]:
        spills.append(_partition(spills[-1], table_bytes, seed=len(spills)))

    flagged = _resolve_groups(spills).withColumn(
        "kept", F.col("row_key") == F.col("leader_key")
    )
    columns = ("doc_id", "keep_id", "group_size", "kept", "text_sha256", "text_hash")
    result = stage(flagged.select(*columns))
    for spill in spills:
        spill.release()
    return result.rows


def _spill(df: DataFrame) -> Checkpoint:
    return stage(
        df, open_bytes=F.sum(F.length("content").cast("long") + _RECORD_OVERHEAD_BYTES)
    )


def _partition(spill: Checkpoint, table_bytes: int, seed: int) -> Checkpoint:
    """Hash-partition pending groups into buckets sized for half a table, and merge each bucket."""

    def merge_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _merge_duplicates(batches, table_bytes, b"", holds_all_copies=True)

    n_buckets = max(
        math.ceil(2 * spill.metrics["open_bytes"] / table_bytes),
        _BUCKETS_PER_TASK * get_shuffle_partitions(spill.rows.sparkSession),
    )
    bucket = F.pmod(F.xxhash64(F.lit(seed), "content"), F.lit(n_buckets))
    buckets = (
        spill.rows.where(F.col("content").isNotNull())
        .withColumn("bucket", bucket)
        .groupBy("bucket")
    )
    return _spill(buckets.applyInArrow(merge_bucket, from_arrow_schema(_SPILL_SCHEMA)))


def _resolve_groups(spills: list[Checkpoint]) -> DataFrame:
    """Propagate each leader's final group to the records it represented in earlier passes."""
    records = spills[0].rows.select(*_RECORD_COLUMNS, *_GROUP_COLUMNS)
    if len(spills) == 1:
        return records
    leaders = _resolve_groups(spills[1:]).select(
        F.col("row_key").alias("link"), *_GROUP_COLUMNS
    )
    pending = records.where(F.col("text_sha256").isNull()).select(
        F.col("leader_key").alias("link"), *_RECORD_COLUMNS
    )
    finalized = records.where(F.col("text_sha256").isNotNull())
    return finalized.unionByName(pending.join(leaders, "link").drop("link"))


class _Record(NamedTuple):
    row_key: int
    doc_id: int | None
    text_hash: int
    n_chars: int

    def precedence(self) -> tuple:
        return (
            -self.n_chars,
            self.doc_id is None,
            self.doc_id,
            self.text_hash,
            self.row_key,
        )


@dataclass(slots=True)
class _DuplicateGroup:
    content: bytes
    leader: _Record
    members: list[_Record]
    size: int = 0


class _ContentHashTable:
    """A linear-probing hash table of duplicate groups, keyed by their full content."""

    def __init__(self, capacity: int) -> None:
        self._slots: list[_DuplicateGroup | None] = [None] * (
            2 * capacity // _RECORD_OVERHEAD_BYTES + 1
        )
        self._groups: list[_DuplicateGroup] = []
        self._free = capacity
        self._largest_charge = capacity // 2

    def add(self, record: _Record, size: int, content: bytes) -> bool:
        """Add a record representing ``size`` rows to its group. Return False if it does not fit."""
        slot = xxh3_64_intdigest(content) % len(self._slots)
        while (group := self._slots[slot]) and group.content != content:
            slot = (slot + 1) % len(self._slots)
        # Cap the cost so an oversized text leaves room for its duplicates, or they would never merge.
        cost = _RECORD_OVERHEAD_BYTES + (
            0 if group else min(len(content), self._largest_charge)
        )
        if cost > self._free:
            return False
        self._free -= cost
        if not group:
            group = self._slots[slot] = _DuplicateGroup(content, record, [])
            self._groups.append(group)
        group.leader = min(group.leader, record, key=_Record.precedence)
        group.members.append(record)
        group.size += size
        return True

    def unload(self, settled: bool) -> Iterator[pa.RecordBatch]:
        """Yield batches with one spill row per record. ``settled`` marks the groups as final."""
        rows, buffered_bytes = [], 0
        for group in self._groups:
            leader = group.leader
            digest = sha256(group.content).hexdigest() if settled else None
            for member in group.members:
                content = group.content if member is leader and not settled else None
                rows.append(
                    (
                        *member,
                        leader.row_key,
                        leader.doc_id,
                        group.size,
                        digest,
                        content,
                    )
                )
            buffered_bytes += len(group.content)
            if buffered_bytes >= SLICE_BYTES or group is self._groups[-1]:
                yield pa.record_batch(list(map(list, zip(*rows))), schema=_SPILL_SCHEMA)
                rows, buffered_bytes = [], 0


def _merge_duplicates(
    batches: Iterator[pa.RecordBatch],
    table_bytes: int,
    ignored: bytes,
    holds_all_copies: bool,
) -> Iterator[pa.RecordBatch]:
    """Merge duplicates in a hash table, flushing it whenever it fills up.

    Groups are finalized only if an entire bucket fits in a single table.
    """
    table = _ContentHashTable(table_bytes)
    is_final = holds_all_copies
    for batch in batches:
        records = map(_Record, *(batch[name].to_pylist() for name in _Record._fields))
        for record, size, value in zip(
            records, batch["group_size"].to_pylist(), batch["content"]
        ):
            content = (
                value.as_py().translate(None, ignored) if ignored else value.as_py()
            )
            while not table.add(record, size, content):
                yield from table.unload(settled=False)
                table = _ContentHashTable(table_bytes)
                is_final = False
    yield from table.unload(is_final)
