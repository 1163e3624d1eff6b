"""Build shuffled training shards with a two-pass external shuffle.

The first pass partitions records by a seeded hash into buckets that fit in memory. The second loads
each bucket, applies a Fisher-Yates shuffle and writes it. Concatenating the buckets gives a
uniformly random permutation of the corpus, which is split into shards with equal row counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructType,
    VariantType,
)

from kgrank.llm.documents import SCHEMAS
from kgrank.llm.text_arrays import sizes_to_offsets
from kgrank.plans.checkpoints import allocate_scratch_dir, stage
from kgrank.plans.joins import with_join_hint

_PLACEMENT_COLUMNS = ("shard", "slot")
# Estimated size of a record, excluding its variable-width columns.
_RECORD_OVERHEAD_BYTES = 128
_ELEMENT_BYTES = 8
# Above this many buckets, each task shuffles several in sequence. The driver holds one count per task.
_MAX_TASKS = 50_000

N_SHARDS = 8


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as eight shuffled, equal-length shards and return their manifest.

    Returns ``(doc_id, size, text_crc32, law, shard, slot, grown_shard)``. ``size`` is the text's
    byte length plus a separator. ``law`` is ``rows`` because shards are balanced by row count.
    ``grown_shard`` is null because adding a shard would reassign all rows.
    """
    docs = spark.read.schema(SCHEMAS["documents"]).parquet(
        f"{data_dir}/documents.parquet"
    )
    return write_shards(docs, allocate_scratch_dir(spark, "shards"), N_SHARDS).select(
        "doc_id",
        (F.octet_length(F.coalesce("text", F.lit(""))) + F.lit(1).cast("long")).alias(
            "size"
        ),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def write_shards(
    docs: DataFrame,
    path: str,
    n_shards: int,
    seed: int = 0,
    bucket_bytes: int = 32 * 2**20,
) -> DataFrame:
    """Write the result of ``shuffle_into_shards`` to a new directory and read it back.

    The output is Parquet partitioned by shard, e.g. ``<path>/shard=3``. Each file holds a
    contiguous range of slots.
    """
    sharded = shuffle_into_shards(docs, n_shards, seed, bucket_bytes)
    sharded.sortWithinPartitions(*_PLACEMENT_COLUMNS).write.partitionBy(
        "shard"
    ).parquet(path)
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)


def shuffle_into_shards(
    docs: DataFrame, n_shards: int, seed: int = 0, bucket_bytes: int = 32 * 2**20
) -> DataFrame:
    """Assign each row a ``shard`` and a consecutive ``slot`` within it, both zero-based.

    Shard sizes differ by at most one row. The order depends on the rows, ``seed`` and
    ``bucket_bytes`` (the mean bucket size), but not on the cluster or the input partitioning.
    Nulls and duplicate rows are assigned like any other row. Any schema is accepted, such as token
    ids instead of text. All columns are preserved, except that existing ``shard`` and ``slot``
    columns are replaced. An oversized row only enlarges its bucket, and an empty input returns no
    rows. ``docs`` is read twice and must return the same rows both times.
    """
    if n_shards < 1 or seed < 0:
        raise ValueError(
            "There must be at least one shard, and the seed must not be negative"
        )
    records, shuffle_keys, total_bytes = _assign_shuffle_keys(
        docs.drop(*_PLACEMENT_COLUMNS), seed, bucket_bytes
    )
    n_buckets = max(n_shards, math.ceil(total_bytes / bucket_bytes))
    bucket = F.pmod("lot", F.lit(n_buckets))
    buckets_per_task = math.ceil(n_buckets / _MAX_TASKS)
    task = F.floor(bucket / buckets_per_task).cast("int")

    task_counts = shuffle_keys.groupBy(task.alias("task")).count().toArrow()
    task_sizes = np.zeros(math.ceil(n_buckets / buckets_per_task), np.int64)
    task_sizes[task_counts["task"].to_numpy()] = task_counts["count"].to_numpy()
    task_starts = sizes_to_offsets(task_sizes)
    shard_starts = np.array(
        [int(task_sizes.sum()) * shard // n_shards for shard in range(n_shards)]
    )

    def shuffle_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_emitted = 0
        for bucket_id, rows in _iter_buckets(batches):
            # Row order is nondeterministic, so sort first to make task retries reproducible.
            order = pc.sort_indices(rows["lot"]).to_pylist()
            fisher_yates_shuffle(order, np.random.default_rng([seed, bucket_id]))
            positions = (
                task_starts[bucket_id // buckets_per_task]
                + n_emitted
                + np.arange(len(rows))
            )
            shards = (
                np.searchsorted(shard_starts, positions, side="right").astype(np.int32)
                - 1
            )
            placement = {"shard": shards, "slot": positions - shard_starts[shards]}
            yield from pa.table(
                {"record": rows["record"].take(order), **placement}
            ).to_batches()
            n_emitted += len(rows)

    schema = records.select("record").schema.add("shard", "integer").add("slot", "long")
    partitioned = records.withColumn("bucket", bucket).repartitionById(
        len(task_sizes), task
    )
    shuffled = partitioned.sortWithinPartitions("bucket").mapInArrow(
        shuffle_buckets, schema
    )
    return shuffled.select("record.*", *_PLACEMENT_COLUMNS)


def fisher_yates_shuffle(items: list, rng: np.random.Generator) -> None:
    """Shuffle a list in place, with every permutation equally likely."""
    indices = np.arange(len(items) - 1, 0, -1)
    for i, j in zip(indices.tolist(), rng.integers(0, indices + 1).tolist()):
        items[i], items[j] = items[j], items[i]


def _iter_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
    """Yield ``(bucket_id, rows)`` for each bucket. The input must be sorted by ``bucket``."""

    def iter_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            runs = np.unique(
                batch["bucket"].to_numpy(), return_index=True, return_counts=True
            )
            yield from (
                (int(bucket_id), batch.slice(start, size))
                for bucket_id, start, size in zip(*runs)
            )

    for bucket_id, group in groupby(iter_slices(), key=itemgetter(0)):
        yield bucket_id, pa.Table.from_batches(batch_slice for _, batch_slice in group)


def _assign_shuffle_keys(
    docs: DataFrame, seed: int, bucket_bytes: int
) -> tuple[DataFrame, DataFrame, int]:
    """Return each ``record`` with its shuffle key ``lot``, the keys alone, and the total bytes.

    Duplicate rows hash to the same key. If they would skew a bucket, their keys are salted with
    each row's input position, and those rows are staged so that the salted keys stay stable.
    """
    hash_inputs, lengths = [F.lit(seed)], []
    for field in docs.schema:
        value = F.col("record")[field.name]
        data_type = field.dataType
        if isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, NumericType
        ):
            lengths.append(F.array_size(value).cast("long") * _ELEMENT_BYTES)
        elif isinstance(data_type, (StringType, BinaryType)):
            lengths.append(F.octet_length(value).cast("long"))
        elif isinstance(data_type, (ArrayType, MapType, StructType, VariantType)):
            # Spark cannot hash maps, so nested values are hashed and sized as strings.
            value = value.cast("string")
            lengths.append(F.octet_length(value).cast("long"))
        # xxhash64 skips nulls, so add a flag to distinguish which column is null.
        hash_inputs += [value, value.isNull()]

    size = sum(
        (F.nvl(length, F.lit(0)) for length in lengths), F.lit(_RECORD_OVERHEAD_BYTES)
    ).alias("size")
    records = docs.select(F.struct("*").alias("record")).withColumn(
        "lot", F.xxhash64(*hash_inputs)
    )
    key_sizes = stage(
        records.select("lot", size), total=F.coalesce(F.sum("size"), F.lit(0))
    )
    shuffle_keys = key_sizes.rows.select("lot")

    is_hot_key = ((F.count("*") > 1) & (F.sum("size") > (bucket_bytes // 4))).alias(
        "is_crowd"
    )
    hot_keys = stage(
        key_sizes.rows.groupBy("lot")
        .agg(is_hot_key)
        .filter(F.col("is_crowd"))
        .select("lot")
    )
    if hot_keys.count:
        skewed = records.join(with_join_hint(hot_keys), "lot", "semi")
        salted = skewed.withColumn(
            "lot", F.xxhash64("lot", F.monotonically_increasing_id())
        )
        staged = stage(salted).rows
        records = records.join(with_join_hint(hot_keys), "lot", "anti").unionByName(
            staged
        )
        shuffle_keys = shuffle_keys.join(with_join_hint(hot_keys), "lot", "anti").union(
            staged.select("lot")
        )
    return records, shuffle_keys, key_sizes.metrics["total"]
