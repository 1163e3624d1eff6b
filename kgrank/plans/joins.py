"""Skew-resistant joins for data in which a few keys account for most of the rows.

Skew is the norm in a knowledge graph: one predicate can appear in a third of all triples. A side
whose measured size is small enough is broadcast. Otherwise each hot key is salted across several
tasks, and the matching rows on the other side are replicated to every salt bucket.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kgrank.plans.checkpoints import SizedFrame, materialize, stage
from kgrank.session import BROADCAST_LIMIT, get_broadcast_limit, get_shuffle_partitions

# monotonically_increasing_id() stores a row's position within its partition in this many low bits.
POSITION_BITS = 33

_SALT_BUCKETS_PER_TASK = 4
_UNSAMPLED_ROWS = 2000
# Up to this many matches per row, join fan-out adds little work to a task.
_MAX_SAFE_FAN_OUT = 8
# Each key sets three bits in one Bloom filter word. At this load, about 1% are false positives.
_KEYS_PER_WORD = 4
_BYTES_PER_WORD = 24


def fits_broadcast(table: SizedFrame) -> bool:
    """Return whether a table can be broadcast. Always false if Spark's auto-broadcast is off."""
    spark = table.rows.sparkSession
    is_disabled = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")
    return not is_disabled and table.size_bytes <= get_broadcast_limit(spark)


def with_join_hint(table: SizedFrame) -> DataFrame:
    """Hint the cheapest join strategy for the table's size, assuming it has no hot keys.

    Uses a broadcast if the whole table fits in memory, or a shuffle hash join if each partition
    does.
    """
    spark = table.rows.sparkSession
    if fits_broadcast(table):
        return F.broadcast(table.rows)
    if table.size_bytes <= BROADCAST_LIMIT.get(spark) * get_shuffle_partitions(spark):
        return table.rows.hint("shuffle_hash")
    return table.rows


class BloomFilter:
    """A Bloom filter over a table's join keys that keeps most unmatched rows out of the shuffle.

    Its size is capped at the broadcast limit. Additional keys only raise the false positive rate,
    which affects the cost of a join but never its result.
    """

    def __init__(self, keys: SizedFrame) -> None:
        max_words = get_broadcast_limit(keys.rows.sparkSession) // _BYTES_PER_WORD
        self._n_words = max(1, min(max_words, math.ceil(keys.count / _KEYS_PER_WORD)))
        self._types = [column.dataType for column in keys.rows.schema]
        word_index, mask = self._place(keys.rows.columns)
        words = keys.rows.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
        self._words = F.broadcast(materialize(words).rows)

    def split(
        self, rows: DataFrame, *keys: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Split rows into those that may match on any of ``keys`` and those that cannot."""
        flagged = rows.withColumn("_passes", F.lit(False))
        for key in keys:
            word_index, mask = self._place(key)
            is_set = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
            flagged = flagged.join(
                self._words, word_index == F.col("_word"), "left"
            ).select(*rows.columns, (F.col("_passes") | is_set).alias("_passes"))
        may_match = F.col("_passes")
        return flagged.filter(may_match).drop("_passes"), flagged.filter(
            ~may_match
        ).drop("_passes")

    def _place(self, key: Sequence[str]) -> tuple[Column, Column]:
        # Cast to the filter's key types: equal numbers of different widths hash differently.
        hashed = F.xxhash64(
            *(F.col(name).try_cast(dtype) for name, dtype in zip(key, self._types))
        )
        one = F.lit(1).cast("long")
        offsets = (
            F.shiftright(hashed, shift).bitwiseAND(63).cast("int")
            for shift in (0, 6, 12)
        )
        first, second, third = (
            F.call_function("shiftleft", one, offset) for offset in offsets
        )
        mask = first.bitwiseOR(second).bitwiseOR(third)
        return F.shiftrightunsigned(hashed, 18) % self._n_words, mask


def prefilter_for_join(
    rows: DataFrame, table: SizedFrame, on: Sequence[str]
) -> DataFrame:
    """Apply a Bloom filter ahead of an inner or semi join, unless the table can be broadcast."""
    return (
        rows
        if fits_broadcast(table)
        else BloomFilter(table.project(*on)).split(rows, on)[0]
    )


def lookup(
    rows: DataFrame,
    table: SizedFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    keys_from: DataFrame | None = None,
    degrees: DataFrame | None = None,
) -> DataFrame:
    """Join rows to a lookup table with unique keys.

    If the table is too large to broadcast, hot keys are detected first. They affect only the
    partitioning, never the result. By default, ``rows`` is staged and sampled to detect them.

    Args:
        how: One of ``inner``, ``left``, ``semi`` and ``anti``.
        keys_from: A stored table to sample instead, with a key distribution similar to ``rows``.
        degrees: Two columns, a key and its approximate row count. Skips sampling if provided.
    """
    if fits_broadcast(table):
        return rows.join(F.broadcast(table.rows), list(on), how)
    if degrees is None and keys_from is None:
        # Staging gives each row a stable position, so duplicate rows can get different salts.
        keys_from = stage(rows).rows
        rows = keys_from.select("*", F.monotonically_increasing_id().alias("_position"))
    hot_keys = (
        _find_hot_keys_by_sampling(keys_from, [on])
        if degrees is None
        else _find_hot_keys_by_degree(degrees)
    )
    return _salted_lookup_join(rows, table, on, how, hot_keys).drop("_position")


def lookup_each(
    rows: DataFrame,
    columns: Sequence[str],
    table: SizedFrame,
    how: str = "inner",
    *,
    repetitive: Sequence[str] = (),
    degrees: DataFrame | None = None,
) -> DataFrame:
    """Join each of several columns of stored rows to a lookup table keyed by its first column.

    The table's column ``v`` is added as ``<column>_v``. ``repetitive`` lists low-cardinality
    columns, such as predicates. For these, a large table is filtered to the referenced keys and
    measured again, which usually avoids a shuffle.
    """
    key, *value_columns = table.rows.columns
    hot_keys = None
    if not fits_broadcast(table):
        keys = [[column] for column in columns]
        hot_keys = (
            _find_hot_keys_by_sampling(rows, keys)
            if degrees is None
            else _find_hot_keys_by_degree(degrees, len(keys))
        )

    joined = rows
    for column in sorted(columns, key=lambda name: name in repetitive):
        lookup_table = table
        if hot_keys is not None and column in repetitive:
            used_keys = rows.select(F.col(column).alias(key)).distinct()
            lookup_table = materialize(
                table.rows.join(with_join_hint(materialize(used_keys)), key, "semi")
            )
        prefixed_columns = [
            F.col(name).alias(f"{column}_{name}") for name in value_columns
        ]
        renamed = lookup_table.project(F.col(key).alias(column), *prefixed_columns)
        joined = _salted_lookup_join(joined, renamed, [column], how, hot_keys)
    return joined


def balanced_join(
    left: DataFrame,
    right: SizedFrame,
    on: Sequence[str],
    *,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Inner-join two tables that may both have duplicate, skewed keys.

    A key's load is its input rows plus its output rows. Each hot key is salted into a grid of
    left buckets by right buckets, so each matching pair is still produced exactly once. If
    ``right`` can be broadcast, only left rows with high fan-out keys are shuffled. ``left`` may be
    read twice.

    Adaptive query execution coalesces partitions by input bytes, regardless of output size. The
    shuffles here set an explicit partition count to prevent that.

    Args:
        keys_from: A table that is cheaper to count than ``left``, with a similar key distribution.
    """
    n_partitions = get_shuffle_partitions(left.sparkSession)
    if fits_broadcast(right):
        return _repartition_high_fan_out_keys(left, right.rows, on).join(
            F.broadcast(right.rows), list(on)
        )
    key_hash = F.xxhash64(*on).alias("_key")
    key_source = left if keys_from is None else keys_from
    left_keys = key_source.select(
        key_hash, F.lit(1.0).alias("l"), F.lit(0.0).alias("r")
    )
    right_keys = right.rows.select(
        key_hash, F.lit(0.0).alias("l"), F.lit(1.0).alias("r")
    )
    all_keys = left_keys.union(right_keys)
    counts = all_keys.groupBy("_key").agg(F.sum("l").alias("l"), F.sum("r").alias("r"))
    loads = materialize(
        counts.select(
            "*", (F.col("l") * F.col("r") + F.col("l") + F.col("r")).alias("load")
        ),
        total=F.sum("load"),
    )
    load_per_bucket = max(
        1.0, (loads.metrics["total"] or 0) / _pieces(left.sparkSession)
    )
    hot_keys = (
        loads.rows.filter(F.col("load") > load_per_bucket)
        .select("*", F.ceil(F.col("load") / load_per_bucket).alias("pieces"))
        .select(
            "*",
            F.least(
                "pieces",
                F.ceil(F.sqrt(F.col("pieces") * (F.col("l") + 1) / (F.col("r") + 1))),
            ).alias("across"),
        )
        .select(
            "_key",
            F.col("across").cast("int").alias("_left"),
            F.ceil(F.col("pieces") / F.col("across")).cast("int").alias("_right"),
        )
    )
    join_keys = [*on, "_left", "_right"]
    salted_left = _salt_and_replicate(
        left, on, hot_keys, "_left", "_right"
    ).repartition(n_partitions, *join_keys)
    salted_right = _salt_and_replicate(
        right.rows, on, hot_keys, "_right", "_left"
    ).repartition(n_partitions, *join_keys)
    return salted_left.join(salted_right, join_keys).drop("_left", "_right")


def row_hash(rows: DataFrame) -> Column:
    """Return a row hash for partitioning that is deterministic across task retries.

    Floating-point columns are excluded because the low bits of a sum depend on summation order.
    """
    exact_columns = [
        name
        for name, dtype in rows.dtypes
        if "double" not in dtype and "float" not in dtype
    ]
    return F.hash(F.lit(0), *exact_columns).cast("long")


def _repartition_high_fan_out_keys(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Repartition only the left rows that have many matches in the broadcast table ``right``."""
    counts = right.groupBy(*on).agg(F.count("*").alias("_partners"))
    fan_out_keys = F.broadcast(
        counts.filter(F.col("_partners") > _MAX_SAFE_FAN_OUT).select(*on)
    )
    high_fan_out, low_fan_out = (
        left.join(fan_out_keys, list(on), how) for how in ("semi", "anti")
    )
    return low_fan_out.union(
        high_fan_out.repartition(
            get_shuffle_partitions(left.sparkSession), _salt(high_fan_out)
        )
    )


def _salted_lookup_join(
    rows: DataFrame,
    table: SizedFrame,
    on: Sequence[str],
    how: str,
    hot_keys: SizedFrame | None,
) -> DataFrame:
    if hot_keys is None or not hot_keys.count or fits_broadcast(table):
        return rows.join(with_join_hint(table), list(on), how)
    replicated = with_join_hint(
        table.with_rows(
            _salt_and_replicate(table.rows, on, hot_keys.rows, "_right", "_left")
        )
    )
    salted = _salt_and_replicate(rows, on, hot_keys.rows, "_left", "_right")
    return salted.join(replicated, [*on, "_left"], how).drop("_left", "_right")


def _salt_and_replicate(
    rows: DataFrame,
    on: Sequence[str],
    hot_keys: DataFrame,
    salt_column: str,
    replica_column: str,
) -> DataFrame:
    """Assign each row one ``salt_column`` bucket and replicate it to all ``replica_column`` ones.

    A hot key exceeds one bucket's share of the load, so there are fewer hot keys than buckets.
    The size of ``hot_keys`` is therefore bounded by the partition count, regardless of data size.
    """
    joined = rows.withColumn("_key", F.xxhash64(*on)).join(
        F.broadcast(hot_keys), "_key", "left"
    )
    bucket = F.when(
        F.col(salt_column) > 1, F.pmod(_salt(rows), F.col(salt_column)).cast("int")
    ).otherwise(0)
    replica_ids = F.sequence(F.lit(0), F.greatest(F.col(replica_column) - 1, F.lit(0)))
    replicated = joined.select(
        *rows.columns, bucket.alias(salt_column), F.explode(replica_ids).alias("_copy")
    )
    return replicated.withColumnRenamed("_copy", replica_column)


def _salt(rows: DataFrame) -> Column:
    """Return a salt that is stable across task retries. The partition id spreads duplicate rows."""
    return row_hash(rows) + F.spark_partition_id()


def _find_hot_keys_by_sampling(
    rows: DataFrame, keys: Sequence[Sequence[str]]
) -> SizedFrame:
    """Find hot keys in one pass. Later rows in a partition are sampled less and weighted more."""
    position = F.monotonically_increasing_id() % 2**POSITION_BITS
    strided = rows.withColumn("_stride", 1 + F.floor(position / _UNSAMPLED_ROWS))
    sample = strided.filter(F.rand(seed=0) * F.col("_stride") < 1)
    hashes = F.array(*(F.xxhash64(*key) for key in keys))
    hashed = sample.select(F.explode(hashes).alias("_key"), "_stride")
    counts = materialize(
        hashed.groupBy("_key").agg(F.sum("_stride").alias("count")),
        total=F.coalesce(F.sum("count"), F.lit(0)),
    )
    return _select_hot_keys(counts.rows, counts.metrics["total"] / len(keys))


def _find_hot_keys_by_degree(degrees: DataFrame, n_joins: int = 1) -> SizedFrame:
    counts = degrees.toDF("key", "count").select(
        F.xxhash64("key").alias("_key"), "count"
    )
    total = counts.select(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    return _select_hot_keys(counts, total / n_joins)


def _select_hot_keys(counts: DataFrame, n_rows: float) -> SizedFrame:
    """Select and checkpoint the hot keys, so both join sides see the same set even on a retry."""
    rows_per_bucket = max(1.0, n_rows / _pieces(counts.sparkSession))
    n_buckets = (
        F.ceil(F.col("count") / float(rows_per_bucket)).cast("int").alias("_left")
    )
    return materialize(
        counts.select("_key", n_buckets, F.lit(1).alias("_right")).filter(
            F.col("_left") > 1
        )
    )


def _pieces(spark: SparkSession) -> int:
    return _SALT_BUCKETS_PER_TASK * get_shuffle_partitions(spark)
