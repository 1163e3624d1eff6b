"""Row numbering, running totals and top-k that avoid processing a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kgrank.plans.checkpoints import SizedFrame, materialize, stage
from kgrank.plans.joins import POSITION_BITS, lookup
from kgrank.session import (
    LISTS_PER_MERGE,
    rebind_to_session,
    get_shuffle_partitions,
    clone_session,
)

Ordering = Sequence[Column | str]

# Spark applies a window's top-k limit to each partition before the shuffle, but only when k is at
# most this threshold.
_WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"


def add_row_numbers(
    rows: DataFrame,
    name: str,
    start: int = 0,
    order_by: Ordering | None = None,
    unless: Column | None = None,
) -> SizedFrame:
    """Add consecutive row numbers from ``start``, in ``order_by`` order or else in arbitrary order.

    Rows are numbered within their partitions and staged, which makes the numbers stable.
    Each partition is then offset by the row count of the preceding partitions.

    Rows matching ``unless`` are staged in the same write but get a null number. The condition
    itself must never be null. The ``numbered`` metric counts the remaining rows.
    """
    columns = rows.columns
    is_skipped = F.lit(False) if unless is None else unless
    if order_by:
        rows = rows.repartitionByRange(*order_by)
    if local_order := [*([] if unless is None else [unless]), *(order_by or [])]:
        rows = rows.sortWithinPartitions(*local_order)
    with_ids = rows.select("*", F.monotonically_increasing_id().alias("_slot"))
    staged = stage(with_ids, numbered=F.count_if(~is_skipped))
    with_partition = staged.rows.select(
        "*", F.shiftright("_slot", POSITION_BITS).alias("_part")
    )

    partition_sizes = sorted(
        with_partition.groupBy("_part").agg(F.count_if(~is_skipped)).collect()
    )
    partition_starts = list(
        accumulate((size for _, size in partition_sizes), initial=start)
    )[:-1]
    offset_table = pa.table(
        [[partition_id for partition_id, _ in partition_sizes], partition_starts],
        schema=pa.schema({"_part": pa.int64(), "_first": pa.int64()}),
    )
    offsets = F.broadcast(rows.sparkSession.createDataFrame(offset_table))
    row_number = F.when(
        ~is_skipped, F.col("_first") + F.col("_slot").bitwiseAND(2**POSITION_BITS - 1)
    )
    return staged.with_rows(
        with_partition.join(offsets, "_part").select(*columns, row_number.alias(name))
    )


def add_group_positions(
    rows: DataFrame, group_key: str, order_by: Ordering
) -> tuple[DataFrame, int]:
    """Add each row's zero-based ``position`` in its ordered group, and the group's ``size``.

    Also returns the largest group size. The group key must not be null. Rows are numbered globally
    over range partitions that ignore group boundaries, then each group's first row number is
    subtracted.
    """
    # Tied rows are interchangeable, so the source partition id can spread them across ranges.
    salted = rows.select("*", F.spark_partition_id().alias("_origin"))
    numbered = add_row_numbers(
        salted, "_number", order_by=[group_key, *order_by, "_origin"]
    ).rows
    group_stats = numbered.groupBy(group_key).agg(
        F.min("_number").alias("_start"), F.count("*").alias("size")
    )
    groups = materialize(group_stats, largest=F.coalesce(F.max("size"), F.lit(0)))
    joined = lookup(
        numbered, groups, [group_key], degrees=groups.rows.select(group_key, "size")
    )
    position = (F.col("_number") - F.col("_start")).alias("position")
    return joined.select(*rows.columns, position, "size"), groups.metrics["largest"]


def running_totals(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Ordering,
    **amounts: Column | str,
) -> DataFrame:
    """Add cumulative sums within ordered groups. Group keys must not be null.

    For each ``name=amount``, column ``name`` is the sum up to and including the row, and
    ``name_total`` is the group total. Rows are range-partitioned evenly regardless of group
    boundaries. Windows run within a partition, offset by the group's sums in earlier partitions.
    """
    range_partitioned = rows.repartitionByRange(*group_by, *order_by)
    partitioned = materialize(
        range_partitioned.select("*", F.spark_partition_id().alias("_slice"))
    ).rows
    keys = [*group_by, "_slice"]

    group_window = Window.partitionBy(*group_by)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    subtotals = partitioned.groupBy(*keys).agg(
        *(F.sum(amount).alias(f"_{name}") for name, amount in amounts.items())
    )
    offsets = subtotals.select(
        *keys,
        *(
            F.sum(f"_{name}").over(preceding_window).alias(f"_{name}")
            for name in amounts
        ),
        *(
            F.sum(f"_{name}").over(group_window).alias(f"{name}_total")
            for name in amounts
        ),
    )

    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = [
        (F.sum(amount).over(running_window) + F.coalesce(f"_{name}", F.lit(0))).alias(
            name
        )
        for name, amount in amounts.items()
    ]
    totals = [f"{name}_total" for name in amounts]
    if not group_by:
        # Hash partitioning would give some tasks several ranges. Offsets have one row per range.
        partitioned = partitioned.repartitionById(
            get_shuffle_partitions(rows.sparkSession), "_slice"
        )
        offsets = F.broadcast(offsets)
    return partitioned.join(offsets, keys).select(*rows.columns, *running_sums, *totals)


def top_k_per_group(
    rows: DataFrame, group_by: Sequence[str], order_by: Ordering, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their one-based rank in ``place``.

    A small ``k`` uses a single window in the caller's plan. A large one uses ``tree_merge_top_k``.
    """
    if k <= int(rows.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_CONF)):
        return _limit_per_group(rows, group_by, order_by, k)
    return tree_merge_top_k(rows, group_by, order_by, k).rows


def tree_merge_top_k(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Ordering,
    k: int,
    **metrics: Column,
) -> SizedFrame:
    """Compute the top ``k`` rows per group, or overall, with a tree merge.

    Each partition of ``rows`` is reduced to its local top-k by the task that computes it, so
    upstream scans and joins keep their parallelism and only those candidates are shuffled. Each
    tree level merges a bounded number of adjacent lists. With the default fan-in of 64, a million
    partitions take four levels, and no merge sorts more than ``64 k`` rows of a group.

    Returns the rows with their one-based rank in ``place``, along with the requested ``metrics``.
    Without ``group_by``, the rows are stored in sorted order.
    """
    if k < 1:
        raise ValueError("A top list needs room for at least one row")
    caller_session = rows.sparkSession
    fan_in = max(2, LISTS_PER_MERGE.get(caller_session))
    spark = clone_session(caller_session, {_WINDOW_GROUP_LIMIT_CONF: str(2**31 - 1)})
    candidates = rebind_to_session(spark, rows).withColumn(
        "_list", F.spark_partition_id()
    )
    level = None
    while level is None or level.metrics["last_list"]:
        regrouped = candidates.withColumn("_list", F.floor(F.col("_list") / fan_in))
        merged = _limit_per_group(regrouped, [*group_by, "_list"], order_by, k)
        previous_level = level
        level = materialize(merged, last_list=F.max("_list"), **metrics)
        if previous_level:
            previous_level.release()
        candidates = level.rows.drop("place")
    return level.with_rows(rebind_to_session(caller_session, level.rows.drop("_list")))


def _limit_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Ordering, k: int
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(F.col("place") <= k)
