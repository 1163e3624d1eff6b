"""Sparse matrices in coordinate (COO) format, as DataFrames of ``(i, j, val)``.

Missing cells are zero, duplicate cells are summed, and rows containing a null are ignored.
Explicit and computed zeros are preserved. NaN and infinities follow IEEE arithmetic.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgrank.functions.numeric import ieee_divide
from kgrank.plans.checkpoints import materialize
from kgrank.plans.joins import balanced_join


class Shape(NamedTuple):
    """The dimensions of a matrix."""

    n_rows: int
    n_cols: int


def drop_incomplete_cells(matrix: DataFrame) -> DataFrame:
    """Drop entries with a null index or value."""
    non_null = matrix.filter(
        F.col("i").isNotNull() & F.col("j").isNotNull() & F.col("val").isNotNull()
    )
    return non_null.select("i", "j", "val")


def sum_duplicate_cells(matrix: DataFrame) -> DataFrame:
    """Sum entries that have the same coordinates."""
    return (
        drop_incomplete_cells(matrix).groupBy("i", "j").agg(F.sum("val").alias("val"))
    )


def infer_shape(matrix: DataFrame) -> Shape:
    """Return the smallest shape that contains all stored indices."""
    max_indices = drop_incomplete_cells(matrix).select(F.max("i"), F.max("j")).first()
    return Shape(*(0 if index is None else index + 1 for index in max_indices))


def describe(matrix: DataFrame) -> DataFrame:
    """Return one row with the inferred shape, the entry count and the distinct cell count."""
    cell_counts = drop_incomplete_cells(matrix).groupBy("i", "j").count()
    return cell_counts.select(
        F.coalesce(F.max("i") + 1, F.lit(0)).alias("n_rows"),
        F.coalesce(F.max("j") + 1, F.lit(0)).alias("n_cols"),
        F.coalesce(F.sum("count"), F.lit(0)).alias("n_entries"),
        F.count("*").alias("n_cells"),
    )


def transpose(matrix: DataFrame) -> DataFrame:
    """Swap rows and columns."""
    return drop_incomplete_cells(matrix).select(
        F.col("j").alias("i"), F.col("i").alias("j"), "val"
    )


def scale(matrix: DataFrame, factor: float) -> DataFrame:
    """Multiply every stored entry by a scalar."""
    return drop_incomplete_cells(matrix).select(
        "i", "j", (F.col("val") * float(factor)).alias("val")
    )


def divide_by_scalar(matrix: DataFrame, divisor: float) -> DataFrame:
    """Divide every stored entry by a scalar, which may be zero."""
    quotient = ieee_divide(F.col("val"), F.lit(float(divisor)))
    return drop_incomplete_cells(matrix).select("i", "j", quotient.alias("val"))


def add(
    left: DataFrame,
    right: DataFrame,
    left_shape: Shape | None = None,
    right_shape: Shape | None = None,
    common_only: bool = False,
) -> DataFrame:
    """Add two matrices of the same shape, inferring any shape that is not provided.

    With ``common_only``, cells stored in only one operand are dropped.
    """
    shapes = left_shape or infer_shape(left), right_shape or infer_shape(right)
    if shapes[0] != shapes[1]:
        raise ValueError(
            "Cannot add matrices of shapes {} and {}".format(*map(tuple, shapes))
        )
    entries = drop_incomplete_cells(left).select("*", F.lit(0).alias("side"))
    entries = entries.union(
        drop_incomplete_cells(right).select("*", F.lit(1).alias("side"))
    )
    sums = entries.groupBy("i", "j").agg(
        F.sum("val").alias("val"), (F.min("side") < F.max("side")).alias("is_common")
    )
    return (sums.filter(F.col("is_common")) if common_only else sums).drop("is_common")


def multiply(
    left: DataFrame,
    right: DataFrame,
    left_shape: Shape | None = None,
    right_shape: Shape | None = None,
) -> DataFrame:
    """Multiply two matrices; unmatched inner indices contribute nothing.

    Shapes are validated only if both are provided, since trailing empty rows cannot be inferred.
    """
    if left_shape and right_shape and left_shape.n_cols != right_shape.n_rows:
        raise ValueError(
            f"Cannot multiply matrices of shapes {left_shape} and {right_shape}"
        )
    pairs = balanced_join(
        sum_duplicate_cells(left).toDF("i", "k", "a"),
        materialize(sum_duplicate_cells(right).toDF("k", "j", "b")),
        ["k"],
        keys_from=drop_incomplete_cells(left).select(F.col("j").alias("k")),
    )
    return pairs.groupBy("i", "j").agg(F.sum(F.col("a") * F.col("b")).alias("val"))


def divide(left: DataFrame, right: DataFrame) -> DataFrame:
    """Like ``multiply``, but sum quotients instead of products. Duplicates are paired separately.

    This is neither a matrix inverse nor an element-wise division.
    """
    pairs = balanced_join(
        _count_duplicate_rows(left).toDF("i", "k", "a", "n_a", "salt_a"),
        materialize(_count_duplicate_rows(right).toDF("k", "j", "b", "n_b", "salt_b")),
        ["k"],
        keys_from=drop_incomplete_cells(left).select(F.col("j").alias("k")),
    )
    return pairs.groupBy("i", "j").agg(
        F.sum(ieee_divide(F.col("a"), F.col("b")) * F.col("n_a") * F.col("n_b")).alias(
            "val"
        )
    )


def row_sums(matrix: DataFrame) -> DataFrame:
    """Return ``(i, val)``, the sum of each non-empty matrix row."""
    return drop_incomplete_cells(matrix).groupBy("i").agg(F.sum("val").alias("val"))


def merge_bipartite(
    upper: DataFrame, lower: DataFrame, offset: int | None = None
) -> DataFrame:
    """Build the square matrix ``[[0, upper], [lower, 0]]``.

    The second block of indices starts at ``offset``, by default the row count of ``upper``.
    """
    if offset is None:
        offset = infer_shape(upper).n_rows
    upper_right = drop_incomplete_cells(upper).select(
        "i", (F.col("j") + offset).alias("j"), "val"
    )
    lower_left = drop_incomplete_cells(lower).select(
        (F.col("i") + offset).alias("i"), "j", "val"
    )
    return sum_duplicate_cells(upper_right.union(lower_left))


def _count_duplicate_rows(matrix: DataFrame) -> DataFrame:
    """Count identical entries. The hash is a join salt that separates the values of one cell."""
    return (
        drop_incomplete_cells(matrix)
        .groupBy("i", "j", "val")
        .agg(F.count("*"), F.hash("val"))
    )
