"""Operations on sparse vectors, stored as ``(i, val)`` tables or as the columns of a matrix."""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgrank.operators.matrix import sum_duplicate_cells, drop_incomplete_cells
from kgrank.plans.checkpoints import materialize
from kgrank.plans.joins import balanced_join

MAX_PIVOT_COLUMNS = 8


def constant_vector(indices: DataFrame, value: float) -> DataFrame:
    """Return a vector with ``value`` at every distinct index ``i`` in ``indices``."""
    return indices.select("i").distinct().select("i", F.lit(float(value)).alias("val"))


def euclidean_distance(left: DataFrame, right: DataFrame) -> float:
    """Return the Euclidean distance over the shared indices, or NaN if there are none."""
    matrix = left.select("i", F.lit(0).alias("j"), "val").union(
        right.select("i", F.lit(1).alias("j"), "val")
    )
    row = _distances_by_pivot(drop_incomplete_cells(matrix), [0, 1]).first()
    return row["distance"] if row else math.nan


def column_distances(matrix: DataFrame) -> DataFrame:
    """Return ``(a, b, n_common, distance)`` for column pairs ``a < b`` that share a row index.

    Up to ``MAX_PIVOT_COLUMNS`` columns are pivoted and compared in one pass. Wider matrices use a
    sparse self-join on the row index, whose size is proportional to the number of summands in the
    resulting distances.
    """
    cells = drop_incomplete_cells(matrix)
    columns = cells.select("j").distinct().take(MAX_PIVOT_COLUMNS + 1)
    if 2 <= len(columns) <= MAX_PIVOT_COLUMNS:
        return _distances_by_pivot(cells, sorted(row["j"] for row in columns))
    return _distances_by_product(cells)


def _distances_by_pivot(cells: DataFrame, column_indices: list[int]) -> DataFrame:
    pivoted = cells.groupBy("i").agg(
        *(
            F.sum(F.when(F.col("j") == j, F.col("val"))).alias(f"v{k}")
            for k, j in enumerate(column_indices)
        )
    )
    pair_structs = [
        F.struct(
            F.lit(a).cast("long"),
            F.lit(b).cast("long"),
            F.count(F.col(f"v{x}") - F.col(f"v{y}")),
            F.sqrt(F.sum(F.pow(F.col(f"v{x}") - F.col(f"v{y}"), 2))),
        )
        for (x, a), (y, b) in combinations(enumerate(column_indices), 2)
    ]
    aggregated = pivoted.select(F.array(*pair_structs).alias("pairs"))
    return aggregated.select(
        F.inline("pairs").alias("a", "b", "n_common", "distance")
    ).filter(F.col("n_common") > 0)


def _distances_by_product(cells: DataFrame) -> DataFrame:
    unique_cells = materialize(sum_duplicate_cells(cells))
    left = unique_cells.rows.select(
        "i", F.col("j").cast("long").alias("a"), F.col("val").alias("x")
    )
    right = unique_cells.project(
        "i", F.col("j").cast("long").alias("b"), F.col("val").alias("y")
    )
    return (
        balanced_join(left, right, ["i"])
        .filter(F.col("a") < F.col("b"))
        .groupBy("a", "b")
        .agg(
            F.count("*").alias("n_common"),
            F.sqrt(F.sum(F.pow(F.col("x") - F.col("y"), 2))).alias("distance"),
        )
    )
