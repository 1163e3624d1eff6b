"""Dense matrices stored as ``(i, vals)`` DataFrames, with one array per unique row index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kgrank.operators.matrix import Shape, drop_incomplete_cells

_BLOCK_BITS = 12
_MAX_PIVOT_WIDTH = 32


def infer_shape(rows: DataFrame) -> Shape:
    """Return the row count and the maximum row length."""
    return Shape(
        *rows.select(
            F.count("*"), F.coalesce(F.max(F.array_size("vals")), F.lit(0))
        ).first()
    )


def scale(rows: DataFrame, factor: float) -> DataFrame:
    """Multiply every element by ``factor``, preserving null rows and elements."""
    return rows.select(
        "i", F.transform("vals", lambda x: x * float(factor)).alias("vals")
    )


def to_sparse(rows: DataFrame) -> DataFrame:
    """Return ``(i, j, val)`` for every non-null element, including zeros."""
    elements = rows.select("i", F.posexplode("vals").alias("j", "val"))
    return elements.filter(F.col("val").isNotNull()).select(
        "i", F.col("j").cast("long").alias("j"), "val"
    )


def from_sparse(cells: DataFrame, width: int) -> DataFrame:
    """Convert sparse cells to dense rows of ``width`` elements, filling missing ones with zero.

    Cells with an out-of-range column index are ignored. Narrow rows are pivoted in one shuffle.
    For wide rows, duplicate cells are summed first, so each group holds at most ``width`` cells.
    """
    valid_cells = drop_incomplete_cells(cells).filter(
        (F.col("j") >= 0) & (F.col("j") < width)
    )
    if 0 < width <= _MAX_PIVOT_WIDTH:
        sums = [
            F.sum(F.when(F.col("j") == j, F.col("val")).otherwise(0.0))
            for j in range(width)
        ]
        return valid_cells.groupBy("i").agg(F.array(*sums).alias("vals"))

    summed_cells = valid_cells.groupBy("i", F.col("j").cast("int").alias("j")).agg(
        F.sum("val").alias("val")
    )
    sparse_rows = summed_cells.groupBy("i").agg(
        F.sort_array(F.collect_list(F.struct("j", "val"))).alias("cells")
    )

    def prepend_zeros(cell: Column, index: Column) -> Column:
        previous_j = F.coalesce(F.get("cells", index - 1)["j"], F.lit(-1))
        return F.concat(
            F.array_repeat(F.lit(0.0), cell["j"] - previous_j - 1), F.array(cell["val"])
        )

    filled = F.flatten(F.transform("cells", prepend_zeros))
    trailing_zeros = F.array_repeat(
        F.lit(0.0), width - 1 - F.element_at("cells", -1)["j"]
    )
    return sparse_rows.select("i", F.concat(filled, trailing_zeros).alias("vals"))


def transpose_in_blocks(rows: DataFrame, width: int) -> DataFrame:
    """Transpose a matrix with any number of rows into ``(j, block, vals)``.

    A column is the concatenation of its blocks in ascending order. Each block covers a fixed range
    of row indices, which bounds memory use per task. Missing and null elements become zero.
    """
    padded = F.slice(
        F.concat(F.coalesce("vals", F.array()), F.array_repeat(F.lit(0.0), width)),
        1,
        width,
    )
    elements = rows.select(
        F.shiftright("i", _BLOCK_BITS).alias("block"),
        "i",
        F.posexplode(padded).alias("j", "val"),
    )
    sorted_values = F.sort_array(
        F.collect_list(F.struct("i", F.coalesce("val", F.lit(0.0)).alias("val")))
    )["val"].alias("vals")
    return elements.groupBy(F.col("j").cast("long").alias("j"), "block").agg(
        sorted_values
    )


def transpose(rows: DataFrame) -> DataFrame:
    """Transpose into ``(j, vals)``, with one element per input row, ordered by ``i``.

    Each output row is a single array that one task concatenates from precomputed blocks. Use
    ``transpose_in_blocks`` if a column is too large to fit in one task's memory.
    """
    concatenated = F.flatten(
        F.sort_array(F.collect_list(F.struct("block", "vals")))["vals"]
    ).alias("vals")
    return (
        transpose_in_blocks(rows, infer_shape(rows).n_cols)
        .groupBy("j")
        .agg(concatenated)
    )
