"""Queries that apply the matrix and vector operators to the stored matrices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kgrank.operators import dense, matrix, vectors
from kgrank.operators.ranking import DAMPING
from kgrank.operators.scores import to_score_matrix
from kgrank.queries import shared_sql as sql
from kgrank.sources.tables import SCHEMAS

_RUNS_PER_ROW = 4

_OPERAND_CTES = """
a AS (SELECT * FROM matrix_a WHERE i IS NOT NULL AND j IS NOT NULL AND val IS NOT NULL),
b AS (SELECT * FROM matrix_b WHERE i IS NOT NULL AND j IS NOT NULL AND val IS NOT NULL),
merged_a AS (SELECT i, j, sum(val) AS val FROM a GROUP BY ALL),
merged_b AS (SELECT i, j, sum(val) AS val FROM b GROUP BY ALL)"""


def matrix_multiply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply the two sparse matrices.

    Returns ``(i, j, val)``: every cell that a pair of stored cells contributes to, even if the sum
    is zero.
    """
    return matrix.multiply(*_load_operands(spark, data_dir))


PRODUCT_SQL = f"""
WITH {_OPERAND_CTES}
SELECT l.i, r.j, sum(l.val * r.val) AS val
FROM merged_a l JOIN merged_b r ON l.j = r.i GROUP BY ALL"""


def matrix_vector_multiply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply ``matrix_a`` by every stored score vector.

    Returns ``(run_no, i, val)``: matrix rows that match none of a run's scores are omitted.
    """
    term_scores = spark.read.schema(SCHEMAS["term_scores"]).parquet(
        f"{data_dir}/term_scores.parquet"
    )
    score_matrix = to_score_matrix(term_scores)
    matrix_a = spark.read.schema(SCHEMAS["matrix_a"]).parquet(
        f"{data_dir}/matrix_a.parquet"
    )
    product = matrix.multiply(matrix_a, score_matrix)
    return product.select(F.col("j").alias("run_no"), "i", "val")


VECTOR_PRODUCTS_SQL = f"""
WITH {_OPERAND_CTES}, {sql.STORED_SCORES}
SELECT run_no, i, sum(val * score) AS val FROM merged_a JOIN vectors ON j = term_id GROUP BY ALL"""


def matrix_row_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each row of ``matrix_a``, which shows how far it is from row-stochastic.

    Returns ``(i, val)``: the sum of each row with at least one stored cell.
    """
    matrix_a = spark.read.schema(SCHEMAS["matrix_a"]).parquet(
        f"{data_dir}/matrix_a.parquet"
    )
    return matrix.row_sums(matrix_a)


ROW_SUMS_SQL = f"WITH {_OPERAND_CTES} SELECT i, sum(val) AS val FROM a GROUP BY i"


def matrix_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the two matrices element-wise, treating missing cells as zero.

    Returns ``(i, j, val)``: every cell stored in either matrix.
    """
    return _add_in_common_shape(spark, data_dir, common_only=False)


SUM_SQL = f"""
WITH {_OPERAND_CTES} SELECT i, j, sum(val) AS val FROM (FROM a UNION ALL FROM b) GROUP BY ALL"""


def matrix_add_common(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the two matrices element-wise, keeping only cells stored in both.

    Returns ``(i, j, val)``: an explicit zero counts as a stored cell.
    """
    return _add_in_common_shape(spark, data_dir, common_only=True)


COMMON_SUM_SQL = f"""
WITH {_OPERAND_CTES} SELECT i, j, l.val + r.val AS val FROM merged_a l JOIN merged_b r USING (i, j)"""


def matrix_divide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply ``matrix_a`` by the reciprocals of the values stored in ``matrix_b``.

    Returns ``(i, j, val)``: an explicit zero divisor yields infinity or NaN.
    """
    return matrix.divide(*_load_operands(spark, data_dir))


QUOTIENTS_SQL = f"""
WITH {_OPERAND_CTES}
SELECT a.i, b.j, sum(if(b.val = 0, a.val * 'inf'::DOUBLE * if(signbit(b.val), -1, 1),
                        a.val / nullif(b.val, 0))) AS val
FROM a JOIN b ON a.j = b.i GROUP BY ALL"""


def matrix_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply every stored cell of ``matrix_a`` by the damping factor.

    Returns ``(i, j, val)``: duplicate cells remain separate rows.
    """
    matrix_a = spark.read.schema(SCHEMAS["matrix_a"]).parquet(
        f"{data_dir}/matrix_a.parquet"
    )
    return matrix.scale(matrix_a, DAMPING)


SCALED_SQL = f"WITH {_OPERAND_CTES} SELECT i, j, val * 0.85::DOUBLE AS val FROM a"


def matrix_divide_scalar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide every stored cell of ``matrix_b`` by the matrix's row count.

    Returns ``(i, j, val)``: duplicate cells remain separate rows.
    """
    matrix_b = spark.read.schema(SCHEMAS["matrix_b"]).parquet(
        f"{data_dir}/matrix_b.parquet"
    )
    return matrix.divide_by_scalar(matrix_b, matrix.infer_shape(matrix_b).n_rows)


DIVIDED_SQL = (
    f"WITH {_OPERAND_CTES} SELECT i, j, val / (SELECT max(i) + 1 FROM b) AS val FROM b"
)


def matrix_transpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transpose ``matrix_a``.

    Returns ``(i, j, val)``: duplicate cells remain separate rows.
    """
    matrix_a = spark.read.schema(SCHEMAS["matrix_a"]).parquet(
        f"{data_dir}/matrix_a.parquet"
    )
    return matrix.transpose(matrix_a)


TRANSPOSED_SQL = f"WITH {_OPERAND_CTES} SELECT a.j AS i, a.i AS j, val FROM a"


def matrix_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the dimensions and entry counts of both sparse matrices.

    Returns ``(matrix, n_rows, n_cols, n_entries, n_cells)``: ``n_entries`` includes duplicates,
    while ``n_cells`` counts distinct cells.
    """
    matrix_a = spark.read.schema(SCHEMAS["matrix_a"]).parquet(
        f"{data_dir}/matrix_a.parquet"
    )
    stats_a = matrix.describe(matrix_a).select(F.lit("matrix_a").alias("matrix"), "*")
    matrix_b = spark.read.schema(SCHEMAS["matrix_b"]).parquet(
        f"{data_dir}/matrix_b.parquet"
    )
    stats_b = matrix.describe(matrix_b).select(F.lit("matrix_b").alias("matrix"), "*")
    return stats_a.union(stats_b)


_SHAPE_AGGREGATES = """coalesce(max(i) + 1, 0) AS n_rows, coalesce(max(j) + 1, 0) AS n_cols,
           count(*) AS n_entries, count(DISTINCT (i, j)) AS n_cells"""

SHAPES_SQL = f"""
WITH {_OPERAND_CTES}
SELECT 'matrix_a' AS matrix, {_SHAPE_AGGREGATES} FROM a UNION ALL SELECT 'matrix_b', {_SHAPE_AGGREGATES} FROM b"""


def dense_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply every element of the dense matrix by the damping factor.

    Returns ``(i, vals)``: null rows and elements stay null.
    """
    rows = spark.read.schema(SCHEMAS["dense_rows"]).parquet(
        f"{data_dir}/dense_rows.parquet"
    )
    return dense.scale(rows, DAMPING)


DENSE_SCALED_SQL = """
SELECT i, list_transform(vals, lambda x: x * 0.85::DOUBLE) AS vals FROM dense_rows"""


def dense_transpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transpose the dense matrix, preserving row and column order.

    Returns ``(j, vals)``: one row per column, with missing and null elements filled with 0.
    """
    rows = spark.read.schema(SCHEMAS["dense_rows"]).parquet(
        f"{data_dir}/dense_rows.parquet"
    )
    return dense.transpose(rows)


DENSE_TRANSPOSED_SQL = """
SELECT j, list(coalesce(vals[j + 1], 0) ORDER BY i) AS vals
FROM (SELECT *, unnest(range((SELECT max(len(vals)) FROM dense_rows))) AS j FROM dense_rows)
GROUP BY j"""


def dense_transpose_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transpose the dense matrix into bounded-size blocks, for columns too long for one array.

    Returns ``(j, block, vals)``: concatenating a column's blocks in ascending order gives the
    full column.
    """
    rows = spark.read.schema(SCHEMAS["dense_rows"]).parquet(
        f"{data_dir}/dense_rows.parquet"
    )
    return dense.transpose_in_blocks(rows, dense.infer_shape(rows).n_cols)


DENSE_BLOCKS_SQL = """
SELECT j, i >> 12 AS block, list(coalesce(vals[j + 1], 0) ORDER BY i) AS vals
FROM (SELECT *, unnest(range((SELECT max(len(vals)) FROM dense_rows))) AS j FROM dense_rows)
GROUP BY j, block"""


def dense_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the dense matrix to coordinate (COO) format, for use with the sparse operators.

    Returns ``(i, j, val)``: every non-null element, including zeros.
    """
    rows = spark.read.schema(SCHEMAS["dense_rows"]).parquet(
        f"{data_dir}/dense_rows.parquet"
    )
    return dense.to_sparse(rows)


DENSE_CELLS_SQL = """
SELECT * FROM (SELECT i, unnest(range(len(vals))) AS j, unnest(vals) AS val FROM dense_rows)
WHERE val IS NOT NULL"""


def cells_to_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each term's scores from the first four runs into one dense row.

    Returns ``(term_id, vals)``: missing scores are filled with 0.
    """
    term_scores = spark.read.schema(SCHEMAS["term_scores"]).parquet(
        f"{data_dir}/term_scores.parquet"
    )
    score_matrix = to_score_matrix(term_scores)
    return dense.from_sparse(score_matrix, _RUNS_PER_ROW).toDF("term_id", "vals")


SCORE_ROWS_SQL = f"""
WITH {sql.STORED_SCORES}
SELECT term_id, [sum(if(run_no = 0, score, 0)), sum(if(run_no = 1, score, 0)),
                 sum(if(run_no = 2, score, 0)), sum(if(run_no = 3, score, 0))] AS vals
FROM vectors WHERE run_no BETWEEN 0 AND 3 GROUP BY term_id"""


def vector_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Euclidean distances between the stored score vectors.

    Returns ``(run_a, run_b, n_common, distance)``: computed over the ids scored in both runs.
    """
    term_scores = spark.read.schema(SCHEMAS["term_scores"]).parquet(
        f"{data_dir}/term_scores.parquet"
    )
    distances = vectors.column_distances(to_score_matrix(term_scores))
    return distances.select(
        F.col("a").cast("int").alias("run_a"),
        F.col("b").cast("int").alias("run_b"),
        "n_common",
        "distance",
    )


RUN_DISTANCES_SQL = f"""
WITH {sql.STORED_SCORES}
SELECT l.run_no AS run_a, r.run_no AS run_b, count(*) AS n_common,
       sqrt(sum((l.score - r.score) ^ 2)) AS distance
FROM vectors l JOIN vectors r ON l.term_id = r.term_id AND l.run_no < r.run_no GROUP BY ALL"""


def _load_operands(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    matrix_a = spark.read.schema(SCHEMAS["matrix_a"]).parquet(
        f"{data_dir}/matrix_a.parquet"
    )
    matrix_b = spark.read.schema(SCHEMAS["matrix_b"]).parquet(
        f"{data_dir}/matrix_b.parquet"
    )
    return matrix_a, matrix_b


def _add_in_common_shape(
    spark: SparkSession, data_dir: str, common_only: bool
) -> DataFrame:
    left, right = _load_operands(spark, data_dir)
    shape = matrix.infer_shape(left.union(right))
    return matrix.add(left, right, shape, shape, common_only)
