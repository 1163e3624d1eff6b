"""Queries that read, validate and write text files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kgrank.analysis.evaluation import find_invalid_ids
from kgrank.jobs.prepare import validate_dump
from kgrank.operators.scores import label_scores
from kgrank.plans.checkpoints import allocate_scratch_dir
from kgrank.queries import shared_sql as sql
from kgrank.sources import exports, ntriples
from kgrank.sources.archives import restore_dump, restore_export
from kgrank.sources.scores import write_sorted_runs
from kgrank.sources.tables import SCHEMAS


def read_ntriples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dump files as a triple table with canonicalized terms.

    Returns ``(file_name, s, p, o)``: one row per valid line, including duplicates.
    """
    lines = spark.read.schema(SCHEMAS["nt_lines"]).parquet(
        f"{data_dir}/nt_lines.parquet"
    )
    dump_dir = restore_dump(lines, allocate_scratch_dir(spark, "dump"))
    return ntriples.read_ntriples(spark, dump_dir)


CANONICAL_TRIPLES_SQL = f"WITH {sql.DUMP} SELECT * FROM dump"


def validate_ntriples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each dump file's valid and malformed lines, and quarantine the malformed ones.

    Returns ``(file_name, n_lines, n_skipped, n_valid, n_malformed, n_distinct, first_bad_line)``:
    blank lines and comments count as skipped.
    """
    lines = spark.read.schema(SCHEMAS["nt_lines"]).parquet(
        f"{data_dir}/nt_lines.parquet"
    )
    return validate_dump(lines, allocate_scratch_dir(spark, "validation"))


LINE_COUNTS_SQL = f"""
WITH {sql.DUMP}
SELECT file_name, count(*) AS n_lines,
       count(*) FILTER (class = 'skipped') AS n_skipped,
       count(*) FILTER (class = 'valid') AS n_valid,
       count(*) FILTER (class = 'malformed') AS n_malformed,
       count(DISTINCT (s, p, o)) FILTER (class = 'valid') AS n_distinct,
       min(line_no) FILTER (class = 'malformed') AS first_bad_line
FROM parsed GROUP BY file_name"""


def write_ntriples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the triple table as N-Triples, and count the occurrences of each written line.

    Returns ``(line, copies)``: rows that would not round-trip unchanged are quarantined, not
    repaired.
    """
    output_dir = allocate_scratch_dir(spark, "ntriples")
    triples = spark.read.schema(SCHEMAS["triples"]).parquet(
        f"{data_dir}/triples.parquet"
    )
    ntriples.write_ntriples(
        triples, f"{output_dir}/dump", quarantine=f"{output_dir}/quarantine"
    )
    lines = spark.read.text(f"{output_dir}/dump", lineSep="\n").toDF("line")
    return lines.groupBy("line").agg(F.count("*").alias("copies"))


WRITTEN_LINES_SQL = f"""
WITH {sql.STATEMENTS},
written AS (SELECT concat_ws(' ', s, p, o, '.') AS line, [s, p, o] AS given FROM statements),
{sql.parsed_lines_cte("written")}
SELECT line, count(*) AS copies FROM parsed WHERE class = 'valid' AND given = [s, p, o]
GROUP BY line"""


def read_matrix_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both exported matrices from their text files, summing duplicate cells.

    Returns ``(folder, i, j, val, n_lines)``: invalid lines are quarantined.
    """
    cells = _read_export_parts(spark, data_dir, exports.MATRIX_FOLDERS).groupBy(
        "folder", "i", "j"
    )
    return cells.agg(F.sum("val").alias("val"), F.count("*").alias("n_lines"))


EXPORTED_CELLS_SQL = f"WITH {sql.EXPORT} SELECT * FROM export_cells"


def read_dictionary_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both exported dictionaries from their text files, keeping labels intact.

    Returns ``(folder, id, label, n_lines)``: an id with two labels yields two rows, and invalid
    lines are quarantined.
    """
    labels = _read_export_parts(spark, data_dir, exports.DICTIONARY_FOLDERS)
    return labels.groupBy("folder", "id", "label").agg(F.count("*").alias("n_lines"))


EXPORTED_LABELS_SQL = (
    f"WITH {sql.EXPORT} SELECT folder, id, label, n_lines FROM export_labels"
)


def write_matrix_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export ``matrix_a`` as ``i,j,value`` lines, and read them back.

    Returns ``(i, j, val)``: exactly the input rows without nulls, as the round trip is lossless.
    """
    output_dir = allocate_scratch_dir(spark, "matrix")
    matrix_a = spark.read.schema(SCHEMAS["matrix_a"]).parquet(
        f"{data_dir}/matrix_a.parquet"
    )
    exports.write_matrix(matrix_a, output_dir)
    return exports.read_matrix(spark, output_dir, any_number=True)


WRITTEN_CELLS_SQL = """
SELECT i, j, val FROM matrix_a WHERE i IS NOT NULL AND j IS NOT NULL AND val IS NOT NULL"""


def audit_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the exported ids that fail the row sum, transposed cell or unique label checks.

    Returns ``(kind, id, row_sum, n_unmirrored, n_labels)``: empty for a valid export, in which
    every row sums to 1, every cell has a transposed counterpart in the other matrix, and every id
    has exactly one label.
    """
    lines = spark.read.schema(SCHEMAS["export_lines"]).parquet(
        f"{data_dir}/export_lines.parquet"
    )
    return find_invalid_ids(exports.parse_export(lines))


INVALID_IDS_SQL = f"""
WITH {sql.EXPORT},
ids (kind, id) AS (
    SELECT 'triple', i FROM w UNION SELECT 'term', j FROM w UNION SELECT 'term', i FROM f
    UNION SELECT 'triple', j FROM f UNION SELECT kind, id FROM export_labels),
sums AS (
    SELECT if(a.folder = 'matrices/w', 'triple', 'term') AS kind, a.i AS id, sum(a.val) AS total,
           count(*) - count(b.i) AS unmirrored
    FROM export_cells a
    LEFT JOIN export_cells b ON a.i = b.j AND a.j = b.i AND a.folder <> b.folder GROUP BY ALL)
SELECT kind, id, coalesce(total, 0) AS row_sum, coalesce(unmirrored, 0) AS n_unmirrored,
       coalesce(n, 0) AS n_labels
FROM ids LEFT JOIN sums USING (kind, id)
LEFT JOIN (SELECT kind, id, count(*) AS n FROM export_labels GROUP BY ALL) USING (kind, id)
WHERE abs(row_sum - 1) > 1e-6 OR n_unmirrored <> 0 OR n_labels <> 1"""


def export_sorted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each stored score vector as a complete ranking, and return its numbered lines.

    Returns ``(run_no, line_no, term, score)``: lines are numbered from 1 within each run, by
    descending score.
    """
    term_scores = spark.read.schema(SCHEMAS["term_scores"]).parquet(
        f"{data_dir}/term_scores.parquet"
    )
    term_dictionary = spark.read.schema(SCHEMAS["term_dictionary"]).parquet(
        f"{data_dir}/term_dictionary.parquet"
    )
    labelled_scores = label_scores(term_scores, term_dictionary)
    return write_sorted_runs(labelled_scores, allocate_scratch_dir(spark, "rankings"))


SORTED_SCORES_SQL = f"""
WITH {sql.STORED_SCORES}
SELECT run_no, row_number() OVER (PARTITION BY run_no ORDER BY score DESC, term) AS line_no,
       term, score
FROM named WHERE NOT contains(term, chr(10)) AND NOT contains(term, chr(13))"""


def _read_export_parts(
    spark: SparkSession, data_dir: str, parts: tuple[str, ...]
) -> DataFrame:
    lines = spark.read.schema(SCHEMAS["export_lines"]).parquet(
        f"{data_dir}/export_lines.parquet"
    )
    export_dir = restore_export(lines, allocate_scratch_dir(spark, "export"), parts)
    tables = exports.read_parts(
        spark, export_dir, parts, quarantine=f"{export_dir}/quarantine"
    )
    tagged_tables = [
        rows.select(F.lit(part).alias("folder"), "*") for part, rows in tables.items()
    ]
    return reduce(DataFrame.union, tagged_tables)
