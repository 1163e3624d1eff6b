"""Tables updated incrementally from a stream of N-Triples lines ``(file_name, line)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kgrank.functions.terms import POSITIONS
from kgrank.operators.dictionary import lookup_or_assign_ids
from kgrank.operators.triples import compute_degrees
from kgrank.session import run_concurrently
from kgrank.sources.ntriples import malformed_lines, parse_lines
from kgrank.streaming.feeds import UpsertTable, start_batch_consumer, quarantine_once


class TripleCounts:
    """Every distinct triple seen so far, with its ``copies`` count and first file by name."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = folder
        schema = "s string, p string, o string, copies bigint, first_file string"
        self.table = UpsertTable(spark, f"{folder}/triples", schema, _merge_triples)

    def start(self, lines: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the streaming query that ingests lines."""
        return start_batch_consumer(lines, self.apply, self._folder, interval)

    def apply(self, lines: DataFrame, batch_id: int) -> None:
        """Count one batch's triples, and quarantine its malformed lines."""
        triples = parse_lines(lines).select(
            *POSITIONS,
            F.lit(1).cast("long").alias("copies"),
            F.col("file_name").alias("first_file"),
        )
        run_concurrently(
            lines.sparkSession,
            lambda: quarantine_once(malformed_lines(lines), self._folder, batch_id),
            lambda: self.table.upsert(batch_id, lambda: _merge_triples(triples)),
        )


class TermDegrees:
    """Every term seen so far, with its ``degree`` and a stable, contiguous ``term_id``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = folder
        schema = "term string, term_id bigint, degree bigint"
        self.table = UpsertTable(spark, f"{folder}/terms", schema, _merge_terms)

    def start(self, lines: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the streaming query that ingests lines."""
        return start_batch_consumer(lines, self.apply, self._folder, interval)

    def apply(self, lines: DataFrame, batch_id: int) -> None:
        """Add one batch's degrees, assign ids to new terms, and quarantine malformed lines."""
        terms = compute_degrees(parse_lines(lines))
        run_concurrently(
            lines.sparkSession,
            lambda: quarantine_once(malformed_lines(lines), self._folder, batch_id),
            lambda: self.table.upsert(batch_id, lambda: self._with_ids(terms)),
        )

    def _with_ids(self, terms: DataFrame) -> DataFrame:
        existing_terms, new_terms = lookup_or_assign_ids(
            terms, self.table.read_unmerged().select("term", "term_id")
        )
        return existing_terms.unionByName(new_terms)


def _merge_triples(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*POSITIONS).agg(
        F.sum("copies").alias("copies"), F.min("first_file").alias("first_file")
    )


def _merge_terms(rows: DataFrame) -> DataFrame:
    return rows.groupBy("term", "term_id").agg(F.sum("degree").alias("degree"))
