"""Deduplication, joins and term statistics for triple tables.

A table is a multiset: a triple that occurs twice counts twice. Rows with a null term are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgrank.functions.terms import POSITIONS, is_complete_triple
from kgrank.plans.checkpoints import SizedFrame, stage
from kgrank.plans.joins import BloomFilter, fits_broadcast, with_join_hint, lookup_each


def with_copies(triples: DataFrame) -> DataFrame:
    """Drop incomplete triples and add a ``copies`` column set to 1 if it is missing."""
    complete_triples = triples.filter(is_complete_triple())
    return (
        complete_triples
        if "copies" in triples.columns
        else complete_triples.select("*", F.lit(1).cast("long").alias("copies"))
    )


def deduplicate_triples(triples: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(*by, s, p, o, copies)`` with one row per distinct triple in each group."""
    return (
        with_copies(triples)
        .groupBy(*by, *POSITIONS)
        .agg(F.sum("copies").alias("copies"))
    )


def join_by_triple(triples: DataFrame, lookup_table: SizedFrame, how: str) -> DataFrame:
    """Join ``(s, p, o, copies)`` rows to a lookup table that is unique on ``(s, p, o)``.

    If the table is too large to broadcast, a Bloom filter keeps definite non-matches out of the
    shuffle. The remaining rows are deduplicated before the join to avoid skew.

    Args:
        how: One of ``inner``, ``left``, ``semi`` or ``anti``.
    """
    df = with_copies(triples).select(*POSITIONS, "copies")
    if fits_broadcast(lookup_table):
        return df.join(with_join_hint(lookup_table), list(POSITIONS), how)
    candidates, unmatched = BloomFilter(lookup_table.project(*POSITIONS)).split(
        df, POSITIONS
    )
    joined = deduplicate_triples(candidates).join(
        with_join_hint(lookup_table), list(POSITIONS), how
    )
    if how in ("inner", "semi"):
        return joined
    return joined.unionByName(unmatched, allowMissingColumns=True)


def join_term_attributes(
    triples: DataFrame, attributes: SizedFrame, how: str = "inner"
) -> DataFrame:
    """Join each term of ``(s, p, o, copies)`` rows to ``attributes``, keyed by its first column.

    An attribute column ``v`` is added as ``s_v``, ``p_v`` and ``o_v``. If the joins need a shuffle,
    the triples are deduplicated first, since identical rows would get the same salt.
    """
    df = (
        with_copies(triples)
        if fits_broadcast(attributes)
        else stage(deduplicate_triples(triples)).rows
    )
    return lookup_each(
        df.select(*POSITIONS, "copies"), POSITIONS, attributes, how, repetitive=["p"]
    )


def count_sources(triples: DataFrame) -> DataFrame:
    """Return each distinct triple with its total ``copies`` and its count of non-null datasets."""
    return (
        deduplicate_triples(triples, by=["dataset"])
        .groupBy(*POSITIONS)
        .agg(F.sum("copies").alias("copies"), F.count("dataset").alias("n_datasets"))
    )


def get_predicate_pairs(
    triples: DataFrame, predicate: str, subject_alias: str, object_alias: str
) -> DataFrame:
    """Return the distinct subject-object pairs of a predicate, using the given column aliases."""
    matching = triples.filter(is_complete_triple()).filter(F.col("p") == predicate)
    return matching.select(
        F.col("s").alias(subject_alias), F.col("o").alias(object_alias)
    ).distinct()


def explode_terms(triples: DataFrame) -> DataFrame:
    """Unpivot each complete triple into three rows with ``position`` and ``term`` columns."""
    return triples.filter(is_complete_triple()).select(
        *(name for name in triples.columns if name not in POSITIONS),
        F.stack(F.lit(3), F.lit("s"), "s", F.lit("p"), "p", F.lit("o"), "o").alias(
            "position", "term"
        ),
    )


def build_incidence(triples: DataFrame) -> DataFrame:
    """Emit one row per distinct ``term`` of each triple, with its frequency in ``positions``."""
    return triples.select(
        "*",
        F.stack(
            F.lit(3),
            "s",
            1
            + (F.col("s") == F.col("p")).cast("int")
            + (F.col("s") == F.col("o")).cast("int"),
            "p",
            F.when(F.col("p") == F.col("s"), 0).otherwise(
                1 + (F.col("p") == F.col("o")).cast("int")
            ),
            "o",
            F.when(
                (F.col("o") == F.col("s")) | (F.col("o") == F.col("p")), 0
            ).otherwise(1),
        ).alias("term", "positions"),
    ).filter(F.col("positions") > 0)


def get_distinct_terms(triples: DataFrame) -> DataFrame:
    """Return the distinct terms across all three positions."""
    return explode_terms(triples).select("term").distinct()


def compute_degrees(triples: DataFrame) -> DataFrame:
    """Return ``(term, degree)``, counting occurrences in any position, weighted by ``copies``."""
    return (
        explode_terms(with_copies(triples))
        .groupBy("term")
        .agg(F.sum("copies").alias("degree"))
    )


def compute_degrees_by_position(triples: DataFrame) -> DataFrame:
    """Count each term's occurrences per position and the distinct triples that contain it."""
    occurrences = deduplicate_triples(triples).select(
        "copies",
        F.stack(
            F.lit(3),
            F.lit("s"),
            "s",
            F.lit(True),
            F.lit("p"),
            "p",
            F.col("p") != F.col("s"),
            F.lit("o"),
            "o",
            (F.col("o") != F.col("s")) & (F.col("o") != F.col("p")),
        ).alias("position", "term", "is_first"),
    )
    return occurrences.groupBy("term").agg(
        F.sum(F.when(F.col("position") == "s", F.col("copies")).otherwise(0)).alias(
            "as_subject"
        ),
        F.sum(F.when(F.col("position") == "p", F.col("copies")).otherwise(0)).alias(
            "as_predicate"
        ),
        F.sum(F.when(F.col("position") == "o", F.col("copies")).otherwise(0)).alias(
            "as_object"
        ),
        F.sum("copies").alias("degree"),
        F.count_if("is_first").alias("n_triples"),
    )


def difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the symmetric difference of two triple tables, with an ``in_left`` flag."""
    combined = left.select(*POSITIONS, F.lit(True).alias("in_left")).union(
        right.select(*POSITIONS, F.lit(False).alias("in_left"))
    )
    return (
        combined.filter(is_complete_triple())
        .groupBy(*POSITIONS)
        .agg(
            F.bool_or("in_left").alias("in_left"),
            F.bool_or(~F.col("in_left")).alias("in_right"),
        )
        .filter(F.col("in_left") != F.col("in_right"))
        .drop("in_right")
    )
