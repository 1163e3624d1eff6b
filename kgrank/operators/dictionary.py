"""Build and extend ``(term, term_id)`` dictionaries, and use them to encode triples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgrank.functions.terms import POSITIONS
from kgrank.operators.triples import (
    deduplicate_triples,
    join_term_attributes,
    get_distinct_terms,
)
from kgrank.plans.checkpoints import SizedFrame, materialize, measure
from kgrank.plans.joins import with_join_hint
from kgrank.plans.ordering import add_row_numbers


def build_sorted_dictionary(triples: DataFrame) -> DataFrame:
    """Assign term ids from 0 in code point order, so identical graphs get identical ids."""
    return add_row_numbers(
        get_distinct_terms(triples), "term_id", order_by=["term"]
    ).rows


def assign_new_term_ids(dictionary: DataFrame, terms: DataFrame) -> SizedFrame:
    """Assign ids to distinct terms missing from the dictionary, starting after its maximum id."""
    next_id = dictionary.select(F.coalesce(F.max("term_id") + 1, F.lit(0))).first()[0]
    return add_row_numbers(terms.join(dictionary, "term", "anti"), "term_id", next_id)


def lookup_or_assign_ids(
    terms: DataFrame, dictionary: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add a ``term_id`` to a batch of distinct terms and return ``(existing, new)`` terms.

    The dictionary may contain duplicate entries. It is not shuffled if the batch can be broadcast.
    """
    batch = materialize(terms)
    next_id = dictionary.select(F.coalesce(F.max("term_id") + 1, F.lit(0))).first()[0]
    existing = materialize(
        with_join_hint(batch).join(dictionary, "term").distinct()
    ).rows
    return (
        existing,
        add_row_numbers(
            batch.rows.join(existing, "term", "anti"), "term_id", next_id
        ).rows,
    )


def encode_triples(triples: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Deduplicate triples and add their ``copies`` count and term ids (null for unknown terms)."""
    ids = measure(dictionary.select("term", F.col("term_id").alias("id")))
    encoded = join_term_attributes(deduplicate_triples(triples), ids, "left")
    return encoded.select(*POSITIONS, "s_id", "p_id", "o_id", "copies")
