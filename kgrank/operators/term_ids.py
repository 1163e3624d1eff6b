"""Collision-free integer ids for terms, computed by hashing instead of a dictionary join.

An id is a hash of the term. On a hash collision, every term but the first gets a serial number in
the id's unused high bits. Only those few terms need a join, so a table can be encoded without a
shuffle while distinct terms still get distinct ids.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kgrank.plans.checkpoints import SizedFrame, materialize
from kgrank.plans.joins import lookup, lookup_each

HASH_BITS = 56


@dataclass(frozen=True)
class TermIds:
    """A mapping from terms to their ``id``, keyed by the ``by`` columns and the term."""

    terms: SizedFrame
    by: tuple[str, ...]
    hash_bits: int

    def encode(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add ``<column>_id`` for each given column. The columns must contain only known terms."""
        hashes = [
            _hash([*self.by, name], self.hash_bits).alias(f"{name}_id")
            for name in columns
        ]
        hashed = encoded = df.select("*", *hashes)
        if not self.terms.metrics["last_serial"]:
            return encoded

        collisions = self.terms.rows.filter(
            F.shiftrightunsigned("id", self.hash_bits) > 0
        )
        id_overrides = materialize(collisions.select("term", "id"))
        for name in columns:
            lookup_table = id_overrides.project(
                F.col("term").alias(name),
                F.col("id").bitwiseAND(2**self.hash_bits - 1).alias(f"{name}_id"),
                F.col("id").alias("_own_id"),
            )
            encoded = lookup(
                encoded, lookup_table, [name, f"{name}_id"], "left", keys_from=hashed
            )
            resolved_id = F.coalesce("_own_id", f"{name}_id")
            encoded = encoded.withColumn(f"{name}_id", resolved_id).drop("_own_id")
        return encoded


class IdentityTermIds(TermIds):
    """An identity mapping for integer terms, where each term is its own ``id``."""

    def encode(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add ``<column>_id`` as a copy of each given column."""
        return df.withColumns({f"{name}_id": F.col(name) for name in columns})


class LookupTermIds(TermIds):
    """A mapping whose ids cannot be derived from the term text and require a lookup join."""

    def encode(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Look up ``<column>_id`` for each given column."""
        return lookup_each(df, columns, self.terms.project("term", "id"))


def assign_term_ids(
    terms: DataFrame,
    by: Sequence[str] = (),
    hash_bits: int = HASH_BITS,
    **metrics: Column,
) -> TermIds:
    """Assign an id to each row and collect ``metrics``. Rows must be unique on ``(*by, term)``."""
    key_columns = [*by, "term"]
    serial = (
        F.row_number()
        .over(Window.partitionBy("_hash").orderBy(*key_columns))
        .cast("long")
        - 1
    )
    terms_with_ids = materialize(
        terms.withColumn("_hash", _hash(key_columns, hash_bits))
        .withColumn("_serial", serial)
        .withColumn("id", F.shiftleft("_serial", hash_bits).bitwiseOR(F.col("_hash"))),
        drop=["_hash", "_serial"],
        last_serial=F.max("_serial"),
        **metrics,
    )
    if (terms_with_ids.metrics["last_serial"] or 0) >= 2 ** (64 - hash_bits):
        raise ValueError(
            "Too many terms share one hash; lower hash_bits to make room for them"
        )
    return TermIds(terms_with_ids, tuple(by), hash_bits)


def _hash(columns: Sequence[str], bits: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - bits)
