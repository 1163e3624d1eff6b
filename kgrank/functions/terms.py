"""Column names, column expressions and vocabulary predicates for RDF triples."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITIONS = ("s", "p", "o")
POSITION_IDS = ("s_id", "p_id", "o_id")


@dataclass(frozen=True)
class Vocabulary:
    """Predicate IRIs that a graph uses for types, labels, aliases and subclass relations."""

    type: str = "<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>"
    label: str = "<http://www.w3.org/2000/01/rdf-schema#label>"
    same_as: str = "<http://www.w3.org/2002/07/owl#sameAs>"
    subclass_of: str = "<http://www.w3.org/2000/01/rdf-schema#subClassOf>"

    @classmethod
    def under(cls, namespace: str) -> Vocabulary:
        """Create a vocabulary with all four predicates in the given namespace."""
        return cls(
            *(
                f"<{namespace}{name}>"
                for name in ("type", "label", "sameAs", "subClassOf")
            )
        )


STANDARD_VOCABULARY = Vocabulary()


def is_complete_triple() -> Column:
    """Check that the subject, predicate and object are all non-null."""
    return F.col("s").isNotNull() & F.col("p").isNotNull() & F.col("o").isNotNull()


def is_literal(col_name: str) -> Column:
    """Check whether a column holds a literal rather than an IRI or a blank node."""
    return F.col(col_name).startswith('"')


def triple_label() -> Column:
    """Concatenate the subject, predicate and object into a space-separated label."""
    return F.concat("s", F.lit(" "), "p", F.lit(" "), "o")
