"""Graph representation of a triple table, used by the ranking algorithms.

Every term is a node, including predicates and literals. A term distributes its score evenly across
its occurrences, and a triple distributes the score it receives evenly across its three positions.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kgrank.functions.terms import POSITION_IDS, POSITIONS
from kgrank.operators.layout import BlockLayout, build_block_layout
from kgrank.operators.propagation import TransitionMatrix
from kgrank.operators.term_ids import (
    HASH_BITS,
    LookupTermIds,
    IdentityTermIds,
    TermIds,
    assign_term_ids,
)
from kgrank.operators.triples import (
    compute_degrees,
    build_incidence,
    join_term_attributes,
    explode_terms,
    with_copies,
)
from kgrank.plans.checkpoints import SizedFrame, materialize
from kgrank.plans.joins import with_join_hint, lookup_each
from kgrank.session import MIN_BLOCKED_LINKS

# Each of a triple's three terms is linked to the other two.
LINKS_PER_TRIPLE = 6


class Graph(Protocol):
    """Graph interface required by rankers, whether built from triples or loaded as matrices."""

    n_triples: int
    n_terms: int

    def transition(self) -> TransitionMatrix:
        """Return the term-to-term transition matrix for one hop through a triple."""

    def inflow(self) -> DataFrame:
        """Return ``(id, inflow)``: each term's incoming score if every distinct triple emits 1."""

    def spread(self, state: SizedFrame, **values: Column) -> DataFrame:
        """Propagate expressions over a ranker's state from terms to triples, one row per triple."""

    def label_terms(self, values: SizedFrame) -> DataFrame:
        """Replace the ``id`` column of per-term values with the term text."""

    def label_triples(self, values: DataFrame | SizedFrame) -> DataFrame:
        """Label the rows returned by ``spread`` with their triple's text."""


@dataclass(frozen=True)
class TripleGraph:
    """A graph stored as deduplicated ``triples (s_id, p_id, o_id, copies)`` and a term ID mapping.

    The optional ``layout`` stores the same triples partitioned into blocks, along with their text.
    """

    ids: TermIds
    triples: DataFrame
    n_triples: int
    variants: tuple[str, ...] = ()
    keep_text: bool = False
    layout: BlockLayout | None = None

    @property
    def terms(self) -> SizedFrame:
        """The term table, with schema ``(id, term, degree)``."""
        return self.ids.terms

    @property
    def n_terms(self) -> int:
        """The number of distinct terms."""
        return self.terms.count

    @property
    def n_occurrences(self) -> int:
        """The number of term occurrences, including duplicate triples: the sum of the degrees."""
        return self.terms.metrics["n_occurrences"] or 0

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the three ID columns to rows from the graph's source table."""
        return self.ids.encode(with_copies(df), POSITIONS)

    def encode_known(self, facts: DataFrame) -> DataFrame:
        """Add the three ID columns to stored external facts, dropping rows with an unknown term."""
        return lookup_each(
            facts, POSITIONS, self.terms.project("term", "id"), repetitive=["p"]
        )

    def transition(self) -> TransitionMatrix:
        """Build the transition matrix that links the terms of each triple."""
        return build_term_transition(
            self.terms.rows.drop("term"), self.triples, self.n_triples, self.variants
        )

    def inflow(self) -> DataFrame:
        """Return each term's inflow: 1/3 for every position it occupies in a distinct triple."""
        occurrences = self.triples.select(F.explode(F.array(*POSITION_IDS)).alias("id"))
        return occurrences.groupBy("id").agg((F.count("*") / 3).alias("inflow"))

    def spread(self, state: SizedFrame, **values: Column) -> DataFrame:
        """Propagate values from terms to the triples that contain them."""
        if not self.keep_text:
            return propagate_to_triples(self.triples, state, **values)
        shares = _divide_by_degree(state, values)
        labeled_shares = self.terms.rows.select("id", "term").join(
            with_join_hint(shares), "id"
        )
        joined = self.decode(self.triples, materialize(labeled_shares))
        return joined.select(
            *POSITIONS, *self.triples.columns, *_triple_total_columns(values)
        )

    def decode(self, df: DataFrame, terms: SizedFrame | None = None) -> DataFrame:
        """Add the ``s``, ``p`` and ``o`` text columns to rows that have the three ID columns.

        ``terms`` is ``(id, term)`` plus extra columns, which are joined as in ``lookup_each``.
        Objects are joined first, so only their text is shuffled with the rows, and only once.
        """
        decoded = lookup_each(
            df,
            POSITION_IDS[::-1],
            terms or self.terms.project("id", "term"),
            repetitive=["p_id"],
            degrees=self.terms.rows.select("id", "degree"),
        )
        return decoded.withColumnsRenamed({f"{c}_id_term": c for c in POSITIONS})

    def label_terms(self, values: SizedFrame) -> DataFrame:
        """Replace ``id`` with the graph's grouping columns, if any, and ``term``."""
        labels = self.terms.rows.select("id", *self.ids.by, "term")
        return labels.join(with_join_hint(values), "id").drop("id")

    def label_triples(self, values: DataFrame | SizedFrame) -> DataFrame:
        """Drop the three ID columns if the triples have text columns; otherwise keep the IDs."""
        df = values.rows if isinstance(values, SizedFrame) else values
        return df.drop(*POSITION_IDS) if "s" in df.columns else df


def build_graph(
    triples: DataFrame,
    keep_text: bool = False,
    by: Sequence[str] = (),
    variants: Sequence[str] = (),
    hash_bits: int = HASH_BITS,
) -> TripleGraph:
    """Build a graph from a table with columns ``s``, ``p``, ``o`` and, optionally, ``copies``.

    Triples are encoded as three integer IDs. With ``keep_text`` they are decoded when scored.
    ``by`` groups the table into separate graphs, one per key. ``variants`` names additional count
    columns, each an alternative weighting of the same triples. The input is scanned twice.

    With ``keep_text`` and no ``by`` or ``variants``, the input is counted first. If it is large,
    it is partitioned directly into a block layout.
    """
    count_cols = ["copies", *variants]
    sum_exprs = [F.sum(name).alias(name) for name in count_cols]
    df = with_copies(triples).select(*by, *POSITIONS, *count_cols)
    supports_blocks = keep_text and not by and not variants
    if supports_blocks and LINKS_PER_TRIPLE * triples.count() > MIN_BLOCKED_LINKS.get(
        df.sparkSession
    ):
        if layout := build_block_layout(df, LINKS_PER_TRIPLE):
            ids = LookupTermIds(layout.terms, (), hash_bits)
            return TripleGraph(
                ids, layout.triples, layout.n_triples, (), keep_text, layout
            )
    terms = (
        explode_terms(df)
        .groupBy(*by, "term")
        .agg(*sum_exprs)
        .withColumnRenamed("copies", "degree")
    )
    ids = assign_term_ids(terms, by, hash_bits, n_occurrences=F.sum("degree"))
    deduplicated = materialize(
        ids.encode(df, POSITIONS).groupBy(*by, *POSITION_IDS).agg(*sum_exprs)
    )
    return TripleGraph(
        ids, deduplicated.rows, deduplicated.count, tuple(variants), keep_text
    )


def build_graph_from_ids(triples: DataFrame) -> TripleGraph:
    """Build a graph from distinct ``(s, p, o, copies)`` rows whose terms are already integers."""
    checkpoint = materialize(triples.select(*POSITIONS, "copies"))
    terms = compute_degrees(checkpoint.rows).withColumn("id", F.col("term"))
    ids = IdentityTermIds(
        materialize(terms, n_occurrences=F.sum("degree")), (), HASH_BITS
    )
    return TripleGraph(
        ids, checkpoint.rows.toDF(*POSITION_IDS, "copies"), checkpoint.count
    )


def build_term_transition(
    terms: DataFrame, triples: DataFrame, n_triples: int, variants: Sequence[str] = ()
) -> TransitionMatrix:
    """Build the transitions of ``terms (id, degree)`` via ``triples (s_id, p_id, o_id, copies)``.

    A third of the score a term sends to an occurrence returns to it as a self-loop, so only the
    other two positions need links. Each of the ``variants`` is a column in both tables, and is used
    instead of ``copies`` and ``degree`` to produce a separate weight column.
    """
    weight_sources = {name: (name, name) for name in variants} or {
        "weight": ("copies", "degree")
    }
    s, p, o = POSITION_IDS
    links = triples.select(
        F.stack(F.lit(3), s, p, o, p, s, o, o, s, p).alias("id", "a", "b"),
        *(
            F.col(copies_col).cast("double").alias(name)
            for name, (copies_col, _) in weight_sources.items()
        ),
    )
    nodes = terms.withColumns(
        {
            f"out_{name}": 3.0 * F.col(degree_col)
            for name, (_, degree_col) in weight_sources.items()
        }
    )
    n_links = LINKS_PER_TRIPLE * n_triples
    return TransitionMatrix(
        nodes, links, n_links, ("a", "b"), tuple(weight_sources), stay=1 / 3
    )


def propagate_to_triples(
    triples: DataFrame, state: SizedFrame, **values: Column
) -> DataFrame:
    """Sum degree-normalized values over the occurrences in each ``(s_id, p_id, o_id, copies)``."""
    shares = _divide_by_degree(state, values)
    degrees = state.rows.select("id", "degree")
    joined = lookup_each(
        triples, POSITION_IDS, shares, repetitive=["p_id"], degrees=degrees
    )
    return joined.select(*triples.columns, *_triple_total_columns(values))


def _divide_by_degree(state: SizedFrame, values: Mapping[str, Column]) -> SizedFrame:
    return state.project(
        "id", *((v / F.col("degree")).alias(n) for n, v in values.items())
    )


def _triple_total_columns(names: Iterable[str]) -> list[Column]:
    return [
        (
            F.col("copies")
            * (F.col(f"s_id_{n}") + F.col(f"p_id_{n}") + F.col(f"o_id_{n}"))
        ).alias(n)
        for n in names
    ]


def term_transitions(triples: DataFrame) -> DataFrame:
    """Return ``(from_term, to_term, probability)`` for one hop through a shared triple.

    Co-occurrence counts are symmetric, so each unordered pair of terms is aggregated only once.
    """
    df = with_copies(triples).select(*POSITIONS, "copies")
    terms = materialize(compute_degrees(df))
    with_degrees = join_term_attributes(df, terms)
    pair_cols = [
        name
        for pair in combinations(POSITIONS, 2)
        for p in pair
        for name in (p, f"{p}_degree")
    ]
    stacked = F.stack(F.lit(3), *pair_cols).alias("a", "a_degree", "b", "b_degree")
    pairs = (
        with_degrees.select(stacked, "copies")
        .filter(F.col("a") != F.col("b"))
        .groupBy(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"))
        .agg(
            (
                F.sum("copies")
                / (
                    3
                    * F.max(
                        F.when(F.col("a") < F.col("b"), F.col("a_degree")).otherwise(
                            F.col("b_degree")
                        )
                    )
                )
            ).alias("up"),
            (
                F.sum("copies")
                / (
                    3
                    * F.max(
                        F.when(F.col("a") < F.col("b"), F.col("b_degree")).otherwise(
                            F.col("a_degree")
                        )
                    )
                )
            ).alias("down"),
        )
    )
    transitions = pairs.select(
        F.stack(F.lit(2), "low", "high", "up", "high", "low", "down")
    )

    repeated_terms = build_incidence(
        df.filter(F.col("s").isin(F.col("p"), F.col("o")) | (F.col("p") == F.col("o")))
    ).groupBy("term")
    self_pair_counts = materialize(
        repeated_terms.agg(
            F.sum(
                F.col("copies") * F.col("positions") * (F.col("positions") - 1)
            ).alias("n")
        )
    )
    self_loops = terms.rows.join(
        with_join_hint(self_pair_counts), "term", "left"
    ).select(
        F.col("term").alias("from_term"),
        F.col("term").alias("to_term"),
        ((F.col("degree") + F.coalesce("n", F.lit(0))) / (3 * F.col("degree"))).alias(
            "probability"
        ),
    )
    return self_loops.union(transitions)
