"""Connected components, used to find disconnected subgraphs and to group aliases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kgrank.functions.terms import (
    POSITIONS,
    STANDARD_VOCABULARY,
    Vocabulary,
    is_complete_triple,
    is_literal,
)
from kgrank.operators.term_ids import assign_term_ids
from kgrank.operators.triples import join_term_attributes, with_copies
from kgrank.plans.checkpoints import SizedFrame, materialize, stage
from kgrank.plans.joins import (
    BloomFilter,
    fits_broadcast,
    with_join_hint,
    lookup,
    lookup_each,
)


def find_link_components(
    triples: DataFrame, vocabulary: Vocabulary = STANDARD_VOCABULARY
) -> DataFrame:
    """Return ``(term, component, n_members)`` for all non-literal subjects and objects.

    Type triples are not treated as edges because they would connect almost the entire graph.
    """
    complete = triples.filter(is_complete_triple())
    nodes = complete.select(F.explode(F.array("s", "o")).alias("term")).filter(
        ~is_literal("term")
    )
    links = complete.filter(~is_literal("s") & ~is_literal("o")).filter(
        F.col("p") != vocabulary.type
    )
    return find_term_components(nodes, links)


def find_alias_groups(
    triples: DataFrame, vocabulary: Vocabulary = STANDARD_VOCABULARY
) -> DataFrame:
    """Return ``(alias, term, n_names)``, mapping each alias to the smallest term in its group."""
    same_as_triples = triples.filter(F.col("p") == vocabulary.same_as).filter(
        ~is_literal("s") & ~is_literal("o")
    )
    links = materialize(same_as_triples.select("s", "o")).rows
    groups = find_term_components(
        links.select(F.explode(F.array("s", "o")).alias("term")), links
    )
    return groups.toDF("alias", "term", "n_names")


def merge_aliases(
    triples: DataFrame,
    aliases: SizedFrame,
    vocabulary: Vocabulary = STANDARD_VOCABULARY,
) -> DataFrame:
    """Replace aliases with canonical terms and drop same-as triples; return ``(s, p, o, copies)``.

    If the alias table is too large to broadcast, a Bloom filter limits the shuffle to triples that
    may contain an alias. Those are staged so that reusing the result does not recompute the joins.
    """
    facts = with_copies(triples).filter(F.col("p") != vocabulary.same_as)
    alias_map = aliases.project("alias", "term")
    if fits_broadcast(alias_map):
        return _replace_aliases(facts, alias_map)
    alias_map = materialize(alias_map.rows.filter(F.col("alias") != F.col("term")))
    candidates, unmatched = BloomFilter(alias_map.project("alias")).split(
        facts, *([c] for c in POSITIONS)
    )
    return stage(_replace_aliases(candidates, alias_map)).rows.union(
        unmatched.select(*POSITIONS, "copies")
    )


def _replace_aliases(facts: DataFrame, alias_map: SizedFrame) -> DataFrame:
    joined = join_term_attributes(facts, alias_map, "left")
    return joined.select(
        *(F.coalesce(f"{c}_term", c).alias(c) for c in POSITIONS), "copies"
    )


def find_term_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Label each node ``term`` with the smallest term connected to it by the links ``(s, o)``."""
    ids = assign_term_ids(nodes.distinct())
    roots = connected_components(
        ids.encode(links, ["s", "o"]).select(
            F.col("s_id").alias("a"), F.col("o_id").alias("b")
        )
    )
    terms_with_roots = ids.terms.rows.join(with_join_hint(roots), "id", "left")
    members = materialize(
        terms_with_roots.select("term", F.coalesce("root", "id").alias("root"))
    ).rows
    components = members.groupBy("root").agg(
        F.min("term").alias("component"), F.count("*").alias("n_members")
    )
    labelled = lookup(members, materialize(components), ["root"], keys_from=members)
    return labelled.select("term", "component", "n_members")


def connected_components(edges: DataFrame) -> SizedFrame:
    """Return ``(id, root)`` for the endpoints of the edges ``(a, b)``, where ``a != b``.

    Two nodes share a root, which is an id in their component, if and only if they are connected.
    Randomized contraction is applied until no edges remain (Bögeholz, Brand and Todor, In-database
    connected component analysis, 2020). Each randomized iteration shrinks the graph by a constant
    factor, so even a long chain converges in a logarithmic number of iterations.
    """
    remaining = stage(_to_undirected_edges(edges, "a", "b"))
    levels = []
    while remaining.count:
        levels.append(_pick_roots(remaining.rows, seed=len(levels)))
        relabelled = lookup_each(remaining.rows, ["a", "b"], levels[-1])
        previous = remaining
        remaining = stage(_to_undirected_edges(relabelled, "a_root", "b_root"))
        previous.release()

    roots = (
        levels.pop()
        if levels
        else remaining.with_rows(remaining.rows.toDF("id", "root"))
    )
    for level in reversed(levels):
        roots = _compose_root_maps(level, roots)
    return roots


def _to_undirected_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    ordered = edges.select(
        F.least(src_col, dst_col).alias("a"), F.greatest(src_col, dst_col).alias("b")
    )
    return ordered.filter(F.col("a") != F.col("b")).distinct()


def _pick_roots(edges: DataFrame, seed: int) -> SizedFrame:
    """Map each node to the minimum of itself and its neighbours, then apply one pointer jump.

    The ordering alternates between iterations: id order collapses star subgraphs in one step, and
    random order shortens chains.
    """

    def sort_key(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col) if seed % 2 else F.col(node_col)

    min_endpoint = F.when(sort_key("a") < sort_key("b"), F.col("a")).otherwise(
        F.col("b")
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("id"), min_endpoint.alias("candidate")
    )
    min_candidate = F.min_by("candidate", sort_key("candidate")).alias("root")
    parents = materialize(candidates.groupBy("id").agg(min_candidate))
    return _compose_root_maps(parents, parents)


def _compose_root_maps(first: SizedFrame, second: SizedFrame) -> SizedFrame:
    """Compose two ``(id, root)`` mappings, leaving roots missing from ``second`` unchanged."""
    next_roots = second.project(
        F.col("id").alias("root"), F.col("root").alias("onward")
    )
    joined = lookup(first.rows, next_roots, ["root"], "left", keys_from=first.rows)
    composed = joined.select("id", F.coalesce("onward", "root").alias("root"))
    return (
        first.with_rows(composed)
        if fits_broadcast(next_roots)
        else materialize(composed)
    )
