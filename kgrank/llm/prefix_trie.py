"""Build a prefix trie of conversations and compute the prefix cache savings for each subtree.

A node is a distinct prefix of turns. Its 128-bit key is the XOR of the hashes of each turn and its
depth, so a conversation's keys are a cumulative XOR and no text is ever shuffled.

Subtree totals use a depth-band rollup. The trie is split into bands of fixed height, and each node
contributes its metrics only to ancestors in the same band. The band roots form a smaller trie whose
totals are computed recursively and then propagated to the band above each root. Row replication is
therefore bounded by the band height, and the number of rounds is logarithmic in the depth.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kgrank.plans.checkpoints import stage
from kgrank.plans.joins import lookup
from kgrank.plans.ordering import add_group_positions

_HASH_HALVES = ("high", "low")
_METRIC_COLUMNS = ("n_leaves", "saved_tokens")
_ROOT_KEY = bytes(16)
# Maximum number of bands of one conversation in a single window partition.
_BANDS_PER_STRETCH = 512
_IDS_PER_RUN_BITS = 12
_DIGESTS_PER_BATCH = 10_000


class PrefixTrie(NamedTuple):
    """The nodes of a prefix trie and the terminal node of each conversation.

    Attributes:
        nodes: One row per ``node`` key, with its ``parent`` key, ``depth`` and ``n_children``.
            ``n_convs`` counts the conversations with this prefix, ``conv_id`` is their minimum id,
            and ``parent_conv_id`` is the parent's minimum id. Two metrics cover the subtree,
            including the node itself: ``n_leaves`` counts the leaf nodes, and ``saved_tokens`` sums
            the code points in each node's last turn, multiplied by that node's ``n_convs - 1``.
        endings: Maps each ``conv_id`` to its terminal ``node``. Identical conversations share one.
    """

    nodes: DataFrame
    endings: DataFrame


def build_trie(
    turns: DataFrame, conversations: DataFrame | None = None, band_height: int = 8
) -> PrefixTrie:
    """Build a prefix trie from conversation rows ``(conv_id, turn, role, text)``.

    Turns are ordered by ``turn`` with nulls first, and ties are broken by a digest of role and
    text. Null roles and texts are treated as empty, texts are compared in full, and duplicate rows
    count as separate turns. Rows with a null ``conv_id`` are dropped and other columns are ignored.
    With no conversations the trie has no nodes, not even a root. No task needs to hold an entire
    conversation, or all conversations of a node, in memory.

    Args:
        conversations: A table of ``conv_id`` values to count at the root even if they have no turns.
        band_height: Larger values replicate more rows but need fewer rounds. The result is the same.
    """
    if band_height < 2:
        raise ValueError("A band must be at least two nodes high")
    numbered, max_depth = add_group_positions(
        _hash_turns(turns), "conv_id", ["turn", "digest"]
    )
    paths = stage(
        _with_ancestors(_steps(numbered, max_depth, band_height), band_height)
    ).rows

    candidates = paths.filter(F.col("is_last")).select("conv_id", "depth", "node")
    if conversations is not None:
        root_rows = conversations.select(
            F.col("conv_id").cast("long"), F.lit(0), F.lit(_ROOT_KEY)
        )
        candidates = candidates.union(root_rows.filter(F.col("conv_id").isNotNull()))
    terminals = stage(
        candidates.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    ).rows

    nodes = stage(_deduplicate_nodes(paths, terminals)).rows
    totals = _subtree_totals(nodes, paths, max_depth, band_height)
    return PrefixTrie(
        _with_parent_and_child_count(nodes).join(totals, "node"), terminals
    )


def describe_nodes(trie: PrefixTrie) -> DataFrame:
    """Return the statistics of each node, identified by its minimum ``conv_id`` and its depth.

    Returns ``(conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens,
    ends_sha256)``. ``ends_sha256`` hashes the sorted, comma-separated ids of the conversations that
    end at the node, or the empty string if there are none.
    """
    return trie.nodes.join(_hash_terminal_ids(trie.endings), "node", "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        *_METRIC_COLUMNS,
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def _hash_turns(turns: DataFrame) -> DataFrame:
    """Stage each turn as a digest of its role and text, along with the text length."""
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    content = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    hashed_turns = turns.filter(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"),
        "turn",
        F.unhex(F.sha2(content, 256)).alias("digest"),
        F.length(text).cast("long").alias("n_chars"),
    )
    return stage(hashed_turns).rows


def _steps(numbered: DataFrame, max_depth: int, band_height: int) -> DataFrame:
    """Convert each turn to a trie edge from its ``parent`` key to its ``node`` key.

    The cumulative XOR is computed within each segment (``stretch``) of a conversation, then
    combined with the XOR of all preceding segments.
    """
    segment_length = band_height * _BANDS_PER_STRETCH
    digest_halves = {
        "high": F.substring("digest", 1, 16),
        "low": F.substring("digest", 17, 16),
    }
    turns = numbered.select(
        "conv_id",
        "n_chars",
        (F.col("position") + 1).alias("depth"),
        (F.col("position") + 1 == F.col("size")).alias("is_last"),
        F.floor(F.col("position") / segment_length).alias("stretch"),
        *(
            F.xxhash64("position", digest_halves[half]).alias(half)
            for half in _HASH_HALVES
        ),
    )
    segment_window = Window.partitionBy("conv_id", "stretch").orderBy("depth")
    prefix_xor = {half: F.bit_xor(half).over(segment_window) for half in _HASH_HALVES}
    if max_depth > segment_length:
        segment_xors = turns.groupBy("conv_id", "stretch").agg(
            *(F.bit_xor(h).alias(h) for h in _HASH_HALVES)
        )
        conv_window = Window.partitionBy("conv_id").orderBy("stretch")
        prior_xors = [
            F.bit_xor(h).over(conv_window).bitwiseXOR(F.col(h)).alias(f"{h}_in")
            for h in _HASH_HALVES
        ]
        turns = turns.join(
            segment_xors.select("conv_id", "stretch", *prior_xors),
            ["conv_id", "stretch"],
        )
        prefix_xor = {
            half: prefix_xor[half].bitwiseXOR(F.col(f"{half}_in"))
            for half in _HASH_HALVES
        }
    return turns.select(
        "conv_id",
        "depth",
        "n_chars",
        "is_last",
        _key(*prefix_xor.values()).alias("node"),
        _key(
            *(prefix_xor[half].bitwiseXOR(F.col(half)) for half in _HASH_HALVES)
        ).alias("parent"),
    )


def _key(*halves: Column) -> Column:
    return F.unhex(F.concat(*(F.lpad(F.hex(half), 16, "0") for half in halves)))


def _with_ancestors(steps: DataFrame, band_height: int) -> DataFrame:
    """Replace ``parent`` with ``above``, the ancestors from the nearest band root to the parent."""
    band = F.floor((F.col("depth") - 1) / band_height)
    ancestors = F.collect_list("parent").over(
        Window.partitionBy("conv_id", band).orderBy("depth")
    )
    return steps.withColumn("above", ancestors).drop("parent")


def _deduplicate_nodes(paths: DataFrame, terminals: DataFrame) -> DataFrame:
    """Aggregate the edges to one row per node and compute the per-node metrics."""
    root_rows = terminals.select(
        "conv_id",
        F.lit(0).cast("long").alias("depth"),
        F.lit(0).cast("long").alias("n_chars"),
        (F.col("node") == _ROOT_KEY).alias("is_last"),
        F.lit(_ROOT_KEY).alias("node"),
        F.array().cast("array<binary>").alias("above"),
    )
    return (
        paths.unionByName(root_rows)
        .groupBy("node", "depth", "above")
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.count("*").alias("n_convs"),
            F.bool_and("is_last").cast("long").alias("n_leaves"),
            ((F.count("*") - 1) * F.max("n_chars")).alias("saved_tokens"),
        )
    )


def _subtree_totals(
    nodes: DataFrame, paths: DataFrame, max_depth: int, band_height: int
) -> DataFrame:
    """Sum the metrics of ``nodes (node, depth, above)`` over each node's subtree."""
    is_band_root = F.col("depth") % band_height == 0
    metric_sums = [F.sum(name).alias(name) for name in _METRIC_COLUMNS]
    band_root = F.when(is_band_root, F.col("node")).otherwise(F.get("above", 0))
    root_totals = nodes.groupBy(band_root.alias("node")).agg(*metric_sums)

    if max_depth >= band_height:
        coarse_edges = paths.filter(is_band_root).select(
            "conv_id",
            F.floor(F.col("depth") / band_height).alias("depth"),
            "node",
            F.get("above", 0).alias("parent"),
        )
        coarse_paths = stage(_with_ancestors(coarse_edges, band_height)).rows
        ancestry = coarse_paths.select("node", "depth", "above").distinct()
        # The trie root has no incoming edge, so it is unmatched in this join.
        joined = root_totals.join(ancestry, "node", "left").fillna({"depth": 0})
        coarse_nodes = stage(
            joined.withColumn("above", F.coalesce("above", F.array()))
        ).rows
        root_totals = _subtree_totals(
            coarse_nodes, coarse_paths, max_depth // band_height, band_height
        )

    roots = nodes.filter(is_band_root).select("node", "above").join(root_totals, "node")
    sources = nodes.filter(~is_band_root).select(*roots.columns).union(roots)
    # Skip the first ancestor: it is a band root, whose total is already final.
    targets = F.concat(F.slice("above", 2, band_height), F.array("node"))
    return (
        sources.select(F.explode(targets).alias("node"), *_METRIC_COLUMNS)
        .groupBy("node")
        .agg(*metric_sums)
    )


def _with_parent_and_child_count(nodes: DataFrame) -> DataFrame:
    """Add each node's ``parent``, ``parent_conv_id`` and ``n_children``."""
    parent = F.try_element_at("above", F.lit(-1)).alias("parent")
    with_parent = nodes.select("node", parent, "depth", "conv_id", "n_convs")
    # A parent with a single conversation has the same conv_id as its child, so it needs no lookup.
    shared_parents = (
        nodes.filter(F.col("n_convs") > 1)
        .select("node", "conv_id")
        .toDF("parent", "first")
    )
    joined = lookup(
        with_parent, stage(shared_parents), ["parent"], "left", keys_from=with_parent
    )
    child_counts = with_parent.groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children")
    )
    return joined.join(child_counts, "node", "left").select(
        *with_parent.columns,
        F.when(F.col("depth") > 0, F.coalesce("first", "conv_id")).alias(
            "parent_conv_id"
        ),
        F.coalesce("n_children", F.lit(0)).alias("n_children"),
    )


def _hash_terminal_ids(terminals: DataFrame) -> DataFrame:
    """Return ``(node, ends_sha256)`` without loading all of a node's ids into memory.

    Ids are chunked by range, and the chunks are sorted and serialized in parallel. SHA-256 is
    sequential, so each node's chunks are then streamed through a single hash in order.
    """

    def iter_digests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[dict[str, bytes | str]]:
        rows = (
            row
            for b in batches
            for row in zip(b["node"].to_pylist(), b["ids"].to_pylist())
        )
        for node, chunks in groupby(rows, key=itemgetter(0)):
            digest = sha256()
            for index, (_, ids) in enumerate(chunks):
                digest.update(f"{',' if index else ''}{ids}".encode())
            yield {"node": node, "ends_sha256": digest.hexdigest()}

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests = iter_digests(batches)
        while output_rows := list(islice(digests, _DIGESTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(output_rows)

    ids = F.array_join(
        F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
    )
    chunk_id = F.shiftright("conv_id", _IDS_PER_RUN_BITS).alias("run")
    chunks = terminals.groupBy("node", chunk_id).agg(ids.alias("ids"))
    sorted_chunks = chunks.repartition("node").sortWithinPartitions("node", "run")
    return sorted_chunks.mapInArrow(hash_partition, "node binary, ends_sha256 string")
