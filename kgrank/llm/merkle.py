"""A corpus manifest stored as a persistent Merkle tree with structural sharing between versions.

Every row is a leaf. Each source's leaves are hashed with a fan-out of 16 into a *subroot*, and the
subroots are hashed the same way into the *root*. Nodes are content-addressed and store the digests
of their ``children`` as one concatenated string, so a root digest identifies a version of the tree.

Nodes are stored in aligned two-level *blocks*. Each leaf block also stores the path from its top
node to the root. Edits use path copying: one task copies the leaf's ancestors within the block and
continues along the stored path to a new root. Versions therefore never need to be grouped on their
common upper nodes, and proofs are never shuffled. Copied nodes reference unchanged ones by digest.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kgrank.plans.checkpoints import stage, stage_result
from kgrank.plans.joins import lookup
from kgrank.plans.ordering import add_row_numbers, add_group_positions
from kgrank.session import get_shuffle_partitions
from kgrank.sources.files import publishing, read_manifest, write_manifest

# The columns hashed into each leaf, in order.
LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_FAN_OUT_BITS = 4
_FAN_OUT = 2**_FAN_OUT_BITS
_BLOCK_LEVELS = 2
_BLOCK_BITS = _BLOCK_LEVELS * _FAN_OUT_BITS
_DIGEST_CHARS = 64
# A path lists, bottom-up, each ancestor's child digests and the index of the child on the path.
_PATH_TYPE = "array<struct<children: string, slot: int>>"


class Manifest(NamedTuple):
    """The base version of a Merkle tree.

    Attributes:
        root: The root digest of the corpus, or None if the corpus is empty.
        fields: The columns hashed into each leaf.
        leaves: ``(doc_id, leaf, tree, position)``, where ``tree`` is the source's key.
        blocks: ``(tree, block, levels, upper, subroot)``. ``levels`` holds the children of each
            node in the block, and ``upper`` is the path from the block's top node to the root.
    """

    root: str | None
    fields: Sequence[str]
    leaves: DataFrame
    blocks: DataFrame


def build_manifest(docs: DataFrame, fields: Sequence[str] = LEAF_FIELDS) -> Manifest:
    """Build a Merkle tree over ``docs``, which must have ``doc_id`` and ``source`` columns.

    A leaf is the SHA-256 of its ``fields``, each encoded as ``-`` if null, and otherwise as its
    byte length, a colon and its full value. Other columns are ignored. A parent is the SHA-256 of
    its children's hex digests, even if it has only one child. However, a source's only leaf is also
    its subroot, and a single subroot is also the root. Sources are sorted bytewise and leaves by
    ``doc_id``, both with nulls first; ties are broken by leaf digest, and duplicate rows become
    separate leaves. Empty input has no root. Texts are read once, and no task holds a whole source.
    """
    # A non-null key with the same sort order as the source column.
    tree_key = F.coalesce(
        F.concat(F.lit(":"), docs["source"].cast("string")), F.lit("")
    )
    leaf = _leaf_digest([docs[name] for name in fields])
    hashed = stage(
        docs.select(
            docs["doc_id"].cast("long"), leaf.alias("leaf"), tree_key.alias("tree")
        )
    )
    leaves, max_tree_size = add_group_positions(hashed.rows, "tree", ["doc_id", "leaf"])
    hashed.release()

    blocks = stage_result(
        _build_leaf_blocks, leaves.withColumnRenamed("leaf", "digest"), max_tree_size
    ).rows
    root_children = F.try_element_at("upper", F.lit(-1))["children"]
    root_row = blocks.select(F.coalesce(F.sha2(root_children, 256), "subroot")).first()
    return Manifest(
        root_row and root_row[0], tuple(fields), leaves.drop("size"), blocks
    )


def fork_versions(manifest: Manifest, edits: DataFrame) -> DataFrame:
    """Compute an inclusion proof for every leaf, and fork a separate tree version for each edit.

    ``edits`` has ``before`` and ``after`` struct columns containing the manifest's fields. An edit
    applies to every leaf that matches its ``before`` row, and is ignored if none does. Identical
    edits are deduplicated, different edits to the same row each produce a version, and a null
    struct is treated as a row of nulls.

    Returns:
        One row per leaf and version: ``doc_id``; the ``leaf``, ``subroot``, ``root`` and proof
        ``path`` in the base version; ``folded_root``, the root recomputed from the current leaf
        along that path; ``verified``, whether it equals the base root; and ``copies``, the
        version's new ``(digest, children)`` nodes, bottom-up, which is empty for an unchanged leaf.
    """
    old_digest = _leaf_digest([edits["before"][name] for name in manifest.fields])
    new_digest = _leaf_digest([edits["after"][name] for name in manifest.fields])
    changes = edits.select(
        old_digest.alias("leaf"), new_digest.alias("edited")
    ).distinct()
    leaves = lookup(
        manifest.leaves, stage(changes), ["leaf"], "left", keys_from=manifest.leaves
    )

    # An explicit partition count stops Spark from coalescing these small but CPU-heavy partitions.
    num_partitions = get_shuffle_partitions(leaves.sparkSession)
    join_keys = ["tree", "block"]
    leaves = leaves.withColumn("block", F.shiftright("position", _BLOCK_BITS))
    blocks = manifest.blocks.repartition(num_partitions, *join_keys).hint("merge")
    joined = leaves.repartition(num_partitions, *join_keys).join(blocks, join_keys)

    inner_path = _path_in_block(F.col("levels"), F.col("position"))
    with_leaf_digest = joined.withColumns(
        {"inner": inner_path, "digests": F.array(F.coalesce("edited", "leaf"))}
    )
    with_block_digests = with_leaf_digest.withColumn(
        "digests", _extend_path_digests(F.col("digests"), F.col("inner"))
    )
    with_all_digests = with_block_digests.withColumn(
        "digests", _extend_path_digests(F.col("digests"), F.col("upper"))
    )

    def copy_node(step: Column, level: Column) -> Column:
        children = _replace_child_digest(step, F.get("digests", level))
        return F.struct(
            F.get("digests", level + 1).alias("digest"), children.alias("children")
        )

    root = F.lit(manifest.root).cast("string")
    recomputed_root = F.element_at("digests", -1)
    changed_path = F.when(F.col("edited") != F.col("leaf"), F.col("path")).otherwise(
        _empty_path()
    )
    return with_all_digests.withColumn("path", F.concat("inner", "upper")).select(
        "doc_id",
        "leaf",
        "subroot",
        root.alias("root"),
        "path",
        recomputed_root.alias("folded_root"),
        (recomputed_root == root).alias("verified"),
        F.transform(changed_path, copy_node).alias("copies"),
    )


def audit_edits(docs: DataFrame, edits: DataFrame) -> DataFrame:
    """Build a manifest and check whether each row still verifies against it after the edits.

    Returns ``(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified)``. ``proof_sha256``
    hashes the sibling digests on the leaf's path, concatenated bottom-up and from left to right.
    """
    siblings = F.transform("path", lambda step: _replace_child_digest(step, F.lit("")))
    proof_digest = F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256")
    versions = fork_versions(build_manifest(docs), edits)
    return versions.select(
        "doc_id", "leaf", "subroot", "root", proof_digest, "folded_root", "verified"
    )


def get_shared_nodes(manifest: Manifest) -> DataFrame:
    """Return the base version's internal nodes ``(digest, children)``, which all versions share."""
    children = F.explode(F.concat(F.flatten("levels"), "upper.children")).alias(
        "children"
    )
    distinct_nodes = manifest.blocks.select(children).distinct()
    return distinct_nodes.select(F.sha2("children", 256).alias("digest"), "children")


def save_manifest(manifest: Manifest, directory: str) -> None:
    """Save a manifest so that edits can be verified without the original corpus."""
    spark = manifest.leaves.sparkSession
    with publishing(spark, directory) as staging_dir:
        manifest.leaves.write.parquet(f"{staging_dir}/leaves")
        manifest.blocks.write.parquet(f"{staging_dir}/blocks")
        write_manifest(
            spark, staging_dir, {"root": manifest.root, "fields": manifest.fields}
        )


def load_manifest(spark: SparkSession, directory: str) -> Manifest:
    """Load a manifest written by ``save_manifest``."""
    tables = {
        name: spark.read.parquet(f"{directory}/{name}") for name in ("leaves", "blocks")
    }
    return Manifest(**read_manifest(spark, directory), **tables)


def _leaf_digest(values: Sequence[Column]) -> Column:
    strings = [value.cast("string") for value in values]
    length_prefixed = [
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        for text in strings
    ]
    return F.sha2(
        F.concat(*(F.coalesce(field, F.lit("-")) for field in length_prefixed)), 256
    )


def _build_leaf_blocks(leaves: DataFrame, largest: int) -> DataFrame:
    """Build the per-source trees and the subroot tree, then propagate paths to the leaf blocks."""
    tiers = _build_tiers(leaves, largest)
    tier_subroots = (
        tier.filter(F.col("n_blocks") == 1).select("tree", "digest") for tier in tiers
    )
    # Materialize the subroot tree's key, because Spark does not use a literal as a join key.
    keyed_subroots = (
        reduce(DataFrame.union, tier_subroots)
        .toDF("source", "subroot")
        .withColumn("tree", F.lit(""))
    )
    subroots = add_row_numbers(keyed_subroots, "position", order_by=["source"])

    nodes = subroots.rows.withColumns(
        {"digest": F.col("subroot"), "size": F.lit(subroots.count)}
    )
    upper_tiers = _build_tiers(nodes, subroots.count)
    subroot_blocks = _propagate_paths_down(
        upper_tiers, upper_tiers[-1].select("tree", _empty_path().alias("upper"))
    )
    subroot_paths = _attach_upper_paths(subroots.rows, subroot_blocks).drop("tree")
    return _propagate_paths_down(
        tiers, subroot_paths.withColumnRenamed("source", "tree")
    )


def _build_tiers(nodes: DataFrame, largest: int) -> list[DataFrame]:
    """Group ``(tree, position, size, digest)`` nodes into blocks, recursing on the block digests.

    Returns the tiers bottom-up, each as ``(tree, block, n_blocks, levels, digest)``.
    """

    def concat_siblings(digests: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(digests), F.lit(_FAN_OUT))
        return F.transform(
            starts, lambda start: F.array_join(F.slice(digests, start, _FAN_OUT), "")
        )

    grouped = nodes.groupBy(
        "tree", "size", F.shiftright("position", _BLOCK_BITS).alias("block")
    )
    ordered_digests = F.sort_array(F.collect_list(F.struct("position", "digest")))[
        "digest"
    ]
    blocks = grouped.agg(ordered_digests.alias("digests"))
    for level in range(_BLOCK_LEVELS):
        # Stop adding levels once a tree has been reduced to a single node.
        sibling_groups = F.when(
            F.col("size") > _FAN_OUT**level, concat_siblings(F.col("digests"))
        )
        parents = F.transform(f"runs_{level}", lambda siblings: F.sha2(siblings, 256))
        blocks = blocks.withColumn(f"runs_{level}", sibling_groups)
        blocks = blocks.withColumn("digests", F.coalesce(parents, "digests"))
    tier = stage(
        blocks.select(
            "tree",
            "block",
            (F.shiftright(F.col("size") - 1, _BLOCK_BITS) + 1).alias("n_blocks"),
            F.array_compact(
                F.array(*(f"runs_{n}" for n in range(_BLOCK_LEVELS)))
            ).alias("levels"),
            F.get("digests", 0).alias("digest"),
        )
    ).rows
    if largest <= 2**_BLOCK_BITS:
        return [tier]
    block_digests = tier.filter(F.col("n_blocks") > 1).select(
        "tree", "block", "n_blocks", "digest"
    )
    next_tier_nodes = block_digests.toDF("tree", "position", "size", "digest")
    return [tier, *_build_tiers(next_tier_nodes, ((largest - 1) >> _BLOCK_BITS) + 1)]


def _propagate_paths_down(
    tiers: Sequence[DataFrame], top_paths: DataFrame
) -> DataFrame:
    """Propagate ``upper`` paths from the top of each tree down to the lowest tier, and return it.

    Any columns of ``top_paths`` besides ``tree`` and ``upper`` are passed through unchanged.
    """
    parent_blocks = None
    for tier in reversed(tiers):
        is_top = F.col("n_blocks") == 1
        columns = ("tree", "block", "levels")
        blocks = tier.filter(is_top).select(*columns).join(top_paths, "tree")
        if parent_blocks is not None:
            child_blocks = tier.filter(~is_top).select(
                *columns, F.col("block").alias("position")
            )
            blocks = blocks.unionByName(
                _attach_upper_paths(child_blocks, parent_blocks)
            )
        parent_blocks = blocks
    return parent_blocks


def _attach_upper_paths(nodes: DataFrame, blocks: DataFrame) -> DataFrame:
    """Join nodes to their parent ``blocks``, replacing ``position`` with the ``upper`` path."""
    parent_blocks = blocks.withColumnsRenamed(
        {"block": "holder", "levels": "holder_levels"}
    )
    keyed_nodes = nodes.withColumn("holder", F.shiftright("position", _BLOCK_BITS))
    upper_path = F.concat(
        _path_in_block(F.col("holder_levels"), F.col("position")), "upper"
    )
    joined = keyed_nodes.join(parent_blocks, ["tree", "holder"]).withColumn(
        "upper", upper_path
    )
    return joined.drop("holder", "holder_levels", "position")


def _path_in_block(levels: Column, position: Column) -> Column:
    offset = position.bitwiseAND(2**_BLOCK_BITS - 1).cast("int")
    steps = []
    for level in range(_BLOCK_LEVELS):
        node_index = F.shiftright(offset, level * _FAN_OUT_BITS)
        children = F.get(F.get(levels, level), F.shiftright(node_index, _FAN_OUT_BITS))
        steps.append(
            F.struct(children.alias("children"), (node_index % _FAN_OUT).alias("slot"))
        )
    return F.slice(F.array(*steps), 1, F.size(levels))


def _extend_path_digests(digests: Column, path: Column) -> Column:
    """Append the recomputed digest of each ancestor along ``path`` to ``digests``."""

    def append_parent_digest(acc: Column, step: Column) -> Column:
        return F.array_append(
            acc, F.sha2(_replace_child_digest(step, F.element_at(acc, -1)), 256)
        )

    return F.aggregate(path, digests.cast("array<string>"), append_parent_digest)


def _replace_child_digest(step: Column, digest: Column) -> Column:
    return F.overlay(
        step["children"], digest, step["slot"] * _DIGEST_CHARS + 1, _DIGEST_CHARS
    )


def _empty_path() -> Column:
    return F.array().cast(_PATH_TYPE)
