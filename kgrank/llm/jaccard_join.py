"""Exact Jaccard self-join on word shingles using parity sketches, returning connected components.

1. Texts with identical word sequences are deduplicated.
2. Sketches are joined on their prefix blocks, per size band. Any two matching texts share one.
3. Texts that share a block go into a *candidate bucket* (the ``hood`` column), keyed by the first
   of them. A bucket holds each text once, however many blocks they share, and candidate pairs are
   never materialized.
4. A *tile* is a size-bounded partition of a bucket. Its folded sketches are compared by Hamming
   distance, and only texts with a candidate match in the tile go on to verification, which emits
   just enough edges to connect each component.
5. A bucket split across several tiles gets a second pass, which compares only the texts outside
   its largest component against the rest. A huge group of near duplicates thus takes linear work.

A sketch has 2^64 bits, and each shingle flips the bit indexed by its hash. It is stored as the
sorted positions of its set bits. Shingles that two sets share cancel in the XOR of their sketches,
so the Hamming distance is at most the size of the symmetric difference. This gives two filters:

- Pigeonhole filter: when split into blocks, two sketches differ in at most that many blocks.
- Hamming filter: XOR-folding sketches to a few bits per shingle never increases their distance.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from kgrank.llm.documents import SCHEMAS, with_row_keys, document_join_condition, texts
from kgrank.llm.text_arrays import (
    HASH_MULTIPLIER,
    Columns,
    KeyHashTable,
    TokenizedTexts,
    hash_windows,
    map_texts,
    collect_most_frequent,
    sizes_to_offsets,
    split_words,
)
from kgrank.operators.components import connected_components
from kgrank.plans.checkpoints import Checkpoint, SizedFrame, stage
from kgrank.plans.joins import with_join_hint, lookup
from kgrank.session import get_shuffle_partitions

_FOLDED_BITS_PER_SHINGLE = 8
# Extra blocks make it unlikely that all shingles of a small set fall into the same block.
_SPARE_BLOCKS = 16

# Estimated overhead per text in a tile, excluding its content. This caps the texts per tile.
_TEXT_OVERHEAD_BYTES = 1024
_MIN_FAIR_TILE_BYTES = 2**18
# Block frequencies are estimated from a 1-in-N sample of texts. This affects cost, never results.
_SAMPLING_STRIDE = 32
_MAX_COMMON_BLOCKS = 1_000_000


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents transitively at 80% Jaccard similarity of their five-word shingle sets.

    Returns ``(doc_id, n_shingles, component_id, component_size, kept)``.
    """
    docs = spark.read.schema(SCHEMAS["documents"]).parquet(
        f"{data_dir}/documents.parquet"
    )
    return find_similarity_components(docs).drop("text_hash")


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if the Jaccard similarity of their word shingles is at least ``percent``%."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word, and the percentage must lie between 1 and 100"
            )

    def max_difference(
        self, size: int, other_size: int | np.ndarray
    ) -> int | np.ndarray:
        """Return the largest symmetric difference at which sets of these sizes still match."""
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)

    def bands(self, size: int) -> Iterator[tuple[int, int]]:
        """Yield each size band in which a set can have a match, with its maximum difference.

        Band ``b`` covers sizes up to ``2**b``. A pair is compared in the band of its larger set.
        """
        if size:
            max_size = size * 100 // self.percent
            for band in range((size - 1).bit_length(), (max_size - 1).bit_length() + 1):
                yield band, self.max_difference(size, min(max_size, 2**band))


DEFAULT_SIMILARITY = SimilarityConfig(shingle_words=5, percent=80)


class BlockRanking:
    """Global block order for prefix filtering: rare before common, dense before sparse, empty last.

    If two sketches differ in at most ``d`` blocks, the first block on which they agree is among
    the first ``d + 1`` of both. That holds for any order, so the ranking affects only the cost.
    """

    def __init__(
        self, common_signatures: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> None:
        self._common = KeyHashTable(common_signatures)
        self._counts = np.append(counts, 0)
        self._labels = labels

    def choose(
        self, sketch: np.ndarray, similarity: SimilarityConfig
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a sketch's prefix blocks: signatures of the rare ones, labels of the common ones."""
        rare_signatures = [np.empty(0, np.int64)]
        labels = [np.empty(0, np.int64)]
        for band, max_diff in similarity.bands(len(sketch)):
            signatures, bit_counts = compute_block_signatures(sketch, band, similarity)
            indices = self._common.find(signatures)
            prefix = np.lexsort((-bit_counts, self._counts[indices], bit_counts == 0))[
                : max_diff + 1
            ]
            indices = indices[prefix]
            rare_signatures.append(signatures[prefix[indices < 0]])
            labels.append(self._labels[indices[indices >= 0]])
        return np.concatenate(rare_signatures), np.unique(np.concatenate(labels))


def sketch_texts(
    words: TokenizedTexts, similarity: SimilarityConfig
) -> list[np.ndarray]:
    """Compute each text's sketch. A text shorter than a shingle is treated as a single shingle."""
    hashes = words.hashes()
    width = similarity.shingle_words
    shingle_hashes = hash_windows(hashes, width)
    sketches = []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start < width:
            sketches.append(hash_windows(hashes[start:end], max(1, end - start)))
        else:
            bits = np.sort(shingle_hashes[start : end - width + 1])
            sketches.append(bits[np.append(True, bits[1:] != bits[:-1])])
    return sketches


def compute_block_signatures(
    sketch: np.ndarray, band: int, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return each block's signature (a hash of its band, index and bits) and set-bit count."""
    n_blocks = 2 * similarity.max_difference(2**band, 2**band) + _SPARE_BLOCKS
    blocks = ((sketch >> 32) * np.uint64(n_blocks)) >> 32
    bit_counts = np.bincount(blocks.view(np.int64), minlength=n_blocks)
    parity = np.append(np.uint64(0), np.bitwise_xor.accumulate(sketch))[
        sizes_to_offsets(bit_counts)
    ]
    block_ids = np.arange(band << 40, (band << 40) + n_blocks, dtype=np.uint64)
    return ((parity[1:] ^ parity[:-1]) + block_ids * HASH_MULTIPLIER).view(
        np.int64
    ), bit_counts


def fold_sketches(sketches: Sequence[np.ndarray]) -> np.ndarray:
    """XOR-fold sketches into a matrix of 64-bit words, with one row per sketch."""
    sizes = [len(sketch) for sketch in sketches]
    width = max(sizes) * _FOLDED_BITS_PER_SHINGLE // 64 + 1
    bits = ((np.concatenate(sketches) >> 32) * np.uint64(64 * width)) >> 32
    flat_indices = np.repeat(np.arange(len(sizes)) * width, sizes) + (bits >> 6).view(
        np.int64
    )
    folded = np.zeros(len(sizes) * width, np.uint64)
    np.bitwise_xor.at(folded, flat_indices, np.uint64(1) << (bits & 63))
    return folded.reshape(len(sizes), width)


def fold_alone(sketch: np.ndarray) -> np.ndarray:
    """XOR-fold one sketch into a power-of-two number of 64-bit words, so it can be halved again."""
    width = 1 << (len(sketch) * _FOLDED_BITS_PER_SHINGLE // 64).bit_length()
    bits = sketch >> 32
    folded = np.zeros(width, np.uint64)
    np.bitwise_xor.at(
        folded, (bits >> 6).view(np.int64) % width, np.uint64(1) << (bits & 63)
    )
    return folded


def has_candidate_match(
    folded: Sequence[np.ndarray],
    sizes: np.ndarray,
    labels: np.ndarray,
    similarity: SimilarityConfig,
) -> np.ndarray:
    """Return a mask of the sketches that pass the Hamming filter against one with another label.

    ``folded`` holds outputs of ``fold_alone``. Each pair is compared at the narrower of its widths.
    """
    widths = np.array(list(map(len, folded)))
    has_match = np.zeros(len(folded), bool)
    for width in np.unique(widths):
        members = np.flatnonzero(widths >= width)
        refolded = np.array(
            [np.bitwise_xor.reduce(folded[m].reshape(-1, width)) for m in members]
        )
        member_sizes = sizes[members]
        member_labels = labels[members]
        matched = has_match[members]
        pending = np.ones(len(members), bool)
        for i in np.flatnonzero(widths[members] == width):
            pending[i] = False
            to_compare = pending & ~matched if matched[i] else pending
            others = np.flatnonzero(to_compare & (member_labels != member_labels[i]))
            distances = np.bitwise_count(refolded[others] ^ refolded[i]).sum(
                axis=1, dtype=np.int64
            )
            max_distances = similarity.max_difference(
                member_sizes[i], member_sizes[others]
            )
            if len(candidates := others[distances <= max_distances]):
                matched[i] = matched[candidates] = True
        has_match[members] = matched
    return has_match


def cluster_texts(
    words: TokenizedTexts, labels: np.ndarray, similarity: SimilarityConfig
) -> np.ndarray:
    """Cluster texts connected by matches or equal labels, giving each cluster its smallest label.

    Pairs that are already connected are skipped. Only pairs that pass the Hamming filter are
    verified, by exact Jaccard similarity on the shingle text.
    """
    sketches = sketch_texts(words, similarity)
    sizes = np.array(list(map(len, sketches)))
    folded = fold_sketches(sketches)
    labels = labels.copy()
    for i in range(len(labels) - 1):
        others = i + 1 + np.flatnonzero(labels[i + 1 :] != labels[i])
        distances = np.bitwise_count(folded[others] ^ folded[i]).sum(
            axis=1, dtype=np.int64
        )
        candidates = others[
            distances <= similarity.max_difference(sizes[i], sizes[others])
        ]
        shingles_i = _shingles(words, i, similarity) if len(candidates) else set()
        for j in candidates:
            if labels[j] != labels[i]:
                shingles_j = _shingles(words, j, similarity)
                overlap = len(shingles_i & shingles_j)
                if 100 * overlap >= similarity.percent * (
                    len(shingles_i) + len(shingles_j) - overlap
                ):
                    min_label, max_label = sorted((labels[i], labels[j]))
                    labels[labels == max_label] = min_label
    return labels


def _shingles(
    words: TokenizedTexts, text: int, similarity: SimilarityConfig
) -> set[bytes]:
    starts = words.starts[words.bounds[text] : words.bounds[text + 1] + 1]
    content = words.data[starts[0] : starts[-1]].tobytes()
    offsets = (starts - starts[0]).tolist()
    width = min(similarity.shingle_words, len(offsets) - 1)
    return {content[start:end] for start, end in zip(offsets, offsets[width:])}


def find_similarity_components(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    tile_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Find the connected components of the document similarity graph.

    Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than a shingle is
    treated as a single shingle. A null or blank text has no shingles and matches nothing, not even
    a duplicate of its own row. Texts are never truncated, and empty input returns an empty result.
    A task holds at most about twice ``tile_bytes`` of text.

    Returns:
        One row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the component's
        smallest id, null only if all are), ``component_size``, ``kept`` (true for exactly one row
        per component, which has that id), and ``text_hash``.
    """
    profiles = _build_profiles(docs, similarity)
    nodes = profiles.rows.drop("rare", "common")
    duplicates = _find_exact_duplicates(nodes)
    members = _build_candidate_buckets(
        profiles.rows.join(with_join_hint(duplicates), "node", "anti")
    )
    bucketed_nodes = nodes.join(members.rows.select("node").distinct(), "node").drop(
        "digest"
    )
    candidates = stage(bucketed_nodes, weight=F.coalesce(F.sum("weight"), F.lit(0)))
    contents = _fetch_candidate_texts(docs, candidates, similarity)

    # Also cap tiles at the average size of a shuffle partition, to balance the load across tasks.
    bytes_per_task = candidates.metrics["weight"] // get_shuffle_partitions(
        docs.sparkSession
    )
    tile_bytes = min(tile_bytes, max(bytes_per_task, _MIN_FAIR_TILE_BYTES))
    buckets = _with_bucket_splits(members.rows, candidates, tile_bytes)
    edges = _link_tiles(
        _build_first_pass_tiles(buckets.rows), contents.rows, similarity
    )
    roots = connected_components(edges.union(duplicates.rows))
    if buckets.metrics["split"]:
        split_buckets = _with_root(buckets.rows.filter(F.col("parts") > 1), roots)
        edges = stage(
            _link_tiles(
                _build_second_pass_tiles(split_buckets, tile_bytes),
                contents.rows,
                similarity,
            )
        )
        if edges.count:
            roots = connected_components(edges.rows.union(roots.rows))

    clustered = stage(
        _with_root(nodes.select("node", "doc_id", "text_hash", "n_shingles"), roots)
    )
    for checkpoint in (profiles, duplicates, members, candidates, contents, buckets):
        checkpoint.release()
    return _assign_component_ids(clustered.rows)


def _rank_blocks(docs: DataFrame, similarity: SimilarityConfig) -> BlockRanking:
    """Find the common blocks in a sample, and label each with the smallest hash of its texts."""

    def iter_band_signatures(sketch: np.ndarray) -> Iterator[np.ndarray]:
        yield np.empty(0, np.int64)
        for band, _ in similarity.bands(len(sketch)):
            yield compute_block_signatures(sketch, band, similarity)[0]

    def compute_signatures(strings: pa.Array) -> Columns:
        sketches = sketch_texts(split_words(strings), similarity)
        return [
            [np.concatenate(list(iter_band_signatures(sketch))) for sketch in sketches]
        ]

    sample = (
        texts(docs).drop("doc_id").filter(F.col("text_hash") % _SAMPLING_STRIDE == 0)
    )
    blocks = map_texts(sample, compute_signatures, "blocks array<long>")
    by_block = blocks.select("text_hash", F.explode("blocks").alias("block")).groupBy(
        "block"
    )
    counts = by_block.agg(
        F.count("*").alias("n"),
        F.min("text_hash").alias("label"),
        F.max("text_hash").alias("last"),
    )
    shared_blocks = stage(counts.filter(F.col("label") != F.col("last")).drop("last"))
    top_blocks = collect_most_frequent(shared_blocks.rows, _MAX_COMMON_BLOCKS)
    shared_blocks.release()
    return BlockRanking(
        *(top_blocks[name].to_numpy() for name in ("block", "n", "label"))
    )


def _build_profiles(docs: DataFrame, similarity: SimilarityConfig) -> Checkpoint:
    """Checkpoint one ``node`` per row, with its sizes, a digest of its words and prefix blocks."""
    ranking = _rank_blocks(docs, similarity)

    def profile_texts(strings: pa.Array) -> Columns:
        words = split_words(strings)
        profiles = []
        for text, sketch in zip(
            words.texts().to_pylist(), sketch_texts(words, similarity)
        ):
            rare, common = ranking.choose(sketch, similarity)
            size_bytes = len(text) + _TEXT_OVERHEAD_BYTES
            digest = sha256(text).digest()
            profiles.append((len(sketch), size_bytes, digest, len(rare), rare, common))
        return list(map(list, zip(*profiles)))

    added_schema = (
        "n_shingles long, weight long, digest binary, n_rare int, "
        "rare array<long>, common array<long>"
    )
    return stage(
        map_texts(
            with_row_keys(docs).withColumnRenamed("row_key", "node"),
            profile_texts,
            added_schema,
        )
    )


def _find_exact_duplicates(nodes: DataFrame) -> Checkpoint:
    """Return ``(node, original)`` for each text that has the same words as an earlier one."""
    non_empty = nodes.filter(F.col("n_shingles") > 0).select("node", "digest")
    groups = non_empty.groupBy("digest").agg(
        F.min("node").alias("original"), F.count("*").alias("n")
    )
    originals = stage(groups.filter(F.col("n") > 1).drop("n"))
    joined = lookup(non_empty, originals, ["digest"], keys_from=non_empty)
    return stage(
        joined.filter(F.col("node") != F.col("original")).select("node", "original")
    )


def _build_candidate_buckets(profiles: DataFrame) -> Checkpoint:
    """Return distinct ``(hood, node)`` bucket memberships.

    Common blocks are hot keys. They already have a bucket label, so they bypass the window.
    """
    rare_members = profiles.select("node", F.explode("rare").alias("block")).select(
        F.min("node").over(Window.partitionBy("block")).alias("hood"),
        "node",
        F.count("*").over(Window.partitionBy("block")).alias("n"),
    )
    common_members = profiles.select(F.explode("common").alias("hood"), "node")
    return stage(
        rare_members.filter(F.col("n") > 1).drop("n").union(common_members).distinct()
    )


def _fetch_candidate_texts(
    docs: DataFrame, candidates: SizedFrame, similarity: SimilarityConfig
) -> Checkpoint:
    """Checkpoint each candidate's text and sketch as ``(node, content, n_shingles, folded)``."""

    def with_sketch(strings: pa.Array) -> Columns:
        sketches = sketch_texts(split_words(strings), similarity)
        return (
            strings,
            list(map(len, sketches)),
            [fold_alone(s).tobytes() for s in sketches],
        )

    source = texts(docs)
    keys = with_join_hint(candidates.project("node", "doc_id", "text_hash"))
    joined = source.join(keys, document_join_condition(source, keys)).select(
        "node", "text"
    )
    added_schema = "content string, n_shingles long, folded binary"
    return stage(map_texts(joined.dropDuplicates(["node"]), with_sketch, added_schema))


def _with_bucket_splits(
    members: DataFrame, candidates: SizedFrame, tile_bytes: int
) -> Checkpoint:
    """Add each bucket's split count (``parts``) and most representative text (``centre``)."""
    weighted = members.join(
        with_join_hint(candidates.project("node", "weight", "n_rare")), "node"
    )
    bucket_stats = weighted.groupBy("hood").agg(
        F.least(F.count("*"), F.ceil(F.sum("weight") / tile_bytes)).alias("parts"),
        F.min(F.struct("n_rare", "node"))["node"].alias("centre"),
        F.count("*").alias("n"),
    )
    joined = lookup(
        weighted,
        stage(bucket_stats.filter(F.col("n") > 1).drop("n")),
        ["hood"],
        keys_from=members,
    )
    return stage(joined, split=F.count_if(F.col("parts") > 1))


def _build_first_pass_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per split, replicating ``centre`` to each so their components can merge."""
    hashed_tile = F.array(F.pmod(F.xxhash64("node"), F.col("parts")))
    all_tiles = F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
    tile = F.explode(
        F.when(F.col("node") == F.col("centre"), all_tiles).otherwise(hashed_tile)
    )
    return members.select(
        "hood", tile.alias("tile"), "node", F.col("node").alias("label")
    )


def _build_second_pass_tiles(members: DataFrame, tile_bytes: int) -> DataFrame:
    """Pair each split outside a bucket's largest component with every split of that bucket."""
    components = members.groupBy("hood", "root").agg(F.sum("weight").alias("weight"))
    bucket_stats = components.groupBy("hood").agg(
        F.max(F.struct("weight", "root"))["root"].alias("main"),
        F.ceil(F.max("weight") / tile_bytes).alias("inside"),
        F.ceil((F.sum("weight") - F.max("weight")) / tile_bytes).alias("outside"),
    )
    multi_component_buckets = stage(bucket_stats.filter(F.col("outside") > 0))
    unresolved = lookup(members, multi_component_buckets, ["hood"], keys_from=members)

    # Splits outside the largest component are numbered first. Those inside it are already
    # connected, so they are not paired with each other.
    n_inside = F.col("inside")
    n_outside = F.col("outside")
    in_main = F.col("root") == F.col("main")
    node_hash = F.xxhash64("node")
    split_id = F.when(in_main, n_outside + F.pmod(node_hash, n_inside)).otherwise(
        F.pmod(node_hash, n_outside)
    )
    n_partners = F.when(in_main, n_outside).otherwise(n_outside + n_inside)
    partner_ids = F.sequence(F.lit(0).cast("long"), n_partners - 1)
    paired = unresolved.select(
        "*", split_id.alias("part"), F.explode(partner_ids).alias("partner")
    )
    tile = F.greatest("part", "partner") * n_outside + F.least("part", "partner")
    return paired.select(
        "hood", tile.alias("tile"), "node", F.col("root").alias("label")
    )


def _link_tiles(
    tiles: DataFrame, contents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges ``(a, b)`` that connect the labels whose texts match within a tile."""
    return _verify_tiles(
        _prefilter_tiles(tiles, contents, similarity), contents, similarity
    )


def _prefilter_tiles(
    tiles: DataFrame, contents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the members that have a candidate match in their tile, using only their sketches."""
    columns = tiles.columns

    def filter_tile(tile: pa.Table) -> pa.Table:
        folded = [
            np.frombuffer(sketch, np.uint64) for sketch in tile["folded"].to_pylist()
        ]
        sizes = tile["n_shingles"].to_numpy()
        labels = tile["label"].to_numpy()
        return tile.select(columns).filter(
            has_candidate_match(folded, sizes, labels, similarity)
        )

    grouped = _group_by_tile(tiles.join(contents.drop("content"), "node"))
    return grouped.applyInArrow(
        filter_tile, "hood long, tile long, node long, label long"
    )


def _verify_tiles(
    tiles: DataFrame, contents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def verify_tile(tile: pa.Table) -> pa.Table:
        labels = tile["label"].to_numpy()
        new_labels = cluster_texts(
            split_words(tile["content"].combine_chunks()), labels, similarity
        )
        return pa.table(
            {"a": labels[labels != new_labels], "b": new_labels[labels != new_labels]}
        )

    grouped = _group_by_tile(tiles.join(contents.select("node", "content"), "node"))
    return grouped.applyInArrow(verify_tile, "a long, b long")


def _group_by_tile(df: DataFrame) -> GroupedData:
    # An explicit partition count stops AQE from coalescing these small but CPU-heavy partitions.
    repartitioned = df.repartition(
        get_shuffle_partitions(df.sparkSession), "hood", "tile"
    )
    return repartitioned.groupBy("hood", "tile")


def _with_root(df: DataFrame, roots: SizedFrame) -> DataFrame:
    joined = df.join(
        with_join_hint(roots.project(F.col("id").alias("node"), "root")), "node", "left"
    )
    return joined.withColumn("root", F.coalesce("root", "node"))


def _assign_component_ids(clustered: DataFrame) -> DataFrame:
    components = clustered.groupBy("root").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash", "node")).alias(
            "head"
        ),
        F.count("*").alias("n"),
    )
    groups = components.filter(F.col("n") > 1).select(
        "root",
        "n",
        F.col("head.doc_id").alias("first_id"),
        F.col("head.node").alias("first_node"),
    )
    return lookup(
        clustered, stage(groups), ["root"], "left", keys_from=clustered
    ).select(
        "doc_id",
        "n_shingles",
        F.coalesce("first_id", "doc_id").alias("component_id"),
        F.coalesce("n", F.lit(1)).alias("component_size"),
        (F.col("node") == F.coalesce("first_node", "node")).alias("kept"),
        "text_hash",
    )
