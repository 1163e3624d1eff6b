"""Tests for the parity-sketch Jaccard similarity join against an all-pairs reference."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kgrank.llm import jaccard_join
from kgrank.llm.jaccard_join import (
    BlockRanking,
    SimilarityConfig,
    compute_block_signatures,
    fold_sketches,
    fold_alone,
    has_candidate_match,
    near_duplicates,
    find_similarity_components,
    sketch_texts,
)
from kgrank.llm.text_arrays import split_words
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    apply_random_edits,
    random_words,
    shingles_of,
    brute_force_clusters,
    read_sample_rows,
)


def expected_components(rows, width=5, percent=80):
    labels = brute_force_clusters([text for _, text in rows], width, percent)
    expected = Counter()
    for component in set(labels):
        members = [row for row, label in zip(rows, labels) if label == component]
        members.sort(key=lambda row: (row[0] is None, row[0]))
        for rank, (doc_id, text) in enumerate(members):
            n_shingles = len(shingles_of(text, width))
            expected[doc_id, n_shingles, members[0][0], len(members), rank == 0] += 1
    return expected


def collect_components(docs_df, *args, **kwargs):
    result_df = find_similarity_components(docs_df, *args, **kwargs).drop("text_hash")
    return Counter(map(tuple, result_df.collect()))


def make_near_duplicates(seed):
    """Generate texts of varied length, variants around the threshold and a transitive chain."""
    rng, texts = random.Random(seed), []
    shared_prefix = random_words(rng, 90)
    for size in (1, 3, 5, 6, 8, 9, 12, 19, 20, 35, 36, 60, 68, 130, 260, 500):
        words = random_words(rng, size)
        texts += [
            words,
            words + random_words(rng, size // 5),
            words + random_words(rng, size // 4),
        ]
        texts += [
            apply_random_edits(rng, words, rng.randint(0, 1 + size // 25))
            for _ in range(6)
        ]
        texts += [shared_prefix + words, random_words(rng, size, vocabulary=2)]
    chain_words = random_words(rng, 400)
    texts += [chain_words[start : start + 100] for start in range(0, 300, 9)]
    rng.shuffle(texts)
    return list(enumerate(map(" ".join, texts)))


@pytest.mark.parametrize(
    "rows", [[*EDGE_CASE_ROWS, (9, LONG_TEXT[999:])], []], ids=["odd", "empty"]
)
def test_edge_case_and_empty_tables(documents, rows):
    assert collect_components(documents(rows)) == expected_components(rows)


def test_similarity_threshold_is_inclusive(documents):
    words = [f"w{i}" for i in range(105)]
    rows = [(1, words[:84]), (2, words[:104]), (3, words[::-1][:84]), (4, words[::-1])]
    results = find_similarity_components(
        documents([(n, " ".join(text)) for n, text in rows])
    ).collect()
    assert {row.doc_id: row.component_id for row in results} == {1: 1, 2: 1, 3: 3, 4: 4}


@pytest.mark.parametrize("width, percent", [(5, 80), (2, 50), (3, 100)])
def test_components_match_brute_force(documents, width, percent):
    rows = make_near_duplicates(seed=percent)
    actual = collect_components(documents(rows), SimilarityConfig(width, percent))
    assert actual == expected_components(rows, width, percent)


def test_small_tiles_and_frequent_block_sampling_preserve_results(
    documents, monkeypatch, as_if_huge
):
    monkeypatch.setattr(jaccard_join, "_SAMPLING_STRIDE", 2)
    rows = make_near_duplicates(seed=1)
    assert collect_components(documents(rows), tile_bytes=3000) == expected_components(
        rows
    )


def test_large_near_duplicate_cluster_scales_linearly_with_bounded_tiles(
    documents, monkeypatch
):
    tile_sizes = []
    original_link_tiles = jaccard_join._link_tiles

    def link_tiles_spy(tiles, *args):
        tile_sizes.extend(
            row["count"] for row in tiles.groupBy("hood", "tile").count().collect()
        )
        return original_link_tiles(tiles, *args)

    monkeypatch.setattr(jaccard_join, "_link_tiles", link_tiles_spy)
    base_text = " ".join(random_words(random.Random(0), 150))
    docs_df = documents(
        [(doc_id, f"{base_text} page {doc_id}") for doc_id in range(3000)]
    )
    result_df = find_similarity_components(docs_df, tile_bytes=200_000)
    in_single_component = (F.col("component_id") == 0) & (
        F.col("component_size") == 3000
    )
    assert result_df.filter(in_single_component).count() == 3000
    assert max(tile_sizes) < 200 and sum(tile_sizes) < 4 * 3000


def test_texts_sharing_only_a_template_are_pruned_before_verification(
    documents, monkeypatch
):
    verified_counts = []
    original_verify_tiles = jaccard_join._verify_tiles

    def verify_tiles_spy(tiles, *args):
        verified_counts.append(tiles.count())
        return original_verify_tiles(tiles, *args)

    monkeypatch.setattr(jaccard_join, "_verify_tiles", verify_tiles_spy)
    rng = random.Random(0)
    template = random_words(rng, 100)
    texts = [" ".join(template + random_words(rng, 20)) for _ in range(2000)]
    texts += [f"{text} more" for text in texts[:5]]
    result_df = find_similarity_components(
        documents(enumerate(texts)), tile_bytes=200_000
    )
    duplicates_df = result_df.filter(~F.col("kept")).select("doc_id", "component_id")
    assert dict(duplicates_df.collect()) == {2000 + n: n for n in range(5)}
    assert len(verified_counts) == 2 and sum(verified_counts) < 100


def test_candidate_filter_matches_brute_force_for_mixed_sketch_widths():
    texts = [text for _, text in make_near_duplicates(seed=2)]
    config = SimilarityConfig()
    sketches = sketch_texts(split_words(pa.array(texts)), config)
    shingle_sets = list(map(shingles_of, texts))
    folded = list(map(fold_alone, sketches))
    sizes = np.array(list(map(len, shingle_sets)))
    labels = np.arange(len(texts)) % 7

    expected = np.zeros(len(texts), bool)
    for a, b in combinations(range(len(texts)), 2):
        bits = (np.append(sketches[a], sketches[b]) >> 32).astype(int)
        distance = (
            np.bincount(bits % (64 * min(len(folded[a]), len(folded[b])))) % 2
        ).sum()
        assert distance <= len(shingle_sets[a] ^ shingle_sets[b])
        if labels[a] != labels[b] and distance <= config.max_difference(
            sizes[a], sizes[b]
        ):
            expected[[a, b]] = True
    assert (
        has_candidate_match(folded, sizes, labels, config).tolist() == expected.tolist()
    )
    assert not expected.all()


def test_sketch_and_block_filters_have_no_false_negatives():
    rng = random.Random(0)
    config = SimilarityConfig()
    n_similar = 0
    for _ in range(1500):
        words = random_words(rng, rng.randint(1, 300))
        pair = [
            " ".join(words),
            " ".join(
                apply_random_edits(rng, words, 2)
                + random_words(rng, rng.randint(1, 40))
            ),
        ]
        left, right = map(shingles_of, pair)
        sketches = sketch_texts(split_words(pa.array(pair)), config)
        assert np.bitwise_count(np.bitwise_xor(*fold_sketches(sketches))).sum() <= len(
            left ^ right
        )
        if 5 * len(left & right) >= 4 * len(left | right):
            n_similar += 1
            band = next(config.bands(len(left)))[0]
            frequent_blocks = compute_block_signatures(sketches[0], band, config)[0][
                ::2
            ].copy()
            ranking = BlockRanking(
                frequent_blocks,
                2 + np.arange(len(frequent_blocks)) % 3,
                labels=frequent_blocks,
            )
            selected_blocks = [
                set(np.concatenate(ranking.choose(sketch, config)))
                for sketch in sketches
            ]
            assert selected_blocks[0] & selected_blocks[1]
    assert n_similar > 400


def test_query_matches_brute_force_on_sample_data(spark, medium_tables):
    rows = read_sample_rows(medium_tables, "documents", "doc_id", "text")
    actual = Counter(map(tuple, near_duplicates(spark, medium_tables).collect()))
    assert actual == expected_components(rows)
