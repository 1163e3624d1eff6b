"""Test that the two-pass shuffle preserves all rows, balances shards, and is random but reproducible."""

from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from kgrank.llm import sharding
from kgrank.llm.sharding import (
    fisher_yates_shuffle,
    shard_manifest,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_ROWS, read_sample_rows
from tests.settings import overriding


def assert_balanced_and_contiguous(rows, n_shards):
    slots = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(n_shards)
    ]
    sizes = list(map(len, slots))
    assert slots == [list(range(size)) for size in sizes]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1


def make_sequential_docs(spark, count, partitions=4):
    return (
        spark.range(0, count, 1, partitions)
        .toDF("doc_id")
        .withColumn("text", F.lit("same"))
    )


def collect_doc_order(docs, **options):
    sharded_df = shuffle_into_shards(docs, 4, bucket_bytes=20_000, **options)
    return [
        row.doc_id
        for row in sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    ]


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, EDGE_CASE_ROWS[:3], []], ids=["odd", "few", "empty"]
)
def test_written_shards_preserve_all_rows_and_columns(documents, tmp_path, rows):
    docs = documents(rows)
    written_rows = write_shards(
        docs.withColumn("slot", F.lit("old")), f"{tmp_path}/out", 5
    ).collect()
    assert_balanced_and_contiguous(written_rows, 5)
    actual = Counter(tuple(row[name] for name in docs.columns) for row in written_rows)
    assert actual == Counter(map(tuple, docs.collect()))


def test_files_contain_consecutive_slots_and_are_not_overwritten(spark, tmp_path):
    write_shards(
        make_sequential_docs(spark, 500), f"{tmp_path}/out", 3, bucket_bytes=9000
    )
    files = list(tmp_path.glob("out/shard=*/*.parquet"))
    assert len(files) > 3
    assert all(set(np.diff(pq.read_table(file)["slot"])) <= {1} for file in files)
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(make_sequential_docs(spark, 5), f"{tmp_path}/out", 3)


def test_order_is_random_and_depends_on_seed_but_not_partitioning(spark):
    order = collect_doc_order(make_sequential_docs(spark, 3000))
    assert order == collect_doc_order(make_sequential_docs(spark, 3000, partitions=7))
    assert order != collect_doc_order(make_sequential_docs(spark, 3000), seed=1)
    assert abs(np.corrcoef(order, range(3000))[0, 1]) < 0.06
    assert 0.47 < np.mean(np.diff(order) > 0) < 0.53


@pytest.mark.parametrize("max_tasks", [3, 100])
def test_order_matches_reference_two_pass_shuffle(spark, monkeypatch, max_tasks):
    monkeypatch.setattr(sharding, "_MAX_TASKS", max_tasks)
    docs = make_sequential_docs(spark, 3000)
    seed = 5
    n_buckets = 20
    is_null = F.lit(False)
    hashed_df = docs.select(
        F.xxhash64(F.lit(seed), "doc_id", is_null, "text", is_null), "doc_id"
    )
    buckets = [[] for _ in range(n_buckets)]
    for row_hash, doc_id in sorted(hashed_df.collect()):
        buckets[row_hash % n_buckets].append(doc_id)
    for bucket_id, ids in enumerate(buckets):
        swap_indices = np.random.default_rng([seed, bucket_id]).integers(
            0, np.arange(len(ids), 1, -1)
        )
        for i, j in zip(range(len(ids) - 1, 0, -1), swap_indices):
            ids[i], ids[j] = ids[j], ids[i]
    with overriding(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "64"}):
        assert collect_doc_order(docs, seed=seed) == [
            doc_id for ids in buckets for doc_id in ids
        ]


def test_every_permutation_is_equally_likely():
    rng = np.random.default_rng(0)
    permutation_counts = Counter()
    for _ in range(12_000):
        fisher_yates_shuffle(items := [0, 1, 2], rng)
        permutation_counts[tuple(items)] += 1
    assert len(permutation_counts) == 6 and all(
        1850 < count < 2150 for count in permutation_counts.values()
    )


def test_heavily_duplicated_row_is_spread_across_buckets(spark):
    doc_id = F.col("doc_id")
    docs = make_sequential_docs(spark, 6000).withColumn(
        "doc_id", F.when(doc_id % 3 != 0, doc_id)
    )
    sharded_df = shuffle_into_shards(docs, 4, bucket_bytes=40_000)
    rows = sharded_df.withColumn("task", F.spark_partition_id()).collect()
    assert_balanced_and_contiguous(rows, 4)
    assert len(rows) == 6000 and max(Counter(row.task for row in rows).values()) < 600


def test_bucket_size_includes_token_ids(spark):
    encoded_df = spark.range(400).withColumn(
        "ids", F.sequence(F.col("id"), F.col("id") + 999)
    )
    sharded_df = shuffle_into_shards(encoded_df, 2, bucket_bytes=200_000)
    rows = sharded_df.withColumn("task", F.spark_partition_id()).collect()
    assert_balanced_and_contiguous(rows, 2)
    assert all(row.ids == list(range(row.id, row.id + 1000)) for row in rows)
    assert len(rows) == 400 and max(Counter(row.task for row in rows).values()) < 50


def test_order_is_deterministic_for_rows_differing_only_in_nested_column(spark):
    def collect_crawl_order(partitions):
        docs = spark.range(0, 200, 1, partitions).select(
            F.lit(1).alias("doc_id"),
            F.lit("same").alias("text"),
            F.create_map(F.lit("crawl"), F.col("id") * partitions % 200).alias(
                "origin"
            ),
        )
        sharded_rows = sorted(
            shuffle_into_shards(docs, 2).collect(), key=lambda row: row[-2:]
        )
        return [row.origin["crawl"] for row in sharded_rows]

    order = collect_crawl_order(partitions=3)
    assert sorted(order) == list(range(200)) and order == collect_crawl_order(
        partitions=7
    )


def test_query_lists_every_document_once(spark, medium_tables):
    rows = shard_manifest(spark, medium_tables).collect()
    assert_balanced_and_contiguous(rows, 8)
    sample_rows = read_sample_rows(medium_tables, "documents", "doc_id", "text")
    expected = [
        (n, len(text.encode()) + 1, crc32(text.encode()), "rows")
        for n, text in sample_rows
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
