"""Tests for exact deduplication against an in-memory reference implementation."""

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import duckdb
import pytest
from pyspark.sql import functions as F

from kgrank.llm import exact_dedup
from kgrank.llm.exact_dedup import (
    DUPLICATE_GROUPS_SQL,
    exact_copies,
    find_exact_duplicates,
)
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, random_words


def expected_verdicts(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(
            (doc_id, len(text or ""))
        )
    verdicts = Counter()
    for content, members in groups.items():
        members.sort(key=lambda member: (-member[1], member[0] is None, member[0]))
        digest = sha256(content.encode()).hexdigest()
        for rank, (doc_id, _) in enumerate(members):
            verdicts[doc_id, members[0][0], len(members), rank == 0, digest] += 1
    return verdicts


def collect_verdicts(docs_df, **options):
    return Counter(
        map(
            tuple, find_exact_duplicates(docs_df, **options).drop("text_hash").collect()
        )
    )


@pytest.fixture
def passes(monkeypatch):
    """Record the input record count of each partitioning pass."""
    record_counts = []
    original_partition = exact_dedup._partition

    def partition_spy(spill, *args, **kwargs):
        record_counts.append(spill.rows.filter(F.col("content").isNotNull()).count())
        return original_partition(spill, *args, **kwargs)

    monkeypatch.setattr(exact_dedup, "_partition", partition_spy)
    return record_counts


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_edge_case_and_empty_tables(documents, rows):
    assert collect_verdicts(documents(rows)) == expected_verdicts(rows)


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(documents):
    rows = [(1, "ab"), (3, "a b"), (2, "ab\n"), (4, "AB"), (5, "a\u00a0b")]
    keep_ids = {
        row.doc_id: row.keep_id
        for row in find_exact_duplicates(documents(rows)).collect()
    }
    assert keep_ids == {1: 2, 2: 2, 3: 2, 4: 4, 5: 5}
    assert (
        find_exact_duplicates(documents(rows), ignored=b"")
        .filter(F.col("kept"))
        .count()
        == 5
    )


def test_repartitions_overflowing_buckets(documents, passes):
    rng = random.Random(0)
    distinct_texts = [" ".join(random_words(rng, 40)) for _ in range(60)] + [LONG_TEXT]
    rows = [
        (n, distinct_texts[0] if n % 3 == 0 else rng.choice(distinct_texts))
        for n in range(400)
    ]
    assert collect_verdicts(documents(rows), table_bytes=4096) == expected_verdicts(
        rows
    )
    assert len(passes) > 1


def test_hot_key_is_combined_before_shuffle(spark, passes):
    docs_df = (
        spark.range(30_000, numPartitions=4)
        .toDF("doc_id")
        .withColumn("text", F.lit("same"))
    )
    in_single_group = (F.col("keep_id") == 0) & (F.col("group_size") == 30_000)
    assert find_exact_duplicates(docs_df).filter(in_single_group).count() == 30_000
    assert passes == [4]


def test_hash_collisions_do_not_merge_distinct_texts(documents, monkeypatch):
    monkeypatch.setattr(exact_dedup, "xxh3_64_intdigest", len)
    rows = [(n, f"text {n % 40:02}") for n in range(100)]
    assert collect_verdicts(documents(rows)) == expected_verdicts(rows)


def test_query_matches_reference_sql(spark, medium_tables):
    conn = duckdb.connect()
    conn.read_parquet(f"{medium_tables}/documents.parquet").create_view("documents")
    actual = sorted(map(tuple, exact_copies(spark, medium_tables).collect()))
    assert actual == sorted(conn.execute(DUPLICATE_GROUPS_SQL).fetchall())
