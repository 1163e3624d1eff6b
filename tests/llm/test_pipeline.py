"""Per-stage and end-to-end tests for the corpus pipeline. The injected texts are synthetic."""

import random
from base64 import b64encode
from collections import Counter
from hashlib import sha256

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    random_words,
    brute_force_clusters,
    read_sample_rows,
)

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
FILTERS = dict(corpus_pipeline.PIPELINE_STAGES[:-1])

# Indices into EDGE_CASE_ROWS of the rows that each filter drops.
DROPPED_EDGE_CASE_ROWS = {
    "language_id": {0, 1, 2, 10, 12},
    "exact_dedup": {0, 1, 5, 6, 9, 10},
    "jaccard_join": {4, 5, 6, 9},
    "decontamination": set(),
}


@pytest.mark.parametrize("name", FILTERS)
def test_filters_handle_edge_case_rows(spark, documents, small_tables, name):
    docs = documents(
        [(*row, "en" if n % 2 else None) for n, row in enumerate(EDGE_CASE_ROWS)],
        LABELLED_SCHEMA,
    )
    filtered_df = FILTERS[name](spark, docs, small_tables)
    expected = [
        row
        for n, row in enumerate(EDGE_CASE_ROWS)
        if n not in DROPPED_EDGE_CASE_ROWS[name]
    ]
    assert filtered_df.dtypes == docs.dtypes
    assert Counter(row[:2] for row in filtered_df.collect()) == Counter(expected)


@pytest.mark.parametrize("name, stage", corpus_pipeline.PIPELINE_STAGES)
def test_stages_handle_empty_input(spark, documents, small_tables, name, stage):
    assert stage(spark, documents([], LABELLED_SCHEMA), small_tables).isEmpty()


def test_tokenization_preserves_edge_case_rows(spark, documents, small_tables):
    encoded = corpus_pipeline.tokenize(
        spark, documents(EDGE_CASE_ROWS), small_tables
    ).collect()
    expected = [
        (n, bool(text), sha256((text or "").encode()).hexdigest())
        for n, text in EDGE_CASE_ROWS
    ]
    assert Counter(
        (r.doc_id, bool(r.ids), r.decoded_sha256) for r in encoded
    ) == Counter(expected)


def test_language_filter_drops_noise_and_unknown_languages_but_keeps_prose(
    spark, documents, medium_tables
):
    rng = random.Random(0)
    sample_rows = read_sample_rows(medium_tables, "documents", "doc_id", "text", "lang")
    outlier_texts = [
        b64encode(rng.randbytes(600)).decode(),
        " ".join("".join(rng.choices("bcdfghjklmnpqrstvwxz", k=6)) for _ in range(50)),
        "Tänään on kaunis päivä ja lapset leikkivät ulkona puistossa",
        "Сегодня хорошая погода и дети играют на улице",
    ]
    rows = [
        *sample_rows,
        *((-1 - n, text, None) for n, text in enumerate(outlier_texts)),
    ]
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, documents(rows, LABELLED_SCHEMA), medium_tables
    )
    ids = [row.doc_id for row in filtered_df.select("doc_id").collect()]
    assert min(ids) >= 0 and len(ids) >= 0.995 * len(sample_rows)


def test_language_filter_without_labels_keeps_texts_containing_letters(
    spark, documents, small_tables
):
    docs = documents(
        [(1, "words", None), (2, "123", None), (3, None, None)], LABELLED_SCHEMA
    )
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs, small_tables)
    assert [row.doc_id for row in filtered_df.collect()] == [1]


def test_pipeline_applies_every_stage_and_cleans_up_intermediate_files(
    spark, table, tmp_path, shared_files
):
    rng = random.Random(0)
    first, second, third, benchmark_text = (
        " ".join(random_words(rng, size)) for size in (200, 200, 200, 20)
    )
    texts = [
        first,
        second,
        "1234 !!",
        f"{second}\n",
        f"{first} more",
        f"{third} {benchmark_text}",
        "w1",
    ]
    docs = table([(n, text, "en") for n, text in enumerate(texts)], LABELLED_SCHEMA)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    table([(1, benchmark_text)], "item_id bigint, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    files_before = shared_files()
    encoded = corpus_pipeline.run(spark, str(tmp_path)).collect()
    expected = {n: sha256(texts[n].encode()).hexdigest() for n in (0, 3, 6)}
    assert {row.doc_id: row.decoded_sha256 for row in encoded} == expected
    assert all(row.n_tokens == len(row.ids) > 0 for row in encoded)
    assert len({path.rpartition("/")[0] for path in shared_files() - files_before}) == 1


def test_pipeline_keeps_most_sample_documents_and_removes_near_duplicates(
    spark, small_tables
):
    texts = dict(read_sample_rows(small_tables, "documents", "doc_id", "text"))
    output_texts = [
        texts[row.doc_id] for row in corpus_pipeline.run(spark, small_tables).collect()
    ]
    assert 0.8 * len(texts) < len(output_texts) < len(texts)
    assert brute_force_clusters(output_texts) == list(range(len(output_texts)))
