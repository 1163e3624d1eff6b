"""Corpus preprocessing pipeline: four filters and a tokenizer from ``kgrank.llm``.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` is the directory containing the other tables. Filters return the retained rows unchanged
and preserve all columns, including extra ones. Empty input produces empty output. Rows with a null
or duplicate id are filtered on their text like any other row.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kgrank.llm import bpe
from kgrank.llm.bpe import DEFAULT_RANKS_FILE, MULTILINGUAL_RANKS_FILE, read_tokens
from kgrank.llm.decontamination import find_contamination
from kgrank.llm.documents import SCHEMAS, filter_documents
from kgrank.llm.exact_dedup import find_exact_duplicates
from kgrank.llm.jaccard_join import find_similarity_components
from kgrank.llm.language_id import identify_languages, train_language_model
from kgrank.plans.checkpoints import stage_result

MIN_LANGUAGE_SCORE = 0.65

log = logging.getLogger("kgrank.llm.pipeline")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has no confident language prediction.

    This also drops noise and unseen languages, which fit the generic background model better.
    The model is trained on the documents' own nullable ``lang`` column. If no document is labeled,
    no language can be predicted, so every document containing a letter is kept.
    """
    model = train_language_model(docs, read_tokens(MULTILINGUAL_RANKS_FILE))
    if not model.languages:
        return docs.filter(docs["text"].rlike(r"\p{L}"))
    predictions = identify_languages(docs, model)
    beats_background = F.coalesce(F.col("fit") >= 0, F.lit(True))
    is_confident = F.col("score") >= MIN_LANGUAGE_SCORE
    return filter_documents(docs, predictions, is_confident & beats_background)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by lowest id."""
    return filter_documents(docs, find_exact_duplicates(docs), F.col("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Texts without words are always kept."""
    return filter_documents(docs, find_similarity_components(docs), F.col("kept"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain any item from the ``benchmark`` table, regardless of its length.

    Null and empty texts never match and are kept.
    """
    benchmark = spark.read.schema(SCHEMAS["benchmark"]).parquet(
        f"{sf_dir}/benchmark.parquet"
    )
    contamination = find_contamination(docs, benchmark)
    return filter_documents(docs, contamination, ~F.col("contaminated"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each document and return ``(doc_id, n_tokens, ids, decoded_sha256)``.

    The hash is computed over the text decoded from the token ids. Documents are never truncated.
    Null or empty text produces no token ids.
    """
    encoded = bpe.encode(
        docs, bpe.BytePairCodec(read_tokens(DEFAULT_RANKS_FILE)), round_trip=True
    )
    return encoded.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Each stage's output is checkpointed to the shared directory as Parquet and read back. The
    previous checkpoint and the stage's intermediate data are then deleted.
    """
    raw_docs = spark.read.schema(SCHEMAS["documents"]).parquet(
        f"{sf_dir}/documents.parquet"
    )
    docs, prev_checkpoint = raw_docs, None
    for name, stage_fn in PIPELINE_STAGES:
        checkpoint = stage_result(stage_fn, spark, docs, sf_dir)
        log.info("Stage %s wrote %d rows", name, checkpoint.count)
        if prev_checkpoint:
            prev_checkpoint.release()
        docs = checkpoint.rows
        prev_checkpoint = checkpoint
    return docs
