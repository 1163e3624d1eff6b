"""Document schemas shared by all operators, and helpers for filtering documents by their results.

A document is a row with an integer ``doc_id`` and a ``text``; other columns are ignored regardless
of name. Null text is treated as empty. Ids should be unique, but rows with a null or duplicate id
are still evaluated individually, so results include ``text_hash`` alongside ``doc_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kgrank.plans.checkpoints import stage
from kgrank.plans.joins import with_join_hint

# Schemas of the Parquet tables in a corpus directory.
SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def clean_text_column(docs: DataFrame) -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(docs["text"].cast("string"), F.lit(""))).alias(
        "text"
    )


def texts(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, text_hash, text)``."""
    return docs.select(
        docs["doc_id"].cast("long").alias("doc_id"),
        _text_hash(docs).alias("text_hash"),
        clean_text_column(docs),
    )


def with_row_keys(docs: DataFrame) -> DataFrame:
    """Return ``(row_key, doc_id, text_hash, text)``.

    ``row_key`` is unique, but only stable once the result is materialized.
    """
    return texts(docs).select(F.monotonically_increasing_id().alias("row_key"), "*")


def is_held_out(n_folds: int, fold: int = 0) -> Column:
    """Return whether ``doc_id`` hashes to the held-out test fold. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def document_join_condition(left: DataFrame, right: DataFrame) -> Column:
    """Return the condition for joining two results on ``doc_id`` (null-safe) and ``text_hash``."""
    return left["doc_id"].eqNullSafe(right["doc_id"]) & (
        left["text_hash"] == right["text_hash"]
    )


def filter_documents(
    docs: DataFrame, results: DataFrame, keep_condition: Column
) -> DataFrame:
    """Return the rows of ``docs`` whose result satisfies ``keep_condition``, with all columns.

    If only some of the rows with the same id and text pass, they are deduplicated to one row. Only
    keys with a rejected row are joined, so no text is shuffled if they are few enough to broadcast.
    """
    keep_flags = results.groupBy("doc_id", "text_hash").agg(
        F.bool_and(keep_condition).alias("all_stay"),
        F.bool_or(keep_condition).alias("one_stays"),
    )
    rejected = stage(
        keep_flags.filter(~F.col("all_stay")), repeated=F.count_if("one_stays")
    )

    def join_docs(keys: DataFrame, how: str) -> DataFrame:
        same_id = docs["doc_id"].eqNullSafe(keys["doc_id"])
        same_text = _text_hash(docs) == keys["text_hash"]
        return docs.join(
            with_join_hint(rejected.with_rows(keys)), same_id & same_text, how
        )

    accepted = join_docs(rejected.rows, "anti")
    if not rejected.metrics["repeated"]:
        return accepted
    duplicates = join_docs(rejected.rows.filter(F.col("one_stays")), "semi")
    return accepted.union(duplicates.dropDuplicates(["doc_id", "text"]))


def _text_hash(docs: DataFrame) -> Column:
    return F.xxhash64(docs["text"].cast("string"))
