"""Text scoring with prediction by partial matching (PPM) and a unigram word model as a baseline.

Each byte is predicted from the longest context seen in training. If the byte never followed that
context, the model escapes to the next shorter one and excludes the symbols already predicted by
the longer one. The escape count is the number of distinct non-excluded symbols in the context:
method C of Moffat, Implementing the PPM data compression scheme, 1990. Escaping from the empty
context falls back to a uniform distribution over unseen bytes.

Each document is modelled as its ASCII-lowercased words, each preceded by a space, followed by an
end marker. A ``gram`` is a byte n-gram (a byte and its full context) packed into one integer.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kgrank.llm.documents import (
    SCHEMAS,
    is_held_out,
    with_row_keys,
    document_join_condition,
    texts,
)
from kgrank.llm.text_arrays import (
    Columns,
    KeyHashTable,
    count_keys,
    to_list_array,
    map_texts,
    collect_most_frequent,
    to_byte_buffer,
    sum_segments,
    split_words,
)
from kgrank.plans.checkpoints import SizedFrame, stage
from kgrank.plans.joins import lookup

MAX_ORDER = 6

# This byte never occurs in UTF-8, so it serves as both start padding and the end-of-text marker.
_BOUNDARY = b"\xff"
_SCORED_SLICE_BYTES = 2**19

_LONGEST_CACHED_WORD = 64


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with PPM and unigram models trained on a 90% split.

    Returns ``(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score,
    bits_per_byte)``. ``base_score`` and ``score`` are the unigram and PPM log10 probabilities.
    """
    docs = spark.read.schema(SCHEMAS["documents"]).parquet(
        f"{data_dir}/documents.parquet"
    )
    train_docs = docs.filter(~is_held_out(10))
    counts = count_words(train_docs)
    word_scores = score_words(docs, counts).withColumn("held_out", is_held_out(10))
    ppm_scores = score_ppm(docs, train_ppm(train_docs)).dropDuplicates(
        ["doc_id", "text_hash"]
    )
    return word_scores.join(
        ppm_scores, document_join_condition(word_scores, ppm_scores)
    ).select(
        word_scores["doc_id"],
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(counts.n_tokens).cast("long").alias("train_tokens"),
        word_scores["score"].alias("base_score"),
        ppm_scores["score"],
        "bits_per_byte",
    )


@dataclass(frozen=True)
class PpmModel:
    """A trained PPM model, stored as two distributed tables.

    Attributes:
        order: The maximum context length in bytes.
        grams: ``(gram, n, score)``, the count and log10 probability of each observed n-gram.
        trie: One row per ``context`` of any length, with the ``symbols`` that followed it and their
            ``counts`` and ``total``. ``excluded`` is the total count of those symbols in the parent
            context, which is the context without its oldest byte.
    """

    order: int
    grams: SizedFrame
    trie: SizedFrame


def train_ppm(docs: DataFrame, order: int = 4) -> PpmModel:
    """Train a PPM model on the byte n-gram counts of all documents, without pruning."""
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must lie between 0 and {MAX_ORDER}")

    def count_batch(strings: pa.Array) -> Columns:
        return np.unique(_extract_ngrams(strings, order)[0], return_counts=True)

    counts = count_keys(texts(docs), count_batch, "gram long")
    # Add one per distinct symbol so that the context total includes the escape count.
    total_with_escape = F.sum(F.col("n") + 1).over(
        Window.partitionBy(F.shiftright("gram", 8))
    )
    ngrams = stage(counts.withColumn("score", F.log10(F.col("n") / total_with_escape)))

    edges = _explode_contexts(ngrams.rows, order).groupBy("depth", "context", "symbol")
    parent = F.when(F.col("depth") == 0, 0).otherwise(
        _context_id(F.col("context"), F.col("depth") - 1)
    )
    edge_counts = edges.agg(F.sum("n").alias("n")).withColumn("parent", parent)
    with_parent_counts = edge_counts.select(
        "*", F.sum("n").over(Window.partitionBy("parent", "symbol")).alias("parent_n")
    )
    nodes = with_parent_counts.groupBy("context").agg(
        F.collect_list(F.struct("symbol", "n")).alias("edges"),
        F.sum("n").alias("total"),
        F.sum("parent_n").alias("excluded"),
    )
    columns = (
        "context",
        F.col("edges.symbol").alias("symbols"),
        F.col("edges.n").alias("counts"),
        "total",
        "excluded",
    )
    return PpmModel(order, ngrams, stage(nodes.select(*columns)))


def score_ppm(
    docs: DataFrame, model: PpmModel, cached_grams: int = 1_000_000
) -> DataFrame:
    """Return ``(doc_id, text_hash, score, bits_per_byte)`` for every row.

    ``score`` is the log10 probability of the text; a null or empty text contains only the end
    marker. An untrained model gives eight bits per byte. Each task caches the ``cached_grams`` most
    frequent n-grams, and cache misses are joined to the trie; the cache size does not affect the
    result. Texts are never truncated, IDs may be null or duplicated, and empty input gives no rows.
    """
    cache = collect_most_frequent(model.grams.rows, cached_grams)
    order = model.order
    cache_index = KeyHashTable(cache["gram"].to_numpy())
    cache_scores = np.append(cache["score"].to_numpy(), 0.0)

    def score_cached(strings: pa.Array) -> Columns:
        ngrams, offsets = _extract_ngrams(strings, order)
        indices = cache_index.find(ngrams)
        misses = np.flatnonzero(indices < 0)
        uncached = to_list_array(ngrams[misses], np.searchsorted(misses, offsets))
        return np.diff(offsets), sum_segments(cache_scores[indices], offsets), uncached

    schema = "n_bytes long, cached double, rest array<long>"
    partial_scores = stage(
        map_texts(with_row_keys(docs), score_cached, schema, _SCORED_SLICE_BYTES)
    ).rows
    uncached = partial_scores.select("row_key", F.explode("rest").alias("gram"))
    ngram_scores = stage(
        score_grams(stage(uncached.select("gram").distinct()).rows, model)
    )
    joined = lookup(uncached, ngram_scores, ["gram"], keys_from=uncached)
    uncached_sums = joined.groupBy("row_key").agg(F.sum("score").alias("joined"))
    score = F.col("cached") + F.coalesce("joined", F.lit(0))
    return partial_scores.join(uncached_sums, "row_key", "left").select(
        "doc_id",
        "text_hash",
        score.alias("score"),
        (-score * math.log2(10) / F.col("n_bytes")).alias("bits_per_byte"),
    )


def score_grams(ngrams: DataFrame, model: PpmModel) -> DataFrame:
    """Compute the log10 ``score`` of each distinct ``gram``, backing off to shorter contexts."""
    contexts = _explode_contexts(ngrams, model.order)
    nodes = lookup(
        contexts, model.trie, ["context"], "left", keys_from=contexts
    ).select(
        "gram",
        "depth",
        F.get(
            "counts", F.array_position("symbols", F.col("symbol")).cast("int") - 1
        ).alias("n"),
        F.coalesce(F.array_size("symbols"), F.lit(0)).alias("kinds"),
        "total",
        "excluded",
    )
    # A context's symbols are a subset of its parent's, so exclusion needs only the next longer one.
    backoff_window = Window.partitionBy("gram").orderBy(F.desc("depth"))
    visited_nodes = nodes.withColumns(
        {
            "is_reached": F.lag("n").over(backoff_window).isNull(),
            "escapes": F.col("kinds") - F.lag("kinds", default=0).over(backoff_window),
            "offered": F.col("total")
            - F.nvl(F.lag("excluded").over(backoff_window), F.lit(0)),
        }
    ).filter(F.col("is_reached"))
    step_log_prob = F.when(
        F.col("escapes") > 0,
        F.log10(F.coalesce("n", "escapes") / (F.col("offered") + F.col("escapes"))),
    ).otherwise(0)
    unseen_log_prob = F.when(
        (F.col("depth") == 0) & F.col("n").isNull(), -F.log10(256 - F.col("kinds"))
    ).otherwise(0)
    return visited_nodes.groupBy("gram").agg(
        F.sum(step_log_prob + unseen_log_prob).alias("score")
    )


def _explode_contexts(ngrams: DataFrame, order: int) -> DataFrame:
    """Explode each n-gram into one row per context ``depth``, adding ``context`` and ``symbol``."""
    exploded = ngrams.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(order))).alias("depth")
    )
    context = _context_id(F.shiftright("gram", 8), F.col("depth"))
    symbol = F.col("gram").bitwiseAND(255).cast("int")
    return exploded.withColumns({"context": context, "symbol": symbol})


def _context_id(packed: Column, depth: Column) -> Column:
    """Return the last ``depth`` packed bytes, prefixed with a sentinel bit encoding the length."""
    sentinel = F.call_function("shiftleft", F.lit(1).cast("long"), 8 * depth)
    return sentinel.bitwiseOR(packed.bitwiseAND(sentinel - 1))


def _extract_ngrams(strings: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed n-gram of every modelled byte, and each text's offset into that array."""
    normalized = split_words(strings).texts()
    prefix, suffix, separator = (
        pa.scalar(_BOUNDARY * n, normalized.type) for n in (order, 1, 0)
    )
    data, offsets = to_byte_buffer(
        pc.binary_join_element_wise(prefix, normalized, suffix, separator)
    )
    sliding_windows = np.ndarray(len(data), ">u8", np.pad(data, (0, 7)), strides=1)
    packed = (sliding_windows >> np.uint64(8 * (7 - order))).view(np.int64)
    cross_boundary_indices = (offsets[1:, None] - 1 - np.arange(order)).ravel()
    return np.delete(packed, cross_boundary_indices), offsets - order * np.arange(
        len(offsets)
    )


@dataclass(frozen=True)
class WordCounts:
    """Token frequencies as ``(word, n)`` rows, and the total token count.

    A text's tokens are its ASCII-lowercased words plus an end token, which is the empty string.
    """

    table: SizedFrame
    n_tokens: int


def count_words(docs: DataFrame) -> WordCounts:
    """Count the tokens of all documents."""

    def count_batch(strings: pa.Array) -> Columns:
        vocab, token_ids, _ = _tokens(strings)
        return vocab, np.bincount(token_ids)

    table = stage(
        count_keys(texts(docs), count_batch, "word binary"),
        total=F.coalesce(F.sum("n"), F.lit(0)),
    )
    return WordCounts(table, table.metrics["total"])


def score_words(
    docs: DataFrame,
    counts: WordCounts,
    smoothing: float = 0.1,
    cached_words: int = 250_000,
) -> DataFrame:
    """Return ``(doc_id, text_hash, n_tokens, n_known, score)`` for every row.

    The score sums ``log10((n + smoothing) / (N + smoothing * (V + 1)))`` over the tokens, where N
    is the training token count and V the vocabulary size. A null or empty text contains only the
    end token. Each task caches the ``cached_words`` most frequent words, and cache misses are
    resolved with a join; the cache size does not affect the result.
    """
    cacheable = counts.table.rows.filter(F.length("word") <= _LONGEST_CACHED_WORD)
    cache = collect_most_frequent(cacheable, cached_words)
    cache_vocab = cache["word"].combine_chunks().cast(pa.large_binary())
    cache_log_counts = np.append(np.log10(cache["n"].to_numpy() + smoothing), 0.0)

    def score_cached(strings: pa.Array) -> Columns:
        vocab, token_ids, offsets = _tokens(strings)
        indices = pc.index_in(vocab, cache_vocab).fill_null(-1).to_numpy()[token_ids]
        misses = np.flatnonzero(indices < 0)
        uncached = to_list_array(
            vocab.take(token_ids[misses]), np.searchsorted(misses, offsets)
        )
        return (
            np.diff(offsets),
            sum_segments(cache_log_counts[indices], offsets),
            uncached.value_lengths(),
            uncached,
        )

    schema = "n_tokens long, logs double, n_rest long, rest array<binary>"
    partial_scores = stage(map_texts(with_row_keys(docs), score_cached, schema)).rows
    uncached = partial_scores.select("row_key", F.explode("rest").alias("word"))
    joined = lookup(uncached, counts.table, ["word"], "left", keys_from=uncached)
    uncached_sums = joined.groupBy("row_key").agg(
        F.count("n").alias("rest_known"),
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + smoothing)).alias("rest_logs"),
    )
    log_counts = F.col("logs") + F.coalesce("rest_logs", F.lit(0))
    log_total = math.log10(counts.n_tokens + smoothing * (counts.table.count + 1))
    return partial_scores.join(uncached_sums, "row_key", "left").select(
        "doc_id",
        "text_hash",
        "n_tokens",
        (
            F.col("n_tokens") - F.col("n_rest") + F.coalesce("rest_known", F.lit(0))
        ).alias("n_known"),
        (log_counts - F.col("n_tokens") * log_total).alias("score"),
    )


def _tokens(strings: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize a batch and return its vocabulary, token IDs and per-text offsets."""
    words = split_words(strings)
    vocab, token_ids = words.distinct()
    vocab_with_end = pa.concat_arrays([vocab, pa.array([b""], vocab.type)])
    ids_with_end = np.insert(token_ids, words.bounds[1:], len(vocab))
    return vocab_with_end, ids_with_end, words.bounds + np.arange(len(words.bounds))
