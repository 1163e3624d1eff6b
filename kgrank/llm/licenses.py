"""License detection by n-gram matching and diagonal voting, using only DataFrame operations.

Every word n-gram in a document is hashed and joined to the template n-grams. Each match lies on a
*diagonal*, the document position minus the template position. All matches of a verbatim copy share
one diagonal; inserted or deleted words shift some of them to adjacent diagonals.

Adjacent diagonals are grouped into bands sized by the template's edit limit. Each band is verified
by its best chain of matches that advance in both the document and the template, so spurious
matches neither create nor break a detection. Where spans overlap, the highest-ranked one is kept.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kgrank.llm.documents import SCHEMAS, with_row_keys
from kgrank.llm.license_templates import (
    BASE,
    BASE_PHRASES,
    CLOSING,
    NAME,
    LICENSE_TEMPLATES,
    OPENING,
    LicenseTemplate,
)
from kgrank.llm.text_arrays import lower_ascii
from kgrank.plans.checkpoints import measure, stage
from kgrank.plans.joins import with_join_hint

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_DOCUMENT_COLUMNS = ("row_key", "doc_id", "n_words")
_TEMPLATE_COLUMNS = ("template", "label", "kind", "length", "max_edits")
_LONG_TEMPLATE_WORDS = 400


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every document with the licenses that it mentions or quotes.

    Returns ``(doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score)``.
    """
    docs = spark.read.schema(SCHEMAS["documents"]).parquet(
        f"{data_dir}/documents.parquet"
    )
    return summarize_licenses(find_license_spans(docs))


class MatchConfig(NamedTuple):
    """Settings that control how closely a span must match a template.

    Attributes:
        gram_words: The n-gram size in words. A shorter template is matched as a single n-gram.
        long_gram_words: The n-gram size for very long templates, in which short phrases repeat.
        exact_words: Templates of at most this many words, and base phrases, must match exactly.
        min_score: The minimum fraction of a longer template's words that must match. The remainder
            is the edit limit for substitutions, deletions and insertions.
    """

    gram_words: int = 3
    long_gram_words: int = 8
    exact_words: int = 8
    min_score: float = 0.75


def find_license_spans(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = BASE_PHRASES + LICENSE_TEMPLATES,
    config: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Return ``(doc_id, n_words, spans)`` for every row.

    Words are sequences of ASCII letters, digits and non-ASCII characters, ASCII-lowercased and
    indexed from 0. ``spans`` is a sorted array of ``(first_word, last_word, label, is_base, score,
    edits)``. ``score`` is the matched word count divided by the longer of template and span.

    All base phrases are reported. Among other overlapping spans, the one with the highest
    ``length - 2 * edits`` is kept, with ties broken by position and label. License names mentioned
    inside another license's text are dropped. Texts are never truncated; a null or empty text has
    no words and no spans. Rows with null or duplicate IDs are scanned independently, and empty
    input gives no rows.
    """
    matches = stage(_find_ngram_matches(docs, templates, config)).rows
    template_matches = matches.filter(F.col("template").isNotNull()).repartition(
        "row_key"
    )
    best_spans = _drop_embedded_mentions(
        _resolve_overlapping_spans(
            _verify_spans(_merge_consecutive_matches(template_matches))
        )
    )

    is_base = (F.col("kind") == BASE).alias("is_base")
    span = F.struct("first_word", "last_word", "label", is_base, "score", "edits")
    doc_spans = best_spans.groupBy("row_key").agg(
        F.sort_array(F.collect_list(span)).alias("spans")
    )
    all_docs = (
        matches.filter(F.col("at") == 0)
        .select(*_DOCUMENT_COLUMNS)
        .dropDuplicates(["row_key"])
    )
    spans = F.coalesce("spans", F.array()).alias("spans")
    return all_docs.join(doc_spans, "row_key", "left").select(
        "doc_id", "n_words", spans
    )


def summarize_licenses(doc_spans: DataFrame) -> DataFrame:
    """Summarize the output of ``find_license_spans`` for each document.

    Returns:
        ``doc_id``, ``n_words``; ``n_base``, the number of base phrases, with their minimum and
        maximum start positions as ``first_word`` and ``last_word``; ``base_labels`` and all
        ``labels``, sorted and comma-separated; and the highest span ``score``, or 0 if none.
    """
    return doc_spans.select(
        "*", F.filter("spans", lambda span: span["is_base"]).alias("base")
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("base.label")), ",").alias(
            "base_labels"
        ),
        F.array_join(F.sort_array(F.array_distinct("spans.label")), ",").alias(
            "labels"
        ),
        F.coalesce(F.array_max("spans.score"), F.lit(0.0)).alias("score"),
    )


def _merge_consecutive_matches(matches: DataFrame) -> DataFrame:
    """Merge consecutive matches on a diagonal into segments covering words ``[first, stop)``."""
    with_diagonal = matches.withColumn("diagonal", F.col("at") - F.col("place"))
    window = Window.partitionBy("row_key", "template", "diagonal").orderBy("at")
    with_segment_id = with_diagonal.withColumn(
        "stretch", F.col("at") - F.row_number().over(window)
    )
    return with_segment_id.groupBy(
        "row_key", *_TEMPLATE_COLUMNS, "diagonal", "stretch"
    ).agg(
        F.min("at").cast("long").alias("first"),
        F.max(F.col("at") + F.col("width")).alias("stop"),
    )


def _verify_spans(segments: DataFrame) -> DataFrame:
    """Group diagonals into bands, and keep each band's best chain if it is within the edit limit.

    Bands overlap by half, so any chain that shifts by at most ``max_edits`` fits in one band. The
    size of a band is bounded by its template, no matter how repetitive the document is.
    """
    bucket = F.floor(F.col("diagonal") / (F.col("max_edits") + 1))
    band = F.explode(
        F.sequence(bucket - (F.col("max_edits") > 0).cast("long"), bucket)
    ).alias("band")
    bands = segments.select("*", band).groupBy("row_key", *_TEMPLATE_COLUMNS, "band")
    merged = bands.agg(
        F.sort_array(F.collect_list(F.struct("stop", "first", "diagonal"))).alias(
            "stretches"
        ),
        F.sum(F.col("stop") - F.col("first")).alias("n_voted"),
    )
    min_matched = F.col("length") - F.col("max_edits")
    best_chain = F.array_max(_find_best_chains(F.col("stretches")))
    candidates = merged.filter(F.col("n_voted") >= min_matched).select(
        "*", F.inline(F.array(best_chain))
    )
    max_length = F.greatest("length", F.col("stop") - F.col("first"))
    return candidates.filter(F.col("gain") >= min_matched).select(
        "row_key",
        "label",
        "kind",
        "length",
        F.col("first").alias("first_word"),
        (F.col("stop") - 1).alias("last_word"),
        (F.col("matched") / max_length).alias("score"),
        (F.col("length") - F.col("gain")).alias("edits"),
    )


def _find_best_chains(segments: Column) -> Column:
    """Find the best chain ending at each segment by ``gain`` (matched minus inserted words)."""
    chains_type = "array<struct<gain: long, first: long, matched: long, stop: long, diagonal: long>>"

    def append_best_chain(chains: Column, segment: Column) -> Column:
        stop = segment["stop"]
        diagonal = segment["diagonal"]
        size = stop - segment["first"]

        def make_chain(gain: Column, first: Column, matched: Column) -> Column:
            fields = dict(
                gain=gain, first=first, matched=matched, stop=stop, diagonal=diagonal
            )
            return F.struct(*(value.alias(name) for name, value in fields.items()))

        def extend_chain(chain: Column) -> Column:
            inserted = F.greatest(diagonal - chain["diagonal"], F.lit(0))
            # Avoid double-counting words the chain already covers in the document or the template.
            added = F.least(size, stop - chain["stop"] - inserted)
            gain = chain["gain"] + added - inserted
            matched = chain["matched"] + added
            return F.when(added > 0, make_chain(gain, chain["first"], matched))

        new_chain = make_chain(size, segment["first"], size)
        best_extension = F.array_max(F.transform(chains, extend_chain))
        return F.array_append(chains, F.greatest(new_chain, best_extension))

    return F.aggregate(segments, F.array().cast(chains_type), append_best_chain)


def _resolve_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Keep all base phrases, and the top-ranked span in each group of other overlapping spans."""
    is_base = F.col("kind") == BASE
    position_window = Window.partitionBy("row_key", is_base).orderBy("first_word")
    prev_max_end = F.max("last_word").over(
        position_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "opens", F.when(F.col("first_word") <= prev_max_end, 0).otherwise(1)
    )
    grouped = flagged.withColumn("group", F.sum("opens").over(position_window))
    rank_window = Window.partitionBy("row_key", is_base, "group").orderBy(
        2 * F.col("edits") - F.col("length"), "first_word", "label", "last_word"
    )
    ranked = grouped.withColumn("rank", F.row_number().over(rank_window))
    return ranked.filter(is_base | (F.col("rank") == 1))


def _drop_embedded_mentions(spans: DataFrame) -> DataFrame:
    """Drop name matches between a license's opening and closing markers.

    Closing markers are dropped too, because on their own they do not identify a license.
    """
    kind = F.col("kind")
    marker = F.when(kind.isin(OPENING, CLOSING), F.struct("kind", "label"))
    nearest_markers = {
        side: F.last(marker, ignorenulls=True).over(
            Window.partitionBy("row_key").orderBy(order)
        )
        for side, order in (
            ("before", F.asc("first_word")),
            ("after", F.desc("first_word")),
        )
    }
    is_enclosed = (
        (F.col("before.kind") == OPENING)
        & (F.col("after.kind") == CLOSING)
        & (F.col("before.label") == F.col("after.label"))
    )
    is_embedded_mention = (kind == NAME) & F.coalesce(is_enclosed, F.lit(False))
    return spans.withColumns(nearest_markers).filter(
        ~is_embedded_mention & (kind != CLOSING)
    )


def _find_ngram_matches(
    docs: DataFrame, templates: Sequence[LicenseTemplate], config: MatchConfig
) -> DataFrame:
    """Return exact template n-gram matches, plus placeholder rows that retain every document."""
    template_ngrams, widths = _build_template_ngrams(
        docs.sparkSession, templates, config
    )
    words = F.regexp_extract_all(
        lower_ascii(F.col("text")), F.lit(_WORD_PATTERN), 0
    ).alias("words")
    tokenized = with_row_keys(docs).select("row_key", "doc_id", words)
    positions = tokenized.select(
        "*",
        F.explode(
            F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)))
        ).alias("at"),
    )
    word_cols = [f"word_{offset}" for offset in range(max(widths))]
    word_windows = positions.select(
        "row_key",
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        "at",
        *(
            F.get("words", F.col("at") + offset).alias(name)
            for offset, name in enumerate(word_cols)
        ),
    )
    hashes = F.array(*(_hash_ngram(word_cols[:width]) for width in widths))
    doc_ngrams = word_windows.select("*", F.explode(hashes).alias("hash"))

    joined = doc_ngrams.join(with_join_hint(measure(template_ngrams)), "hash", "left")
    ngram_text = F.concat_ws(
        " ", F.slice(F.array(*word_cols), 1, F.col("width").cast("int"))
    )
    is_match = F.col("gram").isNotNull() & (F.col("gram") == ngram_text)
    match_cols = (
        F.when(is_match, F.col(name)).alias(name)
        for name in (*_TEMPLATE_COLUMNS, "place", "width")
    )
    return joined.filter(is_match | (F.col("at") == 0)).select(
        *_DOCUMENT_COLUMNS, "at", *match_cols
    )


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[LicenseTemplate], config: MatchConfig
) -> tuple[DataFrame, list[int]]:
    """Return all template n-grams with their offset (``place``) and ``hash``, and their widths."""
    if not templates:
        raise ValueError("A scan needs at least one template")
    rows = []
    for template_id, (label, text, kind) in enumerate(templates):
        words = re.findall(_WORD_PATTERN, text.encode().lower().decode())
        if not words:
            raise ValueError(f"A template for {label} has no words")
        is_long = len(words) > _LONG_TEMPLATE_WORDS
        width = min(
            config.long_gram_words if is_long else config.gram_words, len(words)
        )
        is_exact = kind == BASE or len(words) <= config.exact_words
        max_edits = (
            0 if is_exact else len(words) - math.ceil(config.min_score * len(words))
        )
        metadata = dict(
            zip(_TEMPLATE_COLUMNS, (template_id, label, kind, len(words), max_edits)),
            width=width,
        )
        for offset in range(len(words) - width + 1):
            rows.append(
                {
                    **metadata,
                    "place": offset,
                    "gram": " ".join(words[offset : offset + width]),
                }
            )

    widths = sorted({row["width"] for row in rows})
    word_cols = [F.get(F.split("gram", " "), i) for i in range(max(widths))]
    ngram_hash = F.coalesce(
        *(F.when(F.col("width") == n, _hash_ngram(word_cols[:n])) for n in widths)
    )
    return (
        spark.createDataFrame(pa.Table.from_pylist(rows)).withColumn(
            "hash", ngram_hash
        ),
        widths,
    )


def _hash_ngram(words: Sequence[Column | str]) -> Column:
    return F.xxhash64(F.lit(len(words)), *words)
