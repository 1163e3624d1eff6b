"""Detect benchmark items in a corpus, including copies with changed numbers, names or units.

Documents and items are split into sliding word windows (n-grams), both verbatim and as templates,
and the windows are joined on their hash. Aligned template windows count only if their slot bindings
are consistent: each value in the item must map to a single value in the document.

A *bare* window contains only slots, so it would match every row of a numeric table. Bare windows
are therefore looked up only at positions implied by an alignment of non-bare windows.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from itertools import product
from string import ascii_letters, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kgrank.llm.documents import SCHEMAS, with_row_keys, clean_text_column
from kgrank.llm.text_arrays import (
    SPACE,
    Columns,
    TokenizedTexts,
    hash_values,
    hash_windows,
    to_list_array,
    map_texts,
    sizes_to_offsets,
    to_byte_buffer,
    split_at_spaces,
    translate_bytes,
)
from kgrank.plans.checkpoints import SizedFrame, stage
from kgrank.plans.joins import balanced_join

_WINDOWS_SCHEMA = (
    "n_words long, "
    "windows array<struct<at: long, hash: long, form: string, words: string, bare: boolean>>"
)
# Document windows are pruned before the join by a Bloom filter (2^21 64-bit words, 2 bits per key).
_BLOOM_FILTER_SHIFT = 64 - 21

NUMBER, UNIT, NAME = PLACEHOLDERS = ("<number>", "<unit>", "<name>")

# English number words.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()
# Units of length, mass, volume, time, speed, money and proportion. Plurals ending in -s also match.
_UNIT_WORDS = """
    mm cm m km millimeter centimeter meter kilometer millimetre centimetre metre kilometre
    inch inches ft foot feet yard mile
    mg g kg milligram gram kilogram ton tonne oz ounce lb pound
    ml l milliliter liter millilitre litre cup pint quart gallon
    sec second min minute h hr hour day week month year
    mph kph
    cent dollar euro yen rupee usd eur gbp
    percent degree
""".split()
# Common sentence-initial words, which are not treated as names when capitalized.
_SENTENCE_STARTERS = """
    a an the this that these those each every all some there it i you he she we they his her their
    and but or so if then after before in on at by for from of to with as
    how what when where which who why is are was were do does did can will find calculate
""".split()

_KEPT_ASCII = f"{ascii_letters}{digits}.,".encode()
_SYMBOLS_TO_SPACES = bytes(
    b if b >= 0x80 or b in _KEPT_ASCII else SPACE for b in range(256)
)
# Scripts written without spaces between words, and CJK punctuation.
_UNSPACED_SCRIPT_PATTERN = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}])"
)
_FULLWIDTH_SYMBOL_PATTERN = (
    r"[\x{3000}-\x{3004}\x{3008}-\x{3020}\x{30FB}"
    r"\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}\x{FF3B}-\x{FF40}\x{FF5B}-\x{FF65}]"
)

_LOG = logging.getLogger(__name__)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark items, either verbatim or with substituted values.

    Returns ``(doc_id, contaminated, n_items, item_id, matched_words, coverage, reparameterised,
    fixed_words)``.
    """
    docs = spark.read.schema(SCHEMAS["documents"]).parquet(
        f"{data_dir}/documents.parquet"
    )
    benchmark = spark.read.schema(SCHEMAS["benchmark"]).parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return find_contamination(docs, benchmark).drop("text_hash")


class OverlapConfig(NamedTuple):
    """Overlap thresholds for flagging a document as contaminated.

    Attributes:
        window_words: Window size in words. A shorter item forms a single window.
        min_fixed_words: Minimum number of non-slot words in a template match, counted across all
            of its windows. Does not apply to verbatim matches.
        enough_words: Number of matched words sufficient to flag an item.
        enough_share: Fraction of an item's words sufficient to flag it, even if ``enough_words``
            is not reached.
        min_consistency: Minimum fraction of non-conflicting slot bindings.
    """

    window_words: int = 8
    min_fixed_words: int = 4
    enough_words: int = 13
    enough_share: float = 0.6
    min_consistency: float = 0.9


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Match every document against all items in ``benchmark (item_id, text)``.

    Copies are detected regardless of case, punctuation and whitespace. In scripts without spaces,
    each character is a word. Every item with at least one word is searched for, in documents of any
    length. Documents and items without words, including null texts, never match, and the number of
    such items is logged. Duplicate items count once, and items with a null id are handled normally.
    Empty ``docs`` returns no rows, and an empty ``benchmark`` marks all documents as clean.

    Returns:
        One row per input row with ``doc_id``, ``contaminated`` and ``n_items`` (items found); the
        ``item_id`` (null if none), ``matched_words``, ``coverage``, ``reparameterised`` and
        ``fixed_words`` of the item with the highest coverage; and ``text_hash``. ``fixed_words``
        counts matched non-slot words and indicates how specific the match is: a one-word item
        produces many false positives. Coverage ties are broken by the highest ``fixed_words``, then
        by the smallest id, nulls first.
    """
    item_windows = _build_benchmark_windows(benchmark, config)
    widths = sorted(item_windows.metrics["widths"])
    bloom_filter = _build_bloom_filter(
        item_windows.rows.filter(F.col("hash").isNotNull())
    )

    def might_contain(hashes: np.ndarray) -> np.ndarray:
        mask = np.uint64(1) << (hashes >> 8 & 63) | np.uint64(1) << (hashes >> 16 & 63)
        return (
            bloom_filter[(hashes >> _BLOOM_FILTER_SHIFT).view(np.int64)] & mask == mask
        )

    def extract_candidates(strings: pa.Array) -> Columns:
        return _extract_windows(canonicalize(strings), widths, might_contain)

    scanned = stage(
        map_texts(with_row_keys(docs), extract_candidates, _WINDOWS_SCHEMA)
    ).rows
    doc_windows = scanned.select("row_key", F.inline("windows"))
    matches = _find_matched_items(
        _join_matching_windows(doc_windows, item_windows), config
    ).groupBy("row_key")
    best_matches = matches.agg(
        F.count("*").alias("n_items"),
        F.min_by(
            F.struct(
                "item_id", "matched_words", "coverage", "reparameterised", "fixed_words"
            ),
            F.struct(-F.col("coverage"), -F.col("fixed_words"), "item_id", "item_key"),
        ).alias("best"),
    )
    return scanned.join(best_matches, "row_key", "left").select(
        "doc_id",
        F.col("best").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "best.item_id",
        F.coalesce("best.matched_words", F.lit(0).cast("long")).alias("matched_words"),
        F.coalesce("best.coverage", F.lit(0.0)).alias("coverage"),
        F.coalesce("best.reparameterised", F.lit(False)).alias("reparameterised"),
        F.coalesce("best.fixed_words", F.lit(0).cast("long")).alias("fixed_words"),
        "text_hash",
    )


def _build_benchmark_windows(benchmark: DataFrame, config: OverlapConfig) -> SizedFrame:
    """Materialize the windows of all items. An item shorter than a window forms a single window."""

    def extract_item_windows(strings: pa.Array) -> Columns:
        items = canonicalize(strings)
        widths = {
            min(length, config.window_words)
            for length in np.diff(items.bounds).tolist()
        }
        return _extract_windows(
            items, sorted(widths - {0}), lambda hashes: np.ones(len(hashes), bool)
        )

    items = benchmark.select("item_id", clean_text_column(benchmark))
    keyed = items.select("*", F.xxhash64("item_id", "text").alias("item_key"))
    windows = map_texts(keyed, extract_item_windows, _WINDOWS_SCHEMA, slice_bytes=2**18)
    exploded = windows.select("*", F.inline_outer("windows")).select(
        "hash",
        "item_key",
        "item_id",
        F.col("n_words").alias("item_length"),
        *(
            F.col(name).alias(f"item_{name}")
            for name in ("at", "form", "words", "bare")
        ),
    )
    width = F.coalesce(F.array_size(F.split("item_form", " ")), F.lit(0))
    item_windows = stage(
        exploded.filter(
            width == F.least("item_length", F.lit(config.window_words))
        ).distinct(),
        widths=F.collect_set(F.nullif(width, F.lit(0))),
        n_bare=F.count_if("item_bare"),
        n_wordless=F.count_if(width == 0),
    )
    if n_wordless := item_windows.metrics["n_wordless"]:
        _LOG.warning(
            "%d benchmark items have no words, and cannot be searched for", n_wordless
        )
    return item_windows


def _join_matching_windows(
    doc_windows: DataFrame, item_windows: SizedFrame
) -> DataFrame:
    """Join document windows to the benchmark item windows with the same form."""
    is_bare = F.col("item_bare")
    is_equal = F.col("form") == F.col("item_form")
    non_bare, bare = (
        item_windows.with_rows(item_windows.rows.filter(cond))
        for cond in (~is_bare, is_bare)
    )
    hits = balanced_join(doc_windows.filter(~F.col("bare")), non_bare, ["hash"]).filter(
        is_equal
    )
    if not item_windows.metrics["n_bare"]:
        return hits

    offset = (F.col("at") - F.col("item_at")).alias("offset")
    alignments = hits.filter(F.col("form") != F.col("words")).select(
        "row_key", "item_key", offset
    )
    candidates = balanced_join(stage(alignments.distinct()).rows, bare, ["item_key"])
    expected = candidates.withColumn("at", F.col("offset") + F.col("item_at")).drop(
        "offset"
    )
    bare_hits = expected.join(
        doc_windows.filter(F.col("bare")), ["row_key", "at", "hash"]
    ).filter(is_equal)
    return hits.unionByName(bare_hits)


def _build_bloom_filter(windows: DataFrame) -> np.ndarray:
    """Build a 16 MiB Bloom filter of window hashes.

    A very large benchmark saturates the filter, which slows the job but never drops a match.
    """
    positions = [
        F.shiftright("hash", shift).bitwiseAND(63).cast("int") for shift in (8, 16)
    ]
    bit1, bit2 = (
        F.call_function("shiftleft", F.lit(1).cast("long"), pos) for pos in positions
    )
    word_index = F.shiftrightunsigned("hash", _BLOOM_FILTER_SHIFT).alias("word")
    masks = (
        windows.groupBy(word_index)
        .agg(F.bit_or(bit1.bitwiseOR(bit2)).alias("bits"))
        .toArrow()
    )
    bits = np.zeros(2 ** (64 - _BLOOM_FILTER_SHIFT), np.int64)
    bits[masks["word"].to_numpy()] = masks["bits"].to_numpy()
    return bits.view(np.uint64)


def _extract_windows(
    texts: CanonicalTexts,
    widths: Sequence[int],
    hash_filter: Callable[[np.ndarray], np.ndarray],
) -> Columns:
    """Return each text's word count and the windows whose hash passes ``hash_filter``.

    A window's ``form`` is either its ``words`` or, if it contains slots, its template. If all of a
    text's selected template windows are bare, they are dropped, as nothing can anchor an alignment.
    """

    def render_windows(codes: np.ndarray, starts: np.ndarray, width: int) -> pa.Array:
        words = texts.spellings.take(codes[starts[:, None] + np.arange(width)].ravel())
        return pc.binary_join(
            to_list_array(words, width * np.arange(len(starts) + 1)), " "
        )

    lengths = np.diff(texts.bounds)
    if not widths:
        return lengths, [[]] * len(lengths)
    slot_prefix_sums = sizes_to_offsets(texts.template < len(PLACEHOLDERS))
    candidates = []
    has_anchor = np.zeros(len(lengths), bool)
    for codes, width in product((texts.words, texts.template), widths):
        hashes = hash_windows(texts.hashes[codes], width)
        starts = np.flatnonzero(hash_filter(hashes))
        text_idx = np.searchsorted(texts.bounds, starts, side="right") - 1
        is_valid = starts + width <= texts.bounds[text_idx + 1]
        is_bare = np.zeros(len(starts), bool)
        if codes is texts.template:
            n_slots = slot_prefix_sums[starts + width] - slot_prefix_sums[starts]
            is_valid = is_valid & (n_slots > 0)
            is_bare = n_slots == width
            has_anchor[text_idx[is_valid & ~is_bare]] = True
        starts = starts[is_valid]
        candidates.append(
            (
                codes,
                width,
                starts,
                hashes[starts],
                text_idx[is_valid],
                is_bare[is_valid],
            )
        )

    window_arrays, text_idx_arrays = [], []
    for codes, width, starts, hashes, text_idx, is_bare in candidates:
        keep_mask = has_anchor[text_idx] | ~is_bare
        fields = {
            "at": (starts - texts.bounds[text_idx])[keep_mask],
            "hash": hashes[keep_mask].view(np.int64),
            "form": render_windows(codes, starts[keep_mask], width),
            "words": render_windows(texts.words, starts[keep_mask], width),
            "bare": is_bare[keep_mask],
        }
        window_arrays.append(pa.record_batch(fields).to_struct_array())
        text_idx_arrays.append(text_idx[keep_mask])
    text_idx = np.concatenate(text_idx_arrays)
    windows = pa.concat_arrays(window_arrays).take(np.argsort(text_idx, kind="stable"))
    return lengths, to_list_array(
        windows, sizes_to_offsets(np.bincount(text_idx, minlength=len(lengths)))
    )


def _find_matched_items(hits: DataFrame, config: OverlapConfig) -> DataFrame:
    """Align window hits, drop inconsistent alignments and keep items with sufficient overlap."""
    tokenized = hits.select(
        "*",
        F.split("form", " ").alias("kind"),
        F.split("item_words", " ").alias("old"),
        F.split("words", " ").alias("new"),
    )
    positions = F.sequence("item_at", F.col("item_at") + F.size("kind") - 1).alias(
        "place"
    )
    tokenized = tokenized.withColumn(
        "pairs", F.arrays_zip(positions, "kind", "old", "new")
    )
    group_cols = ("row_key", "item_key", "item_id", "item_length")
    offset = F.col("at") - F.col("item_at")
    is_verbatim = (F.col("form") == F.col("words")).alias("is_verbatim")
    alignments = (
        tokenized.repartition("row_key")
        .groupBy(*group_cols, offset, is_verbatim)
        .agg(F.array_distinct(F.flatten(F.collect_list("pairs"))).alias("pairs"))
    )
    bindings = F.filter("pairs", lambda pair: pair["kind"] != pair["old"])
    alignments = alignments.select(
        *group_cols,
        "is_verbatim",
        F.col("pairs.place").alias("places"),
        F.filter("pairs", lambda pair: pair["kind"] == pair["old"])["place"].alias(
            "fixed"
        ),
        F.array_distinct(
            F.transform(bindings, lambda pair: pair.dropFields("place"))
        ).alias("slots"),
    )
    # Bindings conflict when one value has multiple replacements or two names share a replacement.
    names = F.filter("slots", lambda slot: slot["kind"] == NAME)["new"]
    n_conflicts = (
        F.size("slots")
        - F.size(F.array_distinct("slots.old"))
        + F.size(names)
        - F.size(F.array_distinct(names))
    )
    n_slots = F.size("slots")
    is_consistent = n_slots - n_conflicts >= config.min_consistency * n_slots
    is_specific = F.col("is_verbatim") | (F.size("fixed") >= config.min_fixed_words)
    valid_alignments = alignments.filter(is_consistent & is_specific)

    def count_distinct_positions(positions: Column) -> Column:
        return F.size(F.array_distinct(F.flatten(F.collect_set(positions)))).cast(
            "long"
        )

    n_matched = count_distinct_positions(F.col("places"))
    n_verbatim = count_distinct_positions(F.when(F.col("is_verbatim"), F.col("places")))
    matched = valid_alignments.groupBy(*group_cols).agg(
        n_matched.alias("matched_words"),
        (n_matched > n_verbatim).alias("reparameterised"),
        count_distinct_positions(F.col("fixed")).alias("fixed_words"),
    )
    return matched.select(
        "*", (F.col("matched_words") / F.col("item_length")).alias("coverage")
    ).filter(
        (F.col("matched_words") >= config.enough_words)
        | (F.col("coverage") >= config.enough_share)
    )


class CanonicalTexts(NamedTuple):
    """A batch of texts, dictionary-encoded against ``spellings``, which lists placeholders first.

    Attributes:
        words: Dictionary index of each lowercased word.
        template: Same as ``words``, with numbers, units and names replaced by placeholders.
        bounds: Offsets of each text in ``words`` and ``template``.
    """

    spellings: pa.Array
    hashes: np.ndarray
    words: np.ndarray
    template: np.ndarray
    bounds: np.ndarray


def canonicalize(texts: pa.Array) -> CanonicalTexts:
    """Tokenize texts into words, strip punctuation and identify the template slots.

    A number starts with a digit or is a number word. A unit is a known unit word directly after a
    number. A name is any other capitalized word that is not a common sentence starter.
    """
    tokenized = _tokenize(texts)
    vocab, codes = tokenized.distinct()
    trimmed = pc.ascii_ltrim(vocab.cast(pa.string()), " ")
    lowercased = pc.utf8_lower(trimmed)
    initials = pc.utf8_slice_codeunits(trimmed, 0, 1)

    def is_in(word_list: list[str]) -> np.ndarray:
        return np.asarray(pc.is_in(lowercased, pa.array(word_list)))

    is_number = (np.asarray(pc.utf8_is_digit(initials)) | is_in(_NUMBER_WORDS))[codes]
    is_name = (np.asarray(pc.utf8_is_upper(initials)) & ~is_in(_SENTENCE_STARTERS))[
        codes
    ]
    after_number = np.append(False, is_number)
    after_number[tokenized.bounds] = False
    is_unit = (
        is_in([*_UNIT_WORDS, *(f"{unit}s" for unit in _UNIT_WORDS)])[codes]
        & after_number[:-1]
    )

    words = codes + len(PLACEHOLDERS)
    template = np.select([is_number, is_unit, is_name], range(len(PLACEHOLDERS)), words)
    spellings = pa.concat_arrays([pa.array(PLACEHOLDERS), lowercased])
    return CanonicalTexts(
        spellings, hash_values(spellings), words, template, tokenized.bounds
    )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    # Both patterns match only 3- or 4-byte UTF-8 characters, whose lead byte is at least 0xE0.
    if to_byte_buffer(texts)[0].max(initial=0) >= 0xE0:
        texts = pc.replace_substring_regex(texts, _FULLWIDTH_SYMBOL_PATTERN, " ")
        texts = pc.replace_substring_regex(texts, _UNSPACED_SCRIPT_PATTERN, r" \1 ")
    data, offsets = translate_bytes(texts, _SYMBOLS_TO_SPACES)

    def is_digit(positions: np.ndarray) -> np.ndarray:
        return data.take(positions, mode="clip") - np.uint8(ord("0")) < 10

    separators = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    data[separators[~(is_digit(separators - 1) & is_digit(separators + 1))]] = SPACE
    # UTF-8 lead bytes for U+0080 to U+00BF and U+2000 to U+2FFF: spaces, quotes and symbols.
    for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
        data[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = SPACE
    return split_at_spaces(data, offsets)
