"""Language identification with unigram models over a shared, fixed vocabulary of subword pieces.

Each language has its own probability for every piece. A text's likelihood is summed over all of
its segmentations, so no language is penalized by a tokenization that suits another. Probabilities
are trained by expectation maximization (EM) over the same sums, as in Kudo, Subword
regularization, 2018. Texts are lowercased and split into words, each with a leading space.

The most likely language is also compared with a generic background model, which weights pieces by
rank according to Zipf's law. Noise and unseen languages score higher under the background model.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kgrank.llm.bpe import MULTILINGUAL_RANKS_FILE, read_tokens
from kgrank.llm.documents import SCHEMAS, is_held_out, clean_text_column, texts
from kgrank.llm.text_arrays import (
    Columns,
    KeyHashTable,
    TokenizedTexts,
    map_texts,
    to_byte_buffer,
    sum_segments,
    slice_batches,
    split_words,
)
from kgrank.plans.checkpoints import Checkpoint, stage
from kgrank.plans.joins import with_join_hint

UNDETERMINED = "und"
# Bounds memory use: the driver and every task hold a languages-by-pieces matrix.
MAX_LANGUAGES = 500

_LATTICE_BYTES = 2**17
_SCORED_SLICE_BYTES = 4 * 2**20
# The first ranks belong to the single bytes, whose order does not reflect their frequency.
_ZIPF_OFFSET = 256
# With fewer training texts, a language scores below the background model even on its own text.
_MIN_TEXTS_FOR_FIT = 20
# The forward algorithm takes one step per byte of a segment, so long ones are summed in blocks.
_BLOCK_BYTES = 512
# Segments with longer pieces are not summed in blocks, as the cost is quadratic in piece length.
_MAX_BLOCKED_PIECE = 16
_SAMPLE_PARTS = 16
# Resolution of the histogram that sets the sampling cutoff. Each bin grows the sample by about 1/32.
_SAMPLE_LEVELS = 32


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a fifth of the documents from training.

    Returns ``(doc_id, held_out, lang_pred, score, fit)``.
    """
    docs = spark.read.schema(SCHEMAS["documents"]).parquet(
        f"{data_dir}/documents.parquet"
    )
    model = train_language_model(
        docs.filter(~is_held_out(5)), read_tokens(MULTILINGUAL_RANKS_FILE)
    )
    predictions = identify_languages(docs, model)
    return predictions.select(
        "doc_id", is_held_out(5).alias("held_out"), "lang_pred", "score", "fit"
    )


class LanguageModel(NamedTuple):
    """Sorted ``languages``, each with a training text count and a row of piece log probabilities."""

    languages: list[str]
    n_texts: list[int]
    trie: PieceTrie
    log_probabilities: np.ndarray

    def with_background(self) -> LanguageModel:
        """Return a copy with the background model appended as the last language."""
        weights = 1 / (np.arange(self.trie.n_pieces) + _ZIPF_OFFSET)
        log_probs = np.vstack([self.log_probabilities, np.log(weights / weights.sum())])
        return LanguageModel(
            [*self.languages, UNDETERMINED], [*self.n_texts, 0], self.trie, log_probs
        )


def train_language_model(
    docs: DataFrame,
    pieces: Sequence[bytes],
    docs_per_language: int = 1000,
    iterations: int = 3,
    smoothing: float = 0.01,
) -> LanguageModel:
    """Train on the labels in the ``lang`` column, skipping rows with no label or no letters.

    Args:
        pieces: The vocabulary, most frequent pieces first. It must include every single byte.
        docs_per_language: The maximum number of training documents per language, sampled by hash.
        smoothing: The fraction of each language's probability mass spread uniformly over all pieces.
    """
    sample = _sample_per_language(docs, docs_per_language)
    doc_counts = dict(sorted(sample.rows.groupBy("lang").count().collect()))
    languages = list(doc_counts)
    trie = PieceTrie(pieces)
    uniform = np.full((len(languages), len(pieces)), 1 / len(pieces))
    model = LanguageModel(languages, list(doc_counts.values()), trie, np.log(uniform))
    for _ in range(iterations if languages else 0):
        counts = _expected_counts(sample.rows, model)
        frequencies = counts / counts.sum(axis=1, keepdims=True)
        smoothed = (1 - smoothing) * frequencies + smoothing * uniform
        model = model._replace(log_probabilities=np.log(smoothed))
    sample.release()
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(doc_id, text_hash, lang_pred, score, fit)`` for every row, using only its text.

    ``score`` is the posterior probability of the most likely language under a uniform prior; ties
    go to the first language. ``fit`` is the per-byte log-likelihood ratio of that language to the
    background model. It is negative for noise and unseen languages, and null if the language has
    too few training texts for a reliable estimate.

    A text that is null or has no letters gets ``und``, 0 and null, as does every text if the model
    has no languages. Texts are never truncated, ids may be null or duplicated, and empty input
    returns an empty result.
    """
    full_model = model.with_background()
    names = pa.array(full_model.languages)
    is_undertrained = np.array(full_model.n_texts) < _MIN_TEXTS_FOR_FIT

    def predict(strings: pa.Array) -> Columns:
        if len(names) == 1:
            return (
                [UNDETERMINED] * len(strings),
                np.zeros(len(strings)),
                [None] * len(strings),
            )
        scores, background = np.vsplit(log_likelihoods(strings, full_model), [-1])
        posterior = 1 / np.exp(scores - scores.max(axis=0)).sum(axis=0)
        has_letter = np.asarray(pc.match_substring_regex(strings, r"\p{L}"))
        best = np.where(has_letter, scores.argmax(axis=0), len(names) - 1)
        fit = (scores - background).max(axis=0) / np.maximum(
            pc.binary_length(strings), 1
        )
        return (
            names.take(best),
            posterior * has_letter,
            pa.array(fit, mask=is_undertrained[best]),
        )

    added_schema = "lang_pred string, score double, fit double"
    return map_texts(texts(docs), predict, added_schema, _SCORED_SLICE_BYTES)


def log_likelihoods(strings: pa.Array, model: LanguageModel) -> np.ndarray:
    """Return the natural-log likelihood of each text, with one row per language."""
    words = _words(strings)
    unique_words, codes = words.distinct()
    word_scores = np.empty((len(model.languages), len(unique_words)))
    for chunk in _chunk_words(unique_words):
        word_scores[:, chunk] = model.trie.lattice(unique_words[chunk]).log_likelihoods(
            model.log_probabilities
        )
    return np.array([sum_segments(row[codes], words.bounds) for row in word_scores])


def _words(strings: pa.Array) -> TokenizedTexts:
    return split_words(pc.utf8_lower(strings))


def _chunk_words(words: pa.Array) -> Iterator[slice]:
    """Yield slices that split ``words`` into chunks, to keep each lattice small."""
    offset = 0
    for chunk in slice_batches([pa.record_batch({"text": words})], _LATTICE_BYTES):
        yield slice(offset, offset + len(chunk))
        offset += len(chunk)


def _sample_per_language(docs: DataFrame, docs_per_language: int) -> Checkpoint:
    """Checkpoint a sample of each language's distinct texts, taking those with the smallest hashes.

    The cutoff comes from a histogram of the hashes, so no task processes all of a language's rows.
    """
    labelled = docs.select(
        docs["lang"].cast("string").alias("lang"), clean_text_column(docs)
    )
    valid = labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sample_hash = F.shiftrightunsigned(F.xxhash64("text"), 1)
    binned = valid.withColumns(
        {"lot": sample_hash, "level": F.floor(_SAMPLE_LEVELS * F.log1p(sample_hash))}
    )

    histogram = binned.drop("text").distinct().groupBy("lang", "level").count()
    cumulative = histogram.select(
        "*",
        F.sum("count").over(Window.partitionBy("lang").orderBy("level")).alias("taken"),
    )
    selected_bins = cumulative.filter(
        (F.col("taken") <= docs_per_language) | (F.col("taken") == F.col("count"))
    )
    cutoffs = stage(selected_bins.groupBy("lang").agg(F.max("level").alias("cutoff")))
    if cutoffs.count > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang holds {cutoffs.count} values, too many to be languages"
        )
    selected = binned.join(with_join_hint(cutoffs), "lang").filter(
        F.col("level") <= F.col("cutoff")
    )
    sample = selected.select("lang", "text").distinct().repartition(_SAMPLE_PARTS)
    return stage(sample)


def _expected_counts(sample: DataFrame, model: LanguageModel) -> np.ndarray:
    """Compute the expected count of each piece per language under the current model (E-step)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            for lang in batch["lang"].unique().to_pylist():
                lang_index = model.languages.index(lang)
                strings = batch["text"].filter(pc.equal(batch["lang"], lang))
                counts = _count_pieces(
                    strings, model.trie, model.log_probabilities[lang_index]
                )
                piece_ids = np.flatnonzero(counts)
                yield pa.record_batch(
                    {
                        "cell": lang_index * len(counts) + piece_ids,
                        "n": counts[piece_ids],
                    }
                )

    by_cell = sample.mapInArrow(count_partition, "cell long, n double").groupBy("cell")
    totals = by_cell.agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(model.log_probabilities.shape)
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _count_pieces(
    strings: pa.Array, trie: PieceTrie, log_probabilities: np.ndarray
) -> np.ndarray:
    unique_words, codes = _words(strings).distinct()
    word_counts = np.bincount(codes)
    counts = np.zeros(trie.n_pieces)
    for chunk in _chunk_words(unique_words):
        counts += trie.lattice(unique_words[chunk]).expected_counts(
            log_probabilities, word_counts[chunk]
        )
    return counts


class PieceTrie:
    """A byte trie of pieces, traversed from all positions at once. Every single byte is a piece."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        nodes, edges = {b"": 0}, []
        for piece in pieces:
            for end in range(1, len(piece) + 1):
                if piece[:end] not in nodes:
                    nodes[piece[:end]] = len(nodes)
                    edges.append(nodes[piece[: end - 1]] << 8 | piece[end - 1])
        self.n_pieces = len(pieces)
        self._edges = KeyHashTable(np.array(edges, np.int64))
        self._piece_at = np.full(len(nodes), -1, np.int32)
        self._piece_at[[nodes[piece] for piece in pieces]] = np.arange(len(pieces))

    def lattice(self, words: pa.Array) -> Lattice:
        """Build the lattice of all piece occurrences within each word. Words must be non-empty."""
        data, offsets = to_byte_buffer(words)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        length = 0
        arcs = [(starts[:0], starts[:0], self._piece_at[:0])]
        while len(starts):
            nodes = (
                self._edges.find(nodes << 8 | data[starts + length]).astype(np.int64)
                + 1
            )
            length += 1
            starts = starts[nodes > 0]
            nodes = nodes[nodes > 0]
            pieces = self._piece_at[nodes]
            matches = np.flatnonzero(pieces >= 0)
            arcs.append((starts[matches], starts[matches] + length, pieces[matches]))
            active = np.flatnonzero(~is_boundary[starts + length])
            starts, nodes = starts[active], nodes[active]
        return Lattice(*map(np.concatenate, zip(*arcs)), offsets)


class Lattice(NamedTuple):
    """A segmentation lattice: each arc is a piece between byte positions of the words at ``offsets``."""

    starts: np.ndarray
    ends: np.ndarray
    pieces: np.ndarray
    offsets: np.ndarray

    def log_likelihoods(self, log_probs: np.ndarray) -> list[np.ndarray]:
        """Return each word's log likelihood over all segmentations, for each row of ``log_probs``."""
        collapsed, log_probs = self._bridge_long_segments(log_probs)
        forward = _ForwardPass(
            collapsed.starts, collapsed.ends, collapsed.pieces, self.offsets[-1]
        )
        word_bounds = np.searchsorted(forward.cuts, self.offsets)
        return [
            sum_segments(forward.run(row)[forward.cuts[1:]], word_bounds)
            for row in log_probs
        ]

    def _bridge_long_segments(
        self, log_probs: np.ndarray
    ) -> tuple[Lattice, np.ndarray]:
        """Collapse each long segment, such as a repeated letter, into one arc of equal probability."""
        if np.diff(self.offsets).max(initial=0) <= 8 * _BLOCK_BYTES:
            return self, log_probs
        starts, ends, pieces, offsets = self
        cut_points = np.flatnonzero(_find_cut_points(starts, ends, offsets[-1]))
        totals = []
        for segment in np.flatnonzero(np.diff(cut_points) > 8 * _BLOCK_BYTES):
            start, end = cut_points[segment : segment + 2]
            in_segment = (starts >= start) & (ends <= end)
            arcs = ends[in_segment] - start, (ends - starts)[in_segment]
            if arcs[1].max() <= _MAX_BLOCKED_PIECE:
                totals.append(
                    [
                        _blockwise_forward_sum(*arcs, row[pieces[in_segment]])
                        for row in log_probs
                    ]
                )
                starts = np.append(starts[~in_segment], start)
                ends = np.append(ends[~in_segment], end)
                pieces = np.append(
                    pieces[~in_segment], log_probs.shape[1] + len(totals) - 1
                )
        return Lattice(starts, ends, pieces, offsets), np.column_stack(
            [log_probs, *totals]
        )

    def expected_counts(self, log_probs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Compute expected piece counts for the weighted words, by the forward-backward algorithm."""
        size = self.offsets[-1]
        forward = _ForwardPass(self.starts, self.ends, self.pieces, size)
        alpha = forward.run(log_probs)
        beta = _ForwardPass(
            size - self.ends, size - self.starts, self.pieces, size
        ).run(log_probs)[::-1]
        totals = np.repeat(alpha[forward.cuts[1:]], np.diff(forward.cuts))
        alpha[forward.cuts] = beta[forward.cuts] = 0.0
        arc_scores = alpha[self.starts] + log_probs[self.pieces] + beta[self.ends]
        arc_weights = np.repeat(weights, np.diff(self.offsets))[self.starts]
        return np.bincount(
            self.pieces,
            arc_weights * np.exp(arc_scores - totals[self.starts]),
            len(log_probs),
        )


def _find_cut_points(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    n_opened, n_closed = (
        np.bincount(positions, minlength=size + 1) for positions in (starts + 1, ends)
    )
    return np.cumsum(n_opened - n_closed) == 0


def _blockwise_forward_sum(
    ends: np.ndarray, lengths: np.ndarray, weights: np.ndarray
) -> float:
    """Sum over all paths through one segment, vectorizing the forward algorithm across its blocks.

    A block depends on earlier blocks only through the last few positions. Running it from each of
    these gives a small transfer matrix, and the matrices are then applied in order.
    """
    max_length = lengths.max()
    padding = -ends.max() % _BLOCK_BYTES
    arcs = np.full((padding + ends.max(), max_length), -np.inf)
    arcs[:padding, 0] = 0.0
    arcs[padding + ends - 1, lengths - 1] = weights

    identity = np.where(np.eye(max_length), 0.0, -np.inf)
    matrices = np.tile(identity, (len(arcs) // _BLOCK_BYTES, 1, 1))
    for step in range(_BLOCK_BYTES):
        step_scores = np.logaddexp.reduce(
            matrices + arcs[step::_BLOCK_BYTES, None], axis=2
        )
        matrices[:, :, 1:], matrices[:, :, 0] = matrices[:, :, :-1], step_scores
    alpha = identity[0]
    for matrix in matrices:
        alpha = np.logaddexp.reduce(alpha[:, None] + matrix)
    return alpha[0]


class _ForwardPass:
    """The forward algorithm, vectorized across all segments.

    A *cut point* is a position that no arc spans, so every path passes through it. The segments
    between cut points are therefore independent, and even a text without spaces needs few steps.
    """

    def __init__(
        self, starts: np.ndarray, ends: np.ndarray, pieces: np.ndarray, size: int
    ) -> None:
        is_cut_point = _find_cut_points(starts, ends, size)
        self.cuts = np.flatnonzero(is_cut_point)
        depths = ends - np.repeat(self.cuts[:-1], np.diff(self.cuts))[starts]

        order = np.argsort(depths * (size + 1) + ends, kind="stable")
        starts, ends = starts[order], ends[order]
        self._size, self._pieces = size, pieces[order]
        # Position 0 is the shared start state of every segment.
        self._sources = np.where(is_cut_point[starts], 0, starts)
        group_starts = np.flatnonzero(np.diff(ends, prepend=-1))
        self._targets = ends[group_starts]
        self._firsts = np.append(group_starts, len(ends))
        self._steps = [
            *np.flatnonzero(np.diff(depths[order[group_starts]], prepend=0)),
            len(group_starts),
        ]

    def run(self, log_probs: np.ndarray) -> np.ndarray:
        """Return the log probability of reaching each position from the preceding cut point."""
        alpha = np.zeros(self._size + 1)
        for start, end in pairwise(self._steps):
            arcs = slice(self._firsts[start], self._firsts[end])
            path_scores = alpha[self._sources[arcs]] + log_probs[self._pieces[arcs]]
            group_starts = self._firsts[start:end] - arcs.start
            alpha[self._targets[start:end]] = np.logaddexp.reduceat(
                path_scores, group_starts
            )
        return alpha
