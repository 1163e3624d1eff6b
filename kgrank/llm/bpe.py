"""Byte-level BPE encoding and decoding, vectorized over padded matrices.

Texts are pre-tokenized with a regex, and the distinct pieces in each batch are bucketed by length.
Each bucket is a padded matrix of token ids with one row per piece. Every iteration merges the
leftmost lowest-ranked pair in each row, shrinks the matrix by one column and removes finished rows.

The cost per row is quadratic in its length, so long pieces are encoded in overlapping windows and
spliced at a token that adjacent windows share. The result is exact: a token sequence is the
encoding of its text if and only if every adjacent pair is the encoding of that pair's text, because
the first merge across a token boundary would also occur if the pair were encoded in isolation.
"""

from __future__ import annotations

import os
from base64 import b64decode
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kgrank.llm.documents import SCHEMAS, texts
from kgrank.llm.splitting import compile_splitter
from kgrank.llm.text_arrays import (
    Columns,
    KeyHashTable,
    to_list_array,
    map_texts,
    sizes_to_offsets,
    to_byte_buffer,
)

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"
MULTILINGUAL_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization pattern used by the public 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_WINDOW_BYTES = 256
_OVERLAP_BYTES = 64
_WINDOWS_PER_MATRIX = 512
_BUCKET_WIDTHS = (4, 6, 8, 10, 12, 16, 24, 32, 64, 128, _WINDOW_BYTES)
# Sentinel that marks padding in id arrays and unmergeable pairs in rank arrays.
_NO_RANK = np.iinfo(np.int32).max


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip every document and return checksums for comparison with another tokenizer.

    Returns ``(doc_id, n_tokens, ids_sha256, decoded_sha256)``. Token ids are hashed as a string of
    space-separated decimals.
    """
    codec = BytePairCodec(read_tokens(DEFAULT_RANKS_FILE))
    docs = spark.read.schema(SCHEMAS["documents"]).parquet(
        f"{data_dir}/documents.parquet"
    )
    return encode(docs, codec, round_trip=True).select(
        "doc_id",
        "n_tokens",
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def read_tokens(file_name: str, folder: str | None = None) -> list[bytes]:
    """Return the tokens in a ranks file, ordered by rank. A token's rank is also its id.

    ``folder`` defaults to the ``TOKENIZER_DIR`` environment variable. The file is read on the
    driver, so executors do not need access to it.
    """
    lines = (
        Path(folder or os.environ["TOKENIZER_DIR"], file_name).read_bytes().splitlines()
    )
    by_rank = {
        int(rank): b64decode(token)
        for token, rank in map(bytes.split, filter(None, lines))
    }
    if sorted(by_rank) != list(range(len(by_rank))):
        raise ValueError(f"The ranks in {file_name} do not run from 0 without gaps")
    if len({token for token in by_rank.values() if len(token) == 1}) < 256:
        raise ValueError(f"{file_name} lacks a token for some byte")
    return [by_rank[rank] for rank in range(len(by_rank))]


class BytePairCodec:
    """BPE encoder and decoder for Arrow arrays. Each token's index is its rank and id."""

    def __init__(self, tokens: Sequence[bytes], pattern: str = SPLIT_PATTERN) -> None:
        ids = {token: rank for rank, token in enumerate(tokens)}
        merges = {
            ids[token[:split]] << 32 | ids[token[split:]]: rank
            for token, rank in ids.items()
            for split in range(1, len(token))
            if token[:split] in ids and token[split:] in ids
        }
        self._splitter = compile_splitter(pattern)
        self._tokens = pa.array(tokens, pa.binary())
        self._lengths = np.array(list(map(len, tokens)), np.int32)
        self._byte_ids = np.array([ids[bytes([byte])] for byte in range(256)], np.int32)
        self._pairs = KeyHashTable(np.array(list(merges), np.int64))
        self._pair_ranks = np.array([*merges.values(), _NO_RANK], np.int32)

    def encode(self, strings: pa.Array) -> pa.Array:
        """Return a list of token ids for each string. Special tokens are not supported."""
        pieces = self._splitter.split(strings)
        distinct = pieces.values.cast(pa.binary()).dictionary_encode()
        piece_ids = self._encode_pieces(distinct.dictionary).take(distinct.indices)
        return pa.ListArray.from_arrays(
            piece_ids.offsets.take(pieces.offsets), piece_ids.values
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each id list to bytes, or to null if it is null or has a null or unknown id."""
        flat_ids = ids.flatten()
        is_known = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(is_known, flat_ids, None))
        offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        return pc.if_else(
            ids.is_valid(), pc.binary_join(to_list_array(tokens, offsets), b""), None
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode pieces by merging their byte ids in place, then dropping the leftover padding."""
        data, offsets = to_byte_buffer(pieces)
        starts, lengths = offsets[:-1], np.diff(offsets)
        ids = np.append(self._byte_ids[data], np.int32(_NO_RANK))

        # A piece in the vocabulary maps directly to its token, even if no merges would produce it.
        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        is_token = vocab_ids >= 0
        ids[:-1][np.repeat(is_token, lengths)] = _NO_RANK
        ids[starts[is_token]] = vocab_ids[is_token]

        for prev_width, width in pairwise((0, *_BUCKET_WIDTHS)):
            rows = np.flatnonzero(
                ~is_token & (lengths > prev_width) & (lengths <= width)
            )
            columns = np.arange(width + 1)
            indices = np.where(
                columns < lengths[rows, None], starts[rows, None] + columns, -1
            )
            ids[indices] = self._merge_rows(ids[indices])
        long_rows = np.flatnonzero(~is_token & (lengths > _WINDOW_BYTES))
        self._merge_long(ids, starts[long_rows], offsets[long_rows + 1])

        token_positions = np.flatnonzero(ids != _NO_RANK)
        return to_list_array(
            ids[token_positions], np.searchsorted(token_positions, offsets)
        )

    def _merge_rows(self, ids: np.ndarray) -> np.ndarray:
        """Apply BPE merges to each row until none remain. The last column must be padding."""
        merged = np.full_like(ids, _NO_RANK)
        source_rows = np.arange(len(ids))
        ranks = self._rank(ids.ravel(), np.roll(ids, -1)).reshape(ids.shape)
        while len(ids):
            pos = ranks.argmin(axis=1)
            min_rank = ranks[np.arange(len(ids)), pos]
            can_merge = min_rank != _NO_RANK
            merged[source_rows[~can_merge], : ids.shape[1]] = ids[~can_merge]

            keep_mask = can_merge[:, None] & (
                np.arange(ids.shape[1]) != pos[:, None] + 1
            )
            source_rows = source_rows[can_merge]
            pos = pos[can_merge]
            min_rank = min_rank[can_merge]
            shape = (len(pos), ids.shape[1] - 1)
            rows = np.arange(len(pos))
            ids = ids[keep_mask].reshape(shape)
            ranks = ranks[keep_mask].reshape(shape)
            ids[rows, pos] = min_rank
            ranks[rows, pos] = self._rank(min_rank, ids[rows, pos + 1])
            # At position 0 the index wraps to the last column, which is padding and never merges.
            ranks[rows, pos - 1] = self._rank(ids[rows, pos - 1], min_rank)
        return merged

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pair_ranks[
            self._pairs.find(left.astype(np.int64) << 32 | right.ravel())
        ]

    def _merge_long(
        self, ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> None:
        """Merge long pieces in place, storing each token id at the offset of its first byte."""
        unmerged = ids.copy()
        for start, end in zip(starts, ends):
            ids[start:end] = _NO_RANK

        # Windows over repetitive text rarely align with its token boundaries and must be
        # re-encoded, but their contents also repeat, so cache the results.
        @lru_cache(maxsize=_WINDOWS_PER_MATRIX)
        def merge_window(byte_ids: bytes) -> np.ndarray:
            row = np.append(np.frombuffer(byte_ids, np.int32), np.int32(_NO_RANK))
            return self._at_first_bytes(self._merge_rows(row[None])[0])

        for (start, pos, end), tokens in self._merge_windows(unmerged, starts, ends):
            lookback = 0
            while pos > start:
                existing = ids[pos:end]
                if len(
                    shared := np.flatnonzero(
                        (tokens == existing) & (tokens != _NO_RANK)
                    )
                ):
                    pos, tokens = pos + shared[0], tokens[shared[0] :]
                    break
                # No shared token: retry from a known token boundary with exponential lookback.
                pos = max(start, pos - lookback)
                lookback = 2 * lookback + _OVERLAP_BYTES
                while ids[pos] == _NO_RANK:
                    pos -= 1
                tokens = merge_window(unmerged[pos:end].tobytes())
            ids[pos:end] = tokens

    def _merge_windows(
        self, ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[tuple[tuple[int, int, int], np.ndarray]]:
        """Yield ``((piece_start, window_start, window_end), tokens)`` for each window."""
        windows = [
            (start, window_start, min(window_start + _WINDOW_BYTES, end))
            for start, end in zip(starts.tolist(), ends.tolist())
            for window_start in range(
                start, end - _OVERLAP_BYTES, _WINDOW_BYTES - _OVERLAP_BYTES
            )
        ]
        for batch_start in range(0, len(windows), _WINDOWS_PER_MATRIX):
            batch = windows[batch_start : batch_start + _WINDOWS_PER_MATRIX]
            _, window_starts, window_ends = np.array(batch).T
            indices = window_starts[:, None] + np.arange(_WINDOW_BYTES + 1)
            merged = self._merge_rows(
                ids[np.where(indices < window_ends[:, None], indices, -1)]
            )
            yield from zip(batch, map(self._at_first_bytes, merged))

    def _at_first_bytes(self, row: np.ndarray) -> np.ndarray:
        tokens = row[row != _NO_RANK]
        offsets = sizes_to_offsets(self._lengths[tokens])
        aligned = np.full(offsets[-1], _NO_RANK, np.int32)
        aligned[offsets[:-1]] = tokens
        return aligned


def encode(
    docs: DataFrame, codec: BytePairCodec, round_trip: bool = False
) -> DataFrame:
    """Tokenize every row into ``(doc_id, n_tokens, ids)`` without a shuffle.

    Null or empty text produces no ids, and long text is never truncated. Rank ties go to the
    leftmost pair. Rows with a null or duplicate id are encoded normally, and empty input returns no
    rows. ``round_trip`` adds a ``decoded`` column with the ids decoded back to bytes.
    """

    def encode_batch(strings: pa.Array) -> Columns:
        ids = codec.encode(strings)
        return [ids.value_lengths(), ids, *([codec.decode(ids)] if round_trip else [])]

    output_schema = "n_tokens long, ids array<int>" + (
        ", decoded binary" if round_trip else ""
    )
    return map_texts(texts(docs).drop("text_hash"), encode_batch, output_schema)


def decode(encoded: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode ``(doc_id, ids)`` into ``(doc_id, decoded)``, with null if any token id is unknown.

    The output is binary because a truncated id list may end in the middle of a UTF-8 character.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(["doc_id"]).append_column(
                "decoded", codec.decode(batch["ids"])
            )

    ids_df = encoded.select(F.col("doc_id").cast("long").alias("doc_id"), "ids")
    return ids_df.mapInArrow(decode_batches, "doc_id long, decoded binary")
