"""NumPy helpers to slice, tokenize, hash and count a text column in size-bounded batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

SLICE_BYTES = 2 * 2**20

Columns = Sequence[pa.Array | np.ndarray | list]

# 2^64 divided by the golden ratio: the standard odd multiplier for Fibonacci hashing of 64-bit keys.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

SPACE = ord(" ")

_NORMALIZATION_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ").lower()

_ROWS_PER_MERGE = 1_500_000


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Columns],
    added_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Replace the ``text`` column with the ``added_ddl`` columns that ``func`` computes from it."""
    passthrough_schema = df.drop("text").schema
    schema = StructType([*passthrough_schema, *StructType.fromDDL(added_ddl)])
    passthrough_cols = passthrough_schema.names
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, slice_bytes):
            columns = [*batch.select(passthrough_cols).columns, *func(batch["text"])]
            yield pa.record_batch(columns, schema=arrow_schema)
        # The Python worker is reused by other tasks, which may need this memory outside Arrow.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(map_partition, schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of whole texts that start within ``slice_bytes`` of each other."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        slice_ids = sizes_to_offsets(sizes)[:-1] // slice_bytes
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """View a string or binary array without nulls as a contiguous byte buffer and its offsets."""
    binary = values.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from bytes and offsets. The inverse of ``to_byte_buffer``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Group flat values into one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment separately, so rounding errors do not carry over. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty])
    return sums


def hash_values(values: pa.Array) -> np.ndarray:
    """Hash each string or binary value to 64 bits."""
    items = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, items), np.uint64, len(items))


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return an order-sensitive hash of each sliding window of ``width`` hashes."""
    n_windows = max(0, len(hashes) - width + 1)
    combined = hashes[:n_windows].copy()
    for offset in range(1, width):
        combined *= HASH_MULTIPLIER
        combined += hashes[offset : offset + n_windows]
    return combined


class KeyHashTable:
    """A linear-probing hash table that maps distinct 64-bit keys to their indices."""

    def __init__(self, keys: np.ndarray) -> None:
        keys = keys.view(np.uint64)
        bits = max(16, (3 * len(keys)).bit_length())
        self._shift = np.uint64(64 - bits)
        self._keys = np.append(keys, np.uint64(0))
        # When inserted in home-slot order, each key takes its home slot or follows the previous key.
        home_slots = self._home(keys)
        order = np.argsort(home_slots)
        rank = np.arange(len(keys))
        self._slots = np.full(2**bits + len(keys) + 1, -1, np.int32)
        self._slots[np.maximum.accumulate(home_slots[order] - rank) + rank] = order

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's index, or -1 if it is not in the table."""
        keys = keys.view(np.uint64)
        slots = self._home(keys)
        indices = self._slots[slots]
        pending = np.flatnonzero((indices >= 0) & (self._keys[indices] != keys))
        while len(pending):
            slots[pending] += 1
            indices[pending] = probed = self._slots[slots[pending]]
            pending = pending[(probed >= 0) & (self._keys[probed] != keys[pending])]
        return indices

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * HASH_MULTIPLIER) >> self._shift).view(np.int64)


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts in one byte buffer, each prefixed with a single space.

    Attributes:
        starts: The byte offsets of the words in ``data``.
        bounds: The offsets of the texts, measured in words.
    """

    data: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray

    def array(self) -> pa.Array:
        """Return all words, each with its leading space."""
        return to_binary_array(self.data, self.starts)

    def texts(self) -> pa.Array:
        """Return each text's words concatenated into a single value."""
        return to_binary_array(self.data, self.starts[self.bounds])

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index into it."""
        encoded = self.array().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word."""
        vocab, indices = self.distinct()
        return hash_values(vocab)[indices]


def lower_ascii(text: Column) -> Column:
    """Lowercase only the ASCII letters in a column."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return split_at_spaces(*translate_bytes(texts, _NORMALIZATION_TABLE))


def translate_bytes(texts: pa.Array, table: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Prefix each text with a space and apply a translation table; return the bytes and offsets."""
    empty = pa.scalar("", texts.type)
    space = pa.scalar(" ", texts.type)
    data, offsets = to_byte_buffer(pc.binary_join_element_wise(empty, texts, space))
    return np.frombuffer(bytearray(data).translate(table), np.uint8), offsets


def split_at_spaces(data: np.ndarray, offsets: np.ndarray) -> TokenizedTexts:
    """Split texts on runs of spaces. Each text must start with a space."""
    keep_mask = data != SPACE
    leading_spaces = np.flatnonzero(keep_mask[1:] & ~keep_mask[:-1])
    keep_mask[leading_spaces] = True
    compacted = data[keep_mask]
    starts = np.append(np.flatnonzero(compacted == SPACE), len(compacted))
    return TokenizedTexts(compacted, starts, np.searchsorted(leading_spaces, offsets))


def count_keys(
    df: DataFrame, count_func: Callable[[pa.Array], Columns], key_ddl: str
) -> DataFrame:
    """Sum, per key, the counts that ``count_func`` extracts from the ``text`` column.

    ``key_ddl`` defines the first output column, such as ``word binary``. The second is ``n``.
    """
    schema = StructType.fromDDL(f"{key_ddl}, n long")
    key_col = schema.names[0]
    arrow_schema = to_arrow_schema(schema)

    def merge_counts(partial_counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        groups = pa.Table.from_batches(partial_counts, arrow_schema).group_by(
            key_col, use_threads=False
        )
        return (
            groups.aggregate([("n", "sum")])
            .rename_columns({"n_sum": "n"})
            .to_batches(65536)
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = []
        for batch in slice_batches(batches):
            partial_counts.append(
                pa.record_batch(list(count_func(batch["text"])), schema=arrow_schema)
            )
            if sum(map(len, partial_counts)) >= _ROWS_PER_MERGE:
                yield from merge_counts(partial_counts)
                partial_counts = []
        yield from merge_counts(partial_counts)

    return (
        df.select("text")
        .mapInArrow(count_partition, schema)
        .groupBy(key_col)
        .agg(F.sum("n").alias("n"))
    )


def collect_most_frequent(counts: DataFrame, max_rows: int) -> pa.Table:
    """Collect up to ``max_rows`` rows with the highest positive ``n`` from a materialized table.

    The cutoff comes from a log-scale histogram with eight bins per doubling, which avoids a sort.
    """
    log_bin = F.floor(8 * F.log2("n"))
    max_excluded_bin, cumulative_rows = -1, 0
    for bin_id, n_rows in sorted(
        counts.groupBy(log_bin).count().collect(), reverse=True
    ):
        cumulative_rows += n_rows
        if cumulative_rows > max_rows:
            max_excluded_bin = bin_id
            break
    return counts.where(log_bin > max_excluded_bin).toArrow()
