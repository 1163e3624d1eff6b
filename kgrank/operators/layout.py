"""Partition a large triple table and its text into blocks, so the text is not shuffled again.

Assigning term IDs first would shuffle the text to group it, the triples to deduplicate them and
again to partition them, and the text once more to label them. Here each triple is shuffled once,
by the checksum of its subject. Each block then requests its term IDs from the blocks that own those
terms, also chosen by checksum. The owners compare the full text, so IDs are collision-free.
"""

from __future__ import annotations

import math
import sys
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgrank.functions.terms import POSITION_IDS, POSITIONS
from kgrank.operators.propagation import create_iteration_session
from kgrank.plans.checkpoints import Checkpoint, SizedFrame, materialize
from kgrank.plans.parcels import (
    BATCH_ROWS,
    Inbox,
    BlockResult,
    iter_batch_indices,
    delivered,
    map_blocks,
    kept,
    block_state_to_dataframe,
    pack_arrays,
    pack_rows,
    group_indices_by_block,
    take_strings,
    unpack,
)
from kgrank.session import rebind_to_session, get_shuffle_partitions

# Pickle this module by value, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A subject with over 1/SPLITS_PER_BLOCK of an average block's rows is spread across all blocks.
SPLITS_PER_BLOCK = 16
# Bytes of row text that count as one link when sizing blocks.
_TEXT_BYTES_PER_LINK = 24
# Size in bytes of an ``(id, term, degree)`` row, excluding its text.
_TERM_BYTES = 32


@dataclass(frozen=True)
class BlockLayout:
    """Deduplicated triples partitioned into blocks.

    Attributes:
        cells: Each block's triples, as serialized by ``build_cell_block_result``. ``rank`` is the
            index of each of the block's terms in ``texts``.
        texts: Each block's sorted ``term`` list. ``is_spread`` flags the skewed subjects, which
            may also have triples in other blocks.
        terms: The term table, with schema ``(id, term, degree)``.
        triples: The triple table, with schema ``(s_id, p_id, o_id, copies)``.
    """

    cells: Checkpoint
    texts: Checkpoint
    terms: SizedFrame
    triples: DataFrame
    n_triples: int


def build_block_layout(rows: DataFrame, links_per_row: int) -> BlockLayout | None:
    """Partition complete ``(s, p, o, copies)`` rows into blocks; return None for empty input."""
    parent_session = rows.sparkSession
    checksum = F.crc32(F.col("s").cast("binary"))
    row_bytes = sum(F.octet_length(name).cast("long") for name in POSITIONS)
    size_exprs = F.count("*").alias("n"), F.sum(row_bytes).alias("text")
    key_sizes = rows.groupBy(checksum.alias("key")).agg(*size_exprs)
    subject_stats = materialize(
        key_sizes, drop=["text"], n_rows=F.sum("n"), text_bytes=F.sum("text")
    )
    n_rows = subject_stats.metrics["n_rows"]
    text_bytes = subject_stats.metrics["text_bytes"]
    if not n_rows:
        return None
    text_links = math.ceil(text_bytes / _TEXT_BYTES_PER_LINK)
    spark = create_iteration_session(
        parent_session, max(links_per_row * n_rows, text_links)
    )
    n_blocks = get_shuffle_partitions(spark)

    hot_keys = subject_stats.rows.filter(
        F.col("n") > n_rows / (SPLITS_PER_BLOCK * n_blocks)
    )
    flagged = rows.join(F.broadcast(hot_keys), checksum == F.col("key"), "left")
    is_skewed = F.col("key").isNotNull()
    block = F.pmod(
        F.when(is_skewed, F.xxhash64(*POSITIONS)).otherwise(checksum), n_blocks
    )
    routing_cols = block.cast("int").alias("block"), is_skewed.alias("is_spread")
    copies = F.coalesce(F.col("copies").cast("long"), F.lit(0)).alias("copies")
    packed = pack_rows(
        rebind_to_session(spark, flagged.select(*routing_cols, *POSITIONS, copies)),
        _pack_triples,
    )
    texts = map_blocks(
        partial(_shuffle_block_terms, n_blocks=n_blocks), packed, n_sums=1
    )
    subject_stats.release()
    assign_ids = partial(_assign_term_ids, n_blocks=n_blocks)
    term_blocks = map_blocks(
        assign_ids, delivered(texts), kept(texts, "texts"), n_sums=3
    )
    encode_triples = partial(_encode_block_triples, n_blocks=n_blocks)
    cells = map_blocks(encode_triples, kept(texts, "texts"), delivered(term_blocks))

    n_terms, term_bytes, n_occurrences = (
        int(term_blocks.metrics[f"sum{k}"]) for k in range(3)
    )
    terms = block_state_to_dataframe(
        parent_session,
        term_blocks,
        _iter_term_batches,
        "id bigint, term string, degree bigint",
    )
    size_bytes = n_terms * _TERM_BYTES + term_bytes
    metrics = {"n_occurrences": n_occurrences}
    schema = ", ".join(f"{name} bigint" for name in (*POSITION_IDS, "copies"))
    triples = block_state_to_dataframe(
        parent_session, cells, _iter_triple_id_batches, schema
    )
    n_triples = int(texts.metrics["sum0"])
    return BlockLayout(
        cells,
        texts,
        SizedFrame(terms, n_terms, size_bytes, metrics),
        triples,
        n_triples,
    )


def build_cell_block_result(
    ids: np.ndarray,
    term_indices: np.ndarray,
    copies: np.ndarray,
    n_blocks: int,
    **extra_arrays: np.ndarray,
) -> BlockResult:
    """Store triples sorted by subject, and register each term with the block that owns its ID.

    ``term_indices`` has one row per triple position and indexes into the ascending ``ids``.
    """
    s, p, o = term_indices.astype(np.int32)
    order = np.argsort(s.astype(np.int64) * len(ids) + o)
    outbox = {
        owner: pack_arrays(id=ids[idx])
        for owner, idx in group_indices_by_block(ids % n_blocks).items()
    }
    cells = pack_arrays(
        id=ids, s=s[order], p=p[order], o=o[order], copies=copies[order], **extra_arrays
    )
    return BlockResult(cells, outbox)


def _pack_triples(rows: pa.Table) -> bytes:
    """Serialize rows as a sorted term dictionary and indices, deduplicating before the shuffle."""
    dictionary, term_indices = _dictionary_encode(
        [chunk for name in POSITIONS for chunk in rows[name].chunks]
    )
    term_indices = term_indices.astype(np.min_scalar_type(len(dictionary))).reshape(
        3, -1
    )
    is_skewed = np.zeros(len(dictionary), bool)
    is_skewed[term_indices[0]] = rows["is_spread"].to_numpy()
    return pack_arrays(
        term=dictionary,
        is_spread=is_skewed,
        **_deduplicate_triples(term_indices, rows["copies"].to_numpy()),
    )


def _deduplicate_triples(
    term_indices: np.ndarray, copies: np.ndarray
) -> dict[str, np.ndarray]:
    order = np.lexsort(term_indices[::-1])
    term_indices = term_indices[:, order]
    group_starts = np.flatnonzero(
        np.append(True, (term_indices[:, 1:] != term_indices[:, :-1]).any(axis=0))
    )
    triples = {name: idx[group_starts] for name, idx in zip(POSITIONS, term_indices)}
    return triples | {"copies": np.add.reduceat(copies[order], group_starts)}


def _dictionary_encode(texts: list[pa.Array]) -> tuple[pa.Array, np.ndarray]:
    """Return the sorted dictionary of distinct strings and each input string's index in it."""
    encoded = pa.chunked_array(
        [text.cast(pa.large_string()) for text in texts]
    ).dictionary_encode()
    if not len(encoded):
        return pa.array([], pa.large_string()), np.zeros(0, np.int32)
    dictionary = encoded.chunks[-1].dictionary
    order = pc.sort_indices(dictionary).to_numpy()
    codes = np.concatenate([chunk.indices.to_numpy() for chunk in encoded.chunks])
    return dictionary.take(order), np.argsort(order).astype(np.int32)[codes]


def _shuffle_block_terms(block: int, packed: list[bytes], n_blocks: int) -> BlockResult:
    """Deduplicate a block's triples, and send each term to the block that assigns its ID."""
    parts = [unpack(payload) for payload in packed]
    dictionary, codes = _dictionary_encode([part["term"] for part in parts])
    code_maps = np.split(codes, np.cumsum([len(part["term"]) for part in parts]))
    term_indices = [
        code_map[np.array([x[name] for name in POSITIONS])]
        for x, code_map in zip(parts, code_maps)
    ]
    triples = _deduplicate_triples(
        np.hstack(term_indices), np.concatenate([x["copies"] for x in parts])
    )
    is_skewed = np.zeros(len(dictionary), bool)
    degree = np.zeros(len(dictionary), np.int64)
    is_skewed[codes[np.concatenate([part["is_spread"] for part in parts])]] = True
    for name in POSITIONS:
        np.add.at(degree, triples[name], triples["copies"])

    checksums = map(
        zlib.crc32, dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    )
    owners = (np.fromiter(checksums, np.int64, len(dictionary)) % n_blocks).astype(
        np.int32
    )
    # A block reads the terms it owns locally, so it only needs an empty request to trigger it.
    requests = group_indices_by_block(owners) | {block: np.zeros(0, np.int32)}
    outbox = {
        owner: pack_arrays(term=dictionary.take(idx), degree=degree[idx])
        for owner, idx in requests.items()
    }
    terms = {
        "term": dictionary,
        "degree": degree,
        "numberer": owners,
        "is_spread": is_skewed,
    }
    return BlockResult(
        pack_arrays(**terms, **triples), outbox, [len(triples["copies"])]
    )


def _assign_term_ids(
    block: int, inbox: Inbox, texts: bytes | None, n_blocks: int
) -> BlockResult:
    """Assign IDs to the distinct requested terms, and reply with their delta-encoded indices."""
    requests = {sender: unpack(payload) for sender, payload in inbox.items()}
    if texts:
        local_terms = unpack(texts)
        idx = np.flatnonzero(local_terms["numberer"] == block)
        requests[block] = {
            "term": local_terms["term"].take(idx),
            "degree": local_terms["degree"][idx],
        }
    dictionary, codes = _dictionary_encode([part["term"] for part in requests.values()])
    degree = np.zeros(len(dictionary), np.int64)
    np.add.at(
        degree, codes, np.concatenate([part["degree"] for part in requests.values()])
    )
    responses = np.split(
        codes, np.cumsum([len(part["term"]) for part in requests.values()])
    )
    outbox = {
        sender: pack_arrays(steps=np.diff(x, prepend=0))
        for sender, x in zip(requests, responses)
    }
    ids = np.arange(len(dictionary)) * n_blocks + block
    sums = len(dictionary), pc.binary_length(dictionary).to_numpy().sum(), degree.sum()
    return BlockResult(
        pack_arrays(id=ids, term=dictionary, degree=degree), outbox, sums
    )


def _encode_block_triples(
    block: int, texts: bytes, inbox: Inbox, n_blocks: int
) -> BlockResult:
    block_state = unpack(texts)
    ids = np.empty(len(block_state["term"]), np.int64)
    for sender, idx in group_indices_by_block(block_state["numberer"]).items():
        ids[idx] = np.cumsum(unpack(inbox[sender])["steps"]) * n_blocks + sender
    rank = np.argsort(ids).astype(np.int32)
    term_indices = np.argsort(rank)[np.array([block_state[name] for name in POSITIONS])]
    return build_cell_block_result(
        ids[rank], term_indices, block_state["copies"], n_blocks, rank=rank
    )


def _iter_term_batches(terms: Mapping[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for idx in iter_batch_indices(len(terms["id"])):
        columns = (
            terms["id"][idx],
            take_strings(terms["term"], idx),
            terms["degree"][idx],
        )
        yield pa.record_batch(list(columns), ["id", "term", "degree"])


def _iter_triple_id_batches(
    cells: Mapping[str, np.ndarray],
) -> Iterator[pa.RecordBatch]:
    ids = {f"{name}_id": cells["id"][cells[name]] for name in POSITIONS}
    yield from pa.table({**ids, "copies": cells["copies"]}).to_batches(BATCH_ROWS)
