"""Shuffle packed arrays instead of rows between numbered blocks, one block per partition.

A shuffled row spends more bytes on its key and framing than on its score. A parcel is a binary
payload of compressed arrays holding everything one block sends to another. Each block is a single
row that stays in its partition.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import lru_cache
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from kgrank.plans.checkpoints import Checkpoint, materialize
from kgrank.session import rebind_to_session, get_shuffle_partitions

# Pickle this module by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BATCH_ROWS = 8192

_CHUNK_BYTES = 32 * 2**20
_LENGTHS_SUFFIX = " lengths"
# Candidate keys to try per partition, enough for at least one to hash to every partition.
_PARTITION_KEY_CANDIDATES = 64
_BLOCK_RESULT_SCHEMA = (
    "kept binary, outbox array<struct<block int, parcel binary>>, sums array<double>"
)
_PAYLOAD_TYPE = pa.struct({"block": pa.int32(), "parcel": pa.binary()})
_BLOCK_RESULT_TYPE = pa.struct(
    {
        "kept": pa.binary(),
        "outbox": pa.list_(_PAYLOAD_TYPE),
        "sums": pa.list_(pa.float64()),
    }
)

Inbox = Mapping[int, bytes]


class BlockResult(NamedTuple):
    """A block's retained state, outgoing payloads by destination block, and partial sums."""

    kept: bytes
    outbox: Mapping[int, bytes]
    sums: Sequence[float] = ()


def pack_arrays(**arrays: np.ndarray | pa.Array) -> bytes:
    """Serialize and compress named 1-D arrays. They may differ in length but not contain nulls."""
    flat_arrays = {}
    for name, array in arrays.items():
        if isinstance(array, pa.LargeStringArray):
            flat_arrays[name], flat_arrays[name + _LENGTHS_SUFFIX] = (
                _split_bytes_and_lengths(array)
            )
        else:
            flat_arrays[name] = array
    list_arrays = {
        name: pa.LargeListArray.from_arrays([0, len(array)], pa.array(array))
        for name, array in flat_arrays.items()
    }
    batch = pa.record_batch(list_arrays)
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpack(parcel: bytes) -> dict[str, Any]:
    """Deserialize a ``pack_arrays`` payload: numbers as NumPy arrays, strings as Arrow arrays."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    batch = pa.ipc.open_stream(parcel, options=options).read_next_batch()
    arrays = {
        name: (
            array.to_numpy(zero_copy_only=False)
            if pa.types.is_primitive(array.type)
            else array
        )
        for name, array in zip(
            batch.schema.names, (column.values for column in batch.columns)
        )
    }
    for name in [name for name in arrays if name + _LENGTHS_SUFFIX in arrays]:
        offsets = np.append(
            0, np.cumsum(arrays.pop(name + _LENGTHS_SUFFIX), dtype=np.int64)
        )
        buffers = pa.py_buffer(offsets), pa.py_buffer(arrays[name])
        arrays[name] = pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)
    return arrays


def pack_values(values: np.ndarray) -> bytes:
    """Serialize a matrix of doubles losslessly, split into byte planes for better compression."""
    planes = (
        np.ascontiguousarray(values, np.float64)
        .reshape(-1)
        .view(np.uint8)
        .reshape(-1, 8)
        .T
    )
    return pack_arrays(shape=np.array(values.shape), planes=planes.ravel())


def unpack_values(parcel: bytes) -> np.ndarray:
    """Deserialize a matrix packed by ``pack_values``."""
    arrays = unpack(parcel)
    return (
        arrays["planes"]
        .reshape(8, -1)
        .T.copy()
        .view(np.float64)
        .reshape(arrays["shape"])
    )


def group_indices_by_block(blocks: np.ndarray) -> dict[int, np.ndarray]:
    """Map each block id in an array to the ascending indices at which it occurs."""
    order = np.argsort(blocks, kind="stable").astype(np.int32)
    block_ids, starts = np.unique(blocks[order], return_index=True)
    return dict(zip(block_ids.tolist(), np.split(order, starts[1:])))


def iter_batch_indices(n_rows: int) -> Iterator[np.ndarray]:
    """Yield the indices of ``n_rows`` rows in batches of at most ``BATCH_ROWS``."""
    for start in range(0, n_rows, BATCH_ROWS):
        yield np.arange(start, min(n_rows, start + BATCH_ROWS))


def take_strings(texts: pa.Array, indices: np.ndarray) -> pa.Array:
    """Return the strings at ``indices``, cast to the Arrow type that Spark expects."""
    return texts.take(indices).cast(pa.string())


def pack_table(table: pa.Table) -> bytes:
    """Serialize the columns of an Arrow table with ``pack_arrays``."""
    return pack_arrays(
        **{name: table[name].combine_chunks() for name in table.column_names}
    )


def pack_rows(
    rows: DataFrame, serializer: Callable[[pa.Table], bytes] = pack_table
) -> DataFrame:
    """Shuffle rows by ``block``, serializing the other columns into the payload list ``packed``."""

    def pack_chunk(chunk: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(chunk).combine_chunks()
        for block, indices in group_indices_by_block(table["block"].to_numpy()).items():
            payload = serializer(table.drop_columns("block").take(indices))
            yield pa.RecordBatch.from_struct_array(
                pa.array([(block, payload)], _PAYLOAD_TYPE)
            )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, chunk_bytes = [], 0
        for batch in batches:
            chunk.append(batch)
            chunk_bytes += batch.nbytes
            if chunk_bytes >= _CHUNK_BYTES:
                yield from pack_chunk(chunk)
                chunk, chunk_bytes = [], 0
        if chunk:
            yield from pack_chunk(chunk)

    payloads = rows.mapInArrow(pack_partition, "block int, parcel binary")
    return _group_by_block(payloads).agg(F.collect_list("parcel").alias("packed"))


def delivered(results: Checkpoint, name: str = "inbox") -> DataFrame:
    """Shuffle outgoing payloads, giving each block that receives any a map of sender to payload."""
    payloads = results.rows.select(
        _block_id_column(results.rows).alias("sender"), F.inline("outbox")
    )
    inbox = F.map_from_entries(F.collect_list(F.struct("sender", "parcel")))
    return _group_by_block(payloads).agg(inbox.alias(name))


def kept(results: Checkpoint, name: str) -> DataFrame:
    """Return each block's retained state as column ``name``."""
    # This groupBy needs no shuffle. It tells Spark that the key is unique; otherwise the size
    # estimate that a checkpoint inherits would be squared in every iteration.
    return results.rows.groupBy("seat").agg(F.first("kept").alias(name))


def block_state_to_dataframe(
    home: SparkSession,
    results: Checkpoint,
    to_batches: Callable[[dict[str, Any]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Unpack each block's retained state into a DataFrame in session ``home``, with no shuffle."""

    def unpack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for payload in (
            payload for batch in batches for payload in batch["kept"].to_pylist()
        ):
            yield from to_batches(unpack(payload))

    return rebind_to_session(home, results.rows.select("kept")).mapInArrow(
        unpack_partition, schema
    )


def map_blocks(
    func: Callable[..., BlockResult], *tables: DataFrame, n_sums: int = 0
) -> Checkpoint:
    """Call ``func`` for each block of the first table, passing all tables' columns by keyword.

    The tables must come from this module, so that they are co-partitioned and join without a
    shuffle. A block that receives no payloads gets an empty inbox. The results are checkpointed,
    and their partial sums are aggregated into the checkpoint's metrics.
    """
    rows = tables[0]
    for table in tables[1:]:
        rows = rows.join(table.hint("merge"), "seat", "left")
    inbox_columns = [name for name, dtype in rows.dtypes if dtype.startswith("map")]

    # Aggregating the block's single row preserves the partitioning, which a scalar UDF would lose.
    @F.arrow_udf(_BLOCK_RESULT_SCHEMA)
    def process_block(block: pa.Array) -> pa.Scalar:
        (row,) = block.to_pylist()
        result = func(
            **row | {name: dict(sorted(row[name] or [])) for name in inbox_columns}
        )
        sums = [float(value) for value in result.sums]
        return pa.scalar(
            (result.kept, list(result.outbox.items()), sums), _BLOCK_RESULT_TYPE
        )

    block_input = F.struct(
        _block_id_column(rows).alias("block"), *rows.drop("seat").columns
    )
    results = rows.groupBy("seat").agg(process_block(block_input).alias("outcome"))
    sums = {f"sum{k}": F.sum(F.col("sums")[k]) for k in range(n_sums)}
    return materialize(results.select("seat", "outcome.*"), **sums)


def _split_bytes_and_lengths(
    texts: pa.LargeStringArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Split strings into raw bytes and lengths, which compress far better than Arrow's offsets."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(0, np.int32)
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(
        offsets
    ).astype(np.int32)


def _group_by_block(payloads: DataFrame) -> GroupedData:
    partition_key = _block_partition_keys(payloads.sparkSession)[F.col("block")]
    return (
        payloads.withColumn("seat", partition_key).repartition("seat").groupBy("seat")
    )


def _block_id_column(rows: DataFrame) -> Column:
    return (
        F.array_position(_block_partition_keys(rows.sparkSession), F.col("seat")) - 1
    ).cast("int")


@lru_cache(maxsize=32)
def _block_partition_keys(spark: SparkSession) -> Column:
    """Return an array of one partition key per block, each hashing to a different partition.

    Checkpoints join without a shuffle when hash-partitioned, but not when partitioned by id.
    """
    n_partitions = get_shuffle_partitions(spark)
    candidates = spark.range(_PARTITION_KEY_CANDIDATES * n_partitions, numPartitions=1)
    partition_keys = candidates.groupBy(F.pmod(F.hash("id"), n_partitions)).agg(
        F.min("id").alias("seat")
    )
    return F.lit(sorted(row.seat for row in partition_keys.collect())).cast(
        "array<bigint>"
    )
