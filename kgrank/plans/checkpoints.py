"""Reliable checkpoints that truncate lineage and collect statistics during the write."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, AtomicType, BinaryType, NumericType, StringType

from kgrank.session import resolve_hadoop_path, java_class, get_shared_dir

_FIELD_BYTES = 8

_CLEANUP_STACK: ContextVar[ExitStack | None] = ContextVar("releases", default=None)


@dataclass(frozen=True)
class SizedFrame:
    """A DataFrame with its row count and size, used to choose join strategies and partitioning."""

    rows: DataFrame
    count: int
    size_bytes: float
    metrics: Mapping[str, Any]

    def project(self, *expressions: Column | str) -> SizedFrame:
        """Rename, drop or compute columns, propagating the size as an upper bound.

        The expressions must preserve the row count and must not add or lengthen strings or arrays.
        """
        rows = self.rows.select(*expressions)
        variable_bytes = self.size_bytes - _estimate_fixed_bytes(self.rows, self.count)
        size_bytes = _estimate_fixed_bytes(rows, self.count) + (
            variable_bytes if _lengths(rows) else 0
        )
        return SizedFrame(rows, self.count, size_bytes, self.metrics)

    def with_rows(self, rows: DataFrame) -> SizedFrame:
        """Reuse these statistics for a derived DataFrame that is no larger in rows or bytes."""
        return SizedFrame(rows, self.count, self.size_bytes, self.metrics)


@dataclass(frozen=True)
class Checkpoint(SizedFrame):
    """A DataFrame backed by a dedicated directory created by ``materialize`` or ``stage``.

    ``release`` deletes that directory, so loops can clean up the state of earlier iterations.
    """

    release: Callable[[], None]


@contextmanager
def temporary_checkpoints() -> Iterator[None]:
    """On exit, release all checkpoints created in the ``with`` block or decorated function.

    Intended for jobs and streaming micro-batches, which write their output elsewhere before exit.
    """
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_CLEANUP_STACK.reset, _CLEANUP_STACK.set(cleanup_stack))
        yield


def materialize(
    rows: DataFrame, drop: Sequence[str] = (), **metrics: Column
) -> Checkpoint:
    """Checkpoint a DataFrame to the shared directory so that it survives executor loss.

    ``metrics`` are aggregate expressions; ``drop`` lists columns needed only to compute them. They
    are evaluated in the job's final stage, where Spark counts a retried task only once.
    """
    get_shared_dir(rows.sparkSession)
    observation = Observation()
    observed = rows.observe(observation, *_build_metric_aggregates(rows, metrics))
    checkpointed = (observed.drop(*drop) if drop else observed).checkpoint()
    release = _make_cleanup_callback(
        rows.sparkSession, _get_checkpoint_rdd(checkpointed).getCheckpointFile().get()
    )
    return Checkpoint(checkpointed, *_parse_metrics(rows, observation.get), release)


def stage(rows: DataFrame, **metrics: Column) -> Checkpoint:
    """Materialize a DataFrame as Parquet so that later reads benefit from column pruning.

    This also gives Spark accurate size statistics. A checkpoint only inherits the plan's estimate,
    which iterative self-joins soon inflate until it has too many digits to multiply.
    """
    spark = rows.sparkSession
    path = _generate_unique_path(spark, "staged")
    observation = Observation()
    release = _make_cleanup_callback(spark, path)
    rows.observe(observation, *_build_metric_aggregates(rows, metrics)).write.parquet(
        path
    )
    staged = spark.read.schema(rows.schema).parquet(path)
    return Checkpoint(staged, *_parse_metrics(rows, observation.get), release)


def stage_result(compute: Callable[..., DataFrame], *args: Any) -> Checkpoint:
    """Stage the result of ``compute(*args)``, then release its intermediate checkpoints."""
    with ExitStack() as cleanup_stack:
        token = _CLEANUP_STACK.set(cleanup_stack)
        try:
            rows = compute(*args)
        finally:
            _CLEANUP_STACK.reset(token)
        return stage(rows)


def allocate_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, registered for cleanup like a checkpoint."""
    path = _generate_unique_path(spark, prefix)
    _make_cleanup_callback(spark, path)
    return path


def cache(checkpoint: Checkpoint) -> Callable[[], None]:
    """Persist the RDD behind a ``materialize`` checkpoint and return a callback to unpersist it.

    ``DataFrame.persist`` does not work here: Spark looks up cached data by query plan, and fails to
    match a partitioned checkpoint once a self-join has reassigned its expression ids.
    """
    sc = checkpoint.rows.sparkSession.sparkContext
    storage_levels = java_class(sc, "org.apache.spark.storage.StorageLevel")
    cached_rdd = _get_checkpoint_rdd(checkpoint.rows).persist(
        storage_levels.MEMORY_AND_DISK()
    )
    return lambda: cached_rdd.unpersist(False)


def measure(rows: DataFrame, **metrics: Column) -> SizedFrame:
    """Compute statistics without checkpointing, for inputs that are cheap to rescan."""
    values = rows.agg(*_build_metric_aggregates(rows, metrics)).first().asDict()
    return SizedFrame(rows, *_parse_metrics(rows, values))


def with_size_bound(rows: DataFrame, max_count: int) -> SizedFrame:
    """Estimate a fixed-width DataFrame's size from a maximum row count, without scanning it."""
    if _lengths(rows):
        raise TypeError(
            "Only columns of a fixed width can be sized by their number of rows"
        )
    return SizedFrame(rows, max_count, _estimate_fixed_bytes(rows, max_count), {})


def _get_checkpoint_rdd(checkpointed: DataFrame) -> Any:
    """Return the JVM RDD behind a checkpoint, which PySpark does not expose."""
    return checkpointed._jdf.logicalPlan().rdd()


def _generate_unique_path(spark: SparkSession, prefix: str) -> str:
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def _make_cleanup_callback(spark: SparkSession, owned_dir: str) -> Callable[[], None]:
    """Return a callback that deletes a directory this module has just allocated or written.

    The callback is also registered with the active cleanup stack, if there is one.
    """

    def release() -> None:
        fs, hadoop_path = resolve_hadoop_path(spark, owned_dir)
        fs.delete(hadoop_path, True)

    if cleanup_stack := _CLEANUP_STACK.get():
        cleanup_stack.callback(release)
    return release


def _build_metric_aggregates(
    rows: DataFrame, metrics: Mapping[str, Column]
) -> list[Column]:
    aggregates = {"_count": F.count("*"), **metrics}
    if lengths := _lengths(rows):
        aggregates["_bytes"] = F.sum(sum(lengths, F.lit(0.0)))
    return [aggregate.alias(name) for name, aggregate in aggregates.items()]


def _parse_metrics(
    rows: DataFrame, values: Mapping[str, Any]
) -> tuple[int, float, dict[str, Any]]:
    metrics = dict(values)
    row_count = metrics.pop("_count")
    variable_bytes = metrics.pop("_bytes", None) or 0.0
    return row_count, _estimate_fixed_bytes(rows, row_count) + variable_bytes, metrics


def _estimate_fixed_bytes(rows: DataFrame, row_count: int) -> int:
    return row_count * _FIELD_BYTES * (len(rows.columns) + 1)


def _lengths(rows: DataFrame) -> list[Column]:
    """Return a byte-length expression for each variable-width column.

    Complex types other than numeric arrays are treated as infinitely large.
    """
    lengths = []
    for field in rows.schema:
        data_type = field.dataType
        if isinstance(data_type, (StringType, BinaryType)):
            lengths.append(F.coalesce(F.octet_length(f"`{field.name}`"), F.lit(0)))
        elif isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, NumericType
        ):
            n_slots = F.array_size(f"`{field.name}`") + 2.0
            lengths.append(F.coalesce(_FIELD_BYTES * n_slots, F.lit(0.0)))
        elif not isinstance(data_type, AtomicType):
            lengths.append(F.lit(float("inf")))
    return lengths
