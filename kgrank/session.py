"""Session defaults, tuning settings, the shared directory, and concurrent Spark actions."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from contextvars import copy_context
from functools import lru_cache
from typing import Any, NamedTuple

from pyspark import SparkContext, SparkFiles, inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"

# With artifact isolation, each session would recompile and warm up the same generated code.
_CODEGEN_CACHE_SETTINGS = {"spark.sql.artifact.isolation.enabled": "false"}

SESSION_DEFAULTS = {
    **_CODEGEN_CACHE_SETTINGS,
    # Checkpoints are written row by row with the application's serializer.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.kryo.classesToRegister": "org.apache.spark.sql.catalyst.expressions.UnsafeRow",
    # Capturing the call site of each column expression costs about a dozen JVM calls.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Every query plan is rendered for listeners, even when the Spark UI is disabled.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


class Setting(NamedTuple):
    """An integer tuning option read from the Spark configuration. It never affects results."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        """Return the value configured for the session, or the default."""
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size of a table, or one of its partitions, that a join may hold in memory.
BROADCAST_LIMIT = Setting("spark.kgrank.broadcastLimitBytes", 64 * 2**20)
# Terms above this degree are hubs, whose scores are broadcast in every ranking iteration.
MIN_HUB_DEGREE = Setting("spark.kgrank.minHubDegree", 256)
# Maximum hub count. The degree threshold rises until hubs fit both this and the broadcast limit.
MAX_HUBS = Setting("spark.kgrank.maxHubs", 500_000)
# Maximum number of links per task, which determines how many tasks a ranking uses.
MAX_LINKS_PER_TASK = Setting("spark.kgrank.maxLinksPerTask", 8_000_000)
# Graphs with more links than this use block-partitioned ranking, which has a higher setup cost.
MIN_BLOCKED_LINKS = Setting("spark.kgrank.minBlockedLinks", 12_000_000)
# Fan-in of the top-k tree aggregation: the number of partial lists merged into one per level.
LISTS_PER_MERGE = Setting("spark.kgrank.listsPerMerge", 64)

# Building a broadcast takes several times its measured size, and a plan may hold a few at once.
_HEAP_TO_BROADCAST_RATIO = 48


def build_session(
    app_name: str = "kgrank", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session with the library's defaults, or return the active one."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, and use it for checkpoints if none is set.

    On a cluster, configure it with ``spark.checkpoint.dir``. It may be unset only in local mode,
    where it defaults to a directory under the ``SparkFiles`` root that Spark deletes on shutdown.
    """
    context = spark.sparkContext
    checkpoint_dir = context.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_DIR, None) or checkpoint_dir
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors can reach"
            )
        shared_dir = f"file:{SparkFiles.getRootDirectory()}/checkpoints"
    if not checkpoint_dir:
        context.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the configured broadcast limit in bytes, capped at a fraction of the driver heap."""
    return min(
        BROADCAST_LIMIT.get(spark),
        _get_max_heap_bytes(spark.sparkContext) // _HEAP_TO_BROADCAST_RATIO,
    )


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = java_class(spark.sparkContext, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


@lru_cache(maxsize=8)
def java_class(context: SparkContext, name: str) -> Any:
    """Look up and cache a JVM class. Dotted access would search the classpath per name segment."""
    return getattr(context._jvm, name)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return a clone of ``spark`` with the given SQL settings overridden.

    Use it for queries that need their own settings without affecting the caller's concurrent
    queries. Cloned sessions are cached and shared, so they must not be reconfigured.
    """
    merged_settings = {**spark.conf.getAll, **_CODEGEN_CACHE_SETTINGS, **settings}
    return _new_session(spark, frozenset(merged_settings.items()))


def rebind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind another session's DataFrame to ``spark`` via a union that the optimizer removes."""
    empty_df = spark.range(0).limit(0).select()
    return empty_df.unionByName(df, allowMissingColumns=True)


@lru_cache(maxsize=1)
def _get_max_heap_bytes(context: SparkContext) -> int:
    return context._jvm.java.lang.Runtime.getRuntime().maxMemory()


@lru_cache(maxsize=32)
def _new_session(
    spark: SparkSession, settings: frozenset[tuple[str, str]]
) -> SparkSession:
    session = spark.newSession()
    for key, value in settings.difference(session.conf.getAll.items()):
        # Application-wide settings cannot be set here, but already apply to every session.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    return session


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions concurrently and return their results in order.

    All actions finish before the first failure is raised. They inherit the caller's
    ``temporary_checkpoints`` scope and job group, so cancelling the group cancels them too.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(actions))) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
