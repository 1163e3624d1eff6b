"""Hadoop file system utilities: atomic publishing, versioning, text files and quarantining.

Publishing relies on an atomic folder rename, as Spark's own streaming checkpoints do. Nothing here
overwrites or deletes data: an aborted job leaves only a hidden staging folder that readers ignore.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kgrank.session import resolve_hadoop_path

_LOG = logging.getLogger(__name__)

# Commit markers, metadata and checksum files that writers create alongside data files.
_METADATA_FILE_PATTERN = re.compile(r"_SUCCESS|_spark_metadata|\..*\.crc")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if the path already exists."""
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists and will not be overwritten")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    """Count the paths that match a glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return len(file_system.globStatus(hadoop_path) or ())


def get_path_depth(spark: SparkSession, path: str) -> int:
    """Return the number of components in the fully qualified path."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).depth()


def list_hidden_data_files(spark: SparkSession, pattern: str) -> list[str]:
    """Recursively list data files and folders under a path or glob that Spark skips as hidden."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    matched_files = (
        status
        for status in file_system.globStatus(hadoop_path) or ()
        if status.isFile()
    )
    hidden = [
        status
        for status in matched_files
        if status.getPath().getName().startswith(("_", "."))
    ]
    while count_glob_matches(spark, f"{pattern}/*"):
        hidden += file_system.globStatus(
            resolve_hadoop_path(spark, f"{pattern}/[_.]*")[1]
        )
        pattern = f"{pattern}/[^_.]*"
    return [
        status.getPath().toString()
        for status in hidden
        if (status.isDirectory() or status.getLen())
        and not _METADATA_FILE_PATTERN.fullmatch(status.getPath().getName())
    ]


def read_parquet_or_empty(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it does not exist yet."""
    folders = [folder] if exists(spark, folder) else []
    return spark.read.schema(schema).parquet(*folders)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file, such as a report."""
    require_path_absent(spark, path)
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_manifest(spark: SparkSession, folder: str, values: Mapping[str, Any]) -> None:
    """Write metadata about a folder's tables to its ``manifest.json``."""
    write_text(spark, f"{folder}/manifest.json", json.dumps(values, indent=2) + "\n")


def read_manifest(spark: SparkSession, folder: str) -> dict[str, Any]:
    """Read the metadata written by ``write_manifest``."""
    return json.loads(read_text(spark, f"{folder}/manifest.json"))


@contextmanager
def publishing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging path to write to, and rename it to ``folder`` if the block succeeds.

    A published folder is therefore always complete, and its existence marks the work as finished.
    """
    staging_path = make_staging_path(spark, folder)
    yield staging_path
    publish(spark, staging_path, folder)


def make_staging_path(spark: SparkSession, folder: str) -> str:
    """Return a unique, hidden staging path next to ``folder``, which must not exist yet."""
    require_path_absent(spark, folder)
    file_system, target = resolve_hadoop_path(spark, folder)
    parent = file_system.makeQualified(target).getParent().toString()
    return f"{parent}/_draft-{uuid.uuid4().hex}"


def publish(spark: SparkSession, staging_path: str, folder: str) -> None:
    """Rename a completed staging folder to ``folder``, failing if the target already exists."""
    require_path_absent(spark, folder)
    (file_system, source), (_, target) = resolve_hadoop_path(
        spark, staging_path
    ), resolve_hadoop_path(spark, folder)
    # If a concurrent writer has just created the target, Hadoop moves the source inside it.
    if not file_system.rename(source, target) or exists(
        spark, f"{folder}/{source.getName()}"
    ):
        raise OSError(f"Could not publish {folder}")
    _LOG.info("Published %s", folder)


@dataclass(frozen=True)
class VersionStore:
    """Numbered, immutable versions of a dataset under ``root``. The highest version is current."""

    spark: SparkSession
    root: str

    def path(self, version: int) -> str:
        """Return the folder of a version, whether or not it has been published."""
        return f"{self.root}/v{version:08d}"

    def latest(self) -> int | None:
        """Return the latest published version number, or None if there is none."""
        names = list_names(self.spark, self.root)
        return max(
            (int(name[1:]) for name in names if re.fullmatch(r"v\d+", name)),
            default=None,
        )

    def current(self) -> int:
        """Return the latest published version number, or raise ``FileNotFoundError``."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"Nothing has been published under {self.root}")
        return version

    def current_path(self) -> str:
        """Return the folder of the current version."""
        return self.path(self.current())

    def next_path(self) -> str:
        """Return the folder in which to publish the next version."""
        version = self.latest()
        return self.path(0 if version is None else version + 1)


def write_lines(
    df: DataFrame, line: Column, path: str, single_file: bool = False
) -> None:
    """Write the ``line`` of every row to a new folder of text files.

    ``single_file`` coalesces the output to one partition, so use it only for small outputs.
    """
    require_path_absent(df.sparkSession, path)
    lines = df.select(line.alias("value"))
    writer = (lines.coalesce(1) if single_file else lines).write
    writer.option("maxRecordsPerFile", 0).text(path, lineSep="\n")


def escape_line_breaks(text: Column | str) -> Column:
    """Escape line breaks so that a malformed term cannot split a record across lines."""
    escaped = F.replace(text, F.lit("\n"), F.lit(r"\n"))
    return F.replace(escaped, F.lit("\r"), F.lit(r"\r"))


def write_report(
    spark: SparkSession, folder: str, metrics: Mapping[str, object]
) -> None:
    """Write ``report.txt`` in a folder, with one ``Label: value`` line per metric."""
    lines = "".join(f"{label}: {value}\n" for label, value in metrics.items())
    write_text(spark, f"{folder}/report.txt", lines)


class InvalidInputError(ValueError):
    """Raised in strict mode for invalid input that would otherwise be dropped."""


def require_no_rejects(rejects: DataFrame) -> DataFrame:
    """Raise on any rejected row. Otherwise return an empty DataFrame to avoid a second scan."""
    first_reject = rejects.first()
    if first_reject is not None:
        raise InvalidInputError(f"Invalid input: {str(first_reject.asDict()):.500}")
    return rejects.filter(F.lit(False))


def quarantine_rejects(
    rejects: DataFrame, quarantine: str | None = None, strict: bool = False
) -> None:
    """Raise on any rejected row if ``strict``, and write the rows unchanged to ``quarantine``."""
    if strict:
        rejects = require_no_rejects(rejects)
    if quarantine:
        require_path_absent(rejects.sparkSession, quarantine)
        observation = Observation()
        rejects.observe(observation, F.count("*").alias("rows")).write.parquet(
            quarantine
        )
        _LOG.info(
            "Set %d invalid rows aside in %s", observation.get["rows"], quarantine
        )
