"""Restore text files that were archived as tables with one row per line.

Readers strip a byte order mark (BOM) from the start of a file. If the first line of a part file
starts with a BOM, a second one is prepended so that the line round-trips unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kgrank.plans.checkpoints import materialize
from kgrank.plans.joins import POSITION_BITS, lookup
from kgrank.session import run_concurrently
from kgrank.sources.exports import ALL_FOLDERS
from kgrank.sources.files import require_path_absent, write_lines

_BOM = "\N{BYTE ORDER MARK}"


def restore_dump(lines: DataFrame, folder: str) -> str:
    """Write ``(file_name, line_no, line)`` as an N-Triples dump, and return its folder.

    Each file becomes a partition of ordered part files, so large files are written in parallel.
    """
    require_path_absent(lines.sparkSession, folder)
    sort_keys = ["file_name", "line_no"]
    sorted_df = (
        _with_min_line_numbers(lines)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    line = _escape_leading_bom(F.col("line_no") == F.col("first_no"))
    writer = sorted_df.select("file_name", line.alias("line")).write.partitionBy(
        "file_name"
    )
    writer.option("maxRecordsPerFile", 0).text(folder, lineSep="\n")
    return folder


def restore_export(
    lines: DataFrame, folder: str, subfolders: Sequence[str] = ALL_FOLDERS
) -> str:
    """Write ``(folder, line)`` as the text export of a prepared graph, and return its folder."""

    def restore_subfolder(subfolder: str) -> None:
        subfolder_lines = lines.filter(F.col("folder") == subfolder)
        write_lines(subfolder_lines, _escape_leading_bom(), f"{folder}/{subfolder}")

    run_concurrently(
        lines.sparkSession,
        *(partial(restore_subfolder, subfolder) for subfolder in subfolders),
    )
    return folder


def _with_min_line_numbers(lines: DataFrame) -> DataFrame:
    """Add each file's minimum line number as ``first_no``, or null if no line starts with a BOM."""
    if lines.filter(F.col("line").startswith(_BOM)).isEmpty():
        return lines.withColumn("first_no", F.lit(None).cast("long"))
    min_line_numbers = materialize(
        lines.groupBy("file_name").agg(F.min("line_no").alias("first_no"))
    )
    return lookup(lines, min_line_numbers, ["file_name"], "left", keys_from=lines)


def _escape_leading_bom(is_file_start: Column | bool = False) -> Column:
    line = F.col("line")
    is_part_start = (
        F.monotonically_increasing_id() % 2**POSITION_BITS == 0
    ) | is_file_start
    return F.when(
        is_part_start & line.startswith(_BOM), F.concat(F.lit(_BOM), line)
    ).otherwise(line)
