"""Write a table's valid rows as text and quarantine the invalid ones in a single scan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from kgrank.session import rebind_to_session, resolve_hadoop_path, clone_session
from kgrank.sources.files import (
    make_staging_path,
    exists,
    publish,
    publishing,
    require_path_absent,
    quarantine_rejects,
    write_lines,
)

# Concurrent writers let each task keep one file open per output partition, which avoids a sort.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "3"}
# The default JSON timestamp formats truncate to milliseconds.
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_valid_lines(
    df: DataFrame,
    is_valid: Column,
    line: Column,
    path: str,
    quarantine: str | None = None,
    single_file: bool = False,
) -> None:
    """Publish the ``line`` of every valid row, and write invalid rows to a Parquet ``quarantine``.

    ``is_valid`` must never be null, and is evaluated once per row. Valid lines and JSON-serialized
    rejected rows are written to two partitions of a staging folder. The valid partition is renamed
    into place, so only the rejected rows are read again.
    """
    spark = df.sparkSession
    if not quarantine:
        with publishing(spark, path) as staging_path:
            write_lines(df.filter(is_valid), line, staging_path, single_file)
        return

    require_path_absent(spark, quarantine)
    staging_path = make_staging_path(spark, path)
    json_schema = _with_strings_as_binary(df.schema.toNullable())
    # The single-element explode stops the optimizer from inlining the predicate into both uses.
    valid_flag = F.explode(F.array(is_valid)).alias("_valid")
    flagged_df = df.select("*", F.struct("*").alias("_row"), valid_flag)
    row_json = F.to_json(F.col("_row").cast(json_schema), _LOSSLESS_JSON_OPTIONS)
    value = F.when(F.col("_valid"), line).otherwise(row_json)
    output_df = flagged_df.select(value.alias("value"), F.col("_valid").alias("valid"))
    output_df = rebind_to_session(
        clone_session(spark, _CONCURRENT_WRITER_SETTINGS), output_df
    )
    writer = (output_df.coalesce(1) if single_file else output_df).write.partitionBy(
        "valid"
    )
    writer.option("maxRecordsPerFile", 0).text(staging_path, lineSep="\n")

    valid_path = f"{staging_path}/valid=true"
    rejects_path = f"{staging_path}/valid=false"
    rejects_json = spark.read.text(
        [rejects_path] if exists(spark, rejects_path) else [], lineSep="\n"
    )
    parsed_row = F.from_json("value", json_schema, _LOSSLESS_JSON_OPTIONS).cast(
        df.schema.toNullable()
    )
    quarantine_rejects(rejects_json.select(F.inline(F.array(parsed_row))), quarantine)

    file_system, staging_hadoop_path = resolve_hadoop_path(spark, staging_path)
    file_system.create(
        resolve_hadoop_path(spark, f"{valid_path}/_SUCCESS")[1], False
    ).close()
    publish(spark, valid_path, path)
    file_system.delete(staging_hadoop_path, True)


def _with_strings_as_binary(schema: StructType) -> StructType:
    """Map string fields to binary so that JSON preserves invalid UTF-8 in quarantined rows."""
    data_types = (
        BinaryType() if isinstance(c.dataType, StringType) else c.dataType
        for c in schema
    )
    return StructType(
        [
            StructField(name, data_type)
            for name, data_type in zip(schema.names, data_types)
        ]
    )
