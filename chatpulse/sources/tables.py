"""Batch and streaming readers for the stored inputs.

Tables live as `<data_dir>/<name>.parquet` (a file or a folder of files). Every
reader declares its schema, so nothing is inferred and a stream can start on
an empty folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatpulse import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored input table, read with its declared schema."""
    return spark.read.schema(schemas.BY_NAME[name]).parquet(table_path(data_dir, name))


def stream_path(data_dir: str, name: str) -> str:
    """The stream source path of a stored table: a glob that matches the
    table whether it is one file or a folder that new files land in."""
    return table_path(data_dir, name) + "*"


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stored input table as a stream of newly landed Parquet files."""
    reader = spark.readStream.schema(schemas.BY_NAME[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(data_dir, name))
