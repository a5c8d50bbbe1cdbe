"""The stored text tables, and the folder that intermediate tables go to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.session import run_folder


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored documents: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored web pages: page_id, url, html."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/pages.parquet")


def text_of(column: str = "text"):
    """The text column; null counts as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written as Parquet to the shared work folder and read again: the
    plan after it starts from files that outlive lost executors."""
    path = f"{run_folder(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """`name`, or the next longer one that no column of `df` has."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name
