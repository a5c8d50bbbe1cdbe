"""From stored documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; `run`
writes it as Parquet to the shared work folder and hands it to the next. All
but the last return the columns of the documents, whatever else these are called.
Nulls, repeated rows and empty tables pass through each stage as its operator
says; the near-duplicate stage leaves one of several equal rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.llm import packing, quality, secrets, simhash
from chatpulse.llm.tables import documents, free_name, stored
from chatpulse.llm.tokenizing import read_definition


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the surface rules or the perplexity bands reject."""
    verdict = free_name(docs, "judged")
    return quality.quality(docs, into=verdict).where(f"{verdict}.kept").select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate group."""
    return simhash.first_of_each(docs)


def secret_scan(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Masks the secrets in each text."""
    scan = free_name(docs, "scan")
    found = F.size(f"{scan}.secrets") > 0
    masked = F.when(found, F.col(f"{scan}.masked")).otherwise(F.col("text"))
    length = F.when(found, F.length(masked).cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))
    return secrets.scan(docs, secrets.train(), into=scan).withColumns({"text": masked, "n_chars": length}).select(*docs.columns)


def best_fit_packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the documents into sequences of 2048 tokens."""
    return packing.pack_documents(docs, read_definition(packing.TOKENIZER))


STAGES = [
    ("quality rules", quality_rules),
    ("simhash near-dedup", near_duplicates),
    ("secret scans", secret_scan),
    ("best-fit packing", best_fit_packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
