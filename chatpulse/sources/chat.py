"""Sources of raw chat lines beside stored tables, and the stop list.

Chat lines arrive as `(line_id, ts, line)`: a delivery id that rises with
arrival, the source stamp, and the raw protocol line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def topic_records(spark: SparkSession, brokers: str, topic: str, options: dict[str, str] | None = None) -> DataFrame:
    """The records of a Kafka topic as a stream, from its start. It needs
    Spark's Kafka package on the class path."""
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", brokers).option("subscribe", topic)
    return reader.options(**{"startingOffsets": "earliest", **(options or {})}).load()


def topic_lines(records: DataFrame) -> DataFrame:
    """Chat lines from topic records: the delivery id in decimal is the key, the
    raw line the value. A line that is sent again has another offset but the same
    key, so jobs that keep each line_id once count it once. Records with any other
    key are no chat lines and are left out."""
    line_id = F.col("key").cast("string").try_cast("bigint")
    lines = records.select(line_id.alias("line_id"), F.col("timestamp").alias("ts"), F.col("value").cast("string").alias("line"))
    return lines.where(F.col("line_id").isNotNull())


def stop_word_list(words: DataFrame) -> DataFrame:
    """Distinct entries of a stop-word table, exactly as written.

    No trimming or case change: an entry with a trailing space, a capital or
    a tab inside stays as it is (and so never matches a cleaned word).
    """
    return words.select("word").where(F.col("word").isNotNull()).distinct()
