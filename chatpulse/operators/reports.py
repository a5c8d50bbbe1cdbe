"""Reports over messages and words: per-hour counts, per-group leaders.

Per-group top-k uses `row_number() <= k`, which Spark plans as a partial
`WindowGroupLimit` before the shuffle: a hot channel or game ships at most k
rows per task instead of its whole vocabulary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatpulse.functions import timegrid
from chatpulse.operators import topk


def top_chatters(messages: DataFrame, k: int = 10) -> DataFrame:
    """(channel, rank, user, message_count): users with most messages per channel.

    Ties go to the user that sorts first in UTF-8 byte order.
    """
    counts = messages.groupBy("channel", "user").agg(F.count(F.lit(1)).alias("message_count"))
    ranked = topk.top_k(counts, [F.col("message_count").desc(), F.col("user").asc()], k, by=("channel",))
    return ranked.select("channel", "rank", "user", "message_count")


def top_words_by(words: DataFrame, group: str, k: int = 10) -> DataFrame:
    """(group, rank, word, count): most used words per group, ties by word descending."""
    counts = words.groupBy(group, "word").agg(F.count(F.lit(1)).alias("count"))
    ranked = topk.top_k(counts, topk.word_order(), k, by=(group,))
    return ranked.select(group, "rank", "word", "count")


def hourly_channel_counts(messages: DataFrame) -> DataFrame:
    """(hour_start, channel, message_count, users) per UTC hour and channel.

    Distinct users are counted exactly in two aggregation steps, (hour,
    channel, user) and then (hour, channel), so that no single group holds a
    set of users and a hot channel is spread by user in the first step.
    """
    stamped = messages.where(F.col("ts").isNotNull()).select(
        timegrid.hour_start(F.col("ts")).alias("hour_start"), "channel", "user"
    )
    per_user = stamped.groupBy("hour_start", "channel", "user").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("hour_start", "channel").agg(
        F.sum("n").cast("bigint").alias("message_count"), F.count(F.lit(1)).alias("users")
    )


def word_hourly_counts(words: DataFrame) -> DataFrame:
    """(hour_start, word, count, messages): occurrences and distinct messages per hour.

    If `words` come partitioned by line_id, the first step needs no shuffle."""
    stamped = words.where(F.col("ts").isNotNull()).select(
        timegrid.hour_start(F.col("ts")).alias("hour_start"), "word", "line_id"
    )
    per_line = stamped.groupBy("hour_start", "word", "line_id").agg(F.count(F.lit(1)).alias("n"))
    return per_line.groupBy("hour_start", "word").agg(
        F.sum("n").cast("bigint").alias("count"), F.count(F.lit(1)).alias("messages")
    )
