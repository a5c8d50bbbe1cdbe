"""Copypasta, chants and spam raids: one text posted by many users in a short time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatpulse.functions import text
from chatpulse.operators import messages as M

_US = 1_000_000


def copypasta_waves(lines: DataFrame, gap_seconds: int = 60, min_users: int = 5) -> DataFrame:
    """(text, start_ts, end_ts, message_count, users, channels): runs of messages
    with equal words, each at most `gap_seconds` after the one before, over all
    channels, by at least `min_users` users.

    Messages of one text within `gap_seconds` are always in one run, so they are
    first counted by such spans of time. The ordered window then holds a text's
    spans, not its messages, however often it is posted. Users are looked up only
    for runs with enough messages; repeated deliveries do not change them."""
    columns = ("ts", "user", "channel", "message")
    span = F.floor(F.unix_micros("ts") / F.lit(gap_seconds * _US)).cast("long")

    def said(each_once: bool) -> DataFrame:
        found = M.valid_messages(lines.where(F.col("ts").isNotNull()), columns, each_once)
        return found.select(text.plain_words(F.col("message")).alias("text"), span.alias("span"), "ts", "user", "channel").where("text != ''")

    spans = said(True).groupBy("text", "span").agg(F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("n"))
    by_time = Window.partitionBy("text").orderBy("span")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(by_time))
    starts = spans.withColumn("starts", F.coalesce(pause > gap_seconds * _US, F.lit(True)))
    runs = starts.withColumn("run", F.sum(F.col("starts").cast("long")).over(by_time))
    whole = Window.partitionBy("text", "run")
    large = runs.select(
        "text", "span", F.min("first").over(whole).alias("start_ts"), F.max("last").over(whole).alias("end_ts"),
        F.sum("n").over(whole).alias("message_count")).where(F.col("message_count") >= min_users)
    waves = said(False).join(large, ["text", "span"]).groupBy("text", "start_ts", "end_ts", "message_count")
    return waves.agg(F.countDistinct("user").alias("users"), F.countDistinct("channel").alias("channels")).where(F.col("users") >= min_users)
