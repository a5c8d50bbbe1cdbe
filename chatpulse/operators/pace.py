"""What is new in the chat: minutes far above a channel's usual pace, and words
whose share of the chat rises."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatpulse.functions import timegrid
from chatpulse.operators import topk
from chatpulse.operators import windows as W

_US = 1_000_000
MINUTE = 60
#: Minutes of the past that make up a channel's usual pace.
BASELINE_MINUTES = 60


def highlights(messages: DataFrame, min_messages: int = 5, times_usual: int = 3) -> DataFrame:
    """(channel, start_ts, end_ts, message_count, peak_count): runs of hot minutes.

    A minute is hot with at least `min_messages` messages and `times_usual` times
    the mean of the hour before. The first hour of the chat has no usual pace, so
    no minute in it is hot. Messages are counted per minute first, so the ordered
    windows hold a channel's minutes, not its messages."""
    minute = F.floor(F.unix_micros("ts") / F.lit(MINUTE * _US)).cast("long")
    counts = messages.groupBy("channel", minute.alias("minute")).agg(F.count(F.lit(1)).alias("n"), F.min(F.unix_micros("ts")).alias("first"))
    begin = counts.agg(F.min("first")).scalar()
    before = Window.partitionBy("channel").orderBy("minute").rangeBetween(-BASELINE_MINUTES, -1)
    paced = counts.withColumn("base", F.coalesce(F.sum("n").over(before), F.lit(0)))
    hot = paced.where(
        (F.col("n") >= min_messages)
        & (F.col("n") * BASELINE_MINUTES >= F.col("base") * times_usual)
        & (F.col("minute") * (MINUTE * _US) - begin >= BASELINE_MINUTES * MINUTE * _US))
    run = F.col("minute") - F.row_number().over(Window.partitionBy("channel").orderBy("minute"))
    at = lambda minute: F.timestamp_micros(minute * (MINUTE * _US))
    return hot.withColumn("run", run).groupBy("channel", "run").agg(
        at(F.min("minute")).alias("start_ts"), at(F.max("minute") + 1).alias("end_ts"),
        F.sum("n").alias("message_count"), F.max("n").alias("peak_count")).drop("run")


def trending_words(words: DataFrame, k: int = 50, step_seconds: int = timegrid.REFRESH_SECONDS,
                   window_seconds: int = timegrid.WINDOW_SECONDS) -> DataFrame:
    """(window_end, rank, word, count, previous_count, rise): the k words whose
    share of all words rose most from one window to the next, at every step.

    Both shares of a tick have the same two totals below the line for every word,
    so words are ordered by a whole number, c * P - p * N, and never by a rounded
    share. Each step's counts are spread to the ticks of both windows and summed
    once, without a join of the two."""
    timegrid.check_grid(window_seconds, step_seconds)
    steps = window_seconds // step_seconds
    ages = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(2 * steps - 1).cast("long"))).alias("age")
    spread = W.pane_counts(words, "word", step_seconds, "n").select("pane_end", "word", "n", ages)
    tick = F.timestamp_micros(F.unix_micros("pane_end") + F.col("age") * F.lit(step_seconds * _US))
    recent = F.col("age") < steps
    counts = spread.groupBy(tick.alias("window_end"), "word").agg(
        F.sum(F.when(recent, F.col("n")).otherwise(0)).alias("count"),
        F.sum(F.when(recent, 0).otherwise(F.col("n"))).alias("previous_count"))
    totals = counts.groupBy("window_end").agg(
        F.sum("count").alias("total"), F.greatest(F.sum("previous_count"), F.lit(1)).alias("previous_total"))
    exact = lambda a, b: F.col(a).cast("decimal(19,0)") * F.col(b).cast("decimal(18,0)")
    risen = counts.where("count > 0").join(totals, "window_end").withColumn(
        "above", exact("count", "previous_total") - exact("previous_count", "total")).where("above > 0")
    ranked = topk.top_k(risen, [F.col("above").desc(), F.col("word").desc()], k, by=("window_end",))
    rise = F.col("above").cast("double") / (F.col("total").cast("double") * F.col("previous_total").cast("double"))
    return ranked.select("window_end", "rank", "word", "count", "previous_count", rise.alias("rise"))
