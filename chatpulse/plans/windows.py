"""Sliding-window jobs over stored chat lines: one tick, panes, every tick.

The tick defaults to 2026-05-04 20:00:00 UTC; the window is one hour and the
slide four seconds. Filters on `ts` are applied to the raw lines, before
parsing and deduplication, so they reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.functions import timegrid
from chatpulse.operators import messages as M
from chatpulse.operators import reports, topk
from chatpulse.operators import tokens as TK
from chatpulse.operators import windows as W
from chatpulse.plans.chat import lines, stopwords
from chatpulse.sinks.folders import tasks_for

TICK = timegrid.DEFAULT_TICK
WINDOW = timegrid.WINDOW_SECONDS
SLIDE = timegrid.SLIDE_SECONDS
STEP = timegrid.REFRESH_SECONDS
K = 50
#: Lines whose words one task counts.
LINES_TOGETHER = 1 << 16


def counted_messages(raw: DataFrame, columns=("ts", "channel")) -> DataFrame:
    """Messages the channel boards count: distinct, stamped, channel not 'error'."""
    stamped = raw.where(F.col("ts").isNotNull())
    return M.without_error_channel(M.valid_messages(stamped, columns))


def messages_to_split(raw: DataFrame, columns) -> DataFrame:
    """Distinct messages, dealt out by line_id for counting their words.

    A message takes many times its stored size once it is split, so tasks get a
    limited number of lines, not of bytes. One shuffle by line serves the dedup
    and counts per message."""
    tasks = tasks_for(raw.sparkSession, raw.count(), LINES_TOGETHER)
    return M.valid_messages(raw, columns, each_once=False).repartition(tasks, "line_id").distinct()


def stamped_words(raw: DataFrame, stop: DataFrame, carry=("ts",)) -> DataFrame:
    """Kept words of stamped messages, with `carry` columns."""
    msgs = messages_to_split(raw.where(F.col("ts").isNotNull()), ("message", *carry))
    return TK.kept_words(msgs, stop, carry=carry)


# ---- one tick ---------------------------------------------------------------


def channel_counts_at(raw: DataFrame, tick=TICK, window: int = WINDOW) -> DataFrame:
    msgs = counted_messages(W.in_window(raw, tick, window), ("channel",))
    return W.window_counts(msgs, "channel", tick, "message_count")


def word_counts_at(raw: DataFrame, stop: DataFrame, tick=TICK, window: int = WINDOW) -> DataFrame:
    words = stamped_words(W.in_window(raw, tick, window), stop, carry=())
    return W.window_counts(words, "word", tick, "count")


def channel_window_counts(spark: SparkSession, data_dir: str, tick=TICK) -> DataFrame:
    """Messages per channel in the hour before the tick."""
    return channel_counts_at(lines(spark, data_dir), tick)


def word_window_counts(spark: SparkSession, data_dir: str, tick=TICK) -> DataFrame:
    """Occurrences of each kept word in the hour before the tick."""
    return word_counts_at(lines(spark, data_dir), stopwords(spark, data_dir), tick)


def top_channels(counts: DataFrame, k: int = K) -> DataFrame:
    return topk.top_k_single(counts, topk.channel_order(), k).select(
        "window_end", "rank", "channel", "message_count"
    )


def top_channels_at_tick(spark: SparkSession, data_dir: str, tick=TICK, k: int = K) -> DataFrame:
    """The k channels with most messages in the hour before the tick."""
    return top_channels(channel_window_counts(spark, data_dir, tick), k)


def top_words_at_tick(spark: SparkSession, data_dir: str, tick=TICK, k: int = K) -> DataFrame:
    """The k most used kept words in the hour before the tick."""
    counts = word_window_counts(spark, data_dir, tick)
    return topk.top_k_single(counts, topk.word_order(), k).select("window_end", "rank", "word", "count")


def channel_count_feed_rows(spark: SparkSession, data_dir: str, tick=TICK) -> DataFrame:
    """'(channel,count)' text of every channel's count in the hour before the tick."""
    counts = channel_window_counts(spark, data_dir, tick)
    return counts.select(
        F.concat(F.lit("("), F.col("channel"), F.lit(","), F.col("message_count").cast("string"), F.lit(")")).alias(
            "value"
        )
    )


# ---- panes and every tick ---------------------------------------------------


def channel_pane_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tumbling 4 s message counts per channel."""
    msgs = counted_messages(lines(spark, data_dir))
    return W.pane_counts(msgs, "channel", SLIDE, "message_count")


def word_pane_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tumbling 4 s occurrence counts per kept word."""
    words = stamped_words(lines(spark, data_dir), stopwords(spark, data_dir))
    return W.pane_counts(words, "word", SLIDE, "count")


def channel_intervals(raw: DataFrame, window: int = WINDOW, slide: int = SLIDE) -> DataFrame:
    panes = W.pane_counts(counted_messages(raw), "channel", slide, "message_count")
    return W.rolling_intervals(panes, "channel", window, slide, "message_count")


def channel_counts_every_tick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly sliding count of every channel at every 4 s tick, as constant runs."""
    return channel_intervals(lines(spark, data_dir)).select("channel", "from_tick", "to_tick", "message_count")


def word_counts_every_tick(spark: SparkSession, data_dir: str, step: int = STEP) -> DataFrame:
    """Hourly sliding count of every kept word at every 600 s tick."""
    words = stamped_words(lines(spark, data_dir), stopwords(spark, data_dir))
    return W.coarse_window_counts(words, "word", step, WINDOW, "count")


def word_board_history(spark: SparkSession, data_dir: str, step: int = STEP, k: int = K) -> DataFrame:
    """The word board at every 600 s tick whose window holds a kept word."""
    counts = word_counts_every_tick(spark, data_dir, step)
    ranked = topk.top_k(counts, topk.word_order(), k, by=("window_end",))
    return ranked.select("window_end", "rank", "word", "count")


def channel_top_counts_every_step(raw: DataFrame, step: int = STEP, k: int = K) -> DataFrame:
    """Top-k channels (without games) at every `step` tick with a counted message."""
    counts = W.coarse_window_counts(counted_messages(raw), "channel", step, WINDOW, "message_count")
    ranked = topk.top_k(counts, topk.channel_order(), k, by=("window_end",))
    return ranked.select("window_end", "rank", "channel", "message_count")


# ---- hourly reports ---------------------------------------------------------


def hourly_channel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and distinct users per channel per UTC hour."""
    msgs = counted_messages(lines(spark, data_dir), ("ts", "channel", "user"))
    return reports.hourly_channel_counts(msgs)


def word_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences and distinct messages of every kept word per UTC hour."""
    return reports.word_hourly_counts(stamped_words(lines(spark, data_dir), stopwords(spark, data_dir)))
