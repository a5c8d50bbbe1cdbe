"""Approximate word and user counts over the whole input, with sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.functions import timegrid
from chatpulse.operators import messages as M
from chatpulse.operators import sketches, topk
from chatpulse.operators import tokens as TK
from chatpulse.plans.chat import lines, stopwords


def approx_top_words(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The k most used kept words with estimated counts (error below 0.001 N)."""
    msgs = M.valid_messages(lines(spark, data_dir), ("message",))
    words = TK.kept_words(msgs, stopwords(spark, data_dir))
    return sketches.approx_top_k(words, "word", k, topk.word_order("est_count"))


def approx_distinct_words_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct kept words per UTC hour, in one pass: a repeated
    delivery adds no new word."""
    stamped = lines(spark, data_dir).where(F.col("ts").isNotNull())
    msgs = M.valid_messages(stamped, ("ts", "message"), each_once=False)
    words = TK.kept_words(msgs, stopwords(spark, data_dir), carry=("ts",)).select(
        timegrid.hour_start(F.col("ts")).alias("hour_start"), "word"
    )
    return sketches.approx_distinct(words, ["hour_start"], "word", "distinct_words")


def approx_distinct_chatters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per channel. Small channels need exact counts, and pairs
    of channel and user are few next to the messages, so all are counted
    exactly, in one scan."""
    msgs = M.valid_messages(lines(spark, data_dir), ("channel", "user"), each_once=False)
    return sketches.exact_distinct(msgs, ["channel"], "user", "users")
