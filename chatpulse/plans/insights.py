"""Reports for people who run channels: related channels, highlights, how each
broadcast went, what the chat has just begun to talk about, and waves of one text."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.functions import timegrid
from chatpulse.operators import audience, broadcasts, guesses, pace, tokens, waves
from chatpulse.operators import boards as B
from chatpulse.operators import catalog as C
from chatpulse.operators import messages as M
from chatpulse.plans import catalog
from chatpulse.plans.chat import lines, stopwords
from chatpulse.plans.windows import counted_messages, messages_to_split, stamped_words
from chatpulse.session import run_folder
from chatpulse.sources.tables import read_table

log = logging.getLogger(__name__)


def _audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    # Repeated deliveries add no user to a channel.
    return audience.audiences(M.valid_messages(lines(spark, data_dir), ("channel", "user"), each_once=False))


def related_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 channels that share most chatters with each channel."""
    return audience.related_channels(_audiences(spark, data_dir))


def channel_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches in which a channel's chat ran at three times its usual pace."""
    return pace.highlights(counted_messages(lines(spark, data_dir)))


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 words whose share of chat rose most against the hour before, every 600 s."""
    return pace.trending_words(stamped_words(lines(spark, data_dir), stopwords(spark, data_dir)))


def copypasta_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts that at least 5 users posted again and again within a minute of each other."""
    return waves.copypasta_waves(lines(spark, data_dir))


def broadcast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages, chatters, new chatters and peak viewers of every live session."""
    sessions = catalog.channel_live_sessions(spark, data_dir).drop("refreshes")
    messages = counted_messages(lines(spark, data_dir), ("ts", "channel", "user"))
    return broadcasts.broadcast_report(sessions, messages, C.stream_viewers(read_table(spark, data_dir, "streams_responses")))


def channel_game_guess(spark: SparkSession, data_dir: str) -> DataFrame:
    """A game for each channel that the catalog never lists, by the words of its chat.

    Logs the share guessed right on listed channels held out from learning."""
    said = M.without_error_channel(messages_to_split(lines(spark, data_dir), ("ts", "channel", "message")))
    words = tokens.kept_words(said, stopwords(spark, data_dir), carry=("ts", "channel"))
    counts = words.groupBy("channel", timegrid.period_start(F.col("ts")).alias("period_ts"), "word").agg(F.count(F.lit(1)).alias("n"))
    credited = B.attach_game_id(counts, catalog.history(spark, data_dir), "period_ts").groupBy("channel", "game_id", "word").agg(F.sum("n").alias("n"))
    path = f"{run_folder(spark, 'game-words')}/table"
    credited.write.parquet(path)
    stored = spark.read.schema(credited.schema).parquet(path)
    known = stored.where(F.col("game_id").isNotNull())
    checked = guesses.share_guessed_right(known).first()
    log.info("games guessed right: %s of %s held-out channels", checked["right"], checked["channels"])
    listed = catalog.catalog(spark, data_dir).select("channel").distinct()
    unlisted = stored.join(listed, "channel", "left_anti").select("channel", "word", "n")
    return B.attach_game_name(guesses.guess_games(unlisted, known), catalog.games(spark, data_dir)).select("channel", "game_id", "game", "probability")
