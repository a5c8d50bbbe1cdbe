"""Channels that share their chatters.

Shared users are counted from each user's list of channels, not from each
channel's list of users: a popular channel may have any number of users, but a
user who writes in more than `BOT_CHANNELS` channels is taken for a bot and left
out. So a user gives a bounded number of channel pairs, and no task holds the
users of a channel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatpulse.operators import topk

BOT_CHANNELS = 100


def audiences(messages: DataFrame, bot_channels: int = BOT_CHANNELS) -> DataFrame:
    """(user, channels): the sorted channels each user wrote in, without bots.

    One channel more than allowed is enough to know a bot, so no longer list is
    ever gathered."""
    by_name = Window.partitionBy("user").orderBy("channel")
    pairs = messages.select("user", "channel").distinct()
    first = pairs.withColumn("n", F.row_number().over(by_name)).where(F.col("n") <= bot_channels + 1)
    lists = first.groupBy("user").agg(F.sort_array(F.collect_list("channel")).alias("channels"))
    return lists.where(F.size("channels") <= bot_channels)


def shared_users(audience: DataFrame) -> DataFrame:
    """(a, b, shared_users) for channels a < b with at least one common user."""
    pairs = audience.select("channels", F.explode("channels").alias("a")).select(
        "a", F.explode(F.filter("channels", lambda c: c > F.col("a"))).alias("b"))
    return pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared_users"))


def channel_users(audience: DataFrame) -> DataFrame:
    """(channel, users): distinct users of each channel."""
    return audience.select(F.explode("channels").alias("channel")).groupBy("channel").agg(F.count(F.lit(1)).alias("users"))


def related_channels(audience: DataFrame, k: int = 10) -> DataFrame:
    """(channel, rank, related, shared_users, overlap): the k channels that share
    most users with each channel, ties by name. The overlap is the share of the
    channel's own users."""
    shared = shared_users(audience)
    both = shared.select(
        F.explode(F.array(F.struct(F.col("a").alias("channel"), F.col("b").alias("related")),
                          F.struct(F.col("b").alias("channel"), F.col("a").alias("related")))).alias("x"), "shared_users")
    order = [F.col("shared_users").desc(), F.col("related").asc()]
    ranked = topk.top_k(both.select("x.*", "shared_users"), order, k, by=("channel",))
    return ranked.join(channel_users(audience), "channel").select(
        "channel", "rank", "related", "shared_users", (F.col("shared_users") / F.col("users")).alias("overlap"))
