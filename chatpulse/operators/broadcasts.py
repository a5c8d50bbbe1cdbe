"""How the chat of each broadcast went."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatpulse.functions import timegrid
from chatpulse.functions.timegrid import REFRESH_SECONDS


def broadcast_report(sessions: DataFrame, messages: DataFrame, viewers: DataFrame) -> DataFrame:
    """(channel, session_start, session_end, games, message_count, chatters,
    new_chatters, peak_viewers) per live session of a channel.

    A session covers the refresh periods from its first listing to its last, so
    messages(ts, channel, user) and viewers(snapshot_ts, channel, viewers) meet it
    by channel and period, with no range join. Messages are counted per user and
    period before. New chatters are users whose first period in the channel is not
    before the session."""
    key = ["channel", "session_start"]
    first, last = F.unix_seconds("session_start"), F.unix_seconds("session_end")
    periods = sessions.select(*key, F.explode(F.sequence(first, last, F.lit(REFRESH_SECONDS).cast("long"))).alias("second"))
    periods = periods.select(*key, F.timestamp_seconds("second").alias("period"))
    period = lambda ts: timegrid.period_start(F.col(ts), REFRESH_SECONDS).alias("period")

    wrote = messages.groupBy("channel", "user", period("ts")).agg(F.count(F.lit(1)).alias("n"))
    known = wrote.groupBy("channel", "user").agg(F.min("period").alias("since"))
    users = wrote.join(periods, ["channel", "period"]).groupBy(*key, "user").agg(F.sum("n").alias("n"))
    new = F.count_if(F.col("since") >= F.col("session_start"))
    chat = users.join(known, ["channel", "user"]).groupBy(*key).agg(
        F.sum("n").alias("message_count"), F.count(F.lit(1)).alias("chatters"), new.alias("new_chatters"))

    listed = viewers.groupBy("channel", period("snapshot_ts")).agg(F.max("viewers").alias("viewers"))
    peaks = listed.join(periods, ["channel", "period"]).groupBy(*key).agg(F.max("viewers").alias("peak_viewers"))
    none = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return sessions.join(chat, key, "left").join(peaks, key, "left").select(
        *key, "session_end", "games", none("message_count"), none("chatters"), none("new_chatters"), "peak_viewers")
