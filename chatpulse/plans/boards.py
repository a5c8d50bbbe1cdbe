"""Board jobs that combine chat windows with the catalog's games."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.functions import timegrid
from chatpulse.operators import boards as B
from chatpulse.operators import messages as M
from chatpulse.operators import topk
from chatpulse.plans import catalog as PC
from chatpulse.plans import windows as PW
from chatpulse.plans.chat import lines, stopwords

TICK = timegrid.DEFAULT_TICK
K = PW.K


def channel_board_at_tick(spark: SparkSession, data_dir: str, tick=TICK, k: int = K) -> DataFrame:
    """Top channels at the tick, with the game stored for each at that moment."""
    board = PW.top_channels_at_tick(spark, data_dir, tick, k)
    return B.board_with_games(board, PC.history(spark, data_dir), PC.games(spark, data_dir),
                              tick=timegrid.tick_literal(tick))


def channel_game_asof(spark: SparkSession, data_dir: str, tick=TICK) -> DataFrame:
    """Every channel's count at the tick with the game id in force then."""
    counts = PW.channel_window_counts(spark, data_dir, tick)
    return B.attach_game_id_at(counts, PC.history(spark, data_dir), timegrid.tick_literal(tick)).select(
        "window_end", "channel", "message_count", "game_id"
    )


def channel_board_history(spark: SparkSession, data_dir: str, step: int = PW.STEP, k: int = K) -> DataFrame:
    """The channel board with games at every 600 s tick with a counted message."""
    board = PW.channel_top_counts_every_step(lines(spark, data_dir), step, k)
    return B.board_with_games(board, PC.history(spark, data_dir), PC.games(spark, data_dir))


def board_every_tick(spark: SparkSession, data_dir: str, k: int = K) -> DataFrame:
    """The channel board with games at every 4 s tick of the data."""
    intervals = PW.channel_intervals(lines(spark, data_dir))
    board = B.top_k_every_tick(intervals, "channel", "message_count", topk.channel_order(), k)
    return B.board_with_games(board, PC.history(spark, data_dir), PC.games(spark, data_dir))


def board_churn(spark: SparkSession, data_dir: str, step: int = PW.STEP, k: int = K) -> DataFrame:
    """Channels entering and leaving the top k between consecutive 600 s ticks.

    Boards are compared over the whole run of ticks from the first to the
    last board, so a quiet tick in between counts as an empty board.
    """
    board = PW.channel_top_counts_every_step(lines(spark, data_dir), step, k)
    cur = board.select("window_end", "channel", F.col("rank").alias("new_rank"))
    prev = board.select(
        F.timestamp_micros(F.unix_micros("window_end") + F.lit(step * 1_000_000)).alias("window_end"),
        "channel",
        F.col("rank").alias("old_rank"),
    )
    bounds = board.agg(F.min("window_end").alias("lo"), F.max("window_end").alias("hi"))
    ticks = bounds.select(
        F.explode(
            F.sequence(
                F.timestamp_micros(F.unix_micros("lo") + F.lit(step * 1_000_000)),
                F.col("hi"),
                F.expr(f"INTERVAL {step} SECONDS"),
            )
        ).alias("window_end")
    )
    both = cur.join(prev, ["window_end", "channel"], "full_outer").join(ticks, "window_end", "left_semi")
    change = F.when(F.col("old_rank").isNull(), F.lit("enter")).when(F.col("new_rank").isNull(), F.lit("leave"))
    return both.select(
        "window_end", "channel", change.alias("change"), "new_rank", "old_rank"
    ).where(F.col("change").isNotNull())


def message_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """(period, hour_start, channel, n) message counts per channel and refresh
    period, with the game in force in that period."""
    msgs = PW.counted_messages(lines(spark, data_dir), ("ts", "channel"))
    per = msgs.groupBy(timegrid.period_start(F.col("ts")).alias("period_ts"), "channel").agg(
        F.count(F.lit(1)).alias("n")
    )
    return B.attach_game_id(per, PC.history(spark, data_dir), "period_ts").withColumn(
        "hour_start", timegrid.hour_start(F.col("period_ts"))
    )


def game_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per game per UTC hour, credited to the channel's game at the time."""
    per = message_games(spark, data_dir)
    by_channel = per.groupBy("hour_start", "game_id", "channel").agg(F.sum("n").alias("n"))
    counts = by_channel.groupBy("hour_start", "game_id").agg(
        F.sum("n").cast("bigint").alias("message_count"), F.count(F.lit(1)).alias("channels")
    )
    return B.attach_game_name(counts, PC.games(spark, data_dir)).select(
        "hour_start", "game_id", "game", "message_count", "channels"
    )


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour: messages, those credited to a game, and the share."""
    per = message_games(spark, data_dir)
    out = per.groupBy("hour_start").agg(
        F.sum("n").cast("bigint").alias("messages"),
        F.sum(F.when(F.col("game_id").isNotNull(), F.col("n")).otherwise(0)).cast("bigint").alias("with_game"),
    )
    return out.withColumn("share", F.col("with_game") / F.col("messages"))


def top_games_by_chat(spark: SparkSession, data_dir: str, tick=TICK, k: int = 10) -> DataFrame:
    """The k games whose channels had most messages in the hour before the tick."""
    asof = channel_game_asof(spark, data_dir, tick).where(F.col("game_id").isNotNull())
    per_game = asof.groupBy("window_end", "game_id").agg(
        F.sum("message_count").cast("bigint").alias("message_count"), F.count(F.lit(1)).alias("channels")
    )
    ranked = topk.top_k_single(per_game, [F.col("message_count").desc(), F.col("game_id").asc()], k)
    return B.attach_game_name(ranked, PC.games(spark, data_dir)).select(
        "window_end", "rank", "game_id", "game", "message_count", "channels"
    )


def game_top_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most used kept words per game, each message credited to its
    channel's game at its time. Words are counted per (channel, period)
    before they meet the catalog."""
    words = PW.stamped_words(lines(spark, data_dir), stopwords(spark, data_dir), carry=("ts", "channel"))
    per = words.groupBy(timegrid.period_start(F.col("ts")).alias("period_ts"), "channel", "word").agg(
        F.count(F.lit(1)).alias("n")
    )
    with_game = B.attach_game_id(per, PC.history(spark, data_dir), "period_ts").where(
        F.col("game_id").isNotNull()
    )
    counts = with_game.groupBy("game_id", "word").agg(F.sum("n").cast("bigint").alias("count"))
    ranked = topk.top_k(counts, topk.word_order(), k, by=("game_id",))
    return ranked.select("game_id", "rank", "word", "count")


def uncatalogued_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channels with chat messages that never appear in the catalog."""
    msgs = M.without_error_channel(M.valid_messages(lines(spark, data_dir), ("ts", "channel")))
    per = msgs.groupBy("channel").agg(
        F.count(F.lit(1)).alias("message_count"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    listed = PC.catalog(spark, data_dir).select("channel").distinct()
    return per.join(listed, "channel", "left_anti")
