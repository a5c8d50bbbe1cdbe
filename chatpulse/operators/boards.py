"""Boards: top channels with their games, at one tick or at many.

The game of a channel at time t is the catalog listing in force at t: the
channel's history row with `valid_from <= t < valid_to` (or open-ended).
Listings start on 600 s refresh boundaries, so that row is the one covering
the refresh period of t. The history is spread to one row per (channel,
period) and joined on equality, which avoids a range join and spreads a
hot channel over its periods. Chat rows are aggregated *before* they meet
the catalog, so the join never sees raw messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatpulse.functions import timegrid
from chatpulse.operators import topk

_US = 1_000_000


def closed_listings_by_period(history: DataFrame) -> DataFrame:
    """(channel, period, game_id) for every refresh period of a closed listing.

    A closed listing runs from its refresh to the channel's next listing, so
    the output is bounded by the catalog's channels and time range.
    """
    step = timegrid.REFRESH_SECONDS
    last = F.timestamp_micros(F.unix_micros("valid_to") - F.lit(step * _US))
    return history.where(F.col("valid_to").isNotNull()).select(
        "channel",
        F.explode(F.sequence(F.col("valid_from"), last, F.expr(f"INTERVAL {step} SECONDS"))).alias("period"),
        F.col("game_id").alias("closed_game_id"),
    )


def open_listings(history: DataFrame) -> DataFrame:
    """(channel, open_from, open_game_id): each channel's last listing, which never expires."""
    return history.where(F.col("valid_to").isNull()).select(
        "channel", F.col("valid_from").alias("open_from"), F.col("game_id").alias("open_game_id")
    )


def attach_game_id(rows: DataFrame, history: DataFrame, time_col: str) -> DataFrame:
    """Adds `game_id` in force at `time_col` for each row's channel (NULL if none).

    Two left equi-joins: on (channel, period) against the closed listings
    and on channel against the single open listing per channel. Neither can
    repeat a row, and no range join is needed.
    """
    keyed = rows.withColumn("period", timegrid.period_start(F.col(time_col)))
    joined = keyed.join(closed_listings_by_period(history), ["channel", "period"], "left").join(
        open_listings(history), "channel", "left"
    )
    game_id = F.coalesce(
        F.col("closed_game_id"), F.when(F.col("period") >= F.col("open_from"), F.col("open_game_id"))
    )
    return joined.withColumn("game_id", game_id).drop("period", "closed_game_id", "open_from", "open_game_id")


def attach_game_id_at(rows: DataFrame, history: DataFrame, tick: Column) -> DataFrame:
    """Adds `game_id` in force at one moment `tick` (a literal) for each row's channel.

    The history is filtered to the listings valid at that moment, which
    leaves at most one row per channel, then joined on channel: nothing is
    spread over periods, so the cost does not grow with the time range the
    catalog covers.
    """
    valid = history.where(
        (F.col("valid_from") <= tick) & (F.col("valid_to").isNull() | (tick < F.col("valid_to")))
    ).select("channel", "game_id")
    return rows.join(valid, "channel", "left")


def attach_game_name(rows: DataFrame, games: DataFrame) -> DataFrame:
    """Adds the game's name from the game table (NULL for a NULL or unknown id)."""
    return rows.join(games.select("game_id", "game"), "game_id", "left")


def board_with_games(board: DataFrame, history: DataFrame, games: DataFrame, tick: Column | None = None) -> DataFrame:
    """(window_end, rank, channel, game_id, game, message_count) from a ranked board.

    With `tick` (the board's single window_end, as a literal) the game is
    looked up at that one moment; otherwise per row's window_end."""
    if tick is not None:
        with_id = attach_game_id_at(board, history, tick)
    else:
        with_id = attach_game_id(board, history, "window_end")
    return attach_game_name(with_id, games).select(
        "window_end", "rank", "channel", "game_id", "game", "message_count"
    )


def top_k_every_tick(
    intervals: DataFrame,
    key: str,
    count_col: str,
    order: list[Column],
    k: int = 50,
    slide_seconds: int = timegrid.SLIDE_SECONDS,
    block_seconds: int = 3600,
    stretches: DataFrame | None = None,
) -> DataFrame:
    """(window_end, rank, key, count) for every tick covered by `intervals`.

    Input rows are runs of constant non-zero count (key, from_tick, to_tick,
    count). Expanding every run to every tick costs keys x ticks; most of
    those rows can never reach the top k. The ticks are cut into blocks; in
    each block a key's smallest count (0 unless its runs cover the whole
    block) and largest count are known from its runs alone. The k-th largest
    smallest count is a floor under the k-th count at every tick of the
    block, so keys whose largest count is below that floor are dropped
    before the expansion. The pruning is exact, ties included.

    With `stretches` (block, first, last: at most one row per block, in epoch
    microseconds), only those ticks are ranked.
    """
    b_us = block_seconds * _US
    s_us = slide_seconds * _US
    runs = intervals.where(F.col(key).isNotNull()).select(
        key,
        F.unix_micros("from_tick").alias("f"),
        F.unix_micros("to_tick").alias("t"),
        F.col(count_col).alias("c"),
    )
    first_block = F.col("f") - F.pmod(F.col("f"), F.lit(b_us))
    last_block = F.col("t") - F.pmod(F.col("t"), F.lit(b_us))
    per_block = runs.select(
        key, "f", "t", "c", F.explode(F.sequence(first_block, last_block, F.lit(b_us))).alias("block")
    ).withColumn("lo", F.greatest("f", "block")).withColumn(
        "hi", F.least(F.col("t"), F.col("block") + F.lit(b_us - s_us))
    )
    ticks_per_block = F.lit(block_seconds // slide_seconds)
    if stretches is not None:
        # One row per block: without the hint, all runs would be shuffled by block,
        # and one task would hold a whole block.
        per_block = per_block.join(F.broadcast(stretches), "block").withColumns(
            {"lo": F.greatest("lo", "first"), "hi": F.least("hi", "last")}).where("lo <= hi")
        ticks_per_block = F.max((F.col("last") - F.col("first")) / F.lit(s_us) + 1)
    stats = per_block.groupBy(key, "block").agg(
        F.min("c").alias("min_run_c"),
        (F.sum((F.col("hi") - F.col("lo")) / F.lit(s_us) + 1) >= ticks_per_block).alias("covers"),
    )
    floor_c = F.when(F.col("covers"), F.col("min_run_c")).otherwise(F.lit(0))
    floors = (
        topk.top_k(stats.withColumn("floor_c", floor_c), [F.col("floor_c").desc()], k, by=("block",), rank_col="r")
        .where(F.col("r") == k)
        .select("block", F.col("floor_c").alias("block_floor"))
        .hint("broadcast")  # one row per block
    )
    # Runs of one key lie together, so its largest count is found without a shuffle.
    largest = per_block.withColumn("max_c", F.max("c").over(Window.partitionBy(key, "block")))
    candidates = largest.join(floors, "block", "left").where(F.col("max_c") >= F.coalesce(F.col("block_floor"), F.lit(0)))
    ticks = candidates.select(key, F.explode(F.sequence(F.col("lo"), F.col("hi"), F.lit(s_us))).alias("us"), "c")
    expanded = ticks.select(
        F.timestamp_micros("us").alias("window_end"), key, F.col("c").alias(count_col)
    )
    return topk.top_k(expanded, order, k, by=("window_end",))
