"""The channel catalog: which English channels play which top game, and when.

Stored answers of the top-games and live-streams endpoints are parsed with
declared schemas. A *refresh* is the epoch-aligned 600 s period holding a
fetch; `refresh_ts` is its start. Bad bodies and bad elements are skipped,
never fatal. Derived views (channel-to-game history, the game table, offline
channels, the join/leave plan, sessions) are all plain table jobs over the
catalog, whose size is bounded by listed streams, not by chat volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatpulse import schemas
from chatpulse.functions import timegrid

REFRESH_SECONDS = timegrid.REFRESH_SECONDS


def _valid_json(body: Column) -> Column:
    """True when the body is valid JSON (a truncated body is not)."""
    return F.try_parse_json(body).isNotNull()


def extract_top_games(responses: DataFrame) -> DataFrame:
    """(response_id, snapshot_ts, game_rank, game_id, game) per listed game.

    game_rank is the 1-based position in the answer's `top` array (skipped
    elements keep their positions). Elements whose `game._id` is not a JSON
    integer are skipped; a body that does not parse or has no top-level
    `top` array gives no rows. Answers stored twice give equal rows, which
    the final distinct removes after the bodies have been reduced to rows.
    """
    parsed = responses.select(
        "response_id",
        "snapshot_ts",
        F.from_json("body", schemas.TOP_GAMES_BODY).alias("j"),
        _valid_json(F.col("body")).alias("valid"),
    ).where(F.col("valid") & F.col("j.top").isNotNull())
    elements = parsed.select("response_id", "snapshot_ts", F.posexplode("j.top").alias("pos0", "e"))
    return (
        elements.select(
            "response_id",
            "snapshot_ts",
            (F.col("pos0") + 1).cast("int").alias("game_rank"),
            F.col("e.game._id").alias("game_id"),
            F.col("e.game.name").alias("game"),
        )
        .where(F.col("game_id").isNotNull())
        .distinct()
    )


def extract_streams(responses: DataFrame) -> DataFrame:
    """(response_id, snapshot_ts, game, pos, channel, language) per listed stream.

    `game` is the game the request asked for. Elements whose `channel.name`
    is not a JSON string are skipped; `language` is NULL when absent.
    """
    parsed = responses.select(
        "response_id",
        "snapshot_ts",
        "game",
        F.from_json("body", schemas.STREAMS_BODY).alias("j"),
        _valid_json(F.col("body")).alias("valid"),
    ).where(F.col("valid") & F.col("j.streams").isNotNull())
    elements = parsed.select(
        "response_id", "snapshot_ts", "game", F.posexplode("j.streams").alias("pos0", "e")
    )
    name = F.col("e.channel.name")
    return (
        elements.where(F.schema_of_variant(name) == "STRING")
        .select(
            "response_id",
            "snapshot_ts",
            "game",
            (F.col("pos0") + 1).cast("int").alias("pos"),
            F.variant_get(name, "$", "string").alias("channel"),
            F.col("e.channel.language").alias("language"),
        )
        .distinct()
    )


def stream_viewers(responses: DataFrame) -> DataFrame:
    """(snapshot_ts, channel, viewers) per listed stream with a whole number of
    viewers. Answers stored twice give their rows twice."""
    parsed = responses.where(_valid_json(F.col("body"))).select("snapshot_ts", F.from_json("body", schemas.VIEWERS_BODY).alias("j"))
    name, viewers = F.col("e.channel.name"), F.col("e.viewers")
    whole = (F.schema_of_variant(name) == "STRING") & (F.schema_of_variant(viewers) == "BIGINT")
    return parsed.select("snapshot_ts", F.explode("j.streams").alias("e")).where(whole).select(
        "snapshot_ts", F.variant_get(name, "$", "string").alias("channel"), F.variant_get(viewers, "$", "long").alias("viewers"))


def filter_language(streams: DataFrame, language: str = "en") -> DataFrame:
    """Streams whose channel language is exactly `language` (case and region matter)."""
    return streams.where(F.col("language") == language)


def with_refresh(df: DataFrame, ts: str = "snapshot_ts") -> DataFrame:
    return df.withColumn("refresh_ts", timegrid.period_start(F.col(ts), REFRESH_SECONDS))


def distinct_channels(streams: DataFrame) -> DataFrame:
    """(refresh_ts, game, channel): each channel once per requested game and refresh."""
    return with_refresh(streams).select("refresh_ts", "game", "channel").distinct()


def build_catalog(games: DataFrame, streams: DataFrame) -> DataFrame:
    """(refresh_ts, game_rank, game_id, game, channel): listed games with their channels.

    A streams page contributes when its requested game name equals, byte for
    byte, a game listed in the same refresh; a name listed at two ranks gives
    a row for each.
    """
    g = with_refresh(games).select("refresh_ts", "game_rank", "game_id", "game").distinct()
    c = distinct_channels(streams)
    return g.join(c, ["refresh_ts", "game"], "inner").select(
        "refresh_ts", "game_rank", "game_id", "game", "channel"
    ).distinct()


def channel_game_per_refresh(catalog: DataFrame) -> DataFrame:
    """(channel, refresh_ts, game_id): the game kept for a channel at a refresh.

    When a channel is listed under several games in one refresh, the one at
    the largest game_rank wins, as the later write did in the live store.
    """
    return catalog.groupBy("channel", "refresh_ts").agg(
        F.max_by("game_id", F.struct("game_rank", "game_id")).alias("game_id")
    )


def channel_game_history(catalog: DataFrame) -> DataFrame:
    """(channel, valid_from, valid_to, game_id): the game stored for a channel
    from one listing of the channel to its next (NULL after the last).

    The window is per channel and holds one row per refresh listing it, so
    it is bounded by the number of refreshes, not by chat volume.
    """
    per = channel_game_per_refresh(catalog)
    nxt = F.lead("refresh_ts").over(Window.partitionBy("channel").orderBy("refresh_ts"))
    return per.select(
        "channel", F.col("refresh_ts").alias("valid_from"), nxt.alias("valid_to"), "game_id"
    )


def channel_game_latest(history: DataFrame) -> DataFrame:
    """(channel, game_id, updated_at): each channel's game at its latest listing."""
    return history.groupBy("channel").agg(
        F.max_by("game_id", "valid_from").alias("game_id"), F.max("valid_from").alias("updated_at")
    )


def game_dimension(catalog: DataFrame) -> DataFrame:
    """(game_id, game, first_seen, last_seen) per game with a catalog row.

    The name is the one at the latest refresh; among several there, the one
    at the largest rank, then the greatest name.
    """
    return catalog.groupBy("game_id").agg(
        F.max_by("game", F.struct("refresh_ts", "game_rank", "game")).alias("game"),
        F.min("refresh_ts").alias("first_seen"),
        F.max("refresh_ts").alias("last_seen"),
    )


def refreshes(games: DataFrame) -> DataFrame:
    """(refresh_ts, previous_ts): refreshes with at least one listed game, and the one before.

    One row per 600 s period, so the ordered window is small (144 a day).
    """
    r = with_refresh(games).select("refresh_ts").distinct()
    return r.select("refresh_ts", F.lag("refresh_ts").over(Window.orderBy("refresh_ts")).alias("previous_ts"))


def offline_channels(catalog: DataFrame, refresh_list: DataFrame) -> DataFrame:
    """(refresh_ts, previous_ts, channel): in the catalog at one refresh, missing at the next."""
    present = catalog.select("refresh_ts", "channel").distinct()
    pairs = refresh_list.where(F.col("previous_ts").isNotNull())
    before = present.withColumnRenamed("refresh_ts", "previous_ts").join(pairs, "previous_ts")
    return before.join(present, ["refresh_ts", "channel"], "left_anti").select(
        "refresh_ts", "previous_ts", "channel"
    )


def _channel_list(channels: Column) -> Column:
    return F.array_join(F.sort_array(F.collect_set(F.concat(F.lit("#"), channels))), ",")


def subscription_plan(catalog: DataFrame, offline: DataFrame) -> DataFrame:
    """(refresh_ts, action, channels): the JOIN list of each refresh and the PART
    list of its offline channels, as '#a,#b' sorted in byte order.

    Each list is one row by design (it is the command a collector sends), so
    it holds the channels of one refresh, never more.
    """
    joins = catalog.groupBy("refresh_ts").agg(_channel_list(F.col("channel")).alias("channels"))
    parts = offline.groupBy("refresh_ts").agg(_channel_list(F.col("channel")).alias("channels"))
    return joins.select("refresh_ts", F.lit("JOIN").alias("action"), "channels").unionByName(
        parts.select("refresh_ts", F.lit("PART").alias("action"), "channels")
    )


def game_renames(games: DataFrame) -> DataFrame:
    """(game_id, game, first_seen, last_seen) for ids listed under two or more names."""
    named = games.where(F.col("game").isNotNull())
    spans = named.groupBy("game_id", "game").agg(
        F.min("snapshot_ts").alias("first_seen"), F.max("snapshot_ts").alias("last_seen")
    )
    names = F.count(F.lit(1)).over(Window.partitionBy("game_id"))
    return spans.withColumn("names", names).where(F.col("names") >= 2).drop("names")


def channel_game_conflicts(catalog: DataFrame) -> DataFrame:
    """(refresh_ts, channel, games, chosen_game_id) for channels under two or more games."""
    grouped = catalog.groupBy("refresh_ts", "channel").agg(
        F.sort_array(F.collect_set("game_id")).alias("games"),
        F.max_by("game_id", F.struct("game_rank", "game_id")).alias("chosen_game_id"),
    )
    return grouped.where(F.size("games") >= 2)


def live_sessions(catalog: DataFrame, refresh_list: DataFrame) -> DataFrame:
    """(channel, session_start, session_end, refreshes, games): runs of consecutive
    refreshes in which a channel has catalog rows (gaps and islands)."""
    numbered = refresh_list.select(
        "refresh_ts", F.row_number().over(Window.orderBy("refresh_ts")).alias("seq")
    )
    per = catalog.groupBy("channel", "refresh_ts").agg(F.collect_set("game_id").alias("g")).join(
        numbered, "refresh_ts"
    )
    island = F.col("seq") - F.row_number().over(Window.partitionBy("channel").orderBy("seq"))
    return (
        per.withColumn("island", island)
        .groupBy("channel", "island")
        .agg(
            F.min("refresh_ts").alias("session_start"),
            F.max("refresh_ts").alias("session_end"),
            F.count(F.lit(1)).alias("refreshes"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_list("g")))).alias("games"),
        )
        .drop("island")
    )


def refresh_gaps(responses: DataFrame, games: DataFrame) -> DataFrame:
    """(period_start, stored): 600 s periods of the day with no usable top-games answer.

    Periods run from the smallest to the largest fetch; `stored` counts the
    distinct answers stored in the period (0 for a missed fetch).
    """
    bounds = responses.agg(F.min("snapshot_ts").alias("lo"), F.max("snapshot_ts").alias("hi"))
    step = F.expr(f"INTERVAL {REFRESH_SECONDS} SECONDS")
    periods = bounds.select(
        F.explode(
            F.sequence(
                timegrid.period_start(F.col("lo")), timegrid.period_start(F.col("hi")), step
            )
        ).alias("period_start")
    )
    stored = (
        with_refresh(responses.select("response_id", "snapshot_ts"))
        .groupBy(F.col("refresh_ts").alias("period_start"))
        .agg(F.countDistinct("response_id").alias("stored"))
    )
    usable = with_refresh(games).select(F.col("refresh_ts").alias("period_start")).distinct()
    return (
        periods.join(usable, "period_start", "left_anti")
        .join(stored, "period_start", "left")
        .select("period_start", F.coalesce(F.col("stored"), F.lit(0)).cast("bigint").alias("stored"))
    )


def bad_responses(responses: DataFrame, source: str, list_key: str) -> DataFrame:
    """(source, response_id, snapshot_ts, reason) for answers that cannot be used.

    'unparsable' when the body is not valid JSON, else 'no_list' when it has
    no top-level array `list_key` (an error object, for example).
    """
    schema = schemas.TOP_GAMES_BODY if list_key == "top" else schemas.STREAMS_BODY
    checked = responses.select(
        "response_id",
        "snapshot_ts",
        _valid_json(F.col("body")).alias("valid"),
        F.from_json("body", schema)[list_key].isNotNull().alias("has_list"),
    )
    reason = F.when(~F.col("valid"), F.lit("unparsable")).when(~F.col("has_list"), F.lit("no_list"))
    return (
        checked.select(F.lit(source).alias("source"), "response_id", "snapshot_ts", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .distinct()
    )
