"""Catalog jobs over the stored top-games and live-streams answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatpulse.operators import catalog as C
from chatpulse.sources.tables import read_table


def top_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.extract_top_games(read_table(spark, data_dir, "top_games_responses"))


def streams(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.extract_streams(read_table(spark, data_dir, "streams_responses"))


def english(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.filter_language(streams(spark, data_dir), "en")


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.build_catalog(top_games(spark, data_dir), english(spark, data_dir))


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.channel_game_history(catalog(spark, data_dir))


def games(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.game_dimension(catalog(spark, data_dir))


def top_game_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked (game id, name) list of every stored top-games answer."""
    return top_games(spark, data_dir)


def stream_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel name and language of every listed stream."""
    return streams(spark, data_dir)


def english_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed streams whose language is exactly 'en'."""
    return english(spark, data_dir)


def channel_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listed top game paired with its English channels, per refresh."""
    return catalog(spark, data_dir)


def game_channel_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct English channels per requested game and refresh."""
    return C.distinct_channels(english(spark, data_dir))


def channel_game_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Game stored for each channel, from one listing to the next."""
    return history(spark, data_dir).select("channel", "valid_from", "valid_to", "game_id")


def game_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per game with an English channel in the catalog, latest name."""
    return games(spark, data_dir).select("game_id", "game", "first_seen", "last_seen")


def offline(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.offline_channels(catalog(spark, data_dir), C.refreshes(top_games(spark, data_dir)))


def offline_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channels in the catalog at one refresh and missing at the next."""
    return offline(spark, data_dir)


def channel_subscription_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per refresh, the channels to join and the offline channels to leave."""
    return C.subscription_plan(catalog(spark, data_dir), offline(spark, data_dir))


def game_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Game ids listed under more than one name."""
    return C.game_renames(top_games(spark, data_dir)).select("game_id", "game", "first_seen", "last_seen")


def channel_game_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channels listed under several games in one refresh, and the game kept."""
    return C.channel_game_conflicts(catalog(spark, data_dir)).select(
        "refresh_ts", "channel", "games", "chosen_game_id"
    )


def channel_live_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive refreshes in which a channel is in the catalog."""
    return C.live_sessions(catalog(spark, data_dir), C.refreshes(top_games(spark, data_dir))).select(
        "channel", "session_start", "session_end", "refreshes", "games"
    )


def refresh_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh periods with no usable top-games answer."""
    responses = read_table(spark, data_dir, "top_games_responses")
    return C.refresh_gaps(responses, C.extract_top_games(responses))


def bad_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored answers that cannot be used, from both endpoints, with a reason."""
    tops = C.bad_responses(read_table(spark, data_dir, "top_games_responses"), "top_games", "top")
    pages = C.bad_responses(read_table(spark, data_dir, "streams_responses"), "streams", "streams")
    return tops.unionByName(pages)
