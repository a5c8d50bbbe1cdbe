"""Jobs that run the streaming pipelines over the stored tables, and read
what they keep.

Each job reads the stored tables as streams (new files as they land), runs
until everything present is processed (`availableNow`), and returns what a
reader of its tables sees. State lives in a new folder under the shared
work root (`spark.checkpoint.dir`); pass `root` to resume an earlier run
from its checkpoints instead.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.functions import timegrid
from chatpulse.operators import boards as B
from chatpulse.operators import catalog as C
from chatpulse.plans.chat import lines, stopwords
from chatpulse.session import run_folder
from chatpulse.sources.chat import topic_lines
from chatpulse.sources.tables import read_table_stream
from chatpulse.streaming import archive as A
from chatpulse.streaming import chat as LC
from chatpulse.streaming import chatters as U
from chatpulse.streaming.catalog import CatalogTables, start_catalog_refresh


def _await(*queries) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


# ---- catalog ------------------------------------------------------------------


def run_catalog_refresh(spark: SparkSession, data_dir: str, root: str | None = None,
                        max_files_per_trigger: int | None = None) -> CatalogTables:
    """Runs the catalog refresh stream over the stored answers."""
    tables = CatalogTables(spark, root or run_folder(spark, "catalog_refresh"))
    _await(start_catalog_refresh(spark, data_dir, tables, once=True, max_files_per_trigger=max_files_per_trigger))
    return tables


def catalog_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog table after the refresh stream has read every answer."""
    return run_catalog_refresh(spark, data_dir).catalog_rows()


def channel_game_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The channel-to-game table the refresh stream keeps by upsert."""
    return run_catalog_refresh(spark, data_dir).channel_games()


def game_dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The game table the refresh stream keeps by merge."""
    return run_catalog_refresh(spark, data_dir).game_table()


# ---- the chat stream ----------------------------------------------------------


def run_chat(spark: SparkSession, data_dir: str, keepers: Iterable, counts: Iterable[str] = (), root: str | None = None,
             max_files_per_trigger: int | None = None) -> LC.LiveChat:
    """Runs keepers over the stored chat lines. The stop list is read once per run."""
    counts = list(counts)
    stop = stopwords(spark, data_dir).persist() if LC.WORDS in counts else None
    job = LC.LiveChat(spark, root or run_folder(spark, "live_chat"), keepers, counts, stop)
    _await(job.start(read_table_stream(spark, data_dir, "chat_lines", max_files_per_trigger)))
    if stop is not None:
        stop.unpersist()
    return job


def chat_line_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw chat lines landed from the stream, one row per line_id."""
    return run_chat(spark, data_dir, []).landing.read()


def ingest_topic(spark: SparkSession, records: DataFrame, root: str | None = None) -> DataFrame:
    """Lands the chat lines among a stream of topic records, up to the present
    end of the topic, and returns all landed lines. Give `root` to go on from an
    earlier run."""
    job = LC.LiveChat(spark, root or run_folder(spark, "chat_topic"), [])
    _await(job.start(topic_lines(records)))
    return job.landing.read()


def message_archive(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Archives every chat message of the stored lines (a batch run; a rerun
    on the same `path` adds nothing)."""
    return A.archive_lines(spark, lines(spark, data_dir), path or run_folder(spark, "message_archive"))


def run_archive(spark: SparkSession, data_dir: str, root: str | None = None, max_files_per_trigger: int | None = None,
                moderated: bool = False) -> A.MessageArchive:
    """The same archive, fed by the chat stream."""
    archive = A.MessageArchive(moderated)
    run_chat(spark, data_dir, [archive], root=root, max_files_per_trigger=max_files_per_trigger)
    return archive


def chat_archive_moderation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message archive without what moderators have cleared."""
    return run_archive(spark, data_dir, moderated=True).read()


# ---- live boards --------------------------------------------------------------


class Leaderboards:
    """The live boards beside the catalog refresh. Games are looked up when a
    board is read, so an answer that comes late still labels earlier ticks."""

    def __init__(self, boards: LC.Boards, catalog: CatalogTables | None = None):
        self.boards, self.catalog = boards, catalog

    def current(self) -> DataFrame:
        """(window_end, board, rank, name, game_id, game, count) at the newest tick."""
        return self._with_games(self.boards.current())

    def since(self, tick=None) -> DataFrame:
        """The same for every complete tick (after `tick`, if given)."""
        return self._with_games(self.boards.since(tick))

    def _with_games(self, rows: DataFrame) -> DataFrame:
        columns = ("window_end", "board", "rank", "name", "game_id", "game", "count")
        words = rows.where(F.col("board") == LC.WORDS).withColumns({"game_id": F.lit(None).cast("long"), "game": F.lit(None).cast("string")})
        if self.catalog is None:
            return words.select(*columns)
        channels = rows.where(F.col("board") == LC.CHANNELS).withColumnsRenamed({"name": "channel", "count": "message_count"})
        named = B.board_with_games(channels, C.channel_game_history(self.catalog.catalog_rows()), self.catalog.game_table())
        named = named.withColumnsRenamed({"channel": "name", "message_count": "count"}).withColumn("board", F.lit(LC.CHANNELS))
        return named.select(*columns).unionByName(words.select(*columns))


def run_leaderboards(spark: SparkSession, data_dir: str, counts: Iterable[str] = (LC.CHANNELS, LC.WORDS), root: str | None = None,
                     max_files_per_trigger: int | None = None) -> Leaderboards:
    """Keeps the boards from one stream of chat lines while the catalog refreshes."""
    root, boards = root or run_folder(spark, "live_leaderboards"), LC.Boards()
    if LC.CHANNELS not in counts:
        run_chat(spark, data_dir, [boards], counts, root, max_files_per_trigger)
        return Leaderboards(boards)
    catalog = CatalogTables(spark, f"{root}/catalog")
    refresh = start_catalog_refresh(spark, data_dir, catalog, once=True, max_files_per_trigger=max_files_per_trigger)
    run_chat(spark, data_dir, [boards], counts, root, max_files_per_trigger)
    _await(refresh)
    return Leaderboards(boards, catalog)


def live_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both boards at the final tick, from one stream of chat lines."""
    return run_leaderboards(spark, data_dir).current()


def live_board_catchup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both boards at every 4 s tick that the stored lines cross."""
    return run_leaderboards(spark, data_dir).since()


def _channel_board(rows: DataFrame) -> DataFrame:
    return rows.select("window_end", "rank", F.col("name").alias("channel"), "game_id", "game", F.col("count").alias("message_count"))


def live_channel_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """The channel board at the final tick, from the board table."""
    return _channel_board(run_leaderboards(spark, data_dir, [LC.CHANNELS]).current())


def board_reader(spark: SparkSession, data_dir: str, since=None) -> DataFrame:
    """What a reader of the board table sees: the newest complete tick, or
    every complete tick after `since`."""
    boards = run_leaderboards(spark, data_dir, [LC.CHANNELS])
    return _channel_board(boards.current() if since is None else boards.since(since))


def live_word_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word board at the final tick, from the board table."""
    current = run_leaderboards(spark, data_dir, [LC.WORDS]).current()
    return current.select("window_end", "rank", F.col("name").alias("word"), "count")


def board_publish_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """(batch, tick, new_lines, landed_at, readable_at, seconds): how long each
    micro-batch took from its last landed line to a readable board."""
    job = run_leaderboards(spark, data_dir, [LC.CHANNELS]).boards.job
    seconds = (F.unix_micros("readable_at") - F.unix_micros("landed_at")) / F.lit(1e6)
    return job.timings.read().select("batch", "tick", "new_lines", "landed_at", "readable_at", seconds.alias("seconds"))


# ---- totals and panes ---------------------------------------------------------


def live_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The total of every channel and word in the hour before the final tick."""
    totals = LC.RunningTotals()
    run_chat(spark, data_dir, [totals], [LC.CHANNELS, LC.WORDS])
    kind = F.when(F.col("kind") == LC.CHANNELS, "channel").otherwise("word")
    return totals.read().withColumn("kind", kind)


def pane_table_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pane table after the stream: 4 s counts per channel of the last hour."""
    panes = LC.PaneWindow()
    run_chat(spark, data_dir, [panes], [LC.CHANNELS])
    return panes.read().select("pane_end", F.col("name").alias("channel"), F.col("count").alias("message_count"))


# ---- chat users ---------------------------------------------------------------


def channel_distinct_chatters_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per channel and UTC hour, from stored sketches."""
    chatters = U.HourlyChatters()
    run_chat(spark, data_dir, [chatters])
    return chatters.read()


def chatter_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile per chat user: activity, reach and favourite channel."""
    profiles = U.ChatterProfiles()
    run_chat(spark, data_dir, [profiles])
    return profiles.read()


# ---- user code per tick -------------------------------------------------------


def summary_of_counts(tick: int, counts: dict[str, int]) -> tuple:
    """What a tick handler was given: the tick, the number of channels in the
    window, their messages, and the busiest of them."""
    top = max(counts, key=lambda channel: (counts[channel], channel + ":"), default=None)
    return tick, len(counts), sum(counts.values()), top


def window_handler_calls(spark: SparkSession, data_dir: str, step: int = timegrid.SLIDE_SECONDS) -> DataFrame:
    """What a handler was given at every tick of the stored lines."""
    calls = LC.TickCalls(summary_of_counts, "tick long, channels long, messages long, top_channel string", step=step)
    run_chat(spark, data_dir, [calls], [LC.CHANNELS])
    return calls.read().select(F.timestamp_micros("tick").alias("window_end"), "channels", "messages", "top_channel")
