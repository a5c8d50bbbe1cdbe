"""Streaming catalog refresh: answers in, catalog rows and current tables out.

Both stored answer tables are read as one stream (new files as they land).
Each micro-batch:

1. quarantines unusable answers;
2. extracts listed games and English streams with the declared JSON schemas;
3. rebuilds the catalog rows of every refresh the batch touched from all rows
   extracted for it so far: a refresh whose streams pages arrive after its
   top-games answer is completed when they arrive. Rows only ever add up, so
   readers take the distinct rows of all batches;
4. merges those refreshes into the channel-to-game and game tables, which each
   batch makes anew from the batch before. They are as small as the catalog.

Every table is written by batch number, so replaying a batch after a restart
changes nothing; the stream's checkpoint records which files were read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatpulse.functions import timegrid
from chatpulse.operators import catalog as C
from chatpulse.sinks.folders import BatchTable, PartTable
from chatpulse.sources.tables import read_table_stream

ANSWERS = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("response_id", T.LongType()),
        T.StructField("snapshot_ts", T.TimestampType()),
        T.StructField("game", T.StringType()),
        T.StructField("page_offset", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

GAME_ROWS = T.StructType(
    [
        T.StructField("refresh_ts", T.TimestampType()),
        T.StructField("response_id", T.LongType()),
        T.StructField("snapshot_ts", T.TimestampType()),
        T.StructField("game_rank", T.IntegerType()),
        T.StructField("game_id", T.LongType()),
        T.StructField("game", T.StringType()),
    ]
)

STREAM_ROWS = T.StructType(
    [
        T.StructField("refresh_ts", T.TimestampType()),
        T.StructField("response_id", T.LongType()),
        T.StructField("snapshot_ts", T.TimestampType()),
        T.StructField("game", T.StringType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("channel", T.StringType()),
        T.StructField("language", T.StringType()),
    ]
)

CATALOG = T.StructType(
    [
        T.StructField("refresh_ts", T.TimestampType()),
        T.StructField("game_rank", T.IntegerType()),
        T.StructField("game_id", T.LongType()),
        T.StructField("game", T.StringType()),
        T.StructField("channel", T.StringType()),
    ]
)

# The channel table keeps the rank of the winning listing so that a later
# merge can compare with it.
CHANNEL_GAMES = T.StructType(
    [
        T.StructField("channel", T.StringType()),
        T.StructField("game_id", T.LongType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("game_rank", T.IntegerType()),
    ]
)

# The game table keeps the rank at which its name was last listed.
GAMES = T.StructType(
    [
        T.StructField("game_id", T.LongType()),
        T.StructField("game", T.StringType()),
        T.StructField("first_seen", T.TimestampType()),
        T.StructField("last_seen", T.TimestampType()),
        T.StructField("name_rank", T.IntegerType()),
    ]
)

QUARANTINE = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("response_id", T.LongType()),
        T.StructField("snapshot_ts", T.TimestampType()),
        T.StructField("reason", T.StringType()),
    ]
)


def channel_rules():
    """Latest listing wins; within a refresh the largest rank, then game id."""
    best = F.max(F.struct("updated_at", "game_rank", "game_id"))
    return [best["game_id"].alias("game_id"), best["updated_at"].alias("updated_at"),
            best["game_rank"].alias("game_rank")]


def game_rules():
    """First and last refresh; the name of the latest listing (largest rank,
    then greatest name)."""
    best = F.max(F.struct("last_seen", "name_rank", "game"))
    return [best["game"].alias("game"), F.min("first_seen").alias("first_seen"),
            best["last_seen"].alias("last_seen"), best["name_rank"].alias("name_rank")]


@dataclass
class CatalogTables:
    """The tables the catalog refresh keeps under one folder."""

    spark: SparkSession
    root: str

    def __post_init__(self):
        s, r = self.spark, self.root.rstrip("/")
        day = T.StructField("day", T.LongType())
        self.game_rows = PartTable(s, f"{r}/game_rows", T.StructType([*GAME_ROWS, day]), "day")
        self.stream_rows = PartTable(s, f"{r}/stream_rows", T.StructType([*STREAM_ROWS, day]), "day")
        self.catalog = BatchTable(s, f"{r}/catalog", CATALOG)
        self.channels = BatchTable(s, f"{r}/channel_games", CHANNEL_GAMES)
        self.games = BatchTable(s, f"{r}/games", GAMES)
        self.quarantine = BatchTable(s, f"{r}/quarantine", QUARANTINE)
        self.checkpoint = f"{r}/_checkpoint"

    # ---- what readers see ----------------------------------------------------

    def catalog_rows(self) -> DataFrame:
        return self.catalog.read().drop("batch").distinct()

    def channel_games(self) -> DataFrame:
        return self.channels.of(self.channels.last()).select("channel", "game_id", "updated_at")

    def game_table(self) -> DataFrame:
        return self.games.of(self.games.last()).select("game_id", "game", "first_seen", "last_seen")

    def quarantined(self) -> DataFrame:
        return self.quarantine.read().drop("batch").distinct()

    # ---- one micro-batch -----------------------------------------------------

    def apply(self, answers: DataFrame, batch_id) -> None:
        """Applies one batch of answers (rows of ANSWERS) to every table."""
        number = int(batch_id)
        answers = answers.persist()
        try:
            tops = answers.where(F.col("source") == "top_games").select("response_id", "snapshot_ts", "body")
            pages = answers.where(F.col("source") == "streams").select(
                "response_id", "snapshot_ts", "game", "page_offset", "body"
            )
            bad = C.bad_responses(tops, "top_games", "top").unionByName(C.bad_responses(pages, "streams", "streams"))
            self.quarantine.write(bad, number)

            day = F.floor(F.unix_seconds("refresh_ts") / F.lit(86_400)).cast("long")
            games = C.with_refresh(C.extract_top_games(tops)).withColumn("day", day)
            english = C.with_refresh(C.filter_language(C.extract_streams(pages), "en")).withColumn("day", day)
            self.game_rows.write(games, number)
            self.stream_rows.write(english, number)

            # Refreshes the batch touched; a batch holds a few fetches, so a
            # handful of periods on a day or two.
            touched = games.select("refresh_ts", "day").unionByName(english.select("refresh_ts", "day")).distinct().persist()
            days = [row["day"] for row in touched.select("day").distinct().collect()]
            so_far = lambda table: table.read(days).where(F.col("batch") <= number).join(touched, "refresh_ts", "left_semi").drop("refresh_ts", "day", "batch")
            rows = self.catalog.write(C.build_catalog(so_far(self.game_rows), so_far(self.stream_rows)), number)
            touched.unpersist()

            seen = F.col("refresh_ts")
            self._merge(self.channels, rows.withColumn("updated_at", seen), ["channel"], channel_rules(), number)
            self._merge(self.games, rows.withColumns({"first_seen": seen, "last_seen": seen, "name_rank": F.col("game_rank")}),
                        ["game_id"], game_rules(), number)
        finally:
            answers.unpersist()

    def _merge(self, table: BatchTable, updates: DataFrame, key: list[str], rules: list, number: int) -> None:
        """Makes a batch's version of a keyed table from the one before it. The
        rules do not depend on the order or repetition of updates."""
        both = table.of(number - 1).unionByName(updates.select(*table.schema.fieldNames()))
        table.write(both.groupBy(*key).agg(*rules), number)
        # The version before is needed if this batch is repeated.
        table.drop_before(number - 1)


def answer_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Both stored answer tables as one stream of ANSWERS rows."""

    read = lambda name: read_table_stream(spark, data_dir, name, max_files_per_trigger)
    tops = read("top_games_responses").select(
        F.lit("top_games").alias("source"),
        "response_id",
        "snapshot_ts",
        F.lit(None).cast("string").alias("game"),
        F.lit(None).cast("int").alias("page_offset"),
        "body",
    )
    pages = read("streams_responses").select(
        F.lit("streams").alias("source"), "response_id", "snapshot_ts", "game", "page_offset", "body"
    )
    return tops.unionByName(pages)


def start_catalog_refresh(
    spark: SparkSession,
    data_dir: str,
    tables: CatalogTables,
    once: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Starts the refresh stream; `once` processes what is there and stops,
    otherwise it triggers every 600 s."""
    writer = (
        answer_stream(spark, data_dir, max_files_per_trigger)
        .writeStream.foreachBatch(lambda df, batch_id: tables.apply(df, batch_id))
        .option("checkpointLocation", tables.checkpoint)
        .queryName(f"catalog_refresh_{abs(hash(tables.root)) % 10**8}")
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(
        processingTime=f"{timegrid.REFRESH_SECONDS} seconds"
    )
    return writer.start()
