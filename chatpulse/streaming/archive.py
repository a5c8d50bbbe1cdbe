"""The message archive, and what moderators withdraw from it.

`MessageArchive` keeps every chat message as a typed row, by UTC day. With
`moderated=True` it also follows the chat's clears: a clear withdraws the
earlier messages of one user, or of all users, in a channel. The latest clears
are kept in a small table. New messages are compared with it, so a withdrawn
message that arrives late stays out; and each new clear deletes what is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.functions import irc, timegrid
from chatpulse.operators import messages as M
from chatpulse.sinks.folders import BatchTable, PartTable
from chatpulse.streaming.chat import Batch, LiveChat

ARCHIVE = "line_id long, id long, ts timestamp, day date, channel string, user string, message string"
#: Line ids whose messages of one day go to one file.
FILE_LINES = 1 << 18


def archive_rows(lines: DataFrame, each_once: bool = True) -> DataFrame:
    """The archived form of the messages among raw lines: `id` is the stamp in
    whole milliseconds, `day` its UTC date, whatever the session's time zone.
    Landed lines have no copies and need no `each_once`, which shuffles all texts."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("ts") / F.lit(86_400 * 1_000_000)).cast("int"))
    return M.valid_messages(lines, each_once=each_once).select(
        "line_id", timegrid.epoch_millis(F.col("ts")).alias("id"), "ts", day.alias("day"), "channel", "user", "message")


def latest_clears(lines: DataFrame) -> DataFrame:
    """(channel, user, ts, unstamped_id, any_id): how far the clears of each
    channel and user reach. A null user stands for everybody."""
    channel, user = irc.clear_fields(F.col("line"))
    found = lines.select("line_id", "ts", channel.alias("channel"), user.alias("user")).where("channel is not null")
    return merged_clears(found.select("channel", "user", "ts", F.when(F.col("ts").isNull(), F.col("line_id")).alias("unstamped_id"), F.col("line_id").alias("any_id")))


def merged_clears(clears: DataFrame) -> DataFrame:
    return clears.groupBy("channel", "user").agg(*(F.max(c).alias(c) for c in ("ts", "unstamped_id", "any_id")))


def withdrawn(messages: DataFrame, clears: DataFrame) -> DataFrame:
    """(line_id) of the messages that clears withdraw: by stamps, or by line ids
    where either stamp is missing."""
    by_user = clears.where("user is not null").select("channel", "user", *(F.col(c).alias(f"u_{c}") for c in ("ts", "unstamped_id", "any_id")))
    for_all = clears.where("user is null").select("channel", *(F.col(c).alias(f"a_{c}") for c in ("ts", "unstamped_id", "any_id")))
    reach = lambda who: F.coalesce(
        (F.col("ts") <= F.col(f"{who}_ts")) | (F.col("line_id") < F.col(f"{who}_unstamped_id")) | (F.col("ts").isNull() & (F.col("line_id") < F.col(f"{who}_any_id"))),
        F.lit(False))
    slim = messages.select("line_id", "ts", "channel", "user")
    return slim.join(by_user, ["channel", "user"], "left").join(for_all, "channel", "left").where(reach("u") | reach("a")).select("line_id")


class MessageArchive:
    """Keeps the messages of a live chat job; see above.

    The rows of a deletion replace the folders they were in. Each such folder
    also gets a row without a line_id, so it is replaced even if nothing is left;
    readers pass over those rows."""

    def __init__(self, moderated: bool = False, file_lines: int = FILE_LINES):
        self.moderated, self.file_lines = moderated, file_lines

    def open(self, job: LiveChat) -> None:
        self.job = job
        self.table = PartTable(job.spark, f"{job.root}/archive", ARCHIVE, "day")
        self.clears = BatchTable(job.spark, f"{job.root}/clears", "channel string, user string, ts timestamp, unstamped_id long, any_id long")
        self.rewritten = BatchTable(job.spark, f"{job.root}/rewritten", f"{ARCHIVE}, batch long")

    def _write(self, rows: DataFrame, number: int | None = None) -> None:
        self.table.write(rows, number, spread_by=[F.floor(F.col("line_id") / F.lit(self.file_lines))])

    def apply(self, batch: Batch) -> None:
        rows = archive_rows(batch.lines, each_once=False)
        if self.moderated:
            new = latest_clears(batch.lines)
            clears = self.clears.write(merged_clears(self.clears.of(batch.number - 1).unionByName(new)), batch.number)
            rows = rows.join(withdrawn(rows, clears), "line_id", "left_anti")
            if not new.isEmpty():
                self._delete(clears, batch.number)
        self._write(rows, batch.number)

    def _delete(self, clears: DataFrame, number: int) -> None:
        """Deletes the stored messages of earlier batches that clears withdraw."""
        stored = self.table.read().where((F.col("batch") < number) & F.col("line_id").isNotNull())
        gone = stored.select("line_id", "day", "batch").join(withdrawn(stored, clears), "line_id", "left_semi").persist()
        folders = gone.select("day", "batch").distinct()
        same = (stored["day"].eqNullSafe(folders["day"])) & (stored["batch"] == folders["batch"])
        kept = stored.join(folders, same, "left_semi").join(gone.select("line_id"), "line_id", "left_anti")
        columns = [f.name for f in self.rewritten.schema]
        marks = folders.select(*(F.col(c) if c in ("day", "batch") else F.lit(None).cast(self.rewritten.schema[c].dataType).alias(c) for c in columns))
        # Written aside first: a folder can't be read while it is replaced.
        self._write(self.rewritten.write(kept.select(*columns).unionByName(marks), number))
        self.rewritten.drop_before(number)
        gone.unpersist()

    def read(self) -> DataFrame:
        last = self.job.timings.last()
        rows = self.table.read().where(F.col("line_id").isNotNull() & (F.col("batch") <= last))
        return rows.select("line_id", "id", "ts", "day", "channel", "user", "message")


def archive_lines(spark: SparkSession, lines: DataFrame, path: str) -> DataFrame:
    """Archives stored lines in one go, and returns the archive. Archiving them
    again, or a longer table of lines, replaces the rows written before."""
    table = PartTable(spark, path, ARCHIVE, "day")
    table.write(archive_rows(lines), 0, spread_by=[F.floor(F.col("line_id") / F.lit(FILE_LINES))])
    return table.read().drop("batch").select("line_id", "id", "ts", "day", "channel", "user", "message")
