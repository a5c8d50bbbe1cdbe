"""Tables about chat users, kept current by the live chat job.

`HourlyChatters` keeps one mergeable sketch of the distinct users of each channel
and hour. `ChatterProfiles` keeps what is known of each user. Neither reads
earlier lines again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatpulse.functions import timegrid
from chatpulse.operators import messages as M
from chatpulse.operators.sketches import HLL_LG_K
from chatpulse.sinks.folders import BatchTable, PartTable
from chatpulse.streaming.chat import FOLD, Batch, LiveChat


class HourlyChatters:
    """Sketches of distinct users, one per channel and UTC hour.

    A batch merges its own sketches with those stored for the hours it touches,
    and writes a new version of these hours. Merging the same users twice changes
    nothing, so replayed batches and older versions do no harm."""

    def open(self, job: LiveChat) -> None:
        self.table = PartTable(job.spark, f"{job.root}/hourly_chatters", "channel string, users binary, hour long", "hour")
        self._versions: dict[int, list[int]] = {}

    def apply(self, batch: Batch) -> None:
        hour = F.floor(F.unix_seconds("ts") / F.lit(3600)).cast("long").alias("hour")
        stamped = batch.lines.where(F.col("ts").isNotNull())
        found = M.without_error_channel(M.valid_messages(stamped, ("ts", "channel", "user"), each_once=False))
        hours = [row["hour"] for row in found.select(hour).distinct().collect()]
        new = found.groupBy(hour, "channel").agg(F.hll_sketch_agg("user", HLL_LG_K).alias("users"))
        stored = self.table.read(hours).where(F.col("batch") < batch.number)
        both = new.unionByName(stored.select("hour", "channel", "users"))
        self.table.write(both.groupBy("hour", "channel").agg(F.hll_union_agg("users").alias("users")), batch.number)
        for touched in hours:
            versions = self._versions.setdefault(touched, [])
            if batch.number not in versions:
                versions.append(batch.number)
            # The version before is needed if this batch is repeated.
            while len(versions) > 2:
                self.table.drop(touched, versions.pop(0))

    def read(self) -> DataFrame:
        """(hour_start, channel, users): estimated distinct users."""
        start = F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start")
        return self._estimated(self.table.read(), start, "channel")

    def over(self, start, end) -> DataFrame:
        """(channel, users): estimated distinct users of the hours that begin at or
        after `start` and before `end`."""
        first, stop = (-(-int(timegrid.parse_tick(t).timestamp()) // 3600) for t in (start, end))
        return self._estimated(self.table.read(range(first, stop)), "channel")

    @staticmethod
    def _estimated(sketches: DataFrame, *by) -> DataFrame:
        return sketches.groupBy(*by).agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users"))


class ChatterProfiles:
    """Activity of each user in each channel, from which profiles are made.

    A batch stores only what it adds. Every `FOLD` batches, the additions are
    summed up, so a reader adds a few batches to one table."""

    FIELDS = "user string, channel string, message_count long, first_ts timestamp, last_ts timestamp"

    def open(self, job: LiveChat) -> None:
        self.added = BatchTable(job.spark, f"{job.root}/chatters_added", self.FIELDS)
        self.sums = BatchTable(job.spark, f"{job.root}/chatters", self.FIELDS)

    def apply(self, batch: Batch) -> None:
        found = M.valid_messages(batch.lines, ("ts", "channel", "user"), each_once=False)
        one = found.select("user", "channel", F.lit(1).cast("long").alias("message_count"), F.col("ts").alias("first_ts"), F.col("ts").alias("last_ts"))
        self.added.write(self._summed(one), batch.number)
        if batch.number % FOLD == FOLD - 1:
            self.sums.write(self._at(batch.number), batch.number)
            self.sums.drop_before(batch.number - FOLD)

    @staticmethod
    def _summed(rows: DataFrame) -> DataFrame:
        return rows.groupBy("user", "channel").agg(
            F.sum("message_count").alias("message_count"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))

    def _at(self, number: int) -> DataFrame:
        folded = number - number % FOLD - 1
        return self._summed(self.sums.of(folded).unionByName(self.added.of(*range(folded + 1, number + 1))))

    def read(self) -> DataFrame:
        """(user, first_ts, last_ts, message_count, channels, top_channel). Of
        channels with equal counts, the first by name is on top."""
        return self._at(self.added.last()).groupBy("user").agg(
            F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.sum("message_count").alias("message_count"),
            F.count(F.lit(1)).alias("channels"),
            # The smallest name wins a tie: counts are compared from below.
            F.min(F.struct(-F.col("message_count"), "channel"))["channel"].alias("top_channel"))
