"""The live chat job: one stream of raw lines that feeds everything kept from chat.

`LiveChat` lands each micro-batch once, with every line_id once for good, and
counts its new lines in 4 s panes. Then its keepers bring their own tables up to
date: the boards of every tick (`Boards`), running totals (`RunningTotals`), the
panes of the last hour (`PaneWindow`), or user code called per tick
(`TickCalls`). Keepers share the landed lines and the panes.

Lines count by their stamp, whatever their arrival order. The clock is the first
tick after the largest stamp of any message so far. Every table is written by
batch number, so a batch repeated after a crash changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.functions import timegrid
from chatpulse.operators import boards as B
from chatpulse.operators import messages as M
from chatpulse.operators import tokens as TK
from chatpulse.operators import topk
from chatpulse.operators import windows as W
from chatpulse.sinks.folders import BatchTable, PartTable, tasks_for

CHANNELS, WORDS = "channels", "words"
BOARD_SIZE = 50
#: Line ids per folder of the landed lines.
LINE_BLOCK = 1 << 20
#: Line ids, and rows of an hour's panes, that are written together. Larger
#: folders are shared among tasks, which sort what they write.
LINES_TOGETHER, PANES_TOGETHER = 1 << 17, 1 << 18
#: Batches after which the changes of the running totals are summed up.
FOLD = 16
_US = 1_000_000
WINDOW, SLIDE, HOUR = timegrid.WINDOW_SECONDS * _US, timegrid.SLIDE_SECONDS * _US, 3600 * _US


def at(micros: int) -> F.Column:
    return F.timestamp_micros(F.lit(micros))


@dataclass
class Batch:
    """A landed micro-batch. Times are ticks in epoch microseconds."""

    number: int
    lines: DataFrame  # whose line_id is new
    first: int | None  # the earliest tick so far, this batch included
    now: int | None  # the clock
    first_before: int | None  # both before this batch
    before: int | None
    touched: dict[int, tuple[int, int]]  # hours with new panes: their first and last


class LineLanding:
    """Raw chat lines, one row per line_id, exactly as received, and the clock.

    Lines lie in blocks of consecutive ids, so a batch compares its ids only
    with the blocks it touches. If copies of a line differ, the least one stays."""

    def __init__(self, spark: SparkSession, path: str):
        self.lines = PartTable(spark, f"{path}/lines", "line_id long, ts timestamp, line string, line_block long", "line_block")
        self.clock = BatchTable(spark, f"{path}/clock", "first long, last long")

    def land(self, lines: DataFrame, number: int) -> DataFrame:
        """Lands a batch; returns its lines whose line_id is new."""
        block = F.floor(F.col("line_id") / F.lit(LINE_BLOCK)).cast("bigint")
        sizes = dict(lines.groupBy(block).count().collect())
        blocks = list(sizes)
        earlier = self.lines.read(blocks).where(F.col("batch") < number)
        # Ids of earlier batches sort before any new line, so one shuffle finds
        # them and the copies, and deals the lines out as they are written.
        both = lines.select("line_id", F.lit(True).alias("new"), "ts", "line").unionByName(
            earlier.select("line_id", F.lit(False).alias("new")), allowMissingColumns=True)
        place = {"line_block": block, "together": F.floor(F.col("line_id") / F.lit(LINES_TOGETHER))}
        dealt = both.withColumns(place).repartition(tasks_for(self.lines.spark, sum(sizes.values()), LINES_TOGETHER), *place)
        once = dealt.groupBy(*place, "line_id").agg(F.min(F.struct("new", "ts", "line")).alias("row")).where("row.new")
        self.lines.write(once.select("line_id", "row.ts", "row.line", "line_block"), number, None)
        new = self.lines.read(blocks).where(F.col("batch") == number).select("line_id", "ts", "line")
        stamped = M.valid_messages(new.where(F.col("ts").isNotNull()), ("ts",), each_once=False)
        tick = F.unix_micros(timegrid.pane_end(F.col("ts"), timegrid.SLIDE_SECONDS))
        ticks = stamped.select(tick.alias("first"), tick.alias("last")).unionByName(self.clock.of(number - 1))
        self.clock.write(ticks.agg(F.min("first").alias("first"), F.max("last").alias("last")), number)
        return new

    def time(self, number: int) -> tuple[int | None, int | None]:
        """First and last tick after a batch."""
        return tuple(self.clock.of(number).first() or (None, None))

    def read(self) -> DataFrame:
        return self.lines.read().where(F.col("batch") <= self.clock.last()).select("line_id", "ts", "line")


class LiveChat:
    """Runs keepers on one stream of chat lines; their tables lie under `root`.

    `stopwords` is needed to count words."""

    def __init__(self, spark: SparkSession, root: str, keepers: Iterable, counts: Iterable[str] = (), stopwords: DataFrame | None = None):
        self.spark, self.root, self.keepers = spark, root.rstrip("/"), list(keepers)
        self.counts, self.stopwords = list(counts), stopwords
        self.landing = LineLanding(spark, self.root)
        self.panes = PartTable(spark, f"{self.root}/panes", "kind string, pane_end timestamp, name string, count long, hour long", "hour")
        self.timings = BatchTable(spark, f"{self.root}/timings", "tick timestamp, new_lines long, landed_at timestamp, readable_at timestamp")
        for keeper in self.keepers:
            keeper.open(self)

    def _counted(self, new: DataFrame, kind: str) -> DataFrame:
        stamped = new.where(F.col("ts").isNotNull())
        if kind == CHANNELS:
            found = M.without_error_channel(M.valid_messages(stamped, ("ts", "channel"), each_once=False)).withColumnRenamed("channel", "name")
        else:
            messages = M.valid_messages(stamped, ("ts", "message"), each_once=False)
            found = TK.kept_words(messages, self.stopwords, carry=("ts",)).withColumnRenamed("word", "name")
        return W.pane_counts(found, "name").withColumn("kind", F.lit(kind))

    def _add_panes(self, new: DataFrame, number: int) -> dict[int, tuple[int, int]]:
        if not self.counts:
            return {}
        panes = self._counted(new, self.counts[0])
        for kind in self.counts[1:]:
            panes = panes.unionByName(self._counted(new, kind))
        end = F.unix_micros("pane_end")
        panes = panes.withColumn("hour", F.floor(end / F.lit(HOUR)).cast("long")).persist()
        try:
            hours = panes.groupBy("hour").agg(F.min(end), F.max(end), F.count("*")).collect()
            shares = 1 + max((rows for *_, rows in hours), default=0) // PANES_TOGETHER
            self.panes.write(panes, number, [F.pmod(F.hash("name"), F.lit(shares))],
                             tasks_for(self.spark, sum(rows for *_, rows in hours), PANES_TOGETHER))
            return {hour: (low, high) for hour, low, high, _ in hours}
        finally:
            panes.unpersist()

    def apply(self, lines: DataFrame, number: int) -> None:
        """Lands one micro-batch and brings every table up to date."""
        number = int(number)
        new = self.landing.land(lines, number)
        landed = dt.datetime.now(dt.timezone.utc)
        first_before, before = self.landing.time(number - 1)
        first, now = self.landing.time(number)
        batch = Batch(number, new, first, now, first_before, before, self._add_panes(new, number))
        for keeper in self.keepers:
            keeper.apply(batch)
        done = dt.datetime.now(dt.timezone.utc)
        tick = F.timestamp_micros(F.lit(now).cast("long")).alias("tick")
        self.timings.write(new.agg(F.count("*").alias("new_lines")).select(
            tick, "new_lines", F.lit(landed).alias("landed_at"), F.lit(done).alias("readable_at")), number)

    def panes_between(self, after: int, until: int, kind: str | None = None) -> DataFrame:
        """(kind, pane_end, name, count, batch) of the panes with after < end <= until, from the hours they lie in."""
        found = self.panes.read(range((after + 1) // HOUR, until // HOUR + 1)).where(
            (F.col("pane_end") > at(after)) & (F.col("pane_end") <= at(until)))
        return found if kind is None else found.where(F.col("kind") == kind)

    def start(self, stream: DataFrame, once: bool = True):
        """Starts the job: until the present input is read, or for good in steps of 4 s."""
        writer = stream.writeStream.foreachBatch(self.apply).option("checkpointLocation", f"{self.root}/_checkpoint")
        when = {"availableNow": True} if once else {"processingTime": f"{timegrid.SLIDE_SECONDS} seconds"}
        return writer.trigger(**when).start()


def _ranking(kind: str) -> list[F.Column]:
    """The order of a board over the column `name`."""
    return [F.col("count").desc(), (F.concat("name", F.lit(":")) if kind == CHANNELS else F.col("name")).desc()]


def ticks_to_publish(batch: Batch) -> dict[int, tuple[int, int]]:
    """The ticks that a batch crosses and those that its late lines change, as
    one stretch for each hour they lie in."""
    new_from = batch.first if batch.before is None else min(batch.before + SLIDE, batch.now)
    ranges = [(new_from, batch.now)]
    ranges += [(low, min(high + WINDOW - SLIDE, batch.now)) for low, high in batch.touched.values()]
    if batch.first_before is not None and batch.first < batch.first_before:
        ranges.append((batch.first, batch.first_before - SLIDE))
    hours: dict[int, tuple[int, int]] = {}
    for low, high in ranges:
        for hour in range(low // HOUR, high // HOUR + 1):
            a, b = max(low, hour * HOUR), min(high, hour * HOUR + HOUR - SLIDE)
            known = hours.get(hour, (a, b))
            hours[hour] = min(a, known[0]), max(b, known[1])
    return hours


class Boards:
    """The top names of every tick, for each kind that the job counts.

    Each batch publishes every tick it crosses, however many, and again the
    older ticks that its late lines change. A tick has one row without a rank,
    which marks it as complete, also when nothing else is on the board. Of a tick
    published again, readers take the newest batch, and never an unfinished one.
    """

    def __init__(self, size: int = BOARD_SIZE):
        self.size = size

    def open(self, job: LiveChat) -> None:
        self.job = job
        self.table = BatchTable(job.spark, f"{job.root}/boards", "window_end timestamp, board string, rank int, name string, count long")

    def apply(self, batch: Batch) -> None:
        spark, hours = self.job.spark, {} if batch.now is None else ticks_to_publish(batch)
        stretches = spark.createDataFrame([(h * HOUR, *ticks) for h, ticks in hours.items()], "block long, first long, last long")
        published = stretches.select(F.explode(F.sequence("first", "last", F.lit(SLIDE))).alias("us")).select(F.timestamp_micros("us").alias("window_end"))
        rows = published.select("window_end", *(F.lit(None).cast(t).alias(c) for c, t in (("board", "string"), ("rank", "int"), ("name", "string"), ("count", "long"))))
        panes = self.job.panes.read({h - back for h in hours for back in (0, 1)}).where(F.col("batch") <= batch.number)
        sizes = dict(panes.groupBy("kind").count().collect())
        for kind in self.job.counts if hours else ():
            tasks = tasks_for(spark, sizes.get(kind, 0), PANES_TOGETHER)
            runs = W.rolling_intervals(panes.where(F.col("kind") == kind), "name", tasks=tasks)
            ranked = B.top_k_every_tick(runs, "name", "count", _ranking(kind), self.size, stretches=stretches)
            rows = rows.unionByName(ranked.withColumn("board", F.lit(kind)).select(*rows.columns))
        self.table.write(rows, batch.number)

    def current(self) -> DataFrame:
        """The boards of the newest complete tick."""
        last = self.table.last()
        now = self.job.landing.time(last)[1]
        rows = self.table.of(last).where(F.col("rank").isNotNull())
        return rows.where(F.lit(False) if now is None else F.col("window_end") == at(now))

    def complete_ticks(self) -> DataFrame:
        """(window_end, batch) of every published tick, empty ones included."""
        return self.table.read().where(F.col("rank").isNull()).groupBy("window_end").agg(F.max("batch").alias("batch"))

    def since(self, tick=None) -> DataFrame:
        """The boards of every complete tick (after `tick`, if given)."""
        rows = self.table.read().where(F.col("rank").isNotNull()).join(self.complete_ticks(), ["window_end", "batch"], "left_semi").drop("batch")
        return rows if tick is None else rows.where(F.col("window_end") > timegrid.tick_literal(tick))


class RunningTotals:
    """The total of every name over the last hour, carried from batch to batch.

    A batch stores only changes: what enters the window and what leaves it. They
    are summed up every `FOLD` batches, so a reader adds a few batches of changes
    to one table of totals."""

    def open(self, job: LiveChat) -> None:
        self.job = job
        self.changes = BatchTable(job.spark, f"{job.root}/total_changes", "kind string, name string, count long")
        self.sums = BatchTable(job.spark, f"{job.root}/total_sums", "kind string, name string, count long")

    def apply(self, batch: Batch) -> None:
        changes = self.changes.of(-1)
        if batch.now is not None:
            new = self.job.panes.read(batch.touched).where((F.col("batch") == batch.number) & (F.col("pane_end") > at(batch.now - WINDOW)))
            changes = changes.unionByName(new.select("kind", "name", "count"))
            if batch.before is not None:
                left = self.job.panes_between(batch.before - WINDOW, batch.now - WINDOW).where(F.col("batch") < batch.number)
                changes = changes.unionByName(left.select("kind", "name", (-F.col("count")).alias("count")))
        self.changes.write(self._summed(changes), batch.number)
        if batch.number % FOLD == FOLD - 1:
            self.sums.write(self._at(batch.number), batch.number)
            self.sums.drop_before(batch.number - FOLD)

    @staticmethod
    def _summed(changes: DataFrame) -> DataFrame:
        return changes.groupBy("kind", "name").agg(F.sum("count").alias("count")).where("count <> 0")

    def _at(self, number: int) -> DataFrame:
        """All totals after a batch."""
        folded = number - number % FOLD - 1
        return self._summed(self.sums.of(folded).unionByName(self.changes.of(*range(folded + 1, number + 1))))

    def read(self) -> DataFrame:
        """(window_end, kind, name, count) at the newest tick; no zeros."""
        last = self.changes.last()
        tick = F.timestamp_micros(F.lit(self.job.landing.time(last)[1]).cast("long"))
        return self._at(last).select(tick.alias("window_end"), "kind", "name", "count")


class PaneWindow:
    """The pane counts of the last hour, up to the newest pane. Each batch makes
    the table anew from the one before, without older panes, in few files; earlier
    versions are deleted."""

    def open(self, job: LiveChat) -> None:
        self.job = job
        self.table = BatchTable(job.spark, f"{job.root}/pane_window", "kind string, pane_end timestamp, name string, count long")

    def apply(self, batch: Batch) -> None:
        new = self.job.panes.read(batch.touched).where(F.col("batch") == batch.number).select("kind", "pane_end", "name", "count")
        panes = self.table.of(batch.number - 1).unionByName(new)
        newest = panes.agg(F.max(F.unix_micros("pane_end"))).first()[0] or 0
        kept = panes.where(F.col("pane_end") > at(newest - WINDOW))
        self.table.write(kept.groupBy("kind", "pane_end", "name").agg(F.sum("count").alias("count")), batch.number)
        # The batch before is needed if this one is repeated.
        self.table.drop_before(batch.number - 1)

    def read(self) -> DataFrame:
        return self.table.of(self.table.last())


class TickCalls:
    """Calls user code once for each tick, with all counts of its window.

    `handler(tick, counts)` gets the tick in epoch microseconds and a dict from
    name to count, and returns one row (a tuple) of `schema`. It runs inside
    Spark's tasks, an hour of ticks at a time, as soon as a message stamped at or
    after the tick has arrived. Later lines do not call it again. A batch that is
    repeated after a crash repeats its calls, and its rows are kept once."""

    def __init__(self, handler: Callable[[int, dict[str, int]], tuple], schema: str, kind: str = CHANNELS, step: int = timegrid.SLIDE_SECONDS):
        self.handler, self.schema, self.kind, self.step = handler, schema, kind, step * _US

    def open(self, job: LiveChat) -> None:
        self.job = job
        self.table = BatchTable(job.spark, f"{job.root}/tick_calls", self.schema)

    def apply(self, batch: Batch) -> None:
        start = batch.first if batch.before is None else batch.before
        if start is None or start >= batch.now:
            self.table.write(self.table.of(-1), batch.number)
            return
        handler, step, fields = self.handler, self.step, self.table.schema.fieldNames()

        def called(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            # Changes come by hour and time, so only the counts are held, not the hour.
            counts, found, now, tick, end = {}, [], None, 0, 0

            def call_until(t: int) -> None:
                nonlocal tick
                while tick < min(t, end):
                    found.append(handler(tick, dict(counts)))
                    tick += step

            for part in parts:
                for hour, begin, stop, name, t, more in zip(*(part[c].tolist() for c in ("hour", "begin", "end", "name", "t", "d"))):
                    if hour != now:
                        call_until(end)
                        counts, now, tick, end = {}, hour, -(-begin // step) * step, stop
                    call_until(t)
                    if name is not None:
                        counts[name] = counts.get(name, 0) + more
                        if not counts[name]:
                            del counts[name]
                if found:
                    yield pd.DataFrame(found, columns=fields)
                    found = []
            call_until(end)
            if found:
                yield pd.DataFrame(found, columns=fields)

        panes = self.job.panes_between(start - WINDOW, batch.now, self.kind).where(F.col("batch") <= batch.number)
        runs = W.rolling_intervals(panes, "name", tasks=tasks_for(self.job.spark, panes.count(), PANES_TOGETHER))
        hours = self.job.spark.createDataFrame(
            [(h, max(start, h * HOUR), min(batch.now, h * HOUR + HOUR)) for h in range(start // HOUR, (batch.now - 1) // HOUR + 1)],
            "hour long, begin long, end long")
        low, high = F.unix_micros("from_tick"), F.unix_micros("to_tick")
        spread = runs.select("name", "count", low.alias("low"), high.alias("high"), F.explode(
            F.sequence(F.floor(low / HOUR).cast("long"), F.floor(high / HOUR).cast("long"))).alias("hour")).join(F.broadcast(hours), "hour")
        inside = spread.where("high >= begin and low < end")
        # A run counts from its first tick in the hour until the tick after its last.
        changes = inside.select("hour", "begin", "end", "name", F.explode(F.array(
            F.struct(F.greatest("low", "begin").alias("t"), F.col("count").alias("d")),
            F.struct((F.col("high") + SLIDE).alias("t"), (-F.col("count")).alias("d")))).alias("x")).select("hour", "begin", "end", "name", "x.*")
        empty = hours.select("hour", "begin", "end", F.lit(None).cast("string").alias("name"), F.col("begin").alias("t"), F.lit(0).cast("long").alias("d"))
        ordered = changes.unionByName(empty).repartition("hour").sortWithinPartitions("hour", "t")
        self.table.write(ordered.mapInPandas(called, self.table.schema), batch.number)

    def read(self) -> DataFrame:
        return self.table.read().drop("batch")
