"""Sliding-window counts over the epoch-aligned tick grid.

A sliding `window()` would copy every row `window / slide` times (900 for an
hour in 4 s steps). Instead rows are counted once into slide-wide panes, and
windows are built from the panes:

* one tick: a range filter on `ts` (pushed to the scan) and one group-by;
* every tick: each pane adds its count at its end and removes it one window
  later; a running sum of these deltas per key gives the count at every
  change point, stored as intervals of constant count;
* a coarse step: panes of the step width, each spread to the
  `window / step` ticks it belongs to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatpulse.functions import timegrid

_US = 1_000_000


def in_window(df: DataFrame, tick, window_seconds: int = timegrid.WINDOW_SECONDS, ts: str = "ts") -> DataFrame:
    """Rows with `tick - window <= ts < tick`; NULL stamps never qualify.

    Apply it to raw lines before parsing and deduplication so that it is
    pushed down to the Parquet scan.
    """
    start, end = timegrid.window_bounds(tick, window_seconds)
    return df.where((F.col(ts) >= start) & (F.col(ts) < end))


def window_counts(
    rows: DataFrame, key: str, tick, count_col: str = "count"
) -> DataFrame:
    """(window_end, key, count) of rows already restricted to one window."""
    return rows.groupBy(key).agg(F.count(F.lit(1)).alias(count_col)).select(
        timegrid.tick_literal(tick).alias("window_end"), key, count_col
    )


def pane_counts(
    rows: DataFrame, key: str, slide_seconds: int = timegrid.SLIDE_SECONDS, count_col: str = "count"
) -> DataFrame:
    """(pane_end, key, count): tumbling counts per slide-wide pane; NULL ts excluded."""
    return (
        rows.where(F.col("ts").isNotNull())
        .groupBy(timegrid.pane_end(F.col("ts"), slide_seconds).alias("pane_end"), key)
        .agg(F.count(F.lit(1)).alias(count_col))
    )


def _shift(ts: Column, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(seconds * _US))


def count_changes(
    panes: DataFrame, key: str, window_seconds: int = timegrid.WINDOW_SECONDS, count_col: str = "count"
) -> DataFrame:
    """(key, t, d): by how much each key's sliding-window count changes at
    tick t. A pane adds its count at its end and takes it back one window later."""
    deltas = panes.select(
        key,
        F.explode(
            F.array(
                F.struct(F.col("pane_end").alias("t"), F.col(count_col).alias("d")),
                F.struct(
                    _shift(F.col("pane_end"), window_seconds).alias("t"),
                    (-F.col(count_col)).alias("d"),
                ),
            )
        ).alias("e"),
    ).select(key, "e.t", "e.d")
    return deltas.groupBy(key, "t").agg(F.sum("d").alias("d")).where(F.col("d") != 0)


def rolling_intervals(
    panes: DataFrame,
    key: str,
    window_seconds: int = timegrid.WINDOW_SECONDS,
    slide_seconds: int = timegrid.SLIDE_SECONDS,
    count_col: str = "count",
    tasks: int | None = None,
) -> DataFrame:
    """Sliding-window counts at every tick, as runs of constant non-zero count.

    Input: (pane_end, key, count) pane counts. A pane ending at P counts at
    ticks P .. P + window - slide, so it contributes +count at P and -count
    at P + window. Summing the deltas per (key, t), dropping net-zero change
    points and taking a running sum per key gives the count from each change
    point until the tick before the next. Output: (key, from_tick, to_tick,
    count) with to_tick inclusive; runs of count 0 are dropped.

    The running sum is partitioned by key and ordered by time. The rows per
    key are bounded by the number of panes in the data's time range, not by
    the key's message volume, so a hot key does not make a hot partition.
    One shuffle of the panes by key serves the deltas and the running sum; panes
    of one key and end may come in several rows, which are added up. `tasks` is the
    number of tasks that share the keys (default: Spark's choice).
    """
    timegrid.check_grid(window_seconds, slide_seconds)
    dealt = panes.repartition(key) if tasks is None else panes.repartition(tasks, key)
    changes = count_changes(dealt, key, window_seconds, count_col)
    by_key = Window.partitionBy(key).orderBy("t")
    running = changes.select(
        key,
        "t",
        F.sum("d").over(by_key.rowsBetween(Window.unboundedPreceding, 0)).alias(count_col),
        F.lead("t").over(by_key).alias("next_t"),
    )
    return running.where(F.col(count_col) != 0).select(
        key,
        F.col("t").alias("from_tick"),
        _shift(F.col("next_t"), -slide_seconds).alias("to_tick"),
        F.col(count_col).cast("bigint").alias(count_col),
    )


def coarse_window_counts(
    rows: DataFrame,
    key: str,
    step_seconds: int = timegrid.REFRESH_SECONDS,
    window_seconds: int = timegrid.WINDOW_SECONDS,
    count_col: str = "count",
) -> DataFrame:
    """(window_end, key, count) at every tick that is a multiple of `step`.

    Rows are first counted in step-wide panes (partial aggregation keeps the
    shuffle small); each pane then counts at the `window / step` ticks whose
    window holds it, and a second aggregation sums them. Only non-zero
    counts appear.
    """
    timegrid.check_grid(window_seconds, step_seconds)
    panes = pane_counts(rows, key, step_seconds, "n")
    spread = panes.select(
        key,
        F.explode(
            F.sequence(
                F.col("pane_end"),
                _shift(F.col("pane_end"), window_seconds - step_seconds),
                F.expr(f"INTERVAL {step_seconds} SECONDS"),
            )
        ).alias("window_end"),
        "n",
    )
    return spread.groupBy("window_end", key).agg(F.sum("n").cast("bigint").alias(count_col))
