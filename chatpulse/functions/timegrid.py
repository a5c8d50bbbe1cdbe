"""The epoch-aligned time grid: panes, ticks, refresh periods and hours.

A tick T is a multiple of the slide since the epoch; the window at T holds
`T - window <= ts < T`. A pane is one slide-wide bucket named by its end, so a
timestamp exactly on a multiple of the slide opens a new pane. All arithmetic
is on epoch microseconds, which keeps it exact and independent of the session
time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SLIDE_SECONDS = 4
WINDOW_SECONDS = 3600
REFRESH_SECONDS = 600
DEFAULT_TICK = "2026-05-04 20:00:00"

_US = 1_000_000


def pane_end(ts: Column, slide_seconds: int = SLIDE_SECONDS) -> Column:
    """End of the slide-wide pane holding `ts`: (floor(us / slide) + 1) * slide."""
    return F.timestamp_micros(_floor_to(F.unix_micros(ts), slide_seconds * _US) + slide_seconds * _US)


def period_start(ts: Column, period_seconds: int = REFRESH_SECONDS) -> Column:
    """Start of the epoch-aligned period holding `ts`."""
    return F.timestamp_micros(_floor_to(F.unix_micros(ts), period_seconds * _US))


def hour_start(ts: Column) -> Column:
    """`ts` truncated to the UTC hour."""
    return period_start(ts, 3600)


def epoch_millis(ts: Column) -> Column:
    """Whole epoch milliseconds of `ts`, rounded down."""
    return (_floor_to(F.unix_micros(ts), 1000) / 1000).cast("bigint")


def _floor_to(us: Column, step: int) -> Column:
    """Largest multiple of `step` not above `us`, in exact integer arithmetic."""
    return us - F.pmod(us, F.lit(step))


def parse_tick(tick) -> dt.datetime:
    """A tick as an aware UTC datetime; accepts a datetime or 'YYYY-MM-DD HH:MM:SS'; UTC unless it names an offset."""
    if isinstance(tick, dt.datetime):
        return tick if tick.tzinfo else tick.replace(tzinfo=dt.timezone.utc)
    parsed = dt.datetime.fromisoformat(str(tick))
    return parsed.astimezone(dt.timezone.utc) if parsed.tzinfo else parsed.replace(tzinfo=dt.timezone.utc)


def tick_literal(tick) -> Column:
    """A tick as a TIMESTAMP literal, independent of the session time zone."""
    t = parse_tick(tick)
    us = int(t.timestamp()) * _US + t.microsecond
    return F.timestamp_micros(F.lit(us))


def window_bounds(tick, window_seconds: int = WINDOW_SECONDS) -> tuple[Column, Column]:
    """(start, end) literals of the window at `tick`: start <= ts < end."""
    t = parse_tick(tick)
    end_us = int(t.timestamp()) * _US + t.microsecond
    start_us = end_us - window_seconds * _US
    return F.timestamp_micros(F.lit(start_us)), F.timestamp_micros(F.lit(end_us))


def check_grid(window_seconds: int, slide_seconds: int) -> None:
    if slide_seconds <= 0 or window_seconds <= 0 or window_seconds % slide_seconds:
        raise ValueError("the window must be a positive multiple of the slide")
