"""From raw chat lines to typed chat messages, and reports on the raw feed.

A replayed delivery repeats the whole row, so "each line_id once" is a
`distinct()` over `line_id` and the columns derived from the line: copies
give equal rows, and a distinct on plain columns plans as a hash aggregate
(a `dropDuplicates` on a subset would need `first()` over strings, which
sorts). Every operator here filters and projects *before* it deduplicates:
the shuffle then carries only the columns and rows the caller needs, and
filters on `ts` still reach the Parquet scan (a filter written after the
dedup could not be pushed below it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatpulse.functions import irc

ERROR_CHANNEL = "error"


def parse_messages(lines: DataFrame) -> DataFrame:
    """One row per distinct line_id with ts and user, channel, message.

    The three fields are NULL when the line is not a chat message.
    """
    user, channel, message = irc.message_fields(F.col("line"))
    return lines.select(
        "line_id", "ts", user.alias("user"), channel.alias("channel"), message.alias("message")
    ).distinct()


def valid_messages(lines: DataFrame, columns=("line_id", "ts", "user", "channel", "message"),
                   each_once: bool = True) -> DataFrame:
    """One row per distinct line_id that is a chat message, with only `columns`.

    With `each_once=False` repeated deliveries stay in, and nothing is
    shuffled: for results that copies cannot change, such as distinct counts.

    The message test runs once, as a filter; the fields are then cut without
    re-testing. Asking for fewer columns keeps the message text out of the
    shuffle when only channels or users are counted.
    """
    user, channel, message = irc.unchecked_fields(F.col("line"))
    fields = {"user": user, "channel": channel, "message": message}
    cols = [fields[c].alias(c) if c in fields else F.col(c) for c in dict.fromkeys(["line_id", *columns])]
    found = lines.where(irc.is_message(F.col("line"))).select(*cols)
    return found.distinct() if each_once else found


def without_error_channel(messages: DataFrame) -> DataFrame:
    """Drops the channel named 'error', which the live boards never count."""
    return messages.where(F.col("channel") != ERROR_CHANNEL)


def line_kinds(lines: DataFrame) -> DataFrame:
    """(line_id, kind) per distinct line: 'message' or the protocol command."""
    kind = F.when(irc.is_message(F.col("line")), F.lit("message")).otherwise(irc.line_kind(F.col("line")))
    return lines.select("line_id", kind.alias("kind")).distinct()


def line_kind_profile(lines: DataFrame) -> DataFrame:
    """Number of distinct lines per kind."""
    return line_kinds(lines).groupBy("kind").agg(F.count(F.lit(1)).alias("lines"))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Every distinct line that is not a chat message, with a reason.

    'empty' for an empty line, 'tagged' for a line with a leading '@tags'
    block, 'command' for a protocol command other than PRIVMSG, and
    'malformed' for a PRIVMSG line that is not a valid message.
    """
    line = F.col("line")
    reason = (
        F.when(line == "", F.lit("empty"))
        .when(line.startswith("@"), F.lit("tagged"))
        .when(irc.line_kind(line) != "PRIVMSG", F.lit("command"))
        .otherwise(F.lit("malformed"))
    )
    return (
        lines.where(~F.coalesce(irc.is_message(line), F.lit(False)))
        .select("line_id", "ts", "line", reason.alias("reason"))
        .distinct()
    )


def replayed_lines(lines: DataFrame) -> DataFrame:
    """Delivery ids seen in more than one row, with the number of rows."""
    return (
        lines.groupBy("line_id")
        .agg(F.count(F.lit(1)).alias("deliveries"))
        .where(F.col("deliveries") > 1)
    )


def late_lines(lines: DataFrame, bound_seconds: int = 600, block_ids: int = 1 << 20) -> DataFrame:
    """Lines stamped more than `bound_seconds` before a line that arrived earlier.

    Arrival order is line_id order. For each line, `high` is the largest ts
    among lines with a smaller line_id; the line is late when
    `ts < high - bound`. That is a running maximum over the whole feed, which
    a single ordered window would put in one task. Instead the ids are cut
    into fixed blocks of `block_ids` consecutive ids: a small table of block
    maxima gives the maximum of everything before each block, and a running
    maximum inside each block (one shuffle by block) does the rest.

    Only lines more than the bound below the largest ts up to the end of
    their block can be late, so only those carry their text to the shuffle.
    """
    block = F.floor(F.col("line_id") / F.lit(block_ids)).cast("bigint").alias("block")
    stamped = lines.where(F.col("ts").isNotNull())
    maxima = stamped.groupBy(block).agg(F.max("ts").alias("block_max"))
    up_to = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # One row of three numbers per `block_ids` ids: a trillion lines make
    # about 25 MB, which one task orders and every task can hold.
    limits = F.broadcast(maxima.select(
        "block", F.max("block_max").over(before).alias("prior_max"), F.max("block_max").over(up_to).alias("highest")
    ))
    may_be_late = F.unix_micros("highest") - F.unix_micros("ts") > bound_seconds * 1_000_000
    slim = stamped.select("line_id", "ts", "line", block).join(limits, "block").select(
        "line_id", "ts", F.when(may_be_late, F.col("line")).alias("line"), "block", "prior_max"
    )
    in_block = Window.partitionBy("block").orderBy("line_id").rowsBetween(Window.unboundedPreceding, -1)
    # Clustering by block also clusters by (block, line_id), so the dedup and
    # the window share one shuffle.
    with_high = slim.repartition("block").distinct().withColumn("local_max", F.max("ts").over(in_block))
    high = F.greatest(F.col("local_max"), F.col("prior_max"))
    lag_us = F.unix_micros(high) - F.unix_micros(F.col("ts"))
    return with_high.where(lag_us > bound_seconds * 1_000_000).select(
        "line_id", "ts", "line", (lag_us / F.lit(1_000_000.0)).alias("lag_seconds")
    )


def channel_case_variants(messages: DataFrame) -> DataFrame:
    """Channel names that differ only by letter case, with their message counts."""
    counts = messages.groupBy("channel").agg(F.count(F.lit(1)).alias("message_count"))
    folded = counts.withColumn("folded", F.lower("channel"))
    names = F.count(F.lit(1)).over(Window.partitionBy("folded"))
    return (
        folded.withColumn("names", names)
        .where(F.col("names") >= 2)
        .select("folded", "channel", "message_count")
    )
