"""From chat messages to kept words, and word counts.

The pipeline is messages -> raw tokens -> normalized words -> filtered words
-> words not in the stop list. Every step keeps `line_id` and the 1-based
token position `pos`, plus any columns the caller carries along (ts,
channel), so per-hour, per-channel and per-game counts reuse it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatpulse.functions import text


def tokenize(messages: DataFrame, carry=()) -> DataFrame:
    """One row per raw token: line_id, carried columns, pos (1-based), token."""
    exploded = messages.select(
        "line_id",
        *carry,
        F.posexplode(text.split_tokens(F.col("message"))).alias("pos0", "token"),
    )
    return exploded.select("line_id", *carry, (F.col("pos0") + 1).cast("int").alias("pos"), "token")


def normalize_tokens(tokens: DataFrame) -> DataFrame:
    """Replaces `token` with its normalized `word` (one row per input row)."""
    cols = [c for c in tokens.columns if c != "token"]
    return tokens.select(*cols, text.normalize_token(F.col("token")).alias("word"))


def filter_tokens(words: DataFrame, min_units: int = 3, reserved=text.RESERVED_WORDS) -> DataFrame:
    """Keeps words that are not empty, not reserved and long enough."""
    return words.where(text.is_kept_word(F.col("word"), min_units, reserved))


def remove_stopwords(words: DataFrame, stopwords: DataFrame | None) -> DataFrame:
    """Drops words equal to a stop-list entry (verbatim match).

    The planner broadcasts the list by the size of its file; one too large for
    that is joined by a shuffle.
    """
    if stopwords is None:
        return words
    return words.join(stopwords.select("word").distinct(), "word", "left_anti")


def cleaned_words(messages: DataFrame, carry=()) -> DataFrame:
    """Normalized, filtered words of messages (no stop list)."""
    return filter_tokens(normalize_tokens(tokenize(messages, carry)))


def kept_words(messages: DataFrame, stopwords: DataFrame | None, carry=()) -> DataFrame:
    """The words every word count uses: cleaned words not in the stop list."""
    return remove_stopwords(cleaned_words(messages, carry), stopwords)


def word_counts(words: DataFrame) -> DataFrame:
    """Occurrences per word; partial aggregation absorbs hot words map-side."""
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def sorted_word_counts(counts: DataFrame) -> DataFrame:
    """Counts ordered by word ascending (UTF-8 byte order)."""
    return counts.orderBy("word")


def first_words(words: DataFrame, n: int = 10) -> DataFrame:
    """The first `n` words by (line_id, pos), numbered `seq` from 1."""
    head = words.orderBy("line_id", "pos").limit(n)
    # The numbering window sees at most `n` rows, after the top-n limit.
    seq = F.row_number().over(Window.orderBy("line_id", "pos")).cast("int")
    return head.select(seq.alias("seq"), "line_id", "pos", "word")
