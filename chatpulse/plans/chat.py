"""Chat-feed jobs over stored tables: parsing, words, and feed reports.

Each job takes `(spark, data_dir)`, reads the stored tables from
`data_dir` and returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatpulse.operators import messages as M
from chatpulse.operators import reports
from chatpulse.operators import tokens as TK
from chatpulse.sources.chat import stop_word_list as _stop_word_list
from chatpulse.sources.tables import read_table


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chat_lines")


def stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stop_word_list(read_table(spark, data_dir, "stop_words"))


def message_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed user/channel/message per distinct line, NULL when not a message."""
    return M.parse_messages(lines(spark, data_dir)).select("line_id", "ts", "user", "channel", "message")


def valid_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the distinct lines that are chat messages."""
    return M.valid_messages(lines(spark, data_dir))


def message_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw tokens of every message, split at single ASCII whitespace."""
    msgs = M.valid_messages(lines(spark, data_dir), ("message",))
    return TK.tokenize(msgs).select("line_id", "pos", "token")


def token_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens with one edge comma, then one edge period stripped, lowercased."""
    msgs = M.valid_messages(lines(spark, data_dir), ("message",))
    return TK.normalize_tokens(TK.tokenize(msgs)).select("line_id", "pos", "word")


def token_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized words that are not empty, not 'error', and long enough."""
    msgs = M.valid_messages(lines(spark, data_dir), ("message",))
    return TK.cleaned_words(msgs).select("line_id", "pos", "word")


def stop_word_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stop list, one row per distinct entry, exactly as written."""
    return stopwords(spark, data_dir)


def stop_word_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept words of every message: cleaned words not in the stop list."""
    msgs = M.valid_messages(lines(spark, data_dir), ("message",))
    return TK.kept_words(msgs, stopwords(spark, data_dir)).select("line_id", "pos", "word")


def batch_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of every kept word over all stored lines, sorted by word."""
    msgs = M.valid_messages(lines(spark, data_dir), ("message",))
    words = TK.kept_words(msgs, stopwords(spark, data_dir))
    return TK.sorted_word_counts(TK.word_counts(words))


def word_count_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of every cleaned word with no stop list, sorted by word."""
    msgs = M.valid_messages(lines(spark, data_dir), ("message",))
    return TK.sorted_word_counts(TK.word_counts(TK.cleaned_words(msgs)))


def token_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten kept words of the input, in (line_id, pos) order."""
    msgs = M.valid_messages(lines(spark, data_dir), ("message",))
    return TK.first_words(TK.kept_words(msgs, stopwords(spark, data_dir)), 10)


def line_kind_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lines per protocol command ('message' for chat messages)."""
    return M.line_kind_profile(lines(spark, data_dir))


def replayed_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery ids received more than once."""
    return M.replayed_lines(lines(spark, data_dir))


def channel_case_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel names in chat that differ only by letter case."""
    return M.channel_case_variants(M.valid_messages(lines(spark, data_dir), ("channel",)))


def late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines stamped more than 600 s before a line that arrived earlier."""
    return M.late_lines(lines(spark, data_dir), 600)


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct line that is not a chat message, with a reason."""
    return M.rejected_lines(lines(spark, data_dir))


def top_chatters(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k users with most messages in each channel, over the whole input."""
    msgs = M.valid_messages(lines(spark, data_dir), ("channel", "user"))
    return reports.top_chatters(msgs, k)


def channel_top_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most used kept words of each channel, over the whole input."""
    msgs = M.valid_messages(lines(spark, data_dir), ("channel", "message"))
    words = TK.kept_words(msgs, stopwords(spark, data_dir), carry=("channel",))
    return reports.top_words_by(words, "channel", k)
