"""Column expressions over raw IRC chat lines.

Everything here is a built-in Spark expression, so it runs inside whole-stage
codegen next to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A chat message is exactly ':' user '!' host ' PRIVMSG #' channel ' :' text.
# The user holds no '!' or space, the host holds no space (so the first
# ' PRIVMSG #' in the line is the command, whatever the text says), the
# channel is [A-Za-z0-9_]+ and the text is one or more characters other than
# CR and LF. `\z` anchors at the true end: Java's `$` would also accept a
# line that ends in a line terminator.
MESSAGE_PATTERN = r"^:[^! ]+![^ ]* PRIVMSG #[A-Za-z0-9_]+ :[^\r\n]+\z"

# A moderator's clear: tags, a sender, the channel, and the user whose messages
# go (all users without one).
CLEAR_PATTERN = r"^(?:@[^ ]* )?:[^ ]+ CLEARCHAT #([A-Za-z0-9_]+)(?: :([^ ]+))?\z"

_COMMAND = " PRIVMSG #"


def is_message(line: Column) -> Column:
    """True when the whole line is a chat message (NULL for a NULL line)."""
    return line.rlike(MESSAGE_PATTERN)


def message_fields(line: Column) -> tuple[Column, Column, Column]:
    """(user, channel, message) of a chat line, all NULL when it is not one.

    One regex test validates the line; the fields are then cut with plain
    string functions, which is cheaper than three capturing regexes.
    """
    ok = is_message(line)
    user, channel, message = unchecked_fields(line)
    return F.when(ok, user), F.when(ok, channel), F.when(ok, message)


def unchecked_fields(line: Column) -> tuple[Column, Column, Column]:
    """(user, channel, message) of a line already known to be a chat message."""
    # The first ' PRIVMSG #' is the command, so cut at its first occurrence.
    rest = _substr_from(line, F.instr(line, _COMMAND) + F.lit(len(_COMMAND)))
    user = F.substring_index(_substr_from(line, F.lit(2)), "!", 1)
    channel = F.substring_index(rest, " :", 1)
    message = _substr_from(rest, F.length(channel) + F.lit(3))
    return user, channel, message


def clear_fields(line: Column) -> tuple[Column, Column]:
    """(channel, user) of a moderator's clear; the channel is NULL for any other line."""
    channel, user = (F.nullif(F.regexp_extract(line, CLEAR_PATTERN, i), F.lit("")) for i in (1, 2))
    return channel, user


def _substr_from(s: Column, pos: Column) -> Column:
    """Suffix of `s` starting at the 1-based position `pos`."""
    return s.substr(pos, F.lit(1 << 30))


def line_kind(line: Column) -> Column:
    """The protocol command of a line that is not a chat message.

    Fields are split at single spaces; a leading '@tags' field is dropped,
    then a leading ':prefix' field, and the next field is the command
    ('' when nothing remains).
    """
    no_tags = F.when(
        line.startswith("@"),
        F.when(F.instr(line, " ") > 0, _substr_from(line, F.instr(line, " ") + 1)).otherwise(F.lit("")),
    ).otherwise(line)
    no_prefix = F.when(
        no_tags.startswith(":"),
        F.when(F.instr(no_tags, " ") > 0, _substr_from(no_tags, F.instr(no_tags, " ") + 1)).otherwise(
            F.lit("")
        ),
    ).otherwise(no_tags)
    return F.substring_index(no_prefix, " ", 1)
