"""Column expressions that turn chat text into counted words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens are separated by any single ASCII whitespace character: space, tab,
# LF, VT, FF and CR. A no-break space or U+2028 does not separate.
SEPARATOR_CLASS = r"[ \t\n\x0B\f\r]"

# The word that marks an unparsable line in the live job; it never counts.
RESERVED_WORDS = ("error",)


def split_tokens(message: Column) -> Column:
    """Array of raw tokens of a message, split at every single separator.

    Two separators in a row give an empty token and a leading separator an
    empty first token; trailing empty tokens are dropped, and a message made
    only of separators gives no tokens.
    """
    trimmed = F.regexp_replace(message, SEPARATOR_CLASS + r"+\z", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, SEPARATOR_CLASS, -1)
    )


def normalize_token(token: Column) -> Column:
    """Strip one edge comma, then one edge period, then lowercase.

    The order matters: 'hello.,' becomes 'hello' but 'hello,.' keeps its
    comma. `(?s)` lets the middle span any character, line separators too.
    """
    no_comma = F.regexp_extract(token, r"(?s)^,?(.*?),?\z", 1)
    no_period = F.regexp_extract(no_comma, r"(?s)^\.?(.*?)\.?\z", 1)
    return F.lower(no_period)


def plain_words(message: Column) -> Column:
    """A message's normalized words, joined by single spaces: equal for messages
    that differ only in case, edge punctuation and spaces."""
    return F.array_join(F.filter(F.transform(split_tokens(message), normalize_token), lambda word: word != ""), " ")


def utf16_longer_than(word: Column, units: int) -> Column:
    """True when the word has more than `units` UTF-16 code units.

    A character above U+FFFF counts as two units. Words with more code points
    than `units` pass without encoding; only short ones are measured.
    """
    n = F.length(word)
    return (n > units) | (
        (n * 2 > units) & (F.octet_length(F.encode(word, "UTF-16BE")) > 2 * units)
    )


def is_kept_word(word: Column, min_units: int = 3, reserved=RESERVED_WORDS) -> Column:
    """Not empty, not reserved, and at least `min_units` UTF-16 units long."""
    cond = (word != "") & utf16_longer_than(word, min_units - 1)
    if reserved:
        cond = cond & ~word.isin(*reserved)
    return cond
