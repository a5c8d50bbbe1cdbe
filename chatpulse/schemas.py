"""Declared schemas of the inputs and of the JSON bodies. Nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

CHAT_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

STOP_WORDS = T.StructType([T.StructField("word", T.StringType())])

TOP_GAMES_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("snapshot_ts", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

STREAMS_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("snapshot_ts", T.TimestampType()),
        T.StructField("game", T.StringType()),
        T.StructField("page_offset", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# Only the fields the catalog reads. A field whose JSON value has another type
# (an `_id` given as a string or a fraction) parses as NULL on its own without
# failing the rest of the body.
TOP_GAMES_BODY = T.StructType(
    [
        T.StructField(
            "top",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField(
                            "game",
                            T.StructType(
                                [
                                    T.StructField("_id", T.LongType()),
                                    T.StructField("name", T.StringType()),
                                ]
                            ),
                        )
                    ]
                )
            ),
        )
    ]
)

STREAMS_BODY = T.StructType(
    [
        T.StructField(
            "streams",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField(
                            "channel",
                            T.StructType(
                                [
                                    # Kept as a variant so that only JSON strings
                                    # count as names (a number would otherwise
                                    # parse as its text).
                                    T.StructField("name", T.VariantType()),
                                    T.StructField("language", T.StringType()),
                                ]
                            ),
                        )
                    ]
                )
            ),
        )
    ]
)

#: Viewers of each listed stream. Variants tell JSON integers and strings from other values.
VIEWERS_BODY = "streams array<struct<viewers: variant, channel: struct<name: variant>>>"

BY_NAME = {
    "chat_lines": CHAT_LINES,
    "stop_words": STOP_WORDS,
    "top_games_responses": TOP_GAMES_RESPONSES,
    "streams_responses": STREAMS_RESPONSES,
}
