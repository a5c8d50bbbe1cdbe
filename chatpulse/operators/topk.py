"""Top-k with the boards' fixed total order.

Ties are broken so that every board is deterministic: channels by the name
followed by ':' descending (so 'ch_1' precedes 'ch_10'), words by the word
descending, both in UTF-8 byte order, which is Spark's string order.

`row_number() <= k` over a partitioned window is planned as a partial
`WindowGroupLimit` before the shuffle, so each task ships at most k rows per
group, whatever the group's size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def channel_order(count_col: str = "message_count") -> list[Column]:
    return [F.col(count_col).desc(), F.concat(F.col("channel"), F.lit(":")).desc()]


def word_order(count_col: str = "count") -> list[Column]:
    return [F.col(count_col).desc(), F.col("word").desc()]


def top_k(df: DataFrame, order: list[Column], k: int, by=(), rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k by `order` within each group of `by`; rank is an int."""
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w).cast("int"))
    return ranked.where(F.col(rank_col) <= k)


def top_k_single(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Top k of the whole input: an ordered limit (each task keeps its own k
    best), then numbering of the k survivors."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
