"""Approximate counts with mergeable sketches, for inputs too large to count exactly.

Every sketch here is a Spark aggregate with partial aggregation: each task
folds its rows into one small sketch per group, and only sketches cross the
shuffle. Nothing is collected.

* heavy hitters: `approx_top_k`, a frequent-items sketch. Its error on any
  item's count is at most about 3.5 / map size x N, where the map size is the
  power of two at or above `max_items`; 10,000 items keeps it under 0.001 N;
* distinct counts: DataSketches HLL (`hll_sketch_agg`). Small groups stay in
  its compact coupon mode, so a long tail of small groups costs little; the
  relative standard error in HLL mode is 1.04 / sqrt(2 ** lg_k).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatpulse.operators import topk

# Items the frequent-items sketch tracks; bounds the error at ~0.00035 N.
TOP_K_MAX_ITEMS = 10_000
# Candidates taken from the sketch before the final, deterministic ranking.
TOP_K_CANDIDATES = 1_000
# Sketches that the last step combines, however many tasks made them.
TOP_K_BUCKETS = 64
# HLL precision: 2 ** 14 buckets, relative standard error about 0.8 %.
HLL_LG_K = 14


def approx_top_k(rows: DataFrame, item: str, k: int, order: list[Column], count_col: str = "est_count",
                 max_items: int = TOP_K_MAX_ITEMS, candidates: int = TOP_K_CANDIDATES) -> DataFrame:
    """(rank, item, est_count) of the `k` most frequent values of `item`.

    Each task's sketch goes to one of `TOP_K_BUCKETS` merges, whose results
    are then combined, so no task merges the sketches of all tasks. The
    result yields up to `candidates` items with estimated counts; those
    few rows are ranked with `order` (so ties are broken the same way as
    the exact boards) and cut to `k`.
    """
    if not 0 < k <= candidates <= max_items:
        raise ValueError("need 0 < k <= candidates <= max_items")
    dealt = rows.select(item, (F.spark_partition_id() % TOP_K_BUCKETS).alias("bucket"))
    merged = dealt.groupBy("bucket").agg(F.expr(f"approx_top_k_accumulate({item}, {max_items})").alias("state"))
    whole = merged.agg(F.expr(f"approx_top_k_combine(state, {max_items})").alias("state"))
    sketch = whole.select(F.expr(f"approx_top_k_estimate(state, {candidates})").alias("top"))
    items = sketch.select(F.explode("top").alias("e")).select(
        F.col("e.item").alias(item), F.col("e.count").cast("bigint").alias(count_col)
    )
    return topk.top_k_single(items, order, k).select("rank", item, count_col)


def approx_distinct(rows: DataFrame, by: list[str], value: str, out: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """(*by, out): estimated distinct values of `value` per group."""
    return rows.groupBy(*by).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col(value), lg_k)).cast("bigint").alias(out)
    )


def exact_distinct(rows: DataFrame, by: list[str], value: str, out: str) -> DataFrame:
    """(*by, out): exact distinct counts, in two aggregations so that no task
    holds a group's set of values."""
    pairs = rows.where(F.col(value).isNotNull()).select(*by, value).distinct()
    return pairs.groupBy(*by).agg(F.count(F.lit(1)).alias(out))
