"""Approximate counts against exact brute-force counts of the same words and users."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from support import data_dir, rows_of

from chatpulse.operators import messages as M
from chatpulse.operators import sketches
from chatpulse.plans import approx, chat
from chatpulse.plans import windows as PW

SCALES = ["odd", "sf0.01"]


@pytest.mark.parametrize("scale", SCALES)
def test_approx_top_words_within_bounds(spark, scale):
    folder = data_dir(scale)
    exact = {r["word"]: r["count"] for r in chat.batch_word_count(spark, folder).collect()}
    n = sum(exact.values())
    eps = 0.001 * n
    got = approx.approx_top_words(spark, folder).collect()
    assert len(got) == min(50, len(exact))
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1))
    assert len({r["word"] for r in got}) == len(got)
    c50 = sorted(exact.values(), reverse=True)[min(50, len(exact)) - 1]
    returned = {r["word"] for r in got}
    for r in got:
        assert abs(r["est_count"] - exact[r["word"]]) <= eps
        assert exact[r["word"]] >= c50 - 2 * eps
    assert all(w in returned for w, c in exact.items() if c >= c50 + 2 * eps)
    order = [(-r["est_count"], [-b for b in r["word"].encode()]) for r in got]
    assert order == sorted(order)


@pytest.mark.parametrize("scale", SCALES)
def test_approx_distinct_words_hourly_within_five_percent(spark, scale):
    folder = data_dir(scale)
    words = PW.stamped_words(chat.lines(spark, folder), chat.stopwords(spark, folder)).select(
        F.date_trunc("hour", "ts").alias("hour_start"), "word"
    )
    exact = {r[0]: r[1] for r in sketches.exact_distinct(words, ["hour_start"], "word", "n").collect()}
    got = {r[0]: r[1] for r in approx.approx_distinct_words_hourly(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[h] - exact[h]) <= 0.05 * exact[h] for h in exact)


@pytest.mark.parametrize("scale", SCALES)
def test_approx_distinct_chatters_exact_for_small_channels(spark, scale):
    folder = data_dir(scale)
    msgs = M.valid_messages(chat.lines(spark, folder), ("channel", "user"))
    exact = {r[0]: r[1] for r in sketches.exact_distinct(msgs, ["channel"], "user", "n").collect()}
    got = {r[0]: r[1] for r in approx.approx_distinct_chatters(spark, folder).collect()}
    assert set(got) == set(exact)
    for channel, n in exact.items():
        if n <= 100:
            assert got[channel] == n
        else:
            assert abs(got[channel] - n) <= 0.05 * n


def test_distinct_counts_with_a_hot_group(spark):
    # Made-up rows: one group with many users, a few small groups, a NULL user.
    rows = [("hot", f"u{i}") for i in range(5000)] + [("a", "x"), ("a", "x"), ("a", "y"), ("b", None), ("b", "z")]
    df = spark.createDataFrame(rows, "channel string, user string")
    assert rows_of(sketches.exact_distinct(df, ["channel"], "user", "n")) == [("a", 2), ("b", 1), ("hot", 5000)]
