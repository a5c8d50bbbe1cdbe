"""Related channels, highlights, trending words and tables about chat users,
with expected rows written by hand. All chats here are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from support import rows_of

from chatpulse.operators import audience, broadcasts, guesses, pace, waves
from chatpulse.plans import insights
from chatpulse.plans import windows as PW
from chatpulse.streaming import chat as LC
from chatpulse.streaming import chatters as U

START = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


def after(**time):
    return START + dt.timedelta(**time)


def plain(**time):
    """The same moment as test rows show it."""
    return after(**time).replace(tzinfo=None)


def test_related_channels(spark):
    wrote = {"ann": "abc", "bob": "ab", "cid": "bB", "dan": "d", "bot": "abcdB"}
    rows = [(user, channel) for user, channels in wrote.items() for channel in channels for _ in range(2)]
    people = audience.audiences(spark.createDataFrame(rows, "user string, channel string"), bot_channels=4)
    assert rows_of(audience.related_channels(people, k=2)) == [
        ("B", 1, "b", 1, 1.0),
        ("a", 1, "b", 2, 1.0), ("a", 2, "c", 1, 0.5),
        ("b", 1, "a", 2, round(2 / 3, 9)), ("b", 2, "B", 1, round(1 / 3, 9)),
        ("c", 1, "a", 1, 1.0), ("c", 2, "b", 1, 1.0),
    ]


def test_highlights(spark):
    minutes = {0: 20, 59: 30, 60: 5, 61: 4, 62: 5, 63: 6, 65: 5, 200: 4, 300: 5}
    rows = [("a", after(minutes=m, seconds=i)) for m, n in minutes.items() for i in range(n)]
    # The chat's first hour ends within minute 60, so that minute is not hot.
    rows = [(c, ts + dt.timedelta(seconds=1)) for c, ts in rows]
    # A busy channel: 100 messages in the hour before, so 5 are just enough and 4 are not.
    rows += [("b", after(minutes=100, milliseconds=i)) for i in range(100)] + [("b", after(minutes=160, seconds=i)) for i in range(5)]
    rows += [("b", after(minutes=161, seconds=i)) for i in range(4)]
    found = pace.highlights(spark.createDataFrame(rows, "channel string, ts timestamp"))
    assert rows_of(found) == [
        ("a", plain(minutes=62), plain(minutes=64), 11, 6),
        ("a", plain(minutes=65), plain(minutes=66), 5, 5),
        ("a", plain(minutes=300), plain(minutes=301), 5, 5),
        ("b", plain(minutes=100), plain(minutes=101), 100, 100),
        ("b", plain(minutes=160), plain(minutes=161), 5, 5),
    ]


def test_trending_words(spark):
    # Hour 1: 3 of 6 "old", 2 "same", 1 "new". Hour 2: 1 of 3 each. Of equal rises the greater word is first.
    said = [("old", 0)] * 3 + [("same", 0)] * 2 + [("new", 0)] + [("old", 1), ("same", 1), ("new", 1)]
    words = spark.createDataFrame([(w, after(hours=h)) for w, h in said], "word string, ts timestamp")
    rows = rows_of(pace.trending_words(words, k=2, step_seconds=3600))
    assert rows == [
        (plain(hours=1), 1, "old", 3, 0, 0.5), (plain(hours=1), 2, "same", 2, 0, round(1 / 3, 9)),
        (plain(hours=2), 1, "new", 1, 1, round(1 / 6, 9)),
    ]


@pytest.fixture(scope="module")
def lines():
    """Messages of 3,000 users in one channel over an hour, some in two other
    channels and hours, some without a stamp: (line_id, ts, line)."""
    said = [(i, after(seconds=i), f":u{i % 3000}!h PRIVMSG #big :hey") for i in range(3500)]
    said += [(4000 + i, after(hours=i), f":u{i % 2}!h PRIVMSG #small :hey") for i in range(4)]
    return said + [(5000, None, ":u1!h PRIVMSG #error :hey"), (5001, after(hours=9), ":u1!h PRIVMSG #error :hey")]


def run(spark, lines, root, keeper, size):
    job = LC.LiveChat(spark, root, [keeper])
    # The first lines come again in the last batch, and each batch is applied twice.
    lines = lines + lines[:50]
    for number, i in enumerate(range(0, len(lines), size)):
        for _ in range(2):
            job.apply(spark.createDataFrame(lines[i : i + size], "line_id long, ts timestamp, line string"), number)


@pytest.mark.parametrize("size", [5000, 900])
def test_hourly_chatters(spark, lines, tmp_path, size):
    chatters = U.HourlyChatters()
    run(spark, lines, str(tmp_path), chatters, size)
    big, *small = rows_of(chatters.read().where("channel = 'big' or hour_start > '2026-05-01 01:00:00'").orderBy("channel"))
    assert big[:2] == (plain(hours=0), "big") and abs(big[2] - 3000) <= 150
    assert small == [(plain(hours=h), "small", 1) for h in (2, 3)]
    spans = {r["channel"]: r["users"] for r in chatters.over(after(hours=0), after(hours=4)).collect()}
    assert abs(spans["big"] - 3000) <= 150 and spans["small"] == 2
    # Replaced versions of an hour are deleted.
    assert len(list((tmp_path / "hourly_chatters" / f"hour={int(START.timestamp()) // 3600}").glob("batch=*"))) <= 2


@pytest.mark.parametrize("size", [5000, 900])
def test_chatter_profiles(spark, lines, tmp_path, size, monkeypatch):
    monkeypatch.setattr(U, "FOLD", 2)
    profiles = U.ChatterProfiles()
    run(spark, lines, str(tmp_path), profiles, size)
    rows = {r[0]: r[1:] for r in rows_of(profiles.read())}
    assert len(rows) == 3000
    assert rows["u0"] == (plain(seconds=0), plain(hours=2), 4, 2, "big")
    assert rows["u1"] == (plain(seconds=1), plain(hours=9), 6, 3, "big")
    assert rows["u2999"] == (plain(seconds=2999), plain(seconds=2999), 1, 1, "big")


def test_copypasta_waves(spark):
    def said(seconds, user, message, channel="a"):
        return (after(seconds=seconds), f":{user}!{user}@host PRIVMSG #{channel} :{message}")

    rows = [said(60 * i, f"u{i}", "Go  GO, team.", "ab"[i % 2]) for i in range(5)]  # exactly 60 s apart
    rows += [said(301, "u9", "go go team")]  # 61 s after the last
    rows += [said(i, "one", "me again") for i in range(9)]  # one user makes no wave
    rows += [said(i, f"u{i}", ".") for i in range(9)]  # no words
    rows += [said(59 + i, f"u{i % 5}", "hi") for i in range(6)] + [said(400 + i, f"u{i % 4}", "hi") for i in range(8)]
    lines = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)] * 2 + [(99, None, rows[0][1])], "line_id long, ts timestamp, line string")
    assert rows_of(waves.copypasta_waves(lines)) == [
        ("go go team", plain(), plain(seconds=240), 5, 5, 2),
        ("hi", plain(seconds=59), plain(seconds=64), 6, 5, 1),
    ]


def test_broadcast_report(spark):
    sessions = spark.createDataFrame(
        [("a", after(minutes=20), after(minutes=30), [7]), ("a", after(minutes=60), after(minutes=60), [7, 8]), ("b", after(), after(), [7])],
        "channel string, session_start timestamp, session_end timestamp, games array<long>")
    said = [("ann", 19.9), ("ann", 20), ("bob", 20), ("bob", 39.9), ("cid", 40), ("bob", 60), ("cid", 61), ("dan", 69), ("dan", 69.5), ("eve", 70)]
    messages = spark.createDataFrame([(after(minutes=m), "a", user) for user, m in said] + [(after(), "A", "ann")], "ts timestamp, channel string, user string")
    seen = [("a", 19, 900), ("a", 20, 10), ("a", 39, 30), ("a", 31, 20), ("a", 40, 800)]
    viewers = spark.createDataFrame([(after(minutes=m), c, n) for c, m, n in seen], "snapshot_ts timestamp, channel string, viewers long")
    found = broadcasts.broadcast_report(sessions, messages, viewers).drop("games")
    assert rows_of(found) == [
        ("a", plain(minutes=20), plain(minutes=30), 3, 2, 1, 30),
        ("a", plain(minutes=60), plain(minutes=60), 4, 3, 1, None),
        ("b", plain(), plain(), 0, 0, 0, None),
    ]


def tasks_of(rows):
    return rows.select(F.spark_partition_id()).distinct().count()


def test_more_lines_take_more_tasks_to_split(spark, monkeypatch):
    monkeypatch.setattr(PW, "LINES_TOGETHER", 50)
    lines = spark.range(1000).select(
        F.col("id").alias("line_id"), F.lit(after()).alias("ts"), F.lit(":ann!ann@host PRIVMSG #c :hello there").alias("line"))
    words = PW.stamped_words(lines.union(lines), None)
    assert words.count() == 2000 and tasks_of(words) > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_more_lines_take_more_tasks_to_guess_games(spark, tmp_path, monkeypatch):
    class Seen(Exception):
        """Ends the query once its messages are known."""

    def seen(messages, *_, **__):
        raise Seen(messages.count(), tasks_of(messages))

    monkeypatch.setattr(PW, "LINES_TOGETHER", 50)
    monkeypatch.setattr(insights.tokens, "kept_words", seen)
    spark.range(1000).select(
        F.col("id").alias("line_id"), F.lit(after()).alias("ts"), F.lit(":ann!ann@host PRIVMSG #c :hello there").alias("line")
    ).write.parquet(f"{tmp_path}/chat_lines.parquet")
    spark.createDataFrame([("the",)], "word string").write.parquet(f"{tmp_path}/stop_words.parquet")
    with pytest.raises(Seen) as found:
        insights.channel_game_guess(spark, str(tmp_path))
    messages, tasks = found.value.args
    assert messages == 1000 and tasks > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_games_are_guessed_from_words(spark):
    # Made-up chat: games of very different size with words of their own, most of them rare.
    sizes = {1: 1000, 2: 1000, 3: 300_000}
    known = [(f"c{game}{i % 2}", game, f"w{game}-{i}", size // 1000) for game, size in sizes.items() for i in range(1000)]
    chat = [(f"x{game}", f"w{game}-{i}", 1) for game in sizes for i in range(20)] + [("new", "unheard", 3)]
    known = spark.createDataFrame(known, "channel string, game_id long, word string, n long")
    chat = spark.createDataFrame(chat, "channel string, word string, n long")
    found = {r["channel"]: (r["game_id"], r["probability"]) for r in guesses.guess_games(chat, known).collect()}
    assert {c: g for c, (g, _) in found.items()} == {"x1": 1, "x2": 2, "x3": 3, "new": 3}
    assert all(0 < p <= 1 for _, p in found.values()) and found["new"][1] == pytest.approx(1 / 3)
    assert guesses.guess_games(chat, known.limit(0)).count() == 0
