"""Streaming jobs over inputs that land as several files, one per micro-batch.

The stored tables are cut into consecutive files in arrival order, so a
delivery replayed later lands in a later batch than its first copy. Streams
pages are landed after every top-games answer, so each refresh is completed
by a later batch. Results are compared with the batch jobs over the same whole
tables, or with plain loops over small made-up chats.
"""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from support import data_dir, rows_of

from chatpulse.functions import timegrid
from chatpulse.operators import messages as M
from chatpulse.plans import catalog, chat, live
from chatpulse.plans import windows as PW
from chatpulse.plans import boards as PB
from chatpulse.sources.chat import topic_lines
from chatpulse.streaming import archive as A
from chatpulse.streaming import chat as LC
from chatpulse.streaming.catalog import ANSWERS

TABLES = ("chat_lines", "stop_words", "top_games_responses", "streams_responses")


def land_in_files(src: str, dst: str, parts: dict[str, int], start_mtime: int = 1_700_000_000) -> None:
    """Copies the stored tables of `src` to `dst`, each cut into `parts[name]`
    consecutive files (one file when not given); file times rise in the
    order the files are written, which is the order a stream picks them up."""
    mtime = start_mtime
    for name in TABLES:
        table = pq.read_table(f"{src}/{name}.parquet")
        folder = f"{dst}/{name}.parquet"
        os.makedirs(folder)
        n = parts.get(name, 1)
        size = -(-table.num_rows // n)
        for i in range(n):
            path = f"{folder}/part-{i:03d}.parquet"
            pq.write_table(table.slice(i * size, size), path)
            os.utime(path, (mtime, mtime))
            mtime += 10


@pytest.fixture(scope="module")
def landed(tmp_path_factory):
    dst = str(tmp_path_factory.mktemp("landed"))
    # Streams pages are cut finer than the top-games answers, so later
    # batches carry pages of refreshes whose top-games answer came earlier.
    land_in_files(data_dir("odd"), dst, {"chat_lines": 6, "top_games_responses": 2, "streams_responses": 5})
    return dst


def test_catalog_refresh_replayed_batch_changes_nothing(spark, landed, tmp_path):
    tables = live.run_catalog_refresh(spark, landed, root=str(tmp_path / "cat"), max_files_per_trigger=2)
    before = [rows_of(tables.catalog_rows()), rows_of(tables.game_table()), rows_of(tables.channel_games())]
    # Applying the last files again, as a replay after a restart would.
    pages = spark.read.parquet(f"{landed}/streams_responses.parquet/part-004.parquet")
    replay = pages.select(F.lit("streams").alias("source"), "response_id", "snapshot_ts", "game", "page_offset", "body")
    tables.apply(replay.select(*ANSWERS.fieldNames()), tables.catalog.last())
    tables.apply(replay.select(*ANSWERS.fieldNames()), tables.catalog.last() + 1)
    after = [rows_of(tables.catalog_rows()), rows_of(tables.game_table()), rows_of(tables.channel_games())]
    assert before == after


def test_line_ingest_drops_replays_across_batches(spark, landed):
    landing = live.run_chat(spark, landed, [], max_files_per_trigger=1).landing
    assert rows_of(landing.read()) == rows_of(chat.lines(spark, data_dir("odd")).distinct())


def final_tick(spark, folder):
    msgs = M.valid_messages(chat.lines(spark, folder).where(F.col("ts").isNotNull()), ("ts",))
    return msgs.agg(F.max(timegrid.pane_end(F.col("ts")))).first()[0]


def digest(df):
    """Number and hash of the rows, in any order: a day has many ticks."""
    return tuple(df.agg(F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first())


def test_leaderboards_over_many_batches_and_a_restart(spark, landed, tmp_path):
    """Both boards at every tick equal the batch boards, though the job stops in
    mid-backlog, and files land late and repeat lines."""
    half = tmp_path / "half"
    for name in TABLES:
        os.makedirs(half / f"{name}.parquet")

    def arrive(keep):
        for name in TABLES:
            for i, file in enumerate(sorted(os.listdir(f"{landed}/{name}.parquet"))):
                if keep(i) and not (half / f"{name}.parquet" / file).exists():
                    os.link(f"{landed}/{name}.parquet/{file}", half / f"{name}.parquet" / file)

    arrive(lambda i: i < 2)
    live.run_leaderboards(spark, str(half), root=str(tmp_path / "job"), max_files_per_trigger=1)
    arrive(lambda i: True)
    found = live.run_leaderboards(spark, str(half), root=str(tmp_path / "job"), max_files_per_trigger=2)
    whole = data_dir("odd")
    tick = final_tick(spark, whole)
    every = found.since().cache()
    channels = live._channel_board(every.where("board = 'channels'"))
    want = PB.board_every_tick(spark, whole).where(F.col("window_end") <= F.lit(tick))
    assert digest(channels) == digest(want.select(*channels.columns))
    current = found.current()
    assert rows_of(live._channel_board(current.where("board = 'channels'"))) == rows_of(PB.channel_board_at_tick(spark, whole, tick))
    for moment in (tick, tick - dt.timedelta(hours=5)):
        words = every.where((F.col("board") == "words") & (F.col("window_end") == F.lit(moment)))
        assert rows_of(words.select("window_end", "rank", "name", "count")) == rows_of(PW.top_words_at_tick(spark, whole, moment))
    ticks = found.boards.complete_ticks().agg(F.count("*"), F.min("window_end"), F.max("window_end")).first()
    assert ticks[2] == tick and ticks[0] == (ticks[2] - ticks[1]).total_seconds() / 4 + 1


START = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def small_chat():
    """Made-up lines over three days, with silent hours, late lines, lines
    without a stamp and repeated deliveries: (line_id, ts, line)."""
    chance, lines = random.Random(5), []
    for i in range(90):
        second = i // 9 * 26_000 + chance.randint(0, 5000) - (40_000 if i % 13 == 5 else 0)
        ts = None if i % 17 == 3 else START + dt.timedelta(seconds=max(0, second), microseconds=chance.choice([0, 1, 999_999]))
        text = " ".join(chance.choice(["apple", "Pear,", "plum.", "fig", "at"]) for _ in range(3))
        lines.append((i, ts, f":u{i % 4}!h PRIVMSG #{chance.choice(['ch_1', 'ch_10', 'Ch_1', 'error'])} :{text}" if i % 7 else "PING x"))
    return lines + lines[10:20] + lines[:3]


def plain_boards(lines):
    """Both boards of every tick, by a loop over all ticks and lines."""
    counted, ticks = [], []
    for ts, line in {i: (ts, line) for i, ts, line in lines}.values():
        message = re.fullmatch(r":([^! ]+)![^ ]* PRIVMSG #(\w+) :(.+)", line)
        if message and ts:
            us = (ts - START) // dt.timedelta(microseconds=1)
            ticks.append(us // 4_000_000 * 4 + 4)
            words = [w.removesuffix(",").removesuffix(".").lower() for w in message[3].split(" ")]
            counted.append((us, ("channels", message[2]), [("words", w) for w in words if len(w) > 2]))
    found = set()
    for tick in range(min(ticks), max(ticks) + 4, 4):
        counts = Counter()
        for us, channel, words in counted:
            if (tick - 3600) * 1_000_000 <= us < tick * 1_000_000:
                counts.update(words if channel[1] == "error" else [channel, *words])
        for board in ("channels", "words"):
            mark = ":" if board == "channels" else ""
            ranked = sorted(((n, name + mark) for (b, name), n in counts.items() if b == board), reverse=True)
            found |= {(tick, board, rank, name.removesuffix(":"), n) for rank, (n, name) in enumerate(ranked[:3], 1)}
    return found


def batches(spark, lines, size):
    frame = lambda part: spark.createDataFrame(part, "line_id long, ts timestamp, line string")
    return [frame(lines[i : i + size]) for i in range(0, len(lines), size)]


def run(spark, lines, size, root, *keepers, repeat=()):
    """Applies made-up lines in batches of a size; some batches twice, as after a crash."""
    job = LC.LiveChat(spark, root, keepers, [LC.CHANNELS, LC.WORDS], spark.createDataFrame([("fig",)], "word string").limit(0))
    for number, batch in enumerate(batches(spark, lines, size)):
        for _ in range(2 if number in repeat else 1):
            job.apply(batch, number)
    return job


@pytest.mark.parametrize("size", [200, 25])
def test_every_tick_of_three_days_however_lines_are_cut(spark, small_chat, tmp_path, size):
    boards = LC.Boards(size=3)
    run(spark, small_chat, size, str(tmp_path), boards, repeat=(1, 3))
    second = (F.unix_seconds("window_end") - int(START.timestamp())).alias("tick")
    found = {tuple(r) for r in boards.since().select(second, "board", "rank", "name", "count").collect()}
    assert found == plain_boards(small_chat)


@pytest.mark.parametrize("size", [200, 12])
def test_running_totals_and_panes_are_carried_over(spark, small_chat, tmp_path, size, monkeypatch):
    monkeypatch.setattr(LC, "FOLD", 3)
    totals, panes = LC.RunningTotals(), LC.PaneWindow()
    # The last lines fall into one busy hour.
    lines = small_chat + [(100 + i, START + dt.timedelta(days=3, seconds=i * 300), f":u!h PRIVMSG #ch_{i % 3} :plum pear") for i in range(30)]
    run(spark, lines, size, str(tmp_path), totals, panes, repeat=(2, 5, 8))
    last = max(ts for _, ts, _ in lines if ts)
    tick = last.timestamp() // 4 * 4 + 4
    want = Counter()
    for _, ts, line in lines[-30:]:
        if ts.timestamp() >= tick - 3600:
            want.update([("channels", line.split("#")[1].split(" ")[0]), ("words", "plum"), ("words", "pear")])
    got = totals.read().collect()
    assert {(r["kind"], r["name"]): r["count"] for r in got} == want and {r["window_end"].timestamp() for r in got} == {tick}
    summed = panes.read().groupBy("kind", "name").agg(F.sum("count")).collect()
    assert {(r[0], r[1]): r[2] for r in summed} == want
    assert len([x for x in os.listdir(tmp_path / "pane_window") if x.startswith("batch=")]) <= 2


def test_totals_and_panes_of_stored_chat(spark, landed):
    totals, panes = LC.RunningTotals(), LC.PaneWindow()
    live.run_chat(spark, landed, [totals, panes], [LC.CHANNELS, LC.WORDS], max_files_per_trigger=2)
    whole = data_dir("odd")
    tick = final_tick(spark, whole)
    got = totals.read()
    assert rows_of(got.where("kind = 'channels'").select("name", "count")) == rows_of(PW.channel_window_counts(spark, whole, tick).select("channel", "message_count"))
    assert rows_of(got.where("kind = 'words'").select("name", "count")) == rows_of(PW.word_window_counts(spark, whole, tick).select("word", "count"))
    stored = PW.channel_pane_counts(spark, whole)
    newest = stored.agg(F.max("pane_end")).first()[0]
    want = stored.where(F.col("pane_end") > F.lit(newest - dt.timedelta(hours=1)))
    assert rows_of(panes.read().where("kind = 'channels'").select("pane_end", "name", "count")) == rows_of(want.select("pane_end", "channel", "message_count"))


def test_handler_is_called_once_per_tick_with_complete_counts(spark, small_chat, tmp_path):
    """In one batch, every tick but the last is complete."""
    seen = LC.TickCalls(lambda tick, counts: (tick, repr(sorted(counts.items()))), "tick long, counts string")
    run(spark, small_chat, 200, str(tmp_path), seen)
    boards = plain_boards(small_chat)
    want = {}
    for tick, board, _, name, n in boards:
        if board == "channels":
            want.setdefault(tick, []).append((name, n))
    rows = seen.read().collect()
    ticks = sorted(r["tick"] // 1_000_000 - int(START.timestamp()) for r in rows)
    assert ticks == list(range(ticks[0], ticks[-1] + 4, 4)) and ticks[-1] + 4 == max(t for t, *_ in boards)
    for r in rows:
        assert r["counts"] == repr(sorted(want.get(r["tick"] // 1_000_000 - int(START.timestamp()), [])))


def test_message_archive_rerun_and_stream(spark, landed, tmp_path):
    whole = data_dir("odd")
    path = str(tmp_path / "archive")
    first = rows_of(live.message_archive(spark, whole, path=path))
    assert rows_of(live.message_archive(spark, whole, path=path)) == first
    assert rows_of(live.run_archive(spark, landed, max_files_per_trigger=1).read()) == first
    assert len(first) == chat.valid_messages(spark, whole).count()


def cleared_chat():
    """Made-up messages and clears in two channels, some without a stamp."""
    chance, lines = random.Random(3), []
    for i in range(120):
        ts = None if i % 11 == 4 else START + dt.timedelta(hours=i - chance.choice([0, 0, 30]))
        channel, user = chance.choice(["a", "A"]), chance.choice(["ann", "Ann", "bob"])
        clear = {0: f"@x=1 :srv CLEARCHAT #{channel} :{user}", 1: f":srv CLEARCHAT #{channel}", 2: f":srv CLEARCHAT #{channel} :{user} x", 3: f":srv CLEARCHAT {channel}"}
        lines.append((i, ts, clear[i // 12 % 4] if i % 12 == 9 else f":{user}!h PRIVMSG #{channel} :text {i}"))
    return lines


@pytest.mark.parametrize("size", [200, 24])
def test_cleared_messages_leave_the_archive(spark, tmp_path, size):
    lines = cleared_chat()
    gone = set()
    for c, c_ts, clear in lines:
        match = re.fullmatch(r"(?:@[^ ]* )?:[^ ]+ CLEARCHAT #(\w+)(?: :([^ ]+))?", clear)
        for m, ts, line in lines if match else ():
            message = re.fullmatch(r":([^! ]+)![^ ]* PRIVMSG #(\w+) :(.+)", line)
            if message and message[2] == match[1] and match[2] in (None, message[1]):
                if (ts <= c_ts) if ts and c_ts else m < c:
                    gone.add(m)
    want = {i for i, _, line in lines if "PRIVMSG" in line} - gone
    assert 10 < len(gone) and want
    archive = A.MessageArchive(moderated=True)
    # Old lines are delivered again at the end.
    run(spark, lines + lines[:20], size, str(tmp_path), archive, repeat=(0, 2, 4))
    rows = archive.read().collect()
    assert len(rows) == len(want) and {r["line_id"] for r in rows} == want
    # They are gone from the stored files, not only from the view of them.
    assert {r[0] for r in archive.table.read().select("line_id").collect()} - {None} == want


def test_topic_records_become_lines(spark, tmp_path):
    """Stand-ins for records of a topic: keys and values are bytes, and a line
    that is sent again has a later stamp."""
    text = ["", "tab\t end\r", "sep\u2028 \u00a0 漢"]
    rows = [(str(i).encode(), t.encode(), START + dt.timedelta(seconds=s)) for s in (0, 9) for i, t in enumerate(text)] + [(b"no id", b"x", START), (None, b"y", START)]
    records = spark.createDataFrame(rows, "key binary, value binary, timestamp timestamp")
    job = LC.LiveChat(spark, str(tmp_path), [])
    for number, part in enumerate((records.limit(4), records)):
        job.apply(topic_lines(part), number)
    assert {(r["line_id"], r["line"], r["ts"].timestamp()) for r in job.landing.read().collect()} == {(i, t, START.timestamp()) for i, t in enumerate(text)}


def test_archive_spreads_a_day_over_files(spark, tmp_path):
    archive = A.MessageArchive(file_lines=50)
    job = LC.LiveChat(spark, str(tmp_path), [archive])
    job.apply(chat.lines(spark, data_dir("odd")), 0)
    assert len(list(tmp_path.glob("archive/day=2026-05-04/*/*.parquet"))) > 1


def test_large_folders_are_shared_among_tasks(spark, tmp_path, monkeypatch):
    """No task holds a whole block of lines or hour of panes. The chat is made up."""
    monkeypatch.setattr(LC, "LINES_TOGETHER", 50)
    monkeypatch.setattr(LC, "PANES_TOGETHER", 50)
    line = F.concat(F.lit(":ann!ann@ann.example PRIVMSG #c"), F.col("id"), F.lit(" :hello there"))
    lines = spark.range(1000).select(F.col("id").alias("line_id"), F.timestamp_seconds(F.lit(1_700_000_000)).alias("ts"), line.alias("line"))
    job = LC.LiveChat(spark, str(tmp_path), [], [LC.CHANNELS])
    job.apply(lines, 0)
    for table in (job.landing.lines, job.panes):
        sizes = [r["count"] for r in table.read().groupBy(F.input_file_name()).count().collect()]
        assert sum(sizes) == 1000 and max(sizes) < 600


def test_archive_takes_landed_lines_without_a_search_for_copies(spark, tmp_path, monkeypatch):
    """Landing has dropped the copies, so the texts are not shuffled for that. The chat is made up."""
    written = []
    monkeypatch.setattr(A.MessageArchive, "_write", lambda self, rows, number=None: written.append(rows))
    lines = spark.createDataFrame([(1, dt.datetime(2026, 5, 4), ":ann!ann@ann.example PRIVMSG #c :hello there")] * 2, "line_id long, ts timestamp, line string")
    LC.LiveChat(spark, str(tmp_path), [A.MessageArchive()]).apply(lines, 0)
    assert "Exchange" not in written[0]._jdf.queryExecution().executedPlan().toString()
    assert [r["message"] for r in written[0].collect()] == ["hello there"]


def test_more_lines_and_panes_take_more_tasks(spark, tmp_path, monkeypatch):
    """What one task holds does not grow with the chat, which is made up."""
    monkeypatch.setattr(LC, "LINES_TOGETHER", 50)
    monkeypatch.setattr(LC, "PANES_TOGETHER", 50)
    line = F.concat(F.lit(":ann!ann@ann.example PRIVMSG #c"), F.col("id"), F.lit(" :hello there"))
    lines = spark.range(1000).select(F.col("id").alias("line_id"), F.timestamp_seconds(F.lit(1_700_000_000)).alias("ts"), line.alias("line"))
    job = LC.LiveChat(spark, str(tmp_path), [], [LC.CHANNELS])
    job.apply(lines, 0)
    for table in (job.landing.lines, job.panes):
        assert table.read().select(F.input_file_name()).distinct().count() > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_boards_shuffle_panes_once_by_name(spark):
    panes = spark.range(100).select(F.timestamp_seconds(F.col("id") * 4).alias("pane_end"), F.col("id").cast("string").alias("name"), F.lit(1).alias("count"))
    ranked = LC.B.top_k_every_tick(LC.W.rolling_intervals(panes, "name"), "name", "count", LC._ranking(LC.WORDS), 3)
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning(name" in line]
    assert shuffles and all("REPARTITION_BY_COL" in line for line in shuffles)


def test_boards_do_not_gather_a_block_in_one_task(spark):
    panes = spark.range(100).select(F.timestamp_seconds(F.col("id") * 4).alias("pane_end"), F.col("id").cast("string").alias("name"), F.lit(1).alias("count"))
    stretches = spark.createDataFrame([(0, 0, 40_000_000)], "block long, first long, last long")
    ranked = LC.B.top_k_every_tick(LC.W.rolling_intervals(panes, "name"), "name", "count", LC._ranking(LC.WORDS), 3, stretches=stretches)
    assert "SortMergeJoin [block" not in ranked._jdf.queryExecution().executedPlan().toString()
    assert ranked.count() == 1 + 2 + 9 * 3


def test_tick_calls_do_not_hold_an_hour(spark, small_chat, tmp_path, monkeypatch):
    """The changes of an hour reach the user code in parts, with the same calls."""
    plans, write = [], LC.BatchTable.write

    def noted(self, rows, batch):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return write(self, rows, batch)

    monkeypatch.setattr(LC.BatchTable, "write", noted)
    found = []
    for size in (10_000, 3):
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
        try:
            seen = LC.TickCalls(lambda tick, counts: (tick, repr(sorted(counts.items()))), "tick long, counts string")
            run(spark, small_chat, 200, f"{tmp_path}/{size}", seen)
            found.append(sorted(map(tuple, seen.read().collect())))
        finally:
            spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found[0] == found[1] and len(found[0]) > 900
    assert not any("FlatMapGroupsInPandas" in plan for plan in plans)
