"""Tables written by micro-batch, the board table and quarantines."""

from __future__ import annotations

import os
from support import rows_of
from chatpulse.sinks.folders import BatchTable, PartTable


def df(spark, rows, schema="k string, v long"):
    return spark.createDataFrame(rows, schema)


def test_batch_table_repeats_and_unfinished_batches(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "t"), "k string, v long")
    assert table.last() == -1 and table.read().count() == 0
    table.write(df(spark, [("a", 1)]), 0)
    table.write(df(spark, []), 1)
    # A finished batch stays as it is when it is repeated after a restart.
    again = BatchTable(spark, table.path, table.schema)
    again.write(df(spark, [("other", 9)]), 0)
    assert rows_of(again.read()) == [("a", 1, 0)] and again.last() == 1
    # One that was cut off is not read, and is written anew.
    df(spark, [("half", 2)]).write.parquet(f"{table.path}/batch=2")
    os.remove(tmp_path / "t" / "batch=2" / "_SUCCESS")
    assert again.last() == 1 and again.read().count() == 1
    assert rows_of(again.write(df(spark, [("b", 2)]), 2)) == [("b", 2)]


def test_only_own_old_batches_are_deleted(spark, tmp_path):
    first, second = (BatchTable(spark, str(tmp_path / "t"), "k string, v long") for _ in range(2))
    first.write(df(spark, [("a", 1)]), 0)
    for number in (1, 2, 3):
        second.write(df(spark, [("a", number)]), number)
    second.drop_before(3)
    assert rows_of(second.read()) == [("a", 1, 0), ("a", 3, 3)]


def test_part_table_reads_and_replaces_only_some_parts(spark, tmp_path):
    table = PartTable(spark, str(tmp_path / "t"), "k string, v long", "v")
    assert table.read([1]).count() == 0
    table.write(df(spark, [("a", 1), ("b", 2), ("n", None)]), 0)
    table.write(df(spark, [("c", 2)]), 1)
    table.write(df(spark, [("c2", 2)]), 1)
    assert rows_of(table.read([2, 7]).select("k", "batch")) == [("b", 0), ("c2", 1)]
    assert len(table.read([2]).inputFiles()) == 2
    assert rows_of(table.read().select("k", "v")) == [("a", 1), ("b", 2), ("c2", 2), ("n", None)]
