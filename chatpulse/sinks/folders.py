"""Tables that a stream writes as plain Parquet, one folder per micro-batch.

A stream numbers its micro-batches 0, 1, 2, ... and, after a crash, repeats
the one it was at. Each batch writes to folders named by its number and
replaces them when it is repeated, so nothing is lost or counted twice.

* `BatchTable` is `<path>/batch=<n>/`. Readers take finished batches only. It
  serves as a log (read all batches) or as a table that each batch makes anew
  from the one before it (read the last).
* `PartTable` is `<path>/<part>=<value>/batch=<n>/`. A batch lists and reads
  only the parts that it touches, however old the table is.

A table belongs to one stream: its checkpoint and its tables live and go together.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = T.StructField("batch", T.LongType())


def _file_system(spark: SparkSession, path: str):
    """The store that holds `path`, and the path as it wants it."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def exists(spark: SparkSession, path: str) -> bool:
    store, where = _file_system(spark, path)
    return store.exists(where)


def tasks_for(spark: SparkSession, rows: int = 0, together: int = 1) -> int:
    """How many tasks share some rows: the session's usual number, or more if
    each would get more than `together`. With an explicit number, adaptive
    execution leaves them apart."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // together))


class BatchTable:
    """A table with one folder per micro-batch."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | str):
        self.spark, self.path = spark, path.rstrip("/")
        self.schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._written: set[int] = set()

    def _folder(self, batch: int) -> str:
        return f"{self.path}/batch={batch}"

    def write(self, rows: DataFrame, batch: int) -> DataFrame:
        """Writes a batch, unless it was finished before a restart, and returns its rows."""
        if not exists(self.spark, f"{self._folder(batch)}/_SUCCESS"):
            rows.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(self._folder(batch))
            self._written.add(batch)
        return self.of(batch)

    def of(self, *batches: int) -> DataFrame:
        """The rows of these batches; those below 0 are empty."""
        folders = [self._folder(n) for n in batches if n >= 0]
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def last(self) -> int:
        """The newest finished batch, or -1. Batches are written in order, so
        only the newest folder can be unfinished."""
        if not exists(self.spark, self.path):
            return -1
        store, where = _file_system(self.spark, self.path)
        names = (status.getPath().getName() for status in store.listStatus(where))
        found = sorted((int(n[6:]) for n in names if n.startswith("batch=")), reverse=True)
        return next((n for n in found if exists(self.spark, f"{self._folder(n)}/_SUCCESS")), -1)

    def read(self) -> DataFrame:
        """All finished batches, with the number of each row's `batch`."""
        schema, last = T.StructType([*self.schema, BATCH]), self.last()
        if last < 0:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path).where(F.col("batch") <= last)

    def drop_before(self, batch: int) -> None:
        """Deletes the batches before `batch` that this object wrote."""
        for old in sorted(n for n in self._written if n < batch):
            store, where = _file_system(self.spark, self._folder(old))
            store.delete(where, True)
            self._written.discard(old)


class PartTable:
    """A table laid out by the values of its column `part`, then by batch."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | str, part: str):
        self.spark, self.path, self.part = spark, path.rstrip("/"), part
        self.schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._written: set[int] = set()

    def write(self, rows: DataFrame, batch: int | None = None, spread_by: Iterable[str | Column] | None = (), tasks: int | None = None) -> None:
        """Replaces what the batch (or the column `batch`) holds in the parts of
        `rows`. Tasks take whole parts, or the values of `spread_by` within them;
        with None, rows stay in the tasks they were dealt to."""
        rows = rows.select(*self.schema.fieldNames(), "batch" if batch is None else F.lit(batch).cast("long").alias("batch"))
        dealt = rows if spread_by is None else rows.repartition(tasks or tasks_for(self.spark), self.part, "batch", *spread_by)
        dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(self.part, "batch").parquet(self.path)
        if batch is not None:
            self._written.add(batch)

    def drop(self, value, batch: int) -> None:
        """Deletes what a batch holds in one part, if this object wrote the batch."""
        if batch in self._written:
            store, where = _file_system(self.spark, f"{self.path}/{self.part}={value}/batch={batch}")
            store.delete(where, True)

    def read(self, parts: Iterable | None = None) -> DataFrame:
        """The rows of some parts (default: all) with their `batch`."""
        schema = T.StructType([*self.schema, BATCH])
        folders = [self.path] if parts is None else [f"{self.path}/{self.part}={value}" for value in sorted(set(parts))]
        folders = [f for f in folders if exists(self.spark, f)]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.path).parquet(*folders)
