"""Best-fit packing of documents into training sequences.

The plan needs only how many pieces there are of each length, at most one
count per token of capacity, so it is made at once for any number of
documents. Pieces longer than a third of a sequence are matched in pairs,
the longest with the longest that fits beside it; the shorter ones then go,
longest first, to the smallest gap that holds them. Each piece finds its
place from its rank among the pieces of its length.

Nulls: a null text is empty and is packed as its end marker alone. A null id
stays null; repeated rows are packed once each. An empty table gives none.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatpulse.llm.tables import documents, stored
from chatpulse.llm.tokenizing import read_definition, run_encoder

CAPACITY = 2048
TOKENIZER = "word_bpe_49k.json"
END_ID = 0
#: Pieces ranked by one task.
RANKED_TOGETHER = 100_000

PIECE = pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])


def pieces(docs: DataFrame, definition: str, text: str = "text", capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """One row per piece of each document: the columns of `docs` without the
    text, then piece, start, length, and ids (little-endian unsigned 32-bit)
    of the text and its end marker. Only documents longer than a sequence
    have more than one piece."""
    held = docs.sparkSession.sparkContext.broadcast(definition)
    end = int(end_id).to_bytes(4, "little")

    @F.arrow_udf("array<struct<piece:int,start:long,length:long,ids:binary>>")
    def cut(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = run_encoder(held.value)
        try:
            for batch in texts:
                rows = []
                for value in batch.cast(pa.binary()).to_pylist():
                    ids = encoder.encode(value or b"") + end
                    parts = [ids[i : i + 4 * capacity] for i in range(0, len(ids), 4 * capacity)]
                    rows.append([(i, i * capacity, len(x) // 4, x) for i, x in enumerate(parts)])
                yield pa.array(rows, pa.list_(PIECE))
        finally:
            encoder.forget()

    rest = [c for c in docs.columns if c not in (text, "piece", "start", "length", "ids")]
    cuts = docs.select(*rest, F.explode(cut(F.col(text).cast("string"))).alias("cut"))
    return cuts.select(*rest, "cut.*")


@dataclass
class Plan:
    """Where the pieces of each length go. Row i: from rank `first` on, those
    of one length fill `copies` places each in consecutive sequences from
    `sequence`, beginning at `offset`. `key` is length << 40 | first."""

    key: np.ndarray
    copies: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    n_sequences: int

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        row = np.searchsorted(self.key, length << 40 | rank, side="right") - 1
        nth, slot = np.divmod(rank - (self.key[row] & (1 << 40) - 1), self.copies[row])
        return self.sequence[row] + nth, self.offset[row] + slot * length


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> Plan:
    """The packing of `counts[length]` pieces of each length. Sequences filled
    alike are held as one group: (sequences, [(length, copies), ...])."""
    left = [counts.get(size, 0) for size in range(capacity + 1)]
    by_gap: list[list[tuple[int, list]]] = [[] for _ in range(capacity + 1)]
    third = capacity // 3
    for size in range(capacity, third, -1):
        partner = min(size, capacity - size)
        while left[size] and partner > third:
            pairs = left[size] // 2 if partner == size else min(left[size], left[partner])
            if pairs:
                left[size] -= pairs
                left[partner] -= pairs
                by_gap[capacity - size - partner].append((pairs, [(size, 1), (partner, 1)] if partner != size else [(size, 2)]))
            partner -= 1
        if left[size]:
            by_gap[capacity - size].append((left[size], [(size, 1)]))
            left[size] = 0
    for size in range(third, 0, -1):
        gap = size
        while left[size]:
            while gap < capacity and not by_gap[gap]:
                gap += 1
            fits = gap // size
            bins, filled = by_gap[gap].pop() if by_gap[gap] else (-(-left[size] // fits), [])
            full = min(bins, left[size] // fits)
            left[size] -= full * fits
            if full:
                by_gap[gap - fits * size].append((full, [*filled, (size, fits)]))
            if full < bins and left[size]:
                by_gap[gap - left[size] * size].append((1, [*filled, (size, left[size])]))
                left[size], full = 0, full + 1
            if full < bins:
                by_gap[gap].append((bins - full, filled))
    ranks, rows, sequence = [0] * (capacity + 1), [], 0
    for bins, filled in (group for groups in by_gap for group in groups):
        offset = 0
        for size, copies in filled:
            rows.append((size << 40 | ranks[size], copies, sequence, offset))
            ranks[size] += bins * copies
            offset += size * copies
        sequence += bins
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return Plan(*table.T, sequence)


def pack(found: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """`found`, rows with a `length`, with sequence_id and offset. It is read
    more than once, so it should be a stored table. Its columns must be
    sortable: they rank the pieces of one length."""
    counts = {r["length"]: r["n"] for r in found.groupBy("length").agg(F.count("*").alias("n")).collect()}
    if any(size is None or not 0 < size <= capacity for size in counts):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    held = found.sparkSession.sparkContext.broadcast(plan(counts, capacity))
    shares = max(1, -(-sum(counts.values()) // RANKED_TOGETHER))
    columns = found.columns
    shared = found.withColumn("_share", F.pmod(F.xxhash64(*columns), F.lit(shares)))
    group = Window.partitionBy("length").orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)
    before = shared.groupBy("length", "_share").agg(F.count("*").alias("n")).select(
        "length", "_share", F.coalesce(F.sum("n").over(group), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("length", "_share").orderBy(*columns)) - 1
    ranked = shared.withColumn("_within", within).join(before, ["length", "_share"])

    @F.arrow_udf("struct<sequence_id:long,offset:long>")
    def placed(length: pa.Array, rank: pa.Array) -> pa.Array:
        places = held.value.place(length.to_numpy(zero_copy_only=False), rank.to_numpy(zero_copy_only=False))
        return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in places], ["sequence_id", "offset"])

    place = placed(F.col("length").cast("long"), (F.col("_before") + F.col("_within")).cast("long"))
    return ranked.withColumn("_place", place).select(*columns, "_place.*")


def pack_documents(docs: DataFrame, definition: str) -> DataFrame:
    """doc_id, piece, start, length, ids_crc32, sequence_id, offset of every
    piece of the documents."""
    found = pieces(docs.select("doc_id", "text"), definition)
    return pack(stored(found.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "pieces"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored documents packed into sequences of 2048 tokens."""
    return pack_documents(documents(spark, data_dir), read_definition(TOKENIZER))
