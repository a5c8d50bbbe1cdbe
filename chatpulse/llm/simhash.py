"""SimHash near-duplicates: fingerprints linked within a few differing bits.

A 64-bit fingerprint is cut into three segments. Up to 4 differing bits leave
either two segments with at most one differing bit each, or one equal segment
beside one with two. Golay keys of the segments meet in both cases, so an
equi-join on keys finds every linked pair, and the bit distance verifies it.

Nulls: a null text is empty; texts without words have fingerprint zero and
are linked like any other. Repeated rows share a fingerprint. Rows with a
null id take part, and never name a component that has another id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.llm import golay
from chatpulse.llm.components import components
from chatpulse.llm.tables import documents, free_name, stored, text_of

SHINGLE = 4
SEED = 42
MAX_BITS = 4
#: First bit and length of each segment.
SEGMENTS = ((0, 23), (23, 23), (46, 18))


def fingerprint(data: bytes, shingle: int = SHINGLE) -> int:
    """SimHash of a text's word shingles, A-Z lower-cased."""
    words = data.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = [0, *ends[:-shingle].tolist()]
    stops = (ends[shingle - 1 :] - 1).tolist() or [len(joined)]
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(joined[a:b], SEED) for a, b in zip(starts, stops)]), np.uint8).reshape(-1, 8)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at : at + (1 << 16)], axis=1).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes)).view(">u8")[0])


def with_fingerprint(docs: DataFrame, text: str = "text", shingle: int = SHINGLE, into: str = "fingerprint") -> DataFrame:
    """`docs` with the fingerprint of each text as a signed 64-bit integer."""

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        found = np.array([fingerprint(x or b"", shingle) for x in texts.cast(pa.binary()).to_pylist()], np.uint64)
        return pa.array(found.view(np.int64))

    return docs.withColumn(into, hashed(F.col(text).cast("string")))


def _case(differing):
    """Which kind of key finds a pair, from the bits that differ: 0 to 2 for
    two segments with at most one, 3 to 5 for an equal segment."""
    n = [F.bit_count(F.shiftrightunsigned(differing, a).bitwiseAND(F.lit((1 << size) - 1))) for a, size in SEGMENTS]
    out = F.when((n[0] <= 1) & (n[1] <= 1), 0).when((n[1] <= 1) & (n[2] <= 1), 1).when((n[2] <= 1) & (n[0] <= 1), 2)
    return out.when(n[0] == 0, 3).when(n[1] == 0, 4).otherwise(5)


def keys(fingerprints: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Keys that each fingerprint is stored under, and those it looks up. Two
    fingerprints within 4 bits share a key, whichever of them looks it up."""
    parts = [(fingerprints >> np.uint64(a) & np.uint64((1 << n) - 1)).astype(np.int64) for a, n in SEGMENTS]
    own = [golay.decode(x).astype(np.int64) for x in parts]
    near = [golay.nearby(x, n) for x, (_, n) in zip(parts, SEGMENTS)]
    held, sought = [], []
    for i in range(len(fingerprints)):
        equal = [near[(k + 1) % 3][i] | parts[k][i] << 12 | k + 3 << 40 for k in range(3)]
        pairs = [(near[a][i][:, None] << 12 | near[b][i]).ravel() | a << 40 for a, b in ((0, 1), (1, 2), (2, 0))]
        single = [own[a][i] << 12 | own[b][i] | a << 40 for a, b in ((0, 1), (1, 2), (2, 0))]
        held.append(np.concatenate([single, *equal]))
        sought.append(np.concatenate([*pairs, *equal]))
    return held, sought


def _with_keys(prints: DataFrame, side: int) -> DataFrame:
    """`prints` with a row for each of their keys. There are up to a hundred times
    as many, which the size that Spark expects does not show. The hint keeps joins
    from collecting them for a broadcast."""

    @F.arrow_udf("array<long>")
    def listed(values: pa.Array) -> pa.Array:
        lists = keys(values.to_numpy(zero_copy_only=False).view(np.uint64))[side]
        ends = np.cumsum([0, *map(len, lists)]).astype(np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate(lists) if lists else np.zeros(0, np.int64))

    return prints.select("*", F.explode(listed("fingerprint")).alias("key")).hint("merge")


def first_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b): links from fingerprints to the smallest one that is stored under
    the same key, if within `max_bits` bits."""
    held = _with_keys(prints.select("fingerprint"), 0)
    least = held.groupBy("key").agg(F.min("fingerprint").alias("a"), F.count("*").alias("n")).where("n > 1")
    near = (F.col("a") < F.col("fingerprint")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("fingerprint"))) <= max_bits)
    return held.join(least.select("key", "a"), "key").where(near).select("a", F.col("fingerprint").alias("b")).distinct()


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b): pairs of distinct fingerprints within `max_bits` bits, a < b.

    If `prints` has a column `root`, the group that each fingerprint is known to
    be in, then (a, b) are the pairs of different groups that such pairs link."""
    if max_bits > MAX_BITS:
        raise ValueError(f"the keys find at most {MAX_BITS} differing bits")
    grouped = "root" in prints.columns
    held, sought = (_with_keys(prints, side).withColumnsRenamed({"fingerprint": name, "root": f"{name}_root"}) for side, name in ((0, "a"), (1, "b")))
    differing = F.col("a").bitwiseXOR(F.col("b"))
    found = (F.col("a") < F.col("b")) & (F.bit_count(differing) <= max_bits) & (F.shiftright(held["key"], 40) == _case(differing))
    if not grouped:
        return held.join(sought, (held["key"] == sought["key"]) & found).select("a", "b").distinct()
    apart = held.join(sought, (held["key"] == sought["key"]) & (F.col("a_root") != F.col("b_root")) & found)
    return apart.select(F.least("a_root", "b_root").alias("a"), F.greatest("a_root", "b_root").alias("b")).distinct()


def groups(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """`prints`, distinct fingerprints, with the `root` of each one's group: the
    smallest fingerprint that links lead to.

    Fingerprints are small as files and several times as large in memory. The
    hint keeps joins from collecting them for a broadcast."""
    prints = prints.hint("merge")
    known = components(first_links(prints, max_bits))
    near = prints.join(known, prints["fingerprint"] == known["node"], "left").withColumn("root", F.coalesce("root", "fingerprint"))
    near = stored(near.select(*prints.columns, "root"), "first-groups")
    joined = components(links(near.select("fingerprint", "root"), max_bits)).withColumnRenamed("root", "top")
    whole = near.join(joined, near["root"] == joined["node"], "left")
    return whole.select(*prints.columns, F.coalesce("top", "root").alias("root"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) of `docs`, which have a column
    `fingerprint`: the smallest id of all documents that links lead to."""
    ids = docs.select(F.col(doc_id).alias("doc_id"), "fingerprint")
    prints = stored(ids.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "fingerprints")
    found = stored(groups(prints, max_bits), "groups")
    smallest = found.groupBy("root").agg(F.min("first").alias("component_id"))
    named = found.join(smallest, "root").select("fingerprint", "component_id")
    return ids.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def first_of_each(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", max_bits: int = MAX_BITS) -> DataFrame:
    """`docs` with one document of each near-duplicate group: that with the
    smallest id. Documents are told apart by id and text, so different texts that
    share an id, or have none, all take part. Of repeated rows one is left.

    No join collects a table with a row for each document or fingerprint."""
    name, seen = free_name(docs, "digest"), free_name(docs, "seen_id")
    digest = F.xxhash64(text_of(text))
    prints = stored(with_fingerprint(docs, text, into="fingerprint").select(F.col(doc_id).alias(seen), digest.alias(name), "fingerprint"), "fingerprints")
    found = groups(prints.select("fingerprint").distinct(), max_bits)
    order = F.struct(F.col(seen).isNull().alias("none"), F.col(seen).alias("id"), F.col(name).alias("text"))
    # The least of each fingerprint goes first, so many copies are one row in the join.
    least = prints.groupBy("fingerprint").agg(F.min(order).alias("first")).hint("merge")
    first = least.join(found, "fingerprint").groupBy("root").agg(F.min("first").alias("first"))
    first = first.select(F.col("first.id").alias(seen), F.col("first.text").alias(name)).hint("merge")
    marked = docs.withColumn(name, digest)
    same = marked[doc_id].eqNullSafe(first[seen]) & (marked[name] == first[name])
    return marked.join(first, same, "left_semi").dropDuplicates([doc_id, name]).drop(name)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every stored document."""
    prints = stored(with_fingerprint(documents(spark, data_dir)).select("doc_id", "fingerprint"), "fingerprints")
    return near_duplicates(prints).withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
