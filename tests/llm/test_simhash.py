import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from chatpulse.llm import golay, simhash
from chatpulse.llm.components import components


def plain_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_equals_definition(odd_rows):
    for _, text in odd_rows:
        assert simhash.fingerprint((text or "").encode()) == plain_fingerprint(text or "")


def test_golay_words_two_bits_apart_share_a_key():
    random = np.random.default_rng(0)
    words = random.integers(0, 1 << 23, 500).astype(np.uint32)
    others = words ^ (1 << random.integers(0, 23, 500)).astype(np.uint32) ^ (1 << random.integers(0, 23, 500)).astype(np.uint32)
    assert all(set(a) & set(b) for a, b in zip(golay.nearby(words), golay.nearby(others)))


def test_links_equal_brute_force(spark):
    random = np.random.default_rng(4)
    base = random.integers(0, 1 << 63, 40, dtype=np.uint64)
    near = np.repeat(base, 12)
    for _ in range(6):
        flip = random.integers(0, 64, len(near), dtype=np.uint64)
        near = np.where(random.random(len(near)) < 0.6, near ^ np.uint64(1) << flip, near)
    values = np.unique(np.concatenate([base, near]).view(np.int64))
    want = {(int(a), int(b)) for a in values for b in values if a < b and ((int(a) ^ int(b)) & (1 << 64) - 1).bit_count() <= 4}
    found = simhash.links(spark.createDataFrame([(int(v),) for v in values], "fingerprint long")).collect()
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_large_group_of_near_copies(spark):
    """Groups equal brute force, and far fewer links than pairs are needed."""
    random = np.random.default_rng(8)
    near = np.repeat(random.integers(0, 1 << 63, 3, dtype=np.uint64), 700)
    for _ in range(3):
        near = near ^ np.uint64(1) << random.integers(0, 64, len(near), dtype=np.uint64)
    values = np.unique(np.concatenate([near, random.integers(0, 1 << 63, 50, dtype=np.uint64)]).view(np.int64))
    bits = values.view(np.uint64)
    linked = np.bitwise_count(bits[:, None] ^ bits) <= 4
    root = np.arange(len(values))
    while True:
        least = np.where(linked, root, len(values)).min(axis=1)
        if (least == root).all():
            break
        root = least
    prints = spark.createDataFrame([(int(v),) for v in values], "fingerprint long")
    found = {r["fingerprint"]: r["root"] for r in simhash.groups(prints).collect()}
    assert found == {int(v): int(values[r]) for v, r in zip(values, root)}
    first = simhash.first_links(prints)
    assert first.count() < linked.sum() / 10


def test_components_of_chain_star_and_loop(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 30)] + [(1, 1), (50, 49), (None, 3)]
    roots = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {i: 100 for i in range(100, 141)} | {i: 7 for i in range(7, 30)} | {1: 1, 49: 49, 50: 49}


def test_odd_rows_and_empty_table(odd_documents, no_documents):
    rows = simhash.near_duplicates(simhash.with_fingerprint(odd_documents)).collect()
    assert len(rows) == 12
    groups = {r["doc_id"]: r["component_id"] for r in rows}
    assert groups[1] == groups[2] == groups[3] == 1 and groups[9] == groups[6] == 6
    assert simhash.near_duplicates(simhash.with_fingerprint(no_documents)).count() == 0


def test_keys_are_never_broadcast(spark):
    """A fingerprint has up to a hundred keys, so few fingerprints make a table
    that the driver cannot hold."""
    prints = spark.range(100).select(F.xxhash64("id").alias("fingerprint"))
    for found in (simhash.first_links(prints), simhash.links(prints), simhash.links(prints.withColumn("root", F.col("fingerprint")))):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_documents_are_never_broadcast(spark):
    """Tables with a row for each document or fingerprint stay out of the driver;
    those of links between near copies may be broadcast while small."""
    docs = spark.range(40).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), F.col("id") % 30).alias("text"))
    kept = simhash.first_of_each(docs)
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join " in line]
    whole = [line for line in joins if "fingerprint" in line or "LeftSemi" in line]
    assert len(whole) >= 2 and all("strategy=merge" in line for line in whole)
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(30))
