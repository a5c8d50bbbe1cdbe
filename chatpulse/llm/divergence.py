"""Audit of how far the sources of each language differ in their words.

Every source of a language gives each usual term of the language a share, in
billionths. Two shares p and q differ by floor((p-q)^2 / (p+q)). The audit adds
this up for each pair of sources, and names the terms that a source uses most
beyond its language.

Texts of terms stay behind: terms are counted and dealt by a 64-bit digest of
the term in its language.
Each task stores the text of a term once, in rows of their own, which are read
again only for the digests of usual terms. There, the least and the greatest
text of a digest tell whether two terms share it; such digests are counted anew
by text. All other texts are joined back for the terms reported.

Nulls in text, language or source count as empty. Repeated rows count as often
as they occur. Texts without terms still name their source. A language without
usual terms has distances of 0 and no terms. An empty table gives no rows.
Further columns of the documents are not used.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from chatpulse.llm.tables import documents, stored

#: Documents of a language that a term must occur in.
MIN_DOCUMENTS = 10
TOP_TERMS = 10
#: Distinct terms that one task counts before it hands them on.
HELD_TERMS = 1_000_000
#: Bytes of a text that are split at a time.
BLOCK = 1 << 20
#: Lower-cases A-Z and makes every other character below 128 a space.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))

#: Either a source's count of a term, or a language's documents with a term and its text.
TALLIES = pa.schema([("lang", pa.string()), ("source", pa.string()), ("digest", pa.int64()), ("n", pa.int64()), ("docs", pa.int64()), ("term", pa.string())])
TALLIES_SQL = "lang string, source string, digest long, n long, docs long, term string"
FOUND = "lang string, source string, item string, digest long, alias string, value long"


def terms(data: bytes) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text, in lists of bounded size unless a term is longer."""
    data, at = data.translate(LETTERS), 0
    while at < len(data):
        end = data.find(b" ", at + BLOCK)
        end = len(data) if end < 0 else end
        yield data[at:end].split()
        at = end


def digests(lang: str, words: Iterable[bytes], bits: int) -> np.ndarray:
    seed = crc32(lang.encode())
    return np.array([xxh3_64_intdigest(w, seed) for w in words], np.uint64).view(np.int64) >> (64 - bits)


def tallied(texts: DataFrame, digest_bits: int, by_text: frozenset[int] = frozenset()) -> DataFrame:
    """Occurrences of each term by language and source, and its documents by
    language. With `by_text`, only terms with those digests are counted, and
    each source's count has the term's text."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, docs = defaultdict(Counter), defaultdict(Counter)

        def handed_on():
            for lang, found in docs.items():
                yield rows(lang, None, found, None, list(found.values()), True)
            for (lang, source), found in counts.items():
                yield rows(lang, source, found, list(found.values()), None, bool(by_text))
            counts.clear()
            docs.clear()

        held = 0
        for batch in batches:
            langs, sources, texts = (batch.column(i) for i in range(3))
            for lang, source, text in zip(langs.to_pylist(), sources.to_pylist(), texts.cast(pa.binary())):
                here, seen = counts[lang, source], set()
                before = len(here)
                for words in terms(text.as_py()):
                    here.update(words)
                    seen.update(words)
                docs[lang].update(seen)
                held += len(here) - before
                if held > HELD_TERMS:
                    yield from handed_on()
                    held = 0
        yield from handed_on()

    def rows(lang, source, found, n, docs, with_text) -> pa.RecordBatch:
        nothing = [None] * len(found)
        texts = pa.array(list(found), pa.binary()).cast(pa.string(), safe=False) if with_text else nothing
        columns = [[lang] * len(found), [source] * len(found), digests(lang, found, digest_bits), n or nothing, docs or nothing, texts]
        batch = pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x, f.type) for x, f in zip(columns, TALLIES)], schema=TALLIES)
        return batch.filter(pc.is_in(batch["digest"], pa.array(by_text, pa.int64()))) if by_text else batch

    return texts.mapInArrow(tally, TALLIES_SQL)


def shares(n, total, n_terms: int):
    """1 + floor(10^9 * (n + 2) / (total + 2 * n_terms)), by long division in
    steps of 1000, which stays exact up to totals of 9 * 10^15."""
    whole = total + 2 * n_terms
    share, rest = np.divmod(n + 2, whole)
    for _ in range(3):
        share, rest = share * 1000 + rest * 1000 // whole, rest * 1000 % whole
    return share + 1


def distance(p, q):
    return (p - q) * (p - q) // (p + q)


def compared(usual: DataFrame, groups: dict, top: int = TOP_TERMS) -> DataFrame:
    """Partial distances of all pairs of sources (`item` is the other source)
    and, without `item`, the terms that may be among the `top` of a source.

    `usual` has one row per term with its counts by source. `groups` gives each
    language's number of terms, its total, its sources and their totals."""
    held = usual.sparkSession.sparkContext.broadcast(groups)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            lists = batch.column("counts")
            row = np.repeat(np.arange(len(batch)), np.diff(lists.offsets.to_numpy()))
            names = lists.flatten().field("source").dictionary_encode()
            n, total = lists.flatten().field("n").to_numpy(), batch.column("total").to_numpy()
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                n_terms, whole, sources, totals = held.value[lang]
                mine = langs.indices.to_numpy() == code
                place = np.cumsum(mine) - 1
                column = np.array([sources.get(x, -1) for x in names.dictionary.to_pylist()])[names.indices.to_numpy()]
                inside = mine[row]
                counts = np.zeros((mine.sum(), len(sources)), np.int64)
                counts[place[row[inside]], column[inside]] = n[inside]
                p, q = shares(counts, totals, n_terms), shares(total[mine], whole, n_terms)
                pairs = sums.setdefault(lang, np.zeros((len(sources), len(sources)), np.int64))
                digests, aliases = batch.column("digest").filter(pa.array(mine)), batch.column("alias").filter(pa.array(mine))
                for name, s in sources.items():
                    pairs[s] += distance(p[:, s : s + 1], p).sum(axis=0)
                    at = np.flatnonzero((counts[:, s] > 0) & (p[:, s] > q))
                    value = distance(p[at, s], q[at])
                    if len(at) > top:
                        best = value >= np.partition(value, -top)[-top]
                        at, value = at[best], value[best]
                    yield found(lang, name, [None] * len(at), digests.take(pa.array(at)), aliases.take(pa.array(at)), value)
        for lang, pairs in sums.items():
            names = list(held.value[lang][2])
            for name, values in zip(names, pairs):
                yield found(lang, name, names, [None] * len(names), [None] * len(names), values)

    def found(lang, source, item, digest, alias, value) -> pa.RecordBatch:
        columns = [[lang] * len(value), [source] * len(value), item, digest, alias, value]
        kinds = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x, t) for x, t in zip(columns, kinds)],
                                          ["lang", "source", "item", "digest", "alias", "value"])

    return usual.mapInArrow(compare, FOUND)


def divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS, digest_bits: int = 64) -> DataFrame:
    """(lang, source, part, item, value, rank). Part `pair` has the distance to
    each other source of the language, part `term` the source's `top` terms.

    What the driver holds and the tasks share is one number per source, while
    the result itself has a row per pair of sources."""
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    tallies = stored(tallied(texts, digest_bits), "term-tallies")
    enough = F.sum("docs") >= min_documents

    written = tallies.where("docs is not null")
    often = stored(written.groupBy("digest").agg(enough.alias("often")).where("often").drop("often"), "usual-digests")
    texts_of = written.select("digest", F.struct("lang", "term").alias("term")).join(often, "digest", "left_semi").distinct()
    names = stored(texts_of.groupBy("digest").agg(F.min("term").alias("least"), F.max("term").alias("greatest")), "term-texts")
    counts = tallies.where("n is not null").join(often, "digest", "left_semi").select("lang", "source", "digest", F.lit("").alias("alias"), "n")

    # Terms share a 64-bit digest once in billions of terms.
    shared = frozenset(row["digest"] for row in names.where("least <> greatest").select("digest").collect())
    if shared:
        again = stored(tallied(texts, digest_bits, shared), "term-tallies").withColumnRenamed("term", "alias")
        kept = again.groupBy("lang", "digest", "alias").agg(enough.alias("often")).where("often")
        split = again.where("n is not null").join(kept, ["lang", "digest", "alias"], "left_semi")
        counts = counts.where(~F.col("digest").isin(*shared)).unionByName(split.select(*counts.columns))
    per_source = counts.repartition("digest").groupBy("lang", "digest", "alias", "source").agg(F.sum("n").alias("n"))
    usual = stored(per_source.groupBy("lang", "digest", "alias").agg(
        F.sum("n").alias("total"), F.collect_list(F.struct("source", "n")).alias("counts")), "usual-terms")

    sources = stored(texts.select("lang", "source").distinct(), "sources")
    totals = usual.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    groups = sources.join(totals, ["lang", "source"], "left").groupBy("lang").agg(F.collect_list(F.struct("source", F.coalesce("n", F.lit(0)).alias("n"))).alias("sources"))
    sizes = usual.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("total"))
    known = {}
    for row in sizes.join(groups, "lang").collect():
        ordered = sorted(row["sources"])
        known[row["lang"]] = (row["terms"], row["total"], {s: i for i, (s, _) in enumerate(ordered)}, np.array([n for _, n in ordered], np.int64))
    found = stored(compared(usual, known, top), "compared-sources")

    other = sources.select("lang", F.col("source").alias("item"))
    sums = found.where("item is not null").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = sources.join(other, "lang").where("source <> item").join(sums, ["lang", "source", "item"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    best = found.where("item is null").withColumn("place", F.rank().over(by_value)).where(F.col("place") <= top)
    item = F.when(F.col("alias") == "", F.col("least.term")).otherwise(F.col("alias"))
    best = best.join(names, "digest").select("lang", "source", F.lit("term").alias("part"), item.alias("item"), "value")
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = pairs.unionByName(best).withColumn("rank", F.row_number().over(order))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of all stored documents."""
    return divergence(documents(spark, data_dir))
