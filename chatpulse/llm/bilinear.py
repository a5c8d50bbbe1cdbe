"""Language-model scores by a log-bilinear neural model.

The model predicts the class of the next token from the classes of the two
before it: frequent words are classes of their own, the others share one by
their last letters. Within a class, a word's probability follows its count in
the whole training text. Over all words the probabilities sum to one, with
one unseen word allowed for in each shared class.

With 128 classes, all the training text says about classes is at most 2**21
counts of three neighbours. They are gathered over every training document,
and the network is fitted to them by noise-contrastive estimation.

Nulls: a null text is empty, and is scored for its end alone. Repeated rows
count and are scored as often as they occur. A row with a null id is held in
the training text. An empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.llm.tables import documents, stored

CLASSES, SHARED = 128, 48
CONTEXT, WIDTH = 2, 24
NOISE, BATCH, STEPS, RATE = 12, 4096, 1500, 0.15
#: Words whose counts every task holds: those with at least this share of all
#: tokens, so at most 333,334 of them. The rest are joined.
FREQUENT_SHARE = 3e-6
#: Distinct words a task counts before it hands them on.
COUNTED_WORDS = 500_000
END = b""


def words(text: bytes | None) -> list[bytes]:
    """A-Z lower-cased words, then the end of the text."""
    return [*(text or b"").lower().split(), END]


def shared_class(word: bytes) -> int:
    """The class of a word that has none of its own."""
    return crc32(word[-3:]) % SHARED


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """(word, n): the tokens of all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        send = lambda: pa.RecordBatch.from_pydict({"word": pa.array(seen.keys(), pa.binary()), "n": pa.array(seen.values(), pa.int64())})
        for batch in batches:
            for value in batch.column(0).cast(pa.binary()).to_pylist():
                seen.update(words(value))
                if len(seen) > COUNTED_WORDS:
                    yield send()
                    seen.clear()
        yield send()

    counted = docs.select(F.col(text).cast("string").alias("text")).mapInArrow(count, "word binary, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def count_neighbours(docs: DataFrame, own: dict[bytes, int], text: str = "text") -> DataFrame:
    """(gram, n): how often each class follows two others. A gram packs the
    three classes, the last in the lowest bits."""
    held = docs.sparkSession.sparkContext.broadcast(own)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, classes = np.zeros(CLASSES ** (CONTEXT + 1), np.int64), Classes(held.value)
        for batch in batches:
            found = [neighbours(classes.of(words(x))) for x in batch.column(0).cast(pa.binary()).to_pylist()]
            if found:
                np.add.at(total, *np.unique(np.concatenate(found), return_counts=True))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"gram": pa.array(seen.astype(np.int32)), "n": pa.array(total[seen])})

    counted = docs.select(F.col(text).cast("string").alias("text")).mapInArrow(count, "gram int, n long")
    return counted.groupBy("gram").agg(F.sum("n").alias("n"))


class Classes(dict):
    """The class of each word; looks up shared classes once."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > COUNTED_WORDS:
            return shared_class(word)
        self[word] = shared_class(word)
        return self[word]

    def of(self, tokens: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, tokens), np.int64, len(tokens))


def neighbours(classes: np.ndarray) -> np.ndarray:
    """Packed classes of each token and the two before it. Before the first
    token stands the class of the end."""
    padded = np.concatenate([np.full(CONTEXT, CLASSES - 1), classes])
    return (padded[:-2] * CLASSES + padded[1:-1]) * CLASSES + padded[2:]


def train(grams: np.ndarray, counts: np.ndarray, seed: int = 3) -> np.ndarray:
    """log10 probability of each packed gram's last class after the others.

    The score of class w after classes h is r[w] . sum(c[i] * q[h[i]]) + b[w].
    Each step draws grams by their counts and, for each, noise classes by
    their frequency, and learns to tell them apart."""
    random = np.random.default_rng(seed)
    history, target = grams // CLASSES, grams % CLASSES
    share = np.bincount(target, counts, CLASSES) + 1.0
    share /= share.sum()
    q, r = random.normal(0, 0.1, (2, CLASSES, WIDTH))
    c, b = np.ones((CONTEXT, WIDTH)), np.log(share)
    values = [q, r, c, b]
    squares = [np.full(v.shape, 1e-2) for v in values]
    ends, noise_ends = np.cumsum(counts / counts.sum()), np.cumsum(share)
    offset = np.log(NOISE * share)
    draw = lambda edges, size: np.minimum(np.searchsorted(edges, random.random(size)), len(edges) - 1)
    for step in range(STEPS):
        row = draw(ends, BATCH)
        before = np.stack([history[row] // CLASSES, history[row] % CLASSES])
        seen = np.concatenate([target[row][:, None], np.tile(draw(noise_ends, NOISE), (BATCH, 1))], axis=1)
        hidden = (c[:, None] * q[before]).sum(axis=0)
        true = 1 / (1 + np.exp(-(np.einsum("bd,bd->b", hidden, r[seen[:, 0]]) + b[seen[:, 0]] - offset[seen[:, 0]])))
        false = 1 / (1 + np.exp(-(hidden @ r[seen[0, 1:]].T + b[seen[0, 1:]] - offset[seen[0, 1:]])))
        error = np.zeros((BATCH, CLASSES))
        np.add.at(error, (slice(None), seen[0, 1:]), -false)
        error[np.arange(BATCH), seen[:, 0]] += 1 - true
        to_hidden = error @ r
        to_q = np.zeros_like(q)
        for i in range(CONTEXT):
            at = np.zeros((CLASSES, BATCH), np.float32)
            at[before[i], np.arange(BATCH)] = 1
            to_q += at @ (to_hidden * c[i])
        slopes = [to_q, error.T @ hidden, np.stack([(to_hidden * q[before[i]]).sum(axis=0) for i in range(CONTEXT)]), error.sum(axis=0)]
        for value, square, slope in zip(values, squares, slopes):
            slope /= BATCH
            square += slope**2
            value += RATE * (1 - step / STEPS) * slope / np.sqrt(square)
    contexts = np.arange(CLASSES**CONTEXT)
    scores = (c[0] * q[contexts // CLASSES] + c[1] * q[contexts % CLASSES]) @ r.T + b
    top = scores.max(axis=1, keepdims=True)
    return ((scores - top - np.log(np.exp(scores - top).sum(axis=1, keepdims=True))) / np.log(10)).astype(np.float32).ravel()


@dataclass
class Model:
    """`own`: classes of the most frequent words. `frequent`: log10 of one
    more than the count of each frequent word. `logp`: of packed grams.
    `within`: log10 of the total that a word's count is divided by, per class.
    """

    own: dict[bytes, int]
    frequent: dict[bytes, float]
    logp: np.ndarray
    within: np.ndarray
    tokens: int
    distinct: int


def fit(docs: DataFrame, text: str = "text") -> tuple[Model, DataFrame]:
    """The model of all texts, and the table of their word counts."""
    counts = stored(count_words(docs, text), "word-counts")
    total = counts.agg(F.sum("n").alias("tokens"), F.count("*").alias("distinct")).first()
    tokens, distinct = total["tokens"] or 0, total["distinct"]
    frequent = {bytes(r["word"]): r["n"] for r in counts.where(F.col("n") >= max(1.0, tokens * FREQUENT_SHARE)).toLocalIterator()}
    best = sorted(frequent.keys() - {END}, key=lambda w: (-frequent[w], w))[: CLASSES - SHARED - 1]
    own = {END: CLASSES - 1} | {word: SHARED + i for i, word in enumerate(best)}
    letters = F.when(F.octet_length("word") > 3, F.expr("substring(word, -3)")).otherwise(F.col("word"))
    rest = counts.where(~F.col("word").isin([bytearray(w) for w in own])).groupBy((F.crc32(letters) % SHARED).alias("class"))
    within = np.zeros(CLASSES)
    within[:SHARED] = 0.0
    for row in rest.agg((F.sum("n") + F.count("*")).alias("n")).collect():
        within[row["class"]] = np.log10(row["n"] + 1)
    grams = count_neighbours(docs, own, text).toArrow()
    logp = train(grams.column("gram").to_numpy().astype(np.int64), grams.column("n").to_numpy()) if len(grams) else np.full(CLASSES ** (CONTEXT + 1), -np.log10(CLASSES))
    return Model(own, {w: float(np.log10(n + 1)) for w, n in frequent.items()}, logp, within, tokens, distinct), counts


def score(docs: DataFrame, model: Model, counts: DataFrame, text: str = "text") -> DataFrame:
    """The columns of `docs` without the text, with n_tokens, n_known,
    base_score (by counts alone), and score."""
    held = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<n_tokens:long,n_known:long,base:double,score:double,rare:array<binary>>")
    def partly(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own, frequent, classes = held.value.own, held.value.frequent, Classes(held.value.own)
        for batch in texts:
            rows = []
            for value in batch.cast(pa.binary()).to_pylist():
                tokens = words(value)
                of = classes.of(tokens)
                known = [x for x in map(frequent.get, tokens) if x is not None]
                alone = sum(frequent[w] for w in tokens if w in own)
                counted = sum(known)
                likely = held.value.logp[neighbours(of)].sum(dtype=np.float64) - held.value.within[of].sum()
                rare = [w for w in tokens if w not in frequent] if len(known) < len(tokens) else []
                rows.append((len(tokens), len(known), counted, likely + counted - alone, rare))
            columns = [pa.array(x, t) for x, t in zip(zip(*rows) if rows else [[]] * 5, (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.binary())))]
            yield pa.StructArray.from_arrays(columns, ["n_tokens", "n_known", "base", "score", "rare"])

    rest = [c for c in docs.columns if c != text]
    part = docs.select(F.struct(*rest).alias("row"), partly(F.col(text).cast("string")).alias("part"), F.monotonically_increasing_id().alias("at"))
    part = stored(part, "scores")
    rare = part.select("at", F.explode("part.rare").alias("word")).groupBy("at", "word").agg(F.count("*").alias("times"))
    joined = rare.join(counts, "word").groupBy("at").agg(
        F.sum("times").alias("more"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("counted"))
    more = lambda column: F.coalesce(F.col(column), F.lit(0))
    return part.join(joined, "at", "left").select(
        "row.*",
        "part.n_tokens",
        (F.col("part.n_known") + more("more")).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("part.base") + more("counted") - F.col("part.n_tokens") * float(np.log10(model.tokens + model.distinct + 1))).alias("base_score"),
        (F.col("part.score") + more("counted")).alias("score"),
    )


def held_out(doc_id: str = "doc_id", parts: int = 7, part: int = 2) -> Column:
    """Whether a document is kept out of the training text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == part, F.lit(False))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all stored documents by a model of six sevenths of them."""
    docs = documents(spark, data_dir).select("doc_id", "text", held_out().alias("held_out"))
    model, counts = fit(docs.where(~F.col("held_out")))
    return score(docs, model, counts)
