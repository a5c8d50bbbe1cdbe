"""Language of a text, from averaged embeddings of its subwords.

Subwords are the runs of two to four bytes inside a word, its edges included.
Each is hashed to an embedding; the average over the whole text goes through a
linear softmax. Embeddings and softmax are trained together by stochastic
gradient descent on a bounded sample of labelled texts. Part of the sample is
held back to calibrate the scores and to find the score from which a
prediction is trusted.

A text that is null or has no letter gets `und` with score 0, and so does every
text if there was nothing to learn from. Rows without a language teach nothing.
Repeated rows are judged alike. An empty table gives no rows. Of the documents'
columns only the id is returned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatpulse.llm.tables import documents, stored

UNKNOWN = "und"
LENGTHS = (2, 3, 4)
BUCKET_BITS = 16
DIMENSIONS = 8
#: Labelled texts that a model is fitted on, dealt evenly to the languages.
SAMPLE = 3000
EPOCHS = 8
RATE = 1.0
#: One text in so many is held back for calibration.
HELD_BACK = 4
#: Share of right predictions wanted among the trusted ones.
TRUSTED = 0.99
#: Bytes handled at a time.
BLOCK = 1 << 16
SPACE = 32
#: Lower-cases A-Z and makes every other character below 128 a space.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else SPACE for c in range(256))


def blocks(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The subwords of many texts as (bucket, text) arrays of bounded size.
    Bucket 0 stands for no subword."""
    joined = np.frombuffer(b" " + b"  ".join(texts).translate(LETTERS) + b" " * max(LENGTHS), np.uint8)
    starts = np.cumsum([0, *(len(t) + 2 for t in texts)])[:-1]
    for at in range(0, len(joined) - max(LENGTHS), BLOCK):
        part = joined[at : at + BLOCK + max(LENGTHS) - 1]
        size = min(BLOCK, len(joined) - max(LENGTHS) - at)
        space, wide = part == SPACE, part.astype(np.uint32)
        owner = np.searchsorted(starts, np.arange(at, at + size), "right") - 1
        code = wide[:size]
        for n in range(2, max(LENGTHS) + 1):
            code = code | wide[n - 1 : n - 1 + size] << 8 * (n - 1)
            if n in LENGTHS:
                bucket = (code * np.uint32(0x9E3779B1) + np.uint32(n * 0x85EBCA6B & 0xFFFFFFFF)) >> np.uint32(32 - BUCKET_BITS)
                bucket = np.maximum(bucket, 1)
                inner = space[1:1 + size] if n == 2 else np.logical_or.reduce([space[i : i + size] for i in range(1, n - 1)])
                bucket[inner & space[:size] if n == 2 else inner] = 0
                yield bucket, owner


@dataclass
class LanguageModel:
    languages: list[str]
    embeddings: np.ndarray  # a last column of ones counts the subwords
    weights: np.ndarray
    bias: np.ndarray
    sharpness: float = 1.0
    trusted_from: float = 0.0

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Probability of each language for each text."""
        sums = np.zeros((len(texts), self.embeddings.shape[1]))
        for bucket, owner in blocks(texts):
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            sums[owner[first]] += np.add.reduceat(self.embeddings[bucket], first, axis=0)
        average = sums[:, :-1] / np.maximum(sums[:, -1:], 1)
        return softmax((average @ self.weights + self.bias) * self.sharpness)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(texts: list[tuple[np.ndarray, np.ndarray]], languages: list[str], seed: int = 7) -> LanguageModel:
    """Fits a model to texts given as (buckets, their shares of the text)."""
    random = np.random.default_rng(seed)
    names = sorted(set(languages))
    labels = np.searchsorted(names, languages)
    held = np.zeros(len(texts), bool)
    held[random.permutation(len(texts))[: len(texts) // HELD_BACK]] = True
    vectors = random.uniform(-0.5, 0.5, (1 << BUCKET_BITS, DIMENSIONS))
    weights, bias = np.zeros((DIMENSIONS, len(names))), np.zeros(len(names))
    order = np.flatnonzero(~held)
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        for i in random.permutation(order):
            buckets, shares = texts[i]
            average = shares @ vectors[buckets]
            error = softmax(average @ weights + bias)
            error[labels[i]] -= 1
            back = weights @ error
            weights -= rate * np.outer(average, error)
            bias -= rate * 0.1 * error
            vectors[buckets] -= rate * len(buckets) * np.outer(shares, back) * 0.1
    vectors[0] = 0
    counted = np.append(vectors, np.ones((len(vectors), 1)), axis=1)
    counted[0] = 0
    model = LanguageModel(names, counted.astype(np.float32), weights, bias)
    if held.any():
        raw = np.array([s @ vectors[b] for b, s in (texts[i] for i in np.flatnonzero(held))]) @ weights + bias
        calibrate(model, raw, labels[held])
    return model


def calibrate(model: LanguageModel, raw: np.ndarray, labels: np.ndarray) -> None:
    """Sets the sharpness with the best likelihood on texts that were not
    learned from, and the lowest score from which enough predictions are right."""
    loss = lambda k: -np.log(softmax(raw * k)[np.arange(len(raw)), labels] + 1e-12).mean()
    model.sharpness = min(np.geomspace(0.05, 20, 61), key=loss)
    found = softmax(raw * model.sharpness)
    best = np.argsort(-found.max(axis=1))
    right = np.cumsum(found.argmax(axis=1)[best] == labels[best]) / np.arange(1, len(best) + 1)
    enough = np.flatnonzero(right >= TRUSTED)
    model.trusted_from = float(found.max(axis=1)[best[enough[-1]]]) if len(enough) else 1.0


@F.arrow_udf(T.StructType([T.StructField("buckets", T.ArrayType(T.IntegerType())), T.StructField("shares", T.ArrayType(T.FloatType()))]))
def subwords(texts: pa.Array) -> pa.Array:
    rows = []
    for text in texts.cast(pa.binary()).to_pylist():
        counts = np.zeros(1 << BUCKET_BITS, np.int64)
        for bucket, _ in blocks([text]):
            counts += np.bincount(bucket, minlength=len(counts))
        counts[0] = 0
        used = np.flatnonzero(counts)
        rows.append({"buckets": used, "shares": counts[used] / max(1, counts.sum())})
    return pa.array(rows, pa.struct([("buckets", pa.list_(pa.int32())), ("shares", pa.list_(pa.float32()))]))


def fit(labelled: DataFrame, lang: str = "lang", text: str = "text", order: str = "doc_id", sample: int = SAMPLE) -> LanguageModel:
    """A model from at most `sample` of the labelled texts, the same number of
    each language where there are enough, chosen by a hash of the column `order`."""
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text"), F.xxhash64(F.col(order), F.col(text)).alias("at"))
    rows = rows.where("lang is not null and text rlike '\\\\p{L}'")
    sizes = stored(rows.groupBy("lang").agg(F.count("*").alias("size")), "language-sizes")
    each = -(-sample // max(1, sizes.count()))
    # Only about twice the wanted texts of a language are put in order.
    chance = F.shiftrightunsigned("at", 11) / F.lit(float(1 << 53))
    few = rows.join(sizes, "lang").where(chance * F.col("size") <= 2 * each + 20)
    dealt = few.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("at"))).where(F.col("place") <= each)
    chosen = dealt.select("lang", subwords("text").alias("s")).select("lang", "s.buckets", "s.shares").toArrow()
    texts = [(b.values.to_numpy(), s.values.to_numpy()) for b, s in zip(chosen["buckets"], chosen["shares"])]
    if not texts:
        return LanguageModel([], np.zeros((1 << BUCKET_BITS, DIMENSIONS + 1), np.float32), np.zeros((DIMENSIONS, 0)), np.zeros(0))
    return train(texts, chosen["lang"].to_pylist())


def identify(docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, lang_pred, score, trusted): the likeliest language of each whole
    text, its calibrated probability, and whether that is high enough to rely on."""
    held = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred:string,score:double,trusted:boolean>")
    def predicted(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            model = held.value
            values = [x or "" for x in batch.to_pylist()]
            lettered = np.array([bool(model.languages) and any(map(str.isalpha, x)) for x in values], bool)
            names, score = np.full(len(values), UNKNOWN, object), np.zeros(len(values))
            if lettered.any():
                found = model.scores([x.encode("utf-8", "surrogatepass") for x, yes in zip(values, lettered) if yes])
                names[lettered] = np.array(model.languages, object)[found.argmax(axis=1)]
                score[lettered] = found.max(axis=1)
            trusted = lettered & (score >= model.trusted_from)
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(score), pa.array(trusted)], ["lang_pred", "score", "trusted"])

    return docs.select(doc_id, predicted(F.col(text).cast("string")).alias("found")).select(doc_id, "found.*")


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the documents, which no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every stored document, by a model of three quarters of them."""
    docs = documents(spark, data_dir)
    found = identify(docs, fit(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "trusted")
