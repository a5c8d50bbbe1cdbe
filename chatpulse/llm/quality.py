"""Quality rules: surface rules, then perplexity bands per language.

A text is rejected if it is short or repeats itself, or if a character
n-gram model of the whole corpus finds it far more or far less predictable
than the other texts of its language. Very low perplexity means boilerplate
or repetition, very high perplexity means noise.

Nulls: a null text is empty, and so has no word and is rejected. A null
language is a language of its own. Repeated rows are judged alike. On an
empty table there is nothing to judge, and the result is empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.llm import ngrams
from chatpulse.llm.tables import documents, stored

MIN_WORDS = 50
MAX_REPEATED = 0.5
#: Width of a band beyond the quartiles, in interquartile ranges.
SPREAD = 4.0
#: The quartiles of all documents count in each language as those of so many
#: further documents, so a rare language's band moves to its own as it grows.
PRIOR_DOCUMENTS = 50
#: Odd multipliers that mix the hashes of neighbouring words.
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)

VERDICT = pa.struct([
    ("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()), ("n_dup_lines", pa.int64()),
    ("n_repeat_words", pa.int64()), ("base_failed", pa.bool_()), ("log_ppl", pa.float64()),
])
VERDICT_SQL = ("struct<n_words:long,word_chars:long,n_symbols:long,n_dup_lines:long,n_repeat_words:long,"
               "base_failed:boolean,log_ppl:double>")


def repeated_words(words: list[bytes]) -> int:
    """Words in three-word windows that occur twice or more in the text.
    Windows are compared by a 64-bit hash of their three words."""
    if len(words) < 4:
        return 0
    h = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = (h[:-2] * MIX[0] + h[1:-1]) * MIX[1] + h[2:]
    ordered = np.sort(windows)
    repeated = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(repeated):
        return 0
    inside = np.zeros(len(h) + 2, bool)
    inside[2:-2] = np.isin(windows, repeated)
    return int((inside[2:] | inside[1:-1] | inside[:-2]).sum())


def surface(text: str) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines, repeated words."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [x for x in data.split(b"\n") if x.strip()]
    return (
        len(words),
        len(text) - sum(map(text.count, " \t\n\x0b\x0c\r")),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def judge(docs: DataFrame, model: ngrams.NgramModel, text: str = "text", into: str = "judged") -> DataFrame:
    """`docs` with a struct column of the text's counts, the verdict of the
    surface rules, and its log10 perplexity per symbol."""
    held = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(VERDICT_SQL)
    def judged(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            values = [x or "" for x in batch.to_pylist()]
            counts = np.array([surface(x) for x in values], np.int64).reshape(-1, 5)
            failed = (counts[:, 0] < MIN_WORDS) | (counts[:, 4] > MAX_REPEATED * counts[:, 0])
            columns = [*counts.T, failed, ngrams.log_perplexity(held.value, values)]
            yield pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(VERDICT))

    return docs.withColumn(into, judged(F.col(text).cast("string")))


def bands(judged: DataFrame, lang: str = "lang", into: str = "judged") -> DataFrame:
    """(lang, low, high): the perplexity band of each language, from the
    quartiles of its texts that pass the surface rules and, the fewer these
    are, of all such texts. Rounded values keep the exact quartiles' state small."""
    good = judged.where(~F.col(f"{into}.base_failed")).select(F.col(lang).alias("lang"), F.round(f"{into}.log_ppl", 4).alias("x"))
    quartiles = F.percentile("x", [0.25, 0.75])
    own = good.groupBy("lang").agg(F.count("*").alias("n"), quartiles.alias("own"))
    both = own.crossJoin(F.broadcast(good.agg(quartiles.alias("all"))))
    mixed = lambda i: (F.col("n") * F.col("own")[i] + PRIOR_DOCUMENTS * F.col("all")[i]) / (F.col("n") + PRIOR_DOCUMENTS)
    width = (F.col("q3") - F.col("q1")) * SPREAD
    return both.select("lang", mixed(0).alias("q1"), mixed(1).alias("q3")).select("lang", (F.col("q1") - width).alias("low"), (F.col("q3") + width).alias("high"))


def decide(judged: DataFrame, limits: DataFrame, lang: str = "lang", into: str = "judged") -> DataFrame:
    """`judged` with `kept` added to its struct column. The bands are stored
    first, so the join knows their size and sends them to the documents."""
    edges = stored(limits.select(F.col("lang").alias("_band_lang"), F.col("low").alias("_low"), F.col("high").alias("_high")), "bands")
    within = F.col(f"{into}.log_ppl").between(F.col("_low"), F.col("_high"))
    verdict = F.col(into).withField("kept", ~F.col(f"{into}.base_failed") & within)
    return judged.join(edges, F.col(lang).eqNullSafe(F.col("_band_lang")), "left").withColumn(into, verdict).select(*judged.columns)


def quality(docs: DataFrame, text: str = "text", lang: str = "lang", keep: list[str] | None = None,
            into: str = "judged") -> DataFrame:
    """The columns `keep` of `docs` (default: all) with a struct column: the
    counts, base_failed, log_ppl, and kept."""
    judged = judge(docs, ngrams.fit_documents(docs, text), text, into)
    judged = stored(judged if keep is None else judged.select(*dict.fromkeys([*keep, lang]), into), "quality")
    return decide(judged, bands(judged, lang, into), lang, into)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every stored document."""
    return quality(documents(spark, data_dir), keep=["doc_id"]).select("doc_id", "judged.*")
