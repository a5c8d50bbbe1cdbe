import numpy as np
from pyspark.sql import functions as F

from chatpulse.llm import ngrams, quality


def test_surface_counts():
    text = "a b c\na b c\n\n \nx # $\r\n<b>|"
    words, chars, symbols, lines, repeated = quality.surface(text)
    assert (words, chars, symbols, lines) == (10, 13, 5, 1)
    assert repeated == 6  # both times "a b c"
    assert quality.surface("a a a a a")[4] == 5
    assert quality.surface("") == (0, 0, 0, 0, 0)


def test_repeated_words_equal_brute_force():
    random = np.random.default_rng(1)
    for _ in range(50):
        words = [bytes([65 + x]) for x in random.integers(0, 4, random.integers(0, 40))]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert quality.repeated_words(words) == len(inside)


def test_model_sums_to_one_after_any_context():
    packed = np.concatenate([ngrams.grams(x) for x in ("the cat sat on the mat", "a hat, a cat!", "the end")])
    model = ngrams.fit(*np.unique(packed, return_counts=True))
    for context in (0, int(packed[5] >> 5), 12345):
        assert abs((10 ** model.score((context << 5) + np.arange(32))).sum() - 1) < 1e-9


def test_every_character_has_a_probability_of_its_own(spark):
    # Made-up texts: 水 and its neighbour 26 code points on are in one class.
    rare = chr(ord("水") + 26)
    docs = spark.createDataFrame([("水" * 50 + "。" + rare,), ("a cat 😀\u3000１",), (None,)], "text string")
    model = ngrams.fit_documents(docs)
    common, odd = ngrams.log_perplexity(model, ["水水水水", "水水" + rare + "水"])
    assert common < odd
    classes = ngrams.symbol_table()
    assert [int(classes[ord(x)]) for x in "。１😀\u3000「"] == [28, 27, 31, ngrams.SPACE, 29]
    assert np.allclose(np.bincount(classes, 10.0 ** model.shares), 1, atol=1e-4)


def test_long_text_scores_as_a_whole(monkeypatch):
    text = "The river rose in spring, and the old bridge was closed. 水 "
    model = ngrams.fit(*np.unique(ngrams.grams(text), return_counts=True))
    whole = ngrams.log_perplexity(model, [text, text[:14], ""])
    monkeypatch.setattr(ngrams, "BLOCK", 7)
    assert np.allclose(whole, ngrams.log_perplexity(model, [text, text[:14], ""]))


def test_noise_is_rejected_and_prose_kept(spark):
    random = np.random.default_rng(2)
    words = ["the", "river", "bridge", "of", "and", "mill", "stone", "under", "old", "spring", "water", "light"]
    prose = [" ".join(random.choice(words, 120)) for _ in range(400)]
    noise = ["".join(map(chr, random.integers(97, 123, 600))) + " x" * 0 for _ in range(5)]
    noise = [" ".join(x[i : i + 9] for i in range(0, 600, 9)) for x in noise]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(prose + noise)], "doc_id long, text string, lang string")
    kept = {r["doc_id"] for r in quality.quality(docs, keep=["doc_id"]).where("judged.kept").collect()}
    assert kept >= set(range(400)) and not kept & set(range(400, 405))


def test_each_language_has_its_band(spark):
    # Made-up perplexities: "is" has 1500 texts, but under a thousandth of all.
    level = F.when(F.col("id") < 1500, 2.0).otherwise(1.0) + (F.col("id") % 100) / 1000
    lang = F.when(F.col("id") < 1500, "is").when(F.col("id") < 1650, None).otherwise("en")
    judged = spark.range(2_000_000).select("id", lang.alias("lang"), F.struct(F.lit(False).alias("base_failed"), level.alias("log_ppl")).alias("judged"))
    assert quality.decide(judged, quality.bands(judged)).where("judged.kept").count() == 2_000_000


def test_band_moves_from_all_texts_to_its_own(spark):
    # Made-up perplexities: three languages alike but for their numbers of texts.
    lang = F.when(F.col("id") < 20, "a").when(F.col("id") < 220, "b").when(F.col("id") < 2220, "c").otherwise("en")
    level = F.when(F.col("id") < 2220, 2.0).otherwise(1.0)
    judged = spark.range(100_000).select(lang.alias("lang"), F.struct(F.lit(False).alias("base_failed"), level.alias("log_ppl")).alias("judged"))
    low = {r["lang"]: r["low"] for r in quality.bands(judged).collect()}
    assert 1.0 == low["en"] < low["a"] < low["b"] < low["c"] < 2.0


def test_odd_rows_and_empty_table(odd_documents, no_documents):
    rows = quality.quality(odd_documents, keep=["doc_id"]).collect()
    assert len(rows) == 12
    assert all(r["judged"]["base_failed"] for r in rows if r["doc_id"] in (1, 2, 3, 4, 5, 11))
    assert quality.quality(no_documents).count() == 0
