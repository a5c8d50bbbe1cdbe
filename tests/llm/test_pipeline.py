"""The corpus pipeline over a small table."""

import random

import pytest

import corpus_pipeline


def test_stages_filter_mask_and_pack(spark, tmp_path):
    rng = random.Random(1)
    words = [a + b for a in ("ri", "mo", "sta", "fle", "bru") for b in ("ver", "unt", "ne", "ld", "sh", "and")]
    prose = [" ".join(rng.choices(words, k=150)) for _ in range(60)]
    key = "24be64439e3e49cf46b2d7c90f3602a3d0b907ff"  # invented
    texts = [*prose, prose[0], prose[1] + " end", "too short", None, " ".join(rng.choices(words, k=900)) + f' token = "{key}"']
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, stage(spark, docs, str(tmp_path)).cache()
        assert docs.columns == columns
    left = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert set(left) == {*range(60), 64} and key not in left[64]
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in packed} == set(left)


@pytest.mark.parametrize("number", range(3))
def test_stages_take_odd_rows(spark, odd_documents, no_documents, number, tmp_path):
    stage = corpus_pipeline.STAGES[number][1]
    rows = [tuple(r) for r in stage(spark, odd_documents, str(tmp_path)).collect()]
    given = {r["doc_id"]: tuple(r) for r in odd_documents.collect()}
    # The documents' own columns come back as they were.
    assert all(r == given[r[0]] for r in rows) and len(rows) == (12 if number == 2 else len(set(rows)))
    assert stage(spark, no_documents, str(tmp_path)).count() == 0


def test_different_texts_with_one_id_stay(spark, tmp_path):
    texts = [" ".join(random.Random(i).choices("abcdefghijklmnop", k=60)) for i in range(3)]
    rows = [(5, texts[0]), (5, texts[1]), (None, texts[2]), (7, texts[2]), (5, texts[0])]
    left = corpus_pipeline.near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path)).collect()
    assert sorted(map(tuple, left)) == sorted([(5, texts[0]), (5, texts[1]), (7, texts[2])])
