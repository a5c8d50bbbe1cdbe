"""Language prediction: subwords by a plain loop, held-out accuracy, odd rows."""

import numpy as np
import pytest

from chatpulse.llm import languages as L
from chatpulse.llm.tables import documents
from pyspark.sql import functions as F
from support import data_dir


def plain_subwords(text: str) -> int:
    """Number of subwords of a text, counted word by word."""
    words = text.encode().translate(L.LETTERS).split()
    edged = [b" " + w + b" " for w in words]
    return sum(max(0, len(w) - n + 1) for w in edged for n in L.LENGTHS)


@pytest.mark.parametrize("block", [5, 1 << 16])
def test_subwords_stay_inside_words(monkeypatch, block):
    monkeypatch.setattr(L, "BLOCK", block)
    texts = ["One, two x", "", "  ", "été 漢字!", "a" * 40, "b"]
    counts = np.zeros(len(texts), int)
    for bucket, owner in L.blocks([t.encode() for t in texts]):
        np.add.at(counts, owner[bucket > 0], 1)
    assert counts.tolist() == [plain_subwords(t) for t in texts]


def test_held_out_accuracy_and_calibration(spark):
    docs = documents(spark, data_dir("sf0.01"))
    model = L.fit(docs.where(~L.held_out()), sample=400)
    found = L.identify(docs.where(L.held_out()), model).join(docs.select("doc_id", "lang"), "doc_id")
    right, score, rows = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.avg("score"), F.count("*")).first()
    assert rows > 200 and right > 0.97 and abs(right - score) < 0.05


def test_odd_rows_and_nothing_to_learn(spark, odd_documents, no_documents):
    model = L.fit(documents(spark, data_dir("sf0.001")), sample=100)
    rows = L.identify(odd_documents, model).collect()
    assert len(rows) == 12 and rows[0].asDict().keys() == {"doc_id", "lang_pred", "score", "trusted"}
    assert {r["doc_id"] for r in rows if r["lang_pred"] == "und"} == {1, 2, 3}
    assert all(0 <= r["score"] <= 1 for r in rows)
    assert L.identify(no_documents, model).count() == 0
    nothing = L.fit(no_documents)
    assert {r["lang_pred"] for r in L.identify(odd_documents, nothing).collect()} == {"und"}
