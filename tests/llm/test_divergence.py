"""The audit against a plain computation of its definition."""

import re
from collections import Counter, defaultdict

import pytest

from chatpulse.llm.divergence import divergence, terms


def plain_audit(rows, min_documents, top):
    found = [[re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", t or "")] for _, _, t in rows]
    docs, counts = defaultdict(Counter), defaultdict(Counter)
    for (lang, source, _), words in zip(rows, found):
        docs[lang or ""].update(set(words))
        counts[lang or "", source or ""].update(words)
    result = set()
    for lang in docs:
        kept = sorted(w for w, n in docs[lang].items() if n >= min_documents)
        whole = sum((c for (l, _), c in counts.items() if l == lang), Counter())
        share = lambda c, w: 1 + 1000000000 * (c[w] + 2) // (sum(c[x] for x in kept) + 2 * len(kept))
        f = lambda p, q: (p - q) ** 2 // (p + q)
        mine = {s: c for (l, s), c in counts.items() if l == lang}
        for source, c in mine.items():
            pair = [(-sum(f(share(c, w), share(d, w)) for w in kept), other) for other, d in mine.items() if other != source]
            term = [(-f(share(c, w), share(whole, w)), w) for w in kept if c[w] and share(c, w) > share(whole, w)]
            for part, items in (("pair", sorted(pair)), ("term", sorted(term, key=lambda x: (x[0], x[1].encode()))[:top])):
                result |= {(lang, source, part, item, -v, i + 1) for i, (v, item) in enumerate(items)}
    return result


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: three sources with words of their own, ties, and odd rows."""
    words = [f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(60)] + ["Été", "漢字", "ÀB"]
    rows = [(["en", "fr"][i % 2], f"s{i * i % 3}", " ".join(words[(i * j + j * j) % (20 + 20 * (i % 3))].upper() if j % 4 else words[60 + i % 3] for j in range(30)) + "_x1y") for i in range(90)]
    return rows + [(None, None, "word"), ("en", "silent", None), ("en", "s0", ""), ("de", "a", "x"), ("de", "b", "y")] + rows[:3]


@pytest.mark.parametrize("bits", [64, 4])
def test_audit_equals_definition(spark, rows, bits):
    """With 4 bits nearly every digest is shared by several terms."""
    docs = spark.createDataFrame(rows, "lang string, source string, text string").repartition(4)
    got = divergence(docs, min_documents=5, top=4, digest_bits=bits).collect()
    want = plain_audit(rows, 5, 4)
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_long_text_is_cut_between_terms(monkeypatch):
    monkeypatch.setattr("chatpulse.llm.divergence.BLOCK", 7)
    assert sum(terms(b"one twothree4four,fiveSIX"), []) == [b"one", b"twothree", b"four", b"fivesix"]


def test_odd_rows_and_empty_table(odd_documents, no_documents):
    rows = divergence(odd_documents).collect()
    assert rows == []  # one source a language, no term in ten documents
    assert divergence(no_documents).count() == 0
