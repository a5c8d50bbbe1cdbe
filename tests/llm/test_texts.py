"""Tokens, packing, secrets, surrogates, scores and fingerprints of texts."""

import collections
import os
import random
import re
import time
from array import array

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chatpulse.llm import bilinear, bpe, fingerprints, packing, secrets, surrogates
from chatpulse.llm.tokenizing import RunEncoder, read_definition


def random_texts(count):
    rng = random.Random(1)
    letters = "aaabbbtheinger  \n\t'sllde0123ÉéßΣ漢字\x1c\x85\xa0 ́👍🏽-_=/"
    return ["".join(rng.choices(letters, k=rng.randint(0, 60))) for _ in range(count)] + ["a" * 3000, "ab" * 999, "x <|endoftext|>y"]


def test_ids_equal_the_tokenizers(tokenizer_dir, odd_rows):
    texts = random_texts(1500) + [t or "" for _, t in odd_rows]
    library = Tokenizer.from_file(os.path.join(tokenizer_dir, bpe.TOKENIZER))
    mine = bpe.TextEncoder(read_definition(bpe.TOKENIZER))
    for text in texts:
        ids = mine.encode(text)
        assert array("I", ids).tolist() == library.encode(text, add_special_tokens=False).ids
        assert mine.decode(ids) == text
    library = Tokenizer.from_file(os.path.join(tokenizer_dir, packing.TOKENIZER))
    runs = RunEncoder(read_definition(packing.TOKENIZER))
    for text in texts:
        assert array("I", runs.encode(text.encode())).tolist() == library.encode(text, add_special_tokens=False).ids


def joined_step_by_step(word, merges):
    """The plain rule: carry out each merge in turn, from the left."""
    parts = list(word)
    for left, right in merges:
        at = 0
        while at < len(parts) - 1:
            if (parts[at], parts[at + 1]) == (left, right):
                parts[at : at + 2] = [left + right]
            at += 1
    return parts


@pytest.mark.parametrize("seed", range(40))
def test_automaton_joins_like_the_merges(seed):
    rng = random.Random(seed)
    tokens, merges = ["a", "b", "c"][: rng.choice([1, 2, 3])], []
    for _ in range(25):
        left, right = rng.choice(tokens), rng.choice(tokens)
        if left + right not in tokens and len(left + right) < 12:
            merges.append((left, right))
            tokens.append(left + right)
    automaton = bpe.Automaton({token: i for i, token in enumerate(tokens)}, merges)
    for _ in range(200):
        word = "".join(rng.choices([t for t in tokens if len(t) == 1], k=rng.randint(1, 30)))
        assert [tokens[i] for i in automaton.encode(word.encode())] == joined_step_by_step(word, merges)


def test_odd_rows_are_encoded(odd_documents, no_documents):
    definition = read_definition(bpe.TOKENIZER)
    coded = bpe.encode_and_decode(odd_documents, definition)
    assert coded.where(F.coalesce("text", F.lit("")) != F.col("encoded.decoded")).count() == 0 and coded.count() == 12
    assert bpe.encode_and_decode(no_documents, definition).count() == 0


@pytest.mark.parametrize("seed", range(30))
def test_plan_fills_without_gap_or_overlap(seed):
    rng = random.Random(seed)
    capacity = rng.choice([12, 100, 2048])
    sizes = [min(capacity, max(1, int(rng.expovariate(3 / capacity)))) for _ in range(rng.choice([0, 1, 5, 3000]))]
    counts = collections.Counter(sizes)
    plan = packing.plan(counts, capacity)
    filled = collections.defaultdict(list)
    for size, n in counts.items():
        for sequence, offset in zip(*(x.tolist() for x in plan.place(np.full(n, size), np.arange(n)))):
            filled[sequence].append((offset, size))
    assert len(filled) == plan.n_sequences <= sum(sizes) / capacity * 1.03 + 2
    for places in filled.values():
        at = 0
        for offset, size in sorted(places):
            assert offset == at
            at += size
        assert at <= capacity


def test_large_pieces_go_in_pairs():
    assert packing.plan({60: 3, 40: 3, 50: 2}, 100).n_sequences == 4


def test_odd_rows_are_packed(odd_documents, no_documents):
    definition = read_definition(packing.TOKENIZER)
    rows = packing.pack_documents(odd_documents, definition).collect()
    assert len({(r["sequence_id"], r["offset"]) for r in rows}) == len(rows)
    lengths = collections.Counter()
    for r in rows:
        lengths[r["doc_id"]] += r["length"]
    assert lengths[1] == lengths[2] == lengths[3] == 1 and lengths[5] > packing.CAPACITY and None in lengths
    assert packing.pack_documents(no_documents, definition).count() == 0


def test_forest_tells_held_out_findings_apart():
    model = secrets.train()
    rows = secrets.made_up_findings(1000, seed=99)
    scores = model.predict(np.array([secrets.features(*r[:3]) for r in rows]))
    assert np.mean((scores >= secrets.LIKELY) == np.array([r[3] for r in rows])) > 0.98


def test_secrets_are_masked_and_look_alikes_kept(spark, odd_documents, no_documents):
    # Invented credentials and look-alikes.
    secret, commit = "24be64439e3e49cf46b2d7c90f3602a3d0b907ff", "commit 1e5ab0a7cc31d9e2f5b1c6d37a90b1cc4fd2a6e8"
    docs = spark.createDataFrame([(1, f'x token = "{secret}" y'), (2, f"see {commit} or order 4785380592391139")], "doc_id long, text string")
    model = secrets.train()
    masked = {r["doc_id"]: r["scan"]["masked"] for r in secrets.scan(docs, model).collect()}
    assert masked == {1: f'x token = "{secrets.MASK}" y', 2: f"see {commit} or order 4785380592391139"}
    assert secrets.scan(odd_documents, model, into="found").where("found.masked <> coalesce(text, '')").count() == 0
    assert secrets.scan(no_documents, model).count() == 0


def test_secrets_are_found_in_text(spark):
    # Invented credentials and look-alikes, placed in the text around them.
    rows = secrets.made_up_findings(1000, seed=99)
    rows += [("Tr0ub4dor&3", 'password = "', '"', 1), ("hunter2pw!", '"password": "', '"', 1), ("kQz!vRw#TbXp", "pwd=", "\n", 1)]
    docs = spark.createDataFrame([(i, b + v + a) for i, (v, b, a, _) in enumerate(rows)], "doc_id long, text string")
    masked = {r["doc_id"]: r["scan"]["masked"] for r in secrets.scan(docs, secrets.train()).collect()}
    hidden = [v not in masked[i] for i, (v, _, _, _) in enumerate(rows)]
    assert np.mean([h == bool(r[3]) for h, r in zip(hidden, rows)]) > 0.98 and all(hidden[-3:])


def test_assigned_values_in_long_and_odd_texts():
    values = lambda text: [text[a:b] for a, b in secrets.assigned(text)]
    assert values('key: abcdefgh: "quoted==1" x=short, y=longer_one==; is this_value).') == ["abcdefgh", "quoted==1", "longer_one==", "this_value"]
    started = time.monotonic()
    for mark in (":", "=", ": ", "=a", ":'", "eyJ.", "is "):
        secrets.candidates(mark * (1_000_000 // len(mark)))
    assert time.monotonic() - started < 20


def test_surrogates_when_every_number_is_taken(spark):
    """All numbers of three digits are entities, so every surrogate has to grow."""
    numbers = [("phone", f"{i:03}", "") for i in range(1000)]
    found = [r["surrogate"] for r in surrogates.draw(spark.createDataFrame(numbers, "kind string, core string, tail string"), "k").collect()]
    assert len(set(found)) == len(found) == 1000 and all(x.isdigit() and len(x) > 3 for x in found)


def test_surrogates_are_consistent_distinct_and_alike(spark, odd_documents, no_documents):
    # Invented people, addresses and numbers.
    texts = [
        "Write to Mrs. Anna Lopez, anna.lopez@mail.example.com or +1 (659) 555-3949.",
        "Mrs. Lopez (ANNA.LOPEZ@mail.example.com) has card 4785 3805 9239 1139, host 10.20.30.40.",
        "Card 4785380592391139. " + " ".join(f"+1 ({i}) 555-0000" for i in range(200, 400)), None, "nobody here, 3.14",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    new = {r["doc_id"]: r["text"] for r in surrogates.replace(docs).collect()}
    first = re.fullmatch(r"Write to Mrs\. (\w+a) (\w+z), (\S+@\S+\.com) or (\+1 \(\d{3}\) \d{3}-\d{4})\.", new[0])
    second = re.fullmatch(r"Mrs\. (\w+z) \((\S+@\S+\.com)\) has card ((?:\d{4} ?){4}), host (\d+(?:\.\d+){3})\.", new[1])
    assert first and second and first[2] == second[1] != "Lopez" and first[3].lower() == second[2].lower()
    assert new[2].startswith(f"Card {second[3].replace(' ', '')}. ")
    phones = re.findall(r"\+1 \(\d{3}\) \d{3}-\d{4}", new[2])
    assert len(set(phones)) == 200 and not set(phones) & set(re.findall(r"\+1 \(\d{3}\) 555-0000", texts[2]))
    assert new[3] is None and new[4] == texts[4]
    assert surrogates.replace(odd_documents).count() == 12 and surrogates.replace(no_documents).count() == 0


def test_names_recur_and_national_numbers_are_replaced(spark):
    # Invented people and numbers.
    texts = ["Mr John Smith came. Smith said SMITH's blacksmith knew John, and Smithson.", "Dr. Juan F. Garcia de la Vega Ruiz left. Ruiz and Vega, Frau Dr. Weber.",
             "Call 555-123-4567 or 0171 5551234, 020 7946 0958, 06 12 34 56 78 or 01715551234.", "Smith in 1990-1995, 3.14, 2026-05-04, 01.02.2003 10:15."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    new = {r["doc_id"]: r["text"] for r in surrogates.replace(docs).collect()}
    first = re.fullmatch(r"Mr (\w+) (\w+) came\. (\w+) said (\w+)'s blacksmith knew (\w+), and Smithson\.", new[0])
    assert first[2] == first[3] == first[4].capitalize() != "Smith" and first[1] == first[5] != "John"
    assert not re.search("Juan|Garcia|Vega|Ruiz|Weber", new[1]) and "Frau Dr. " in new[1]
    assert re.sub(r"\d", "9", new[2]) == re.sub(r"\d", "9", texts[2])
    assert not set(re.findall(r"\d[\d -]{8,}\d", texts[2])) & set(re.findall(r"\d[\d -]{8,}\d", new[2]))
    assert new[3] == texts[3]


def test_model_beats_counts_on_held_out_texts(spark):
    rng = random.Random(3)
    sets = [[f"{c}{w}" for w in ("ka", "lo", "mi", "nu", "pe", "ra")] for c in "abcdefgh"]
    texts = [" ".join(rng.choices(rng.choice(sets), k=40)) for _ in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("held_out", bilinear.held_out())
    model, counts = bilinear.fit(docs.where("not held_out"))
    rows = bilinear.score(docs, model, counts).where("held_out").collect()
    assert len(rows) > 50 and sum(r["score"] > r["base_score"] for r in rows) > 0.95 * len(rows)
    sums = (10.0 ** model.logp.reshape(-1, bilinear.CLASSES)).sum(axis=1)
    assert np.allclose(sums, 1, atol=1e-4)


def test_base_score_equals_definition(odd_documents, no_documents, odd_rows):
    model, counts = bilinear.fit(odd_documents)
    seen = collections.Counter(w for _, t in odd_rows for w in bilinear.words((t or "").encode()))
    total = sum(seen.values())
    texts = {i: t for i, t in odd_rows}
    rows = bilinear.score(odd_documents.select("doc_id", "text"), model, counts).collect()
    assert len(rows) == 12
    for r in rows:
        words = bilinear.words((texts[r["doc_id"]] or "").encode())
        want = sum(np.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in words)
        assert r["n_tokens"] == r["n_known"] == len(words) and abs(r["base_score"] - want) < 1e-6 * len(words)
    model, counts = bilinear.fit(no_documents)
    assert bilinear.score(no_documents.select("doc_id", "text"), model, counts).count() == 0


def test_likeness_follows_common_shingles(spark, odd_documents):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(5000)]
    pairs = []
    for share in (0.0, 0.3, 0.7, 1.0):
        for _ in range(10):
            a = rng.sample(words, 400)
            pairs.append((share, " ".join(a), " ".join(a[: int(400 * share)] + rng.sample(words, 400 - int(400 * share)))))
    df = spark.createDataFrame(pairs, "share double, a string, b string")
    near = df.select("share", fingerprints.fingerprint(F.col("a")).alias("a"), fingerprints.fingerprint(F.col("b")).alias("b"))
    for share, found in near.groupBy("share").agg(F.avg(fingerprints.likeness(F.col("a"), F.col("b")))).collect():
        assert abs(found - share / (2 - share)) < 0.05
    rows = odd_documents.select("doc_id", fingerprints.fingerprint(F.col("text")).alias("x")).collect()
    of = collections.defaultdict(set)
    for r in rows:
        of[r["doc_id"]].add(r["x"])
    assert of[1] == of[2] == of[3] == {"0" * 256} and len(of[6]) == 1 and of[6] == of[9]
