"""Secret scans: candidate strings, and a random forest that drops false ones.

A candidate is a run of at least 16 key characters, or a value of at least 8
characters after `=`, `:` or "is", quoted or not. Identifiers, hashes, paths,
numbers and ordinary words look alike, so a forest judges each candidate by
its length, its character transitions, how much of it dictionary words cover,
whether it is part of a path, and the words beside it. It is trained from
labelled findings; `made_up_findings` gives a set of them.

Nulls: a null text is empty and has no finding. Repeated rows are judged
alike. An empty table gives an empty result.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.llm import forest
from chatpulse.llm.tables import documents

RUN = re.compile(r"(?:SG\.|eyJ[A-Za-z0-9_\-]+\.)?[A-Za-z0-9+/_\-]{16,}(?:\.[A-Za-z0-9_\-]{16,})*={0,2}")
#: A value after a sign or "is". A quoted value may hold `=`; without quotes, `=`
#: starts the next value, and closing punctuation belongs to the sentence.
ASSIGNED = re.compile(r"""(?:[=:]>?|\bis\b)[ \t]*(?:\\?["']([^\s"'\\]{8,})|([^\s"'=]++)={0,2})""")
CLOSING = ".,;:)]}>"
SHORTEST = 8
#: Characters before a candidate that are read for its neighbouring words.
BESIDE = 40
MASK = "[SECRET]"
LIKELY = 0.5
#: Labelled findings made up for training.
FINDINGS = 4000

#: Words that name a credential, and words that name other long values.
CREDENTIAL = ("token", "secret", "password", "passwd", "pwd", "apikey", "api_key", "api-key", "access_key", "private", "auth", "bearer", "credential", "passphrase")
HARMLESS = ("commit", "sha", "md5", "checksum", "digest", "uuid", "guid", "hash", "revision", "version", "isbn", "order", "card", "phone", "tel", "page", "example", "file", "path", "url", "http", "href", "src", "img")
#: Starts of keys that their issuers give them.
ISSUED = ("AKIA", "ASIA", "ghp_", "gho_", "github_pat_", "glpat-", "xoxb-", "xoxp-", "sk_live_", "sk-", "AIza", "eyJ", "SG.", "npm_")
#: Common parts of names and sentences, for dictionary coverage.
WORDS = """account action admin after application archive article async author backup before build cache change check class client
cloud column commit config connection content context control count create current customer data database date default delete demo
description design detail development device document domain download driver email engine error event example export factory false
feature field file filter final first folder format from function general group handler header history home host image import index
info input install interface internal item january kernel label language last level library light linux list local location login
machine main manager master message method model module monday month name network news node note number object open option order
output package page parent park parser part path photo picture place plugin point policy post print private process product profile
project property provider public query queue reader record release remote report request resource response result return review
root sample schema screen search second section server service session setting shared sheet simple site size source spring staff
standard start state static status storage store stream string style summary summer support switch system table target task template
test text that thread time title token total tree true type update upload user value version video view virtual volume water week
welcome window winter with word work world write year your""".split()
LONG = [word for word in WORDS if len(word) > 7]


@lru_cache(maxsize=1)
def _transitions() -> np.ndarray:
    """log10 probability of each character after another in ordinary words."""
    counts = np.ones((128, 128))
    for word in WORDS:
        for a, b in zip(word, word[1:]):
            counts[ord(a), ord(b)] += 20
    return np.log10(counts / counts.sum(axis=1, keepdims=True))


@lru_cache(maxsize=1)
def _dictionary() -> re.Pattern:
    return re.compile("|".join(sorted(WORDS, key=len, reverse=True)))


def features(value: str, before: str, after: str) -> list[float]:
    """What the forest sees of a candidate and the text around it."""
    low, beside = value.lower(), before.lower()
    codes = np.frombuffer(low.encode("ascii", "replace"), np.uint8)
    kinds = "".join("0" if c.isdigit() else "a" if c.islower() else "A" if c.isupper() else "-" for c in value)
    n = len(value)
    return [
        n,
        float(_transitions()[codes[:-1], codes[1:]].mean()) if n > 1 else 0.0,
        sum(a != b for a, b in zip(kinds, kinds[1:])) / n,
        len(set(value)) / n,
        kinds.count("0") / n,
        kinds.count("A") / n,
        sum(map(len, _dictionary().findall(low))) / n,
        float(value.count("/") + before.endswith(("/", ".", "\\")) + after.startswith(("/", "."))),
        kinds.count("-") / n,
        float(any(w in beside for w in CREDENTIAL)),
        float(any(w in beside for w in HARMLESS)),
        float(before.rstrip(" \"'").endswith(("=", ":"))),
        float(value.startswith(ISSUED)),
        sum(c > "\x7f" for c in value) / n,
    ]


def assigned(text: str) -> list[tuple[int, int]]:
    """Start and end of each assigned value. Every run of characters is looked at
    a few times at most, however many signs it holds."""
    spans, at = [], 0
    while found := ASSIGNED.search(text, at):
        if found[1]:
            spans.append(found.span(1))
            at = found.end()
            continue
        start, end = found.span(2)
        value = start + len(found[2].rstrip(CLOSING))
        if value - start >= SHORTEST:
            at = found.end() if value == end else value
            spans.append((start, at))
        else:
            # Only a sign at the very end of the run can have a value after it.
            at = max(value, end - 2)
    return spans


def candidates(text: str) -> list[tuple[int, int]]:
    """Start and end of each candidate, in order; those that overlap are one."""
    spans = assigned(text) + [m.span() for m in RUN.finditer(text)]
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start < out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def _seen(text: str, start: int, end: int) -> list[float]:
    line = text.rfind("\n", max(0, start - BESIDE), start) + 1
    return features(text[start:end], text[max(line, start - BESIDE) : start], text[end : end + 8])


def made_up_findings(count: int = FINDINGS, seed: int = 11) -> list[tuple[str, str, str, int]]:
    """(value, text before, text after, 1 if secret): invented examples, half
    of them credentials as issuers and configuration files write them, half
    identifiers, checksums, numbers, paths, placeholders, code and words."""
    rng = random.Random(seed)
    of = lambda alphabet, n: "".join(rng.choices(alphabet, k=n))
    digits, hexes = "0123456789", "0123456789abcdef"
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    every = upper + upper.lower() + digits
    name = lambda n: rng.choice("_-").join(rng.choices(WORDS, k=n))
    foreign = lambda text: text.translate(str.maketrans("abcdefghijklmnoprstuvz", "абцдефгхийклмнопрстувз"))
    prose = lambda: " ".join(rng.choices(WORDS, k=rng.randint(0, 5))) + " "
    named = lambda: rng.choice([*CREDENTIAL, *WORDS]) + rng.choice([": ", " = ", "=", ' = "', '": "', " is "])
    out = []
    for i in range(count):
        after = rng.choice(['"', "'", " ", "\n", ".", ",", "", '"###', "%%%"])
        if i % 2:
            value = rng.choice([
                lambda: of(hexes, rng.choice([16, 18, 20, 32, 40, 64])), lambda: of(every, rng.randint(16, 64)),
                lambda: rng.choice(["AKIA", "ASIA"]) + of(upper + digits, 16), lambda: rng.choice(ISSUED) + of(every, rng.randint(16, 40)),
                lambda: of(every + "+/", 43) + "=", lambda: of(every + "!$%&#", rng.randint(9, 20)) + rng.choice(digits),
                lambda: of(every + "!$%&#", rng.randint(10, 20)),
                lambda: rng.choice([str, str.title])(rng.choice(WORDS)) + of(digits, rng.randint(1, 3)) + of(upper.lower(), rng.randint(2, 4)) + of("!$%&#", 1)])()
            word = rng.choice(CREDENTIAL)
            before = rng.choice([f'{word} = "', f"{word}=", f"{word}: ", f'{word.upper()}="', f'"{word}": "', f"{word} is "])
            if value.startswith(ISSUED) and rng.random() < 0.7:
                before = ""
            out.append((value, prose() + before, after, 1))
        else:
            value, before = rng.choice([
                lambda: (of(hexes, rng.choice([32, 40, 64])), rng.choice(["commit ", "sha256: ", "md5 = ", "checksum: ", "revision ", ""])),
                lambda: ("-".join(of(hexes, n) for n in (8, 4, 4, 4, 12)), rng.choice(["uuid=", "id: ", 'guid="', ""])),
                lambda: (of(digits, rng.randint(8, 19)), rng.choice(["order ", "card: ", "id=", "isbn: ", "", ""])),
                lambda: (name(rng.randint(2, 5)) + "_" + of(digits, rng.randint(1, 4)), rng.choice(["file: ", "name=", "", ""])),
                lambda: ("/".join(rng.choices(WORDS, k=4)) + "/" + of(digits, 4), rng.choice(["http://www.", "path=/", "src=", "url: "])),
                lambda: (f"{rng.randint(2000, 2030)}-{rng.randint(10, 12)}-{rng.randint(10, 28)}T{of(digits, 6)}", rng.choice(["date: ", "updated=", ""])),
                lambda: ("your_" + name(2) + of(digits, 1), rng.choice(["token=", "password: ", 'api_key = "'])),
                lambda: ("".join(rng.choices(WORDS, k=3)) + of(digits, 2), rng.choice(["", "page: ", "see "])),
                lambda: (rng.choice([str, str.title, foreign])("".join(rng.choices(LONG, k=rng.randint(1, 3)))), named()),
                lambda: (rng.choice(WORDS) + "." + name(2) + rng.choice(["()", "(self)", ";", ""]), named()),
                lambda: ("//www." + ".".join(rng.choices(WORDS, k=2)) + "/" + name(2), rng.choice(["http:", "https:"])),
            ])()
            out.append((value, prose() + before, after, 0))
    return out


def train(findings: Iterable[tuple[str, str, str, int]] | None = None) -> forest.Forest:
    """The forest of labelled findings, which must fit one machine. It learns
    from each value as labelled and, where that differs, as found in its text."""
    seen, labels = [], []
    for value, before, after, label in made_up_findings() if findings is None else findings:
        text, at = before + value + after, len(before)
        spans = {(at, at + len(value)), *((a, b) for a, b in candidates(text) if a < at + len(value) and b > at)}
        seen += [_seen(text, *span) for span in sorted(spans)]
        labels += [label] * len(spans)
    return forest.train(np.array(seen), np.array(labels, float))


def scan(docs: DataFrame, model: forest.Forest, text: str = "text", into: str = "scan") -> DataFrame:
    """`docs` with a struct column: n_candidates; secrets, an array of start
    and length in code points and the forest's score; masked, the text with
    each secret replaced."""
    held = docs.sparkSession.sparkContext.broadcast(model)
    secret = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("score", pa.float64())])

    @F.arrow_udf("struct<n_candidates:long,secrets:array<struct<start:long,length:long,score:double>>,masked:string>")
    def scanned(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            values = [x or "" for x in batch.to_pylist()]
            spans = [candidates(x) for x in values]
            rows = [_seen(x, *span) for x, found in zip(values, spans) for span in found]
            scores = iter(held.value.predict(np.array(rows)).tolist() if rows else [])
            secrets, masked = [], []
            for value, found in zip(values, spans):
                kept = [(a, b - a, score) for (a, b), score in zip(found, scores) if score >= LIKELY]
                at, parts = 0, []
                for start, length, _ in kept:
                    parts += [value[at:start], MASK]
                    at = start + length
                secrets.append(kept)
                masked.append("".join([*parts, value[at:]]))
            yield pa.StructArray.from_arrays(
                [pa.array(list(map(len, spans)), pa.int64()), pa.array(secrets, pa.list_(secret)), pa.array(masked, pa.string())],
                ["n_candidates", "secrets", "masked"])

    return docs.withColumn(into, scanned(F.col(text).cast("string")))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of candidates and the secrets of every stored document."""
    found = scan(documents(spark, data_dir).select("doc_id", "text"), train())
    return found.select("doc_id", "scan.n_candidates", F.size("scan.secrets").cast("long").alias("n_secrets"), "scan.secrets")
