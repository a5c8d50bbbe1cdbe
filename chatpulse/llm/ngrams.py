"""A character n-gram language model with modified Kneser-Ney smoothing.

Characters fall into 32 classes, so an n-gram of order 4 packs into 20 bits.
The n-grams say which class comes next, and the character's share of its class
says which of its members, so every character of every script has a probability
of its own. There are at most 2**20 n-grams and one count per code point,
whatever the size of the corpus, small enough to broadcast. Counts of
the highest order come from Spark; the lower orders count distinct
continuations and follow from them. The model is kept as one sorted array of
hashes per order with the matching log probabilities.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER = 4
BITS = 5
SPACE = 0
POINTS = 0x110000
#: Ends a text; counts as a character.
END = "\0"
#: Code points handled at a time, so that a long text needs no more memory.
BLOCK = 1 << 21


@lru_cache(maxsize=1)
def symbol_table() -> np.ndarray:
    """Class of every code point: 0 space, controls and unassigned ones, 1-26
    letters without their accents (letters of other scripts are dealt over these
    classes), 27 digits, 28 punctuation, 29 brackets and quotes, 30 other marks,
    31 symbols."""
    table = (np.arange(POINTS) % 26 + 1).astype(np.uint8)
    # The other planes are unassigned or for private use.
    table[0x40000:0xE0000] = table[0xF0000:] = SPACE
    for point in (*range(0x40000), *range(0xE0000, 0xF0000)):
        char = unicodedata.normalize("NFD", chr(point))[0].lower()
        kind = unicodedata.category(char)
        if "a" <= char <= "z":
            table[point] = ord(char) - 96
        elif kind[0] in "ZC":
            table[point] = SPACE
        elif kind[0] != "L":
            table[point] = {"N": 27, "P": 28, "M": 30, "S": 31}[kind[0]]
            if kind in ("Ps", "Pe", "Pi", "Pf") or char in "\"'":
                table[point] = 29
    for char in "#*$%&|<>@_/\\":
        table[ord(char)] = 31
    return table


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


def grams(text: str) -> np.ndarray:
    """Packed n-grams of a text, one per character and one for its end."""
    points = code_points(text)
    symbols = np.full(len(points) + ORDER, SPACE, np.int32)
    symbols[ORDER - 1 : -1] = symbol_table()[points]
    packed = np.zeros(len(points) + 1, np.int32)
    for i in range(ORDER):
        packed = packed << BITS | symbols[i : i + len(packed)]
    return packed


def _blocks(texts: Iterable[str]) -> Iterator[list[str]]:
    held: list[str] = []
    size = 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= BLOCK:
            yield held
            held, size = [], 0
    if held:
        yield held


def count_grams(docs: DataFrame, text: str = "text") -> DataFrame:
    """(gram, point, n): how often each n-gram and each code point occurs in all
    texts; the other column is null. Each task sends one row per distinct one."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {"gram": np.zeros(1 << BITS * ORDER, np.int64), "point": np.zeros(POINTS, np.int64)}
        for batch in batches:
            for block in _blocks(x or "" for x in batch.column(0).to_pylist()):
                totals["gram"] += np.bincount(np.concatenate([grams(x) for x in block]), minlength=1 << BITS * ORDER)
                totals["point"] += np.bincount(code_points(END.join([*block, ""])), minlength=POINTS)
        for name, total in totals.items():
            seen = np.flatnonzero(total)
            columns = {c: pa.array(seen.astype(np.int32)) if c == name else pa.nulls(len(seen), pa.int32()) for c in totals}
            yield pa.RecordBatch.from_pydict({**columns, "n": pa.array(total[seen])})

    found = docs.select(F.col(text).cast("string").alias("text")).mapInArrow(count, "gram int, point int, n long")
    return found.groupBy("gram", "point").agg(F.sum("n").alias("n"))


def shares(counts: np.ndarray) -> np.ndarray:
    """log10 probability of every code point within its class, from the count of
    each. Those never seen share as much as if each one seen had come once more."""
    classes, seen = symbol_table(), counts > 0
    total, kinds, members = (np.bincount(classes, x, 1 << BITS) for x in (counts, seen, None))
    unseen = members - kinds
    aside = np.where((unseen > 0) & (kinds > 0), kinds, unseen > 0)
    share = np.where(seen, counts, (aside / np.maximum(unseen, 1))[classes]) / (total + aside)[classes]
    return np.log10(share).astype(np.float32)


@dataclass
class NgramModel:
    """Per order: sorted hashes and log10 probabilities; per context: sorted
    hashes and log10 weights of the next lower order. `shares` has the log10
    probability of each code point within its class."""

    grams: dict[int, np.ndarray] = field(default_factory=dict)
    logp: dict[int, np.ndarray] = field(default_factory=dict)
    contexts: dict[int, np.ndarray] = field(default_factory=dict)
    weights: dict[int, np.ndarray] = field(default_factory=dict)
    shares: np.ndarray = field(default_factory=lambda: shares(np.zeros(POINTS, np.int64)))

    def score(self, packed: np.ndarray, order: int = ORDER) -> np.ndarray:
        """log10 probability of the last class of each n-gram after the rest."""
        if order == 0:
            return np.full(len(packed), -BITS * np.log10(2))
        at, known = _find(self.grams[order], packed)
        out = np.zeros(len(packed))
        out[known] = self.logp[order][at[known]]
        rest = packed[~known]
        if len(rest):
            context, seen = _find(self.contexts[order], rest >> BITS)
            weight = np.where(seen, self.weights[order][context], 0.0)
            out[~known] = weight + self.score(rest & (1 << BITS * (order - 1)) - 1, order - 1)
        return out


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def _discounts(counts: np.ndarray) -> np.ndarray:
    """Amounts taken off counts of 1, 2, and 3 or more."""
    n = [int((counts == k).sum()) for k in range(1, 5)]
    if not n[0] or not n[1]:
        return np.array([0.5, 0.75, 0.9])
    y = n[0] / (n[0] + 2 * n[1])
    steps = [k - (k + 1) * y * n[k] / n[k - 1] if n[k - 1] else k / 2 for k in (1, 2, 3)]
    return np.clip(steps, 0.1, [0.9, 1.9, 2.9])


def fit(counted: np.ndarray, counts: np.ndarray) -> NgramModel:
    """The model of n-grams and their counts; any order, each n-gram once."""
    model = NgramModel()
    sort = np.argsort(counted)
    keys, n = counted[sort].astype(np.int64), counts[sort].astype(np.int64)
    levels = {ORDER: (keys, n)}
    for order in range(ORDER - 1, 0, -1):
        keys, n = np.unique(keys & (1 << BITS * order) - 1, return_counts=True)
        levels[order] = (keys, n)
    for order in range(1, ORDER + 1):
        keys, n = levels[order]
        taken = _discounts(n)[np.minimum(n, 3) - 1] if len(n) else np.zeros(0)
        contexts, where = np.unique(keys >> BITS, return_inverse=True)
        total = np.bincount(where, n, len(contexts))
        weight = np.bincount(where, taken, len(contexts)) / np.maximum(total, 1)
        lower = 10 ** model.score(keys & (1 << BITS * (order - 1)) - 1, order - 1)
        model.grams[order], model.contexts[order] = keys, contexts
        model.logp[order] = np.log10((n - taken) / total[where] + weight[where] * lower) if len(n) else np.zeros(0)
        model.weights[order] = np.log10(np.maximum(weight, 1e-12))
    return model


def fit_documents(docs: DataFrame, text: str = "text") -> NgramModel:
    """The model of all texts; at most 2**20 counts of n-grams and one per code
    point reach the driver."""
    table = count_grams(docs, text).toArrow()
    counted, points = (table.filter(table.column(name).is_valid()) for name in ("gram", "point"))
    model = fit(counted.column("gram").to_numpy(), counted.column("n").to_numpy())
    model.shares = shares(np.bincount(points.column("point").to_numpy(), points.column("n").to_numpy(), POINTS))
    return model


def log_perplexity(model: NgramModel, texts: list[str]) -> np.ndarray:
    """Mean of -log10 p over the characters of each text and its end."""
    out = np.zeros(len(texts))
    table = np.zeros(1 << BITS * ORDER, np.float32)
    known = np.zeros(len(table), bool)
    for i, text in enumerate(texts):
        total, count = 0.0, 0
        for start in range(0, len(text) + 1, BLOCK):
            skip = min(start, ORDER - 1)
            packed = grams(text[start - skip : start + BLOCK])[skip:]
            ending = END
            if start + BLOCK <= len(text):
                packed, ending = packed[:-1], ""
            within = model.shares[code_points(text[start : start + BLOCK] + ending)]
            new = packed[~known[packed]]
            if len(new):
                new = np.unique(new)
                table[new] = model.score(new)
                known[new] = True
            total, count = total - float(table[packed].sum(dtype=np.float64) + within.sum(dtype=np.float64)), count + len(packed)
        out[i] = total / count
    return out
