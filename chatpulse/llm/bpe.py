"""Byte-pair encoding by a deterministic automaton compiled from the merges.

The automaton reads tokens. It starts as one state that accepts every sequence
of bytes. Each merge in turn adds its gadget: the left part gets a state of its
own without the arc of the right part, and the new token gets arcs wherever
the left part has them, which lead where the right part's lead. What the
automaton accepts in the end are the encodings, exactly one for each word.

A state depends on the last token alone, and tokens that no merge has told
apart share their state and their column of the arc table, so 50,000 merges
make about 15,000 states and a table of 20 MB. A word is encoded in one pass
over its bytes: each of its beginnings has one encoding, which the table
extends by the tokens spelled from there. Decoding emits the labels of the arcs.

Nulls: a null text is empty and has no token. Repeated rows are encoded
alike, and an empty table gives an empty result.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.llm.tables import documents
from chatpulse.llm.tokenizing import byte_letters, read_definition

TOKENIZER = "byte_bpe_50k.json"
#: Distinct runs, and distinct words, kept at a time by one worker process.
KEPT_RUNS = 600_000
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Runs that no word crosses: an optional space and what follows it, or space.
RUNS = re.compile(rf" ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")
#: The split into words that byte-level tokenizers are trained with.
SPLIT = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{WHITE}\p{{L}}\p{{N}}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")


class Automaton:
    """Encodes words to token ids, and ids back to bytes."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        letters = {letter: byte for byte, letter in byte_letters().items()}
        self.labels = {i: bytes(letters[c] for c in token) for token, i in vocabulary.items()}
        self.next_byte: dict[int, int] = {}  # node << 8 | byte -> node of the tokens' spelling
        self.spelled: list[int] = [-1]  # node -> token that ends there
        gadgets = Gadgets([vocabulary[c] for c in letters if c in vocabulary])
        for left, right in merges:
            gadgets.add(vocabulary[left], vocabulary[right], vocabulary[left + right])
        self.width, self.arcs = gadgets.table()
        self.state, self.column = gadgets.state, gadgets.column
        for token in self.state:
            self._spell(token)

    def _spell(self, token: int) -> None:
        node = 0
        for byte in self.labels[token]:
            key = node << 8 | byte
            if key not in self.next_byte:
                self.next_byte[key] = len(self.spelled)
                self.spelled.append(-1)
            node = self.next_byte[key]
        self.spelled[node] = token

    def encode(self, word: bytes) -> list[int]:
        """The token ids of one word."""
        end = len(word)
        last = [-1] * (end + 1)  # last token of the encoding of word[:i]
        for start in range(end):
            if last[end] >= 0:
                break
            if start and last[start] < 0:
                continue
            row = self.state[last[start]] * self.width if start else -1
            node = 0
            for at in range(start, end):
                node = self.next_byte.get(node << 8 | word[at], 0)
                if not node:
                    break
                token = self.spelled[node]
                if token >= 0:
                    column = self.column[token]
                    if row < 0 or self.arcs[row + (column >> 3)] >> (column & 7) & 1:
                        last[at + 1] = token
        out = []
        while end:
            out.append(last[end])
            end -= len(self.labels[last[end]])
        return out[::-1]

    def decode(self, ids: Iterator[int]) -> bytes:
        """The bytes that the arcs of a path emit."""
        return b"".join(map(self.labels.__getitem__, ids))


class Gadgets:
    """The automaton while merges are added. Bit `column[y]` in row `state[x]`
    of the table says whether token y may follow token x."""

    def __init__(self, letters: list[int]):
        self.state, self.column = dict.fromkeys(letters, 0), dict.fromkeys(letters, 0)
        self.in_state, self.in_column = [len(letters)], [len(letters)]  # tokens that share each
        self.bits = np.zeros((1024, 128), np.uint8)
        self.bits[0, 0] = 1

    def add(self, left: int, right: int, token: int) -> None:
        """Joins `left` and `right` to `token` wherever they meet. Parts that
        never meet, as earlier merges take them, give no token."""
        if token in self.state:
            raise ValueError("two merges make the same token")
        if left not in self.state or right not in self.state or not self._meet(left, right):
            return
        self.state[token] = self.state[right]
        self.in_state[self.state[right]] += 1
        if len(self.in_state) == len(self.bits) or len(self.in_column) == 8 * self.bits.shape[1]:
            self.bits = np.pad(self.bits, [(0, n) for n in self.bits.shape])
        old, new = _apart(self.state, self.in_state, left)
        if new != old:
            self.bits[new] = self.bits[old]
        old, new = _apart(self.column, self.in_column, right)
        if new != old:
            self.bits[:, new >> 3] |= (self.bits[:, old >> 3] >> (old & 7) & 1) << (new & 7)
        self.bits[self.state[left], new >> 3] &= 255 - (1 << (new & 7))
        # After the cut, so that of three equal tokens the first two are joined.
        self.column[token] = self.column[left]
        self.in_column[self.column[left]] += 1

    def _meet(self, left: int, right: int) -> bool:
        column = self.column[right]
        return bool(self.bits[self.state[left], column >> 3] >> (column & 7) & 1)

    def table(self) -> tuple[int, bytes]:
        """Bytes in a row, and all rows."""
        used = self.bits[: len(self.in_state), : (len(self.in_column) + 7) // 8]
        return used.shape[1], used.tobytes()


def _apart(number: dict[int, int], sharing: list[int], token: int) -> tuple[int, int]:
    """Gives a token a number that no other token has. Returns the old and the
    new one, which are equal if it was alone already."""
    old = number[token]
    if sharing[old] > 1:
        sharing[old] -= 1
        number[token] = len(sharing)
        sharing.append(1)
    return old, number[token]


class TextEncoder(dict):
    """Texts to ids and back. Holds the ids (little-endian unsigned 32-bit) of
    the runs seen so far, and of their words."""

    def __init__(self, definition: str):
        super().__init__()
        self.words: dict[str, bytes] = {}
        stored = json.loads(definition)
        model, special = stored["model"], stored["added_tokens"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        names = {x["content"]: x["id"] for x in special}
        self.automaton = Automaton({k: v for k, v in model["vocab"].items() if k not in names}, merges)
        self.automaton.labels |= {i: name.encode() for name, i in names.items()}
        self.special = {name: array("I", [i]).tobytes() for name, i in names.items()}
        self.marks = re.compile("(" + "|".join(map(re.escape, names)) + ")") if names else None

    def __missing__(self, run: str) -> bytes:
        found = []
        for word in SPLIT.findall(run):
            if word not in self.words:
                if len(self.words) > KEPT_RUNS:
                    self.words.clear()
                self.words[word] = array("I", self.automaton.encode(word.encode())).tobytes()
            found.append(self.words[word])
        self[run] = b"".join(found)
        return self[run]

    def encode(self, text: str) -> bytes:
        if len(self) > KEPT_RUNS:
            self.clear()
        if self.marks is None or not self.marks.search(text):
            return b"".join(map(self.__getitem__, RUNS.findall(text)))
        parts = self.marks.split(text)
        return b"".join(self.special[x] if i % 2 else b"".join(map(self.__getitem__, RUNS.findall(x))) for i, x in enumerate(parts))

    def decode(self, ids: bytes) -> str:
        return self.automaton.decode(array("I", ids)).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> TextEncoder:
    """The encoder of a worker process, which keeps what it has seen."""
    return TextEncoder(definition)


def encode_and_decode(docs: DataFrame, definition: str, text: str = "text", into: str = "encoded") -> DataFrame:
    """`docs` with a struct column: the text's ids, as little-endian unsigned
    32-bit integers, and the text decoded from them."""
    held = docs.sparkSession.sparkContext.broadcast(definition)

    @F.arrow_udf("struct<ids:binary,decoded:string>")
    def coded(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = text_encoder(held.value)
        for batch in texts:
            ids = [encoder.encode(x or "") for x in batch.to_pylist()]
            yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(map(encoder.decode, ids), pa.string())], ["ids", "decoded"])

    return docs.withColumn(into, coded(F.col(text).cast("string")))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the
    text decoded from them."""
    coded = encode_and_decode(documents(spark, data_dir).select("doc_id", "text"), read_definition(TOKENIZER))
    return coded.select(
        "doc_id",
        (F.octet_length("encoded.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("encoded.ids", 256).alias("ids_sha256"),
        F.sha2(F.col("encoded.decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
