"""Token ids of whole texts by a stored tokenizer that drops white space.

Such a tokenizer treats the runs of characters between white space on their
own, so each distinct run is encoded once and then looked up. Most runs are
Latin words with marks around them. Where the tokenizer lower-cases and splits
letters from digits and marks, those runs are put together from their parts,
of which there are far fewer.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache

from tokenizers import Tokenizer

#: Bytes of distinct runs, and of distinct parts of runs, kept at a time by one
#: task, and what Python takes for an entry besides its text and ids.
KEPT_BYTES, ENTRY_BYTES = 48 << 20, 200
#: The split that lets runs be put together from parts.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Runs that this split and lower-casing treat by the rule of PART: no letter
#: beyond Latin-1, no apostrophe, and no "<|", which special tokens start with.
PLAIN = re.compile(r"(?:[a-zß-öø-ÿ0-9!-&(-/:;=-@\[-`{-~]|<(?!\|))+")
PART = re.compile(r"[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")


def byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(other)}


def read_definition(name: str, folder: str | None = None) -> str:
    """A stored tokenizer's JSON; `folder` defaults to $TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class RunEncoder:
    """Encodes UTF-8 texts to little-endian unsigned 32-bit ids."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks use the cores
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[bytes, bytes] = {}
        self.size = 0
        self.parts = Parts(self.tokenizer) if splits_plainly(json.loads(definition)) else None

    def encode(self, text: bytes) -> bytes:
        runs = text.split()
        try:
            return b"".join(map(self.known.__getitem__, runs))
        except KeyError:
            pass
        if self.size > KEPT_BYTES:
            self.forget()
        rest, new = [], set(runs).difference(self.known)
        for run in new:
            low = run.decode().lower()
            if self.parts is not None and PLAIN.fullmatch(low):
                self.known[run] = b"".join(map(self.parts.__getitem__, PART.findall(low)))
            else:
                rest.append(run)
        found = self.tokenizer.encode_batch_fast([x.decode() for x in rest], add_special_tokens=False)
        self.known.update((run, array("I", x.ids).tobytes()) for run, x in zip(rest, found))
        self.size += sum(len(run) + len(self.known[run]) + ENTRY_BYTES for run in new)
        return b"".join(map(self.known.__getitem__, runs))

    def forget(self) -> None:
        """Gives back the memory of all runs seen; a task calls it at its end."""
        self.known.clear()
        self.size = 0
        if self.parts is not None:
            self.parts.forget()


def splits_plainly(stored: dict) -> bool:
    """Whether a tokenizer lower-cases texts and splits them by SPLIT."""
    steps = lambda kind, inner: (stored[kind] or {}).get(inner, [])
    return (
        [x["type"] for x in steps("normalizer", "normalizers")] == ["NFC", "Replace", "Lowercase"]
        and [x.get("pattern", {}).get("Regex") for x in steps("pre_tokenizer", "pretokenizers")] == [SPLIT, None]
        and all(x["content"].startswith("<|") for x in stored["added_tokens"])
    )


class Parts(dict):
    """Ids of lower-case words, digits and marks, straight from the merges."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.model = tokenizer.model
        self.letters = byte_letters()
        self.size = 0

    def forget(self) -> None:
        self.clear()
        self.size = 0

    def __missing__(self, part: str) -> bytes:
        if self.size > KEPT_BYTES:
            self.forget()
        written = part if part.isascii() else part.encode().decode("latin-1").translate(self.letters)
        self[part] = array("I", [x.id for x in self.model.tokenize(written)]).tobytes()
        self.size += len(written) + len(self[part]) + ENTRY_BYTES
        return self[part]


@lru_cache(maxsize=1)
def run_encoder(definition: str) -> RunEncoder:
    """The encoder of a worker process."""
    return RunEncoder(definition)
