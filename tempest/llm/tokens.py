"""Token ids of whole texts by a vocabulary file of the ``tokenizers`` library.

A pre-token of a byte-level BPE begins at a single space or line break between
two other characters, so the ids of a text are those of its words one after
another.  Every worker keeps the ids of words it has met; texts with other
white space go to the library whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np

from tempest.llm.text import worker_cache

#: Words that a worker remembers; beyond that it starts anew.
REMEMBERED = 1_000_000
_RAGGED = re.compile(r"\s\s")


_MARKS = ",.;:!?"
_PLAIN = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# A byte-level vocabulary writes bytes as characters: printable ones as they are, the others from U+0100 on.
_BYTES = {b: 0x100 + k for k, b in enumerate(sorted(set(range(256)) - set(_PLAIN)))}
_SPACE = chr(_BYTES[0x20])


class _Words(dict):
    """Ids of words as little-endian 32-bit integers, worked out when first asked for.

    A word of letters is one pre-token, for which the model alone is enough; marks
    after it are a pre-token of their own.
    """

    def __init__(self, tokenizer, before: str, marks: dict | None = None):
        super().__init__()
        self.tokenizer, self.model, self.before = tokenizer, tokenizer.model, before
        self.marks = self if marks is None else marks

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        letters = word.rstrip(_MARKS)
        if not letters or not letters.isalpha() or not letters.isascii() and max(letters) > "\u024f":
            ids = self.tokenizer.encode(self.before + word, add_special_tokens=False).ids
        elif letters != word:
            found = self[word] = self[letters] + self.marks[word[len(letters) :]]
            return found
        else:
            written = self.before + word
            written = written.replace(" ", _SPACE) if letters.isascii() else written.encode("utf-8").decode("latin-1").translate(_BYTES)
            ids = [token.id for token in self.model.tokenize(written)]
        found = self[word] = np.array(ids, "<u4").tobytes()
        return found


def encoder(path: str):
    """A function from a text to its ids as little-endian 32-bit integers; special tokens are plain text."""
    cache = worker_cache(f"tokens:{path}")
    if not cache:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True
        first = _Words(tokenizer, "")
        cache |= {"whole": tokenizer, "first": first, "next": _Words(tokenizer, " ", first)}
    first, following = cache["first"], cache["next"]
    line_break = first["\n"]

    def words(line: str) -> Iterator[bytes]:
        parts = line.split(" ")
        yield first[parts[0]]
        yield from map(following.__getitem__, parts[1:])

    def encode(text: str | None) -> bytes:
        if not text:
            return b""
        if _RAGGED.search(text):
            return np.array(cache["whole"].encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return line_break.join([b"".join(words(line)) for line in text.split("\n")])

    return encode


def byte_level_file(folder: str | None = None) -> str:
    """The byte-level vocabulary in a folder of tokenizer files, by default that of ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
