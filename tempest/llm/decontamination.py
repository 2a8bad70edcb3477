"""Benchmark items inside documents, found by minimum hashes and checked exactly.

Texts are sets of five-word shingles.  A document holds an item if it has at
least ``threshold`` of the item's shingles, however long it is.  Items are parted
by the size of their sets.  Of each item only its smallest shingle hashes are
looked up, as many as the class needs so that a document that holds the item
must have one of them; comparing the shingles themselves then decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempest.llm.text import shingle_hashes, slices, text_bytes, word_hashes

SHINGLE = 5
THRESHOLD = 0.75
#: Bytes of item texts that a task holds at a time; more items take further passes over the documents.
BLOCK_BYTES = 8 << 20

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text: str | None) -> set[tuple[str, ...]]:
    """The distinct shingles of a text; one with fewer words has its whole sequence as its only one."""
    words = _WORD.findall((text or "").translate(_LOWER))
    return {tuple(words[i : i + SHINGLE]) for i in range(max(1, len(words) - SHINGLE + 1))} if words else set()


def minimum_hashes(texts: list[str], threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Hashes to look up in ascending order, and the item of each.

    An item of size q that is held shares ceil(threshold q) shingles, so one of any
    q - ceil(threshold q) + 1 is among them.  A class holds the sizes from one power of two
    to the next and takes the number that its largest item needs.
    """
    words, offsets = word_hashes(*text_bytes(pa.array(texts, pa.string())))
    hashes, offsets = shingle_hashes(words, offsets, SHINGLE)
    own = [np.unique(hashes[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
    need = lambda q: q - ceil(threshold * q - 1e-9) + 1
    class_need: dict[int, int] = {}
    for h in own:
        class_need[len(h).bit_length()] = max(class_need.get(len(h).bit_length(), 0), need(len(h)))
    chosen = [h[: class_need[len(h).bit_length()]] for h in own]
    found, item = np.concatenate([np.zeros(0, np.uint64), *chosen]), np.repeat(np.arange(len(texts)), [len(h) for h in chosen])
    order = np.argsort(found, kind="stable")
    return found[order], item[order]


def _blocks(items: DataFrame, key: str, text: str) -> Iterator[list[tuple]]:
    block, size = [], 0
    for row in items.select(f"`{key}`", f"`{text}`").where(F.col(f"`{text}`").isNotNull()).toLocalIterator():
        block.append((row[0], row[1]))
        size += len(row[1])
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


class _Matcher:
    """Finds the items of a block in slices of a table of documents."""

    def __init__(self, block: list[tuple], text: str, threshold: float):
        self.block, self.text, self.threshold = block, text, threshold
        self.wanted = [shingles(t) for _, t in block]
        self.least, self.item = minimum_hashes([t for _, t in block], threshold)
        # Nearly all shingles of documents are ruled out by their first 20 bits.
        self.seen = np.zeros(1 << 20, bool)
        self.seen[(self.least >> np.uint64(44)).astype(np.int64)] = True

    def __call__(self, part: pa.RecordBatch) -> list[tuple]:
        """Row, item key, shingles of the item, shared shingles and their share, for all matches."""
        texts = part.column(self.text)
        hashes, offsets = shingle_hashes(*word_hashes(*text_bytes(texts)), SHINGLE)
        maybe = np.flatnonzero(self.seen[(hashes >> np.uint64(44)).astype(np.int64)])
        first = np.searchsorted(self.least, hashes[maybe], "left")
        count = np.searchsorted(self.least, hashes[maybe], "right") - first
        rows = np.searchsorted(offsets, maybe, "right") - 1
        pairs = {(r, int(self.item[f + k])) for r, f, n in zip(rows.tolist(), first.tolist(), count.tolist()) for k in range(n)}
        out, row, own = [], None, set()
        for r, i in sorted(pairs):
            if r != row:
                row, own = r, shingles(texts[r].as_py())
            shared, total = len(self.wanted[i] & own), len(self.wanted[i])
            if shared >= self.threshold * total - 1e-9:
                out.append((r, self.block[i][0], total, shared, shared / total))
        return out


def find_items(
    docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """All pairs of a document and an item that it holds.

    Returns ``key, item_key, item_shingles, shared_shingles, containment``.  Words are
    compared with A-Z in lower case.  Items without words are held by no document, an
    item under five words only by a document of just these words.  Null texts are empty.
    Repeated documents or items give a pair each.  Items are a stated query set: they
    are read in blocks of bounded size, each matched with all documents.  Where both
    keys have one name, the item's is prefixed with ``item_``.  Other columns are ignored.
    """
    kinds = docs.schema[key].dataType.simpleString(), items.schema[item_key].dataType.simpleString()
    item_name = f"item_{item_key}" if item_key.lower() == key.lower() else item_key
    schema = f"`{key}` {kinds[0]}, `{item_name}` {kinds[1]}, item_shingles int, shared_shingles int, containment double"
    source, found = docs.select(f"`{key}`", f"`{text}`"), docs.sparkSession.createDataFrame([], schema)

    def pairs_of(block: list[tuple]):
        def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            matcher = _Matcher(block, text, threshold)
            for part in slices(batches, text):
                if out := matcher(part):
                    row, item, total, shared, share = zip(*out)
                    columns = [part.column(key).take(pa.array(row)), pa.array(item)]
                    columns += [pa.array(total, pa.int32()), pa.array(shared, pa.int32()), pa.array(share)]
                    yield pa.RecordBatch.from_arrays(columns, names=[key, item_name, "item_shingles", "shared_shingles", "containment"])

        return match

    for block in _blocks(items, item_key, item_text):
        found = found.unionByName(source.mapInArrow(pairs_of(block), schema))
    return found


def without_items(
    docs: DataFrame, items: DataFrame, text: str = "text", item_key: str = "item_id", item_text: str = "text", threshold: float = THRESHOLD
) -> DataFrame:
    """The documents that hold none of the items, with all their columns; rules as in ``find_items``."""

    def rest_of(block: list[tuple]):
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            matcher = _Matcher(block, text, threshold)
            for part in slices(batches, text):
                clean = np.ones(part.num_rows, bool)
                clean[[m[0] for m in matcher(part)]] = False
                yield part.filter(pa.array(clean))

        return keep

    for block in _blocks(items, item_key, item_text):
        docs = docs.mapInArrow(rest_of(block), docs.schema)
    return docs
