"""Words and shingles of whole texts, hashed in bulk inside Arrow tasks.

A word is a run of characters other than space and ``\\x09-\\x0D``; A-Z count
as a-z.  Words and shingles become 64-bit hashes of their bytes.  Work goes
through bounded slices of each Arrow batch, so memory does not follow the
number of texts, and texts of any length are taken whole.
"""

from __future__ import annotations

import sys
import types
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
_SEGMENT = 1 << 18
_FACTOR = 0x9E3779B97F4A7C15
_SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)


def worker_cache(name: str) -> dict:
    """A dictionary that lives as long as the Python worker, shared by its successive tasks."""
    holder = sys.modules.setdefault("tempest_worker_cache", types.ModuleType("tempest_worker_cache"))
    return holder.__dict__.setdefault(name, {})


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``limit`` bytes of text, one row at least."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        _, offsets = text_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string or binary column and the offsets of its rows; a null is an empty text."""
    if texts.null_count:
        texts = texts.fill_null(b"" if pa.types.is_binary(texts.type) else "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, where, data = texts.buffers()
    offsets = np.frombuffer(where, dtype=kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if data is None:
        return np.zeros(0, np.uint8), offsets
    return np.frombuffer(data, dtype=np.uint8), offsets


def _tables(length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    cache = worker_cache("word_hash")
    if "bytes" not in cache:
        table = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        table[ord("A") : ord("Z") + 1] = table[ord("a") : ord("z") + 1]
        table[list(_SPACES)] = 0
        cache["bytes"] = table
    if len(cache.get("up", ())) < length:
        inverse = pow(_FACTOR, -1, 2**64)
        for name, factor in (("up", _FACTOR), ("down", inverse)):
            powers = np.full(length, factor, dtype=np.uint64)
            powers[0] = 1
            cache[name] = np.cumprod(powers, dtype=np.uint64)
    return cache["bytes"], cache["up"], cache["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a hash over all 64 bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, and the offsets of each text's words among them."""
    hashes, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    bounds = np.unique(offsets)
    at, last = int(offsets[0]), int(offsets[-1])
    while at < last:
        end = _cut(data, bounds, at, last)
        table, up, down = _tables(max(_SEGMENT, end - at))
        values = table[data[at:end]]
        inside = values != 0
        before, after = np.empty_like(inside), np.empty_like(inside)
        before[0], before[1:] = False, inside[:-1]
        after[-1], after[:-1] = False, inside[1:]
        breaks = bounds[np.searchsorted(bounds, at, "right") : np.searchsorted(bounds, end, "left")] - at
        before[breaks], after[breaks - 1] = False, False
        first, final = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after)
        total = np.cumsum(values * up[: end - at], dtype=np.uint64)
        word = (total[final] - total[first] + values[first] * up[first]) * down[first]
        hashes.append(mix(word))
        starts.append(first + at)
        at = end
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets, "left")


def _cut(data: np.ndarray, bounds: np.ndarray, at: int, last: int) -> int:
    """Where a segment that begins at ``at`` can end without cutting a word."""
    end = at + _SEGMENT
    if end >= last:
        return last
    text_end = int(bounds[np.searchsorted(bounds, end, "right") - 1])
    if text_end > at:
        return text_end
    text_end = int(bounds[np.searchsorted(bounds, end, "right")])
    while end < text_end and int(data[end]) not in _SPACES:
        end += 1
    return end


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the offsets of each text's runs.

    A text with fewer words, one at least, has its whole sequence as its only run.
    """
    counts = np.diff(offsets)
    runs = np.where(counts >= size, counts - size + 1, (counts > 0).astype(counts.dtype))
    out_offsets = np.concatenate(([0], np.cumsum(runs)))
    total = int(out_offsets[-1])
    if not total:
        return np.zeros(0, np.uint64), out_offsets
    owner = np.repeat(np.arange(len(counts)), runs)
    begin = offsets[:-1][owner] + np.arange(total) - out_offsets[:-1][owner]
    length = np.minimum(counts, size)[owner]
    padded = np.concatenate((words, np.zeros(size, np.uint64)))
    out = np.zeros(total, np.uint64)
    short = length < size
    for k in range(size):
        part = padded[begin + k]
        if short.any():
            part = np.where(length > k, part, np.uint64(0))
        out = out * np.uint64(0xC2B2AE3D27D4EB4F) + part
    return mix(out), out_offsets
