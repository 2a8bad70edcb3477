"""Runs of repeated word sequences inside a text, such as loops of a broken generator.

A run is a stretch in which words ``period`` apart are the same, at least ``repeats``
periods and ``least`` words long, and as long as it can be.  Words ``period`` apart
form a diagonal of the text compared with itself, and a run is a stretch of equal
words on it.

Periods are searched in classes that double.  The shortest run of a class
guarantees an overlap of a certain number of words; sequences of that length are
indexed, and two successive occurrences in the same text are a seed.  The overlap is
never shorter than the period, so the next occurrence lies exactly one smallest
period away, and a run's first seed at its start.  It is extended along its diagonal;
seeds up to the furthest word covered on that diagonal are skipped.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tempest.llm.text import slices

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_RUNS = "array<struct<start: long, length: long, period: long>>"


def _numbered(texts: list[list[str]]) -> np.ndarray:
    """A number for every word, the same only for equal words of the same text."""
    parts, known = [], 0
    for words in texts:
        table: dict[str, int] = {}
        parts.append(np.fromiter((table.setdefault(w, len(table)) for w in words), np.int64, len(words)) + known)
        known += len(table)
    return np.concatenate(parts) if parts else np.zeros(0, np.int64)


class _Sequences:
    """Word sequences that occur more than once, named by length; lengths only grow."""

    def __init__(self, words: np.ndarray):
        self.length = 1
        self.names = np.full(len(words), -1)
        self._name(np.arange(len(words)), words)

    def _name(self, at: np.ndarray, values: np.ndarray) -> None:
        """Give equal sequences of two or more occurrences a name of their own; all others have -1."""
        _, same, counts = np.unique(values, return_inverse=True, return_counts=True)
        self.names = np.full(len(self.names), -1)
        self.names[at] = np.where(counts > 1, np.arange(len(counts)), -1)[same]

    def _joined(self, shift: int) -> tuple[np.ndarray, np.ndarray]:
        """Where a sequence and the one ``shift`` words on are both repeated, and a number for the pair."""
        head, tail = self.names[: max(len(self.names) - shift, 0)], self.names[shift:]
        at = np.flatnonzero((head >= 0) & (tail >= 0))
        return at, head[at] * (self.names.max(initial=0) + 1) + tail[at]

    def successive(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts of sequences of this length that occur again, and the distance to the next occurrence."""
        while 2 * self.length <= length:
            self._name(*self._joined(self.length))
            self.length *= 2
        at, values = self._joined(length - self.length)
        order = np.argsort(values, kind="stable")
        again = np.flatnonzero(np.diff(values[order]) == 0)
        return at[order[again]], at[order[again + 1]] - at[order[again]]


def _reach(words: np.ndarray, at: int, lag: int) -> int:
    """The first word from ``at`` on that differs from the word ``lag`` further."""
    end, step = len(words) - lag, 32
    while at < end:
        stop = min(at + step, end)
        differ = np.flatnonzero(words[at:stop] != words[at + lag : stop + lag])
        if len(differ):
            return at + int(differ[0])
        at, step = stop, 2 * step
    return end


def find_runs(words: np.ndarray, longest: int, least: int = 6, repeats: int = 4) -> list[tuple[int, int, int]]:
    """``start, length, period`` of every run, for texts of up to ``longest`` words laid end to end."""
    sequences, runs, below, up_to = _Sequences(words), [], 0, 1
    while repeats * (below + 1) <= longest and least <= longest:
        overlap = min(max(least, repeats * p) - p for p in range(below + 1, min(up_to, below + least) + 1))
        starts, lags = sequences.successive(overlap)
        fits = (lags > below) & (lags <= up_to)
        order = np.lexsort((starts[fits], lags[fits]))
        starts, lags = starts[fits][order], lags[fits][order]
        for lag, first, end in zip(*_groups(lags)):
            seeds, seed = starts[first:end], 0
            while seed < len(seeds):
                start = int(seeds[seed])
                covered = _reach(words, start + overlap, lag)
                if covered + lag - start >= max(least, repeats * lag):
                    runs.append((start, covered + lag - start, lag))
                seed = int(np.searchsorted(seeds, covered))
        below, up_to = up_to, 2 * up_to
    return sorted(runs)


def _groups(values: np.ndarray) -> tuple[list[int], list[int], list[int]]:
    """The distinct values of a sorted array, and where each begins and ends."""
    unique, first = np.unique(values, return_index=True)
    return unique.tolist(), first.tolist(), [*first[1:].tolist(), len(values)][: len(unique)]


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = 6, repeats: int = 4) -> DataFrame:
    """``key, n_words, runs, collapsed`` of each text.

    ``runs`` lists ``start`` (word number, from 0), ``length`` and ``period`` of each run by start,
    then period.  ``collapsed`` is the text's words joined by single spaces, each run cut
    down to its first period.  Words are separated by spaces and ``\\x09-\\x0D``; case matters.
    A null or empty text has no words, no runs and an empty ``collapsed``.  Texts are taken
    whole, however long; repeated rows and null keys are rows like any other.  Other
    columns are ignored.  ``repeats`` must be 3 or more.
    """
    if repeats < 3:
        raise ValueError("runs of fewer than three periods can't be told from chance overlaps")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            texts = [_WORD.findall(t or "") for t in part.column(text).to_pylist()]
            bounds = np.cumsum([0, *map(len, texts)])
            found = find_runs(_numbered(texts), int(np.diff(bounds).max()), least, repeats)
            owner = np.searchsorted(bounds, [start for start, _, _ in found], side="right") - 1
            runs: dict[int, list[dict[str, int]]] = {}
            for (start, length, period), k in zip(found, owner.tolist()):
                runs.setdefault(k, []).append({"start": start - int(bounds[k]), "length": length, "period": period})
            for k, own in runs.items():
                kept = np.ones(len(texts[k]), bool)
                for run in own:
                    kept[run["start"] + run["period"] : run["start"] + run["length"]] = False
                texts[k] = [texts[k][i] for i in np.flatnonzero(kept)]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(key),
                    pa.array(np.diff(bounds), pa.int64()),
                    pa.array([runs.get(k, []) for k in range(len(texts))], pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))),
                    pa.array(map(" ".join, texts), pa.string()),
                ],
                names=[key, "n_words", "runs", "collapsed"],
            )

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(f"`{key}`", f"`{text}`").mapInArrow(search, f"`{key}` {kind}, n_words long, runs {_RUNS}, collapsed string")
