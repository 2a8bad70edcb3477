"""Spelling variants: rare words that are one letter away from a much more frequent one.

The words of all texts are counted first.  Near words are then found with full-text
indexes over the delimited vocabulary.  One of two near words' halves is always the
same in both, so each word is searched twice: from its end, matching the second half
exactly and extending across the first with one error, and from its beginning the other
way round.  A search narrows an interval of suffix ranks, letter by letter.  Searching
from the beginning uses an index of the reversed words, so both are one procedure.

The vocabulary is dealt over tasks by word length and by the letters that every search
must match exactly, so a word meets only those that can be near it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempest.llm.checkpoints import share_checkpoints
from tempest.llm.text import slices

_LETTERS = re.compile(r"[A-Za-zÀ-ÿ]+")
#: Different words that a task counts before it passes them on.
COUNTED_WORDS = 200_000
#: Words of one index; a group of more is searched index by index.
INDEX_WORDS = 20_000


def word_counts(docs: DataFrame, text: str = "text", least_length: int = 6) -> DataFrame:
    """``word, n``: how often each run of letters of at least this length occurs; A-Z count as a-z."""

    def emitted(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"word": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for part in slices(batches, text):
            for words in part.column(text).to_pylist():
                # Lower-casing bytes changes A-Z only.
                counts.update(_LETTERS.findall((words or "").encode().lower().decode()))
            if len(counts) > COUNTED_WORDS:
                yield emitted(counts)
                counts = Counter()
        yield emitted(counts)

    counted = docs.select(f"`{text}`").mapInArrow(count, "word string, n long").where(F.char_length("word") >= least_length)
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def _codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words, each word ended by 0, and where each begins."""
    joined = "\0".join([*words, ""])
    letters = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.int64)
    return letters, np.concatenate(([0], np.flatnonzero(letters == 0)[:-1] + 1)).astype(np.int64)


class VocabularyIndex:
    """Full-text index over delimited words: intervals of suffix ranks, extended to the left."""

    def __init__(self, words: list[str]):
        letters, begins = _codes(words)
        self.alphabet, symbols = np.unique(letters, return_inverse=True)
        # Delimiters differ in rank, by the word they end, so no two suffixes are equal.
        ends = np.flatnonzero(symbols == 0)
        rank = symbols + len(ends)
        rank[ends] = np.arange(len(ends))
        span = 1
        while True:
            later = np.concatenate((rank[span:], np.zeros(min(span, len(rank)), np.int64)))
            pair = rank * (len(rank) + len(ends) + len(self.alphabet)) + later
            order = np.argsort(pair, kind="stable")
            rank = np.empty_like(order)
            rank[order] = np.concatenate(([0], np.cumsum(np.diff(pair[order]) != 0)))
            if rank.max() == len(rank) - 1:
                break
            span *= 2
        before = symbols[order - 1]
        #: How often each symbol stands before the first suffixes by rank.
        self.seen = np.zeros((len(order) + 1, len(self.alphabet)), np.int32)
        np.cumsum(before[:, None] == np.arange(len(self.alphabet)), axis=0, out=self.seen[1:])
        self.first = np.concatenate(([0], np.cumsum(np.bincount(symbols, minlength=len(self.alphabet)))))[:-1]
        #: Ranks of the suffixes that are whole words, and those words.
        self.whole = np.flatnonzero(before == 0)
        self.word = np.searchsorted(begins, order[self.whole])

    def near(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a given and an indexed word with one error in the given word's first half; a middle letter is part of both."""
        letters, begins = _codes(words)
        known = np.searchsorted(self.alphabet, letters)
        symbols = np.where(self.alphabet[np.minimum(known, len(self.alphabet) - 1)] == letters, known, -1)
        length = np.diff(np.append(begins, len(letters))) - 1
        half = (length + 1) // 2
        # The search begins with the delimiter at the end of every word.
        low, high = np.zeros(len(words), np.int64), np.full(len(words), self.seen[-1, 0], np.int64)
        exact = np.arange(len(words)), length.copy(), low, high
        wrong = tuple(np.zeros(0, np.int64) for _ in range(4))
        found = []
        while len(exact[0]) or len(wrong[0]):
            errors = self._with_error(symbols, begins, *(part[exact[1] <= half[exact[0]]] for part in exact))
            wrong = tuple(map(np.concatenate, zip(self._matched(symbols, begins, *wrong), errors)))
            done = wrong[1] == 0
            found.append(self._words(*(part[done] for part in (wrong[0], wrong[2], wrong[3]))))
            wrong = tuple(part[~done] for part in wrong)
            exact = self._matched(symbols, begins, *exact)
        return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.int64),) * 2

    def _matched(self, symbols, begins, word, left, low, high):
        """States whose next letter to the left occurs, one letter on."""
        open_ = left > 0
        word, left, low, high = word[open_], left[open_] - 1, low[open_], high[open_]
        symbol = symbols[begins[word] + left]
        low, high = self.first[symbol] + self.seen[low, symbol], self.first[symbol] + self.seen[high, symbol]
        kept = (symbol >= 0) & (high > low)
        return word[kept], left[kept], low[kept], high[kept]

    def _with_error(self, symbols, begins, word, left, low, high):
        """All ways to go on with an error: a letter of the word missing, one too many before it, or another one."""
        state, symbol = np.nonzero(self.seen[high] > self.seen[low])
        state, symbol = state[symbol > 0], symbol[symbol > 0]
        new = self.first[symbol] + self.seen[low[state], symbol], self.first[symbol] + self.seen[high[state], symbol]
        next_left = left[state] - 1
        other = (next_left >= 0) & (symbols[begins[word[state]] + np.maximum(next_left, 0)] != symbol)
        skipped = left > 0
        parts = (
            (word[state], left[state], *new),
            (word[state][other], next_left[other], new[0][other], new[1][other]),
            (word[skipped], left[skipped] - 1, low[skipped], high[skipped]),
        )
        return tuple(map(np.concatenate, zip(*parts)))

    def _words(self, word, low, high):
        """The indexed words that intervals stand for, once all letters are matched."""
        start, end = np.searchsorted(self.whole, low), np.searchsorted(self.whole, high)
        size = end - start
        at = np.repeat(start - np.concatenate(([0], np.cumsum(size)[:-1])), size) + np.arange(size.sum())
        return np.repeat(word, size), self.word[at]


def _near_in_group(group: pa.Table) -> pa.Table:
    indexed = group.filter(group.column("asks").to_numpy() == 0)
    asking = group.filter(group.column("asks").to_numpy() == 1).column("turned").unique().to_pylist()
    pairs = [([], [], [])]
    for start in range(0, indexed.num_rows if asking else 0, INDEX_WORDS):
        part = indexed.slice(start, INDEX_WORDS)
        words, counts = part.column("turned").to_pylist(), part.column("n").to_numpy()
        asked, found = VocabularyIndex(words).near(asking)
        once = set(zip(asked.tolist(), found.tolist()))
        pairs.append(([asking[a] for a, _ in once], [words[f] for _, f in once], [int(counts[f]) for _, f in once]))
    word, near, n = (sum(column, []) for column in zip(*pairs))
    backward = group.column("backward")[0].as_py()
    turn = (lambda w: w[::-1]) if backward else (lambda w: w)
    return pa.table({"word": pa.array(map(turn, word), pa.string()), "near": pa.array(map(turn, near), pa.string()), "near_n": pa.array(n, pa.int64())})


def near_words(words: DataFrame, least_length: int = 6) -> DataFrame:
    """``word, near, near_n``: all pairs of words (``word, n``) that differ by one inserted, deleted or replaced letter."""
    length = F.char_length("turned")
    turned = words.select("n", F.posexplode(F.array("word", F.reverse("word"))).alias("backward", "turned"))
    # Letters at the end of a word that no search across its other half may change.
    fixed = lambda n: F.greatest(F.lit(least_length // 2), F.floor((n - 1) / 2)).cast("int")
    group = lambda n: F.xxhash64(n, F.expr("turned").substr(length - fixed(n) + 1, fixed(n)))
    to = F.array(
        F.struct(F.lit(0).alias("asks"), group(length).alias("at")), *(F.struct(F.lit(1).alias("asks"), group(length + k).alias("at")) for k in (-1, 0, 1))
    )
    groups = -(-words.count() // INDEX_WORDS) or 1
    sent = turned.select("backward", "turned", "n", F.explode(to).alias("to")).select("backward", "turned", "n", "to.asks", F.pmod("to.at", F.lit(groups)).alias("bucket"))
    return sent.groupBy("backward", "bucket").applyInArrow(_near_in_group, "word string, near string, near_n long").distinct()


def spelling_variants(docs: DataFrame, text: str = "text", least_length: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of every word that is long and frequent enough.

    A word is a run of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z as a-z.  ``form`` is its
    most frequent near word (of equally frequent ones the smallest), if that occurs at least
    ``ratio`` times as often; ``root`` is where following forms ends, the word itself without one.
    ``n_near`` counts its near words.  Null and empty texts have no words; texts are counted whole,
    repeated rows each time.  Other columns are ignored.  ``ratio`` must be 2 or more, so that
    following forms comes to an end.
    """
    if ratio < 2:
        raise ValueError("a form must be at least twice as frequent as its word")
    share_checkpoints(docs.sparkSession)
    words = word_counts(docs, text, least_length).where(F.col("n") >= least_count).checkpoint()
    near = near_words(words, least_length).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    )
    usual = -F.col("best.order") >= ratio * F.col("n")
    forms = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.order")).alias("form_n"),
    ).checkpoint()
    steps = forms.where("form is not null").select(F.col("word").alias("root"), F.col("form").alias("next"))
    rooted = forms.withColumn("root", F.coalesce("form", "word"))
    # Counts grow with every step, so there are few.
    while True:
        rooted = rooted.join(steps, "root", "left").withColumn("root", F.coalesce("next", "root")).checkpoint()
        if rooted.where("next is not null").isEmpty():
            return rooted.select("word", "form", "root", "n", "n_near", "form_n")
        rooted = rooted.drop("next")
