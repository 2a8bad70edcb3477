"""Toxicity by a factorization machine over hashed terms.

A text is the set of its words and word beginnings, hashed into ``TERMS`` buckets.  Besides a weight
for each term the machine learns a short vector for each; the product of two
vectors is the weight of the pair.  So an insult can count more next to the
mention of a group than on its own, which added weights cannot express.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempest.llm.text import slices, text_bytes, word_hashes

TERMS = 1 << 18
FACTORS = 4
#: Bytes of the word beginnings that are terms too: inflected and compound words share them.
BEGINNINGS = (4, 7)
#: Labelled texts that the machine is fitted on at most, chosen evenly by the hash of their key.
FIT_ROWS = 20_000
#: A term is learned first if the share of label 1 among its texts is this many standard errors off the usual share.
LEAST_DEVIATION = 2.0
#: Any other term is learned if it occurs in so many texts: one that tells nothing alone may still tell in a pair.
LEAST_TEXTS = 20
RATE = 0.1
FACTOR_RATE = 0.01
EPOCHS = 20
BATCH = 256
#: Steps that a fit takes at least; few texts are read more often.
LEAST_STEPS = 1000

#: Bytes as they are, but for ASCII characters other than letters, which become spaces.
_LETTERS = np.array([b if b > 127 or chr(b).isalpha() else 0x20 for b in range(256)], np.uint8)


@dataclass
class Machine:
    """Weights of a fitted factorization machine; terms without one have none."""

    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def score(self, terms: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probabilities of texts given as runs of distinct terms."""
        return 1 / (1 + np.exp(-np.clip(self._sums(terms, offsets)[0], -30, 30)))

    def _sums(self, terms: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        own = self.factors[terms]
        total = _by_text(own, offsets)
        pairs = 0.5 * (total**2 - _by_text(own**2, offsets)).sum(axis=1)
        return self.bias + _by_text(self.linear[terms][:, None], offsets)[:, 0] + pairs, total


def _by_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    running = np.concatenate((np.zeros((1, values.shape[1])), np.cumsum(values, axis=0, dtype=np.float64)))
    return running[offsets[1:]] - running[offsets[:-1]]


def _beginnings(letters: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """The texts with all but the first ``size`` bytes of each word made spaces."""
    place = np.arange(len(letters), dtype=np.int64)
    before = np.where(letters == 0x20, place, -1)
    starts = offsets[:-1][offsets[:-1] < len(letters)]
    before[starts] = np.maximum(before[starts], starts - 1)
    return np.where(place - np.maximum.accumulate(before) > size, np.uint8(0x20), letters)


def text_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct terms of each text after one another, and where each text's terms begin.

    Terms are words and their ``BEGINNINGS``.  ASCII marks and digits end a word, so
    that those around it don't hide it.
    """
    data, offsets = text_bytes(texts)
    letters, offsets = _LETTERS[data[offsets[0] : offsets[-1]]], offsets - offsets[0]
    own = []
    for part in (letters, *(_beginnings(letters, offsets, size) for size in BEGINNINGS)):
        words, bounds = word_hashes(part, offsets)
        own.append(np.repeat(np.arange(len(texts)), np.diff(bounds)) * TERMS + (words >> np.uint64(40)).astype(np.int64) % TERMS)
    own = np.unique(np.concatenate(own))
    return (own % TERMS).astype(np.int32), np.searchsorted(own // TERMS, np.arange(len(texts) + 1))


def _telling(terms: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Which terms occur in texts of label 1 clearly more, or clearly less, often than chance has it."""
    texts = np.bincount(np.concatenate(terms), minlength=TERMS)
    positive = np.bincount(np.concatenate(terms), np.repeat(labels, [len(t) for t in terms]), TERMS)
    share = labels.mean()
    return np.abs(positive - share * texts) > LEAST_DEVIATION * np.sqrt(share * (1 - share) * texts + 1)


def fit_machine(terms: list[np.ndarray], labels: np.ndarray, seed: int = 1) -> Machine:
    """Fit by Adagrad on the logistic loss.

    Terms that tell alone are learned first.  Then all frequent terms learn what is
    left, if that helps with texts not fitted on: a trial on four fifths of the texts
    shows it on the others.  With few texts, chance in the many neutral terms would
    only drown the telling ones.
    Without texts of both labels the score is the share of label 1, or 0 without any.
    """
    positive = float(labels.sum())
    if not 0 < positive < len(labels):
        return Machine(30.0 if positive else -30.0, np.zeros(TERMS), np.zeros((TERMS, FACTORS)))
    rng = np.random.default_rng(seed)
    aside = rng.permutation(len(terms)) % 5 == 0
    fitted, others = ([terms[i] for i in np.flatnonzero(rows)] for rows in (~aside, aside))
    before, after = (_loss(machine, others, labels[aside]) for machine in _stages(fitted, labels[~aside], rng))
    stages = _stages(terms, labels, rng)
    machine = next(stages)
    return next(stages) if after < before else machine


def _loss(machine: Machine, terms: list[np.ndarray], labels: np.ndarray) -> float:
    """The logistic loss over the texts."""
    chance = machine.score(np.concatenate([np.zeros(0, np.int32), *terms]), np.cumsum([0, *map(len, terms)]))
    return float(-np.log(np.where(labels == 1, chance, 1 - chance)).sum())


def _stages(terms: list[np.ndarray], labels: np.ndarray, rng: np.random.Generator) -> Iterator[Machine]:
    """The machine with telling terms, then the same machine with all frequent terms."""
    # The prior odds stay in the bias, so that 0.5 remains the point of even odds.
    share = np.clip(labels.mean(), 1e-6, 1 - 1e-6) if len(labels) else 0.5
    machine = Machine(float(np.log(share / (1 - share))), np.zeros(TERMS), np.zeros((TERMS, FACTORS)))
    if not terms:
        yield from (machine, machine)
        return
    telling = _telling(terms, labels)
    _descend(machine, terms, labels, telling, rng)
    yield machine
    _descend(machine, terms, labels, telling | (np.bincount(np.concatenate(terms), minlength=TERMS) >= LEAST_TEXTS), rng)
    yield machine


def _descend(machine: Machine, terms: list[np.ndarray], labels: np.ndarray, used: np.ndarray, rng: np.random.Generator) -> None:
    """Go on fitting ``machine`` with the ``used`` terms of each text."""
    terms = [t[used[t]] for t in terms]
    new = used & ~machine.factors.any(axis=1)
    machine.factors[new] = rng.normal(0, 0.01, (int(new.sum()), FACTORS))
    seen_linear, seen_factors, seen_bias = np.full(TERMS, 1e-6), np.full((TERMS, FACTORS), 1e-6), 1e-6
    batches = max(1, len(terms) // BATCH)
    for _ in range(max(EPOCHS, LEAST_STEPS // batches)):
        order = rng.permutation(len(terms))
        for chosen in np.array_split(order, batches):
            batch = [terms[i] for i in chosen]
            offsets = np.concatenate(([0], np.cumsum([len(t) for t in batch])))
            flat = np.concatenate(batch)
            sums, total = machine._sums(flat, offsets)
            error = (1 / (1 + np.exp(-np.clip(sums, -30, 30))) - labels[chosen]) / len(chosen)
            row = np.repeat(np.arange(len(chosen)), np.diff(offsets))
            met, place = np.unique(flat, return_inverse=True)
            step = lambda values: np.bincount(place, values, len(met))
            linear = step(error[row]) + 1e-5 * machine.linear[met]
            own = machine.factors[flat]
            pair = error[row][:, None] * (total[row] - own)
            factors = np.stack([step(pair[:, k]) for k in range(FACTORS)], axis=1) + 1e-4 * machine.factors[met]
            seen_linear[met] += linear**2
            seen_factors[met] += factors**2
            seen_bias += error.sum() ** 2
            machine.linear[met] -= RATE * linear / np.sqrt(seen_linear[met])
            machine.factors[met] -= FACTOR_RATE * factors / np.sqrt(seen_factors[met])
            machine.bias -= 0.05 * error.sum() / np.sqrt(seen_bias)


def learn(docs: DataFrame, labels: DataFrame, label: str = "toxic", key: str = "doc_id", text: str = "text") -> Machine:
    """Fit a machine on labelled texts, on ``FIT_ROWS`` of them at most.

    Rows without a key, or with a label other than 0 or 1, are left out.  Texts
    become terms where they lie; only these reach the driver.
    """
    usable = labels.where(F.col(f"`{label}`").isin(0, 1)).select(F.col(f"`{key}`").alias("_key"), F.col(f"`{label}`").cast("double").alias("_label"))
    total = usable.count()
    if total > FIT_ROWS:
        # The share is a little smaller, so that chance doesn't exceed the bound; the limit only enforces it.
        usable = usable.where(F.pmod(F.xxhash64("_key"), F.lit(1_000_003)) < int(0.97 * 1_000_003 * FIT_ROWS / total)).limit(FIT_ROWS)
    rows = docs.select(F.col(f"`{key}`").alias("_key"), F.col(f"`{text}`").alias("_text")).join(usable, "_key").select("_text", "_label")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "_text"):
            terms, offsets = text_terms(part.column("_text"))
            packed = [terms[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary()), part.column("_label")], names=["terms", "label"])

    found = rows.mapInArrow(gather, "terms binary, label double").toArrow()
    # A fixed order, so that equal tables give equal machines.
    pairs = sorted(zip(found["terms"].to_pylist(), found["label"].to_pylist()))
    return fit_machine([np.frombuffer(t, np.int32) for t, _ in pairs], np.array([y for _, y in pairs]))


def with_score(docs: DataFrame, machine: Machine, text: str = "text", score: str = "score") -> DataFrame:
    """Replace the text by its probability of being toxic; an empty or null text has that of no terms."""
    kept = [f for f in docs.schema.fields if f.name not in (text, score)]
    names = [f.name for f in kept]
    used = np.flatnonzero(machine.factors.any(axis=1))
    weights = (machine.bias, used, machine.linear[used], machine.factors[used])

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bias, terms, linear, factors = weights
        own = Machine(bias, np.zeros(TERMS), np.zeros((TERMS, FACTORS)))
        own.linear[terms], own.factors[terms] = linear, factors
        for part in slices(batches, text):
            scores = own.score(*text_terms(part.column(text)))
            yield pa.RecordBatch.from_arrays([*(part.column(n) for n in names), pa.array(scores)], names=[*names, score])

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + [f"`{score}` double"])
    return docs.select(*(f"`{n}`" for n in names), f"`{text}`").mapInArrow(rate, schema)
