"""Log-likelihoods of documents under a language model learned from the corpus.

Counts of all words of the training texts come first.  The most frequent words are
symbols of a gated recurrent model (``recurrent``); all other words share one
symbol and are told apart by their counts.  Tasks train from common weights on
their own documents, and the weights are averaged after each round; the rounds together
read every training document once.  Scoring reads every document whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempest.llm import recurrent
from tempest.llm.checkpoints import share_checkpoints
from tempest.llm.text import slices, text_bytes, word_hashes

#: Symbols of the recurrent model at most: the end mark, all other words, and the most frequent words.
SYMBOLS = 1 << 14
END, OTHER = 0, 1
#: Words whose counts every task holds; the counts of rarer words are joined.
HELD_WORDS = 1 << 17
#: Rounds of training; each training document is read in one of them.
ROUNDS = 2
#: Weights are averaged in blocks of so many.
BLOCK = 1 << 12
SLICE = 24 << 20


def word_counts(docs: DataFrame, text: str) -> DataFrame:
    """``word, n``: how often each word, given by its hash, occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text, SLICE):
            words, n = np.unique(word_hashes(*text_bytes(part.column(text)))[0].view(np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(n)], names=["word", "n"])

    return docs.select(f"`{text}`").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _as_symbols(docs: DataFrame, key: str, text: str, held) -> DataFrame:
    """Each text as symbols, with what its frequent words add to the sums and the hashes of its other words."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts, symbols = held.value
        logs = np.log(counts + 1.0)
        for part in slices(batches, text):
            words, offsets = word_hashes(*text_bytes(part.column(text)))
            words = words.view(np.int64)
            place = np.minimum(np.searchsorted(known, words), max(0, len(known) - 1))
            found = known[place] == words if len(known) else np.zeros(len(words), bool)
            symbol = np.where(found, symbols[place], OTHER) if len(known) else np.full(len(words), OTHER)
            log = np.where(found, logs[place], 0.0) if len(known) else np.zeros(len(words))
            total = lambda values: np.diff(np.concatenate(([0], np.cumsum(values)))[offsets])
            closed = np.insert(symbol.astype(np.uint16), offsets[1:], END)
            ends = offsets + np.arange(len(offsets))
            rare = np.concatenate(([0], np.cumsum(~found)))[offsets]
            columns = [
                part.column(key),
                part.column("held_out"),
                pa.array(np.diff(offsets) + 1),
                pa.array(total(found)),
                pa.array(total(symbol == OTHER)),
                pa.array(total(log)),
                pa.array(total(np.where(symbol == OTHER, log, 0.0))),
                pa.array([closed[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary()),
                pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(words[~found])),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    kind = docs.schema[key].dataType.simpleString()
    schema = (
        f"`{key}` {kind}, held_out boolean, n_tokens long, n_found long, n_other long, "
        "log_found double, log_other double, symbols binary, rare array<long>"
    )
    names = [key, "held_out", "n_tokens", "n_found", "n_other", "log_found", "log_other", "symbols", "rare"]
    return docs.select(f"`{key}`", "held_out", f"`{text}`").mapInArrow(encode, schema)


def _streams(batches: Iterator[pa.RecordBatch]) -> list[np.ndarray]:
    return [np.frombuffer(x, np.uint16) for batch in batches for x in batch.column("symbols").to_pylist()]


def _train(encoded: DataFrame, weights: recurrent.Weights) -> recurrent.Weights:
    """The mean of the weights that the tasks reach from ``weights``, by the symbols they have read."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = np.concatenate([np.zeros(0, np.uint16), *_streams(batches)])
        if len(stream):
            flat = np.concatenate([v.ravel() for v in recurrent.train(weights, stream, END).values()])
            blocks = [flat[a : a + BLOCK].tobytes() for a in range(0, len(flat), BLOCK)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(blocks))), pa.array(blocks, pa.binary()), pa.array(np.full(len(blocks), len(stream)))],
                names=["block", "w", "n"],
            )

    def average(part: pa.Table) -> pa.Table:
        n = part["n"].to_numpy()
        total = sum(k * np.frombuffer(w.as_py(), np.float32).astype(np.float64) for k, w in zip(n, part["w"]))
        mean = (total / n.sum()).astype(np.float32).tobytes()
        return pa.table({"block": part["block"][:1], "w": pa.array([mean], pa.binary())})

    reached = encoded.select("symbols").mapInArrow(learn, "block long, w binary, n long")
    rows = reached.groupBy("block").applyInArrow(average, "block long, w binary").toArrow().sort_by("block")
    if not rows.num_rows:
        return weights
    flat = np.frombuffer(b"".join(rows["w"].to_pylist()), np.float32)
    bounds = np.cumsum([v.size for v in weights.values()])[:-1]
    return {k: part.reshape(v.shape) for (k, v), part in zip(weights.items(), np.split(flat, bounds))}


def _scored(encoded: DataFrame, weights: recurrent.Weights) -> DataFrame:
    """``row`` and ``log_model``: the recurrent model's natural log probability of each document's symbols."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices((b for b in batches), "symbols", SLICE // 2):
            logs = recurrent.log_likelihoods(weights, _streams(iter([part])), END)
            yield pa.RecordBatch.from_arrays([*(part.column(n) for n in kept), pa.array(logs)], names=[*kept, "log_model"])

    fields = [f for f in encoded.schema.fields if f.name not in ("symbols", "rare")]
    kept = [f.name for f in fields]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    return encoded.drop("rare").mapInArrow(score, f"{schema}, log_model double")


def score_documents(docs: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probabilities of whole documents, learned from those that are not held out.

    Returns ``key, held_out, n_tokens, n_known, train_tokens, base_score, score``.  Tokens are
    the words with A-Z in lower case and one end mark.  ``base_score`` is that of
    single words by their counts with one added.  A null text is empty: it has the end mark only.
    Repeated rows count as often as they occur.  Without training documents all words are unknown.
    """
    spark = docs.sparkSession
    share_checkpoints(spark)
    docs = docs.select(f"`{key}`", f"`{text}`", held_out.alias("held_out"))
    training = docs.where(~F.col("held_out"))
    ends = training.count()
    counts = word_counts(training, text).checkpoint()
    n_words, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    n_all, distinct_all = n_words + ends, distinct + (ends > 0)

    top = counts.orderBy(F.desc("n"), "word").limit(HELD_WORDS).toArrow()
    words, n = top["word"].to_numpy(), top["n"].to_numpy()
    by_count = np.lexsort((words, -n))
    symbols = np.full(len(words), OTHER, np.uint16)
    # A power of two that holds all words, if they are few.
    size = min(SYMBOLS, 1 << (distinct + 1).bit_length())
    in_model = by_count[: size - 2]
    symbols[in_model] = np.arange(2, 2 + len(in_model))
    order = np.argsort(words)
    held = spark.sparkContext.broadcast((words[order], n[order], symbols[order]))
    frequency = np.zeros(size)
    frequency[2 : 2 + len(in_model)] = n[in_model]
    other_words, other_distinct = n_words - int(n[in_model].sum()), distinct - len(in_model)
    frequency[[END, OTHER]] = ends, other_words

    encoded = _as_symbols(docs, key, text, held).checkpoint().withColumn("row", F.monotonically_increasing_id())
    weights = recurrent.new_weights(frequency)
    lot = F.pmod(F.xxhash64("row"), F.lit(ROUNDS))
    for turn in range(ROUNDS):
        weights = _train(encoded.where(~F.col("held_out") & (lot == turn)), weights)

    rare = encoded.select("row", F.explode("rare").alias("word")).join(counts, "word").groupBy("row").agg(
        F.count("*").alias("n_rare"), F.sum(F.log(F.col("n") + 1)).alias("log_rare")
    )
    nil = lambda c: F.coalesce(F.col(c), F.lit(0))
    scored = _scored(encoded, weights).join(rare, "row", "left")
    # The end mark is a token like the words: seen once per training document.
    base = nil("log_found") + nil("log_rare") + float(np.log(ends + 1)) - F.col("n_tokens") * float(np.log(n_all + distinct_all + 1))
    others = F.col("log_other") + nil("log_rare") - F.col("n_other") * float(np.log(other_words + other_distinct + 1))
    ln10 = float(np.log(10))
    return scored.select(
        f"`{key}`",
        "held_out",
        "n_tokens",
        (F.col("n_found") + nil("n_rare") + int(ends > 0)).cast("long").alias("n_known"),
        F.lit(n_all).cast("long").alias("train_tokens"),
        (base / ln10).alias("base_score"),
        ((F.col("log_model") + others) / ln10).alias("score"),
    )
