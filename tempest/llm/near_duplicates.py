"""Near duplicates: an exact Jaccard join over word shingles, cut vertically.

Every text is the set of its distinct five-word shingles.  Two texts link if the
sets share at least ``threshold`` of their union.

Shingles are first dealt over fragments by hash.  A fragment counts in how many sets
each shingle occurs; this gives the global order, rare shingles first.  A set that
shares less than ``threshold`` of its own size with all others together has no partner;
few sets remain.  The order is then cut into fragments of equally frequent shingles.  The
overlap of a candidate pair is counted in each fragment separately and summed per pair.

Two sets that link meet in a shingle near the beginning of their orders, and what lies
behind that shingle limits how large a partner can be.  A group of many near copies has
links between all its members.  They are not listed: where sets meet, each is first
compared with one leader, the set with the fewest shingles before.  After that only sets
of different components are compared that sizes allow to link, so a group costs about as
many pairs as it has members, and no link between components is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempest.llm.checkpoints import share_checkpoints
from tempest.llm.columns import unused
from tempest.llm.components import components
from tempest.llm.text import shingle_hashes, slices, text_bytes, word_hashes

SHINGLE = 5
THRESHOLD = 0.75
#: Tables of so many rows of two numbers may go to every task.
BROADCAST_ROWS = 100_000
#: Shingles of a fragment, about.
FRAGMENT = 1 << 21
#: Bits of a shingle's number below its frequency; of all bits of its hash, they are kept.
ORDER_BITS = 58
#: Shingles in more sets count as equally frequent.
FREQUENT = 31
_COLUMNS = ["part", "sets", "sizes", "owners", "shingles"]
_ENTRY = "part int, sets binary, sizes binary, owners binary, shingles binary"


def _sets(texts: pa.Array) -> Iterator[tuple[np.ndarray, int]]:
    """The distinct shingles of each text and a number for the set, equal only for equal sets."""
    hashes, offsets = shingle_hashes(*word_hashes(*text_bytes(texts)), SHINGLE)
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        own = np.unique(hashes[a:b])
        number = (own * (own >> np.uint64(29) | np.uint64(1))).sum(dtype=np.uint64) ^ own.sum(dtype=np.uint64) >> np.uint64(1)
        yield own, int(np.int64(number.astype(np.int64)))


def with_set(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``key, n_shingles, set_id`` of each text; without words the set is empty and ``set_id`` null."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            found = [(len(own), number if len(own) else None) for own, number in _sets(part.column(text))]
            sizes, numbers = zip(*found)
            yield pa.RecordBatch.from_arrays(
                [part.column(key), pa.array(sizes, pa.int64()), pa.array(numbers, pa.int64())], names=[key, "n_shingles", "set_id"]
            )

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(f"`{key}`", f"`{text}`").mapInArrow(measure, f"`{key}` {kind}, n_shingles long, set_id long")


def _entries(part: int, sets: np.ndarray, sizes: np.ndarray, owners: np.ndarray, shingles: np.ndarray) -> tuple:
    """A row with shingles and their sets; only sets that occur are named."""
    used, owners = np.unique(owners, return_inverse=True)
    return part, sets[used].tobytes(), sizes[used].tobytes(), owners.astype(np.uint32).tobytes(), shingles.tobytes()


def _gathered(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The entries of all rows together: sets, their sizes, and per shingle its set's index and itself."""
    read = lambda name, dtype: [np.frombuffer(x, dtype) for x in rows[name]]
    sets, owners = read("sets", np.int64), read("owners", np.uint32)
    before = np.cumsum([0, *map(len, sets)])[:-1]
    unique, first, same = np.unique(np.concatenate(sets), return_index=True, return_inverse=True)
    owner = same[np.concatenate([o + b for o, b in zip(owners, before)])]
    return unique, np.concatenate(read("sizes", np.int32))[first], owner, np.concatenate(read("shingles", np.uint64))


def shared_sets(docs: DataFrame, text: str, threshold: float, fragments: int) -> DataFrame:
    """Sets that may have a partner, with the shingles that other sets have too.

    One row ``set_id, size, fragment, before, shingles`` for each fragment of the global order in
    which a set has some; ``before`` counts the set's shingles ahead of them.
    """

    def packed(rows: list[tuple]) -> list[pa.Array]:
        return [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32()] + 4 * [pa.binary()])]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text, 8 << 20):
            own = {number: found for found, number in _sets(part.column(text)) if len(found)}
            if not own:
                continue
            sets, sizes = np.array(list(own), np.int64), np.array([len(s) for s in own.values()], np.int32)
            shingles, owners = np.concatenate(list(own.values())), np.repeat(np.arange(len(sets)), sizes)
            fragment = (shingles >> np.uint64(32)) * np.uint64(fragments) >> np.uint64(32)
            order = np.argsort(fragment.astype(np.uint16 if fragments < 1 << 16 else np.uint32), kind="stable")
            bounds = np.searchsorted(fragment[order], np.arange(fragments + 1))
            cuts = [(f, order[a:b]) for f, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])) if b > a]
            yield pa.RecordBatch.from_arrays(packed([_entries(f, sets, sizes, owners[own], shingles[own]) for f, own in cuts]), names=_COLUMNS)

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        sets, sizes, owner, shingle = _gathered(rows)
        order = np.lexsort((owner, shingle))
        shingle, owner = shingle[order], owner[order]
        # Copies of a set come from several tasks; each counts once.
        new = np.concatenate(([True], (shingle[1:] != shingle[:-1]) | (owner[1:] != owner[:-1])))
        shingle, owner = shingle[new], owner[new]
        first = np.flatnonzero(np.concatenate(([True], shingle[1:] != shingle[:-1])))
        times = np.diff(np.append(first, len(shingle)))
        times = np.repeat(times, times)
        often = times > 1
        ordered = np.minimum(times[often], FREQUENT).astype(np.uint64) << np.uint64(ORDER_BITS) | shingle[often] >> np.uint64(64 - ORDER_BITS)
        owner = owner[often]
        bucket = (sets[owner].astype(np.uint64) >> np.uint64(17)) % np.uint64(fragments)
        order = np.argsort(bucket, kind="stable")
        bounds = np.searchsorted(bucket[order], np.arange(fragments + 1))
        out = [_entries(k, sets, sizes, owner[order[a:b]], ordered[order[a:b]]) for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])) if b > a]
        return pd.DataFrame(out, columns=_COLUMNS)

    def total(rows: pd.DataFrame) -> pd.DataFrame:
        sets, sizes, owner, shingle = _gathered(rows)
        counts = np.bincount(owner, minlength=len(sets))
        kept = (counts >= threshold * sizes - 1e-9)[owner]
        owner, shingle = owner[kept], shingle[kept]
        order = np.lexsort((shingle, owner))
        owner, shingle = owner[order], shingle[order].astype(np.int64)
        fragment = shingle >> ORDER_BITS
        starts = np.flatnonzero(np.concatenate((np.ones(min(1, len(owner)), bool), (owner[1:] != owner[:-1]) | (fragment[1:] != fragment[:-1]))))
        own = owner[starts]
        before = sizes[own] - counts[own] + starts - np.searchsorted(owner, own)
        pieces = pd.Series(np.split(shingle, starts[1:]) if len(starts) else [], dtype=object)
        return pd.DataFrame({"set_id": sets[own], "size": sizes[own], "fragment": fragment[starts], "before": before, "shingles": pieces})

    entries = docs.select(f"`{text}`").mapInArrow(cut, _ENTRY)
    # As many tasks as fragments, so that no task grows with the table.
    dealt = lambda rows: rows.repartition(fragments, "part").groupBy("part")
    return dealt(dealt(entries).applyInPandas(count, _ENTRY)).applyInPandas(total, "set_id long, size int, fragment int, before int, shingles array<long>")


def _small(rows: DataFrame) -> DataFrame:
    """Rows of a few numbers, sent to every task if they are few and shuffled otherwise."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` of sets that are similar enough: overlaps are counted by fragment and summed per pair."""
    side = lambda n: sets.select(F.col("set_id").alias(n), "fragment", F.col("size").alias(f"size_{n}"), F.col("shingles").alias(f"in_{n}"))
    met = side("a").join(_small(pairs), "a").join(side("b"), ["b", "fragment"])
    partial = F.size(F.array_intersect("in_a", "in_b"))
    summed = met.groupBy("a", "b").agg(F.sum(partial).alias("shared"), F.first("size_a").alias("size_a"), F.first("size_b").alias("size_b"))
    return summed.where(100 * F.col("shared") >= percent * (F.col("size_a") + F.col("size_b") - F.col("shared"))).select("a", "b")


def _meetings(sets: DataFrame, percent: int) -> DataFrame:
    """``shingle, set_id, size, ahead, reach`` of the shingles in which a set can first meet a partner.

    ``ahead`` counts the set's shingles before it, ``reach`` is the size of the largest possible partner.
    """
    prefix = F.col("size") - F.ceil(percent * F.col("size") / 100) + 1
    first = F.slice("shingles", F.lit(1), F.greatest(prefix - F.col("before"), F.lit(0)).cast("int"))
    met = sets.select("set_id", "size", "before", F.posexplode(first).alias("at", "shingle")).withColumn("ahead", F.col("before") + F.col("at"))
    reach = F.floor(((100 + percent) * (F.col("size") - F.col("ahead")) - percent * F.col("size")) / percent)
    return met.select("shingle", "set_id", "size", "ahead", reach.alias("reach"))


def _open(met: DataFrame) -> DataFrame:
    """Meetings where sizes allow a link with a set of another component."""
    for _ in range(2):
        ends = met.groupBy("shingle").agg(
            F.min("component").alias("low"), F.max("component").alias("high"),
            F.min(F.struct("size", "component")).alias("least"), F.max(F.struct("reach", "component")).alias("most"),
        )
        own = lambda end: F.col("component") == F.col(f"{end}.component")
        fits = (own("least") | (F.col("least.size") <= F.col("reach"))) & (own("most") | (F.col("most.reach") >= F.col("size")))
        met = met.join(ends.where("low <> high"), "shingle").where(fits).select(*met.columns).checkpoint()
    return met


def _pairs(met: DataFrame, others: DataFrame) -> DataFrame:
    """The pairs ``a, b`` that meet in a shingle, belong to different components and are near enough in size."""
    other = others.select("shingle", F.col("set_id").alias("b"), F.col("size").alias("size_b"), F.col("reach").alias("reach_b"), F.col("component").alias("component_b"))
    near = (F.col("size_b") <= F.col("reach")) & (F.col("size") <= F.col("reach_b")) & (F.col("component") != F.col("component_b"))
    ends = F.least("set_id", "b").alias("a"), F.greatest("set_id", "b").alias("b")
    return met.join(other, "shingle").where(near).select(*ends).distinct().checkpoint()


def set_components(sets: DataFrame, threshold: float) -> DataFrame:
    """``node, component`` of all sets that are linked with another."""
    percent = round(100 * threshold)
    met = _open(_meetings(sets, percent).withColumn("component", F.col("set_id")))
    first = F.min_by(F.struct("set_id", "size", "reach", "component"), F.struct("ahead", "set_id"))
    leaders = met.groupBy("shingle").agg(first.alias("leader")).select("shingle", "leader.*")
    links = _linked(_pairs(met, leaders), sets, percent).checkpoint()
    found = components(links)
    grouped = met.drop("component").join(_small(found), F.col("set_id") == F.col("node"), "left")
    left = _open(grouped.select(*(c for c in met.columns if c != "component"), F.coalesce("component", "set_id").alias("component")))
    more = _linked(_pairs(left, left), sets, percent).checkpoint()
    return found if more.isEmpty() else components(links.union(more))


def near_duplicate_components(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``key, n_shingles, component_id`` of each row; linked texts have the smallest key among them.

    A-Z counts as a-z.  A text under five words has its whole sequence as its only
    shingle; one without words, or null, is linked with nothing and keeps its own key.
    Rows with a null key take part; a component of only such rows has a null id.  Rows that
    repeat a key are texts of their own.  ``threshold`` counts in whole percent.
    """
    share_checkpoints(docs.sparkSession)
    rows = with_set(docs, key, text).checkpoint()
    shingles = rows.agg(F.sum("n_shingles")).first()[0] or 0
    fragments = max(-(-shingles // FRAGMENT), docs.sparkSession.sparkContext.defaultParallelism)
    sets = shared_sets(docs, text, threshold, fragments).checkpoint()
    found = set_components(sets, threshold)
    least = rows.where("set_id is not null").groupBy("set_id").agg(F.min(f"`{key}`").alias("_key"))
    named = least.join(found, F.col("set_id") == F.col("node"), "left").select(
        F.col("set_id").alias("_set"), F.coalesce("component", "set_id").alias("_component"), "_key"
    ).checkpoint()
    ids = named.groupBy("_component").agg(F.min("_key").alias("component_id"))
    by_set = named.join(ids, "_component").select("_set", "component_id")
    joined = rows.join(by_set, F.col("set_id") == F.col("_set"), "left")
    return joined.select(f"`{key}`", "n_shingles", F.when(F.col("set_id").isNull(), F.col(f"`{key}`")).otherwise(F.col("component_id")).alias("component_id"))


def without_near_duplicates(docs: DataFrame, text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """One row of each group of near duplicates, the first in the table, and all other rows.

    Rows are told apart by their place, so repeated or null keys don't matter;
    ``docs`` must give its rows in the same order when read again, as files do.
    """
    row = unused(docs, "_row")
    placed = docs.withColumn(row, F.monotonically_increasing_id())
    groups = near_duplicate_components(placed, row, text, threshold)
    first = groups.where(F.col(row) == F.col("component_id")).select(row)
    return placed.join(first, row, "left_semi").select(*(f"`{c}`" for c in docs.columns))
