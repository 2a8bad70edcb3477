"""Packing of documents into sequences of fixed length, improved by exchanges.

Documents longer than a sequence are cut; nothing else is.  Pieces are dealt
evenly to groups of bounded size.  In a group best fit gives a first packing;
then pieces change places between sequences that are not full -- one moves, one
is exchanged for one, or two for one -- whenever that fills the fuller of the two
further, which raises the sum of squared fills, until sequences run empty.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempest.llm.checkpoints import share_checkpoints
from tempest.llm.text import slices
from tempest.llm.tokens import encoder

#: Pieces that one task packs; a group's last sequence may stay partly empty.
GROUP_PIECES = 16_384


def pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokens of whole texts plus ``end_id``, cut where they exceed ``capacity``.

    Returns ``key, piece, start, length, ids_crc32``.  Of a longer document the first
    piece takes what is left over, all others are full.  A null text is empty and
    has the end token only.
    """
    end = int(end_id).to_bytes(4, "little")
    kind = docs.schema[key].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for part in slices(batches, text):
            rows = []
            for row, value in enumerate(part.column(text).to_pylist()):
                ids = encode(value) + end
                total = len(ids) // 4
                at, first = 0, total % capacity or capacity
                for number, stop in enumerate(range(first, total + 1, capacity)):
                    rows.append((row, number, at, stop - at, zlib.crc32(ids[4 * at : 4 * stop])))
                    at = stop
            columns = [pa.array(c) for c in zip(*rows)]
            yield pa.RecordBatch.from_arrays(
                [part.column(key).take(columns[0]), columns[1].cast(pa.int32()), *columns[2:]],
                names=[key, "piece", "start", "length", "ids_crc32"],
            )

    return docs.select(f"`{key}`", f"`{text}`").mapInArrow(
        cut, f"`{key}` {kind}, piece int, start long, length long, ids_crc32 long"
    )


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Put each piece, longest first, into the sequence with the least room that takes it."""
    bins: list[list[int]] = []
    by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set where a sequence with room r is open
    for item in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
            bins[chosen].append(item)
        else:
            room, chosen = capacity, len(bins)
            bins.append([item])
        if left := room - size:
            by_room.setdefault(left, []).append(chosen)
            rooms |= 1 << left
    return bins


def exchange(bins: list[list[int]], lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Empty sequences by moves, one-for-one and two-for-one exchanges between those not full.

    The emptiest sequence gives, a fuller one gets; each step takes what fills the
    getter most.  Ends when the room elsewhere can't take one more sequence, or
    after a pass that has emptied none.
    """
    fills = np.array([int(lengths[b].sum()) for b in bins], np.int64)
    items = np.array([i for k, b in enumerate(bins) if fills[k] < capacity for i in b], np.int64)
    if not len(items):
        return bins
    home = np.empty(len(lengths), np.int64)
    for k, b in enumerate(bins):
        home[b] = k
    sizes = lengths[items].astype(np.int64)
    place = home[items]  # the sequence of each item that takes part
    members: dict[int, set[int]] = {}
    for j, k in enumerate(place.tolist()):
        members.setdefault(k, set()).add(j)

    def shift(js: list[int], to: int) -> None:
        for j in js:
            members[int(place[j])].discard(j)
            members[to].add(j)
            fills[place[j]] -= sizes[j]
            fills[to] += sizes[j]
            place[j] = to

    def step(giver: int) -> bool:
        own = sorted(members[giver], key=lambda j: -sizes[j])
        getters = np.array([k for k in members if k != giver and members[k] and fills[giver] <= fills[k] < capacity], np.int64)
        if not len(getters):
            return False
        room = capacity - fills[getters]
        for j in own:
            fits = np.flatnonzero(room >= sizes[j])
            if len(fits):
                shift([j], int(getters[fits[np.argmin(room[fits])]]))
                return True
        spare = np.where((fills[place] >= fills[giver]) & (place != giver), capacity - fills[place], 0)
        offers = [[j] for j in own[:8]] + [[a, b] for k, a in enumerate(own[:6]) for b in own[k + 1 : 6]]
        best, gain = None, 0
        for offer in offers:
            more = sizes[offer].sum() - sizes
            more = np.where(more <= spare, more, 0)
            top = int(np.argmax(more))
            if more[top] > gain:
                best, gain = (offer, top), more[top]
        if best:
            to = int(place[best[1]])
            shift([best[1]], giver)
            shift(best[0], to)
        return best is not None

    emptied = True
    while emptied:
        emptied = False
        for giver in sorted(members, key=lambda k: fills[k]):
            open_room = sum(capacity - int(fills[k]) for k in members if members[k] and k != giver)
            if not members[giver]:
                continue
            if open_room < fills[giver]:
                break
            while members[giver] and step(giver):
                pass
            if not members[giver]:
                emptied = True
    changed = {k: items[sorted(js)].tolist() for k, js in members.items()}
    return [b for k, own in enumerate(bins) if (b := changed.get(k, own))]


def pack(parts: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset``: where each piece lies in sequences of ``capacity`` tokens.

    Pieces fill their sequence without gaps from 0.  A null length counts as 0;
    one over ``capacity`` is an error.  Repeated rows are packed as often as they
    occur; columns named like the added ones are replaced, any other name may
    occur.  An empty table gives an empty one.  The rows are written
    once to the checkpoint folder, so their number is known and a lost executor
    repeats no tokenizing.
    """
    spark = parts.sparkSession
    share_checkpoints(spark)
    size = F.coalesce(F.col(f"`{length}`"), F.lit(0)).cast("long")
    # The table's own columns stay in one, apart from the helper columns.
    fixed = parts.drop("sequence_id", "offset").select(F.struct("*").alias("_piece"), size.alias("_size")).checkpoint()
    numbered = fixed.select("*", F.monotonically_increasing_id().alias("_row"))
    too_long = F.raise_error(F.concat(F.lit("longer than a sequence: "), F.col("_size")))
    numbered = numbered.withColumn("_size", F.when(F.col("_size") > capacity, too_long.cast("long")).otherwise(F.col("_size")))
    groups = max(1, round(numbered.where(F.col("_size") < capacity).count() / GROUP_PIECES))
    # Full pieces are sequences of their own; their numbers are negative.
    full = numbered.where(F.col("_size") == capacity).select(
        "_piece.*", (-1 - F.col("_row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )

    def arrange(group: pd.DataFrame) -> pd.DataFrame:
        lengths = group["_size"].to_numpy()
        sequence, offset = np.empty(len(group), np.int64), np.empty(len(group), np.int64)
        base = int(group["_group"].iloc[0]) << 32
        for number, members in enumerate(exchange(best_fit(lengths, capacity), lengths, capacity)):
            own = lengths[members]
            sequence[members] = base + number
            offset[members] = np.cumsum(own) - own
        return pd.DataFrame({"_row": group["_row"].to_numpy(), "sequence_id": sequence, "offset": offset})

    rest = numbered.where(F.col("_size") < capacity)
    placed = (
        rest.select("_row", "_size", F.pmod(F.xxhash64("_row"), F.lit(groups)).alias("_group"))
        .groupBy("_group")
        .applyInPandas(arrange, "_row long, sequence_id long, offset long")
    )
    joined = rest.join(placed, "_row").select("_piece.*", "sequence_id", "offset")
    return joined.unionByName(full)
