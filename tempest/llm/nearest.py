"""Exact top-k search: every query vector against all vectors, by inner product.

Queries are dealt over tiles and all vectors over shards.  One task multiplies the
queries of a tile with the vectors of a shard, block by block, and keeps the ``k``
best of each query; it holds the tile and one block, whatever the shard's size.
The lists of the shards are then merged, ``MERGED`` at a time, until one is left.

Components are scaled and rounded down to integers, so scores are exact and
equal scores are real ties; the smaller key wins them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Queries of a tile and vectors of a shard, about.
TILE_ROWS, SHARD_ROWS = 1 << 17, 1 << 20
#: Queries and vectors multiplied at once.
BLOCK = 2048
#: Lists merged at once.
MERGED = 32


class _Best:
    """The ``k`` best vectors so far of each query."""

    def __init__(self, vectors: np.ndarray, keys: np.ndarray, rows: np.ndarray, k: int):
        order = np.argsort(rows)
        self.vectors, self.keys, self.rows = vectors[order], keys[order], rows[order]
        self.scores = np.full((len(rows), k), -np.inf)
        self.found = np.zeros((len(rows), k), np.int64)
        self.most = np.abs(vectors).max(initial=0)

    def offer(self, vectors: np.ndarray, keys: np.ndarray, rows: np.ndarray) -> None:
        """Let some vectors compete for a place in every query's list."""
        bound = self.most * np.abs(vectors).max(initial=0) * vectors.shape[1]
        if bound >= 2**53:
            raise OverflowError("components are too large for exact scores")
        kind = np.float32 if bound < 2**24 else np.float64
        order = np.argsort(keys, kind="stable")
        others, keys = vectors[order].T.astype(kind), keys[order]
        # A query never meets its own row.
        own = np.searchsorted(self.rows, rows[order])
        column = np.flatnonzero(self.rows[np.minimum(own, len(self.rows) - 1)] == rows[order])
        own = own[column]
        for start in range(0, len(self.rows), BLOCK):
            scores = self.vectors[start : start + BLOCK].astype(kind) @ others
            inside = (own >= start) & (own < start + BLOCK)
            scores[own[inside] - start, column[inside]] = -np.inf
            better = np.flatnonzero(scores.max(axis=1) >= self.scores[start : start + BLOCK, -1])
            if len(better):
                self._merge(start + better, *_select(scores[better], keys, self.scores.shape[1]))

    def _merge(self, queries: np.ndarray, scores: np.ndarray, keys: np.ndarray) -> None:
        scores = np.concatenate((self.scores[queries], scores), axis=1)
        keys = np.concatenate((self.found[queries], keys), axis=1)
        order = np.lexsort((keys, -scores), axis=1)[:, : self.scores.shape[1]]
        self.scores[queries] = np.take_along_axis(scores, order, axis=1)
        self.found[queries] = np.take_along_axis(keys, order, axis=1)

    def lists(self) -> tuple[np.ndarray, ...]:
        query, place = np.nonzero(np.isfinite(self.scores))
        return self.rows[query], self.keys[query], self.found[query, place], self.scores[query, place].astype(np.int64)


def _select(scores: np.ndarray, keys: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each line; of equal ones the first columns."""
    if scores.shape[1] <= k:
        return scores, np.broadcast_to(keys, scores.shape)
    least = np.partition(scores, -k, axis=1)[:, -k, None]
    chosen, ties = scores > least, scores == least
    chosen |= ties & (ties.cumsum(axis=1) <= k - chosen.sum(axis=1, keepdims=True))
    columns = np.nonzero(chosen)[1].reshape(-1, k)
    return np.take_along_axis(scores, columns, axis=1), keys[columns]


def _search(k: int, scale: float):
    def read(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        vectors = part.column("vector").flatten().to_numpy().astype(np.float64).reshape(part.num_rows, -1)
        return np.floor(scale * vectors), part.column("key").to_numpy(), part.column("row").to_numpy()

    def result(cell: tuple, best: _Best | None) -> Iterator[pa.RecordBatch]:
        if best:
            rows, queries, found, scores = best.lists()
            yield pa.RecordBatch.from_pydict(
                {"shard": np.full(len(rows), cell[1], np.int64), "row": rows, "query_id": queries, "vec_id": found, "score": scores}
            )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, asked, best = None, [], None
        for batch in batches:
            kinds = np.stack([batch.column(c).to_numpy() for c in ("length", "shard", "tile", "offered")])
            cuts = np.flatnonzero((kinds[:, 1:] != kinds[:, :-1]).any(axis=0)) + 1
            for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
                *now, offered = kinds[:, start].tolist()
                if now != cell:
                    yield from result(cell, best)
                    cell, asked, best = now, [], None
                if not offered:
                    asked.append(read(batch.slice(start, end - start)))
                    continue
                if asked:
                    best, asked = _Best(*map(np.concatenate, zip(*asked)), k), []
                for at in range(start, end if best else start, BLOCK):
                    best.offer(*read(batch.slice(at, min(BLOCK, end - at))))
        yield from result(cell, best)

    return search


def top_k(vectors: DataFrame, queries: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding", scale: float = 64) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` best vectors of each row that ``queries`` holds for.

    A score is the inner product of the components, each multiplied by ``scale`` and
    rounded down.  All rows but the query's own compete; there are fewer ranks only where
    fewer rows are.  Equal scores go by the smaller key.  Rows that repeat a key are
    vectors of their own.  Vectors compete with vectors of their own length.  A row takes
    no part if its key or vector is null or a component is null, NaN or infinite.
    Scores must stay below 2**53, else the run fails.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    asks = F.coalesce(queries, F.lit(False))
    n, n_queries = vectors.agg(F.count("*"), F.count_if(asks)).first()
    tiles = -(-n_queries // TILE_ROWS) or 1
    # Small tables are cut finer, so that all cores have work.
    shards = max(-(-n // SHARD_ROWS), min(-(-2 * spark.sparkContext.defaultParallelism // tiles), -(-n // BLOCK)), 1)

    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.col(f"`{key}`").isNotNull() & F.col(f"`{vector}`").isNotNull() & F.forall(f"`{vector}`", finite)
    rows = vectors.select(
        F.col(f"`{key}`").cast("long").alias("key"), F.col(f"`{vector}`").alias("vector"), asks.alias("asks"),
        F.monotonically_increasing_id().alias("row"), usable.alias("usable"),
    ).where("usable")
    cell = lambda shard, tile, offered: F.struct(shard.cast("long").alias("shard"), tile.cast("long").alias("tile"), F.lit(offered).alias("offered"))
    dealt = lambda n: F.pmod(F.xxhash64("row"), F.lit(n))
    every = lambda n: F.sequence(F.lit(0), F.lit(n - 1))
    offers = F.transform(every(tiles), lambda tile: cell(dealt(shards), tile, 1))
    questions = F.transform(every(shards), lambda shard: cell(shard, dealt(tiles), 0))
    sent = rows.select("key", "vector", "row", F.size("vector").alias("length"), F.explode(F.when(F.col("asks"), F.concat(questions, offers)).otherwise(offers)).alias("to"))
    place = ["length", "shard", "tile"]
    cells = sent.select(*place[:1], "to.*", "key", "vector", "row").repartition(tiles * shards, *place).sortWithinPartitions(*place, "offered")
    lists = cells.mapInArrow(_search(k, scale), "shard long, row long, query_id long, vec_id long, score long")

    while True:
        shards = -(-shards // MERGED)
        order = Window.partitionBy("row", "shard").orderBy(F.desc("score"), "vec_id")
        lists = lists.withColumn("shard", F.floor(F.col("shard") / MERGED)).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        if shards == 1:
            return lists.select("query_id", "rank", "vec_id", "score")
