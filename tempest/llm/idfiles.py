"""Token-id files with Elias-Fano coded document boundaries.

A file is a run of blocks, each followed by a line break.  A block is, in
little-endian order:

* ``TID1``, then five 64-bit integers: documents, documents without a key (they
  come first), smallest key, tokens, bytes of an id (2 or 4);
* the keys less the smallest, as an Elias-Fano sequence;
* the first tokens of the documents, as an Elias-Fano sequence;
* all ids after one another.

An Elias-Fano sequence stores ``n`` ascending numbers below ``u`` in about
``2 + log2(u / n)`` bits each: the low bits as they are, the high bits in unary.
The position of every 256th one bit is kept, so ``select`` reads a few bytes to
return any number.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tempest.llm.checkpoints import share_checkpoints
from tempest.llm.text import slices
from tempest.llm.tokens import encoder
from tempest.session import work_dir

MAGIC = b"TID1"
#: A block ends after the document with which it reaches this many tokens.
BLOCK_TOKENS = 1 << 21
SAMPLE = 256
_HEAD, _SEQUENCE = "<4s5q", "<4q"


class EliasFano:
    """Ascending numbers from 0 in near-minimal space, each found by ``select``."""

    def __init__(self, data: memoryview):
        self.n, self.low_bits, low_bytes, high_bytes = struct.unpack_from(_SEQUENCE, data)
        at = struct.calcsize(_SEQUENCE)
        self.low = np.frombuffer(data, np.uint8, low_bytes, at)
        self.high = np.frombuffer(data, np.uint8, high_bytes, at + low_bytes)
        samples = -(-self.n // SAMPLE)
        self.samples = np.frombuffer(data, "<u4", samples, at + low_bytes + high_bytes)
        self.size = at + low_bytes + high_bytes + 4 * samples

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        n = len(values)
        top = int(values[-1]) if n else 0
        low_bits = max(0, ((top + 1) // max(n, 1)).bit_length() - 1)
        shifts = np.arange(low_bits, dtype=np.int64)
        low = np.packbits((values[:, None] >> shifts & 1).astype(np.uint8).ravel(), bitorder="little")
        ones = (values >> low_bits) + np.arange(n)
        bits = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        bits[ones] = 1
        high = np.packbits(bits, bitorder="little")
        return struct.pack(_SEQUENCE, n, low_bits, len(low), len(high)) + low.tobytes() + high.tobytes() + ones[::SAMPLE].astype("<u4").tobytes()

    def _low(self, i: int) -> int:
        first, last = i * self.low_bits, (i + 1) * self.low_bits
        word = int.from_bytes(self.low[first // 8 : (last + 7) // 8].tobytes(), "little")
        return word >> first % 8 & (1 << self.low_bits) - 1

    def select(self, i: int) -> int:
        """The ``i``-th number."""
        at = int(self.samples[i // SAMPLE])
        missing, byte = i % SAMPLE, at // 8
        word = int(self.high[byte]) >> at % 8 << at % 8
        while (ones := word.bit_count()) <= missing:
            missing, byte = missing - ones, byte + 1
            word = int(self.high[byte])
        for _ in range(missing):
            word &= word - 1
        place = 8 * byte + (word & -word).bit_length() - 1
        return place - i << self.low_bits | self._low(i)

    def all(self) -> np.ndarray:
        """All numbers at once."""
        high = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.n] - np.arange(self.n)
        low = np.unpackbits(self.low, count=self.n * self.low_bits, bitorder="little").reshape(self.n, self.low_bits)
        return (high << self.low_bits) + low.astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))


def encode_block(keys: list[int | None], ids: list[bytes]) -> bytes:
    """A block of documents in key order, those without a key first; ids as 32-bit integers."""
    known = np.array([k for k in keys if k is not None], np.int64)
    base = int(known[0]) if len(known) else 0
    lengths = np.array([len(x) // 4 for x in ids], np.int64)
    tokens = np.frombuffer(b"".join(ids), "<u4")
    width = 2 if not len(tokens) or int(tokens.max()) < 1 << 16 else 4
    head = struct.pack(_HEAD, MAGIC, len(keys), len(keys) - len(known), base, len(tokens), width)
    starts = np.cumsum(lengths) - lengths
    return head + EliasFano.encode(known - base) + EliasFano.encode(starts) + tokens.astype(f"<u{width}").tobytes()


def read_blocks(content: bytes) -> Iterator[tuple[list[int | None], EliasFano, np.ndarray]]:
    """The keys, first tokens and ids of each block of a file."""
    data, at = memoryview(content), 0
    while at < len(data):
        magic, docs, without, base, tokens, width = struct.unpack_from(_HEAD, data, at)
        if magic != MAGIC:
            raise ValueError(f"no token-id block at byte {at}")
        at += struct.calcsize(_HEAD)
        keys = EliasFano(data[at:])
        starts = EliasFano(data[at + keys.size :])
        at += keys.size + starts.size
        ids = np.frombuffer(data, f"<u{width}", tokens, at)
        yield [None] * without + (keys.all() + base).tolist(), starts, ids
        at += tokens * width + 1


def write(docs: DataFrame, folder: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Write the ids of whole texts, each followed by ``end_id``, in ascending order of an integer key.

    Documents without a key come first; those with equal keys are ordered by text.
    A null text is empty.  Files are in order by name; Spark's own writer makes
    them, so they may go to any store, and a lost executor leaves no halves.  An
    empty table gives files without blocks.
    """
    end = int(end_id).to_bytes(4, "little")
    rows = docs.select(F.col(f"`{key}`").cast("long").alias("key"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("key", F.xxhash64("text")).sortWithinPartitions("key", "text")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        keys, ids, tokens = [], [], 0
        for part in slices(batches, "text"):
            for own, value in zip(part.column("key").to_pylist(), part.column("text").to_pylist()):
                keys.append(own)
                ids.append(encode(value) + end)
                tokens += len(ids[-1]) // 4
                if tokens >= BLOCK_TOKENS:
                    yield pa.RecordBatch.from_pydict({"block": [encode_block(keys, ids)]})
                    keys, ids, tokens = [], [], 0
        if keys:
            yield pa.RecordBatch.from_pydict({"block": [encode_block(keys, ids)]})

    # A string column passes its bytes through unchanged; the writer adds a line break to each row.
    ordered.mapInArrow(blocks, "block binary").select(F.col("block").cast("string")).write.option("compression", "none").text(folder)


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of the files: ``key, start, n_tokens, ids_crc32``; ``start`` counts the ids of all documents before.

    The rows are written once to the checkpoint folder, so each file is read once.
    """
    share_checkpoints(spark)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                before = 0
                for keys, index, ids in read_blocks(content.as_buffer()):
                    starts = index.all()
                    lengths = np.diff(starts, append=len(ids))
                    sums = [zlib.crc32(ids[s : s + n].astype("<u4").tobytes()) for s, n in zip(starts.tolist(), lengths.tolist())]
                    columns = [pa.array([path] * len(keys)), pa.array(keys, pa.int64()), *map(pa.array, (starts + before, lengths, sums))]
                    yield pa.RecordBatch.from_arrays(columns, names=["path", "key", "start", "n_tokens", "ids_crc32"])
                    before += len(ids)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("path", "content")
    found = files.mapInArrow(digest, "path string, key long, start long, n_tokens long, ids_crc32 long").checkpoint()
    earlier = Window.orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    totals = found.groupBy("path").agg(F.sum("n_tokens").alias("_tokens"))
    totals = totals.select("path", F.coalesce(F.sum("_tokens").over(earlier), F.lit(0)).alias("_before"))
    return found.join(totals, "path").select("key", (F.col("start") + F.col("_before")).alias("start"), "n_tokens", "ids_crc32")


def write_and_read(docs: DataFrame, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the files to a new folder beside the session's checkpoints and read them back."""
    folder = work_dir(docs.sparkSession, "token-ids")
    write(docs, folder, tokenizer, end_id, key, text)
    return read(docs.sparkSession, folder).withColumnRenamed("key", key)
