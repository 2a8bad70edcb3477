"""The corpus operators applied to whole tables of a folder, one function per query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempest.llm import chat, decontamination, idfiles, language_model, near_duplicates, nearest, packing, pii, quality, sharding, toxicity
from tempest.llm.tokens import byte_level_file


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document the counts behind the quality rules, and whether it is kept."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text", "lang", "source")
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    more = [c for m in quality.MEASURES for c in (m, f"{m}_limit")]
    return quality.judge(docs).select(*first, *more)


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in eight contiguous shards of nearly equal bytes."""
    text = F.coalesce(F.col("text"), F.lit(""))
    sizes = _table(spark, sf_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    placed = sharding.contiguous_shards(sizes, 8, size="size", order=["doc_id"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def chat_perspectives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every conversation rendered from the side of each participant, turn by turn."""
    return chat.perspectives(_table(spark, sf_dir, "conversations"))


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document the counts and places of personal data."""
    found = pii.with_personal_data(_table(spark, sf_dir, "documents").select("doc_id", "text")).drop("text")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"].isin(*pii.ALWAYS))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, pii.ALWAYS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it."""
    docs, items = _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark")
    return decontamination.find_items(docs, items)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's pieces in sequences of at most 2048 tokens."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    parts = packing.pieces(docs, byte_level_file(), capacity=2048, end_id=0)
    return packing.pack(parts, capacity=2048)


def token_id_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place and checksum in token-id files, read back from them."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    return idfiles.write_and_read(docs, byte_level_file(), end_id=2)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's probability of being toxic, learned from four fifths of the labels."""
    held_out = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(5)) == 0
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    machine = toxicity.learn(docs, _table(spark, sf_dir, "labels").where(~held_out))
    scored = toxicity.with_score(docs, machine)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's group of near duplicates, named by its smallest document."""
    return near_duplicates.near_duplicate_components(_table(spark, sf_dir, "documents"))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's log probability under a model learned from six sevenths of them."""
    held_out = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(7)) == 2
    return language_model.score_documents(_table(spark, sf_dir, "documents"), held_out)


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every twentieth vector."""
    return nearest.top_k(_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)
