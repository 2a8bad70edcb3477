"""From raw documents to packed training sequences, in five stages.

Each stage works on what the stage before it has kept.  Its result is written as
Parquet and read again, so a failure costs one stage at most.  All stages but the
last return the columns of ``documents``.

    from corpus_pipeline import run
    run(spark, "/data/corpus").write.parquet("/out/sequences")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempest.llm import decontamination, near_duplicates, packing, pii, quality
from tempest.llm.tokens import byte_level_file
from tempest.session import work_dir


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    return quality.kept_documents(docs)


def unique_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark table."""
    return decontamination.without_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def redacted_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, personal data replaced by its kind; ``n_chars`` follows the new text."""
    redacted = pii.with_personal_data(docs, spans="_spans", redacted="text")
    if "n_chars" in docs.columns:
        length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        redacted = redacted.withColumn("n_chars", F.when(F.size("_spans") > 0, length).otherwise(F.col("n_chars")))
    return redacted.select(*(f"`{c}`" for c in docs.columns))


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' pieces in sequences of at most 2048 tokens."""
    return packing.pack(packing.pieces(docs, byte_level_file(), capacity=2048, end_id=0), capacity=2048)


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", unique_documents),
    ("benchmark decontamination", clean_documents),
    ("personal data", redacted_documents),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
