"""Lateral joins of rows with the pieces of a string column.

Each row is paired with the rows a table function returns for it.  The
inner form drops rows that get none; the outer form keeps them once with
nulls.  The built-in split (see :func:`tempest.functions.split_pieces`)
runs as a ``Generate`` node inside the JVM; user table functions join the
same way through :mod:`tempest.functions.user`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempest.functions.strings import split_pieces, utf16_length


def split_join(
    df: DataFrame,
    column: str = "id",
    separator: str = "_",
    outer: bool = False,
    word: str = "word",
    length: str = "length",
) -> DataFrame:
    """Rows paired with the pieces of ``column`` and their UTF-16 lengths."""
    pieces = split_pieces(F.col(column), separator)
    gen = F.explode_outer(pieces) if outer else F.explode(pieces)
    exploded = df.select("*", gen.alias(word))
    return exploded.withColumn(length, utf16_length(F.col(word)))


def word_counts(df: DataFrame, column: str = "id", separator: str = "_") -> DataFrame:
    """Per distinct piece: ``word, length, cnt`` over all rows' pieces."""
    pieces = df.select(F.explode(split_pieces(F.col(column), separator)).alias("word"))
    counted = pieces.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
    return counted.select("word", utf16_length(F.col("word")).alias("length"), "cnt")
