"""User-defined scalar and table functions, callable from SQL and DataFrames.

These are the extension points for code a user writes in Python.  Each
function object takes its parameters when it is built (a hash factor, a
separator) and is registered under a name for SQL.

* :func:`scaled_hash_udf` -- a vectorized (Arrow, pandas) scalar function;
* :func:`split_udtf` -- a table function returning ``(word, length)`` rows,
  joined laterally from SQL (``FROM t, LATERAL split_words(id)``) or
  DataFrames (``df.lateralJoin(...)``).

The built-in equivalents in :mod:`tempest.functions.strings` run inside the
JVM and are what the library itself uses; these show the same results
reached through user code.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import udtf

_INT_MAX = 2147483647
_INT_MIN = -2147483648


def jvm_hash(text: str) -> int:
    """32-bit JVM string hash over UTF-16 code units."""
    data = text.encode("utf-16-be")
    h = 0
    for i in range(0, len(data), 2):
        h = (31 * h + ((data[i] << 8) | data[i + 1])) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def scaled_hash(text: str | None, factor: float) -> int | None:
    """``jvm_hash(text) * factor`` truncated toward zero, saturated to 32 bits."""
    if text is None:
        return None
    scaled = jvm_hash(text) * float(factor)
    if scaled != scaled:
        return 0
    return int(max(min(scaled, float(_INT_MAX)), float(_INT_MIN)))


def scaled_hash_udf(factor: float = 1.23):
    """A vectorized scalar function hashing strings with the given factor."""

    @F.pandas_udf(T.IntegerType())
    def hash_code(values: pd.Series) -> pd.Series:
        return pd.Series([scaled_hash(v, factor) for v in values], dtype="Int32")

    return hash_code


def register_scaled_hash(spark: SparkSession, name: str = "hashCode", factor: float = 1.23):
    """Register :func:`scaled_hash_udf` for SQL under ``name``; return it."""
    fn = scaled_hash_udf(factor)
    spark.udf.register(name, fn)
    return fn


def split_words(text: str, separator: str = "_") -> list[tuple[str, int]]:
    """Pieces of ``text`` cut at regex ``separator`` with UTF-16 lengths.

    Trailing empty pieces are dropped; the empty string gives one empty piece.
    """
    if text == "":
        return [("", 0)]
    parts = re.split(separator, text)
    while parts and parts[-1] == "":
        parts.pop()
    return [(p, len(p.encode("utf-16-le")) // 2) for p in parts]


def split_udtf(separator: str = "_"):
    """A table function emitting ``(word, length)`` per piece of its argument."""

    @udtf(returnType="word: string, length: int")
    class SplitWords:
        def eval(self, value: str | None):
            if value is None:
                return
            for word, length in split_words(value, separator):
                yield word, length

    return SplitWords


def register_split(spark: SparkSession, name: str = "split_words", separator: str = "_"):
    """Register :func:`split_udtf` for SQL under ``name``; return it."""
    fn = split_udtf(separator)
    spark.udtf.register(name, fn)
    return fn
