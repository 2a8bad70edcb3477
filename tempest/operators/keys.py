"""Null-safe grouping keys for windows and joins.

A null key is a group of its own.  Joins on nullable keys would need
null-safe equality, which Spark plans on rewritten key expressions and so
cannot reuse the hash partitioning of an earlier window.  Each key is
therefore carried as two non-null columns -- the value with nulls replaced
and a null flag -- that windows, aggregates and joins all partition on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _empty(data_type: T.DataType) -> Column:
    if isinstance(data_type, T.StringType):
        return F.lit("")
    if isinstance(data_type, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return F.lit(0).cast("timestamp").cast(data_type)
    if isinstance(data_type, T.BooleanType):
        return F.lit(False)
    return F.lit(0).cast(data_type)


def with_group_keys(df: DataFrame, keys: list[str], prefix: str = "_g") -> tuple[DataFrame, list[str]]:
    """Add non-null stand-ins for ``keys``; return the frame and their names."""
    types = {f.name: f.dataType for f in df.schema.fields}
    names: list[str] = []
    cols = {}
    for i, k in enumerate(keys):
        v, n = f"{prefix}v{i}", f"{prefix}n{i}"
        cols[v] = F.coalesce(F.col(k), _empty(types[k]))
        cols[n] = F.col(k).isNull()
        names += [v, n]
    return df.withColumns(cols), names
