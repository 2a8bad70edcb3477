"""Per-key aggregates over all input: count, mean and top-n.

Counting and averaging use Spark's partial aggregation: each task folds its
rows per key before the shuffle, so a key holding a large share of the rows
costs one partial row per task.  The top-n keeps at most ``n`` rows per key
and task before the shuffle (Spark plans ``row_number() <= n`` as a partial
``WindowGroupLimit``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tempest.functions.strings import scaled_string_hash
from tempest.schemas import LOWEST_DOUBLE


def group_count(df: DataFrame, key: str = "id", out: str = "cnt") -> DataFrame:
    """Non-null ``key`` values per key; the null group counts 0."""
    return df.groupBy(key).agg(F.count(key).alias(out))


def group_avg(df: DataFrame, key: str = "id", value: str = "temperature", out: str = "avg_temperature") -> DataFrame:
    """Mean of the non-null values per key, in double arithmetic.

    NaN makes the mean NaN, and so do infinities of both signs; null when a
    key has no value.
    """
    return df.groupBy(key).agg(F.avg(value).alias(out))


def usable_for_top(value: Column) -> Column:
    """The value if it can enter a top-n fold, else null.

    The fold admits only values strictly greater than the lowest double, so
    null, NaN and negative infinity never enter.  (Spark sorts NaN highest,
    so it is removed before ranking.)
    """
    return F.when(~F.isnan(value) & (value > LOWEST_DOUBLE), value)


def top_n(
    df: DataFrame,
    keys: list[str] | str = "id",
    value: str = "temperature",
    n: int = 2,
    pad: bool = True,
    rank_col: str = "rank",
) -> DataFrame:
    """The ``n`` highest values per key as ``keys..., value, rank``.

    Equal values fill several ranks.  With ``pad`` every key present in the
    input gets all ``n`` ranks, empty ones holding the lowest double;
    without it, ranks a key cannot fill are left out and keys without any
    usable value give no row.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    usable = usable_for_top(F.col(value))
    candidates = df.select(*keys, usable.alias(value)).where(F.col(value).isNotNull())
    order = Window.partitionBy(*keys).orderBy(F.col(value).desc())
    ranked = candidates.withColumn(rank_col, F.row_number().over(order).cast("int")).where(F.col(rank_col) <= n)
    if not pad:
        return ranked
    slots = df.select(*keys).distinct().withColumn(rank_col, F.explode(F.sequence(F.lit(1), F.lit(n))))
    right = ranked.select(
        *[F.col(k).alias(f"_r{i}") for i, k in enumerate(keys)],
        F.col(value).alias("_rv"),
        F.col(rank_col).alias("_rr"),
    )
    cond = [slots[k].eqNullSafe(right[f"_r{i}"]) for i, k in enumerate(keys)] + [slots[rank_col] == right["_rr"]]
    joined = slots.join(right, on=cond, how="left")
    return joined.select(
        *[slots[k] for k in keys],
        F.coalesce(right["_rv"], F.lit(LOWEST_DOUBLE)).alias(value),
        slots[rank_col].cast("int").alias(rank_col),
    )


def per_key_summary(df: DataFrame, key: str = "id", value: str = "temperature", factor: float = 1.23) -> DataFrame:
    """Count, mean, two highest values and scaled key hash, one row per key."""
    stats = df.groupBy(key).agg(F.count(key).alias("cnt"), F.avg(value).alias("avg_temperature"))
    top = top_n(df, key, value, n=2, pad=False)
    wide = top.groupBy(F.col(key).alias("_wk")).agg(
        F.max(F.when(F.col("rank") == 1, F.col(value))).alias("top1"),
        F.max(F.when(F.col("rank") == 2, F.col(value))).alias("top2"),
    )
    joined = stats.join(wide, on=stats[key].eqNullSafe(wide["_wk"]), how="left")
    return joined.select(
        stats[key].alias(key),
        "cnt",
        "avg_temperature",
        F.coalesce(F.col("top1"), F.lit(LOWEST_DOUBLE)).alias("top1"),
        F.coalesce(F.col("top2"), F.lit(LOWEST_DOUBLE)).alias("top2"),
        scaled_string_hash(stats[key], factor).alias("hash"),
    )
