"""Change logs of running per-key results: withdraw the old row, add the new.

An updating result -- a count, mean or top-2 per key kept current as rows
arrive -- is published as an append-only log ``is_add, step, key...,
value...``.  ``step`` numbers a key's rows from 1 in arrival order.  The
key's first row adds its result; each later row withdraws the previous
result and adds the new one.  Single-value results emit nothing when the
value is unchanged; the top-2 always withdraws and re-adds both ranks.
Adds minus withdrawals equal the final per-key result.

The running state is a prefix over each key's rows in arrival order.  A
plain window per key would send a hot key's rows to one task, so arrival
numbers are cut into blocks of ``block_size``:

1. a window per (key, block) folds each block's rows in order;
2. a small table with one row per (key, block) folds the blocks per key,
   giving each block the state of all earlier blocks;
3. a join on (key, block) -- which reuses the window's partitioning -- adds
   that prefix to each row.

All keys take this one way, whatever their size.  A running mean may leave rows out that
don't change it, while its sum moves on; the value it withdraws is therefore carried
along, from row to row and from block to block, exactly as it was added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tempest.operators.aggregates import usable_for_top
from tempest.operators.keys import with_group_keys
from tempest.schemas import LOWEST_DOUBLE

DEFAULT_BLOCK = 1 << 20
_UNB = Window.unboundedPreceding


def _blocked(df: DataFrame, key: str, order: str, block_size: int) -> tuple[DataFrame, list[str], list[str]]:
    keyed, gk = with_group_keys(df, [key])
    # Non-null, so both consumers of the blocked rows plan the same exchange and Spark reuses it.
    keyed = keyed.withColumn("_blk", F.coalesce(F.floor(F.col(order) / block_size), F.lit(0).cast("bigint")))
    return keyed, gk, gk + ["_blk"]


def _key_from(df: DataFrame, key: str, gk: list[str]) -> Column:
    """The key rebuilt from its non-null stand-ins.

    Reading the key back from the stand-ins (rather than from the input
    column) leaves both consumers of the windowed rows with the same
    columns, so Spark plans one shuffle for them.
    """
    key_type = df.schema[gk[0]].dataType
    return F.when(F.col(gk[1]), F.lit(None).cast(key_type)).otherwise(F.col(gk[0])).alias(key)


def _entry(is_add: bool, step: Column, key: str, values: dict[str, Column]) -> Column:
    return F.struct(
        F.lit(is_add).alias("is_add"),
        step.alias("step"),
        F.col(key).alias(key),
        *[v.alias(n) for n, v in values.items()],
    )


def _emit(rows: DataFrame, entries: Column) -> DataFrame:
    return rows.select(F.inline(entries))


def count_log(df: DataFrame, key: str = "id", order: str = "seq", block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Log of the running count of non-null keys: ``is_add, step, key, cnt``."""
    keyed, gk, part = _blocked(df, key, order, block_size)
    rows = keyed.select(*part, F.row_number().over(Window.partitionBy(*part).orderBy(order)).alias("_rn"))
    blocks = keyed.groupBy(*part).agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(*gk).orderBy("_blk").rowsBetween(_UNB, -1)
    prefix = blocks.select(*part, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_p"))
    joined = rows.join(prefix, on=part).select(_key_from(rows, key, gk), (F.col("_p") + F.col("_rn")).cast("bigint").alias("_step"))
    step = F.col("_step")
    cnt = F.when(F.col(key).isNotNull(), step).otherwise(F.lit(0).cast("bigint"))
    entries = F.when(step == 1, F.array(_entry(True, step, key, {"cnt": cnt}))).when(
        F.col(key).isNotNull(), F.array(_entry(False, step, key, {"cnt": cnt - 1}), _entry(True, step, key, {"cnt": cnt}))
    )
    return _emit(joined.where(entries.isNotNull()), entries)


def _mean(total: Column, count: Column) -> Column:
    return F.when(count > 0, total / count)


def _sum(prefix: Column, part: Column) -> Column:
    return F.coalesce(prefix, F.lit(0.0)) + F.coalesce(part, F.lit(0.0))


def same_mean(value: Column, before: Column, after: Column) -> Column:
    """Whether a reading leaves the running mean as it was.

    So it does if it is null or equals the finite mean before it up to rounding, or
    if both means are NaN or the same infinity.  The reading decides, not the
    last digit of a sum, which depends on the order of adding.
    """
    finite = ~F.isnan(before) & (F.abs(before) < float("inf"))
    equal = finite & (F.abs(value - before) <= 1e-11 * F.greatest(F.lit(1.0), F.abs(before)))
    return value.isNull() | F.coalesce(equal, F.lit(False)) | F.coalesce(~finite & before.eqNullSafe(after), F.lit(False))


def avg_log(
    df: DataFrame,
    key: str = "id",
    value: str = "temperature",
    order: str = "seq",
    block_size: int = DEFAULT_BLOCK,
    out: str = "avg_temperature",
) -> DataFrame:
    """Log of the running mean of non-null values: ``is_add, step, key, <out>``.

    A row leaves the mean unchanged -- and emits nothing -- as ``same_mean`` says.  What a row
    withdraws is the very value that was added last.
    """
    keyed, gk, part = _blocked(df, key, order, block_size)
    w = Window.partitionBy(*part).orderBy(order)
    run = keyed.select(
        *part,
        order,
        F.col(value).alias("_value"),
        F.sum(value).over(w.rowsBetween(_UNB, 0)).alias("_s"),
        F.count(value).over(w.rowsBetween(_UNB, 0)).alias("_c"),
        F.row_number().over(w).alias("_rn"),
    )
    run = run.withColumns({"_ps": F.lag("_s").over(w), "_pc": F.coalesce(F.lag("_c").over(w), F.lit(0))})
    earlier = Window.partitionBy(*gk).orderBy("_blk").rowsBetween(_UNB, -1)
    blocks = keyed.groupBy(*part).agg(F.sum(value).alias("_bs"), F.count(value).alias("_bc"), F.count(F.lit(1)).alias("_br"))
    prefix = blocks.select(
        *part,
        F.sum("_bs").over(earlier).alias("_pre_s"),
        F.coalesce(F.sum("_bc").over(earlier), F.lit(0)).alias("_pre_c"),
        F.coalesce(F.sum("_br").over(earlier), F.lit(0)).alias("_pre_rows"),
    )
    after = _mean(_sum(F.col("_pre_s"), F.col("_s")), F.col("_pre_c") + F.col("_c"))
    before = _mean(_sum(F.col("_pre_s"), F.col("_ps")), F.col("_pre_c") + F.col("_pc"))
    staged = run.join(prefix, on=part).select(
        *part, order, (F.col("_pre_rows") + F.col("_rn")).cast("bigint").alias("_step"), after.alias("_after"), before.alias("_before"), "_value"
    )
    changed = (F.col("_step") == 1) | ~same_mean(F.col("_value"), F.col("_before"), F.col("_after"))
    # A struct, so that a mean that is null counts as added too.
    staged = staged.withColumn("_added", F.when(changed, F.struct(F.col("_after").alias("v"))))
    ends = staged.where("_added is not null").groupBy(*part).agg(F.max_by("_added", order).alias("_end"))
    carried = blocks.select(*part).join(ends, part, "left").select(*part, F.last("_end", ignorenulls=True).over(earlier).alias("_carry"))
    inside = F.last("_added", ignorenulls=True).over(w.rowsBetween(_UNB, -1))
    log = staged.withColumn("_inside", inside).where("_added is not null").join(carried, on=part).select(
        _key_from(staged, key, gk), "_step", F.col("_added.v").alias("_new"), F.coalesce("_inside", "_carry")["v"].alias("_old")
    )
    st = F.col("_step")
    add = _entry(True, st, key, {out: F.col("_new")})
    return _emit(log, F.when(st == 1, F.array(add)).otherwise(F.array(_entry(False, st, key, {out: F.col("_old")}), add)))


def _merge_top2(a1: Column, a2: Column, b1: Column, b2: Column) -> tuple[Column, Column]:
    return F.greatest(a1, b1), F.greatest(F.least(a1, b1), a2, b2)


def top2_log(
    df: DataFrame,
    key: str = "id",
    value: str = "temperature",
    order: str = "seq",
    block_size: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Log of the running two highest values: ``is_add, step, key, value, rank``.

    Both slots start at the lowest double; a value strictly greater than the
    first slot shifts it down, else one strictly greater than the second
    replaces it.  Every row withdraws both previous ranks and adds both new
    ones, changed or not.
    """
    low = F.lit(LOWEST_DOUBLE)
    keyed, gk, part = _blocked(df, key, order, block_size)
    keyed = keyed.withColumn("_v", usable_for_top(F.col(value)))
    w = Window.partitionBy(*part).orderBy(order)
    run = keyed.select(
        *part, order, "_v", F.max("_v").over(w.rowsBetween(_UNB, -1)).alias("_m"), F.row_number().over(w).alias("_rn")
    )
    second_candidate = F.when(F.col("_v").isNotNull() & F.col("_m").isNotNull(), F.least(F.col("_v"), F.col("_m")))
    run = run.withColumns(
        {
            "_f": F.coalesce(F.max("_v").over(w.rowsBetween(_UNB, 0)), low),
            "_s": F.coalesce(F.max(second_candidate).over(w.rowsBetween(_UNB, 0)), low),
        }
    )
    run = run.withColumns({"_pf": F.lag("_f").over(w), "_ps": F.lag("_s").over(w)})
    blocks = run.groupBy(*part).agg(F.max("_f").alias("_bf"), F.max("_s").alias("_bs"), F.count(F.lit(1)).alias("_br"))
    earlier = Window.partitionBy(*gk).orderBy("_blk").rowsBetween(_UNB, -1)
    blocks = blocks.withColumn("_pfe", F.coalesce(F.max("_bf").over(earlier), low))
    block_second = F.greatest(F.col("_bs"), F.least(F.col("_bf"), F.col("_pfe")))
    prefix = blocks.select(
        *part,
        F.col("_pfe").alias("_pre_f"),
        F.coalesce(F.max(block_second).over(earlier), low).alias("_pre_s2"),
        F.coalesce(F.sum("_br").over(earlier), F.lit(0)).alias("_pre_rows"),
    )
    joined = run.join(prefix, on=part)
    a1, a2 = _merge_top2(F.col("_pre_f"), F.col("_pre_s2"), F.col("_f"), F.col("_s"))
    p1, p2 = _merge_top2(F.col("_pre_f"), F.col("_pre_s2"), F.col("_pf"), F.col("_ps"))
    first_row = F.col("_rn") == 1
    b1 = F.when(first_row, F.col("_pre_f")).otherwise(p1)
    b2 = F.when(first_row, F.col("_pre_s2")).otherwise(p2)
    step = (F.col("_pre_rows") + F.col("_rn")).cast("bigint")
    staged = joined.select(
        _key_from(joined, key, gk), step.alias("_step"), a1.alias("_a1"), a2.alias("_a2"), b1.alias("_b1"), b2.alias("_b2")
    )
    st = F.col("_step")

    def rank_row(is_add: bool, v: str, r: int) -> Column:
        return _entry(is_add, st, key, {value: F.col(v), "rank": F.lit(r)})

    adds = [rank_row(True, "_a1", 1), rank_row(True, "_a2", 2)]
    entries = F.when(st == 1, F.array(*adds)).otherwise(F.array(rank_row(False, "_b1", 1), rank_row(False, "_b2", 2), *adds))
    return _emit(staged, entries)
