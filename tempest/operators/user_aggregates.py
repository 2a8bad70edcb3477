"""User-supplied aggregates and table aggregates over keyed rows.

A user aggregate is an accumulator with four steps: ``create`` a fresh
state, ``accumulate`` one value into it, ``merge`` two states, and ``emit``
the result rows (one row for an aggregate, several for a table aggregate).

Spark has no partial aggregation for Python aggregates, and a grouped pandas
function would receive a hot key's rows as one group.  So the work is split
the way Spark splits its own aggregates:

1. ``mapInArrow`` folds each partition's rows into one state per key;
2. ``groupBy(key).applyInArrow`` merges those partial states -- at most
   one per partition and key -- and emits the result.

Arrow batches keep null and NaN apart, which pandas float columns do not.

On a stream the partial fold runs per micro-batch and the states are merged
into Spark's keyed state store with ``applyInPandasWithState``, which
emits the key's current result after each batch that touches it.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any, Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout


@dataclass(frozen=True)
class UserAggregate:
    """An accumulator-based aggregate supplied as plain Python functions."""

    state_schema: T.StructType
    result_schema: T.StructType
    create: Callable[[], tuple]
    accumulate: Callable[[tuple, Any], tuple]
    merge: Callable[[tuple, tuple], tuple]
    emit: Callable[[tuple], list[tuple]]


def _null_key(v):
    return None if v is None or (isinstance(v, float) and v != v) else v


def _partial(agg: UserAggregate, key: str, value: str, out_schema: T.StructType):
    import pyarrow as pa

    from pyspark.sql.pandas.types import to_arrow_schema

    arrow_schema = to_arrow_schema(out_schema)

    def fold(batches):
        # Arrow keeps null and NaN apart, which pandas float columns do not.
        states: dict[Any, tuple] = {}
        for batch in batches:
            for k, v in zip(batch.column(key).to_pylist(), batch.column(value).to_pylist()):
                acc = states.get(k)
                if acc is None:
                    acc = agg.create()
                states[k] = agg.accumulate(acc, v)
        if states:
            columns = list(zip(*[(k, *acc) for k, acc in states.items()]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), type=f.type) for c, f in zip(columns, arrow_schema)], schema=arrow_schema
            )

    return fold


def _partial_schema(df: DataFrame, agg: UserAggregate, key: str) -> T.StructType:
    key_field = next(f for f in df.schema.fields if f.name == key)
    return T.StructType([T.StructField(key, key_field.dataType)] + list(agg.state_schema.fields))


def _result_schema(df: DataFrame, agg: UserAggregate, key: str) -> T.StructType:
    key_field = next(f for f in df.schema.fields if f.name == key)
    return T.StructType([T.StructField(key, key_field.dataType)] + list(agg.result_schema.fields))


def _merge_all(agg: UserAggregate, states: list[tuple], start: tuple | None = None) -> tuple:
    acc = start if start is not None else agg.create()
    for s in states:
        acc = agg.merge(acc, s)
    return acc


def aggregate_by_key(df: DataFrame, agg: UserAggregate, key: str = "id", value: str = "temperature") -> DataFrame:
    """Apply ``agg`` per key: one or more result rows per distinct key."""
    import pyarrow as pa

    from pyspark.sql.pandas.types import to_arrow_schema

    state_names = [f.name for f in agg.state_schema.fields]
    partial_schema = _partial_schema(df, agg, key)
    partials = df.select(key, value).mapInArrow(_partial(agg, key, value, partial_schema), partial_schema)
    result_schema = _result_schema(df, agg, key)
    arrow_result = to_arrow_schema(result_schema)

    def finish(table):
        k = table.column(key)[0].as_py()
        states = list(zip(*[table.column(n).to_pylist() for n in state_names]))
        rows = [(k, *r) for r in agg.emit(_merge_all(agg, states))]
        columns = list(zip(*rows)) if rows else [[] for _ in arrow_result]
        return pa.Table.from_arrays([pa.array(list(c), type=f.type) for c, f in zip(columns, arrow_result)], schema=arrow_result)

    return partials.groupBy(key).applyInArrow(finish, result_schema)


def aggregate_by_key_stream(
    df: DataFrame, agg: UserAggregate, key: str = "id", value: str = "temperature", version_col: str = "version"
) -> DataFrame:
    """Streaming form: after each batch, the current result of every touched key.

    ``version`` counts the partial states merged into the key so far, so the
    latest result per key is the one with the highest version.
    """
    state_names = [f.name for f in agg.state_schema.fields]
    result_names = [f.name for f in agg.result_schema.fields]
    partial_schema = _partial_schema(df, agg, key)
    partials = df.select(key, value).mapInArrow(_partial(agg, key, value, partial_schema), partial_schema)
    doubles = [f.name for f in agg.result_schema.fields if isinstance(f.dataType, T.DoubleType)]
    flags = [T.StructField(f"_nan_{d}", T.BooleanType()) for d in doubles]
    out_schema = T.StructType(list(_result_schema(df, agg, key).fields) + [T.StructField(version_col, T.LongType())] + flags)
    state_schema = T.StructType(list(agg.state_schema.fields) + [T.StructField("_version", T.LongType())])

    def update(keys, batches, state):
        k = _null_key(keys[0])
        if state.exists:
            *acc, version = state.get
            acc = tuple(acc)
        else:
            acc, version = agg.create(), 0
        for pdf in batches:
            # A partial state's count tells an empty sum (null) from a NaN sum.
            for row in pdf[state_names].itertuples(index=False, name=None):
                acc = agg.merge(acc, row)
                version += 1
        state.update((*acc, version))
        rows = []
        for r in agg.emit(acc):
            named = dict(zip(result_names, r))
            nan_flags = [named[d] is not None and named[d] != named[d] for d in doubles]
            rows.append((k, *r, version, *nan_flags))
        yield pd.DataFrame(rows, columns=[key, *result_names, version_col, *[f"_nan_{d}" for d in doubles]])

    results = partials.groupBy(key).applyInPandasWithState(
        update, out_schema, state_schema, "update", GroupStateTimeout.NoTimeout
    )
    # pandas results lose NaN on the way to Arrow; the flags put it back.
    from tempest.streaming.changelog import restore_nan

    for d in doubles:
        results = restore_nan(results, d, f"_nan_{d}")
    return results


def _avg_accumulate(acc, v):
    total, count = acc
    if v is None:
        return acc
    return (v if total is None else total + v, count + 1)


def _avg_merge(a, b):
    if b[1] == 0:
        return a
    if a[1] == 0:
        return b
    return (a[0] + b[0], a[1] + b[1])


mean_aggregate = UserAggregate(
    state_schema=T.StructType([T.StructField("sum", T.DoubleType()), T.StructField("cnt", T.LongType())]),
    result_schema=T.StructType([T.StructField("avg_temperature", T.DoubleType())]),
    create=lambda: (None, 0),
    accumulate=_avg_accumulate,
    merge=_avg_merge,
    emit=lambda acc: [(acc[0] / acc[1] if acc[1] else None,)],
)
"""Mean of non-null values with a sum-and-count accumulator."""

_LOWEST = -1.7976931348623157e308


def _top2_accumulate(acc, v):
    first, second = acc
    if v is None:
        return acc
    if v > first:
        return (v, first)
    if v > second:
        return (first, v)
    return acc


def _top2_merge(a, b):
    return _top2_accumulate(_top2_accumulate(a, b[0]), b[1])


top2_aggregate = UserAggregate(
    state_schema=T.StructType([T.StructField("first", T.DoubleType()), T.StructField("second", T.DoubleType())]),
    result_schema=T.StructType([T.StructField("temperature", T.DoubleType()), T.StructField("rank", T.IntegerType())]),
    create=lambda: (_LOWEST, _LOWEST),
    accumulate=_top2_accumulate,
    merge=_top2_merge,
    emit=lambda acc: [(acc[0], 1), (acc[1], 2)],
)
"""Two highest values, both slots starting at the lowest double."""
