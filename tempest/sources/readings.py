"""Raw comma-separated sensor lines into typed readings.

A line is ``id,timestamp,temperature`` with no quoting.  The rules:

* a final ``\\r`` is removed;
* the line is cut at every comma and empty fields at the end are dropped;
  fewer than three fields left is ``too_few_fields`` (blank lines land here);
* ``id`` is field 1 unchanged;
* ``timestamp`` is field 2 without surrounding spaces and tabs, an optional
  sign and digits within 64 bits, else ``bad_timestamp`` (a header line
  lands here);
* ``temperature`` is field 3 without surrounding white space, a decimal
  number or ``NaN``/``Infinity``, else ``bad_temperature``;
* fields after the third are ignored.

:func:`classify_lines` gives every line its parsed values and the first
failing check.  The strict parser raises on the first malformed line from
inside the plan (``raise_error``), so a run over bad input fails and a file
sink commits nothing; the quarantine load sets bad lines aside instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempest.functions.numbers import parse_double, parse_int64, strip_spaces_tabs, strip_white
from tempest.sources.csv import settle

TOO_FEW_FIELDS = "too_few_fields"
BAD_TIMESTAMP = "bad_timestamp"
BAD_TEMPERATURE = "bad_temperature"


def _kept_field_count(fields: Column) -> Column:
    return F.coalesce(
        F.array_max(F.transform(fields, lambda w, i: F.when(w != "", i + 1).otherwise(0))),
        F.lit(0),
    )


def classify_lines(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``id, timestamp, temperature`` and ``reason`` (null when well formed)."""
    line = F.regexp_replace(F.col(value_col), "\r\\z", "")
    fields = F.split(line, ",", -1)
    ts_text = strip_spaces_tabs(F.get(fields, 1))
    temp_text = strip_white(F.get(fields, 2))
    ts = parse_int64(ts_text)
    temp = parse_double(temp_text)
    reason = (
        F.when(_kept_field_count(fields) < 3, F.lit(TOO_FEW_FIELDS))
        .when(ts.isNull(), F.lit(BAD_TIMESTAMP))
        .when(temp.isNull(), F.lit(BAD_TEMPERATURE))
    )
    parsed = df.select(
        "*",
        F.get(fields, 0).alias("id"),
        ts.alias("timestamp"),
        temp.alias("temperature"),
        reason.alias("reason"),
    )
    return settle(parsed)


def _failure(reason: Column, where: Column) -> Column:
    return F.raise_error(F.concat(F.lit("malformed sensor line ("), reason, F.lit(") at "), where))


def parse_lines(df: DataFrame, keep: list[str] | None = None, value_col: str = "value", where: Column | None = None) -> DataFrame:
    """Typed readings from lines; the run fails on the first malformed line.

    ``keep`` names input columns carried along (such as ``line_id``).  The
    check sits in a filter ahead of every later operator, so it runs for
    every line even when later steps need only some columns.
    """
    keep = list(keep or [])
    classified = classify_lines(df, value_col)
    if where is None:
        where = F.to_json(F.struct(*[F.col(c) for c in keep + [value_col]]))
    checked = classified.where(F.when(F.col("reason").isNull(), F.lit(True)).otherwise(_failure(F.col("reason"), where)))
    return checked.select(*keep, "id", "timestamp", "temperature")


def malformed_lines(df: DataFrame, keep: list[str] | None = None, value_col: str = "value") -> DataFrame:
    """Every malformed line with the first failing check as ``reason``."""
    keep = list(keep or [])
    classified = classify_lines(df, value_col)
    return classified.where(F.col("reason").isNotNull()).select(*keep, value_col, "reason")


def well_formed_lines(df: DataFrame, keep: list[str] | None = None, value_col: str = "value") -> DataFrame:
    """Typed readings of the well-formed lines only."""
    keep = list(keep or [])
    classified = classify_lines(df, value_col)
    return classified.where(F.col("reason").isNull()).select(*keep, "id", "timestamp", "temperature")
