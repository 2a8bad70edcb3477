"""Headerless CSV records with a declared schema, in both directions.

Decoding follows standard CSV: fields are separated by commas; a field
opening with a double quote runs to its closing quote, a doubled quote
inside standing for one.  An empty unquoted field is null and a quoted
empty field is the empty string.  A record must have exactly as many
fields as the schema declares; ``BIGINT`` fields take an optional sign and
digits within 64 bits with no spaces, ``DOUBLE`` fields a decimal number,
``NaN`` or an infinity with surrounding white space allowed.

The first failing check names the rejection: ``bad_quoting`` (a quote left
open or text after a closing quote), ``field_count``, then ``bad_<field>``
for the first field whose text does not fit its type.

Encoding writes the same dialect: null as an empty field, the empty string
as ``""``, and fields holding a comma, quote, ``\\r`` or ``\\n`` quoted.
Doubles print as ``NaN``, ``Infinity``, ``-Infinity`` or a decimal form
that reads back to the same double.

Everything here is a Spark expression over a string column; decoding and
encoding run inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tempest.functions.numbers import parse_double, parse_int64, strip_white
from tempest.schemas import READING_SCHEMA
from tempest.sources.text import read_lines, read_numbered_lines

BAD_QUOTING = "bad_quoting"
FIELD_COUNT = "field_count"

#: What Spark's CSV reader takes an empty unquoted field for, to tell it from a quoted one.
_NULL_FIELD = "\x01null\x01"

_QUOTED = '"(?:[^"]|"")*+"'
_PLAIN = '(?:[^",][^,]*+)?'
_FIELD = f"(?:{_QUOTED}|{_PLAIN})"
RECORD_PATTERN = f"^{_FIELD}(?:,{_FIELD})*+\\z"
FIELD_PATTERN = f"(?<=^|,)({_QUOTED}|{_PLAIN})(?=,|\\z)"


def _unquote(field: Column) -> Column:
    quoted = F.startswith(field, F.lit('"'))
    body = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(field.isNull(), F.lit(None)).when(quoted, F.regexp_replace(body, '""', '"')).when(field == "", F.lit(None)).otherwise(field)


def csv_fields(text: Column) -> Column:
    """The raw fields of a well-quoted record, quotes still in place."""
    return F.regexp_extract_all(text, F.lit(FIELD_PATTERN), 1)


def _typed(text: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, T.StringType):
        return text
    if isinstance(data_type, (T.LongType, T.IntegerType)):
        value = parse_int64(text)
        return value if isinstance(data_type, T.LongType) else F.when((value >= -(2**31)) & (value < 2**31), value.cast("int"))
    if isinstance(data_type, T.DoubleType):
        return parse_double(strip_white(text))
    if isinstance(data_type, T.BooleanType):
        return F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False))
    if isinstance(data_type, T.TimestampType):
        return F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]"))
    raise TypeError(f"CSV fields of type {data_type.simpleString()} are not supported")


def decode_record(text: Column, schema: T.StructType = READING_SCHEMA) -> tuple[Column, Column]:
    """Decode one CSV record: a struct of the schema's fields and a reason.

    The struct is null and the reason names the first failing check when the
    record does not fit; the reason is null for an accepted record.  Prefer
    :func:`decode_records` on whole DataFrames: it evaluates each field's
    text once.
    """
    fields = csv_fields(text)
    values = [_unquote(F.get(fields, i)) for i in range(len(schema.fields))]
    typed = [_typed(v, f.dataType) for v, f in zip(values, schema.fields)]
    reason = _reason(text.rlike(RECORD_PATTERN), F.size(fields), values, typed, schema)
    record = F.when(reason.isNull(), F.struct(*[t.alias(f.name) for t, f in zip(typed, schema.fields)]))
    return record, reason


def _reason(well_quoted: Column, count: Column, values: list[Column], typed: list[Column], schema: T.StructType) -> Column:
    reason = F.when(~well_quoted, F.lit(BAD_QUOTING)).when(count != len(schema.fields), F.lit(FIELD_COUNT))
    for v, t, f in zip(values, typed, schema.fields):
        if not isinstance(f.dataType, T.StringType):
            reason = reason.when(v.isNotNull() & t.isNull(), F.lit(f"bad_{f.name}"))
    return reason


def decode_records(df: DataFrame, text_col: str, schema: T.StructType = READING_SCHEMA, keep: list[str] | None = None) -> DataFrame:
    """Add the decoded fields and ``reason`` to every row of ``df``.

    The steps run as separate projections -- split, unquote, type, check --
    so each regular expression runs once per row rather than once per use.
    """
    keep = list(keep or [])
    n = len(schema.fields)
    text = F.col(text_col)
    split = df.select(*keep, text, csv_fields(text).alias("_fields"), text.rlike(RECORD_PATTERN).alias("_ok"))
    raw = split.select(
        *keep, text_col, "_ok", F.size("_fields").alias("_n"), *[F.get(F.col("_fields"), i).alias(f"_f{i}") for i in range(n)]
    )
    unquoted = raw.select(*keep, text_col, "_ok", "_n", *[_unquote(F.col(f"_f{i}")).alias(f"_v{i}") for i in range(n)])
    typed = unquoted.select(
        *keep,
        text_col,
        "_ok",
        "_n",
        *[F.col(f"_v{i}") for i in range(n)],
        *[_typed(F.col(f"_v{i}"), f.dataType).alias(f"_t{i}") for i, f in enumerate(schema.fields)],
    )
    values = [F.col(f"_v{i}") for i in range(n)]
    types = [F.col(f"_t{i}") for i in range(n)]
    checked = typed.withColumn("reason", _reason(F.col("_ok"), F.col("_n"), values, types, schema))
    accepted = F.col("reason").isNull()
    out = [F.when(accepted, F.col(f"_t{i}")).alias(f.name) for i, f in enumerate(schema.fields)]
    return settle(checked.select(*keep, text_col, *out, "reason"))


def settle(df: DataFrame) -> DataFrame:
    """The same rows, computed once before any later filter.

    Spark pushes filters below projections by inlining the projected
    expressions into the condition, which would evaluate the decoder again
    for the filter.  Rows passing through a one-element ``inline`` come out
    of a generator, which filters are not pushed through.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def fail_on_rejected(df: DataFrame, what: Column) -> DataFrame:
    """Keep ``df`` as is, failing the run at the first row with a reason."""
    return df.where(
        F.when(F.col("reason").isNull(), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("record does not fit the declared schema ("), F.col("reason"), F.lit(") at "), what))
        )
    )


def scan_csv(spark: SparkSession, folder: str, schema: T.StructType = READING_SCHEMA, table_name: str | None = None) -> DataFrame:
    """Headerless CSV files under ``folder`` as a table with a declared schema.

    Each line, without its line end, is one record; empty lines are skipped.
    The schema is declared, never inferred; a record that does not fit fails
    the run.  With ``table_name`` the scan is also registered as a view.
    """
    lines = read_lines(spark, folder).where(F.col("value") != "")
    decoded = fail_on_rejected(decode_records(lines, "value", schema, keep=["file_name"]), F.concat_ws(": ", "file_name", "value"))
    table = decoded.select(*[f.name for f in schema.fields])
    if table_name:
        table.createOrReplaceTempView(table_name)
    return table


def scan_numbered_csv(spark: SparkSession, folder: str, schema: T.StructType = READING_SCHEMA) -> DataFrame:
    """As :func:`scan_csv`, keeping each record's ``line_id``."""
    lines = read_numbered_lines(spark, folder).where(F.col("value") != "")
    decoded = fail_on_rejected(decode_records(lines, "value", schema, keep=["line_id", "file_name"]), F.concat_ws(": ", "file_name", "value"))
    return decoded.select("line_id", *[f.name for f in schema.fields])


def rejected_records(df: DataFrame, text_col: str = "value", schema: T.StructType = READING_SCHEMA, keep: list[str] | None = None) -> DataFrame:
    """Rows whose text the declared-schema scan rejects, with the reason.

    A single trailing ``\\r`` is a line end and not part of the record;
    empty records are skipped, not rejected.
    """
    keep = list(keep or [])
    record_text = F.regexp_replace(F.col(text_col), "\r\\z", "")
    staged = df.select(*keep, F.col(text_col), record_text.alias("_text")).where(F.col("_text") != "")
    decoded = decode_records(staged, "_text", schema, keep=keep + [text_col])
    return decoded.where(F.col("reason").isNotNull()).select(*keep, text_col, "reason")


def _needs_quotes(text: Column) -> Column:
    return text.rlike('[,"\r\n]') | (text == "")


def csv_field(value: Column, data_type: T.DataType) -> Column:
    """One value as CSV field text."""
    if isinstance(data_type, T.StringType):
        text = value
    elif isinstance(data_type, T.DoubleType):
        text = (
            F.when(F.isnan(value), F.lit("NaN"))
            .when(value == float("inf"), F.lit("Infinity"))
            .when(value == float("-inf"), F.lit("-Infinity"))
            .otherwise(value.cast("string"))
        )
    elif isinstance(data_type, T.TimestampType):
        text = F.date_format(value, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    else:
        text = value.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.isNull(), F.lit("")).when(_needs_quotes(text), quoted).otherwise(text)


def encode_record(df: DataFrame, columns: list[str]) -> Column:
    """The CSV line (without line end) of the given columns of ``df``."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return F.concat_ws(",", *[csv_field(F.col(c), types[c]) for c in columns])


def write_csv_folder(df: DataFrame, folder: str, mode: str = "error") -> None:
    """Write every row of ``df`` as one headerless CSV line into ``folder``.

    Spark's file commit protocol publishes the part files only when the
    whole write succeeds, so a failed run leaves nothing committed.
    """
    df.select(encode_record(df, df.columns).alias("value")).write.mode(mode).option("lineSep", "\n").text(folder)


def read_csv_folder(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by :func:`write_csv_folder` back with ``schema``.

    Quoted fields may hold line breaks, so each part file is read by one task.
    A record that does not fit the schema fails the run.
    """
    text = T.StructType([T.StructField(f"_v{i}", T.StringType()) for i in range(len(schema.fields))])
    raw = spark.read.csv(
        folder, schema=text, multiLine=True, lineSep="\n", quote='"', escape='"', nullValue=_NULL_FIELD, emptyValue="", mode="FAILFAST",
        maxCharsPerColumn=-1, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
    )
    values = [F.col(f.name) for f in text.fields]
    types = [F.col(f"_t{i}") for i in range(len(values))]
    typed = raw.select(*values, *[_typed(v, f.dataType).alias(f"_t{i}") for i, (v, f) in enumerate(zip(values, schema.fields))])
    checked = typed.withColumn("reason", _reason(F.lit(True), F.lit(len(values)), values, types, schema))
    fitting = fail_on_rejected(settle(checked), F.concat_ws(",", *values))
    return fitting.select(*[t.alias(f.name) for t, f in zip(types, schema.fields)])
