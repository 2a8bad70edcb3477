"""String functions with JVM semantics, written as Spark expressions.

Sensor ids are hashed and split the way JVM code hashes and splits them:

* the hash folds UTF-16 code units with ``h = 31 * h + unit`` wrapping at
  32 bits (the ``java.lang.String`` hash), then scales by a factor and
  narrows to a saturated 32-bit integer;
* the split cuts at a regular expression, keeps leading and inner empty
  pieces, drops trailing empty pieces, and gives one empty piece for the
  empty string;
* lengths count UTF-16 code units, so a character outside the Basic
  Multilingual Plane counts two.

All three stay inside the JVM: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MAX = 2147483647
INT_MIN = -2147483648
_TWO_32 = 4294967296


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf16_units(value: Column | str) -> Column:
    """The UTF-16 code units of a string, as an array of 4-digit hex strings."""
    return F.regexp_extract_all(F.hex(F.encode(_col(value), "UTF-16BE")), F.lit("(.{4})"), 1)


def jvm_string_hash(value: Column | str) -> Column:
    """The 32-bit JVM string hash of a string; null for null."""
    unsigned = F.aggregate(
        utf16_units(value),
        F.lit(0).cast("bigint"),
        lambda h, unit: F.pmod(h * 31 + F.conv(unit, 16, 10).cast("bigint"), F.lit(_TWO_32)),
    )
    return F.when(unsigned >= INT_MAX + 1, unsigned - _TWO_32).otherwise(unsigned)


def saturate_to_int(value: Column) -> Column:
    """Truncate a double toward zero and clamp it to the 32-bit range.

    ``greatest`` and ``least`` skip nulls, so a null stays null only through
    the explicit guard.
    """
    clamped = F.greatest(F.least(value, F.lit(float(INT_MAX))), F.lit(float(INT_MIN)))
    return F.when(value.isNull(), F.lit(None)).otherwise(clamped.cast("int"))


def scaled_string_hash(value: Column | str, factor: float = 1.23) -> Column:
    """JVM string hash times ``factor``, narrowed to a saturated integer."""
    return saturate_to_int(jvm_string_hash(value).cast("double") * F.lit(float(factor)))


def split_pieces(value: Column | str, separator: str = "_") -> Column:
    """Pieces of a string cut at the regular expression ``separator``.

    Leading and inner empty pieces stay, trailing empty pieces go, and the
    empty string gives one empty piece; null gives null.
    """
    v = _col(value)
    parts = F.split(v, separator, -1)
    keep = F.coalesce(
        F.array_max(F.transform(parts, lambda w, i: F.when(w != "", i + 1).otherwise(0))),
        F.lit(0),
    )
    return F.when(v == "", F.array(F.lit(""))).otherwise(F.slice(parts, F.lit(1), keep))


def utf16_length(value: Column | str) -> Column:
    """Length of a string in UTF-16 code units; null for null."""
    return (F.octet_length(F.encode(_col(value), "UTF-16BE")) / 2).cast("int")
