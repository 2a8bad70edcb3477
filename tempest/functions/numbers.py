"""Rules for reading numbers out of text fields.

An integer is an optional sign and decimal digits that fit in 64 bits.  A
decimal number is ``[+-]?(digits[.digits?] | .digits)`` with an optional
exponent, or one of ``NaN``, ``Infinity``, ``+Infinity``, ``-Infinity``; it
is read as the nearest double.  Checks use ``\\z`` so that no trailing line
terminator slips through.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
SPECIAL_DOUBLES = {"NaN": float("nan"), "Infinity": float("inf"), "+Infinity": float("inf"), "-Infinity": float("-inf")}


def strip_spaces_tabs(text: Column) -> Column:
    """Remove surrounding spaces and tabs, nothing else."""
    return F.regexp_replace(text, r"^[ \t]+|[ \t]+\z", "")


def strip_white(text: Column) -> Column:
    """Remove surrounding white space (space, tab, line breaks, form feed)."""
    return F.regexp_replace(text, r"^\s+|\s+\z", "")


def parse_int64(text: Column) -> Column:
    """The integer a field holds, or null when it is not a 64-bit integer."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def parse_double(text: Column) -> Column:
    """The double a field holds, or null when it is not a number."""
    special = None
    for word, number in SPECIAL_DOUBLES.items():
        special = (F.when(text == word, F.lit(number)) if special is None else special.when(text == word, F.lit(number)))
    return special.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))
