"""Names for helper columns beside a table's own."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused(rows: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``rows`` has it; Spark's names ignore case."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name
