"""tempest: keyed, timestamped sensor analytics on Spark.

The package turns raw sensor readings ``(id, timestamp, temperature)`` --
arriving as typed tables, lines of text files or messages of a topic --
into typed tables, windowed and moving aggregates, top-n per key, lateral
splits and add/withdraw change logs, in batch and in Structured Streaming.

Every operator is a plain function from DataFrame to DataFrame built from
Spark's own expressions, so Catalyst plans, prunes and pushes filters as
usual.  Python runs only for user-supplied functions and keyed streaming
state.
"""

from tempest.schemas import (
    READING_SCHEMA,
    READING_DDL,
    TOPIC_RECORD_SCHEMA,
    LINE_SCHEMA,
)

__all__ = ["READING_SCHEMA", "READING_DDL", "TOPIC_RECORD_SCHEMA", "LINE_SCHEMA"]
