"""Conversations of several speakers, seen from each of them.

For every participant the dialogue is rendered once with that speaker as the
assistant and all others as named users, so each voice can be learned.  The
result has one row per turn and perspective, in a ChatML-like form; joined by
``position`` the rows of a perspective are its text.  A conversation of any
length thus never has to fit into one row or task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
SYSTEM = "system"


def _plain(text: Column) -> Column:
    """Text in which nothing reads as a control mark."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|im_"), F.lit("<| im_"))


def perspectives(turns: DataFrame, conv: str = "conv_id", turn: str = "turn", speaker: str = "role", text: str = "text") -> DataFrame:
    """Render each turn for each participant of its conversation.

    Returns ``conv_id, perspective, position, speaker, segment, mask_start, mask_end``.
    The perspective's own turns are headed ``assistant``, turns of ``system`` stay
    ``system``, all others are ``user`` with the speaker's name.  ``position`` is the turn
    number.  The characters of ``segment`` from ``mask_start`` to ``mask_end`` are the
    target to learn: the own words and the end mark; elsewhere the two are equal.

    A null speaker is a participant called ``unknown``; a null text is an empty turn.
    Repeated rows are rendered as often as they occur, turns with the same number
    share a position.  Conversations with a null id belong together.  A conversation in which only the
    system speaks has no perspective and no rows.  Other columns are not read.
    """
    name = F.regexp_replace(F.coalesce(F.col(f"`{speaker}`"), F.lit("unknown")), r"[\r\n]+", " ")
    said = turns.select(
        F.col(f"`{conv}`").alias("conv_id"),
        F.col(f"`{turn}`").alias("position"),
        _plain(name).alias("speaker"),
        _plain(F.col(f"`{text}`")).alias("_text"),
    )
    sides = (
        said.where(F.col("speaker") != SYSTEM)
        .groupBy("conv_id", "speaker")
        .agg(F.lit(1).alias("_one"))
        .select(F.col("conv_id").alias("_conv"), F.col("speaker").alias("perspective"))
    )
    own = F.col("speaker") == F.col("perspective")
    heading = (
        F.when(own, "assistant").when(F.col("speaker") == SYSTEM, SYSTEM).otherwise(F.concat(F.lit("user name="), F.col("speaker")))
    )
    opening = F.concat(F.lit(START), heading, F.lit("\n"))
    both = said.join(sides, F.col("conv_id").eqNullSafe(F.col("_conv")))
    segment = F.concat(opening, F.col("_text"), F.lit(f"{END}\n"))
    start = F.char_length(opening)
    end = start + F.when(own, F.char_length("_text") + len(END)).otherwise(0)
    return both.select("conv_id", "perspective", "position", "speaker", segment.alias("segment"), start.alias("mask_start"), end.alias("mask_end"))
