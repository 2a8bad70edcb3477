"""Column functions: JVM-compatible string hash and split, number rules, time."""

from tempest.functions.strings import (
    jvm_string_hash,
    scaled_string_hash,
    split_pieces,
    utf16_length,
)

__all__ = [
    "jvm_string_hash",
    "scaled_string_hash",
    "split_pieces",
    "utf16_length",
]
