"""Reusable column expressions."""

from linkrank.functions.text import (
    ASCII_SPACE_CLASS,
    java_double_string,
    rstrip_ascii,
    split_ascii,
    strict_double,
    strict_long,
)

__all__ = [
    "ASCII_SPACE_CLASS",
    "java_double_string",
    "rstrip_ascii",
    "split_ascii",
    "strict_double",
    "strict_long",
]
