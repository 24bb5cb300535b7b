"""Column expressions for the text formats the library reads and writes.

Everything here builds `pyspark.sql.Column` objects only, so parsing stays
inside the JVM and inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII white-space characters: space, tab, LF, VT, FF, CR.
# A no-break space (U+00A0) is deliberately not one of them.
ASCII_SPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"

# A base-10 integer with an optional sign, nothing else.
INTEGER_PATTERN = "^[+-]?[0-9]+$"

# A decimal number with optional sign, fraction and exponent (E-notation).
DECIMAL_PATTERN = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def rstrip_ascii(col: Column) -> Column:
    """Remove trailing ASCII white space."""
    return F.regexp_replace(col, ASCII_SPACE_CLASS + r"+\z", "")


def split_ascii(col: Column) -> Column:
    """Split at every single ASCII white-space character, after trailing
    white space is removed. Empty tokens between adjacent separators stay."""
    return F.split(rstrip_ascii(col), ASCII_SPACE_CLASS, -1)


def strict_long(token: Column) -> Column:
    """Parse a token as a signed 64-bit integer; null unless the whole token is
    a base-10 integer that fits. A plain cast would also accept `3.0` or
    surrounding blanks, so the shape is checked first."""
    return F.when(token.rlike(INTEGER_PATTERN), token.try_cast("bigint"))


def strict_double(token: Column) -> Column:
    """Parse a token as a double; null unless it is a decimal number
    (E-notation allowed)."""
    return F.when(token.rlike(DECIMAL_PATTERN), token.try_cast("double"))


def java_double_string(col: Column) -> Column:
    """Format a double the way Java's `Double.toString` does: the shortest
    decimal that reads back to the same value, E-notation outside
    [1e-3, 1e7). Spark's double-to-string cast follows that rule."""
    return col.cast("string")
