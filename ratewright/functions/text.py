"""Column expressions for line-oriented text feeds.

Every feed this library reads arrives as one text line per row. These helpers
turn a line column into fields and validate typed values without leaving the
JVM: they are plain ``pyspark.sql.functions`` expressions, so Catalyst keeps
them inside whole-stage code generation and nothing is shipped to Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that may surround a typed field: space, tab and carriage return.
FIELD_PAD = " \t\r"

# A line that is empty or holds only white space.
BLANK_PATTERN = r"\A[ \t\r\n]*\z"

# An optionally signed decimal integer, padding allowed.
INTEGER_PATTERN = r"\A[ \t\r]*[+-]?[0-9]+[ \t\r]*\z"

# A decimal number with optional sign, fraction and exponent, padding allowed.
NUMBER_PATTERN = r"\A[ \t\r]*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[ \t\r]*\z"

# Every character is '.' or a decimal digit that fits one UTF-16 unit.
DIGITS_AND_DOTS_PATTERN = r"\A[.\p{Nd}&&[\x{0}-\x{FFFF}]]*\z"


def _quote(sep: str) -> str:
    """Java-regex literal for a separator string."""
    return "\\Q" + sep + "\\E"


def split_fields(line: Column | str, sep: str = ",") -> Column:
    """Split a line at every ``sep`` and drop empty fields at the end.

    This is the field view the line-oriented jobs use: ``'1,2,3,,'`` has three
    fields, ``'1,,3'`` three with an empty middle one, an empty line one empty
    field and a line of separators none. Fields are not trimmed.
    """
    line = F.col(line) if isinstance(line, str) else line
    if len(sep) == 1:
        # One character: strip it from the end without a regex, and let the
        # JVM's single-character split fast path do the rest.
        stripped = F.rtrim(line, F.lit(sep))
        pattern = sep if sep not in ".$|()[{^?*+\\" else "\\" + sep
    else:
        pattern = _quote(sep)
        stripped = F.regexp_replace(line, f"(?:{pattern})+\\z", "")
    return (
        F.when((F.length(line) > 0) & (F.length(stripped) == 0), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, pattern, -1))
    )


def trim_pad(c: Column) -> Column:
    """Remove spaces, tabs and carriage returns around a field."""
    return F.trim(c, F.lit(FIELD_PAD))


def is_blank(line: Column) -> Column:
    return line.rlike(BLANK_PATTERN)


def parse_int(field: Column) -> Column:
    """The 32-bit integer a padded decimal field holds, else null."""
    return F.when(field.rlike(INTEGER_PATTERN), trim_pad(field).try_cast("int"))


def parse_long(field: Column) -> Column:
    """The 64-bit integer a padded decimal field holds, else null."""
    return F.when(field.rlike(INTEGER_PATTERN), trim_pad(field).try_cast("bigint"))


def parse_number(field: Column) -> Column:
    """The finite double a padded decimal field holds, else null."""
    value = F.when(field.rlike(NUMBER_PATTERN), trim_pad(field).try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def is_digits_and_dots(field: Column) -> Column:
    """True when every character is '.' or a BMP decimal digit; false for null."""
    return F.coalesce(field.rlike(DIGITS_AND_DOTS_PATTERN), F.lit(False))


def position_map(fields: Column) -> Column:
    """Map each distinct field value to its last 0-based position in the array."""
    distinct = F.array_distinct(fields)
    last_pos = F.transform(
        distinct, lambda x: (F.size(fields) - F.array_position(F.reverse(fields), x)).cast("int")
    )
    return F.map_from_arrays(distinct, last_pos)
