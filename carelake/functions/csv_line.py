"""Native column expressions for parsing a CSV line with RFC 4180 quoting.

Spark's CSV reader applies the first file's header to every file and silently repairs malformed
quoting. Input files differ in layout, and malformed lines must be reported rather than repaired.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_CONTENT = r'"?+((?<=")(?:[^"]++|"")*+|[^",]*+)"?+'


def strip_carriage_return(line: Column) -> Column:
    """Remove a trailing carriage return, if present."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def strip_bom(line: Column) -> Column:
    return regexp_replace(line, r"\A\x{FEFF}", "")


def split_fields(line: Column) -> Column:
    """Split a line into fields without their outer quotes; null if the quoting is malformed."""
    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(f"{_CONTENT},"), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z"), quoted_fields
    )


def unescape(field: Column) -> Column:
    """Unescape doubled quotes in a split field. Applied last, and only to the selected fields."""
    return replace(field, lit('""'), lit('"'))
