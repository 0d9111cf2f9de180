"""Parsers for raw feed strings. Each takes a column name and returns null for invalid input.

Spark's casts accept more than the feeds allow (non-ASCII digits, `NaN`, a year without a day),
so every cast is guarded by a regex. No parser raises, whether ANSI mode is on or off.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from carelake.schema import MEASURE_TYPE

# Null markers written by spreadsheets and DataFrame libraries. Case- and whitespace-sensitive.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Sentinel the publisher writes in place of a suppressed value.
SUPPRESSED_SENTINEL = -999999

_MISSING_TOKENS_SQL = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
_MANTISSA = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)"
_EXPONENT = r"[eE][+-]?+\d++"
_NUMBER = rf"{_MANTISSA}(?:{_EXPONENT})?+"
_YEAR = r"(?!0000)\d{4}"
_MONTH = _DAY = r"\d\d?"
_WHITE_SPACE = r"\p{IsWhite_Space}"


def present(column: str) -> Column:
    """Return the string unchanged, or null if it is one of `MISSING_TOKENS`."""
    return expr(f"CASE WHEN {column} NOT IN ({_MISSING_TOKENS_SQL}) THEN {column} END")


def is_unparseable(column: str, parsed_column: str) -> Column:
    """Check whether a non-missing raw value failed to parse."""
    return expr(f"{parsed_column} IS NULL AND {column} NOT IN ({_MISSING_TOKENS_SQL})")


def parse_number(column: str) -> Column:
    """Parse a decimal of magnitude below 10^12, rounding to six places (half away from zero)."""
    return expr(_parse_number_sql(column))


def parse_whole_number(column: str) -> Column:
    """Parse a whole number as a 32-bit integer: `01069` and `1069.0` both yield 1069."""
    return expr(rf"""
        CASE
            WHEN {column} RLIKE r'^\d{{1,9}}\z' THEN int({column})
            WHEN {_parse_number_sql(column)} % 1 = 0 THEN try_cast({_parse_number_sql(column)} AS int)
        END""")


def non_negative(column: str) -> Column:
    """Null out negative values in a parsed column, including the suppression sentinel."""
    return expr(f"CASE WHEN {column} >= 0 THEN {column} END")


def parse_date(column: str) -> Column:
    """Parse a date in `y-m-d` (ignoring any trailing time), `y/m/d` or `m/d/y` format."""
    mdy_pattern = rf"^ *({_MONTH})/({_DAY})/({_YEAR}) *\z"
    return expr(rf"""
        try_cast(
            CASE
                WHEN {column} RLIKE r'^ *{_YEAR}-{_MONTH}-{_DAY}(?:[ T]|\z)' THEN {column}
                WHEN {column} RLIKE r'^ *{_YEAR}/{_MONTH}/{_DAY} *\z'
                    THEN replace({column}, '/', '-')
                WHEN {column} RLIKE r'{mdy_pattern}'
                    THEN regexp_replace({column}, r'{mdy_pattern}', '$3-$1-$2')
            END AS date)""")


def parse_release_date(column: str) -> Column:
    """Parse a date in strict `y-m-d` format, with no leading or trailing characters."""
    pattern = rf"^{_YEAR}-{_MONTH}-{_DAY}\z"
    return expr(
        f"CASE WHEN {column} RLIKE r'{pattern}' THEN try_cast({column} AS date) END"
    )


def state_code(column: str) -> Column:
    """Return the value if it is exactly two ASCII letters, preserving case; otherwise null."""
    return expr(rf"CASE WHEN {column} RLIKE r'^[a-zA-Z]{{2}}\z' THEN {column} END")


def parse_yes_no(column: str) -> Column:
    """Return true for `yes` (ASCII case-insensitive), null if missing, and false otherwise."""
    return present(column).rlike(r"(?i)^yes\z")


def parse_rating(column: str) -> Column:
    """Parse a string of ASCII digits as an integer. The 1 to 5 range is not validated."""
    return expr(
        rf"CASE WHEN {column} RLIKE r'^\d+\z' THEN try_cast({column} AS int) END"
    )


def extract_point_coordinates(column: str) -> Column:
    """Extract the leading numbers of a WKT `POINT (longitude latitude)` as a string array."""
    stripped_sql = f"replace(replace({column}, 'POINT ('), ')')"
    number_pattern = rf"\G{_WHITE_SPACE}*+({_NUMBER})(?={_WHITE_SPACE}|\z)"
    return expr(f"regexp_extract_all({stripped_sql}, r'{number_pattern}', 1)")


def all_finite(*columns: str) -> Column:
    """Check whether all the given double columns are finite (neither NaN nor infinite)."""
    return expr(" AND ".join(f"abs({column}) < double('inf')" for column in columns))


def exceeds_width(column: str, width: int) -> Column:
    """Check whether the value is longer than `width` characters. Missing tokens are exempt."""
    return expr(
        f"length({column}) > {width} AND {column} NOT IN ({_MISSING_TOKENS_SQL})"
    )


def _parse_number_sql(column: str) -> str:
    """Build the SQL that parses a measure as a decimal.

    Values in scientific notation are first cast to double to check their magnitude:
    `1e-999999999` is a valid zero, but expanding it digit by digit would stall the task.
    """
    return rf"""
        try_cast(
            CASE
                WHEN {column} RLIKE r'^ *+{_MANTISSA} *+\z' THEN {column}
                WHEN {column} RLIKE r'^ *+{_MANTISSA}{_EXPONENT} *+\z'
                    THEN IF(abs(try_cast({column} AS double)) < 1e-7, '0', {column})
            END AS {MEASURE_TYPE.simpleString()})"""
