"""Arithmetic on measures. Sums and comparisons stay exact; results are cast to double last."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, try_divide

from carelake.schema import ADULT_BEDS, ADULT_USED, ICU_BEDS, ICU_USED

ICU_STRAIN_THRESHOLD = Decimal("0.9")


def as_double(value: Column | str) -> Column:
    return (col(value) if isinstance(value, str) else value).cast("double")


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two values, returning null if either is null or the denominator is 0.

    The operands are cast to double so that the quotient keeps all significant digits.
    """
    return try_divide(as_double(numerator), as_double(denominator))


def total(measure: Column | str) -> Column:
    """Sum a measure, returning null if the group has no non-null values."""
    return as_double(F.sum(measure))


def sum_or_zero(measure: Column | str) -> Column:
    """Sum a measure, treating nulls as 0."""
    return coalesce(total(measure), lit(0.0))


def has_adult_usage() -> Column:
    """Check whether a weekly record has a positive adult bed count and non-null usage."""
    return (col(ADULT_BEDS) > 0) & isnotnull(ADULT_USED)


def is_icu_strained(threshold: Decimal = ICU_STRAIN_THRESHOLD) -> Column:
    """Check whether a record has ICU beds with occupancy at least `threshold`; null if unknown."""
    return (col(ICU_BEDS) > 0) & (col(ICU_USED) >= col(ICU_BEDS) * threshold)
