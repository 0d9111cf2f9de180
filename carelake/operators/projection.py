"""Projections that force a query plan Catalyst would not otherwise choose."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, explode_outer, isnotnull, when


def with_computed_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column through a single-element generator so it is evaluated only once.

    The generator blocks predicate pushdown, so a later filter does not re-evaluate the expression
    for each reference. It also starts a new method in the generated code, which keeps each method
    small enough for the JVM to compile.
    """
    return rows.withColumn(name, value).withColumn(name, explode_outer(array(name)))


def explode_cases(
    rows: DataFrame, keep_cols: Sequence[str], cases: Iterable[tuple[Column, Column]]
) -> DataFrame:
    """Emit a row of `keep_cols` and the struct's fields for each matching (condition, struct)."""
    case_results = array(*(when(condition, result) for condition, result in cases))
    return (
        rows.select(*keep_cols, explode(case_results).alias("_case"))
        .filter(isnotnull("_case"))
        .select(*keep_cols, "_case.*")
    )
