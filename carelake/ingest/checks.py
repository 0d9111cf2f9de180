"""Data quality checks for the primary key, foreign key and value constraints Parquet lacks.

As with a SQL CHECK constraint, a null never violates a value constraint.
"""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    when,
    zeroifnull,
)

from carelake.functions import parsing
from carelake.ingest.cleaning import NUMERIC_FIELDS, parse_weekly_fields
from carelake.operators.projection import explode_cases
from carelake.schema import (
    HOSPITAL_PK,
    HOSPITALS,
    ICU_BEDS,
    ICU_USED,
    LOGISTICS,
    MEASURES,
    QUALITY,
    RELEASE_DATE,
    STATE_WIDTH,
    WEEK,
    WEEKLY_FEED,
    ZIP_WIDTH,
    Feed,
    Layout,
)


def find_row_violations(df: DataFrame, feed: Feed, today: date) -> DataFrame:
    """Return one row per raw value that is negative, over ICU capacity or future-dated."""
    if feed is WEEKLY_FEED:
        df = parse_weekly_fields(df).select("row_id", "typed.*")
        rules = [
            *(("non_negative", name, col(name) < 0) for name in MEASURES),
            ("icu_capacity", ICU_USED, _exceeds_icu_capacity()),
            ("not_future", WEEK, col(WEEK) > today),
        ]
    else:
        rules = [("not_future", "release_date", col("release_date") > today)]
    violations = (
        (is_violated, expr(f"struct('{rule}' AS rule_name, '{name}' AS column_name)"))
        for rule, name, is_violated in rules
    )
    return explode_cases(df, ["row_id"], violations)


def find_type_violations(df: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per raw field that does not fit the type or width of its target column."""
    zip_field = "zip" if feed is WEEKLY_FEED else "zip_code"
    rules = [
        ("too_wide", name, parsing.exceeds_width(name, width))
        for name, width in (("state", STATE_WIDTH), (zip_field, ZIP_WIDTH))
    ]
    if feed is WEEKLY_FEED:
        df = parse_weekly_fields(df)
        error_codes = {**dict.fromkeys(NUMERIC_FIELDS, "not_number"), WEEK: "not_date"}
        rules += [
            (error_code, name, parsing.is_unparseable(name, f"typed.{name}"))
            for name, error_code in error_codes.items()
        ]
    template = "struct('{0}' AS column_name, {0} AS raw_value, '{1}' AS problem)"
    violations = (
        (is_violated, expr(template.format(name, error_code)))
        for error_code, name, is_violated in rules
    )
    return explode_cases(df, ["row_id"], violations)


def find_key_violations(df: DataFrame, feed: Feed) -> DataFrame:
    """Return the fact table keys in the raw rows that contain a null or are duplicated.

    Dates are compared after parsing, so the same date in two formats counts as one key.
    """
    key_date = col("release_date") if feed.dated else parsing.parse_date(WEEK)
    has_null = isnull(HOSPITAL_PK) | isnull("key_date")
    return (
        df.groupBy(
            parsing.present(feed.key_column).alias(HOSPITAL_PK),
            key_date.alias("key_date"),
        )
        .agg(count("*").alias("num_rows"), F.min("row_id").alias("first_row_id"))
        .withColumn(
            "problem", when(has_null, "null_key").when(col("num_rows") > 1, "repeated")
        )
        .filter(isnotnull("problem"))
    )


def find_unknown_hospitals(
    facts_df: DataFrame, hospitals: DataFrame, date_column: str
) -> DataFrame:
    """Return the referenced keys missing from `hospitals`, with row counts and date ranges."""
    return (
        facts_df.groupBy(HOSPITAL_PK)
        .agg(
            count("*").alias("num_rows"),
            F.min(date_column).alias("first_date"),
            F.max(date_column).alias("last_date"),
        )
        .join(hospitals, HOSPITAL_PK, "left_anti")
    )


def audit_tables(
    hospitals: DataFrame, logistics: DataFrame, quality: DataFrame, today: date
) -> DataFrame:
    """Return one audit row per stored table and rule, including rules with no violations."""
    too_wide = (length("state") > STATE_WIDTH) | (length("zip") > ZIP_WIDTH)
    weekly_rules = {
        "not_future": col(WEEK) > today,
        "non_negative": least(*MEASURES) < 0,
        "icu_capacity": _exceeds_icu_capacity(),
    }
    audit_dfs = (
        _audit_table(hospitals, HOSPITALS, {"width": too_wide}),
        _audit_table(logistics, LOGISTICS, weekly_rules, hospitals),
        _audit_table(
            quality, QUALITY, {"not_future": col(RELEASE_DATE) > today}, hospitals
        ),
    )
    return reduce(DataFrame.union, audit_dfs)


def _audit_table(
    df: DataFrame,
    layout: Layout,
    rules: dict[str, Column],
    hospitals: DataFrame | None = None,
) -> DataFrame:
    """Count the rows that violate each rule, in one scan and one shuffle of the table's keys."""
    is_invalid_key = expr(
        " OR ".join(["num_rows > 1", *(f"{name} IS NULL" for name in layout.key)])
    )
    counts_df = (
        df.groupBy(*layout.key)
        .agg(
            count("*").alias("num_rows"),
            *(count_if(is_violated).alias(name) for name, is_violated in rules.items()),
        )
        .withColumn("primary_key", when(is_invalid_key, col("num_rows")))
    )
    rule_names = ["primary_key", *rules]
    if hospitals is not None:
        hospital_keys_df = (
            hospitals.select(HOSPITAL_PK).distinct().withColumn("known", lit(True))
        )
        counts_df = (
            counts_df.groupBy(HOSPITAL_PK)
            .agg(*_sum_columns("num_rows", *rule_names))
            .join(hospital_keys_df, HOSPITAL_PK, "left")
            .withColumn("foreign_key", when(isnull("known"), col("num_rows")))
        )
        rule_names.append("foreign_key")
    return (
        counts_df.agg(*_sum_columns("num_rows", *rule_names))
        .unpivot("num_rows", rule_names, "rule_name", "violations")
        .select(
            lit(layout.name).alias("table_name"),
            "rule_name",
            col("num_rows").alias("rows_checked"),
            "violations",
            (col("violations") == 0).alias("passed"),
        )
    )


def _sum_columns(*names: str) -> list[Column]:
    return [zeroifnull(F.sum(name)).alias(name) for name in names]


def _exceeds_icu_capacity() -> Column:
    return col(ICU_BEDS) < col(ICU_USED)
