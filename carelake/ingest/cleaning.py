"""Row-level validation and cleaning for both feeds.

Validation gives every raw row its cleaned, typed columns and a `reject_reason`, which is null for
accepted rows. Rejected rows keep their original fields in the `raw` struct. Non-feed columns
(such as a row id or file name) pass through. Validation requires no shuffle.
"""

from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, get, isnull, length, struct, when

from carelake.functions import parsing
from carelake.operators.projection import with_computed_once
from carelake.schema import (
    DESCRIPTION_COLUMNS,
    EMERGENCY,
    GEOGRAPHY_COLUMNS,
    HOSPITAL_PK,
    ICU_BEDS,
    ICU_USED,
    LOGISTICS,
    MEASURES,
    OWNERSHIP,
    POINT,
    QUALITY_FEED,
    RATING,
    RELEASE_DATE,
    STATE_WIDTH,
    WEEK,
    WEEKLY_FEED,
    ZIP_WIDTH,
    Feed,
)

KEY_LENGTH = 6
NUMERIC_FIELDS = (*MEASURES, "fips_code")


def validate_weekly(df: DataFrame, today: date | Column) -> DataFrame:
    """Clean weekly capacity rows and tag invalid ones with the first matching reject reason.

    ICU beds and usage are compared before negative values are nulled out, so a row with suppressed
    ICU usage is accepted, while a row with only its ICU beds suppressed is rejected.
    """
    key_length = length(parsing.present(HOSPITAL_PK))
    reject_reason = first_reason(
        bad_key=~key_length.eqNullSafe(KEY_LENGTH),
        bad_number=reduce(
            or_, (parsing.is_unparseable(n, f"typed.{n}") for n in NUMERIC_FIELDS)
        ),
        icu_missing=expr(f"typed.{ICU_BEDS} IS NULL OR typed.{ICU_USED} IS NULL"),
        icu_over_capacity=expr(f"typed.{ICU_BEDS} < typed.{ICU_USED}"),
        bad_date=isnull(f"typed.{WEEK}"),
        future_date=col(f"typed.{WEEK}") > today,
        too_wide=parsing.exceeds_width("zip", ZIP_WIDTH),
    )
    cleaned_df = (
        with_computed_once(parse_weekly_fields(df), "reject_reason", reject_reason)
        .withColumns(
            {
                "raw": _raw_if_rejected(WEEKLY_FEED),
                WEEK: col(f"typed.{WEEK}"),
                **{name: parsing.non_negative(f"typed.{name}") for name in MEASURES},
                **{name: parsing.present(name) for name in DESCRIPTION_COLUMNS},
                "fips_code": col("typed.fips_code"),
            }
        )
        .withColumn("state", parsing.state_code("state"))
    )
    return with_coordinates(cleaned_df, POINT).select(
        *_non_feed_columns(df, WEEKLY_FEED),
        *LOGISTICS.columns,
        *DESCRIPTION_COLUMNS,
        *GEOGRAPHY_COLUMNS,
        "reject_reason",
        "raw",
    )


def validate_quality(df: DataFrame, today: date | Column) -> DataFrame:
    """Clean quality rows and tag invalid ones with the first matching reject reason.

    Keys may be shorter than in the weekly feed and are never padded.
    """
    key = parsing.present("facility_id")
    reject_reason = first_reason(
        bad_key=key.isNull() | parsing.exceeds_width("facility_id", KEY_LENGTH),
        future_date=col("release_date") > today,
        too_wide=parsing.exceeds_width("state", STATE_WIDTH)
        | parsing.exceeds_width("zip_code", ZIP_WIDTH),
    )
    return df.withColumn("reject_reason", reject_reason).select(
        *_non_feed_columns(df, QUALITY_FEED),
        key.alias(HOSPITAL_PK),
        col("release_date").alias(RELEASE_DATE),
        parsing.parse_rating(RATING).alias(RATING),
        parsing.present(OWNERSHIP).alias(OWNERSHIP),
        parsing.parse_yes_no(EMERGENCY).alias(EMERGENCY),
        parsing.present("state").alias("state"),
        parsing.present("facility_name").alias("hospital_name"),
        parsing.present("address").alias("address"),
        parsing.present("city").alias("city"),
        parsing.present("zip_code").alias("zip"),
        "reject_reason",
        _raw_if_rejected(QUALITY_FEED).alias("raw"),
    )


def validate_feed(df: DataFrame, feed: Feed, today: date | Column) -> DataFrame:
    """Validate and clean rows using the rules for the given feed."""
    return (
        validate_weekly(df, today)
        if feed is WEEKLY_FEED
        else validate_quality(df, today)
    )


def accepted(validated_df: DataFrame) -> DataFrame:
    """Return the cleaned rows that passed validation."""
    return validated_df.filter("reject_reason IS NULL").drop("reject_reason", "raw")


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation and must not be loaded."""
    return validated_df.filter("reject_reason IS NOT NULL")


def parse_weekly_fields(df: DataFrame) -> DataFrame:
    """Add a `typed` struct of the parsed, uncleaned week and numbers, null where unparseable."""
    typed_struct = struct(
        parsing.parse_date(WEEK).alias(WEEK),
        *(parsing.parse_number(name).alias(name) for name in MEASURES),
        parsing.parse_whole_number("fips_code").alias("fips_code"),
    )
    return with_computed_once(df, "typed", typed_struct)


def with_coordinates(df: DataFrame, point_column: str) -> DataFrame:
    """Add `longitude` and `latitude` from a WKT point: both or neither, with no range check."""
    axes = ("longitude", "latitude")
    return (
        df.withColumn("numbers", parsing.extract_point_coordinates(point_column))
        .withColumns(
            {axis: get("numbers", i).cast("double") for i, axis in enumerate(axes)}
        )
        .withColumns(
            {axis: when(parsing.all_finite(*axes), col(axis)) for axis in axes}
        )
        .drop("numbers")
    )


def first_reason(**rules: Column) -> Column:
    """Return the name of the first rule that evaluates to true, treating null as false."""
    (first_name, first_condition), *remaining_rules = rules.items()
    reason = when(first_condition, first_name)
    for name, condition in remaining_rules:
        reason = reason.when(condition, name)
    return reason


def _raw_if_rejected(feed: Feed) -> Column:
    fields = ", ".join(feed.raw_types)
    return expr(f"CASE WHEN reject_reason IS NOT NULL THEN struct({fields}) END")


def _non_feed_columns(df: DataFrame, feed: Feed) -> list[str]:
    return [name for name in df.columns if name not in feed.raw_types]
