"""Transforms that merge cleaned rows with the stored tables, without writing anything.

`order_by` names the column that sorts rows by arrival. Each merge is equivalent to applying the
rows one at a time in that order, so the result does not depend on how they are batched into loads.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    isnotnull,
    lag,
    lead,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from carelake.operators.keyed import first_per_key, last_per_key, anti_join, upsert
from carelake.operators.skew import salted_join
from carelake.schema import (
    DESCRIPTION_COLUMNS,
    GEOGRAPHY_COLUMNS,
    HOSPITAL_PK,
    HOSPITALS,
    RELEASE_DATE,
    Layout,
)


def select_new_rows(
    cleaned_df: DataFrame,
    stored_df: DataFrame,
    layout: Layout,
    order_by: str = "row_id",
) -> DataFrame:
    """Return the first row for each key not yet stored, including the `order_by` column.

    Later rows with the same key are ignored, even if the first contains nulls.
    """
    deduplicated_df = first_per_key(
        cleaned_df.select(order_by, *layout.columns), layout.key, order_by
    )
    return anti_join(deduplicated_df, stored_df, layout.key)


def find_changed_hospitals(quality_df: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Return the quality rows that differ from the stored hospital, listing the changed columns."""
    stored_df = hospitals.select(
        HOSPITAL_PK, struct(*DESCRIPTION_COLUMNS).alias("stored")
    )
    diff_exprs = (
        expr(f"IF({name} IS DISTINCT FROM stored.{name}, '{name}', NULL)")
        for name in sorted(DESCRIPTION_COLUMNS)
    )
    return (
        salted_join(
            quality_df.select("row_id", HOSPITAL_PK, *DESCRIPTION_COLUMNS),
            stored_df,
            [HOSPITAL_PK],
        )
        .withColumn("changed_columns", concat_ws(",", *diff_exprs))
        .filter("changed_columns != ''")
        .select("row_id", HOSPITAL_PK, *DESCRIPTION_COLUMNS, "changed_columns")
    )


def get_latest_descriptions(
    cleaned_df: DataFrame, order_by: str = "row_id"
) -> DataFrame:
    """Return each hospital's state, name, address, city and zip from its latest row by arrival."""
    descriptions_df = cleaned_df.select(order_by, HOSPITAL_PK, *DESCRIPTION_COLUMNS)
    return last_per_key(descriptions_df, [HOSPITAL_PK], order_by).drop(order_by)


def upsert_hospitals(
    hospitals: DataFrame, quality_df: DataFrame, order_by: str = "row_id"
) -> DataFrame:
    """Upsert a quality load and return all hospitals, each with the `action` taken.

    The last row to arrive overwrites the description, even with nulls or from an older release.
    County and coordinates are preserved, and are null for new hospitals.
    """
    return upsert(
        hospitals, get_latest_descriptions(quality_df, order_by), [HOSPITAL_PK]
    )


def compute_hospital_changes(
    hospitals: DataFrame,
    quality_df: DataFrame,
    weekly_df: DataFrame | None = None,
    order_by: str = "row_id",
) -> DataFrame:
    """Return the final state of each inserted or updated hospital, with the `action` taken.

    Weekly rows are insert-only, so one applies only if no quality row for that hospital arrived
    before it. On a tie, the weekly row is applied first.
    """
    descriptions_df = get_latest_descriptions(quality_df, order_by)
    merged_df = upsert(hospitals, descriptions_df, [HOSPITAL_PK], only_incoming=True)
    if weekly_df is None:
        return merged_df.filter("action != 'unchanged'")
    first_quality_df = quality_df.groupBy(HOSPITAL_PK).agg(
        F.min(order_by).alias("first_quality")
    )
    weekly_inserts_df = (
        select_new_rows(weekly_df, hospitals, HOSPITALS, order_by)
        .join(first_quality_df, HOSPITAL_PK, "left")
        .filter(f"first_quality IS NULL OR {order_by} <= first_quality")
        .select(HOSPITALS.columns)
    )
    inserted_df = upsert(
        weekly_inserts_df,
        anti_join(descriptions_df, hospitals, [HOSPITAL_PK]),
        [HOSPITAL_PK],
    )
    updated_df = merged_df.filter("action = 'updated'")
    return updated_df.union(inserted_df.withColumn("action", lit("inserted")))


def backfill_geography(
    hospitals: DataFrame, weekly_df: DataFrame, order_by: str = "row_id"
) -> DataFrame:
    """Backfill missing county codes and coordinates, each from the first weekly row with a value."""

    def first_non_null(name: str) -> Column:
        return min_by(name, when(isnotnull(name), col(order_by))).alias(f"found_{name}")

    geography_df = weekly_df.groupBy(HOSPITAL_PK).agg(
        *map(first_non_null, GEOGRAPHY_COLUMNS)
    )
    missing_point_sql = "longitude IS NULL OR latitude IS NULL"
    fill_flags = {
        "fips_code": "fips_filled",
        "longitude": "point_filled",
        "latitude": "point_filled",
    }
    return (
        hospitals.join(geography_df, HOSPITAL_PK, "left")
        .selectExpr(
            "*",
            "fips_code IS NULL AND found_fips_code IS NOT NULL AS fips_filled",
            f"({missing_point_sql}) AND found_latitude IS NOT NULL AS point_filled",
        )
        .withColumns(
            {
                name: expr(f"IF({flag}, found_{name}, {name})")
                for name, flag in fill_flags.items()
            }
        )
        .select(*HOSPITALS.columns, "fips_filled", "point_filled")
    )


def build_description_history(
    quality_df: DataFrame, order_by: str = "row_id"
) -> DataFrame:
    """Build an SCD Type 2 history of hospital descriptions, with no overlaps or gaps.

    Releases are ordered by release date, even if they arrive late, and a hospital's last row in
    each release wins. Reverting to an earlier description starts a new version; being absent from
    a release does not close the current one.
    """
    descriptions_df = quality_df.select(
        order_by, HOSPITAL_PK, RELEASE_DATE, struct(*DESCRIPTION_COLUMNS).alias("now")
    )
    release_window = Window.partitionBy(HOSPITAL_PK).orderBy(RELEASE_DATE)
    return (
        last_per_key(descriptions_df, [HOSPITAL_PK, RELEASE_DATE], order_by)
        .withColumn("before", lag("now").over(release_window))
        .filter("now IS DISTINCT FROM before")
        .select(
            HOSPITAL_PK,
            row_number().over(release_window).alias("version_no"),
            "now.*",
            col(RELEASE_DATE).alias("valid_from"),
            lead(RELEASE_DATE).over(release_window).alias("valid_to"),
        )
    )
