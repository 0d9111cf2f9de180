"""Find nearby hospitals, regardless of county and state boundaries.

Only hospitals with valid coordinates are included. All distances are great-circle distances.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from carelake.functions import geo
from carelake.functions.measures import (
    ICU_STRAIN_THRESHOLD,
    as_double,
    is_icu_strained,
    sum_or_zero,
)
from carelake.operators import spatial
from carelake.operators.skew import with_group_totals
from carelake.schema import (
    ADULT_BEDS,
    ADULT_USED,
    HOSPITAL_PK,
    ICU_BEDS,
    ICU_USED,
    WEEK,
)
from carelake.sources.scratch import checkpoint


def nearest_free_icu(
    logistics: DataFrame,
    hospitals: DataFrame,
    week: date,
    k: int = 3,
    radius_km: float = 50,
    min_free_beds: int = 5,
    strain_threshold: Decimal = ICU_STRAIN_THRESHOLD,
) -> DataFrame:
    """Find the `k` nearest hospitals with free ICU beds for each ICU-strained hospital in `week`.

    A hospital with no such neighbor within the radius still gets one row, with null target columns.
    """
    icu_df = logistics.filter(col(WEEK) == week).select(HOSPITAL_PK, ICU_BEDS, ICU_USED)
    icu_sites_df = checkpoint(icu_df.join(_select_valid_sites(hospitals), HOSPITAL_PK))
    free_beds = col(ICU_BEDS) - col(ICU_USED)
    strained_df = icu_sites_df.filter(is_icu_strained(strain_threshold)).select(
        col(HOSPITAL_PK).alias("source"), "site"
    )
    available_df = icu_sites_df.filter(free_beds >= min_free_beds).select(
        col(HOSPITAL_PK).alias("target"),
        "site",
        as_double(free_beds).alias("free_icu_beds"),
    )
    neighbors_df = spatial.knn_join(strained_df, available_df, k, radius_km)
    return strained_df.join(neighbors_df, "source", "left").select(
        col("source").alias(HOSPITAL_PK),
        coalesce("row_no", lit(1)).alias("row_no"),
        col("target").alias("target_pk"),
        "distance_km",
        "free_icu_beds",
    )


def service_areas(
    logistics: DataFrame, hospitals: DataFrame, week: date, radius_km: float = 10
) -> DataFrame:
    """Return each hospital with its service area and the area's adult bed totals for `week`.

    An area is a connected component of hospitals, linked when they are at most `radius_km` apart.
    It is identified by its minimum hospital key.
    """
    beds_df = logistics.filter(col(WEEK) == week).select(
        HOSPITAL_PK, ADULT_BEDS, ADULT_USED
    )
    areas_df = spatial.with_spatial_cluster(
        _select_valid_sites(hospitals), radius_km
    ).drop("site")
    return with_group_totals(
        checkpoint(areas_df.join(beds_df, HOSPITAL_PK, "left")),
        "component",
        F.min(HOSPITAL_PK).alias("area_pk"),
        count("*").alias("area_size"),
        sum_or_zero(ADULT_BEDS).alias("area_adult_beds"),
        sum_or_zero(ADULT_USED).alias("area_adult_used"),
    ).drop("component", ADULT_BEDS, ADULT_USED)


def _select_valid_sites(hospitals: DataFrame) -> DataFrame:
    return hospitals.filter(geo.has_valid_coordinates()).select(
        HOSPITAL_PK, geo.site().alias("site")
    )
