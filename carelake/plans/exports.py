"""Export a denormalized table for analysts, partitioned for single-week reads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from carelake.analytics.enriching import join_hospital_columns, join_quality_asof
from carelake.schema import (
    HOSPITALS,
    LOGISTICS,
    QUALITY,
    RELEASE_DATE,
    SNAPSHOT_COLUMNS,
    WEEK,
    Layout,
)
from carelake.sources.table import Table

_HOSPITAL_COLUMNS = ("state", "hospital_name", "city", "fips_code")

HOSPITAL_WEEKS = Layout(
    "hospital_weeks",
    StructType(
        [
            *LOGISTICS.schema,
            *(HOSPITALS.schema[name] for name in _HOSPITAL_COLUMNS),
            *(QUALITY.schema[name] for name in (RELEASE_DATE, *SNAPSHOT_COLUMNS)),
        ]
    ),
    key=LOGISTICS.key,
    date_column=WEEK,
    partitioned=True,
)


def export_hospital_weeks(
    logistics: DataFrame, hospitals: DataFrame, quality: DataFrame, output: str
) -> None:
    """Write each weekly record joined to its hospital and the quality snapshot as of that week.

    Any previous export is replaced only once the new one is complete.
    """
    enriched_df = join_hospital_columns(
        join_quality_asof(logistics, quality), hospitals, *_HOSPITAL_COLUMNS
    )
    Table(logistics.sparkSession, output, HOSPITAL_WEEKS).replace(enriched_df)


def read_hospital_weeks(spark: SparkSession, output: str) -> DataFrame:
    return Table(spark, output, HOSPITAL_WEEKS).read()
