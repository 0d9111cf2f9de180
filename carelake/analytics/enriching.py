"""Enrich weekly records with hospital attributes without dropping or duplicating rows.

The hospitals table grows with the data, so these joins use no broadcast hints. Spark picks a
broadcast join only while the measured size allows it.
"""

from pyspark.sql import DataFrame

from carelake.operators.asof import asof_join
from carelake.schema import HOSPITAL_PK, RELEASE_DATE, WEEK


def join_hospital_columns(
    facts: DataFrame, hospitals: DataFrame, *columns: str
) -> DataFrame:
    """Left join the given hospital columns, leaving nulls for unknown hospitals."""
    return facts.join(hospitals.select(HOSPITAL_PK, *columns), HOSPITAL_PK, "left")


def join_quality_asof(logistics: DataFrame, quality: DataFrame) -> DataFrame:
    """Join the hospital's latest quality snapshot on or before each week, or nulls if none."""
    return asof_join(logistics, quality, HOSPITAL_PK, WEEK, RELEASE_DATE)
