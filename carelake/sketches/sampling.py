"""Stratified sampling of stored records for manual audits."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, least, lit, xxhash64

from carelake.analytics.enriching import join_hospital_columns
from carelake.operators.ranking import top_per_group
from carelake.schema import LOGISTICS


def audit_sample(
    logistics: DataFrame, hospitals: DataFrame, per_state: int = 50, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to `per_state` records per state, with inverse-probability weights.

    Rows are selected by a seeded hash of the key, so row order and task retries have no effect.
    """
    records_df = join_hospital_columns(logistics, hospitals, "state")
    key_hash = xxhash64(lit(seed), *LOGISTICS.key)
    sample_df = top_per_group(
        records_df, ["state"], [key_hash, *LOGISTICS.key], per_state
    )
    counts_df = records_df.groupBy(col("state").alias("counted")).agg(
        count("*").alias("records")
    )
    weight = col("records") / least("records", lit(per_state))
    return sample_df.join(counts_df, expr("state <=> counted")).select(
        *LOGISTICS.columns, "state", weight.alias("sample_weight")
    )
