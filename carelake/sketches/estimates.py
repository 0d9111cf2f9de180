"""Mergeable sketches. Each task shuffles one fixed-size sketch per group instead of its rows.

A group present in a million input splits would still send a million sketches to one task, so the
larger sketches use two-stage aggregation: merge within each salt bucket, then across buckets.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    grouping,
    inline,
    isnotnull,
    percentile_approx,
    pmod,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    trunc,
    when,
    xxhash64,
)

from carelake.functions import parsing
from carelake.functions.measures import has_adult_usage, ratio
from carelake.operators.ranking import number_rows
from carelake.operators.skew import Lookup, get_shuffle_partitions
from carelake.schema import ADULT_BEDS, ADULT_USED, HOSPITAL_PK, WEEK

HEAVY_HITTER_COLUMNS = (HOSPITAL_PK, "hospital_name", "city", "state")
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

_NUM_SALT_BUCKETS = 256


def estimate_reporting_hospitals(
    weekly_df: DataFrame, lg_nom_entries: int = 14
) -> DataFrame:
    """Estimate the distinct count of reporting hospitals per state and month, per state, and overall.

    A theta sketch keeps the 2^`lg_nom_entries` smallest hashes. It is exact up to that many
    hospitals, has a relative standard error of 2^(-`lg_nom_entries`/2) above that, and is unaffected
    by duplicates. Coarser grains union the finest-grain sketches, so rows are sketched only once.
    """
    grain = (
        when(grouping("state") == 1, "all")
        .when(grouping("month_start") == 1, "state")
        .otherwise("state_month")
    )
    return (
        weekly_df.groupBy(
            "state", trunc(WEEK, "month").alias("month_start"), _salt_column()
        )
        .agg(
            count("*").alias("rows"),
            theta_sketch_agg(HOSPITAL_PK, lg_nom_entries).alias("sketch"),
        )
        .rollup("state", "month_start")
        .agg(
            grain.alias("grain"),
            F.sum("rows").alias("num_rows"),
            theta_sketch_estimate(theta_union_agg("sketch", lg_nom_entries)).alias(
                "hospitals"
            ),
        )
        .selectExpr(
            "grain", "state", "month_start", "num_rows", "hospitals AS approx_hospitals"
        )
    )


def estimate_occupancy_quantiles(
    logistics: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate weekly quantiles of adult bed occupancy, with a rank error of 1 / `accuracy`."""
    quantiles = percentile_approx(
        ratio(ADULT_USED, ADULT_BEDS), [*QUANTILES.values()], accuracy
    )
    return (
        logistics.filter(has_adult_usage())
        .groupBy(col(WEEK).alias("week"))
        .agg(count("*").alias("num_hospitals"), quantiles.alias("estimates"))
        .withColumns({name: col("estimates")[i] for i, name in enumerate(QUANTILES)})
        .drop("estimates")
    )


def estimate_frequent_values(
    df: DataFrame,
    columns: Sequence[str] = HEAVY_HITTER_COLUMNS,
    min_support: float = 0.01,
) -> DataFrame:
    """Find heavy hitters: raw values that occur in at least a `min_support` fraction of the rows.

    Values with less than half that support are never returned. The frequent-items sketch has an
    error of at most 3.5 / `max_tracked` of the rows, which here is under a tenth of `min_support`,
    so a threshold of 0.75 * `min_support` satisfies both bounds.
    """
    k = math.ceil(2 / min_support)
    max_tracked = math.ceil(40 / min_support)
    sketches = (
        expr(f"approx_top_k_accumulate({name}, {max_tracked}) AS {name}")
        for name in columns
    )
    top_k = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {k})"
    )
    return (
        df.select(*(parsing.present(name).alias(name) for name in columns))
        .groupBy(_salt_column())
        .agg(count("*").alias("rows"), *sketches)
        .unpivot("rows", list(columns), "column_name", "sketch")
        .groupBy("column_name")
        .agg(F.sum("rows").alias("all_rows"), top_k.alias("commonest"))
        .select("column_name", "all_rows", inline("commonest"))
        .filter(
            isnotnull("item") & (col("count") >= col("all_rows") * (0.75 * min_support))
        )
        .selectExpr("column_name", "item AS raw_value", "count AS approx_rows")
    )


def estimate_load_overlap(weekly_df: DataFrame, lg_nom_entries: int = 12) -> DataFrame:
    """Estimate the Jaccard similarity of the fact keys of each pair of loads using theta sketches.

    Returns one row per pair of loads. Only sketches are paired, never input rows. Pairs are
    generated as two indexes and repartitioned across all tasks before the sketches are joined on.
    """
    key_hash = xxhash64(HOSPITAL_PK, WEEK)
    sketches_df = (
        weekly_df.groupBy("load_id", _salt_column())
        .agg(theta_sketch_agg(key_hash, lg_nom_entries).alias("keys"))
        .groupBy("load_id")
        .agg(theta_union_agg("keys", lg_nom_entries).alias("keys"))
    )
    sketch_lookup = Lookup(number_rows(sketches_df, ["load_id"]), "row_no")
    num_partitions = get_shuffle_partitions(weekly_df)
    pairs_df = (
        sketch_lookup.rows.selectExpr("row_no AS later")
        .filter("later > 1")
        .repartition(num_partitions, "later")
        .selectExpr("later", "explode(sequence(1, later - 1)) AS row_no")
        .repartition(num_partitions, "later", "row_no")
    )
    with_sketch_a_df = sketch_lookup.attach_to(pairs_df).selectExpr(
        "later AS row_no", "load_id AS load_id_a", "keys AS keys_a"
    )
    # Restrict the intersection to the union's sample so both estimates share the same sampling error.
    intersection = theta_intersection(theta_intersection("keys_a", "keys_b"), "either")
    jaccard = ratio(
        theta_sketch_estimate(intersection), theta_sketch_estimate("either")
    )
    return (
        sketch_lookup.attach_to(with_sketch_a_df)
        .withColumnsRenamed({"load_id": "load_id_b", "keys": "keys_b"})
        .withColumn("either", theta_union("keys_a", "keys_b", lg_nom_entries))
        .select("load_id_a", "load_id_b", jaccard.alias("approx_overlap"))
    )


def _salt_column() -> Column:
    return pmod(spark_partition_id(), _NUM_SALT_BUCKETS).alias("lane")
