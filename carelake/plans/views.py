"""Views that summarize a job's effect on a store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    isnull,
    lit,
    max_by,
    struct,
)

from carelake.functions.measures import total
from carelake.schema import COVID_BEDS, HOSPITAL_PK, RATING, RELEASE_DATE, WEEK, Layout


def describe_columns(df: DataFrame, layout: Layout) -> DataFrame:
    """Return one row per column of `df`, with its data type and whether it is part of the key."""
    column_structs = (
        struct(
            lit(layout.name).alias("table_name"),
            lit(name).alias("column_name"),
            lit(data_type).alias("data_type"),
            lit(name in layout.key).alias("in_key"),
        )
        for name, data_type in df.dtypes
    )
    return df.sparkSession.tvf.inline(array(*column_structs))


def hospitals_with_fact_counts(
    hospitals: DataFrame, logistics: DataFrame, quality: DataFrame
) -> DataFrame:
    """Return each hospital with its weekly record count and quality snapshot count."""
    facts_by_alias = {"logistics_rows": logistics, "quality_rows": quality}
    for alias, facts in facts_by_alias.items():
        counts_df = facts.groupBy(HOSPITAL_PK).agg(count("*").alias(alias))
        hospitals = hospitals.join(counts_df, HOSPITAL_PK, "left")
    return hospitals.fillna(0, list(facts_by_alias))


def hospitals_with_latest_snapshot(
    hospitals: DataFrame, quality: DataFrame
) -> DataFrame:
    """Return each hospital with its snapshot count and its latest snapshot's date and rating."""
    snapshot_stats = quality.groupBy(HOSPITAL_PK).agg(
        count("*").alias("num_snapshots"),
        F.max(RELEASE_DATE).alias("latest_release"),
        max_by(RATING, RELEASE_DATE).alias("latest_rating"),
    )
    return hospitals.join(snapshot_stats, HOSPITAL_PK, "left").fillna(
        {"num_snapshots": 0}
    )


def find_removed_or_changed_facts(
    before_df: DataFrame, after_df: DataFrame, layout: Layout
) -> DataFrame:
    """Return the hospital key of each removed or changed fact, with `gone` marking removals."""
    old_df = before_df.select(*layout.key, struct(*layout.columns).alias("old"))
    new_df = after_df.select(*layout.key, struct(*layout.columns).alias("new"))
    diff_df = old_df.join(new_df, list(layout.key), "left").filter(
        "old IS DISTINCT FROM new"
    )
    return diff_df.selectExpr(HOSPITAL_PK, "new IS NULL AS gone")


def hospitals_after_withdrawal(
    before_df: DataFrame,
    after_df: DataFrame,
    affected_facts: DataFrame,
    logistics: DataFrame,
) -> DataFrame:
    """Return the current attributes of each hospital that existed before the withdrawal.

    Includes the action taken, the counts of removed and replaced facts (see
    `find_removed_or_changed_facts`), and the remaining COVID bed total.
    """
    attributes = [name for name in before_df.columns if name != HOSPITAL_PK]
    change_counts = affected_facts.groupBy(HOSPITAL_PK).agg(
        count_if("gone").alias("removed"), count_if(~col("gone")).alias("replaced")
    )
    covid_totals = logistics.groupBy(HOSPITAL_PK).agg(
        total(COVID_BEDS).alias("covid_beds")
    )
    return (
        before_df.select(HOSPITAL_PK, struct(*attributes).alias("old"))
        .join(
            after_df.select(HOSPITAL_PK, struct(*attributes).alias("new")),
            HOSPITAL_PK,
            "left",
        )
        .join(change_counts, HOSPITAL_PK, "left")
        .join(covid_totals, HOSPITAL_PK, "left")
        .selectExpr(
            HOSPITAL_PK,
            "new.*",
            "IF(new IS NULL, 'removed', IF(new <=> old, 'unchanged', 'changed')) AS action",
            "zeroifnull(removed) AS facts_removed",
            "zeroifnull(replaced) AS facts_replaced",
            "covid_beds",
        )
    )


def weekly_growth(
    logistics: DataFrame, logistics_before: DataFrame, hospitals_before: DataFrame
) -> DataFrame:
    """Count each week's records, including how many have a new key or a new hospital."""
    old_keys = logistics_before.select(HOSPITAL_PK, WEEK, lit(True).alias("old_key"))
    old_hospitals = hospitals_before.select(
        HOSPITAL_PK, lit(True).alias("old_hospital")
    )
    return (
        logistics.join(old_keys, [HOSPITAL_PK, WEEK], "left")
        .join(old_hospitals, HOSPITAL_PK, "left")
        .groupBy(WEEK)
        .agg(
            count("*").alias("num_records"),
            count_if(isnull("old_key")).alias("num_added"),
            count_if(isnull("old_hospital")).alias("num_new_hospitals"),
            total(COVID_BEDS).alias("covid_beds"),
        )
    )
