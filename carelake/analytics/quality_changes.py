"""Changes in quality snapshots between consecutive releases."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lead,
    posexplode,
    sort_array,
    struct,
    when,
)

from carelake.schema import HOSPITAL_PK, RATING, RELEASE_DATE, SNAPSHOT_COLUMNS


def release_changes(quality: DataFrame) -> DataFrame:
    """Diff each release against the previous one, returning added, dropped and changed hospitals.

    A hospital that skips a release appears as dropped and then added. Only the list of release
    dates is broadcast.
    """
    release_pairs = broadcast(
        quality.select(RELEASE_DATE)
        .distinct()
        .agg(sort_array(collect_list(RELEASE_DATE)).alias("dates"))
        .select("dates", posexplode("dates").alias("at", RELEASE_DATE))
        .filter("at > 0")
        .selectExpr(RELEASE_DATE, "get(dates, at - 1) AS previous_release")
    )

    def build_join_side(alias: str, release_col: str) -> DataFrame:
        snapshots = quality.select(
            HOSPITAL_PK,
            col(RELEASE_DATE).alias(release_col),
            struct(*SNAPSHOT_COLUMNS).alias(alias),
        )
        return snapshots.join(release_pairs, release_col)

    change_type = (
        when(isnull("old"), "added").when(isnull("new"), "dropped").otherwise("changed")
    )
    return (
        build_join_side("old", "previous_release")
        .join(
            build_join_side("new", RELEASE_DATE),
            [RELEASE_DATE, HOSPITAL_PK, "previous_release"],
            "full",
        )
        .filter("old IS DISTINCT FROM new")
        .select(
            RELEASE_DATE,
            HOSPITAL_PK,
            "previous_release",
            change_type.alias("change_type"),
            col(f"old.{RATING}").alias("old_rating"),
            col(f"new.{RATING}").alias("new_rating"),
        )
    )


def rating_transitions(quality: DataFrame) -> DataFrame:
    """Count rating transitions, including no change, between a hospital's consecutive snapshots."""
    release_window = Window.partitionBy(HOSPITAL_PK).orderBy(RELEASE_DATE)
    from_rating_total = F.sum("num_transitions").over(Window.partitionBy("from_rating"))
    return (
        quality.select(
            HOSPITAL_PK,
            col(RATING).alias("from_rating"),
            lead(RATING).over(release_window).alias("to_rating"),
            lead(RELEASE_DATE).over(release_window).alias("next_release"),
        )
        .filter(isnotnull("next_release"))
        .groupBy("from_rating", "to_rating")
        .agg(
            count("*").alias("num_transitions"),
            count_distinct(HOSPITAL_PK).alias("num_hospitals"),
        )
        .withColumn("share", col("num_transitions") / from_rating_total)
    )
