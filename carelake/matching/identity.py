"""Entity resolution for hospital keys that refer to the same site."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    greatest,
    least,
    length,
    lit,
    ltrim,
    nullif,
)

from carelake.functions.text import plain
from carelake.operators.components import with_connected_component
from carelake.operators.similarity import find_similar_pairs
from carelake.operators.skew import MANY_TO_MANY, Lookup, salted_join, with_group_totals
from carelake.schema import HOSPITAL_PK
from carelake.sources.scratch import checkpoint


def find_duplicate_pairs(hospitals: DataFrame, max_edits: int = 3) -> DataFrame:
    """Find hospital pairs in the same zip whose normalized names are within `max_edits` edits.

    Names are deduplicated before fuzzy matching, and only the matches are joined back to the
    hospitals.
    """
    normalized_df = hospitals.withColumns(
        {"block": col("zip"), "text": plain("hospital_name")}
    )
    normalized_df = checkpoint(normalized_df.select(HOSPITAL_PK, "block", "text"))
    valid_df = normalized_df.filter("block != '' AND text != ''")
    name_counts = checkpoint(valid_df.groupBy("block", "text").count())
    exact_matches = name_counts.filter("count > 1").selectExpr(
        "block", "text", "text AS other", "0 AS distance"
    )
    right_df = valid_df.selectExpr(
        "block", "text AS other", f"{HOSPITAL_PK} AS partner"
    )
    matches = find_similar_pairs(name_counts.drop("count"), max_edits).union(
        exact_matches
    )
    matches = salted_join(right_df, matches, ["block", "other"], MANY_TO_MANY)
    return (
        salted_join(valid_df, matches, ["block", "text"], MANY_TO_MANY)
        .filter(f"distance > 0 OR {HOSPITAL_PK} < partner")
        .select(
            least(HOSPITAL_PK, "partner").alias("hospital_pk_a"),
            greatest(HOSPITAL_PK, "partner").alias("hospital_pk_b"),
            col("block").alias("zip"),
            col("distance").alias("name_distance"),
        )
    )


def resolve_identity_groups(hospitals: DataFrame) -> DataFrame:
    """Return each hospital with the minimum key and the size of its identity group.

    Hospitals are linked if their keys are equal ignoring leading zeros, or if they share a zip and
    a normalized name or address. Groups are the connected components of these links. Hospitals
    that share a match key link to one hub rather than pairwise, which keeps the edge count linear.
    """
    pk_match_key = concat(lit("key:"), ltrim(HOSPITAL_PK, lit("0")))
    match_keys = array(
        pk_match_key, _zip_match_key("hospital_name"), _zip_match_key("address")
    )
    keyed_df = hospitals.select(
        col(HOSPITAL_PK).alias("a"), explode(match_keys).alias("trait")
    )
    hubs = (
        keyed_df.dropna()
        .groupBy("trait")
        .agg(F.min("a").alias("b"), count("*").alias("size"))
    )
    edges = Lookup(hubs.filter("size > 1"), "trait").attach_to(keyed_df)
    components_df = checkpoint(
        with_connected_component(hospitals.select(HOSPITAL_PK), HOSPITAL_PK, edges)
    )
    return with_group_totals(
        components_df,
        "component",
        F.min(HOSPITAL_PK).alias("group_pk"),
        count("*").alias("group_size"),
    ).drop("component")


def _zip_match_key(column: str) -> Column:
    """Build an unambiguous key from zip and a normalized column; null if either is null or empty."""
    zip_code, text = (nullif(part, lit("")) for part in (col("zip"), plain(column)))
    return concat(length("zip").cast("string"), lit(":"), zip_code, lit(column), text)
