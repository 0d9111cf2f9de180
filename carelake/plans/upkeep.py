"""Store maintenance operations outside the regular load. Each takes cleaned rows with `row_id`."""

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType, IntegerType, StringType

from carelake.functions.dates import on_dates
from carelake.ingest import merging
from carelake.operators.keyed import first_per_key, last_per_key, anti_join, upsert
from carelake.operators.slicing import collect_distinct_dates
from carelake.schema import (
    DESCRIPTION_COLUMNS,
    HOSPITAL_PK,
    LOGISTICS,
    WEEK,
    Layout,
    build_schema,
)
from carelake.sources.scratch import checkpoint
from carelake.sources.store import Store
from carelake.sources.table import Table

HOSPITAL_HISTORY = Layout(
    "hospital_history",
    build_schema(
        {
            HOSPITAL_PK: StringType(),
            "version_no": IntegerType(),
            **dict.fromkeys(DESCRIPTION_COLUMNS, StringType()),
            "valid_from": DateType(),
            "valid_to": DateType(),
        }
    ),
    key=(HOSPITAL_PK, "version_no"),
)


def append_new_rows(table: Table, cleaned_df: DataFrame) -> DataFrame:
    """Append the first row for each key not already in the table and return the inserted rows.

    For a partitioned table, only the dates present in the input are read.
    """
    layout = table.layout
    incoming_df = cleaned_df.select("row_id", *layout.columns)
    deduplicated_df = checkpoint(first_per_key(incoming_df, layout.key, "row_id"))
    if layout.partitioned:
        existing_df = table.read_dates(
            collect_distinct_dates(deduplicated_df, layout.date_column)
        )
    else:
        existing_df = table.read()
    new_df = anti_join(deduplicated_df, existing_df, layout.key)
    table.append(new_df)
    return new_df


def upsert_hospitals(store: Store, quality_df: DataFrame) -> DataFrame:
    """Upsert hospitals from quality rows and return all hospitals with the action taken."""
    return _replace(
        store.hospitals, merging.upsert_hospitals(store.hospitals.read(), quality_df)
    )


def backfill_geography(store: Store, weekly_df: DataFrame) -> DataFrame:
    """Backfill missing counties and coordinates and return all hospitals with what was filled."""
    backfilled_df = merging.backfill_geography(store.hospitals.read(), weekly_df)
    return _replace(store.hospitals, backfilled_df)


def rebuild_hospital_history(store: Store, quality_df: DataFrame) -> DataFrame:
    """Rebuild the SCD Type 2 hospital history table from all quality rows and return it."""
    table = store.table(HOSPITAL_HISTORY)
    table.replace(merging.build_description_history(quality_df))
    return table.read()


def apply_corrections(store: Store, weekly_df: DataFrame) -> DataFrame:
    """Upsert the latest row per key, using last-write-wins instead of the usual first-write-wins.

    Only weeks with changes are rewritten. Returns the inserted and updated keys with their
    `action`.
    """
    incoming_df = weekly_df.select("row_id", *LOGISTICS.columns)
    latest_df = checkpoint(
        last_per_key(incoming_df, LOGISTICS.key, "row_id").drop("row_id")
    )
    existing_df = store.logistics.read_dates(collect_distinct_dates(latest_df, WEEK))
    merged_df = checkpoint(upsert(existing_df, latest_df, LOGISTICS.key))
    changes = merged_df.filter("action != 'unchanged'").select(*LOGISTICS.key, "action")
    changed_weeks = collect_distinct_dates(changes, WEEK)
    if changed_weeks:
        store.logistics.replace_dates(
            merged_df.filter(on_dates(WEEK, changed_weeks)), changed_weeks
        )
    return changes


def _replace(table: Table, df: DataFrame) -> DataFrame:
    df = checkpoint(df)
    table.replace(df)
    return df
