"""Weekly summary tables that are refreshed incrementally from a fact table."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count
from pyspark.sql.types import DateType, DoubleType, LongType, StringType

from carelake.analytics.enriching import join_hospital_columns
from carelake.functions.measures import sum_or_zero
from carelake.schema import (
    ADULT_BEDS,
    ADULT_USED,
    COVID_BEDS,
    WEEK,
    Layout,
    build_schema,
)
from carelake.sources.store import Store
from carelake.sources.table import Table

_TOTAL_COLUMNS = {
    "adult_beds": ADULT_BEDS,
    "adult_used": ADULT_USED,
    "covid_beds": COVID_BEDS,
}

STATE_SUMMARY = Layout(
    "weekly_state_summary",
    build_schema(
        {
            WEEK: DateType(),
            "state": StringType(),
            "num_records": LongType(),
            **dict.fromkeys(_TOTAL_COLUMNS, DoubleType()),
        }
    ),
    key=(WEEK, "state"),
    date_column=WEEK,
    partitioned=True,
)


def summarize_by_state(logistics: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Aggregate record counts and bed totals by week and state, treating nulls as 0."""
    return (
        join_hospital_columns(logistics, hospitals, "state")
        .groupBy(WEEK, "state")
        .agg(
            count("*").alias("num_records"),
            *(
                sum_or_zero(measure).alias(name)
                for name, measure in _TOTAL_COLUMNS.items()
            ),
        )
    )


def refresh_state_summary(store: Store, rebuild: bool = False) -> set[date] | None:
    """Refresh the weekly state summary from the stored facts; see `refresh_summary`.

    Each week uses the states its hospitals had when that week was last refreshed. Set `rebuild`
    to apply later changes to a hospital's state across all history.
    """
    summarize = partial(summarize_by_state, hospitals=store.hospitals.read())
    return refresh_summary(
        store.table(STATE_SUMMARY), store.logistics, summarize, rebuild
    )


def refresh_summary(
    summary_table: Table,
    fact_table: Table,
    summarize: Callable[[DataFrame], DataFrame],
    rebuild: bool = False,
) -> set[date] | None:
    """Recompute the weeks whose facts have changed and return them (None for a full rebuild).

    The processed fact table version is committed atomically with the summary, so a refresh can be
    repeated, or skipped after a load, without losing or double-counting a week.
    """
    last_processed = summary_table.version().progress
    current_version = fact_table.version()
    full_refresh = rebuild or last_processed is None
    weeks = (
        None
        if full_refresh
        else fact_table.dates_changed(last_processed, current_version.number)
    )
    if weeks is None:
        summary_table.replace(
            summarize(fact_table.read(current_version)), current_version.number
        )
    elif weeks:
        summary_table.replace_dates(
            summarize(fact_table.read_dates(weeks, current_version)),
            weeks,
            current_version.number,
        )
    return weeks
