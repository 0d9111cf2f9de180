"""Publish the seven reports for a week atomically.

Each run writes its reports to its own directory under `<output_path>/<week>/`, then commits that
directory to the version log. Readers see either all seven reports from a run or none, and the next
run for the same week supersedes it.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, expr
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructType

from carelake.concurrency import run_concurrently
from carelake.reports import absences, covid_changes, ratings, volumes
from carelake.schema import build_schema
from carelake.sources.filesystem import HadoopFiles, VersionLog
from carelake.sources.store import Store
from carelake.sources.table import empty_dataframe

_VALUE_COLUMNS = [f"value_{i}" for i in range(1, 6)]
_LONG_FORMAT_SCHEMA = build_schema(
    {
        "report": StringType(),
        "selected_week": DateType(),
        "row_no": LongType(),
        "week": DateType(),
        "label": StringType(),
        **dict.fromkeys(_VALUE_COLUMNS, DoubleType()),
    }
)


@dataclass(frozen=True)
class ReportSpec:
    """A report's builder function, input tables, sort order, and date and label columns."""

    build: Callable[..., DataFrame]
    tables: tuple[str, ...]
    # Integer SQL expression to sort by, ascending with nulls last.
    order: str = "row_no"
    date_column: str | None = None
    label_column: str | None = None

    def of(self, tables: dict[str, DataFrame], week: date) -> DataFrame:
        return self.build(*(tables[name] for name in self.tables), week)


_LOGISTICS_INPUTS = ("logistics",)
_LOGISTICS_HOSPITALS_INPUTS = ("logistics", "hospitals")
_OLDEST_FIRST = "unix_date(week)"
_NEWEST_FIRST = "-unix_date(week)"

REPORTS = {
    "records_loaded": ReportSpec(
        volumes.records_loaded, _LOGISTICS_INPUTS, _NEWEST_FIRST, date_column="week"
    ),
    "bed_utilization": ReportSpec(
        volumes.bed_utilization, _LOGISTICS_INPUTS, _NEWEST_FIRST, date_column="week"
    ),
    "usage_by_rating": ReportSpec(
        ratings.usage_by_rating,
        ("logistics", "quality"),
        order="quality_rating",
        label_column="quality_rating",
    ),
    "beds_used_trend": ReportSpec(
        volumes.beds_used_trend, _LOGISTICS_INPUTS, _OLDEST_FIRST, date_column="week"
    ),
    "state_covid_increase": ReportSpec(
        covid_changes.county_pair_increases,
        _LOGISTICS_HOSPITALS_INPUTS,
        label_column="state",
    ),
    "hospital_covid_change": ReportSpec(
        covid_changes.hospital_changes,
        _LOGISTICS_HOSPITALS_INPUTS,
        label_column="hospital_name",
    ),
    "non_reporting_hospitals": ReportSpec(
        absences.non_reporting_hospitals,
        _LOGISTICS_HOSPITALS_INPUTS,
        date_column=absences.LAST_REPORTED,
        label_column="hospital_name",
    ),
}


class WeekNotLoadedError(LookupError):
    """The store has no records for the requested week."""


def publish_dashboard(
    store: Store, output_path: str, week: date | None = None
) -> date | None:
    """Write all reports for a loaded week (default: the latest) from a single store snapshot.

    Returns the published week, or None if no week was requested and the store has no weekly records.
    """
    loaded_weeks = store.logistics.dates()
    tables = store.snapshot()
    if week is not None and week not in loaded_weeks:
        raise WeekNotLoadedError(f"no records are loaded for {week}")
    if not loaded_weeks:
        return None
    week = week or max(loaded_weeks)
    week_dir, version_log = _get_week_location(store.spark, output_path, week)
    version = version_log.newest() + 1
    run_id = f"run-{uuid4().hex}"

    def write_report(name: str, spec: ReportSpec) -> dict:
        report_df = spec.of(tables, week)
        report_df.write.parquet(f"{week_dir}/{run_id}/{name}")
        return report_df.schema.jsonValue()

    schemas = run_concurrently(
        store.spark, *(partial(write_report, *item) for item in REPORTS.items())
    )
    version_log.add(version, {"run": run_id, "schemas": dict(zip(REPORTS, schemas))})
    return week


def read_dashboard(
    spark: SparkSession, output_path: str, week: date
) -> dict[str, DataFrame]:
    """Return a week's published reports by name, each with its own schema and sort order."""
    reports = _read_reports(spark, output_path, week)
    return {
        name: df.orderBy(expr(REPORTS[name].order).asc_nulls_last())
        for name, df in reports.items()
    }


def read_dashboard_long_format(
    spark: SparkSession, output_path: str, week: date | None
) -> DataFrame:
    """Return a week's published reports in long format, for tools that need a single table.

    Each row holds the report name, row number, date, label and metric values in column order.
    """
    if week is None:
        return empty_dataframe(spark, _LONG_FORMAT_SCHEMA)
    numbered_dfs, unnumbered_dfs = [], []
    for name, df in _read_reports(spark, output_path, week).items():
        (numbered_dfs if "row_no" in df.columns else unnumbered_dfs).append(
            _to_long_format(name, df, week)
        )
    # Reports without row numbers are small: one row per week or per rating.
    row_number = F.row_number().over(
        Window.partitionBy("report").orderBy(asc_nulls_last("row_no"))
    )
    small_reports_df = reduce(DataFrame.union, unnumbered_dfs).withColumn(
        "row_no", row_number.cast("long")
    )
    return reduce(DataFrame.union, numbered_dfs, small_reports_df)


def _get_week_location(
    spark: SparkSession, output_path: str, week: date
) -> tuple[str, VersionLog]:
    week_dir = f"{output_path}/{week}"
    return week_dir, VersionLog(HadoopFiles(spark), week_dir)


def _read_reports(
    spark: SparkSession, output_path: str, week: date
) -> dict[str, DataFrame]:
    week_dir, version_log = _get_week_location(spark, output_path, week)
    version = version_log.newest()
    if not version:
        raise FileNotFoundError(
            f"no dashboard for {week} is published in {output_path}"
        )
    manifest = version_log.read(version)
    run_dir = f"{week_dir}/{manifest['run']}"
    return {
        name: spark.read.schema(StructType.fromJson(schema)).parquet(
            f"{run_dir}/{name}"
        )
        for name, schema in manifest["schemas"].items()
    }


def _to_long_format(name: str, df: DataFrame, week: date) -> DataFrame:
    """Project a report onto the long-format schema, with its sort key in `row_no`."""
    spec = REPORTS[name]
    dimension_exprs = {
        "row_no": spec.order,
        "week": spec.date_column,
        "label": spec.label_column,
    }
    metric_columns = [
        column for column in df.columns if column not in dimension_exprs.values()
    ]
    source_exprs = {
        "report": f"'{name}'",
        "selected_week": f"'{week}'",
        **dimension_exprs,
        **dict(zip(_VALUE_COLUMNS, metric_columns)),
    }
    return df.selectExpr(
        *(
            f"CAST({source_exprs.get(c.name) or 'NULL'} AS {c.dataType.simpleString()}) AS {c.name}"
            for c in _LONG_FORMAT_SCHEMA
        )
    )
