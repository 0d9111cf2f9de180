"""End-to-end pipeline, from input files to published reports."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession

from carelake.ingest.checks import audit_tables
from carelake.plans.dashboard import publish_dashboard
from carelake.plans.loading import Batch, LoadCounts, build_file_batches, load
from carelake.sources.scratch import staging
from carelake.sources.store import Store, create_tables


class StoreIntegrityError(RuntimeError):
    """Stored rows violate a key, referential integrity or value constraint."""


@dataclass(frozen=True)
class PipelineResult:
    counts: list[LoadCounts]
    # The week whose reports were published; None if the store has no weekly records.
    week: date | None


def run_pipeline_from_files(
    spark: SparkSession,
    weekly_paths: Sequence[str],
    quality_release_dates: Mapping[str, str],
    store_root: str,
    output_path: str,
    today: date,
) -> PipelineResult:
    """Run the pipeline on weekly CSV paths and a mapping of quality CSV paths to release dates."""
    with staging(spark):
        batches = build_file_batches(spark, today, weekly_paths, quality_release_dates)
        return run_pipeline_from_batches(spark, batches, store_root, output_path, today)


def run_pipeline_from_batches(
    spark: SparkSession,
    batches: Sequence[Batch],
    store_root: str,
    output_path: str,
    today: date,
) -> PipelineResult:
    """Create, load and validate the tables, then publish the reports for the latest week."""
    store = create_tables(spark, store_root)
    counts = load(store, batches, today)
    validate_store(store, today)
    return PipelineResult(counts, publish_dashboard(store, output_path))


def validate_store(store: Store, today: date) -> None:
    """Raise `StoreIntegrityError` if any stored table fails a data quality check."""
    failed_checks = (
        audit_tables(**store.snapshot(), today=today).filter("NOT passed").collect()
    )
    if failed_checks:
        messages = (
            f"{row.table_name}.{row.rule_name}: {row.violations} rows"
            for row in failed_checks
        )
        raise StoreIntegrityError("; ".join(messages))
