"""Estimate weekly occupied adult beds, adjusted for hospitals that did not report.

Each reported value is modelled as a hospital factor times a week factor, fitted so that the fitted
totals match the reported totals for every hospital and every week. Given the week factors, a
hospital's factor is its total divided by the sum of the factors of the weeks it reported in. The
only free parameters are therefore the week factors, one per date. Newton's method converges in a
few passes over the data, even when weeks are only weakly connected through shared hospitals.

A very small hospital may be the only link between two groups of very large ones. Its residual would
be lost to floating-point rounding in a weekly total, so residuals are tracked per pair of weeks
throughout the solver.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, struct, unix_date

from carelake.functions.measures import as_double, total
from carelake.schema import ADULT_USED, HOSPITAL_PK, WEEK
from carelake.sources.scratch import checkpoint

_MAX_ITERATIONS = 200
# Newton's method converges quadratically: the error is roughly the square of the last step.
_CONVERGENCE_TOLERANCE = 1e-10
# Damp the step once its log-scale difference between two weeks sharing a hospital reaches this.
_MAX_SAFE_STEP = 0.25


def adjusted_bed_trend(logistics: DataFrame) -> DataFrame:
    """Return the reported and coverage-adjusted occupied beds for each week.

    The adjusted value is the week factor times the sum of the factors of all connected hospitals.
    """
    records = logistics.filter(col(ADULT_USED) > 0)
    weekly_totals = (
        records.groupBy(col(WEEK).alias("week"))
        .agg(count("*").alias("num_reported"), total(ADULT_USED).alias("reported_beds"))
        .toArrow()
        .sort_by("week")
    )
    adjusted = weekly_totals["reported_beds"].to_numpy()
    if len(weekly_totals):
        days = weekly_totals["week"].cast(pa.int32()).to_numpy()
        adjusted = _fit_adjusted_beds(
            checkpoint(_collect_hospital_series(records)), days, adjusted
        )
    return logistics.sparkSession.createDataFrame(
        weekly_totals.append_column("adjusted_beds", [adjusted])
    )


def _collect_hospital_series(records: DataFrame) -> DataFrame:
    """Collect each hospital's reports into parallel `days` and `beds` arrays."""
    report = struct(unix_date(WEEK).alias("days"), as_double(ADULT_USED).alias("beds"))
    reports = records.groupBy(HOSPITAL_PK).agg(collect_list(report).alias("reports"))
    return reports.select("reports.days", "reports.beds")


def _fit_adjusted_beds(
    series: DataFrame, days: np.ndarray, reported: np.ndarray
) -> np.ndarray:
    """Fit the week factors with damped Newton iterations and return the adjusted beds per week."""
    week_factors = np.ones(len(days))
    for _ in range(_MAX_ITERATIONS):
        hospital_factor_sums, coupling, residuals = _aggregate_fit_statistics(
            series, days, week_factors
        )
        step = _newton_step(coupling.copy(), residuals)
        spread = np.abs(step[:, None] - step)[coupling > 0].max(initial=0)
        if spread < _CONVERGENCE_TOLERANCE:
            component_ids = _label_connected_weeks(coupling > 0)
            component_totals = np.bincount(component_ids, hospital_factor_sums)[
                component_ids
            ]
            return np.maximum(week_factors * component_totals, reported)
        week_factors *= np.exp(
            step if spread < _MAX_SAFE_STEP else step * np.log1p(spread) / spread
        )
    raise ArithmeticError(
        f"the week factors did not settle in {_MAX_ITERATIONS} passes"
    )


def _aggregate_fit_statistics(
    series: DataFrame, days: np.ndarray, week_factors: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Aggregate the statistics for one Newton iteration over all hospitals.

    Returns the hospital factors summed by first reported week, the coupling matrix (how strongly
    shared hospitals link each pair of weeks), and the residual matrix (how many fitted beds those
    hospitals should shift from the column's week to the row's). Tasks emit only nonzero entries,
    so unlinked pairs of weeks are never shuffled.
    """
    num_weeks = len(days)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((1 + 2 * num_weeks, num_weeks))
        for batch in batches:
            week_idx = np.searchsorted(days, batch["days"].flatten().to_numpy())
            beds = np.zeros((len(batch), num_weeks))
            beds[batch["days"].value_parent_indices().to_numpy(), week_idx] = batch[
                "beds"
            ].flatten()
            exposure = (beds > 0) * week_factors
            total_beds = beds.sum(axis=1)
            total_exposure = exposure.sum(axis=1)
            shares = exposure / total_exposure[:, None]
            sums[0] += np.bincount(
                (beds > 0).argmax(axis=1), total_beds / total_exposure, num_weeks
            )
            sums[1:] += np.hstack([shares * total_beds[:, None], beds]).T @ shares
        nonzero_idx = np.flatnonzero(sums)
        yield pa.record_batch({"entry": nonzero_idx, "value": sums.flat[nonzero_idx]})

    partial_sums = series.mapInArrow(aggregate_partition, "entry long, value double")
    entries = partial_sums.groupBy("entry").agg(F.sum("value").alias("value")).toArrow()
    sums = np.zeros((1 + 2 * num_weeks, num_weeks))
    sums.flat[entries["entry"].to_numpy()] = entries["value"].to_numpy()
    coupling, observed = np.split(sums[1:], 2)
    return sums[0], coupling, observed - observed.T


def _newton_step(coupling: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    """Solve for the log-scale update that cancels the residuals to first order.

    Uses Gaussian elimination from the last week to the first, redistributing each week's coupling
    and residuals over pairs of its earlier neighbours. This avoids catastrophic cancellation
    between large sums. A week with no earlier neighbour is the first of its connected component
    and is held fixed. Both arguments are modified in place.
    """
    step = np.zeros(len(coupling))
    weights = np.zeros_like(coupling)
    for week in reversed(range(len(step))):
        coupling_row = coupling[week, :week]
        residual_row = residuals[week, :week]
        if coupling_row.any():
            step[week] = residual_row.sum() / coupling_row.sum()
            shares = weights[week, :week] = coupling_row / coupling_row.sum()
            coupling[:week, :week] += np.outer(coupling_row, shares)
            residuals[:week, :week] += np.outer(shares, residual_row) - np.outer(
                residual_row, shares
            )
    for week in range(len(step)):
        step[week] += weights[week] @ step
    return step


def _label_connected_weeks(adjacency: np.ndarray) -> np.ndarray:
    """Label each week with the index of the earliest week in its connected component."""
    labels = np.arange(len(adjacency))
    while True:
        new_labels = np.minimum(
            labels, np.where(adjacency, labels, len(adjacency)).min(axis=1)
        )
        if np.array_equal(new_labels, labels):
            return labels
        labels = new_labels[new_labels]
