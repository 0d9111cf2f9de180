"""Multivariate anomaly scores over the eight measures of each weekly record.

Measures are log-transformed, so a tenfold error has the same effect regardless of hospital size.
Each record is compared with two baselines:

* the hospital's history: each measure's deviation from its trailing mean, minus the change shared
  by its peers, so that a statewide surge is not flagged;
* its peers, the records with the same state and week: how far its mix of measures deviates from
  theirs after adjusting for overall size.

Each deviation vector is reduced to a Mahalanobis distance using the table-wide covariance, so
correlated measures contribute little when they move together and a lot when they diverge. Only the
covariance of a record's non-null measures is used, so missing values do not count as anomalies.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    greatest,
    isnotnull,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from carelake.analytics.enriching import join_hospital_columns
from carelake.functions.dates import day_range_window
from carelake.operators.skew import with_group_totals
from carelake.schema import HOSPITAL_PK, MEASURES, WEEK
from carelake.sources.scratch import checkpoint

_LEVELS, _MOVES, _PAST, _PEER = (
    [f"{prefix}_{i}" for i in range(len(MEASURES))]
    for prefix in ("level", "move", "past", "peer")
)
# Log-scale deviations of about this size are treated as noise, even for a zero-variance measure.
_NOISE_FLOOR = 0.05
# Shrink the peers' mean change toward 0, as if this many additional peers had no change.
_PRIOR_PEER_COUNT = 10


def compute_anomaly_scores(
    logistics: DataFrame, hospitals: DataFrame, lookback_weeks: int = 8
) -> DataFrame:
    """Return each record's `past_score`, `peer_score` and their root mean square, `score`.

    A typical record scores about 1 or less. `past_score` is null if there is no record in the
    preceding `lookback_weeks`, and `peer_score` is null if fewer than two measures are present.
    `main_measure` names the measure with the largest absolute z-score.
    """
    df = checkpoint(_compute_deviations(logistics, hospitals, lookback_weeks))
    past_cov = _pairwise_means(df, _PAST, "{} * {}")
    # Pairwise differences do not depend on which measures were used to estimate the record's size.
    centering = np.eye(len(MEASURES)) - 1 / len(MEASURES)
    peer_cov = (
        centering @ _pairwise_means(df, _PEER, "-pow({} - {}, 2) / 2") @ centering
    )
    past_std, peer_std = (
        np.sqrt(cov.diagonal().clip(0) + _NOISE_FLOOR**2)
        for cov in (past_cov, peer_cov)
    )
    z_scores = (
        F.expr(
            f"struct(abs(nvl({_PAST[i]} / {past_std[i]}D,"
            f" {_PEER[i]} / {peer_std[i]}D)) AS size, '{measure}' AS measure)"
        )
        for i, measure in enumerate(MEASURES)
    )
    rms_score = sqrt((col("past_score") ** 2 + col("peer_score") ** 2) / 2)
    df = _with_mahalanobis_distance(df, "past_score", _PAST, past_cov, centred=False)
    df = _with_mahalanobis_distance(df, "peer_score", _PEER, peer_cov, centred=True)
    return df.withColumn("furthest", greatest(*z_scores)).select(
        HOSPITAL_PK,
        WEEK,
        "state",
        "past_score",
        "peer_score",
        coalesce(rms_score, "peer_score", "past_score", lit(0.0)).alias("score"),
        F.expr("IF(furthest.size > 0, furthest.measure, NULL)").alias("main_measure"),
    )


def _compute_deviations(
    logistics: DataFrame, hospitals: DataFrame, lookback_weeks: int
) -> DataFrame:
    """Compute each record's deviations from its history and peers; null for null measures."""
    trailing_window = day_range_window(7 * lookback_weeks, 1)
    log_exprs = (
        f"sign({m}) * log1p(abs(double({m}))) AS {alias}"
        for m, alias in zip(MEASURES, _LEVELS)
    )
    series_df = logistics.selectExpr(HOSPITAL_PK, WEEK, *log_exprs).withColumns(
        {
            delta: col(level) - avg(level).over(trailing_window)
            for delta, level in zip(_MOVES, _LEVELS)
        }
    )
    series_df = join_hospital_columns(series_df, hospitals, "state").withColumn(
        "peers", struct("state", WEEK)
    )
    peer_stats_df = with_group_totals(
        checkpoint(series_df),
        "peers",
        *(F.expr(f"avg({level}) AS common_{level}") for level in _LEVELS),
        *(
            F.expr(f"sum({m}) / (count({m}) + {_PRIOR_PEER_COUNT}) AS common_{m}")
            for m in _MOVES
        ),
    )
    return (
        peer_stats_df.selectExpr(
            HOSPITAL_PK,
            WEEK,
            "state",
            *(
                f"{c} - common_{c} AS {name}"
                for c, name in zip(_MOVES + _LEVELS, _PAST + _PEER)
            ),
        )
        .withColumn("size", try_divide(_row_sum(_PEER), _count_non_null(_PEER)))
        .withColumns({name: F.expr(f"{name} - size") for name in _PEER})
        .drop("size")
    )


def _pairwise_means(
    df: DataFrame, columns: Sequence[str], expr_template: str
) -> np.ndarray:
    """Average a symmetric expression for each column pair, over rows where both are non-null."""
    upper_idx = np.triu_indices(len(columns))
    agg_exprs = (
        f"nvl(avg({expr_template.format(columns[i], columns[j])}), 0D)"
        for i, j in zip(*upper_idx)
    )
    means = np.zeros((len(columns), len(columns)))
    means[upper_idx] = means.T[upper_idx] = df.selectExpr(*agg_exprs).first()
    return means


def _with_mahalanobis_distance(
    df: DataFrame,
    output_col: str,
    columns: Sequence[str],
    covariance: np.ndarray,
    centred: bool,
) -> DataFrame:
    """Add the Mahalanobis distance per degree of freedom; null if there are no degrees of freedom.

    The weights for each missingness pattern come from a broadcast lookup table of at most 255 rows.
    """
    bit_positions = np.arange(len(columns))
    upper_idx = np.triu_indices(len(columns))
    patterns = [
        pattern for pattern in range(2 ** len(columns)) if pattern.bit_count() > centred
    ]
    precisions = (
        _precision_matrix(covariance, pattern >> bit_positions & 1 == 1, centred)
        for pattern in patterns
    )
    weights = [
        (precision + np.triu(precision, 1))[upper_idx] for precision in precisions
    ]
    weights_df = df.sparkSession.createDataFrame(
        pa.table({"pattern": patterns, "weights": weights})
    )
    pattern = " + ".join(
        f"nvl2({name}, {2**bit}L, 0L)" for bit, name in enumerate(columns)
    )
    terms = [
        f"weights[{n}] * {columns[i]} * {columns[j]}"
        for n, (i, j) in enumerate(zip(*upper_idx))
    ]
    distance = when(isnotnull("weights"), sqrt(greatest(_row_sum(terms), lit(0.0))))
    return (
        df.withColumn("pattern", F.expr(pattern))
        .join(broadcast(weights_df), "pattern", "left")
        .withColumn(output_col, distance)
        .drop("pattern", "weights")
    )


def _precision_matrix(
    covariance: np.ndarray, observed: np.ndarray, centred: bool
) -> np.ndarray:
    """Return the inverse covariance of the observed deviations, divided by the degrees of freedom.

    Centered deviations sum to zero, so they have one fewer degree of freedom. Pairwise means over
    different rows can produce slightly negative eigenvalues, which are clipped to zero.
    """
    centering = np.eye(observed.sum()) - centred / observed.sum()
    eigvals, eigvecs = np.linalg.eigh(
        centering @ covariance[np.ix_(observed, observed)] @ centering
    )
    precision = np.zeros_like(covariance)
    precision[np.ix_(observed, observed)] = (
        eigvecs / (eigvals.clip(0) + _NOISE_FLOOR**2) @ eigvecs.T
    )
    return precision / (observed.sum() - centred)


def _row_sum(exprs: Sequence[str]) -> Column:
    return F.expr(" + ".join(f"nvl({expr}, 0D)" for expr in exprs))


def _count_non_null(columns: Sequence[str]) -> Column:
    return F.expr(" + ".join(f"int({name} IS NOT NULL)" for name in columns))
