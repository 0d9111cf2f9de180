"""Test the coverage-adjusted trend against closed forms and iterative proportional fitting."""

import numpy as np
import pytest

from carelake.analytics.adjusted_trend import adjusted_bed_trend
from carelake.analytics.queries import coverage_adjusted_bed_trend
from carelake.schema import ADULT_USED, HOSPITAL_PK, WEEK
from tests import building as build
from tests.building import friday, row
from tests.comparing import assert_same_rows, run_sql


def compute_trend(spark, observations):
    records = [
        row(pk=str(key), week=friday(week), used=used)
        for key, week, used in observations
    ]
    return adjusted_bed_trend(build.logistics(spark, records))


def test_week_counts_only_hospitals_in_its_connected_component(spark):
    connected = [("a", 0, 10), ("a", 1, 20), ("b", 0, 30), ("b", 1, 0)]
    disconnected = [("c", 2, 5), ("c", 3, 7), ("d", 4, 1), ("a", 4, None), ("e", 5, -3)]
    assert_same_rows(
        compute_trend(spark, connected + disconnected),
        [
            (friday(0), 2, 40, 40),
            (friday(1), 1, 20, 80),
            (friday(2), 1, 5, 5),
            (friday(3), 1, 7, 7),
            (friday(4), 1, 1, 1),
        ],
    )


def test_handles_sparsely_connected_weeks_with_skewed_hospital_sizes(spark):
    rng = np.random.default_rng(3)
    sizes = 10.0 ** rng.integers(-2, 7, 30)
    week_factors = rng.integers(1, 50, 31)
    observations = [
        (h, w, f"{sizes[h] * week_factors[w]:.2f}")
        for h in range(30)
        for w in (h, h + 1)
    ]

    adjusted = (
        compute_trend(spark, observations).orderBy("week").toPandas().adjusted_beds
    )
    assert list(adjusted) == pytest.approx(week_factors * sizes.sum(), rel=1e-6)


@pytest.mark.parametrize("first, second", [("1", "2"), ("0.000001", "0.000002")])
def test_numerically_stable_when_first_week_total_is_a_trillion_times_smaller(
    spark, first, second
):
    observations = [
        ("a", 0, first),
        ("a", 1, second),
        ("b", 1, 10**12 - 1),
        ("b", 2, 5e11),
        ("c", 2, 3),
    ]
    week_factors = np.array([0.5, 1, 5e11 / (10**12 - 1)])
    total_hospital_size = float(second) + (10**12 - 1) + 3 / week_factors[2]

    adjusted = (
        compute_trend(spark, observations).orderBy("week").toPandas().adjusted_beds
    )
    assert list(adjusted) == pytest.approx(week_factors * total_hospital_size, rel=1e-9)


def test_numerically_stable_when_only_a_tiny_hospital_connects_huge_ones(spark):
    huge_hospitals = [("a", 0, 7e11), ("a", 1, 3e11), ("c", 2, 9e11), ("c", 3, 1e11)]
    tiny_hospital = [("b", 1, "0.000001"), ("b", 2, "0.000003")]

    adjusted = (
        compute_trend(spark, huge_hospitals + tiny_hospital)
        .orderBy("week")
        .toPandas()
        .adjusted_beds
    )
    assert list(adjusted) == pytest.approx([14e11, 6e11, 18e11, 2e11], rel=1e-9)


def test_matches_iterative_proportional_fitting(spark, data_dir):
    query = f"SELECT *, {ADULT_USED}::DOUBLE AS used FROM logistics WHERE used > 0"
    pivot_pdf = (
        run_sql(data_dir, query)
        .df()
        .pivot(index=HOSPITAL_PK, columns=WEEK, values="used")
    )
    beds = pivot_pdf.fillna(0).to_numpy()
    observed_mask = pivot_pdf.notna().to_numpy()
    week_factors = np.ones(beds.shape[1])
    for _ in range(2000):
        hospital_factors = beds.sum(axis=1) / (observed_mask @ week_factors)
        week_factors = beds.sum(axis=0) / (hospital_factors @ observed_mask)

    result_pdf = coverage_adjusted_bed_trend(spark, data_dir).orderBy("week").toPandas()
    assert list(result_pdf.adjusted_beds) == pytest.approx(
        week_factors * hospital_factors.sum(), rel=1e-9
    )
