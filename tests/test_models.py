"""Model tests: accuracy on held-out records, data leakage and edge-case inputs."""

from datetime import timedelta
from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import col, pmod, when, xxhash64

from carelake import definitions
from carelake.concurrency import run_concurrently
from carelake.defaults import TRAINING_END
from carelake.models import anomalies, imputation, next_week, profiles, queries
from carelake.schema import (
    COVID_BEDS,
    HOSPITAL_PK,
    ICU_BEDS,
    MEASURE_TYPE,
    PEDIATRIC_USED,
    RATING,
    WEEK,
)
from carelake.sources.data_folder import read_tables
from tests.building import friday, row
from tests.comparing import assert_same_rows, run_sql
from tests.odd_tables import write_edge_case_tables, write_tables

# Maps each model query to its prediction column and that column's lower and upper bounds.
PREDICTION_BOUNDS = {
    queries.forecast_covid_beds: ("forecast_beds", 0, np.inf),
    queries.predict_icu_strain: ("strain_chance", 0, 1),
    queries.predict_non_reporting: ("miss_chance", 0, 1),
    queries.predict_rating: ("estimated_rating", 1, 5),
    queries.impute_covid_beds: ("estimated_beds", 0, np.inf),
    queries.cluster_hospitals: ("peer_group", 0, 5),
    queries.unusual_report_scores: ("score", 0, np.inf),
}

_NEXT_WEEK_JOIN_SQL = f"""
    FROM figures a LEFT JOIN figures b ON b.hospital_pk = a.hospital_pk AND b.week = a.week + 7
    WHERE a.week >= DATE '{TRAINING_END}'"""

# Reference SQL for each query's leading columns, which do not depend on the fitted model.
REFERENCE_COLUMNS_SQL = {
    queries.forecast_covid_beds: f"""
        SELECT a.hospital_pk, a.week, a.covid_beds::DOUBLE, b.covid_beds::DOUBLE
        {_NEXT_WEEK_JOIN_SQL} AND a.covid_beds IS NOT NULL""",
    queries.predict_icu_strain: f"""
        SELECT a.hospital_pk, a.week, a.icu_used >= 0.9 * a.icu_beds,
            if(b.icu_beds > 0, b.icu_used >= 0.9 * b.icu_beds, NULL)
        {_NEXT_WEEK_JOIN_SQL} AND a.icu_beds > 0 AND a.icu_used IS NOT NULL""",
    queries.predict_non_reporting: f"""
        SELECT a.hospital_pk, a.week,
            if(a.week + 7 > (SELECT max(week) FROM figures), NULL, b.week IS NULL)
        {_NEXT_WEEK_JOIN_SQL}""",
    queries.predict_rating: """
        SELECT hospital_pk, first(hospital_overall_rating ORDER BY last_updated DESC)
        FROM figures LEFT JOIN quality USING (hospital_pk) GROUP BY ALL""",
    queries.impute_covid_beds: "SELECT hospital_pk, week, covid_beds::DOUBLE FROM figures",
    queries.cluster_hospitals: """
        SELECT hospital_pk, avg(adult_beds), sum(adult_used) / sum(adult_beds),
            ifnull(sum(icu_beds), 0) / sum(adult_beds), ifnull(sum(covid_beds), 0) / sum(adult_beds)
        FROM figures WHERE adult_beds > 0 AND adult_used IS NOT NULL GROUP BY ALL""",
    queries.unusual_report_scores: """
        SELECT hospital_pk, week, state FROM figures LEFT JOIN hospitals USING (hospital_pk)""",
}


@pytest.fixture(scope="module")
def large(test_data) -> str:
    return str(test_data / "sf0.1")


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return read_tables(spark, data_dir, "logistics", "hospitals", "quality")


@pytest.fixture(scope="module")
def awkward(spark, tmp_path_factory) -> dict[str, str]:
    measures = dict(beds=10, used=5, icu_beds=2, icu_used=1, covid=0)
    constant_rows = [
        row(pk=key, week=friday(n), **measures) for key in "abc" for n in range(-1, 3)
    ]
    quality_rows = [row(pk="a", release=friday(), rating=4)]
    mktemp = tmp_path_factory.mktemp
    return {
        "odd": write_edge_case_tables(mktemp("odd")),
        "constant": write_tables(
            mktemp("constant"), {"logistics": constant_rows, "quality": quality_rows}
        ),
        "one row": write_tables(mktemp("single"), {"logistics": constant_rows[-1:]}),
    }


def root_mean_square(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


@pytest.mark.parametrize("query", PREDICTION_BOUNDS)
def test_predictions_are_finite_and_within_bounds(spark, awkward, query):
    column, low, high = PREDICTION_BOUNDS[query]
    results = run_concurrently(
        spark, *(partial(query, spark, path) for path in awkward.values())
    )
    for dataset_name, result in zip(awkward, results):
        values = result.toPandas()[column]
        assert (
            len(values)
            and np.isfinite(values).all()
            and values.between(low, high).all()
        ), dataset_name


@pytest.mark.parametrize("query", REFERENCE_COLUMNS_SQL)
def test_non_prediction_columns_match_reference_sql(spark, awkward, query):
    figures_sql = definitions.render_sql("weekly_figures")
    expected = run_sql(
        awkward["odd"],
        f"WITH figures AS ({figures_sql}) {REFERENCE_COLUMNS_SQL[query]}",
    )
    result = query(spark, awkward["odd"])
    assert_same_rows(
        result.select(result.columns[: len(expected.description)]), expected.fetchall()
    )


def test_forecast_beats_naive_baseline(spark, large):
    backtest = queries.forecast_covid_beds(spark, large).dropna().toPandas()
    model_mae, naive_mae = (
        (backtest[prediction_col] - backtest.next_covid_beds).abs().mean()
        for prediction_col in ("forecast_beds", "covid_beds")
    )
    assert len(backtest) >= 5000 and model_mae < 0.95 * naive_mae


@pytest.mark.parametrize(
    "query, outcome, least_area",
    [
        (queries.predict_icu_strain, "next_strained", 0.85),
        (queries.predict_non_reporting, "missed_next", 0.65),
    ],
)
def test_classifier_meets_min_auc_and_beats_constant_baseline(
    spark, large, query, outcome, least_area
):
    backtest = query(spark, large).dropna().toPandas()
    labels = backtest[outcome].astype(bool)
    probabilities = backtest[PREDICTION_BOUNDS[query][0]]
    n_pos, n_neg = labels.sum(), (~labels).sum()

    assert (probabilities.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    ) >= least_area
    assert root_mean_square(probabilities - labels) < labels.std(ddof=0)


def test_labels_come_from_exactly_seven_days_later(spark, tmp_path):
    def make_record(key, week, covid, icu_used):
        return row(pk=key, week=week, covid=covid, icu_beds=10, icu_used=icu_used)

    sunday = friday(1) + timedelta(days=2)
    records = [
        make_record("a", friday(0), 1, 1),
        make_record("a", friday(1), 2, 8.999999),
    ]
    records += [make_record("a", sunday, 3, 9), make_record("a", friday(2), 4, 9)]
    input_dir = write_tables(
        tmp_path, {"logistics": [*records, row(pk="b", week=friday(3))]}
    )

    assert_same_rows(
        queries.forecast_covid_beds(spark, input_dir).drop(
            HOSPITAL_PK, "forecast_beds"
        ),
        [(friday(1), 2, 4), (sunday, 3, None), (friday(2), 4, None)],
    )
    assert_same_rows(
        queries.predict_icu_strain(spark, input_dir).drop(HOSPITAL_PK, "strain_chance"),
        [(friday(1), False, True), (sunday, True, None), (friday(2), True, None)],
    )
    assert_same_rows(
        queries.predict_non_reporting(spark, input_dir).drop(
            HOSPITAL_PK, "miss_chance"
        ),
        [(friday(1), False), (sunday, True), (friday(2), True), (friday(3), None)],
    )


@pytest.mark.parametrize(
    "predict",
    [
        lambda records, hospitals: next_week.forecast_covid_beds(
            records, hospitals, TRAINING_END
        ),
        lambda records, _: next_week.predict_icu_strain(records, TRAINING_END),
        lambda records, _: next_week.predict_non_reporting(records, TRAINING_END),
    ],
    ids=["covid beds", "icu strain", "non reporting"],
)
def test_future_records_do_not_leak_into_predictions(tables, predict):
    logistics, hospitals, _ = tables

    def predict_at_cutoff(records):
        result = predict(records, hospitals).where(col(WEEK) == TRAINING_END)
        return result.select(HOSPITAL_PK, result.columns[-1])

    history_df = logistics.where(col(WEEK) <= TRAINING_END)
    assert_same_rows(predict_at_cutoff(history_df), predict_at_cutoff(logistics))


def test_predicted_ratings_beat_mean_baseline(spark, large):
    rated = (
        queries.predict_rating(spark, large)
        .where("latest_rating BETWEEN 1 AND 5")
        .toPandas()
    )
    rmse = root_mean_square(rated.estimated_rating - rated.latest_rating)
    assert rmse <= 0.85 * rated.latest_rating.std(ddof=0)


def test_hospital_rating_does_not_leak_into_its_prediction(tables):
    logistics, _, quality = tables
    is_target = (
        col(HOSPITAL_PK) == logistics.join(quality, HOSPITAL_PK).first()[HOSPITAL_PK]
    )

    def predict_with_rating(rating: int):
        modified_df = quality.withColumn(
            RATING, when(is_target, rating).otherwise(col(RATING))
        )
        return (
            profiles.predict_rating(logistics, modified_df)
            .where(is_target)
            .select("estimated_rating")
        )

    assert_same_rows(predict_with_rating(1), predict_with_rating(5))


def test_imputation_beats_hospital_mean_and_preserves_reported_values(spark, data_dir):
    result = queries.impute_covid_beds(spark, data_dir).toPandas()
    observed = result.dropna()
    hospital_mean = observed.groupby(HOSPITAL_PK).reported_beds.transform("mean")

    rmse = root_mean_square(observed.estimated_beds - observed.reported_beds)
    assert rmse <= 0.8 * root_mean_square(hospital_mean - observed.reported_beds)
    assert result.filled_beds.equals(result.reported_beds.fillna(result.estimated_beds))


def perturb_one_measure(logistics, measure: str, factor: int):
    """Scale `measure` by `factor` in one record; return the DataFrame and that record's filter."""
    candidates = logistics.dropna().where((col(WEEK) == friday()) & (col(measure) > 10))
    is_target = (col(WEEK) == friday()) & (
        col(HOSPITAL_PK) == candidates.first()[HOSPITAL_PK]
    )
    scaled_col = (col(measure) * when(is_target, factor).otherwise(1)).cast(
        MEASURE_TYPE
    )
    return logistics.withColumn(measure, scaled_col), is_target


def test_reported_value_does_not_leak_into_its_imputed_value(tables):
    perturbed_df, is_target = perturb_one_measure(tables[0], COVID_BEDS, 3)
    before, after = (
        imputation.impute_covid_beds(records).where(is_target).first()
        for records in (tables[0], perturbed_df)
    )
    assert after.reported_beds == pytest.approx(3 * before.reported_beds)
    assert after.estimated_beds == pytest.approx(before.estimated_beds, rel=1e-9)


def test_misplaced_decimal_point_ranks_among_top_anomalies(tables):
    perturbed_df, is_target = perturb_one_measure(tables[0], ICU_BEDS, 10)
    scored_df = anomalies.compute_anomaly_scores(perturbed_df, tables[1])
    outlier = scored_df.where(is_target).first()
    scores = scored_df.toPandas().score

    assert len(scores) == perturbed_df.count() and 0.5 < scores.median() < 1.2
    assert outlier.score > scores.quantile(0.995) and outlier.main_measure == ICU_BEDS


def test_missing_measure_is_not_anomalous(tables):
    complete_df = tables[0].dropna()
    is_masked = pmod(xxhash64(HOSPITAL_PK, WEEK), 20) == 0
    masked_df = complete_df.withColumn(
        PEDIATRIC_USED, when(~is_masked, col(PEDIATRIC_USED))
    )
    before, after = (
        anomalies.compute_anomaly_scores(records, tables[1]).where(is_masked).toPandas()
        for records in (complete_df, masked_df)
    )
    for score_col in ("past_score", "peer_score"):
        assert after[score_col].median() == pytest.approx(
            before[score_col].median(), rel=0.1
        )


def test_negative_value_is_anomalous(tables):
    perturbed_df, is_target = perturb_one_measure(tables[0], ICU_BEDS, -1)
    assert (
        anomalies.compute_anomaly_scores(perturbed_df, tables[1])
        .where(is_target)
        .first()
        .score
        > 5
    )


def test_peer_group_clusters_are_compact_and_converged(spark, large):
    hospitals = queries.cluster_hospitals(spark, large).toPandas()
    features = hospitals[["adult_usage", "icu_share", "covid_share"]].assign(
        size=np.log(hospitals.mean_beds)
    )
    z_scores = (features - features.mean()) / features.std(ddof=0)
    centroids = z_scores.groupby(hospitals.peer_group).mean().to_numpy()
    squared_distances = np.square(z_scores.to_numpy()[:, None] - centroids).sum(axis=2)

    assert len(centroids) == 6
    assert (
        squared_distances[hospitals.index, hospitals.peer_group].sum()
        <= z_scores.size / 2
    )
    assert (squared_distances.argmin(axis=1) == hospitals.peer_group).mean() >= 0.95
