"""Test sketch estimates against exact counts, on inputs large enough to force approximation."""

import math
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, spark_partition_id

from carelake import definitions
from carelake.functions.parsing import MISSING_TOKENS
from carelake.schema import ADULT_BEDS, ADULT_USED, HOSPITAL_PK, LOGISTICS, WEEK
from carelake.sketches import estimates, queries, sampling
from carelake.sources.data_folder import read_tables
from tests.comparing import assert_same_rows, collect_rows, run_sql


def make_keyed_df(spark, start: int, end: int):
    return spark.range(start, end).selectExpr(
        "id", f"string(id) AS {HOSPITAL_PK}", f"DATE '2022-10-07' AS {WEEK}"
    )


def test_hospital_counts_are_exact_for_small_groups(spark, data_dir):
    exact_sql = f"""
        SELECT ['state_month', 'state', NULL, 'all'][grouping(state, month_start) + 1],
            state, month_start, count(*), count(DISTINCT hospital_pk)
        FROM (SELECT *, date_trunc('month', collection_week)::DATE AS month_start
              FROM ({definitions.render_sql("clean_weekly")}))
        GROUP BY ROLLUP (state, month_start)"""
    result = queries.approx_reporting_hospitals(spark, data_dir)
    assert_same_rows(result, run_sql(data_dir, exact_sql).fetchall())


def test_hospital_counts_are_within_tolerance_for_large_groups_and_ignore_duplicates(
    spark,
):
    df = make_keyed_df(spark, 0, 300_000).withColumn(
        "state", expr("IF(id < 100000, NULL, 'AL')")
    )
    baseline = estimates.estimate_reporting_hospitals(df)
    with_duplicates = estimates.estimate_reporting_hospitals(
        df.union(df.where("id > 50000")).repartition(5)
    )

    assert [
        group.approx_hospitals / group.num_rows for group in baseline.collect()
    ] == pytest.approx([1] * 5, abs=0.05)
    assert_same_rows(with_duplicates.drop("num_rows"), baseline.drop("num_rows"))


def test_quantiles_are_within_rank_error(spark, test_data):
    occupancy_sql = f"""
        SELECT collection_week, list_sort(list({ADULT_USED} / {ADULT_BEDS}))
        FROM logistics WHERE {ADULT_BEDS} > 0 AND {ADULT_USED} IS NOT NULL GROUP BY ALL"""
    values_by_week = dict(run_sql(test_data / "sf0.1", occupancy_sql).fetchall())
    result = collect_rows(
        queries.approx_occupancy_quantiles(spark, test_data / "sf0.1")
    )

    assert {week: n for week, n, *_ in result} == {
        week: len(v) for week, v in values_by_week.items()
    }
    for week, n, *quantiles in result:
        for q, estimate in zip(estimates.QUANTILES.values(), quantiles):
            min_rank = math.floor((q - 0.01) * n)
            max_rank = math.ceil((q + 0.01) * n) + 1
            assert values_by_week[week][max(min_rank, 1) - 1] - 1e-12 <= estimate
            assert estimate <= values_by_week[week][min(max_rank, n) - 1] + 1e-12


def test_heavy_hitters_are_detected_in_long_tailed_data(spark):
    city_expr = """CASE WHEN id % 100 = 0 THEN 'one in a hundred' WHEN id % 205 = 1 THEN 'too rare'
        WHEN id < 60000 THEN 'flood' WHEN id < 90000 THEN 'NA' WHEN id < 99000 THEN NULL
        ELSE string(id) END AS city"""
    df = spark.range(200_000).selectExpr(city_expr, "string(NULL) AS state")
    exact_counts = Counter(city for city, _ in collect_rows(df))

    assert sorted(
        collect_rows(estimates.estimate_frequent_values(df, ["city", "state"]))
    ) == [
        ("city", city, pytest.approx(exact_counts[city], abs=1000))
        for city in ("flood", "one in a hundred")
    ]


def test_pairwise_load_overlap_approximates_jaccard_similarity(spark):
    load_ranges = {
        3: (0, 90_000),
        5: (0, 90_000),
        8: (30_000, 120_000),
        9: (0, 100),
        -1: (-5, 0),
    }
    df = make_keyed_df(spark, 0, 20_000).withColumn("load_id", lit(3))
    for load_id, bounds in load_ranges.items():
        df = df.union(make_keyed_df(spark, *bounds).withColumn("load_id", lit(load_id)))
    keys = {load_id: set(range(*bounds)) for load_id, bounds in load_ranges.items()}

    assert sorted(collect_rows(estimates.estimate_load_overlap(df))) == [
        (a, b, pytest.approx(len(keys[a] & keys[b]) / len(keys[a] | keys[b]), abs=0.05))
        for a, b in combinations(sorted(load_ranges), 2)
    ]


def test_load_pairs_are_balanced_across_partitions(spark):
    overlaps = estimates.estimate_load_overlap(
        make_keyed_df(spark, 0, 3000).selectExpr("*", "id % 300 AS load_id")
    )
    counts_df = overlaps.groupBy(spark_partition_id()).agg(F.count("approx_overlap"))
    partition_sizes = [count for _, count in collect_rows(counts_df)]
    assert (
        sum(partition_sizes) == math.comb(300, 2)
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


def test_weekly_feed_load_overlap_approximates_jaccard_similarity(spark, data_dir):
    keys_sql = f"""
        SELECT load_id, list(hospital_pk || collection_week)
        FROM ({definitions.render_sql("weekly_outcomes")}) WHERE reject_reason IS NULL GROUP BY ALL"""
    keys = {
        load_id: set(load_keys)
        for load_id, load_keys in run_sql(data_dir, keys_sql).fetchall()
    }

    assert sorted(collect_rows(queries.approx_load_overlap(spark, data_dir))) == [
        (a, b, pytest.approx(len(keys[a] & keys[b]) / len(keys[a] | keys[b]), abs=0.05))
        for a, b in combinations(sorted(keys), 2)
    ]


def test_weekly_feed_heavy_hitters_are_within_error_bounds(spark, data_dir):
    feed = run_sql(data_dir, "FROM weekly_feed").df()
    exact_counts = Counter(
        (column, value)
        for column in estimates.HEAVY_HITTER_COLUMNS
        for value in feed[column].dropna()
        if value not in MISSING_TOKENS
    )
    approx_counts = {
        row[:2]: row[2]
        for row in collect_rows(queries.approx_frequent_values(spark, data_dir))
    }

    heavy_hitters = {
        value for value, count in exact_counts.items() if count >= 0.01 * len(feed)
    }
    assert heavy_hitters and heavy_hitters <= approx_counts.keys()
    for value, estimate in approx_counts.items():
        assert (
            abs(estimate - exact_counts[value])
            <= 0.005 * len(feed)
            <= exact_counts[value]
        )


def test_stratified_sample_is_weighted_uniform_and_deterministic(spark, data_dir):
    logistics, hospitals = read_tables(spark, data_dir, "logistics", "hospitals")
    sample_df = queries.audit_sample(spark, data_dir)
    sample_pdf = sample_df.toPandas().fillna({"state": "none"})
    population = (
        logistics.join(hospitals, HOSPITAL_PK, "left")
        .toPandas()
        .fillna({"state": "none"})
    )
    stratum_sizes = population.groupby("state").size()

    assert (
        sample_pdf.groupby("state").size().to_dict()
        == stratum_sizes.clip(upper=50).to_dict()
    )
    assert sample_pdf.groupby("state").sample_weight.sum().to_dict() == pytest.approx(
        stratum_sizes.to_dict()
    )
    assert sample_df.select(LOGISTICS.columns).exceptAll(logistics).isEmpty()
    inclusion_prob = population.state.map(stratum_sizes.clip(upper=50) / stratum_sizes)
    for week in population[WEEK].unique():
        deviation = (sample_pdf[WEEK] <= week).sum() - inclusion_prob[
            population[WEEK] <= week
        ].sum()
        assert abs(deviation) <= 3 * math.sqrt(len(sample_pdf))
    assert_same_rows(
        sampling.audit_sample(logistics.repartition(7), hospitals), sample_df
    )
