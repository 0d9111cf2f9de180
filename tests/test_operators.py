"""Test the generic operators against brute-force references, on inputs skewed by a hot key."""

import math
import random
import statistics
import string
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, levenshtein, spark_partition_id

from carelake.functions import geo
from carelake.matching.identity import find_duplicate_pairs
from carelake.operators import spatial
from carelake.operators.asof import asof_join
from carelake.operators.components import with_connected_component
from carelake.operators.ranking import aggregate_with_median, number_rows
from carelake.operators.similarity import generate_candidate_pairs, find_similar_pairs
from carelake.operators.skew import salted_join
from carelake.operators.slicing import split_by_range
from tests import building as build
from tests.building import make_df, row
from tests.comparing import assert_same_rows, collect_rows


@pytest.fixture
def dice():
    return random.Random(7)


@pytest.fixture
def many_partitions(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})


def reference_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def collect_components(labelled_df) -> set[frozenset]:
    members = defaultdict(set)
    for node, component in collect_rows(labelled_df, "id", "component"):
        members[component].add(node)
    return set(map(frozenset, members.values()))


def test_rows_are_numbered_across_partitions(spark, dice, many_partitions):
    rows = [(dice.choice(["hot", "hot", str(dice.random())]), n) for n in range(2000)]
    numbered_df = number_rows(
        make_df(spark, rows, "name string, id int"), ["name", "id"]
    )

    assert_same_rows(
        numbered_df, [(*values, n) for n, values in enumerate(sorted(rows), 1)]
    )
    assert (
        numbered_df.filter("name = 'hot'")
        .select(spark_partition_id())
        .distinct()
        .count()
        > 1
    )


def test_median_is_exact_for_groups_of_any_size(spark, dice, many_partitions):
    sizes = {None: 4, "one": 1, "two": 2, "odd": 101, "hot": 1500}
    values = {
        g: [dice.choice([1.0, dice.gauss(0, 9)]) for _ in range(n)]
        for g, n in sizes.items()
    }
    rows = [(g, value, n) for g in values for n, value in enumerate(values[g])]
    df = make_df(spark, rows, "kind string, value double, id int")

    assert_same_rows(
        aggregate_with_median(df, ["kind"], [F.count("*").alias("n")], "value", "id"),
        [(group, sizes[group], statistics.median(values[group])) for group in sizes],
    )


def test_asof_join_returns_effective_version_including_nulls(spark):
    left_df = make_df(
        spark, [("a", t) for t in (1, 2, 3, 5, 9)] + [("b", 5)], "key string, at int"
    )
    changes = [("a", 2, 7), ("a", 5, None), ("c", 1, 8)]
    versions_df = make_df(spark, changes, "key string, since int, v int")
    assert_same_rows(
        asof_join(left_df, versions_df, "key", "at", "since"),
        [
            ("a", 1, None, None),
            ("a", 2, 2, 7),
            ("a", 3, 2, 7),
            ("a", 5, 5, None),
            ("a", 9, 5, None),
            ("b", 5, None, None),
        ],
    )


@pytest.mark.parametrize(
    "values", [[], [5], [5] * 20 + [9], [2**62 + n for n in range(50)]]
)
def test_split_by_range_covers_each_row_once_in_ascending_order(spark, values):
    slices = split_by_range(
        make_df(spark, [(value,) for value in values], "n long"), "n", 3
    )
    assert len(slices) == 3
    assert [
        n for slice_df in slices for (n,) in sorted(collect_rows(slice_df))
    ] == values


def test_salted_join_matches_plain_join_and_distributes_hot_key(spark):
    left_df = spark.range(600).selectExpr("IF(id < 400, 0, id) AS key", "id AS a")
    right_df = spark.range(350, 450).selectExpr("IF(id < 400, 0, id) AS key", "id AS b")
    joined_df = salted_join(left_df, right_df, ["key"], rows_per_salt=10)

    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    partition_sizes = [
        size
        for _, size in collect_rows(joined_df.groupBy(spark_partition_id()).count())
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_connected_components_on_chain_star_and_sparse_graphs(spark, dice, monkeypatch):
    # With this threshold, early iterations use salted joins and later ones use broadcast joins.
    monkeypatch.setattr("carelake.operators.skew.BROADCAST_BYTES", 8000)
    edges = [
        *((n, n + 1) for n in range(1500)),
        *((2000, n) for n in range(2000, 3000)),
        *((dice.randrange(3000, 4000), dice.randrange(3000, 4000)) for _ in range(450)),
    ]
    labelled_df = with_connected_component(
        spark.range(4000), "id", make_df(spark, edges, "a long, b long")
    )
    assert collect_components(labelled_df) == reference_components(range(4000), edges)


def edit_distance(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_costs, costs = costs, [i]
        for j, y in enumerate(b, 1):
            costs.append(
                min(prev_costs[j] + 1, costs[-1] + 1, prev_costs[j - 1] + (x != y))
            )
    return costs[-1]


@pytest.mark.parametrize("edits", [1, 3])
def test_similar_pairs_match_brute_force_edit_distance(spark, dice, edits):
    alphabet = "ABéè😀😁"

    def add_typos(text: str) -> str:
        for _ in range(dice.randrange(4)):
            pos = dice.randrange(len(text) + 1)
            text = (
                text[:pos]
                + dice.choice(["", *alphabet])
                + text[pos + dice.randrange(2) :]
            )
        return text

    stems = [
        "".join(dice.choices(alphabet, k=size)) for size in (0, 2, 4, 7, 12, 19, 33, 70)
    ]
    stems += [stem + "GENERALHOSPITAL" for stem in stems[:5]]
    texts = sorted(
        {(dice.choice("xxy"), add_typos(stem)) for stem in stems for _ in range(25)}
    )
    pairs_df = find_similar_pairs(
        make_df(spark, texts, "block string, text string"), edits
    )

    distances = (
        (block, a, b, edit_distance(a, b))
        for (block, a), (other_block, b) in combinations(texts, 2)
        if block == other_block and abs(len(a) - len(b)) <= edits
    )
    assert_same_rows(
        [
            (block, *sorted(pair), distance)
            for block, *pair, distance in collect_rows(pairs_df)
        ],
        [pair for pair in distances if pair[-1] <= edits],
    )


def test_large_block_of_names_differing_in_one_word_yields_few_candidates(
    spark, dice, monkeypatch
):
    words = ["".join(dice.choices(string.ascii_uppercase, k=7)) for _ in range(3000)]
    names = {f"ST{word}GENERALHOSPITAL" for word in words}
    names |= {f"SNT{word[1:]}GENERALHOSPITALS" for word in words[:200]}
    texts_df = make_df(
        spark, [("zip", name) for name in names], "block string, text string"
    )
    right_df = texts_df.selectExpr("block", "text AS other")
    all_pairs = texts_df.join(right_df, "block").filter(
        "(length(text), text) < (length(other), other)"
    )

    matches = collect_rows(find_similar_pairs(texts_df, 3))
    num_candidates = generate_candidate_pairs(texts_df, 3).count()

    distance = levenshtein("text", "other", 3)
    assert_same_rows(
        matches, all_pairs.withColumn("distance", distance).filter("distance > 0")
    )
    monkeypatch.setattr("carelake.operators.similarity._MUCH_COMPANY", 10**9)
    assert (
        len(matches) > 200
        and num_candidates < generate_candidate_pairs(texts_df, 3).count() / 10
    )


def haversine_km(a: tuple, b: tuple) -> float:
    dlon, dlat = (math.radians(q - p) for p, q in zip(a, b))
    lon_term = (
        math.cos(math.radians(a[1]))
        * math.cos(math.radians(b[1]))
        * math.sin(dlon / 2) ** 2
    )
    return 2 * 6371 * math.asin(math.sqrt(min(1, math.sin(dlat / 2) ** 2 + lon_term)))


@pytest.fixture
def places(dice) -> list[tuple]:
    """Coordinates covering dense and sparse areas, duplicates, the antimeridian and a pole."""

    def sample_points(
        count: int, longitude: float, latitude: float, stddev: float
    ) -> list[tuple]:
        return [
            (
                (dice.gauss(longitude, stddev) + 180) % 360 - 180,
                dice.gauss(latitude, stddev),
            )
            for _ in range(count)
        ]

    polar_points = [
        (dice.uniform(-180, 180), dice.uniform(89.6, 90)) for _ in range(50)
    ]
    points = [
        *sample_points(150, 8, 50, 0.01),
        *sample_points(100, 8.2, 50, 0.01),
        *[(0.0, 0.0)] * 30,
    ]
    points += [
        *sample_points(250, 8, 50, 0.5),
        *sample_points(80, 180, -17, 0.2),
        *polar_points,
    ]
    return dice.sample(points, len(points))


def make_sites_df(spark, points: list[tuple]):
    rows = [(n, *point) for n, point in enumerate(points)]
    df = make_df(spark, rows, "id int, longitude double, latitude double")
    return df.select("id", geo.site().alias("site"))


@pytest.mark.parametrize("capacity", [5, spatial.CELL_CAPACITY])
def test_knn_join_matches_brute_force(spark, places, capacity):
    sites = make_sites_df(spark, places)
    sources = sites.filter("id < 400").withColumnRenamed("id", "source")
    targets = sites.filter("id >= 250").withColumnRenamed("id", "target")

    expected = []
    for source in range(400):
        candidates = (target for target in range(250, len(places)) if target != source)
        ranked = sorted(
            (haversine_km(places[source], places[target]), target)
            for target in candidates
        )
        expected += [
            (source, km, neighbour, rank)
            for rank, (km, neighbour) in enumerate(ranked[:3], 1)
            if km <= 20
        ]
    assert_same_rows(spatial.knn_join(sources, targets, 3, 20, capacity), expected)


@pytest.mark.parametrize("broadcast_bytes", [0, 2**24])
def test_knn_candidates_for_colocated_sources_are_balanced_across_partitions(
    spark, places, configure, many_partitions, monkeypatch, broadcast_bytes
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr("carelake.operators.skew.BROADCAST_BYTES", broadcast_bytes)
    sources = make_sites_df(spark, places + [(0.0, 0.0)] * 40_000).withColumnRenamed(
        "id", "source"
    )
    targets = make_sites_df(spark, places).withColumnRenamed("id", "target")

    candidates_df = spatial.find_knn_candidates(sources, targets, 3, 0.1, capacity=1000)

    partition_sizes = [
        size
        for _, size in collect_rows(candidates_df.groupBy(spark_partition_id()).count())
    ]
    assert (
        sum(partition_sizes) > 160_000
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


@pytest.mark.parametrize("capacity", [2, spatial.CELL_CAPACITY])
def test_spatial_clusters_match_brute_force(spark, places, capacity):
    pairs = combinations(range(len(places)), 2)
    edges = [(a, b) for a, b in pairs if haversine_km(places[a], places[b]) <= 7]
    clustered_df = spatial.with_spatial_cluster(
        make_sites_df(spark, places), 7, capacity
    )
    assert collect_components(clustered_df) == reference_components(
        range(len(places)), edges
    )


def test_large_group_of_duplicate_names_yields_each_pair_once(spark):
    names = ["Mercy"] * 600 + ["MERCY."] * 100 + ["Merci"] * 300 + ["Elsewhere"]
    hospitals = [
        row(pk=f"{n:04d}", name=name, zip="02134") for n, name in enumerate(names)
    ]
    pairs_df = find_duplicate_pairs(build.hospitals(spark, hospitals))

    assert_same_rows(
        pairs_df.filter("hospital_pk_a < hospital_pk_b")
        .groupBy("name_distance")
        .agg(F.count("*"), count_distinct("hospital_pk_a", "hospital_pk_b")),
        [(0, *[math.comb(700, 2) + math.comb(300, 2)] * 2), (1, *[700 * 300] * 2)],
    )
