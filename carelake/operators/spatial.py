"""Exact nearest-neighbour and proximity searches whose cost does not grow with local density.

Sites are indexed in a hierarchical grid of cubic cells, subdivided until no cell is over capacity.
A search descends the levels with equi-joins, prunes cells by the bounding boxes of their sites, and
computes exact distances only within the remaining leaf cells. A third of all searches may start in
one cell, so cells and sites are joined to the searches with broadcast or salted joins.

Each row stores its location in a `site` struct of `longitude` and `latitude`.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    when,
)

from carelake.functions import geo
from carelake.operators.components import with_connected_component
from carelake.operators.ranking import top_per_group
from carelake.operators.skew import Lookup, get_shuffle_partitions
from carelake.sources.scratch import checkpoint

CELL_CAPACITY = 64

_CUTS_PER_AXIS = 4
# Tolerance for bounding box checks, so floating-point error never misclassifies a borderline pair.
_MARGIN_KM = 1e-9


def knn_join(
    sources_df: DataFrame,
    targets_df: DataFrame,
    k: int,
    radius_km: float,
    capacity: int = CELL_CAPACITY,
) -> DataFrame:
    """Find the `k` nearest targets within the radius of each source, excluding self-matches.

    Sources have a unique `source` key and targets a unique `target` key; ties are broken by the
    smaller `target`. Returns `source`, `row_no`, `distance_km` and the target's columns.
    """
    candidates_df = find_knn_candidates(sources_df, targets_df, k, radius_km, capacity)
    return top_per_group(candidates_df, ["source"], ["distance_km", "target"], k)


def find_knn_candidates(
    sources_df: DataFrame,
    targets_df: DataFrame,
    k: int,
    radius_km: float,
    capacity: int,
) -> DataFrame:
    """Return a small superset of each source's `k` nearest targets in range, with distances."""
    k_with_self = k + 1
    search_radius = geo.chord_km(radius_km) + _MARGIN_KM
    top_targets_df = top_per_group(targets_df, ["site"], ["target"], k_with_self).drop(
        "row_no"
    )
    cell_side = 2 * (search_radius + _MARGIN_KM)
    nearby_cells = [
        _grid_cell(0, cell_side, offset)
        for offset in product((-search_radius, search_radius), repeat=3)
    ]
    repartitioned_df = sources_df.repartition(
        get_shuffle_partitions(sources_df), "source"
    )
    search_df = repartitioned_df.withColumns(geo.to_cartesian("site")).select(
        "source",
        col("site").alias("source_site"),
        geo.point_bounding_box().alias("source_box"),
        lit(search_radius).alias("reach"),
        explode(array_distinct(array(*nearby_cells))).alias("cell"),
    )
    upper_bound = when(
        col("size") >= k_with_self, geo.max_box_distance("source_box", "box")
    )
    tightened_radius = least(
        "reach", F.min(upper_bound).over(Window.partitionBy("source")) + _MARGIN_KM
    )
    for depth, grid in enumerate(_refine_grids(top_targets_df, cell_side, capacity)):
        search_df = (
            _descend_to_child_cells(search_df, grid.cells.rows)
            if depth
            else grid.cells.attach_to(search_df)
        )
        search_df = search_df.withColumn("reach", tightened_radius)
        search_df = search_df.filter(
            geo.min_box_distance("source_box", "box") <= col("reach")
        )
    return (
        Lookup(grid.sites.select("cell", *targets_df.columns), "cell")
        .attach_to(search_df.select("source", "source_site", "cell"))
        .withColumn("distance_km", geo.distance_km("source_site", "site"))
        .filter((col("source") != col("target")) & (col("distance_km") <= radius_km))
        .select("source", "distance_km", *targets_df.drop("site").columns)
    )


def with_spatial_cluster(
    df: DataFrame, radius_km: float, capacity: int = CELL_CAPACITY
) -> DataFrame:
    """Add a `component` ID by single-linkage clustering of sites at most `radius_km` apart.

    Top-level cells are small enough that all sites in a cell are within the radius of each other,
    so the graph has one node per cell, and a single linked pair of sites is enough for an edge.
    """
    cell_side = (geo.chord_km(radius_km) - _MARGIN_KM) / math.sqrt(3)
    if cell_side <= _MARGIN_KM:
        raise ValueError(f"a radius of {radius_km} km is too small to search with")
    edges_df = _find_linked_cells(
        df.select("site").distinct(), cell_side, radius_km, capacity
    )
    indexed_df = df.withColumns(geo.to_cartesian("site")).withColumn(
        "cell", _grid_cell(0, cell_side)
    )
    return with_connected_component(indexed_df, "cell", edges_df).select(
        *df.columns, "component"
    )


def _find_linked_cells(
    sites_df: DataFrame, cell_side: float, radius_km: float, capacity: int
) -> DataFrame:
    """Find the pairs (`a`, `b`) of top-level cells that have sites within the radius of each other.

    Bounding boxes resolve most pairs. Over-capacity cells are subdivided only while an unresolved
    pair involves one.
    """
    search_radius = geo.chord_km(radius_km)
    edge_dfs = []
    for depth, grid in enumerate(_refine_grids(sites_df, cell_side, capacity)):
        if depth == 0:
            unresolved_df = _neighbouring_cell_pairs(grid.cells.rows)
        else:
            unresolved_df = _descend_to_child_cells(unresolved_df, grid.cells.rows)
            unresolved_df = _descend_to_child_cells(
                unresolved_df, grid.cells.rows, "other_"
            )
        candidates_df = checkpoint(
            unresolved_df.filter(
                geo.min_box_distance("box", "other_box") <= search_radius + _MARGIN_KM
            )
        )
        linked_df = candidates_df.filter(
            geo.max_box_distance("box", "other_box") <= search_radius - _MARGIN_KM
        )
        edge_dfs.append(linked_df.select("a", "b").distinct())
        unresolved_df = candidates_df.join(edge_dfs[-1], ["a", "b"], "left_anti")
        if unresolved_df.filter(greatest("size", "other_size") > capacity).isEmpty():
            break
    verified_df = (
        unresolved_df.join(
            grid.sites.withColumn("spot", geo.point_bounding_box()), "cell"
        )
        .filter(geo.min_box_distance("spot", "other_box") <= search_radius + _MARGIN_KM)
        .join(
            grid.sites.selectExpr("cell AS other_cell", "site AS other_site"),
            "other_cell",
        )
        .filter(geo.distance_km("site", "other_site") <= radius_km)
    )
    return reduce(DataFrame.union, edge_dfs, verified_df.select("a", "b"))


@dataclass(frozen=True)
class _Grid:
    # The non-empty cells at this depth: `parent`, `cell`, `size` and `box`.
    cells: Lookup
    # All rows, each with its Cartesian coordinates and the deepest `cell` assigned so far.
    sites: DataFrame


def _refine_grids(df: DataFrame, cell_side: float, capacity: int) -> Iterator[_Grid]:
    """Yield one grid per level, subdividing cells over `capacity` until none remain."""
    top_cell = _grid_cell(0, cell_side)
    remaining_df = df.withColumns(geo.to_cartesian("site")).withColumns(
        {"parent": top_cell, "cell": top_cell}
    )
    leaf_dfs = []
    for next_depth in count(1):
        remaining_df = checkpoint(remaining_df)
        cell_stats = F.count("*").alias("size"), geo.bounding_box().alias("box")
        cells = Lookup(remaining_df.groupBy("parent", "cell").agg(*cell_stats), "cell")
        yield _Grid(
            cells, reduce(DataFrame.unionByName, leaf_dfs, remaining_df).drop("parent")
        )
        dense_cells_df = cells.rows.filter(col("size") > capacity).selectExpr(
            "cell", "true AS crowded"
        )
        cell_side /= _CUTS_PER_AXIS
        if cell_side < _MARGIN_KM or dense_cells_df.isEmpty():
            return
        flagged_df = Lookup(dense_cells_df, "cell").attach_to(remaining_df, "left")
        leaf_dfs.append(flagged_df.filter("crowded IS NULL").drop("crowded"))
        remaining_df = (
            flagged_df.filter("crowded")
            .drop("crowded")
            .withColumn("parent", col("cell"))
            .withColumn("cell", _grid_cell(next_depth, cell_side))
        )


def _grid_cell(
    depth: int, cell_side: float, offset: tuple[float, ...] = (0.0, 0.0, 0.0)
) -> Column:
    """Return the grid cell that contains the row's point after translating it by `offset`."""
    index_exprs = (
        f"floor(({axis} + {delta}D) / {cell_side}D) AS {axis}"
        for axis, delta in zip(geo.AXES, offset)
    )
    return expr(f"struct({depth} AS depth, {', '.join(index_exprs)})")


def _descend_to_child_cells(
    df: DataFrame, child_cells_df: DataFrame, prefix: str = ""
) -> DataFrame:
    """Replace each row's cell with its child cells, leaving leaf cells unchanged."""
    columns = [prefix + name for name in ("cell", "size", "box")]
    children_df = child_cells_df.selectExpr(
        f"parent AS {columns[0]}", "struct(cell, size, box) AS part"
    )
    replacements = {
        name: coalesce(f"part.{name.removeprefix(prefix)}", name) for name in columns
    }
    return (
        Lookup(children_df, columns[0])
        .attach_to(df, "left")
        .withColumns(replacements)
        .drop("part")
    )


def _neighbouring_cell_pairs(cells_df: DataFrame) -> DataFrame:
    """Return unique pairs (`a`, `b`) of non-empty top-level cells within two steps on each axis."""
    offsets_sql = ", ".join(
        f"array{offset}"
        for offset in product(range(-2, 3), repeat=3)
        if offset > (0, 0, 0)
    )
    neighbour_sql = ", ".join(
        f"cell.{axis} + step[{i}] AS {axis}" for i, axis in enumerate(geo.AXES)
    )
    other_cells_df = cells_df.selectExpr(
        "cell AS other_cell", "size AS other_size", "box AS other_box"
    )
    return (
        cells_df.selectExpr(
            "cell", "size", "box", f"explode(array({offsets_sql})) AS step"
        )
        .selectExpr(
            "cell", "size", "box", f"struct(cell.depth, {neighbour_sql}) AS other_cell"
        )
        .join(other_cells_df, "other_cell")
        .selectExpr("*", "cell AS a", "other_cell AS b")
    )
