"""Connected components by randomised contraction.

Each iteration assigns the nodes new random ranks and merges every node into a low-ranked node
within two hops. This removes a constant fraction of the nodes regardless of topology, so a path
graph takes O(log n) iterations, each over fewer edges, and a star graph takes one.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, struct

from carelake.operators.skew import Lookup
from carelake.sources.scratch import checkpoint


def with_connected_component(
    df: DataFrame, node_col: str, edges_df: DataFrame
) -> DataFrame:
    """Add a `component` ID shared by rows whose nodes are connected by a path of edges (a, b).

    The ID is one of the component's nodes. An isolated node forms its own component.
    """
    mappings = []
    edges_df = checkpoint(_normalize_edges(edges_df))
    while not edges_df.isEmpty():
        mapping = Lookup(_contract_neighbours(edges_df, seed=len(mappings)), "node")
        mappings.append(mapping)
        edges_df = checkpoint(
            _normalize_edges(
                _relabel_nodes(_relabel_nodes(edges_df, "a", mapping), "b", mapping)
            )
        )
    labelled_df = df.withColumn("component", col(node_col))
    if not mappings:
        return labelled_df
    final_mapping = mappings.pop()
    for mapping in reversed(mappings):
        final_mapping = Lookup(
            _relabel_nodes(mapping.rows, "merged_into", final_mapping), "node"
        )
    return _relabel_nodes(labelled_df, "component", final_mapping)


def _contract_neighbours(edges_df: DataFrame, seed: int) -> DataFrame:
    """Map each node to its min-rank neighbour or, if lower, that node's own min-rank neighbour."""
    min_neighbours = Lookup(
        edges_df.selectExpr("stack(2, a, b, b, a) AS (origin, node)")
        .groupBy("origin")
        .agg(expr(f"min(struct(xxhash64({seed}, node) AS turn, node))").alias("first")),
        "origin",
    )
    one_hop_df = min_neighbours.rows.selectExpr(
        "origin AS node", "first AS near", "first.node AS origin"
    )
    two_hop_df = min_neighbours.attach_to(one_hop_df)
    return two_hop_df.selectExpr("node", "least(near, first).node AS merged_into")


def _relabel_nodes(df: DataFrame, column: str, mapping: Lookup) -> DataFrame:
    """Replace each node in `column` with the node it was merged into, if any."""
    packed_df = df.select(struct("*").alias("row"), col(column).alias("node"))
    return (
        mapping.attach_to(packed_df, "left")
        .select(
            col("row").withField(column, coalesce("merged_into", "node")).alias("row")
        )
        .select("row.*")
    )


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    return (
        edges_df.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
