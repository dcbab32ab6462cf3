"""Distributed connected components for graphs of any size and shape.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): large-star and small-star
steps alternate until every component is a star around its minimum node. The number of iterations grows
logarithmically with the longest chain, and the number of edges never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from orderloom.operators.inspection import RowCountObserver
from orderloom.operators.skew import HotKeys, with_group_aggregates
from orderloom.sources.markers import resolve_hadoop_path
from orderloom.sources.tables import Table, write_table
from orderloom.workspace import new_scratch_path


def _symmetrise_edges(edges_df: DataFrame) -> DataFrame:
    forward_edge = struct("node", "other")
    reverse_edge = struct(col("other").alias("node"), col("node").alias("other"))
    return edges_df.select(inline(array(forward_edge, reverse_edge)))


def _materialise_edges(edges_df: DataFrame) -> tuple[Table, int, bool]:
    """Write the distinct edges to a new table; return the table, the edge count and whether any edge changed.

    A table is used instead of a checkpoint because it also resets Spark's size estimates, which
    otherwise multiply with every iteration.
    """
    observer = RowCountObserver(
        edges_df.groupBy("node", "other").agg(F.max("moved").alias("moved")),
        moved=count_if("moved"),
    )
    edge_table = write_table(
        observer.rows.drop("moved"), new_scratch_path(edges_df.sparkSession, "edges")
    )
    return edge_table, observer.count(), observer.measured["moved"] > 0


def _rewire_edges(edges_df: DataFrame, edge_count: int) -> DataFrame:
    """Run one large-star/small-star iteration over edges directed from a larger ``node`` to a smaller ``other``."""
    node = col("node")
    other = col("other")
    min_neighbour = col("least")
    neighbours_df = _symmetrise_edges(edges_df)
    # A node's outgoing edges after large-star never exceed its current degree, so both steps share the hot keys.
    hot_keys = HotKeys.by_share(neighbours_df, ["node"], 2 * edge_count)

    # Large-star: connect each node's larger neighbours to the minimum of the node and its neighbours.
    large_star_df = with_group_aggregates(
        neighbours_df, hot_keys, least=F.min(other)
    ).filter(other > node)
    large_star_df = large_star_df.select(
        other.alias("node"),
        least(node, min_neighbour).alias("other"),
        (min_neighbour < node).alias("moved"),
    )

    # Small-star: connect each node's smaller neighbours to their minimum, and keep only its own edge to that minimum.
    small_star_df = with_group_aggregates(large_star_df, hot_keys, least=F.min(other))
    is_min_edge = other == min_neighbour
    return small_star_df.select(
        when(is_min_edge, node).otherwise(other).alias("node"),
        min_neighbour.alias("other"),
        (col("moved") | ~is_min_edge).alias("moved"),
    )


def find_connected_components(edge_list_df: DataFrame) -> DataFrame:
    """Return each ``node`` of a two-column edge list with its ``root``, the minimum node in its component.

    Root nodes are omitted. Each iteration deletes the previous iteration's table, so the shared scratch
    directory never holds more than two.
    """
    endpoints = [col(name) for name in edge_list_df.columns]
    edges_df = edge_list_df.filter(endpoints[0] != endpoints[1]).select(
        greatest(*endpoints).alias("node"),
        least(*endpoints).alias("other"),
        lit(True).alias("moved"),
    )
    edge_table, edge_count, changed = _materialise_edges(edges_df)
    while changed:
        fs, previous_path = resolve_hadoop_path(
            edge_list_df.sparkSession, edge_table.path
        )
        edge_table, edge_count, changed = _materialise_edges(
            _rewire_edges(edge_table.read(), edge_count)
        )
        fs.delete(previous_path, True)
    return edge_table.read().toDF("node", "root")
