"""Connected components by alternating star contractions.

Implements the algorithm from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
The number of edges never grows, and a chain of n nodes converges in about log n iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    least,
    posexplode,
    struct,
    when,
)

from panelspark.operators.scaling import with_group_totals
from panelspark.sources.workspace import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Link every node directly to the smallest node of its component.

    Input and output edges point from a ``node`` to a smaller ``root``. The smallest node of a
    component appears only as a ``root``.
    """
    edges = materialize(edges.select("node", "root"))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    node, root = col("node"), col("root")
    symmetric_edges = array(
        struct(node.alias("centre"), root.alias("other")),
        struct(root.alias("centre"), node.alias("other")),
    )
    neighbours = with_group_totals(
        edges.select(inline(symmetric_edges)), ["centre"], "other", F.min, least="other"
    )
    larger_neighbours = neighbours.filter(col("other") > col("centre"))
    return materialize(
        larger_neighbours.select(
            col("other").alias("node"), least("centre", "least").alias("root")
        )
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its other roots to its smallest root."""
    neighbours = with_group_totals(edges, ["node"], "root", F.min, least="root")
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return neighbours.select(
        source_node.alias("node"), col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a root has no other incoming or outgoing edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("has_root", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("has_root").alias("has_root"), count("*").alias("edges")
    )
    return degrees.filter("has_root = 1 AND edges > 1").isEmpty()
