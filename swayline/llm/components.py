"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swayline.llm.tables import checkpoint_table
from swayline.operators.lookup import LookupTable


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each `node` in the edge list (a, b) to `root`, the smallest node in its component.

    Roots have no row of their own. Neighbours are only aggregated, never collected, so nodes can
    have any degree. Long chains converge in a logarithmic number of iterations.
    """
    edges = checkpoint_table(_canonicalize_edges(input_edges))
    while True:
        neighbour_stats = LookupTable(_aggregate_neighbours(edges), ["root"])
        if neighbour_stats.table.filter("parents > 0 AND neighbours > 1").isEmpty():
            return edges
        large_star_edges = checkpoint_table(
            neighbour_stats.join(edges).select("node", F.col("least").alias("root"))
        )
        min_roots = LookupTable(
            large_star_edges.groupBy("node").agg(F.min("root").alias("least")), ["node"]
        )
        small_star_edges = (
            min_roots.join(large_star_edges)
            .select("root", "least")
            .union(min_roots.table)
        )
        edges = checkpoint_table(_canonicalize_edges(small_star_edges))


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    pairs = edges.toDF("a", "b").filter("a != b")
    endpoints = F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    return pairs.select(*endpoints).distinct()


def _aggregate_neighbours(edges: DataFrame) -> DataFrame:
    """Compute neighbour statistics for each node, keyed by `root`.

    `least` is the minimum of the node and its neighbours, `parents` counts its smaller neighbours,
    and `neighbours` is its degree.
    """
    larger_endpoints = edges.select("node", "root", F.lit(1))
    smaller_endpoints = edges.select("root", "root", F.lit(0))
    endpoints = larger_endpoints.union(smaller_endpoints).toDF(
        "root", "least", "parents"
    )
    return endpoints.groupBy("root").agg(
        F.min("least").alias("least"),
        F.sum("parents").alias("parents"),
        F.count("*").alias("neighbours"),
    )
