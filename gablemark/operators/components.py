"""Connected components of a graph represented as a DataFrame of edges."""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gablemark.operators.joins import join_lookup
from gablemark.storage.scratch import materialize, scratch_owned_by


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each `node` to `root`, the minimum node in its component. Root nodes have no row of their own.

    `input_edges` has two node columns. This alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014). They roughly halve path lengths per iteration, never add
    edges, and need only each node's minimum neighbour, so the cost of a high-degree node is linear in its degree.
    """
    src, dst = input_edges.columns
    edges = input_edges.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    edges = edges.filter("high != low").distinct()
    previous_scratch = ExitStack()
    while True:
        with previous_scratch, scratch_owned_by(current_scratch := ExitStack()):
            edges = materialize(edges)
        if _is_all_stars(edges):
            break
        edges = _small_star(_large_star(edges))
        previous_scratch = current_scratch
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _min_neighbours(edges: DataFrame, key: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(key)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller."""
    joined_df = join_lookup(edges, _min_neighbours(edges, "low"), ["low"])
    return joined_df.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    return (
        join_lookup(edges, _min_neighbours(edges, "high"), ["high"])
        .select(
            F.explode(F.array("high", "low")).alias("high"), F.col("least").alias("low")
        )
        .filter("high != low")
        .distinct()
    )


def _is_all_stars(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    node_status = endpoints.groupBy("node").agg(
        ((F.count("*") > 1) & (F.max("is_high") == 1)).alias("unsettled")
    )
    return node_status.filter("unsettled").isEmpty()
