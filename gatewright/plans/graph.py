"""Graph algorithms as iterative joins. Each step is materialized to truncate lineage and keep retries cheap."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewright.plans.joins import lookup
from gatewright.plans.staging import materialize
from gatewright.sources.files import new_scratch_path


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected ``(node, neighbour)`` edges with the minimum node in its component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). The edge count never grows, and paths shrink geometrically until each component
    is a star rooted at its minimum node.
    """
    high = F.greatest("node", "neighbour")
    low = F.least("node", "neighbour")
    edges = materialize(
        edges.filter(high != low)
        .select(high.alias("high"), low.alias("low"))
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    roots = edges.select(
        F.col("low").alias("node"), F.col("low").alias("component")
    ).distinct()
    return roots.union(edges.select("high", "low"))


def find_nearest_sources(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Run a breadth-first search from the ``(node, source)`` seeds, which are one hop from their source.

    ``edges`` are distinct ``(node, via)`` rows: nodes with the same ``via`` are one hop apart. Returns each
    reachable ``node`` with its minimum ``hops`` and the minimum ``source`` at that distance.
    """
    scratch_path = new_scratch_path(edges.sparkSession)
    hops = 1
    previous_frontier = frontier = materialize(
        _min_source_by_key(seeds, "node"), f"{scratch_path}/hops={hops}"
    )
    while not frontier.isEmpty():
        via_sources = _min_source_by_key(
            lookup(edges, frontier, "node", "via", "inner"), "via"
        )
        neighbours = _min_source_by_key(
            lookup(edges, via_sources, "via", "node", "inner"), "node"
        )
        # Edges are undirected, so any visited neighbour is in one of the last two frontiers.
        unvisited = neighbours.join(
            frontier.union(previous_frontier), "node", "left_anti"
        )
        hops += 1
        previous_frontier = frontier
        frontier = materialize(unvisited, f"{scratch_path}/hops={hops}")
    return edges.sparkSession.read.schema(
        frontier.withColumn("hops", F.lit(hops)).schema
    ).parquet(scratch_path)


def _min_source_by_key(rows: DataFrame, key: str) -> DataFrame:
    return rows.groupBy(key).agg(F.min("source").alias("source"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup(edges, min_neighbours, "low", "high").select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    child_node = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        lookup(edges, _min_neighbours(edges), "high", "low", "inner")
        .select(child_node.alias("high"), F.col("lowest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("has_lower"), F.count("*").alias("degree")
    )
    return degrees.filter((F.col("has_lower") == 1) & (F.col("degree") > 1)).isEmpty()
