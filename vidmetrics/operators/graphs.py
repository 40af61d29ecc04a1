"""Connected components and PageRank as iterative joins, checkpointed after every iteration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidmetrics.operators.joins import lookup_join
from vidmetrics.scratch import materialize, materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected `source`-`target` edges with the minimum node of its `component`.

    The minimum node of each component is omitted from the output. This is the alternating large-star and
    small-star algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge
    count never grows, and a chain of n nodes converges in about log n iterations.
    """
    parent_edges = edges.filter(F.col("source") != F.col("target")).select(
        F.greatest("source", "target").alias("node"),
        F.least("source", "target").alias("parent"),
    )
    parent_edges = materialize(parent_edges.distinct())
    while True:
        neighbourhoods, metrics = materialize_with_metrics(
            _summarize_neighbourhoods(parent_edges), unsettled=F.count_if("unsettled")
        )
        if not metrics["unsettled"]:
            return parent_edges.withColumnRenamed("parent", "component")
        parent_edges = materialize(
            _small_star(_large_star(parent_edges, neighbourhoods))
        )


def _summarize_neighbourhoods(parent_edges: DataFrame) -> DataFrame:
    """Return the minimum of each node and its neighbours, flagging nodes that violate the star shape as `unsettled`."""
    endpoints = parent_edges.select("node", "parent").unionByName(
        parent_edges.select(F.col("parent").alias("node")), allowMissingColumns=True
    )
    return endpoints.groupBy("node").agg(
        F.coalesce(F.min("parent"), "node").alias("smallest"),
        ((F.count("parent") > 0) & (F.count("*") > 1)).alias("unsettled"),
    )


def _large_star(parent_edges: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = neighbourhoods.select(F.col("node").alias("parent"), "smallest")
    return (
        lookup_join(parent_edges, min_neighbours, ["parent"])
        .select("node", F.col("smallest").alias("parent"))
        .distinct()
    )


def _small_star(parent_edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = parent_edges.groupBy("node").agg(F.min("parent").alias("smallest"))
    child = F.when(F.col("parent") == F.col("smallest"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined = lookup_join(parent_edges, min_neighbours, ["node"])
    return joined.select(
        child.alias("node"), F.col("smallest").alias("parent")
    ).distinct()


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Add the weighted PageRank `score` of each `node`, given `source`-`target` edges with a `weight`.

    Each score is a uniform base term plus the contributions from incoming edges. Scores sum to 1, so the
    base term, which covers teleportation and dangling nodes, can be derived from the total contribution.
    The iterations therefore only need to track nodes with incoming edges.
    """
    nodes, node_metrics = materialize_with_metrics(nodes, nodes=F.count("*"))
    node_count = max(node_metrics["nodes"], 1)
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    damped_weight = (damping * F.col("weight") / F.col("outgoing")).alias("share")
    transitions = materialize(
        lookup_join(edges, out_weights, ["source"]).select(
            F.col("source").alias("node"), "target", damped_weight
        )
    )

    contributions = nodes.select("node", F.lit(0.0).alias("received")).filter(
        F.lit(False)
    )
    score = F.lit(1 / node_count)
    for _ in range(iterations):
        messages = lookup_join(transitions, contributions, ["node"], "left")
        aggregated = messages.groupBy(F.col("target").alias("node")).agg(
            F.sum(score * F.col("share")).alias("received")
        )
        contributions, metrics = materialize_with_metrics(
            aggregated, total=F.coalesce(F.sum("received"), F.lit(0.0))
        )
        score = (1 - metrics["total"]) / node_count + F.coalesce("received", F.lit(0.0))
    return nodes.join(contributions, "node", "left").select(
        *nodes.columns, score.alias("score")
    )
