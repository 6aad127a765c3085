"""Connected components by randomised contraction.

Each node picks as its leader the node with the lowest hash among itself and its neighbours, and edges are relabelled
to connect the leaders. Each new hash seed shrinks the graph by a constant factor on average, so even a long path takes
a logarithmic number of steps (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).

Each seed is used for two steps. In the first, a high-degree node takes the lowest hash in its neighbourhood, so in the
second all its neighbours merge into it, whereas a new seed would only halve them. Neighbourhoods are only ever
aggregated, so a high-degree node needs no more memory than any other.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import skew_join
from tillhouse.sources.scratch import materialize, materialize_measured


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with its ``component`` (the smallest node ID) and the component's ``size``.

    ``edges`` has two columns, one per endpoint. Direction, duplicate edges and self-loops are ignored.
    """
    graph, edge_count = _materialize_edges(edges)
    if not edge_count:
        return graph.select(
            "node",
            F.col("node").alias("component"),
            F.lit(1).cast("bigint").alias("size"),
        )

    leaders_by_step = []
    while edge_count:
        leaders = materialize(_choose_leaders(graph, seed=len(leaders_by_step) // 2))
        leaders_by_step.append(leaders)
        partly_relabelled = skew_join(graph, leaders, ["node"], "inner").select(
            F.col("neighbour").alias("node"), F.col("leader").alias("moved")
        )
        graph, edge_count = _materialize_edges(
            skew_join(partly_relabelled, leaders, ["node"], "inner").select(
                "moved", "leader"
            )
        )

    # Later steps have fewer nodes, so compose the leader mappings in reverse order.
    labels = leaders_by_step.pop()
    for leaders in reversed(leaders_by_step):
        roots = labels.select(
            F.col("node").alias("leader"), F.col("leader").alias("final")
        )
        labels = skew_join(leaders, roots, ["leader"]).select(
            "node", F.coalesce("final", "leader").alias("leader")
        )
    labels = materialize(labels)
    components = labels.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return skew_join(labels, components, ["leader"], "inner").drop("leader")


def _materialize_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Materialize and count the deduplicated undirected edges, excluding self-loops."""
    src, dst = edges.columns
    canonical_edges = edges.filter(F.col(src) != F.col(dst)).select(
        F.least(src, dst).alias("node"), F.greatest(src, dst).alias("neighbour")
    )
    return materialize_measured(canonical_edges.distinct(), F.count("*"))


def _choose_leaders(graph: DataFrame, seed: int) -> DataFrame:
    def hash_node(name: str) -> Column:
        return F.xxhash64(F.lit(seed), name)

    min_hash_node = F.when(
        hash_node("node") <= hash_node("neighbour"), F.col("node")
    ).otherwise(F.col("neighbour"))
    candidates = graph.select(
        min_hash_node.alias("offer"),
        F.explode(F.array("node", "neighbour")).alias("end"),
    )
    return candidates.groupBy(F.col("end").alias("node")).agg(
        F.min_by("offer", hash_node("offer")).alias("leader")
    )
