"""Graph algorithms implemented as joins and aggregations over an edge table, without collecting adjacency lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.operators.joins import lookup_join
from tierflow.session import materialize

_CHECKPOINT_INTERVAL = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` and its ``size`` for each ``node`` linked to another by undirected edges ``(a, b)``.

    A component's ID is its smallest node. Each iteration contracts nodes into a neighbour chosen by a reseeded hash,
    which shrinks a chain about fourfold and any star to one node. This takes a logarithmic number of increasingly
    cheap iterations (based on Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    label_maps: list[DataFrame] = []
    edges = materialize(_normalize_edges(edges))
    while not label_maps or not edges.isEmpty():
        label_map = materialize(_merge_into_neighbours(edges, seed=len(label_maps)))
        label_maps.append(label_map)
        edges = materialize(
            _normalize_edges(
                _relabel_nodes(_relabel_nodes(edges, "a", label_map), "b", label_map)
            )
        )

    labels = label_maps.pop()
    while label_maps:
        labels = _relabel_nodes(label_maps.pop(), "label", labels)
    labels = materialize(labels)
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(labels, components, "label").drop("label")


def with_component(nodes: DataFrame, node: str, edges: DataFrame) -> DataFrame:
    """Add ``component`` and ``size`` to ``nodes``. Each isolated node forms its own component."""
    joined = nodes.join(
        connected_components(edges).withColumnRenamed("node", node), node, "left"
    )
    return joined.withColumns(
        {
            "component": F.coalesce("component", node),
            "size": F.coalesce("size", F.lit(1)),
        }
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _merge_into_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node by following minimum-hash neighbours for three hops and taking the lower-hash of the last two.

    Every hop moves to a different node, so all leaves of a star pass through its centre and end on the same two nodes.
    """

    def hash_node(column: str) -> Column:
        return F.xxhash64(F.lit(seed), column)

    symmetric_edges = edges.select(
        F.stack(F.lit(2), "a", "b", "b", "a").alias("node", "neighbour")
    )
    hops = symmetric_edges.groupBy("node").agg(
        F.min_by("neighbour", hash_node("neighbour")).alias("label")
    )
    endpoints = _relabel_nodes(
        _relabel_nodes(hops, "label", hops).withColumn("next", F.col("label")),
        "next",
        hops,
    )
    min_hash_label = F.when(
        hash_node("next") < hash_node("label"), F.col("next")
    ).otherwise(F.col("label"))
    return endpoints.select("node", min_hash_label.alias("label"))


def _relabel_nodes(rows: DataFrame, column: str, label_map: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its label from ``label_map``, leaving unmatched nodes unchanged."""
    joined = lookup_join(
        rows, label_map.select("node", "label").toDF(column, "_into"), column
    )
    return joined.withColumn(column, F.coalesce("_into", column)).drop("_into")


def page_rank(
    nodes: DataFrame, edges: DataFrame, num_iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` over weighted edges ``(origin, target, weight)``.

    Scores start uniform and sum to 1. Rank that is redistributed uniformly, by teleportation or from dangling nodes, is
    tracked on a virtual null node whose score applies to every node. Each iteration is then a single join and sum, with
    no global aggregate to compute and distribute. ``nodes`` and ``edges`` should be materialized or cheap to recompute.
    """
    num_nodes = nodes.count() or 1
    out_weights = edges.groupBy("origin").agg(F.sum("weight").alias("outflow"))
    virtual_node = F.lit(None).cast(nodes.schema["node"].dataType)
    edge_transitions = lookup_join(edges, out_weights, "origin").select(
        "origin",
        "target",
        (damping * F.col("weight") / F.col("outflow")).alias("share"),
    )
    teleport_transitions = (
        nodes.select(F.col("node").alias("origin"))
        .join(out_weights, "origin", "left")
        .select(
            "origin",
            virtual_node,
            F.when(F.isnull("outflow"), 1.0).otherwise(1 - damping) / num_nodes,
        )
    )
    node_transitions = edge_transitions.union(teleport_transitions)
    virtual_transitions = (
        node_transitions.groupBy("target")
        .agg(F.sum("share").alias("share"))
        .withColumn("origin", virtual_node)
    )
    transitions = materialize(node_transitions.unionByName(virtual_transitions))

    scores = nodes.sparkSession.range(1).select(
        virtual_node.alias("origin"), F.lit(1 / num_nodes).alias("score")
    )
    for iteration in range(1, num_iterations + 1):
        scores = (
            lookup_join(transitions, scores, "origin", "inner", match_nulls=True)
            .groupBy(F.col("target").alias("origin"))
            .agg(F.sum(F.col("share") * F.col("score")).alias("score"))
        )
        if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == num_iterations:
            scores = materialize(scores)

    uniform_score = scores.filter(F.isnull("origin")).select(F.sum("score")).scalar()
    node_scores = nodes.join(scores.withColumnRenamed("origin", "node"), "node", "left")
    return node_scores.withColumn("score", F.zeroifnull("score") + uniform_score)
