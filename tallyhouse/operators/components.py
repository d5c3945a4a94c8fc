"""Connected components by iterative graph contraction.

In each iteration, a task finds the local components (pieces) of its edges and labels each with one
of its nodes. Edges between pieces form the next, smaller graph. Labels are chosen in a new
pseudo-random order each time, so even a long chain shrinks by a constant factor per
iteration (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from functools import partial
from itertools import count

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators import pieces
from tallyhouse.operators.joins import lookup, materialise_with_stats
from tallyhouse.session import materialise

# Pickle the module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(pieces)


def connected_components(edges: DataFrame, edges_at_once: int = 1_000_000) -> DataFrame:
    """Return each ``node`` with its ``component``, labelled by an arbitrary member node.

    Args:
        edges: Two non-null columns of the same type. Use a self-loop to include an isolated node.
        edges_at_once: Number of edges a task holds in memory at a time.
    """
    node_type = edges.schema[0].dataType.simpleString()
    piece_schema = f"node {node_type}, piece {node_type}, is_home boolean"
    label_mappings = []
    for seed in count():
        # A node has one piece per batch it appears in, so the set is small even at high degree.
        nodes = materialise(
            _build_sorted_adjacency(edges, seed)
            .mapInArrow(
                partial(pieces.find_pieces, edges_at_once=edges_at_once), piece_schema
            )
            .groupBy("node")
            .agg(
                F.min(F.when(F.col("is_home"), F.col("piece"))).alias("component"),
                F.collect_set("piece").alias("pieces"),
            )
        )
        label_mappings.append(nodes.select("node", "component"))
        contracted_edges = nodes.select("component", F.explode("pieces").alias("piece"))
        edges = contracted_edges.filter(F.col("component") != F.col("piece"))
        if edges.isEmpty():
            break

    resolved = label_mappings.pop()
    for nodes in reversed(label_mappings):
        joined = lookup(
            nodes,
            materialise_with_stats(resolved.toDF("component", "merged")),
            "component",
            "left",
        )
        resolved = joined.select(
            "node", F.coalesce("merged", "component").alias("component")
        )
    return resolved


def _build_sorted_adjacency(edges: DataFrame, seed: int) -> DataFrame:
    """Return a sorted edge list with each edge in both directions.

    Sorting co-locates a node's edges while spreading those of a high-degree node across tasks. It
    also makes task retries deterministic: they produce the same batches and so the same labels.
    """
    endpoints = F.array(*edges.columns)
    directed = edges.select(
        F.explode(F.array(endpoints, F.reverse(endpoints))).alias("ends")
    )
    return (
        directed.select(
            F.col("ends")[0].alias("source"), F.col("ends")[1].alias("target")
        )
        .distinct()
        .orderBy("source", "target")
        .withColumns(
            {f"{col}_lot": F.xxhash64(col, F.lit(seed)) for col in ("source", "target")}
        )
    )
