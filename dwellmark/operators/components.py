"""Connected components of an edge list, using randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellmark.operators.joins import Join, attach
from dwellmark.staging import StagedTable, stage


def connected_components(edges: DataFrame, join: Join = attach) -> DataFrame:
    """Label each ``node`` of the edges (``a``, ``b``) with its ``component``, identified by a representative node.

    Each iteration maps every node to the lowest-hashed of itself and its neighbours, then relabels the edges. On
    average this removes at least a quarter of the nodes regardless of topology, so even long chains converge quickly.
    No step collects a whole component or adjacency list. Edges with a null endpoint and self-loops are ignored.
    Each iteration calls ``join`` three times.
    """
    remaining_edges = stage(edges.select("a", "b").where("a <> b"))
    mappings = []
    for iteration in itertools.count():
        mappings.append(_min_hash_neighbours(remaining_edges.frame, iteration))
        relabelled = remaining_edges.frame
        for side in "ab":
            labels = mappings[-1].select(
                F.col("node").alias(side),
                F.col("component").alias(f"new_{side}"),
                "degree",
            )
            relabelled = join(
                relabelled, labels, [side], "inner", weight="degree"
            ).drop("degree")
        endpoint_exprs = "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
        remaining_edges = stage(
            relabelled.where("new_a <> new_b").selectExpr(*endpoint_exprs).distinct()
        )
        if not remaining_edges.rows:
            break

    # Compose the mappings in reverse order, since the later ones are the smallest.
    components: DataFrame | StagedTable = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = components.select(
            F.col("node").alias("component"), F.col("component").alias("final")
        )
        components = join(mapping.frame, final_labels, ["component"]).selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return (
        components.frame if isinstance(components, StagedTable) else components
    ).select("node", "component")


def _min_hash_neighbours(edges: DataFrame, seed: int) -> StagedTable:
    """Return each ``node`` with its ``degree`` and, as ``component``, the lowest-hashed of itself and its neighbours."""
    min_hash_endpoint = f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b) AS lower"
    endpoints = edges.selectExpr(min_hash_endpoint, "explode(array(a, b)) AS node")
    representative = F.expr(f"min_by(lower, xxhash64({seed}, lower)) AS component")
    return stage(
        endpoints.groupBy("node").agg(representative, F.count("*").alias("degree"))
    )
