"""Iterative graph algorithms as DataFrame jobs.

Graphs are never expanded into all pairs of a group. A group of nodes that
are mutually linked (drivers of one race, teammates of one car) is stored as
memberships (node, group) or as a star (every member linked to the group's
smallest member), both linear in the group size. Each iteration is a few
joins and aggregations; its result is checkpointed to the session's
checkpoint folder, which cuts the lineage so a lost executor only recomputes
the last iteration and the plan does not grow with the iteration count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def star_edges(memberships: DataFrame, node: str, group: str) -> DataFrame:
    """Edges (src, dst) linking every member of a group to the group's smallest member.

    Connectivity equals that of the complete graph on each group, with one
    edge per member instead of one per pair. Both directions are returned.
    """
    anchors = memberships.groupBy(group).agg(F.min(node).alias("_anchor"))
    star = memberships.join(anchors, group).select(
        F.col(node).alias("src"), F.col("_anchor").alias("dst")
    ).where(F.col("src") != F.col("dst"))
    reverse = star.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return star.unionByName(reverse).distinct()


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every vertex with the smallest vertex id of its component.

    ``vertices`` has column ``id``; ``edges`` has ``src`` and ``dst`` (both
    directions present). Each round takes the smallest label among a vertex
    and its neighbours, then jumps each label to its own label (pointer
    jumping), which roughly halves the remaining rounds. Labels only fall, so the
    loop ends; it does when no label changes.
    """
    edges = edges.checkpoint()
    labels = vertices.select("id", F.col("id").alias("label")).distinct().checkpoint()
    while True:
        offered = (
            edges.join(labels, edges.src == labels.id)
            .groupBy(F.col("dst").alias("id"))
            .agg(F.min("label").alias("offer"))
        )
        lowered = labels.join(offered, "id", "left").select(
            "id", F.col("label").alias("old"),
            F.least("label", F.coalesce("offer", "label")).alias("label"),
        )
        parents = lowered.select(F.col("id").alias("label"), F.col("label").alias("parent"))
        # Each round keeps the label it started from, so the convergence test is
        # a filter on the checkpointed result rather than another join.
        jumped = lowered.join(parents, "label", "left").select(
            "id", "old", F.least("label", F.coalesce("parent", "label")).alias("label")
        ).checkpoint()
        labels = jumped.select("id", "label")
        if jumped.where(F.col("label") < F.col("old")).limit(1).count() == 0:
            break
    return labels.select(F.col("id"), F.col("label").alias("component"))


def bipartite_hops(memberships: DataFrame, node: str, group: str, source) -> DataFrame:
    """Fewest shared groups linking each reachable node to ``source``.

    Two nodes are adjacent when they share a group. Breadth-first search
    alternates between the groups of the frontier and their members, never
    forming node pairs. Returns (``node``, hops); empty if ``source`` is in no
    group.
    """
    members = memberships.select(node, group).distinct().checkpoint()
    frontier = members.where(F.col(node) == F.lit(source)).select(node).distinct()
    visited = frontier.select(node, F.lit(0).alias("hops")).checkpoint()
    seen_groups = members.select(group).limit(0).checkpoint()
    frontier = visited.select(node)
    hop = 0
    while True:
        groups = (
            members.join(frontier, node, "left_semi")
            .select(group)
            .distinct()
            .join(seen_groups, group, "left_anti")
            .checkpoint()
        )
        if groups.limit(1).count() == 0:
            break
        seen_groups = seen_groups.unionByName(groups).checkpoint()
        hop += 1
        reached = (
            members.join(groups, group, "left_semi")
            .select(node)
            .distinct()
            .join(visited, node, "left_anti")
            .checkpoint()
        )
        if reached.limit(1).count() == 0:
            break
        visited = visited.unionByName(reached.select(node, F.lit(hop).alias("hops"))).checkpoint()
        frontier = reached
    return visited
