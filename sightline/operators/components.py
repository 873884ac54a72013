"""Connected components of nodes linked by shared groups (cameras or locations sharing an object).

Two nodes are linked when they occur in the same group (for cameras: a
tracked object seen by both). Instead of emitting every pair within a group,
each node is linked to the smallest node of every group it is in: a star per
group, with the same components as the full clique and one edge per
membership.

Components are found by label propagation on that edge table. In every round a
node takes the smallest label among itself and its neighbours, offers it to the
node that its old label names as well, and jumps to its label's label. Labels
thus travel along whole chains of labels at once, and the number of rounds grows
with the logarithm of a chain's length. Each round works on tables with one row
per node or edge and checkpoints the labels to the session's shared folder. The
loop ends when a round changes no label; only that count reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.sources import shared_folder

def star_edges(memberships: DataFrame, node: str, group: str) -> DataFrame:
    """Undirected edges ``(src, dst)`` linking each node to the smallest node of each of its groups."""
    pairs = memberships.select(group, node).distinct()
    roots = pairs.groupBy(group).agg(F.min(node).alias("_root"))
    edges = (
        pairs.join(roots, group)
        .where(F.col(node) != F.col("_root"))
        .select(F.col(node).alias("src"), F.col("_root").alias("dst"))
    )
    return edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def lowest_labels(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """``(id, label)``: for each node the smallest node that edges lead to, itself included.

    ``edges`` holds every link in both directions as (src, dst); ``nodes`` holds
    each node once as ``id``.
    """
    shared_folder(edges.sparkSession)
    labels = nodes.select("id", F.col("id").alias("label")).checkpoint()
    moved = 1
    while moved:
        own = labels.select(F.col("id").alias("src"), F.col("label").alias("own"))
        near = labels.select(F.col("id").alias("dst"), F.col("label").alias("near"))
        offers = (
            edges.join(own, "src")
            .join(near, "dst")
            .where(F.col("near") < F.col("own"))
            .select(F.explode(F.array("src", "own")).alias("id"), F.col("near").alias("label"))
        )
        lowest = (
            labels.select("id", "label", F.col("label").alias("old"))
            .unionByName(offers, allowMissingColumns=True)
            .groupBy("id")
            .agg(F.min("label").alias("label"), F.min("old").alias("old"))
        )
        parents = lowest.select(F.col("id").alias("label"), F.col("label").alias("next"))
        jumped = lowest.join(parents, "label").select("id", F.col("next").alias("label"), "old").checkpoint()
        moved = jumped.where(F.col("label") != F.col("old")).count()
        labels = jumped.select("id", "label")
    return labels


def link_components(memberships: DataFrame, node: str, group: str) -> DataFrame:
    """One row per node: ``component_id`` (smallest node in its component) and ``component_size``.

    ``memberships`` holds (group, node) rows without nulls; a node in no shared
    group is a component of its own.
    """
    shared_folder(memberships.sparkSession)
    edges = star_edges(memberships, node, group).checkpoint()
    labels = lowest_labels(edges, memberships.select(F.col(node).alias("id")).distinct())
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("id").alias(node), F.col("label").alias("component_id"), "component_size"
    )
