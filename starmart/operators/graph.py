"""Connected components over shared attributes, as iterated DataFrame aggregates.

Nodes (say, record ids) belong to groups (say, admission numbers); two nodes
sharing a group are linked, and links are followed transitively. Rather than
emit every pair of nodes inside a group (quadratic in a hot group), each
round sends the smallest label of every group to its members and keeps, per
node, the smallest label seen; the node its label names (the root of its
tree) is hooked to that label too, so whole trees merge at once. All of
these are partial aggregates, so a group holding a third of all rows is
combined map-side. Each round then shortcuts: a node also takes the label of
the node its label names, which halves label chains. Hooking roots plus
shortcutting (as in Shiloach-Vishkin) needs a number of rounds that grows
with the logarithm of a component's size, not with its diameter. Labels
converge to the smallest node id of each component. Every round is written as a Parquet table under the shared
checkpoint folder and read back: that cuts the lineage (and the plan
constraints that would otherwise pile up round after round), and survives
executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import materialise


class NoConvergence(RuntimeError):
    """Raised when labels still change after the allowed number of rounds."""


def connected_components(
    nodes: DataFrame, memberships: DataFrame, max_rounds: int = 200
) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes`` has one column ``node``; ``memberships`` has ``node`` and
    ``group``. Returns ``(node, component)``; a node in no group is its own
    component.
    """
    linked = linked_components(memberships, max_rounds)
    return nodes.select("node").distinct().join(linked, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def linked_components(memberships: DataFrame, max_rounds: int = 200) -> DataFrame:
    """``(node, component)`` of the nodes that share a group with another node.

    Groups of a single node link nothing, so they are left out of all rounds.
    """
    first, last = F.min("node").alias("_first"), F.max("node").alias("_last")
    shared = materialise(memberships.groupBy("group").agg(first, last).where("_first < _last").select("group"), "shared_groups")
    edges = materialise(memberships.select("node", "group").join(shared, "group", "left_semi").distinct(), "edges")
    labels = edges.select("node").distinct().select("node", F.col("node").alias("component"))
    for round_no in range(1, max_rounds + 1):
        # Each node's current label, and the smallest label inside each group it belongs to.
        with_labels = edges.join(labels, "node")
        # Written out first: a join can split a hot group only if neither side is an aggregate on the key.
        group_min = materialise(with_labels.groupBy("group").agg(F.min("component").alias("_group_min")), "group_minima")
        offers = with_labels.join(group_min, "group")
        # A node takes the smallest label of its groups; its label's node (the root of its tree) is
        # hooked to it as well, so whole trees merge in one round.
        to_node = offers.groupBy("node").agg(F.min("_group_min").alias("_offer"))
        to_root = offers.groupBy(F.col("component").alias("node")).agg(F.min("_group_min").alias("_offer"))
        offered = to_node.unionByName(to_root).groupBy("node").agg(F.min("_offer").alias("_offer"))
        hooked = labels.join(offered, "node", "left").select(
            "node",
            F.col("component").alias("_old"),
            F.least("component", F.coalesce("_offer", "component")).alias("component"),
        )
        # Shortcut: the label of my label is in my component too.
        parents = hooked.select(F.col("node").alias("component"), F.col("component").alias("_grand"))
        updated = (
            hooked.join(parents, "component", "left")
            .select("node", F.least("component", F.coalesce("_grand", "component")).alias("component"), "_old")
            .select("node", "component", (F.col("component") < F.col("_old")).alias("_changed"))
        )
        updated = materialise(updated, f"labels_{round_no}")
        changed = updated.where(F.col("_changed")).limit(1).count()
        labels = updated.drop("_changed")
        if changed == 0:
            return labels
    raise NoConvergence(f"components still changing after {max_rounds} rounds")


def component_sizes(labels: DataFrame) -> DataFrame:
    """``(node, component, size)``: the size is counted per component, then joined back."""
    sizes = materialise(labels.groupBy("component").agg(F.count(F.lit(1)).alias("size")), "component_sizes")
    return labels.join(sizes, "component")
