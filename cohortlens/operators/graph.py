"""Connected components by contraction.

Each round moves every node to the neighbour (or itself) that comes first in
a random order, then keeps only the links between what is left. The link
table shrinks by a constant factor a round whatever the graph's shape, so a
long chain takes about as many rounds as the logarithm of its length, and
the loop ends when no link is left. A node with many links costs one grouped
aggregate, combined map-side. Every round is checkpointed: lineage stays one
round long and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.session import checkpoint_root

# Tasks that share the nodes of one component when its label is handed out.
SPREAD = 16


def hand_out(nodes: DataFrame, labels: DataFrame, node: str, group: str) -> DataFrame:
    """Left join of ``nodes`` with the ``labels`` of their ``group``.

    One group may hold a large part of all nodes, so they meet its label in
    several tasks. Labels are one row per group, far fewer than nodes.
    """
    copies = labels.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    part = F.pmod(F.xxhash64(node), F.lit(SPREAD)).cast("int")
    return nodes.withColumn("part", part).join(copies, [group, "part"], "left").drop("part")


def link_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Label the nodes of undirected ``links`` (a, b): columns ``node``, ``component``.

    The component is the least node reachable. Nodes appear once; links from
    a node to itself count as nodes only, links with a null end are ignored.
    """
    return sized_components(links, a, b).select("node", "component")


def sized_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """As ``link_components``, with ``size``, the number of nodes in the component."""
    checkpoint_root(links.sparkSession)
    ends = links.select(F.col(a).alias("a"), F.col(b).alias("b")).dropna().distinct().checkpoint()
    nodes = ends.select(F.col("a").alias("node")).union(ends.select(F.col("b").alias("node"))).distinct()
    left = ends.filter("a != b")
    moves: list[DataFrame] = []
    while not left.isEmpty():
        # The same order serves two rounds: the first turns a star around its
        # best leaf, the second folds it up.
        seed = F.lit(len(moves) // 2)
        first = F.min(F.struct(F.xxhash64("v", seed).alias("rank"), F.col("v").alias("node")))
        both = left.union(left.select("b", "a")).toDF("u", "v")
        best = both.groupBy("u").agg(first.alias("best"))
        own = F.struct(F.xxhash64("u", seed).alias("rank"), F.col("u").alias("node"))
        move = best.select("u", F.least("best", own)["node"].alias("to")).checkpoint()
        left = (
            left.join(move.toDF("a", "to_a"), "a")
            .join(move.toDF("b", "to_b"), "b")
            .filter("to_a != to_b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
            .distinct()
            .checkpoint()
        )
        moves.append(move)
    if not moves:
        return nodes.select("node", F.col("node").alias("component"), F.lit(1).cast("long").alias("size"))
    roots = moves[-1]
    for move in reversed(moves[:-1]):
        later = roots.toDF("to", "root")
        roots = hand_out(move, later, "u", "to").select("u", F.coalesce("root", "to").alias("to"))
    labelled = nodes.join(roots.toDF("node", "root"), "node", "left").withColumn("root", F.coalesce("root", "node")).checkpoint()
    least = labelled.groupBy("root").agg(F.min("node").alias("component"), F.count(F.lit(1)).alias("size"))
    return hand_out(labelled, least, "node", "root").select("node", "component", "size")


def connected_components(edges: DataFrame, node: str, hub: str) -> DataFrame:
    """Label each node with the least node id of its component: columns ``node``, ``component``.

    Nodes (e.g. defendants) link through shared hubs (e.g. court cases), one
    row of ``edges`` each. The graph is never expanded into node-to-node
    pairs: every node links to the least node of each of its hubs. A node
    sharing no hub with another is its own component.
    """
    checkpoint_root(edges.sparkSession)
    links = edges.select(F.col(node).alias("n"), F.col(hub).alias("h")).distinct().checkpoint()
    # A hub with a single node links nothing; most hubs are such.
    least = links.groupBy("h").agg(F.min("n").alias("least"), F.max("n").alias("most")).filter("least != most")
    shared = links.join(least, "h").select("n", "least").filter("n != least")
    labels = link_components(shared, "n", "least")
    return (
        links.select(F.col("n").alias("node"))
        .distinct()
        .join(labels, "node", "left")
        .select(F.col("node").alias(node), F.coalesce("component", "node").alias("component"))
    )


def codefendant_groups(prepared: DataFrame) -> DataFrame:
    """Defendants linked through shared cases, transitively: Defendant_ID, group_id, group_size.

    Only defendants linked to at least one other appear. Placeholder
    identities are ordinary nodes.
    """
    edges = prepared.filter(F.col("CaseNumber").isNotNull()).select("Defendant_ID", "CaseNumber")
    comps = connected_components(edges, "Defendant_ID", "CaseNumber")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (
        comps.join(sizes, "component")
        .filter(F.col("group_size") > 1)
        .select("Defendant_ID", F.col("component").alias("group_id"), "group_size")
    )
