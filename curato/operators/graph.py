"""Connected components of nodes that share items, without building node pairs.

Nodes (courses) and items (content ids) form a bipartite graph.  Linking every
two nodes that share an item would emit all pairs within an item's group; an
item held by a third of all courses would then produce a quadratic number of
edges.  Instead labels flow through the items:

    item label  = min label of the nodes holding it      (group by item)
    node label  = min(own label, min label of its items) (group by node)

repeated until no label changes.  Both steps are aggregates with a map-side
partial step, so a hot item costs one row per task, and each round needs one
shuffle per side.  Each round also jumps pointers (a node takes the label of
its label), so chains of labels halve.  Labels only ever fall and there are
finitely many, so the loop ends at the fixed point whatever the graph's shape.

Every round is written to a table in the shared checkpoint folder, which cuts
the lineage: a lost executor recomputes at most one round, and nothing stays
cached.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curato.session import scratch_path

log = logging.getLogger(__name__)


def connected_components(nodes: DataFrame, memberships: DataFrame, node: str = "node",
                         item: str = "item") -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes`` holds one column ``node``; ``memberships`` holds (``node``,
    ``item``) rows linking a node to an item it holds.  Returns
    (``node``, ``component_id``, ``component_size``); an isolated node is its
    own component of size 1.
    """
    spark = nodes.sparkSession
    folder = scratch_path(spark, "components")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    ids = nodes.select(F.col(node).alias("n")).where(F.col("n").isNotNull()).distinct()
    labels = written(ids.select("n", F.col("n").alias("label")), "labels-0")
    edges = written(
        memberships.select(F.col(node).alias("n"), F.col(item).alias("i"))
        .where(F.col("n").isNotNull() & F.col("i").isNotNull()).distinct()
        .join(labels, "n", "left_semi"), "edges")

    rounds, changed = 0, True
    while changed:
        rounds += 1
        item_label = edges.join(labels, "n").groupBy("i").agg(F.min("label").alias("item_label"))
        proposed = edges.join(item_label, "i").groupBy("n").agg(F.min("item_label").alias("proposed"))
        step = labels.join(proposed, "n", "left").select(
            "n", "label", F.least("label", F.coalesce("proposed", "label")).alias("step"))
        # A label names a node of the same component, whose own label is as good.
        jump = labels.select(F.col("n").alias("via"), F.col("label").alias("jump"))
        updated = written(step.join(jump, step["step"] == jump["via"], "left").select(
            "n", "label", F.least("step", F.coalesce("jump", "step")).alias("new_label")), f"labels-{rounds}")
        changed = not updated.where(F.col("new_label") != F.col("label")).isEmpty()
        labels = updated.select("n", F.col("new_label").alias("label"))
    log.info("connected components converged after %d rounds", rounds)

    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("n").alias(node), F.col("label").alias("component_id"), "component_size")
