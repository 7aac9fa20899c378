"""Connected components of an edge list by minimum-label propagation.

Every node starts with its own id as label; each round a node takes the
smallest label among itself and its neighbours, and labels are then
short-cut through the labels of their labels (pointer jumping), which cuts
the number of rounds on long chains. Each round is a join and a grouped
minimum; the labels are checkpointed to the shared checkpoint folder so the
lineage stays short and a lost executor only repeats the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tejado.session import checkpoint_dir


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``edges(src, dst)`` -> ``(node, component)``; component = smallest node id.

    Runs until no label changes, however long the chains are."""
    checkpoint_dir(spark)
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.where(F.col("src") != F.col("dst")).distinct().checkpoint()
    labels = both.select(F.col("src").alias("node")).distinct().withColumn("component", F.col("node")).checkpoint()
    while True:
        offered = both.join(labels, both["src"] == labels["node"]).select(F.col("dst").alias("node"), "component")
        held = labels.withColumn("before", F.col("component")).unionByName(offered, allowMissingColumns=True)
        hooked = held.groupBy("node").agg(F.min("component").alias("component"), F.max("before").alias("before")).checkpoint()
        parent = hooked.select(F.col("node").alias("p_node"), F.col("component").alias("p_component"))
        jumped = (
            hooked.join(parent, hooked["component"] == parent["p_node"], "left")
            .select("node", F.least("component", F.coalesce("p_component", "component")).alias("component"), "before")
        ).checkpoint()
        labels = jumped.drop("before")
        if jumped.where("component != before").isEmpty():
            return labels
