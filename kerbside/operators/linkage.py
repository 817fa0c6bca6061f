"""Connected components over records that share keys.

Records and keys form a bipartite graph: a record links to each of its keys,
and two records sharing a key belong together, transitively.  Each record's
label starts as its own id; every round a key takes the smallest label of its
records, each record the smallest label of its keys, and then the label of
its label (pointer jumping, which halves the distance to a component's
smallest id, so long chains need logarithmically many rounds).  Rounds
repeat until no label changes.  Labels are
checkpointed to the session's shared checkpoint folder every round, so the
plan does not grow with the number of rounds and a lost executor recomputes
one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.session import checkpoint_dir


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """``(node, component_id, component_size)`` for every node.

    ``nodes`` holds ``node`` (distinct ids, ordered type); ``edges`` holds
    ``(node, key)`` pairs.  ``component_id`` is the smallest node id in the
    component.  Nodes with no edges are singletons.
    """
    spark = nodes.sparkSession
    checkpoint_dir(spark)
    edges = edges.select(F.col(node).alias("n"), F.col(key).alias("k")).where(F.col("k").isNotNull()).distinct()
    edges = edges.checkpoint()
    labels = nodes.select(F.col(node).alias("n"), F.col(node).alias("label")).checkpoint()
    while True:
        key_min = edges.join(labels, "n").groupBy("k").agg(F.min("label").alias("kmin"))
        offered = edges.join(key_min, "k").groupBy("n").agg(F.min("kmin").alias("offer"))
        offered_labels = labels.join(offered, "n", "left").select(
            "n", F.col("label").alias("_old"), F.least("label", F.coalesce("offer", "label")).alias("label"))
        parents = offered_labels.select(F.col("n").alias("_parent"), F.col("label").alias("_grand"))
        updated = (offered_labels.join(parents, offered_labels["label"] == parents["_parent"], "left")
                   .select("n", F.least("label", F.coalesce("_grand", "label")).alias("label"), "_old")
                   .withColumn("_changed", F.col("label") < F.col("_old"))
                   .drop("_old")
                   .checkpoint())
        changed = updated.where(F.col("_changed")).limit(1).count()
        labels = updated.drop("_changed")
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return (labels.join(sizes, "label")
                  .select(F.col("n").alias(node), F.col("label").alias("component_id"), "component_size"))
