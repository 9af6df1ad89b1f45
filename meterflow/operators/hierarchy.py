"""Node hierarchy: ancestor closure and subtree totals.

The closure pairs every node with itself and each of its ancestors.  Each step
joins the pairs found so far with themselves, which doubles the distance they
span, until a step adds nothing: the number of steps grows with the logarithm
of the tree's depth.  Steps are written to the shared workspace, so plans stay
short; the driver only sees one count per step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.session import scratch_path


def ancestor_pairs(nodes: DataFrame) -> DataFrame:
    """(node_id, ancestor_id) for every node and each ancestor, self included.

    ``nodes`` has node_id and parent_node_id.  A cycle in the parent links
    stops growing once every pair on it is known (pairs are deduplicated).
    """
    edges = nodes.where(F.col("parent_node_id").isNotNull()).select(
        "node_id", F.col("parent_node_id").alias("ancestor_id")
    )
    spark = nodes.sparkSession
    own = nodes.select("node_id", F.col("node_id").alias("ancestor_id"))
    pairs = own.unionByName(edges).distinct()
    known = -1
    while True:
        path = scratch_path(spark, "ancestors")
        pairs.write.parquet(path)
        pairs = spark.read.schema(pairs.schema).parquet(path)
        count = pairs.count()
        if count == known:
            return pairs
        known = count
        further = pairs.select(F.col("node_id").alias("_via"), F.col("ancestor_id").alias("_top"))
        beyond = pairs.join(further, F.col("ancestor_id") == F.col("_via"))
        pairs = pairs.unionByName(beyond.select("node_id", F.col("_top").alias("ancestor_id"))).distinct()


def subtree_totals(
    own: DataFrame, nodes: DataFrame, measure: str, group: Sequence[str]
) -> DataFrame:
    """Sum ``measure`` over each node's subtree, per ``group`` columns.

    ``own`` has node_id, the group columns and the node's own measure.
    Nodes absent from ``nodes`` count only for themselves.  Returns node_id,
    the group columns, ``total`` and ``n_nodes`` (contributing nodes).
    """
    closure = ancestor_pairs(nodes)
    with_anc = (
        own.join(closure, "node_id", "left")
        .withColumn("ancestor_id", F.coalesce(F.col("ancestor_id"), F.col("node_id")))
        .withColumnRenamed("node_id", "_own_node")
    )
    return with_anc.groupBy(F.col("ancestor_id").alias("node_id"), *group).agg(
        F.sum(measure).alias("total"), F.count_distinct("_own_node").alias("n_nodes")
    )
