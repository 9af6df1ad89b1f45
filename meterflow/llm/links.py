"""Connected components of a link table, computed in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.staging import keep


def components(links: DataFrame) -> DataFrame:
    """Label every linked id with the smallest id that it is connected to.

    ``links`` has two id columns ``a`` and ``b``; the result has ``id`` and
    ``root``, without the roots themselves.  Each round hangs every id's
    larger neighbours, and then its smaller ones, below its smallest
    neighbour.  The number of links never grows, and long chains fold up in
    about as many rounds as their length has binary digits.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    edges = keep(edges.where("u > v").distinct(), "links")
    while True:
        # Above: every neighbour larger than u moves to u's smallest neighbour.
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        above = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        above = keep(above.where("u > v").distinct(), "links")
        # Below: u and its smaller neighbours move to the smallest of them.
        least = above.groupBy("u").agg(F.min("v").alias("m"))
        below = (
            above.join(least, "u")
            .select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))
            .distinct()
        )
        folded = keep(below, "links")
        state = F.struct(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")))
        if folded.select(state).first() == edges.select(state).first():
            return folded.select(F.col("u").alias("id"), F.col("v").alias("root"))
        edges = folded
