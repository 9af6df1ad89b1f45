"""Approximate statistics: quantiles, distinct counts and heavy hitters.

Quantiles use Spark's mergeable percentile sketch and distinct counts
HyperLogLog++, both combined map-side, so no group is ever gathered whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators import payloads
from meterflow.plans.landing import Landing
from meterflow.plans.monitoring import landing_delay_micros

# Rank error of the percentile sketch: 1 / accuracy of the group's size.
QUANTILE_ACCURACY = 10_000


def approx_hourly_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and 99th percentile of hourly consumption per
    utility and unit, with the exact count."""
    r = Landing(spark, data_dir).readings().where(
        (F.col("func") == F.lit("con")) & F.col("value").isNotNull()
    )
    q = F.percentile_approx("value", [0.25, 0.5, 0.75, 0.99], QUANTILE_ACCURACY)
    agg = r.groupBy("utl", "unit").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select(
        "utl", "unit", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(("p25", "p50", "p75", "p99"))]
    )


def approx_distinct_nodes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct reporting nodes per utility and UTC day."""
    r = Landing(spark, data_dir).readings()
    return r.groupBy("utl", F.to_date("ts").alias("day")).agg(
        F.approx_count_distinct("node_id", rsd=0.01).alias("nodes")
    )


def approx_landing_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile of landing delay per day."""
    raw = Landing(spark, data_dir).reading_responses
    s = raw.select(
        "response_id",
        "landed_at",
        (landing_delay_micros(F.col("landed_at"), F.col("fetched_at")) / F.lit(1e6)).alias("delay"),
    ).dropDuplicates(["response_id"])
    q = F.percentile_approx("delay", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    agg = s.groupBy(F.to_date("landed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    )
    return agg.select("day", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(("p50", "p95", "p99"))])


def approx_heavy_nodes(spark: SparkSession, data_dir: str, share: float = 0.015) -> DataFrame:
    """Nodes holding at least ``share`` of all landed points of accepted
    responses, with their point counts.

    Counts are summed per node from per-node-entry sizes (no point is
    exploded), combined map-side; the distinct node ids are far fewer than
    points, so the counts are exact and the threshold sits between the 1%
    floor and the 2% guarantee.
    """
    land = Landing(spark, data_dir)
    accepted = land.accepted_readings()
    entries = payloads.reading_node_entries(accepted).select(
        "response_id",
        "node_pos",
        F.col("node.ID").alias("node_id"),
        F.aggregate(
            F.coalesce(F.col("node.Result"), F.array()),
            F.lit(0).cast("long"),
            lambda acc, s: acc + F.coalesce(F.size(s["Values"]), F.lit(0)),
        ).alias("points"),
    ).dropDuplicates(["response_id", "node_pos"])
    per_node = entries.groupBy("node_id").agg(F.sum("points").alias("est_points"))
    total = per_node.agg(F.sum("est_points")).scalar()
    return per_node.where(F.col("est_points") >= F.lit(share) * total).select(
        "node_id", F.col("est_points").cast("long").alias("est_points")
    )
