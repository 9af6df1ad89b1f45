"""Consumption analytics: rankings, profiles, rolling totals, hierarchy
rollups, heating signatures, leak alerts and account summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.functions.periods import DEFAULT_TZ, local_period, local_time
from meterflow.operators import hierarchy
from meterflow.operators.rollups import exact_mean, exact_sum
from meterflow.plans.landing import Landing


def top_nodes_monthly(
    spark: SparkSession, data_dir: str, k: int = 3, tz: str = DEFAULT_TZ
) -> DataFrame:
    """The ``k`` largest electricity users among each account's nodes per
    local month (ties to the smaller node id)."""
    r = Landing(spark, data_dir).readings().where(
        (F.col("utl") == F.lit("ELEC")) & (F.col("func") == F.lit("con"))
    )
    usage = (
        r.withColumn("month", local_period(F.col("ts"), "month", tz))
        .groupBy("account_id", "node_id", "month")
        .agg(exact_sum(F.col("value")).alias("usage"))
        .where(F.col("usage").isNotNull())
    )
    w = Window.partitionBy("account_id", "month").orderBy(
        F.col("usage").desc(), F.col("node_id").asc_nulls_last()
    )
    ranked = usage.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("account_id", "month", "rank", "node_id", "usage")


def hourly_load_profile(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Mean consumption by local hour of day per account, utility and unit."""
    r = Landing(spark, data_dir).readings().where(
        (F.col("func") == F.lit("con")) & F.col("value").isNotNull()
    )
    return (
        r.withColumn("local_hour", F.hour(local_time(F.col("ts"), tz)).cast("int"))
        .groupBy("account_id", "utl", "unit", "local_hour")
        .agg(exact_mean(F.col("value")).alias("mean_value"), F.count(F.lit(1)).alias("n"))
    )


def rolling_7day_consumption(
    spark: SparkSession, data_dir: str, days: int = 7, tz: str = DEFAULT_TZ
) -> DataFrame:
    """Each local day's consumption per node and utility with the trailing
    ``days``-day total (missing days count as nothing)."""
    r = Landing(spark, data_dir).readings().where(F.col("func") == F.lit("con"))
    daily = (
        r.withColumn("day", local_period(F.col("ts"), "day", tz))
        .groupBy("account_id", "node_id", "utl", "day")
        .agg(F.sum(F.col("value").cast("decimal(38,3)")).alias("_daily"))
    )
    day_no = F.unix_date(F.to_date("day"))
    w = (
        Window.partitionBy("account_id", "node_id", "utl")
        .orderBy(day_no)
        .rangeBetween(-(days - 1), 0)
    )
    return daily.select(
        "account_id",
        "node_id",
        "utl",
        "day",
        F.col("_daily").cast("double").alias("daily"),
        F.sum("_daily").over(w).cast("double").alias("rolling_7d"),
    )


def node_tree_rollup(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Monthly consumption of every node plus all its descendants."""
    land = Landing(spark, data_dir)
    own = (
        land.readings()
        .where(F.col("func") == F.lit("con"))
        .withColumn("month", local_period(F.col("ts"), "month", tz))
        .groupBy("node_id", "utl", "month")
        .agg(F.sum(F.col("value").cast("decimal(38,3)")).alias("own"))
        .where(F.col("own").isNotNull())
    )
    return hierarchy.subtree_totals(own, land.table("meter_nodes"), "own", ["utl", "month"]).select(
        "node_id",
        "utl",
        "month",
        F.col("total").cast("double").alias("subtree_usage"),
        "n_nodes",
    )


def heating_signature(
    spark: SparkSession, data_dir: str, min_days: int = 10, tz: str = DEFAULT_TZ
) -> DataFrame:
    """Per building, the least-squares line of daily heat against daily mean
    temperature, with its r squared."""
    r = (
        Landing(spark, data_dir)
        .readings()
        .where(F.col("utl").isin("HEAT", "T"))
        .withColumn("day", local_period(F.col("ts"), "day", tz))
    )
    daily = r.groupBy("node_id", "day").agg(
        exact_sum(F.when(F.col("utl") == "HEAT", F.col("value"))).alias("heat"),
        exact_mean(F.when(F.col("utl") == "T", F.col("value"))).alias("temp"),
    )
    days = daily.where(F.col("heat").isNotNull() & F.col("temp").isNotNull())
    fit = days.groupBy("node_id").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.covar_pop("temp", "heat").alias("cxy"),
        F.var_pop("temp").alias("vx"),
        F.var_pop("heat").alias("vy"),
        F.avg("temp").alias("mx"),
        F.avg("heat").alias("my"),
    )
    slope = F.col("cxy") / F.nullif(F.col("vx"), F.lit(0.0))
    r2 = (F.col("cxy") * F.col("cxy")) / F.nullif(F.col("vx") * F.col("vy"), F.lit(0.0))
    return (
        fit.where(F.col("n_days") >= min_days)
        .withColumn("slope", slope)
        .select(
            "node_id",
            "n_days",
            "slope",
            (F.col("my") - F.col("slope") * F.col("mx")).alias("intercept"),
            F.when(F.col("slope").isNotNull(), r2).alias("r2"),
        )
    )


def night_flow_alerts(
    spark: SparkSession, data_dir: str, nights: int = 3, tz: str = DEFAULT_TZ
) -> DataFrame:
    """Water series with flow in every night hour (01-04 local) on
    ``nights`` consecutive nights."""
    r = (
        Landing(spark, data_dir)
        .readings()
        .where(F.col("utl").isin("HW", "CW") & (F.col("value") > 0))
        .withColumn("local", local_time(F.col("ts"), tz))
        .withColumn("hour", F.hour("local"))
        .where(F.col("hour").between(1, 4))
    )
    wet = (
        r.groupBy("node_id", "utl", F.to_date("local").alias("night"))
        .agg(F.count_distinct("hour").alias("hours"))
        .where(F.col("hours") == 4)
    )
    w = Window.partitionBy("node_id", "utl").orderBy("night")
    earlier = F.lag("night", nights - 1).over(w)
    return (
        wet.withColumn("earlier", earlier)
        .where(F.col("earlier") == F.date_sub(F.col("night"), nights - 1))
        .select("node_id", "utl", F.col("night").alias("night_end"))
    )


def resolve_account_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account with its root node's name, kind and details."""
    land = Landing(spark, data_dir)
    nodes = land.table("meter_nodes").select(
        F.col("node_id").alias("_n_id"), "node_name", "node_kind", F.col("details").alias("_n_details")
    )
    accounts = land.table("meter_accounts")
    joined = accounts.join(nodes, accounts["node_id"] == nodes["_n_id"], "left")
    return joined.select(
        "account_id",
        "domain",
        "node_id",
        "node_name",
        "node_kind",
        F.col("_n_details").alias("details"),
    )


def account_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per account: nodes, utilities, reading coverage, invoicing."""
    land = Landing(spark, data_dir)
    accounts = land.table("meter_accounts").select("account_id")
    nodes = land.table("meter_nodes").groupBy("account_id").agg(F.count(F.lit(1)).alias("n_nodes"))
    coverage = land.readings().groupBy("account_id").agg(
        F.sort_array(F.collect_set("utl")).alias("utilities"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    invoicing = land.invoice_lines().groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n_invoice_lines"),
        F.max("start_date").alias("last_invoice_start"),
    )
    out = (
        accounts.join(nodes, "account_id", "left")
        .join(coverage, "account_id", "left")
        .join(invoicing, "account_id", "left")
    )
    return out.select(
        "account_id",
        F.coalesce(F.col("n_nodes"), F.lit(0)).cast("long").alias("n_nodes"),
        F.coalesce(F.col("utilities"), F.array().cast("array<string>")).alias("utilities"),
        "first_ts",
        "last_ts",
        F.coalesce(F.col("n_invoice_lines"), F.lit(0)).cast("long").alias("n_invoice_lines"),
        "last_invoice_start",
    )
