"""Monitoring jobs: fetch health, landing delays, revisions, gaps and outliers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow import schemas
from meterflow.functions.periods import DEFAULT_TZ, local_period
from meterflow.operators.merge import READING_ORDER
from meterflow.operators.series import SERIES_KEY
from meterflow.plans.landing import REPORT_NOW, Landing, ts_literal

KEY = list(schemas.READING_KEY)


def _response_summary(land: Landing) -> DataFrame:
    """One row per distinct reading response with its verdict (no body)."""
    return (
        land.reading_verdicts()
        .select("response_id", "account_id", "utl", "fetched_at", "landed_at", "http_status", "reason")
        .dropDuplicates(["response_id"])
    )


def fetch_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and UTC fetch day: fetches loaded, rejected, failed at the API."""
    s = _response_summary(Landing(spark, data_dir))
    return s.groupBy("account_id", F.to_date("fetched_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.count(F.when(F.col("http_status") != 200, 1)).alias("n_http_errors"),
        F.count(F.when((F.col("http_status") == 200) & F.col("reason").isNotNull(), 1)).alias(
            "n_rejected"
        ),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("n_loaded"),
    )


def landing_delay_micros(landed: Column, fetched: Column) -> Column:
    return F.unix_micros(landed) - F.unix_micros(fetched)


def landing_delay_stats(spark: SparkSession, data_dir: str, late_after_s: int = 3600) -> DataFrame:
    """Per UTC landing day: responses, mean and max delay, and late ones."""
    raw = Landing(spark, data_dir).reading_responses
    s = raw.select(
        "response_id", "landed_at", landing_delay_micros(F.col("landed_at"), F.col("fetched_at")).alias("us")
    ).dropDuplicates(["response_id"])
    return s.groupBy(F.to_date("landed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        (F.sum("us").cast("double") / F.count(F.lit(1)) / F.lit(1e6)).alias("mean_delay_s"),
        (F.max("us").cast("double") / F.lit(1e6)).alias("max_delay_s"),
        F.count(F.when(F.col("us") > F.lit(late_after_s * 1_000_000), 1)).alias("n_late"),
    )


def late_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose stored value came from a response fetched before another
    response that also returned that hour."""
    writes = Landing(spark, data_dir).reading_writes()
    order = F.struct(*[F.col(c) for c in READING_ORDER])
    fresh = F.struct("fetched_at", "response_id", "node_pos", "series_pos", "point_pos")
    agg = writes.groupBy(*KEY).agg(
        F.max_by(F.struct("response_id", "value", "fetched_at"), order).alias("win"),
        F.max_by(F.struct("response_id", "value"), fresh).alias("fresh"),
        F.max("fetched_at").alias("max_fetched"),
    )
    return agg.where(F.col("win.fetched_at") < F.col("max_fetched")).select(
        *KEY,
        F.col("win.response_id").alias("winning_response_id"),
        F.col("win.value").alias("value"),
        F.col("fresh.response_id").alias("freshest_response_id"),
        F.col("fresh.value").alias("freshest_value"),
    )


def value_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys written at least twice: write count, distinct values, first/last."""
    writes = Landing(spark, data_dir).reading_writes()
    # All writes of a node and utility are in one task, so these groupings move no
    # row.  Copies of a response give equal rows, which the first one drops.
    distinct = writes.select(*KEY, "value", *READING_ORDER).distinct()
    order = F.struct(*[F.col(c) for c in READING_ORDER])
    per_value = distinct.groupBy(*KEY, "value").agg(
        F.count(F.lit(1)).alias("n"), F.min(order).alias("first"), F.max(order).alias("last")
    )
    agg = per_value.groupBy(*KEY).agg(
        F.sum("n").alias("n_writes"),
        F.count(F.lit(1)).alias("n_distinct_values"),
        F.min_by("value", "first").alias("first_value"),
        F.max_by("value", "last").alias("last_value"),
    )
    return agg.where(F.col("n_writes") >= 2).select(
        *KEY,
        "n_writes",
        "n_distinct_values",
        "first_value",
        "last_value",
        (~F.col("first_value").eqNullSafe(F.col("last_value"))).alias("changed"),
    )


def duplicate_hours_after_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours stored under two or more names of the same node."""
    r = Landing(spark, data_dir).readings()
    agg = r.groupBy("node_id", "func", "unit", "utl", "ts").agg(
        F.count(F.lit(1)).alias("n_names"),
        F.sort_array(F.collect_list("node_name")).alias("names"),
    )
    return agg.where(F.col("n_names") >= 2)


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximal runs of missing hours inside each stored series."""
    r = Landing(spark, data_dir).readings()
    key = ["account_id", *SERIES_KEY]
    w = Window.partitionBy(*key).orderBy("ts")
    hours = r.select(*key, "ts").withColumn("prev", F.lag("ts").over(w))
    step = (F.unix_seconds(F.col("ts").cast("timestamp")) - F.unix_seconds(F.col("prev").cast("timestamp")))
    gaps = hours.where(F.col("prev").isNotNull() & (step > F.lit(3600)))
    return gaps.select(
        *key,
        F.timestamp_add("HOUR", F.lit(1), F.col("prev")).alias("gap_start"),
        F.timestamp_add("HOUR", F.lit(-1), F.col("ts")).alias("gap_end"),
        (step / F.lit(3600) - F.lit(1)).cast("long").alias("missing_hours"),
    )


def daily_completeness(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per node, utility and local day: hours present and hours with a value."""
    r = Landing(spark, data_dir).readings().withColumn("day", local_period(F.col("ts"), "day", tz))
    hours = r.groupBy("account_id", "node_id", "utl", "day", "ts").agg(F.count("value").alias("n_values"))
    agg = hours.groupBy("account_id", "node_id", "utl", "day").agg(
        F.count("ts").alias("hours_present"),
        F.count(F.when(F.col("n_values") > 0, F.col("ts"))).alias("hours_valued"),
    )
    return agg.withColumn("complete", F.col("hours_valued") >= F.lit(24))


def stale_series(
    spark: SparkSession, data_dir: str, now: dt.datetime = REPORT_NOW, silent_hours: int = 48
) -> DataFrame:
    """Node and utility series whose last reading is older than the limit."""
    r = Landing(spark, data_dir).readings()
    now_col = ts_literal(now)
    last = r.groupBy("account_id", "node_id", "utl").agg(F.max("ts").alias("last_ts"))
    silent_s = F.unix_seconds(now_col.cast("timestamp")) - F.unix_seconds(
        F.col("last_ts").cast("timestamp")
    )
    return last.where(
        F.col("last_ts") < F.timestamp_add("HOUR", F.lit(-silent_hours), now_col)
    ).select(
        "account_id",
        "node_id",
        "utl",
        "last_ts",
        F.floor(silent_s / F.lit(3600)).cast("long").alias("hours_silent"),
    )


def _is_consumption(func: Column) -> Column:
    return func.isNull() | (func != F.lit("val"))


def negative_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumption readings below zero (meter resets and the like)."""
    r = Landing(spark, data_dir).readings()
    return r.where(_is_consumption(F.col("func")) & (F.col("value") < 0))


def consumption_spikes(spark: SparkSession, data_dir: str, factor: float = 100.0) -> DataFrame:
    """Readings more than ``factor`` times their series' lower median."""
    r = (
        Landing(spark, data_dir)
        .readings()
        .where(_is_consumption(F.col("func")) & F.col("value").isNotNull())
    )
    key = list(SERIES_KEY)
    medians = (
        r.where(F.col("value") > 0)
        .groupBy(*key)
        .agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY value)").alias("median"))
    )
    m = medians.select(*[F.col(c).alias(f"_m_{c}") for c in key], "median")
    cond = None
    for c in key:
        e = F.col(c).eqNullSafe(F.col(f"_m_{c}"))
        cond = e if cond is None else cond & e
    joined = r.join(m, cond)
    return joined.where(F.col("value") > F.lit(factor) * F.col("median")).select(
        *KEY, "value", "median", (F.col("value") / F.col("median")).alias("ratio")
    )
