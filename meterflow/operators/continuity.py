"""Continuous hourly series: one name and unit, every hour present.

Stored readings keep renamed nodes and differently spelt units apart, and have
holes where fetches failed.  These operators join them into one series per
node and utility, estimate the missing hours, and list what to fetch again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.cleaning import epoch_to_utc
from meterflow.operators.merge import last_write_wins
from meterflow.operators.rollups import reduce_by_function

SERIES = ("account_id", "node_id", "func", "utl")
WEEK = 168


def harmonise(writes: DataFrame, nodes: DataFrame) -> DataFrame:
    """One reading per node, function, utility and time, in one unit.

    The last write over all names and units of the node wins.  Units are
    recognised in any case and with spaces around them; MWh become kWh, and an
    unknown unit stays as it is.
    """
    last = last_write_wins(
        writes, key=("node_id", "func", "utl", "ts"), payload=("account_id", "unit", "value")
    )
    spelt = F.lower(F.trim("unit"))
    unit = (
        F.when(spelt.isin("kwh", "mwh"), F.lit("kWh"))
        .when(spelt.isin("m3", "m³"), F.lit("m3"))
        .when(spelt.isin("c", "°c"), F.lit("C"))
        .otherwise(F.col("unit"))
    )
    # Values have 3 places, so a thousand of them is a whole number.
    value = F.when(spelt == "mwh", F.rint(F.col("value") * 1000)).otherwise(F.col("value"))
    return last.join(nodes.select("node_id", "node_name"), "node_id", "left").select(
        "account_id", "node_id", "node_name", "func", "utl", unit.alias("unit"), "ts", value.alias("value")
    )


def _hour_number(ts: str) -> Column:
    """Hours since the epoch of a UTC wall-clock time."""
    return F.floor(F.unix_seconds(F.col(ts).cast("timestamp")) / 3600)


def fill_missing_hours(harmonised: DataFrame, spike_factor: float = 100.0) -> DataFrame:
    """Every hour of each series, from its first to its last, with a value.

    A consumption below 0 or above ``spike_factor`` times the lower median of
    the series' positive hours isn't believed.  Such an hour, or an absent one,
    gets the mean of the nearest believed hours before and after it at the same
    hour of the week, or the only one there is.  ``status`` is ``measured``,
    ``estimated`` or, with nothing to estimate from, ``missing``.
    """
    hourly = (
        harmonised.withColumn("hour_no", _hour_number("ts"))
        .groupBy(*SERIES, "hour_no")
        .agg(reduce_by_function(F.col("func"), F.col("value")).alias("raw_value"))
    )
    median = F.expr(
        "percentile_disc(0.5) WITHIN GROUP (ORDER BY CASE WHEN raw_value > 0 THEN raw_value END) "
        f"OVER (PARTITION BY {', '.join(SERIES)})"
    )
    plausible = (F.col("raw_value") >= 0) & (
        F.col("median").isNull() | (F.col("raw_value") <= spike_factor * F.col("median"))
    )
    in_time = Window.partitionBy(*SERIES).orderBy("hour_no")
    read = hourly.select(
        "*",
        median.alias("median"),
        F.coalesce(F.lead("hour_no").over(in_time) - 1, F.col("hour_no")).alias("until"),
    ).withColumn("believed", F.when(F.col("func").eqNullSafe("val") | plausible, F.col("raw_value")))
    present = F.col("hour_no") == F.col("read_no")
    hours = read.select(
        *SERIES,
        F.col("hour_no").alias("read_no"),
        F.explode(F.sequence("hour_no", "until")).alias("hour_no"),
        "raw_value",
        "believed",
    ).select(
        *SERIES,
        "hour_no",
        F.when(present, F.col("raw_value")).alias("raw_value"),
        F.when(present, F.col("believed")).alias("believed"),
    )
    slot = Window.partitionBy(*SERIES, F.pmod("hour_no", F.lit(WEEK)))
    passed = (Window.unboundedPreceding, -1)
    before = F.last("believed", ignorenulls=True).over(slot.orderBy("hour_no").rowsBetween(*passed))
    after = F.last("believed", ignorenulls=True).over(slot.orderBy(F.desc("hour_no")).rowsBetween(*passed))
    estimated = hours.withColumns({"before": before, "after": after}).withColumn(
        "estimate", F.coalesce((F.col("before") + F.col("after")) / 2, "before", "after")
    )
    return estimated.select(
        *SERIES,
        epoch_to_utc(F.col("hour_no") * 3600).alias("hour"),
        "raw_value",
        F.coalesce("believed", "estimate").alias("value"),
        F.when(F.col("believed").isNotNull(), F.lit("measured"))
        .when(F.col("estimate").isNotNull(), F.lit("estimated"))
        .otherwise(F.lit("missing"))
        .alias("status"),
    )


def lost_ranges(harmonised: DataFrame, accounts: DataFrame, utilities: DataFrame) -> DataFrame:
    """Requests that would bring back the hours lost inside the series.

    One row per account, utility and run of consecutive hours that some node of
    the account lost.  Accounts without a root node and utilities that aren't in
    the catalogue can't be asked for.
    """
    roots = accounts.where("node_id is not null").select("account_id", F.col("node_id").alias("request_node_id"))
    known = harmonised.join(utilities.select("utl", "func"), ["utl", "func"], "left_semi")
    hours = known.select(*SERIES, _hour_number("ts").alias("hour_no")).distinct()
    previous = F.lag("hour_no").over(Window.partitionBy(*SERIES).orderBy("hour_no"))
    gaps = (
        hours.withColumn("low", previous + 1)
        .where("low < hour_no")
        .withColumnRenamed("hour_no", "high")
        .join(roots, "account_id")
    )
    # A failed fetch leaves the same gap in all nodes, so few gaps differ.
    utility = ["account_id", "func", "utl"]
    in_time = Window.partitionBy(*utility).orderBy("low", "high")
    reached = F.max("high").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    runs = (
        gaps.select(*utility, "low", "high")
        .distinct()
        .withColumn("begins", F.when(reached.isNull() | (F.col("low") > reached), F.col("low")))
        .withColumn("run", F.last("begins", ignorenulls=True).over(in_time))
        .drop("begins")
    )
    return (
        gaps.join(runs, [*utility, "low", "high"])
        .groupBy(*utility, "request_node_id", "run")
        .agg(
            F.max("high").alias("end"),
            F.count_distinct(F.struct("node_id")).alias("n_nodes"),
            F.sum(F.col("high") - F.col("low")).alias("missing_hours"),
        )
        .select(
            "account_id",
            "request_node_id",
            F.concat("utl", F.lit("["), "func", F.lit("]")).alias("selector"),
            (F.col("run") * 3600).alias("range_from"),
            (F.col("end") * 3600).alias("range_to"),
            "n_nodes",
            "missing_hours",
        )
    )
