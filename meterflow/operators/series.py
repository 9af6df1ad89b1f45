"""Series selection, time ranges, resampling, marks and resume points."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.periods import truncate_ntz
from meterflow.operators.rollups import reduce_by_function

SERIES_KEY = ("node_id", "node_name", "func", "unit", "utl")


def hour_range(readings: DataFrame, start: Column | None, end: Column | None) -> DataFrame:
    """Rows with floor_hour(start) <= ts < floor_hour(end); None is open.

    The bounds are literals, so the filter reaches the Parquet scan of a
    stored table (and prunes month partitions when the table has them).
    """
    out = readings
    if start is not None:
        out = out.where(F.col("ts") >= truncate_ntz(start, "hour"))
    if end is not None:
        out = out.where(F.col("ts") < truncate_ntz(end, "hour"))
    return out


def parse_selector(selector: str) -> tuple[str, str]:
    """Split ``ELEC[con]`` into ("ELEC", "con")."""
    utl, _, rest = selector.partition("[")
    if not rest.endswith("]"):
        raise ValueError(f"selector must look like UTL[func], got {selector!r}")
    return utl, rest[:-1]


def select_series(
    readings: DataFrame, utilities: DataFrame, node_id: int, selector: str
) -> DataFrame:
    """Readings of one node for the utility and function a selector names.

    The selector must name a row of the utility catalogue, else no rows.
    The catalogue is a fixed handful of rows, so it is broadcast.
    """
    utl, func = parse_selector(selector)
    known = F.broadcast(
        utilities.where((F.col("utl") == F.lit(utl)) & (F.col("func") == F.lit(func))).select(
            F.col("utl").alias("_c_utl"), F.col("func").alias("_c_func")
        )
    )
    chosen = readings.where(
        (F.col("node_id") == F.lit(node_id))
        & (F.col("utl") == F.lit(utl))
        & (F.col("func") == F.lit(func))
    )
    cond = (F.col("utl") == F.col("_c_utl")) & (F.col("func") == F.col("_c_func"))
    return chosen.join(known, cond, "left_semi")


def resample(readings: DataFrame, grain: str = "hour", key: Sequence[str] = SERIES_KEY) -> DataFrame:
    """One point per series and UTC period: mean for 'val', else sum."""
    return (
        readings.withColumn(grain, truncate_ntz(F.col("ts"), grain))
        .groupBy(*key, grain)
        .agg(reduce_by_function(F.col("func"), F.col("value")).alias("value"))
    )


def points_report(readings: DataFrame) -> DataFrame:
    """Per account and series, the (ts, value) points sorted by time.

    Collects whole series, so callers bound the time range first.
    """
    return readings.groupBy("account_id", *SERIES_KEY).agg(
        F.sort_array(F.collect_list(F.struct("ts", "value"))).alias("points")
    )


def high_water_marks(readings: DataFrame, by: Sequence[str] = ("account_id", "utl")) -> DataFrame:
    """Greatest stored ts per ``by``, NULL-valued rows included."""
    return readings.groupBy(*by).agg(F.max("ts").alias("mark"))


def resume_ranges(
    accounts: DataFrame, utilities: DataFrame, marks: DataFrame, now: Column
) -> DataFrame:
    """The next fetch's lower bound per account root node and utility.

    The stored mark when there is one; else, for utilities with a backfill
    horizon, ``now`` minus that many days floored to the hour; else NULL
    (the whole history).  The utility catalogue is a handful of rows, read
    once as a scalar subquery.
    """
    roots = accounts.where(F.col("node_id").isNotNull()).select("account_id", "node_id")
    # The catalogue as one list (a scalar subquery), exploded on every
    # account: each account gets one row per utility.
    catalogue = utilities.agg(F.collect_list(F.struct("utl", "func", "backfill_days"))).scalar()
    pairs = roots.select("account_id", "node_id", F.inline(catalogue))
    m = marks.select(F.col("account_id").alias("_m_account"), F.col("utl").alias("_m_utl"), "mark")
    joined = pairs.join(
        m, (F.col("account_id") == F.col("_m_account")) & (F.col("utl") == F.col("_m_utl")), "left"
    )
    backfill = truncate_ntz(
        F.timestamp_add("DAY", -F.col("backfill_days"), now), "hour"
    )
    return joined.select(
        "account_id",
        "node_id",
        "utl",
        F.concat(F.col("utl"), F.lit("["), F.col("func"), F.lit("]")).alias("selector"),
        F.coalesce(F.col("mark"), F.when(F.col("backfill_days").isNotNull(), backfill)).alias(
            "from_ts"
        ),
    )


def at_or_after_marks(writes: DataFrame, marks: DataFrame) -> DataFrame:
    """Writes at or after their (account, utility) mark, or all when the pair
    has none.  Marks are one row per account and utility."""
    m = marks.select(F.col("account_id").alias("_m_account"), F.col("utl").alias("_m_utl"), "mark")
    cond = (F.col("account_id") == F.col("_m_account")) & (F.col("utl") == F.col("_m_utl"))
    joined = writes.join(m, cond, "left")
    return joined.where(F.col("mark").isNull() | (F.col("ts") >= F.col("mark"))).select(
        *writes.columns
    )


__all__ = [
    "SERIES_KEY",
    "at_or_after_marks",
    "high_water_marks",
    "hour_range",
    "parse_selector",
    "points_report",
    "resample",
    "resume_ranges",
    "select_series",
]
