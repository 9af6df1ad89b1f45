"""Invoice lines against the hours they cover, and their split among nodes."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow import schemas

LINE = list(schemas.INVOICE_LINE_KEY)


def line_months(lines: DataFrame) -> DataFrame:
    """Lines that price a utility, with its ``utl``, once per ``month`` they touch.

    Joining hours on account, utility and month first keeps the match of hours
    and periods an equality join.
    """
    parts = [F.lit(x) for utl, part in schemas.PART_OF_UTILITY.items() for x in (part, utl)]
    months = F.sequence(
        F.trunc(F.to_date("start_date"), "month"),
        F.trunc(F.to_date(F.col("end_date") - F.expr("INTERVAL 1 MICROSECOND")), "month"),
        F.expr("INTERVAL 1 MONTH"),
    )
    return (
        lines.where(F.col("part_name").isin(*schemas.PART_OF_UTILITY.values()))
        .where("start_date < end_date")
        .select("*", F.create_map(*parts)[F.col("part_name")].alias("utl"), F.explode(months).alias("month"))
    )


def allocate_costs(lines: DataFrame, filled: DataFrame) -> DataFrame:
    """Split each line's total among the account's nodes by their consumption.

    Amounts are cut to hundredths, and those left over go one each to the nodes
    that lost most by the cut, so a line's amounts add up to its total.  A line
    that no consumption can share stays whole, without a node.
    """
    hours = filled.where("func = 'con' and node_id is not null and value is not null").select(
        "account_id",
        "utl",
        "node_id",
        "hour",
        F.col("value").cast("decimal(38,4)").alias("used"),
        F.trunc(F.to_date("hour"), "month").alias("month"),
    )
    used = (
        line_months(lines)
        .join(hours, ["account_id", "utl", "month"])
        .where("start_date <= hour and hour < end_date")
        .groupBy(*LINE, "total_cost_with_vat", "node_id")
        .agg(F.sum("used").alias("used"))
        .where("used > 0")
    )
    # Whole hundredths and ten-thousandths, so that the division is exact.
    line = Window.partitionBy(*LINE)
    counted = used.select(
        *LINE,
        "node_id",
        F.col("used").cast("double").alias("usage"),
        (F.col("total_cost_with_vat") * 100).cast("decimal(18,0)").alias("cents"),
        (F.col("used").cast("decimal(22,4)") * 10000).cast("decimal(19,0)").alias("units"),
    ).withColumn("pool", F.sum("units").over(line))
    product = F.col("cents") * F.col("units")
    cut = counted.withColumn("rest", product % F.col("pool")).withColumn(
        "share", ((product - F.col("rest")) / F.col("pool")).cast("decimal(18,0)")
    )
    place = F.row_number().over(line.orderBy(F.abs("rest").desc(), "node_id"))
    left = F.col("cents") - F.sum("share").over(line)
    shares = cut.select(*LINE, "node_id", "usage", "share", place.alias("place"), left.alias("left"))
    extra = F.when(F.col("place") <= F.abs("left"), F.signum("left").cast("int")).otherwise(0)
    amount = ((F.col("share") + extra) * F.lit(Decimal("0.01"))).cast("decimal(18,2)")
    shares = shares.select(*LINE, "node_id", "usage", amount.alias("amount"))
    return lines.select(*LINE, "total_cost_with_vat").join(shares, LINE, "left").select(
        *LINE, "node_id", "usage", F.coalesce("amount", "total_cost_with_vat").alias("amount")
    )
