"""Billing jobs: continuous series, estimates for lost hours, tenants' shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.operators import allocation, continuity
from meterflow.plans.landing import Landing


def harmonise_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One series per node and utility in one unit, whatever names and unit
    spellings its readings arrived under."""
    land = Landing(spark, data_dir)
    return continuity.harmonise(land.ordered_readings(), land.table("meter_nodes"))


def fill_missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hour of every series, measured or estimated."""
    return continuity.fill_missing_hours(harmonise_readings(spark, data_dir))


def plan_refetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests for hours that failed fetches left out and that catching up,
    which starts at the latest hour, never asks for."""
    land = Landing(spark, data_dir)
    return continuity.lost_ranges(
        harmonise_readings(spark, data_dir), land.table("meter_accounts"), land.table("utility_types")
    )


def allocate_invoice_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each invoice line split among the account's nodes by consumption."""
    lines = Landing(spark, data_dir).invoice_lines()
    return allocation.allocate_costs(lines, fill_missing_hours(spark, data_dir))
