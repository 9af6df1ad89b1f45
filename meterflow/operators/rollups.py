"""Calendar rollups of priced readings and the report order.

A rollup groups priced readings by local period, function, unit and utility
(plus ``by`` columns such as the account).  ``val`` series are averaged, all
others (NULL function included) summed; NULLs are skipped and an all-NULL
group gives NULL.

Sums are taken on exact decimals and turned into doubles once at the end
(means as exact sum over count), so results do not depend on partitioning or
the order partial aggregates are combined in.  The aggregation is partial
before the shuffle, so the shuffle carries one row per group and task.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.periods import DEFAULT_TZ, local_period, truncate_ntz
from meterflow.functions.rounding import is_huge

COST_COLUMN = {"month": "total_monthly_cost", "week": "total_weekly_cost", "day": "total_daily_cost"}
#: Four billion whole numbers up to here can be added as BIGINT.
SMALL = float(2**31)
VALUE_DECIMAL = "decimal(38,3)"
COST_DECIMAL = "decimal(38,5)"

DAY_SUMS = (
    "account_id BIGINT, func STRING, unit STRING, utl STRING, day TIMESTAMP_NTZ, total DECIMAL(38,3), "
    "huge_total DOUBLE, n_values BIGINT, n_rows BIGINT, last_ts TIMESTAMP_NTZ"
)


def _both(exact: Column, huge: Column) -> Column:
    """An exact sum and that of huge values as one double; NULL only if neither has a value."""
    return F.when(huge.isNull(), exact.cast("double")).otherwise(F.coalesce(exact.cast("double"), F.lit(0.0)) + huge)


def _exact(c: Column, decimal_type: str) -> Column:
    """Exact sum of the values that aren't huge, as that decimal type.

    Making a decimal of each double takes most of a rollup's time, so what is a small
    whole number of the type's last place is added as such.
    """
    places = int(decimal_type.rstrip(")").split(",")[1])
    unit = F.lit(float(10**places))
    units = F.rint(c * unit)
    is_small = (F.abs(units) < F.lit(SMALL)) & (units / unit == c)
    small = F.sum(F.when(is_small, units.cast("bigint"))).cast("decimal(20,0)") * F.lit(Decimal(1).scaleb(-places))
    other = F.sum(F.when(~is_small & ~is_huge(c), c).cast(decimal_type))
    return F.coalesce(small + other, small, other).cast(decimal_type)


def _huge(c: Column) -> Column:
    return F.sum(F.when(is_huge(c), c))


def exact_sum(c: Column, decimal_type: str = VALUE_DECIMAL) -> Column:
    """Sum of a double column via exact decimals, returned as double.

    Values beyond any real reading, which a broken meter may send, are added as
    doubles, so that they can't stop the report.
    """
    return _both(_exact(c, decimal_type), _huge(c))


def exact_mean(c: Column, decimal_type: str = VALUE_DECIMAL) -> Column:
    """Mean of a double column: its exact sum over the non-NULL count."""
    return exact_sum(c, decimal_type) / F.nullif(F.count(c), F.lit(0))


def reduce_by_function(func: Column, value: Column) -> Column:
    """Mean for 'val', sum otherwise (NULL function included)."""
    return F.when(func == F.lit("val"), exact_mean(value)).otherwise(exact_sum(value))


def cost_rollup(
    priced: DataFrame,
    grain: str,
    tz: str = DEFAULT_TZ,
    by: Sequence[str] = ("account_id",),
    cost_column: str | None = None,
) -> DataFrame:
    """Consumption and cost per ``by``, local period, func, unit and utl.

    Columns: *by, period, func, unit, utl, aggregated_value, avg_cost_rate and
    the summed cost named for the grain (e.g. ``total_monthly_cost``).
    """
    cost_column = cost_column or COST_COLUMN.get(grain, f"total_{grain}_cost")
    keyed = priced.withColumn("period", local_period(F.col("ts"), grain, tz))
    return keyed.groupBy(*by, "period", "func", "unit", "utl").agg(
        reduce_by_function(F.col("func"), F.col("value")).alias("aggregated_value"),
        exact_mean(F.col("cost_rate"), "decimal(38,2)").alias("avg_cost_rate"),
        exact_sum(F.col("total_cost"), COST_DECIMAL).alias(cost_column),
    )


def day_sums(readings: DataFrame, *by: str) -> DataFrame:
    """What rollups and marks need of the readings: one row per ``by``, local day,
    account, func, unit and utl.

    ``total`` is exact and leaves out huge values, whose sum is ``huge_total``;
    ``n_values`` counts non-NULL values, ``last_ts`` NULL ones too.
    """
    value = F.col("value")
    keyed = readings.withColumn("day", local_period(F.col("ts"), "day"))
    return keyed.groupBy(*by, "account_id", "func", "unit", "utl", "day").agg(
        _exact(value, VALUE_DECIMAL).alias("total"),
        _huge(value).alias("huge_total"),
        F.count(value).alias("n_values"),
        F.count(F.lit(1)).alias("n_rows"),
        F.max("ts").alias("last_ts"),
    )


def summed_usage(func: Column) -> Column:
    """Over day sums: the mean of the values for 'val', their sum otherwise."""
    total = _both(F.sum("total"), F.sum("huge_total"))
    return F.when(func == F.lit("val"), total / F.nullif(F.sum("n_values"), F.lit(0))).otherwise(total)


def cost_rollup_of_days(rated: DataFrame, grain: str, by: Sequence[str] = ("account_id",)) -> DataFrame:
    """The same as ``cost_rollup``, from day sums with their ``rate``.

    All readings of an account and utility have one rate, so it may be applied to
    their sum.
    """
    rate = F.col("rate")
    keyed = rated.withColumn("period", truncate_ntz(F.col("day"), grain))
    rates = F.sum((rate * F.col("n_rows")).cast("decimal(38,2)")).cast("double")
    return keyed.groupBy(*by, "period", "func", "unit", "utl").agg(
        summed_usage(F.col("func")).alias("aggregated_value"),
        (rates / F.nullif(F.sum(F.when(rate.isNotNull(), F.col("n_rows"))), F.lit(0))).alias("avg_cost_rate"),
        _both(
            F.sum((F.col("total") * rate).cast(COST_DECIMAL)), F.sum(F.col("huge_total") * rate.cast("double"))
        ).alias(COST_COLUMN[grain]),
    )


def newest_first(rollup: DataFrame, by: Sequence[str] = ("account_id",)) -> DataFrame:
    """Report order: period descending with NULL first, then the ``by``
    columns, utl, func and unit ascending with NULLs first."""
    return rollup.orderBy(
        F.col("period").desc_nulls_first(),
        *[F.col(c).asc_nulls_first() for c in (*by, "utl", "func", "unit")],
    )
