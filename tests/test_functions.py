"""Column functions: exact rounding, local periods, row ids."""

import datetime as dt
import random
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterflow.functions import exact_round, local_period
from meterflow.functions.cleaning import with_clean_value
from meterflow.operators import rollups


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def _round_in_spark(spark, xs, digits):
    df = spark.createDataFrame([(float(x),) for x in xs], "x DOUBLE")
    return [r.y for r in df.select(exact_round(F.col("x"), digits).alias("y")).collect()]


def test_exact_round_agrees_with_python_on_cents(spark):
    xs = [i / 100 for i in range(1, 100_001)]
    got = _round_in_spark(spark, [x * 1.25 for x in xs], 2)
    assert got == [round(x * 1.25, 2) for x in xs]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.floats(min_value=-1e9, max_value=1e9, allow_nan=False), min_size=1, max_size=300))
def test_exact_round_property(spark, xs):
    for digits in (2, 3):
        assert _round_in_spark(spark, xs, digits) == [round(x, digits) for x in xs]


def test_exact_round_on_ties_and_noise(spark):
    rnd = random.Random(7)
    xs = [rnd.randint(-10**7, 10**7) / 10**4 + 0.0005 for _ in range(20_000)]
    assert _round_in_spark(spark, xs, 3) == [round(x, 3) for x in xs]


def test_local_periods_fixed_offset(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 6, 30, 22),), (dt.datetime(2024, 12, 31, 23),)], "ts TIMESTAMP_NTZ"
    )
    out = df.select(*[local_period(F.col("ts"), g).alias(g) for g in ("day", "week", "month")]).collect()
    assert out[0].day == dt.datetime(2024, 6, 30) and out[0].month == dt.datetime(2024, 6, 1)
    assert out[1].day == dt.datetime(2025, 1, 1) and out[1].week == dt.datetime(2024, 12, 30)


def test_a_value_is_read_from_its_json_once(spark):
    texts = ["1.0005", '" 2.5 "', '"1e999"', '"1d"', '"12\\u0085"', "null", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i INT, t STRING")
    cleaned = with_clean_value(df.repartition(2).withColumn("v", F.try_parse_json("t")), "v").select("i", "value", "is_invalid")
    assert _plan(cleaned).lower().count("variant_get(") == 1
    assert [(r.value, r.is_invalid) for r in sorted(cleaned.collect())] == [
        (round(1.0005, 3), False), (2.5, False), (None, True), (None, True), (None, True), (None, False), (0.0, False),
    ]


def test_numbers_are_cast_from_their_json(spark):
    texts = ["2", "-0.5", "1e5", "1E-7", "4.35", "9007199254740993", "0.30000000000000004", '"+.5e2"', '"\\t7"', "1e400", '"NaN"', "true", '{"a": 1}']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i INT, t STRING")
    cleaned = with_clean_value(df.repartition(2).withColumn("v", F.try_parse_json("t")), "v", digits=15).select("i", "value")
    assert _plan(cleaned).lower().count("structstojson") == 1
    got = [r.value for r in sorted(cleaned.collect())]
    assert got == [2.0, -0.5, 1e5, 1e-7, 4.35, 9007199254740992.0, 0.3, 50.0, 7.0, None, None, None, None]


def test_small_values_are_added_as_whole_numbers(spark):
    xs = [0.1, 0.2, -3.125, 2147483.647, 2147483.648, 12345678901.123, 0.0005, None]
    df = spark.createDataFrame([(x,) for x in xs], "x DOUBLE")
    summed = df.agg(rollups.exact_sum(F.col("x")).alias("s"))
    assert "as bigint" in _plan(summed).lower()
    # A value with more places is rounded to three before it is added.
    assert summed.first().s == float(sum(Decimal(str(x)) for x in xs[:6]) + Decimal("0.001"))
    assert df.where("x is null").agg(rollups.exact_sum(F.col("x")).alias("s")).first().s is None
