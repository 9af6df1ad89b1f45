"""Deep trees and huge values."""

import pytest
from pyspark.sql import functions as F

from meterflow.operators.hierarchy import ancestor_pairs
from meterflow.operators.rollups import exact_mean, exact_sum


def test_every_ancestor_of_a_deep_node_is_found(spark):
    nodes = spark.createDataFrame([(k, k - 1 or None) for k in range(1, 81)], "node_id long, parent_node_id long")
    assert ancestor_pairs(nodes).where("node_id = 80").count() == 80


def test_huge_values_stay_in_sums(spark):
    values = spark.createDataFrame([(1e18,), (0.125,), (None,)], "v double")
    total, mean = values.select(exact_sum(F.col("v")), exact_mean(F.col("v"))).first()
    assert (total, mean) == (1e18, 5e17)
    huge = values.unionByName(spark.createDataFrame([(1e36,), (-3e40,)], "v double"))
    assert huge.select(exact_sum(F.col("v"))).first()[0] == pytest.approx(1e36 - 3e40)
