"""Points of landed bodies are merged where their series are, without a shuffle of single points.

The responses are made up for the test."""

import os
import re

import pytest
from test_golden import FIRST, SECOND, reading_responses
from meterflow.plans import analytics, monitoring, readings


@pytest.fixture
def landing(spark, scratch):
    reading_responses(spark, [FIRST, SECOND]).write.parquet(os.path.join(scratch, "reading_responses.parquet"))
    return scratch


def moves_points(job, capsys):
    job.explain()
    plan = capsys.readouterr().out
    assert "hashpartitioning(" in plan
    return any("hashpartitioning(" in line and "ts#" in line.split("hashpartitioning(")[1] for line in plan.splitlines())


@pytest.mark.parametrize(
    "job",
    [
        monitoring.value_revisions,
        monitoring.daily_completeness,
        readings.high_water_marks,
        readings.resample_hourly,
        readings.assign_row_ids,
        analytics.rolling_7day_consumption,
    ],
)
def test_no_single_point_is_shuffled(spark, landing, capsys, job):
    assert not moves_points(job(spark, landing), capsys)


def test_points_are_sorted_by_node_and_time_first(spark, landing, capsys):
    readings.high_water_marks(spark, landing).explain()
    assert re.search(r"Sort \[node_id#\w+ ASC NULLS FIRST, ts#", capsys.readouterr().out)
