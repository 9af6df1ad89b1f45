"""Resume bounds and series gaps agree with plain-Python computations."""

import datetime as dt
import os
from collections import defaultdict

import pytest

import brute_force
from meterflow.plans import monitoring, readings

NOW = dt.datetime(2025, 1, 24, 12, 30)


@pytest.fixture(scope="module")
def folder(odd_dir):
    return odd_dir


def test_resume_ranges(spark, folder):
    reads, _ = brute_force.load_readings(os.path.join(folder, "reading_responses.parquet"))
    marks = {}
    for (node, name, func, unit, utl, ts), (account, _) in reads.items():
        key = (account, utl)
        marks[key] = max(marks.get(key, ts), ts)
    want = {}
    for acc in brute_force.rows(os.path.join(folder, "meter_accounts.parquet")):
        if acc["node_id"] is None:
            continue
        for u in brute_force.rows(os.path.join(folder, "utility_types.parquet")):
            mark = marks.get((acc["account_id"], u["utl"]))
            if mark is None and u["backfill_days"] is not None:
                mark = (NOW - dt.timedelta(days=u["backfill_days"])).replace(minute=0, second=0)
            want[(acc["account_id"], u["utl"])] = (acc["node_id"], f"{u['utl']}[{u['func']}]", mark)
    got = {
        (x.account_id, x.utl): (x.node_id, x.selector, x.from_ts)
        for x in readings.resume_ranges(spark, folder).collect()
    }
    assert got == want


def test_series_gaps(spark, folder):
    reads, _ = brute_force.load_readings(os.path.join(folder, "reading_responses.parquet"))
    series = defaultdict(set)
    for (node, name, func, unit, utl, ts), (account, _) in reads.items():
        series[(account, node, name, func, unit, utl)].add(ts)
    want = {}
    hour = dt.timedelta(hours=1)
    for key, hours in series.items():
        ordered = sorted(hours)
        for prev, cur in zip(ordered, ordered[1:]):
            if cur - prev > hour:
                want[key + (prev + hour,)] = (cur - hour, int((cur - prev) / hour) - 1)
    got = {
        (x.account_id, x.node_id, x.node_name, x.func, x.unit, x.utl, x.gap_start): (x.gap_end, x.missing_hours)
        for x in monitoring.series_gaps(spark, folder).collect()
    }
    assert got == want
