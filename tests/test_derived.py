"""Analyses of stored readings agree, value by value, with plain-Python
computations over the brute-force readings and invoice lines."""

import datetime as dt
import os
from collections import defaultdict
from fractions import Fraction
from statistics import correlation, linear_regression

import pytest

import brute_force
from meterflow.plans import analytics, monitoring, readings

DAY = dt.timedelta(days=1)
PART_OF = {"ELEC": "Elenergi", "HW": "Varmvatten", "CW": "Kallvatten"}


@pytest.fixture(scope="module")
def stored(small_dir):
    """(account, node, name, func, unit, utl, ts, value) of every reading"""
    rows, _ = brute_force.load_readings(os.path.join(small_dir, "reading_responses.parquet"))
    return [(account, *key, value) for key, (account, value) in rows.items()]


@pytest.fixture(scope="module")
def lines(small_dir):
    return brute_force.load_invoice_lines(os.path.join(small_dir, "invoice_responses.parquet"))[0]


def exact(value):
    return Fraction(str(value))


def local(ts):
    return ts + dt.timedelta(hours=1)


def midnight(ts):
    return ts.replace(hour=0, minute=0, second=0)


def test_selections(spark, small_dir, stored):
    got = readings.select_series(spark, small_dir, 8, "ELEC[con]").collect()
    want = {r for r in stored if (r[1], r[3], r[5]) == (8, "con", "ELEC")}
    assert want and set(map(tuple, got)) == want
    got = readings.filter_hour_range(spark, small_dir, dt.datetime(2024, 12, 1, 0, 30), dt.datetime(2024, 12, 3, 10, 45))
    want = {r for r in stored if dt.datetime(2024, 12, 1) <= r[6] < dt.datetime(2024, 12, 3, 10)}
    assert want and set(map(tuple, got.collect())) == want


def test_usage_adds_up_the_tree(spark, small_dir, stored):
    parent = {
        n["node_id"]: n["parent_node_id"] for n in brute_force.rows(os.path.join(small_dir, "meter_nodes.parquet"))
    }
    own = defaultdict(Fraction)
    for _, node, _, func, _, utl, ts, value in stored:
        if func == "con" and value is not None:
            own[node, utl, midnight(local(ts)).replace(day=1)] += exact(value)
    want = defaultdict(list)
    for (node, utl, month), usage in own.items():
        while node is not None:
            want[node, utl, month].append(usage)
            node = parent.get(node)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in analytics.node_tree_rollup(spark, small_dir).collect()}
    assert got == {key: (float(sum(parts)), len(parts)) for key, parts in want.items()}


def test_week_behind_each_day(spark, small_dir, stored):
    daily = defaultdict(list)
    for account, node, _, func, _, utl, ts, value in stored:
        if func == "con":
            daily[account, node, utl, midnight(local(ts))].append(value)
    daily = {k: sum(exact(v) for v in vs if v is not None) if any(v is not None for v in vs) else None for k, vs in daily.items()}
    want = {}
    for (*series, day), usage in daily.items():
        week = [daily.get((*series, day - k * DAY)) for k in range(7)]
        week = [x for x in week if x is not None]
        want[*series, day] = (None if usage is None else float(usage), float(sum(week)) if week else None)
    got = {tuple(r)[:4]: tuple(r)[4:] for r in analytics.rolling_7day_consumption(spark, small_dir).collect()}
    assert got == want


def test_spikes(spark, small_dir, stored):
    series = defaultdict(list)
    for row in stored:
        if row[3] != "val" and row[7] is not None:
            series[row[1:6]].append(row)
    want = set()
    for rows in series.values():
        positive = sorted(r[7] for r in rows if r[7] > 0)
        if positive:
            median = positive[(len(positive) - 1) // 2]
            want |= {(*r[1:], median, r[7] / median) for r in rows if r[7] > 100 * median}
    assert want and set(map(tuple, monitoring.consumption_spikes(spark, small_dir).collect())) == want


def test_water_that_runs_every_night(spark, small_dir, stored):
    hours = defaultdict(set)
    for _, node, _, _, _, utl, ts, value in stored:
        if utl in ("HW", "CW") and value is not None and value > 0 and 1 <= local(ts).hour <= 4:
            hours[node, utl, local(ts).date()].add(local(ts).hour)
    wet = {key for key, found in hours.items() if len(found) == 4}
    want = {(n, u, d) for n, u, d in wet if {(n, u, d - DAY), (n, u, d - 2 * DAY)} <= wet}
    assert set(map(tuple, analytics.night_flow_alerts(spark, small_dir).collect())) == want


def test_heat_against_temperature(spark, small_dir, stored):
    days = defaultdict(lambda: defaultdict(list))
    for _, node, _, _, _, utl, ts, value in stored:
        if utl in ("HEAT", "T") and value is not None:
            days[node, midnight(local(ts))][utl].append(exact(value))
    points = defaultdict(list)
    for (node, _), day in days.items():
        if len(day) == 2:
            points[node].append((float(sum(day["T"]) / len(day["T"])), float(sum(day["HEAT"]))))
    want = {node: list(zip(*found)) for node, found in points.items() if len(found) >= 10}
    got = {r.node_id: r for r in analytics.heating_signature(spark, small_dir).collect()}
    assert want and got.keys() == want.keys()
    for node, (temperature, heat) in want.items():
        slope, intercept = linear_regression(temperature, heat)
        r2 = correlation(temperature, heat) ** 2
        assert tuple(got[node])[1:] == pytest.approx((len(heat), slope, intercept, r2), rel=1e-6)
