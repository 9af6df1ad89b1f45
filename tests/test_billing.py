"""Continuous series, refetch plans and cost shares agree with plain-Python
computations over the landed responses."""

import datetime as dt
import json
import os
from collections import defaultdict
from fractions import Fraction

import pytest

import brute_force
from meterflow.plans import billing, readings
from meterflow.sources.fetch import TRANSPORT_ERROR

HOUR = dt.timedelta(hours=1)
UNITS = {"kwh": "kWh", "mwh": "kWh", "m3": "m3", "m³": "m3", "c": "C", "°c": "C"}
PARTS = {"Elenergi": "ELEC", "Varmvatten": "HW", "Kallvatten": "CW"}


def harmonised(folder):
    """{(node, func, utl, ts): (account, unit, value)}"""
    responses = brute_force.rows(os.path.join(folder, "reading_responses.parquet"))
    last = {}
    for response in sorted(responses, key=lambda r: (r["landed_at"], r["response_id"])):
        if brute_force.reading_reason(response):
            continue
        for node in json.loads(response["body"]):
            for series in node["Result"]:
                unit = series.get("Unit")
                spelt = (unit or "").strip(" ").lower()
                for point in series["Values"]:
                    value = brute_force.clean_value(point)
                    if spelt == "mwh" and value is not None:
                        value = float(round(value * 1000))
                    key = (node.get("ID"), series.get("Func"), series.get("Utl"), brute_force.to_ts(point["Time"]))
                    last[key] = (response["account_id"], UNITS.get(spelt, unit), value)
    return last


def hours_of_series(last):
    """{series: {hour: value}}, with the readings of an hour reduced to one."""
    points = defaultdict(lambda: defaultdict(list))
    for (node, func, utl, ts), (account, _, value) in last.items():
        points[account, node, func, utl][ts.replace(minute=0, second=0)].append(value)
    reduced = {}
    for series, hours in points.items():
        reduced[series] = {}
        for hour, values in hours.items():
            values = [v for v in values if v is not None]
            total = float(sum(Fraction(str(v)) for v in values)) if values else None
            reduced[series][hour] = total / len(values) if values and series[2] == "val" else total
    return reduced


def filled(reduced):
    """{(*series, hour): (raw value, value, status)}"""
    result = {}
    for series, hours in reduced.items():
        positive = sorted(v for v in hours.values() if v is not None and v > 0)
        most = 100 * positive[(len(positive) - 1) // 2] if positive else float("inf")
        good = {h: v for h, v in hours.items() if v is not None and (series[2] == "val" or 0 <= v <= most)}
        first, last, hour = min(hours), max(hours), min(hours)
        while hour <= last:
            raw = hours.get(hour)
            if hour in good:
                result[*series, hour] = (raw, raw, "measured")
            else:
                found = []
                for step in (-168 * HOUR, 168 * HOUR):
                    at = hour + step
                    while first <= at <= last and at not in good:
                        at += step
                    found += [good[at]] if at in good else []
                value = sum(found) / len(found) if found else None
                result[*series, hour] = (raw, value, "estimated" if found else "missing")
            hour += HOUR
    return result


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(data_root, request):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip("no such folder")
    return path


@pytest.fixture(scope="module")
def last(folder):
    return harmonised(folder)


def test_harmonise_readings(spark, folder, last):
    names = {n["node_id"]: n["node_name"] for n in brute_force.rows(os.path.join(folder, "meter_nodes.parquet"))}
    got = {
        (r.node_id, r.func, r.utl, r.ts): (r.account_id, r.unit, r.value, r.node_name)
        for r in billing.harmonise_readings(spark, folder).toLocalIterator()
    }
    assert got == {key: (*row, names.get(key[0])) for key, row in last.items()}


def test_fill_missing_hours(spark, folder, last):
    want = filled(hours_of_series(last))
    got = {
        (r.account_id, r.node_id, r.func, r.utl, r.hour): (r.raw_value, r.value, r.status)
        for r in billing.fill_missing_hours(spark, folder).toLocalIterator()
    }
    assert got == want


def test_plan_refetches(spark, folder, last):
    roots = {a["account_id"]: a["node_id"] for a in brute_force.rows(os.path.join(folder, "meter_accounts.parquet"))}
    known = {(u["utl"], u["func"]) for u in brute_force.rows(os.path.join(folder, "utility_types.parquet"))}
    lost = defaultdict(lambda: defaultdict(set))
    for (account, node, func, utl), hours in hours_of_series(last).items():
        if roots.get(account) is not None and (utl, func) in known:
            hour = min(hours)
            while hour < max(hours):
                if hour not in hours:
                    lost[account, f"{utl}[{func}]"][hour].add(node)
                hour += HOUR
    want = set()
    for (account, selector), hours in lost.items():
        for begin in (h for h in hours if h - HOUR not in hours):
            end, nodes, missing = begin, set(), 0
            while end in hours:
                nodes, missing, end = nodes | hours[end], missing + len(hours[end]), end + HOUR
            bounds = [int((x - brute_force.EPOCH).total_seconds()) for x in (begin, end)]
            want.add((account, roots[account], selector, *bounds, len(nodes), missing))
    rows = billing.plan_refetches(spark, folder).collect()
    assert want and {tuple(r) for r in rows} == want and len(rows) == len(want)


def test_allocate_invoice_costs(spark, folder, last):
    lines, _ = brute_force.load_invoice_lines(os.path.join(folder, "invoice_responses.parquet"))
    use = defaultdict(list)
    for (account, node, func, utl, hour), (_, value, _) in filled(hours_of_series(last)).items():
        if func == "con" and node is not None and value is not None:
            use[account, utl].append((hour, node, Fraction(str(round(value, 4)))))
    want = {}
    for (account, start, part), line in lines.items():
        used = defaultdict(Fraction)
        for hour, node, value in use[account, PARTS.get(part)]:
            if start <= hour < line["end_date"]:
                used[node] += value
        used = {node: value for node, value in used.items() if value > 0}
        cents = round(line["total_cost_with_vat"] * 100)
        if not used:
            want[account, start, part, None] = (None, cents)
            continue
        sign = -1 if cents < 0 else 1
        exact = {node: abs(cents) * value / sum(used.values()) for node, value in used.items()}
        shares = {node: int(share) for node, share in exact.items()}
        ranked = sorted(exact, key=lambda node: (shares[node] - exact[node], node))
        for node in ranked[: abs(cents) - sum(shares.values())]:
            shares[node] += 1
        for node, share in shares.items():
            want[account, start, part, node] = (float(used[node]), sign * share)
    got = {
        (r.account_id, r.start_date, r.part_name, r.node_id): (r.usage, int(r.amount * 100))
        for r in billing.allocate_invoice_costs(spark, folder).collect()
    }
    assert got == want
    assert any(key[3] is not None for key in want)


def test_fetch_from_recorded_exchanges(spark, folder):
    path = os.path.join(folder, "recorded_exchanges.parquet")
    if not os.path.exists(path):
        pytest.skip("no recorded exchanges")
    domains = {a["account_id"]: a["domain"] for a in brute_force.rows(os.path.join(folder, "meter_accounts.parquet"))}
    answers = {}
    for x in sorted(brute_force.rows(path), key=lambda x: (x["recorded_at"], x["exchange_id"])):
        if x["interval"] == "H" and x["range_to"] is None:
            answers[x["domain"], x["node_id"], x["selector"], x["range_from"]] = (x["http_status"], x["body"])
    want = {}
    for r in readings.resume_ranges(spark, folder).collect():
        since = None if r.from_ts is None else int((r.from_ts - brute_force.EPOCH).total_seconds()) // 3600 * 3600
        asked = (domains[r.account_id], r.node_id, r.selector, since)
        want[r.account_id, r.selector] = (since, *answers.get(asked, (TRANSPORT_ERROR, None)))
    rows = readings.fetch_reading_ranges(spark, folder).collect()
    assert {(r.account_id, r.selector): (r.range_from, r.http_status, r.body) for r in rows} == want
    assert len({r.response_id for r in rows}) == len(want)
    assert any(status == 200 for _, status, _ in want.values())
