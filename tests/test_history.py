"""Write-history audits, approximate statistics and the reject monitor."""

import json
import math
import os
import shutil
from collections import defaultdict

import pytest

import brute_force
from meterflow.plans import approx, monitoring


@pytest.fixture(scope="module")
def folder(odd_dir):
    return odd_dir


def _writes(folder):
    seen, out = set(), defaultdict(list)
    for r in brute_force.rows(os.path.join(folder, "reading_responses.parquet")):
        if r["response_id"] in seen or brute_force.reading_reason(r) is not None:
            continue
        seen.add(r["response_id"])
        for n_pos, n in enumerate(json.loads(r["body"])):
            for s_pos, s in enumerate(n["Result"]):
                for p_pos, p in enumerate(s["Values"]):
                    key = (n.get("ID"), n.get("Name"), s.get("Func"), s.get("Unit"), s.get("Utl"),
                           brute_force.to_ts(p["Time"]))
                    out[key].append({
                        "order": (r["landed_at"], r["response_id"], n_pos, s_pos, p_pos),
                        "fresh": (r["fetched_at"], r["response_id"], n_pos, s_pos, p_pos),
                        "rid": r["response_id"],
                        "value": brute_force.clean_value(p),
                    })
    return out


def test_value_revisions_and_late_overwrites(spark, folder):
    writes = _writes(folder)
    want_rev, want_late = {}, {}
    for key, ws in writes.items():
        ws.sort(key=lambda w: w["order"])
        if len(ws) >= 2:
            values = {w["value"] for w in ws}
            want_rev[key] = (len(ws), len(values), ws[0]["value"], ws[-1]["value"], ws[0]["value"] != ws[-1]["value"])
        win = ws[-1]
        fresh = max(ws, key=lambda w: w["fresh"])
        if win["fresh"][0] < fresh["fresh"][0]:
            want_late[key] = (win["rid"], win["value"], fresh["rid"], fresh["value"])
    got_rev = {
        tuple(x[:6]): (x.n_writes, x.n_distinct_values, x.first_value, x.last_value, x.changed)
        for x in monitoring.value_revisions(spark, folder).collect()
    }
    assert got_rev == want_rev
    got_late = {
        tuple(x[:6]): (x.winning_response_id, x.value, x.freshest_response_id, x.freshest_value)
        for x in monitoring.late_overwrites(spark, folder).collect()
    }
    assert got_late == want_late


def test_approximations_within_bounds(spark, folder):
    reads, _ = brute_force.load_readings(os.path.join(folder, "reading_responses.parquet"))
    groups = defaultdict(list)
    days = defaultdict(set)
    for (node, _, func, unit, utl, ts), (_, v) in reads.items():
        if func == "con" and v is not None:
            groups[(utl, unit)].append(v)
        days[(utl, ts.date())].add(node)
    for x in approx.approx_hourly_quantiles(spark, folder).collect():
        vals = sorted(groups[(x.utl, x.unit)])
        n = len(vals)
        assert x.n == n
        for q, got in ((0.25, x.p25), (0.5, x.p50), (0.75, x.p75), (0.99, x.p99)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1e-9
    for x in approx.approx_distinct_nodes_daily(spark, folder).collect():
        exact = len(days[(x.utl, x.day)])
        assert abs(x.nodes - exact) <= max(1, 0.05 * exact) if exact < 20 else abs(x.nodes - exact) <= 0.05 * exact
