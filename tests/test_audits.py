"""Response-level and invoice audits agree with plain-Python walks."""

import json
import os
from collections import defaultdict

import pytest

import brute_force
from meterflow.plans import invoices, readings


@pytest.fixture(scope="module")
def folder(odd_dir):
    return odd_dir


def _distinct(folder, table):
    seen, out = set(), []
    for r in brute_force.rows(os.path.join(folder, f"{table}.parquet")):
        if r["response_id"] not in seen:
            seen.add(r["response_id"])
            out.append(r)
    return out


def test_scan_reading_payloads(spark, folder):
    want = {}
    for r in _distinct(folder, "reading_responses"):
        if r["http_status"] != 200:
            continue
        nodes = brute_force.parse_array(r["body"])
        if nodes is None:
            continue
        for pos, n in enumerate(nodes):
            result = n.get("Result")
            want[(r["response_id"], pos)] = (
                n.get("ID"), n.get("Name"), result is not None, len(result or []),
                sum(len(s.get("Values") or []) for s in result or []),
            )
    got = {
        (x.response_id, x.node_pos): (x.node_id, x.node_name, x.has_result, x.n_series, x.n_points)
        for x in readings.scan_reading_payloads(spark, folder).collect()
    }
    assert got == want


def test_isolate_failed_utilities(spark, folder):
    want = defaultdict(lambda: [0, 0, 0, 0])
    for r in _distinct(folder, "reading_responses"):
        key = (r["account_id"], r["selector"].split("[", 1)[0])
        w = want[key]
        w[0] += 1
        if brute_force.reading_reason(r) is None:
            w[1] += 1
            w[3] += sum(len(s["Values"]) for n in json.loads(r["body"]) for s in n["Result"])
        else:
            w[2] += 1
    got = {
        (x.account_id, x.utl): [x.n_responses, x.n_loaded, x.n_failed, x.points_loaded]
        for x in readings.isolate_failed_utilities(spark, folder).collect()
    }
    assert got == dict(want)


def _accepted_items(folder):
    """(arrival order, item fields) of every item of accepted invoice responses."""
    out = []
    for r in sorted(_distinct(folder, "invoice_responses"), key=lambda r: (r["landed_at"], r["response_id"])):
        if brute_force.invoice_reason(r) is not None:
            continue
        for i_pos, inv in enumerate(json.loads(r["body"])):
            for p_pos, part in enumerate(inv.get("Parts") or []):
                for t_pos, it in enumerate(part.get("Items") or []):
                    out.append({
                        "order": (r["landed_at"], r["response_id"], i_pos, p_pos, t_pos),
                        "key": (r["account_id"], brute_force.to_ts(inv["Start"]), part.get("Name")),
                        "part": (r["response_id"], i_pos, p_pos),
                        "billing_name": (inv.get("Billing") or {}).get("Name"),
                        "total": it["Total"],
                        "vat": part["VAT"],
                        "gross": round(it["Total"] + part["VAT"], 2),
                        "rate": round(it["Rate"] * 1.25, 2),
                    })
    return out


def test_invoice_corrections(spark, folder):
    versions = defaultdict(list)
    for it in _accepted_items(folder):
        versions[it["key"]].append(it)
    want = {}
    for key, its in versions.items():
        distinct = {(i["billing_name"], i["gross"], i["rate"]) for i in its}
        if len(distinct) >= 2:
            first = min(its, key=lambda i: i["order"])
            last = max(its, key=lambda i: i["order"])
            want[key] = (len(distinct), first["billing_name"], first["gross"], last["billing_name"], last["gross"])
    got = {
        (x.account_id, x.start_date, x.part_name): (
            x.n_versions, x.kept_name, float(x.kept_total), x.last_name, float(x.last_total)
        )
        for x in invoices.invoice_corrections(spark, folder).collect()
    }
    assert got == want


def test_vat_overcount_audit(spark, folder):
    items = _accepted_items(folder)
    first_part = {}
    for it in sorted(items, key=lambda i: i["order"]):
        first_part.setdefault(it["key"], it["part"])
    per_part = defaultdict(list)
    for it in items:
        if it["part"] == first_part[it["key"]]:
            per_part[it["key"]].append(it)
    want = {}
    for key, its in per_part.items():
        if len(its) >= 2:
            sum_gross = round(sum(i["gross"] for i in its), 2)
            true_gross = round(sum(i["total"] for i in its) + its[0]["vat"], 2)
            want[key] = (len(its), sum_gross, true_gross, round(sum_gross - true_gross, 2))
    got = {
        (x.account_id, x.start_date, x.part_name): (
            x.n_items, float(x.sum_gross), float(x.true_gross), float(x.overcount)
        )
        for x in invoices.vat_overcount_audit(spark, folder).collect()
    }
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0]
        assert all(abs(a - b) < 0.0051 for a, b in zip(got[k][1:], want[k][1:])), (k, got[k], want[k])


def test_invoice_statement(spark, folder):
    latest = {}
    for r in _distinct(folder, "invoice_responses"):
        if brute_force.invoice_reason(r) is None:
            k = r["account_id"]
            if k not in latest or (r["landed_at"], r["response_id"]) > (latest[k]["landed_at"], latest[k]["response_id"]):
                latest[k] = r
    want = {}
    for acc, r in latest.items():
        seq = 0
        for inv in json.loads(r["body"]):
            for part in inv.get("Parts") or []:
                for it in part.get("Items") or []:
                    want[(acc, seq)] = (part.get("Name"), round(it["Total"] + part["VAT"], 2), round(it["Rate"] * 1.25, 2))
                    seq += 1
    got = {
        (x.account_id, x.seq): (x.part_name, float(x.total_cost_with_vat), float(x.rate_with_vat))
        for x in invoices.invoice_statement(spark, folder).collect()
    }
    assert got == want
