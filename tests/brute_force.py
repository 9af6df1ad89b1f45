"""Plain-Python statement of the load rules, used as a brute-force check.

It walks every landed response one at a time with ``json`` and Python's own
``round`` (which rounds the exact binary value half to even), and keeps the
winning write per key in a dict.  Only for small test folders.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import pyarrow.parquet as pq

NUMERIC = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
EPOCH = dt.datetime(1970, 1, 1)


def rows(path):
    return pq.read_table(path).to_pylist()


def number(v):
    """The float a JSON value stands for, or None."""
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        x = float(v)
    elif isinstance(v, str):
        s = v.strip(" \t\n\r\f\v")
        if not NUMERIC.match(s):
            return None
        x = float(s)
    else:
        return None
    return x if math.isfinite(x) else None


def clean_value(point):
    if "Value" not in point:
        return 0.0
    x = number(point["Value"])
    return None if x is None else round(x, 3)


def to_ts(seconds):
    return EPOCH + dt.timedelta(seconds=seconds)


def parse_array(body):
    if body is None or not re.match(r"^\s*\[", body):
        return None
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    if not isinstance(doc, list) or not all(isinstance(n, dict) for n in doc):
        return None
    return doc


def reading_reason(resp):
    if resp["http_status"] != 200:
        return "http_status"
    nodes = parse_array(resp["body"])
    if nodes is None:
        return "malformed_json"
    if any(n.get("Result") is None for n in nodes):
        return "missing_result"
    series = [s for n in nodes for s in n["Result"]]
    if any(s.get("Values") is None for s in series):
        return "missing_values"
    for s in series:
        for p in s["Values"]:
            t = p.get("Time")
            if not isinstance(t, int) or isinstance(t, bool):
                return "missing_time"
    for n in nodes:
        if n.get("Name") is not None and len(n["Name"]) > 255:
            return "too_long"
        for s in n["Result"]:
            if any(s.get(k) is not None and len(s[k]) > 50 for k in ("Func", "Unit", "Utl")):
                return "too_long"
    return None


def load_readings(path):
    """{key: (account_id, value)} and {response_id: reason} for a table."""
    responses = rows(path)
    responses.sort(key=lambda r: (r["landed_at"], r["response_id"]))
    readings, rejects = {}, {}
    for resp in responses:
        reason = reading_reason(resp)
        if reason:
            rejects[resp["response_id"]] = reason
            continue
        for n in json.loads(resp["body"]):
            for s in n["Result"]:
                for p in s["Values"]:
                    key = (n.get("ID"), n.get("Name"), s.get("Func"), s.get("Unit"), s.get("Utl"),
                           to_ts(p["Time"]))
                    readings[key] = (resp["account_id"], clean_value(p))
    return readings, rejects


def invoice_reason(resp):
    if resp["http_status"] != 200:
        return "http_status"
    invoices = parse_array(resp["body"])
    if invoices is None:
        return "malformed_json"
    items = [(i, p, it) for i in invoices for p in (i.get("Parts") or []) for it in (p.get("Items") or [])]
    if any(i.get("Start") is None or i.get("End") is None for i in invoices) or any(
        p.get("VAT") is None or it.get("Total") is None or it.get("Rate") is None for i, p, it in items
    ):
        return "missing_field"
    if any("Quantity" in it and number(it["Quantity"]) is None for i, p, it in items):
        return "bad_quantity"
    for i, p, it in items:
        name = (i.get("Billing") or {}).get("Name")
        if (name is not None and len(name) > 64) or (p.get("Name") is not None and len(p["Name"]) > 64):
            return "too_long"
        if it.get("QuantityUnit") is not None and len(it["QuantityUnit"]) > 10:
            return "too_long"
    return None


def load_invoice_lines(path):
    """{(account, start, part): line dict} (first write wins) and rejects."""
    responses = rows(path)
    responses.sort(key=lambda r: (r["landed_at"], r["response_id"]))
    lines, rejects = {}, {}
    for resp in responses:
        reason = invoice_reason(resp)
        if reason:
            rejects[resp["response_id"]] = reason
            continue
        for inv in json.loads(resp["body"]):
            for part in inv.get("Parts") or []:
                for it in part.get("Items") or []:
                    key = (resp["account_id"], to_ts(inv["Start"]), part.get("Name"))
                    if key in lines:
                        continue
                    q = 0.0 if "Quantity" not in it else round(number(it["Quantity"]), 3)
                    lines[key] = {
                        "billing_name": (inv.get("Billing") or {}).get("Name"),
                        "end_date": to_ts(inv["End"]),
                        "quantity": q,
                        "quantity_unit": it.get("QuantityUnit"),
                        "total_cost_with_vat": round(it["Total"] + part["VAT"], 2),
                        "rate_with_vat": round(it["Rate"] * 1.25, 2),
                    }
    return lines, rejects
