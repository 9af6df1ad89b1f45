"""Point-level views agree with a plain-Python walk of the bodies."""

import json
import os

import pytest

import brute_force
from meterflow.plans import readings


class Num(str):
    """A JSON number kept as the text it was written with."""


def _points(folder):
    out = {}
    seen = set()
    for resp in brute_force.rows(os.path.join(folder, "reading_responses.parquet")):
        rid = resp["response_id"]
        if rid in seen or resp["http_status"] != 200:
            continue
        seen.add(rid)
        if brute_force.parse_array(resp["body"]) is None:
            continue
        nodes = json.loads(resp["body"], parse_float=Num, parse_int=Num)
        for n_pos, n in enumerate(nodes):
            for s_pos, s in enumerate(n.get("Result") or []):
                for p_pos, p in enumerate(s.get("Values") or []):
                    out[(rid, n_pos, s_pos, p_pos)] = p
    return out


def _json_text(v):
    if isinstance(v, Num):
        return str(v)
    return json.dumps(v, ensure_ascii=False, separators=(",", ":"))


@pytest.fixture(scope="module")
def folder(odd_dir):
    return odd_dir


def test_flatten_and_clean_points(spark, folder):
    want = _points(folder)
    flat = {
        (r.response_id, r.node_pos, r.series_pos, r.point_pos): r
        for r in readings.flatten_readings(spark, folder).collect()
    }
    assert flat.keys() == want.keys()
    for k, p in want.items():
        expect = None if "Value" not in p else _json_text(p["Value"])
        assert flat[k].value_json == expect, (k, p)
    clean = {
        (r.response_id, r.node_pos, r.series_pos, r.point_pos): (r.value, r.is_invalid)
        for r in readings.clean_reading_values(spark, folder).collect()
    }
    for k, p in want.items():
        raw = p.get("Value", "absent")
        if raw == "absent":
            assert clean[k] == (0.0, False)
            continue
        number = brute_force.number(float(raw) if isinstance(raw, Num) else raw)
        value = None if number is None else round(number, 3)
        assert clean[k] == (value, raw is not None and value is None), (k, p)


def test_flatten_invoice_quantity_text(spark, folder):
    from meterflow.plans import invoices

    want = {}
    seen = set()
    for resp in brute_force.rows(os.path.join(folder, "invoice_responses.parquet")):
        rid = resp["response_id"]
        if rid in seen or resp["http_status"] != 200 or brute_force.parse_array(resp["body"]) is None:
            continue
        seen.add(rid)
        for i_pos, inv in enumerate(json.loads(resp["body"], parse_float=Num, parse_int=Num)):
            for p_pos, part in enumerate(inv.get("Parts") or []):
                for t_pos, item in enumerate(part.get("Items") or []):
                    q = None if "Quantity" not in item else _json_text(item["Quantity"])
                    want[(rid, i_pos, p_pos, t_pos)] = q
    got = {
        (r.response_id, r.invoice_pos, r.part_pos, r.item_pos): r.quantity_json
        for r in invoices.flatten_invoices(spark, folder).collect()
    }
    assert got == want
