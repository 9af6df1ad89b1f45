"""Batch loads agree with the brute-force statement of the rules."""

import os
from decimal import Decimal

import pytest

import brute_force
from meterflow.plans import invoices, readings
from meterflow.plans.landing import Landing


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"missing {path}")
    return path


def _reading_map(df):
    out = {}
    for r in df.collect():
        key = (r.node_id, r.node_name, r.func, r.unit, r.utl, r.ts)
        assert key not in out, f"duplicate key {key}"
        out[key] = (r.account_id, r.value)
    return out


def test_readings_match_brute_force(spark, folder):
    expected, rejects = brute_force.load_readings(os.path.join(folder, "reading_responses.parquet"))
    got = _reading_map(Landing(spark, folder, use_stored=False).readings())
    assert got == expected
    assert _reading_map(readings.load_readings(spark, folder)) == expected
    assert _reading_map(readings.readings(spark, folder)) == expected
    got_rejects = {r.response_id: r.reason for r in readings.validate_readings(spark, folder).collect()}
    assert got_rejects == rejects


def test_stored_load_equals_computed_and_replays(spark, folder):
    computed = _reading_map(Landing(spark, folder, use_stored=False).readings())
    first = _reading_map(readings.load_readings(spark, folder))
    again = _reading_map(readings.load_readings(spark, folder))
    assert first == computed
    assert again == computed


def test_invoice_lines_match_brute_force(spark, folder):
    expected, rejects = brute_force.load_invoice_lines(
        os.path.join(folder, "invoice_responses.parquet")
    )
    got = {}
    for r in invoices.load_invoice_lines(spark, folder).collect():
        key = (r.account_id, r.start_date, r.part_name)
        assert key not in got
        got[key] = {
            "billing_name": r.billing_name,
            "end_date": r.end_date,
            "quantity": float(r.quantity),
            "quantity_unit": r.quantity_unit,
            "total_cost_with_vat": float(r.total_cost_with_vat),
            "rate_with_vat": float(r.rate_with_vat),
        }
    assert got == expected
    got_rejects = {r.response_id: r.reason for r in invoices.validate_invoices(spark, folder).collect()}
    assert got_rejects == rejects


def test_upsert_and_insert_equal_full_load(spark, folder):
    full = _reading_map(Landing(spark, folder, use_stored=False).readings())
    assert _reading_map(readings.upsert_readings(spark, folder)) == full
    lines = {tuple(r) for r in Landing(spark, folder, use_stored=False).invoice_lines().collect()}
    assert {tuple(r) for r in invoices.insert_new_invoice_lines(spark, folder).collect()} == lines


def test_quantities_are_three_place_decimals(spark, folder):
    for r in invoices.load_invoice_lines(spark, folder).collect():
        assert r.quantity == r.quantity.quantize(Decimal("0.001"))
