"""Small hand-built payloads with known results (all rows are made up for
the test: ids, names, values and invoice texts are invented)."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from meterflow import schemas
from meterflow.plans.landing import Landing

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

FIRST = [
    {"ID": 1, "Name": "A", "Result": [
        {"Func": "con", "Unit": "kWh", "Utl": "ELEC", "Values": [
            {"Time": 1706738400, "Value": 1.0635}, {"Time": 1706742000, "Value": "2.5"},
            {"Time": 1719784800, "Value": 4}, {"Time": 1719788400, "Value": 8}]},
        {"Func": "con", "Unit": "m3", "Utl": "HW", "Values": [
            {"Time": 1706738400}, {"Time": 1706742000, "Value": None}]},
        {"Func": "con", "Unit": "m3", "Utl": "CW", "Values": [{"Time": 1706738400, "Value": "n/a"}]},
        {"Func": "con", "Unit": "kWh", "Utl": "HEAT", "Values": [{"Time": 1706738400, "Value": 3}]},
        {"Func": "val", "Unit": "C", "Utl": "T", "Values": [
            {"Time": 1706742000, "Value": 20}, {"Time": 1706745600, "Value": 22},
            {"Time": 1706749200, "Value": None}]}]},
    {"ID": 2, "Name": "B", "Result": [
        {"Func": "con", "Unit": "kWh", "Utl": "ELEC", "Values": [{"Time": 1706742000, "Value": 0.5}]},
        {"Func": "con", "Unit": "m3", "Utl": "CW", "Values": []}]},
    {"ID": 3, "Name": "C", "Result": []},
]
SECOND = [
    {"ID": 1, "Name": "A", "Result": [
        {"Func": "con", "Unit": "kWh", "Utl": "ELEC", "Values": [
            {"Time": 1719788400, "Value": 9}, {"Time": 1719792000, "Value": 7},
            {"Time": 1719792000, "Value": 1}]},
        {"Func": "con", "Unit": "kWh", "Utl": "HEAT", "Values": [{"Time": 1706738400, "Value": None}]}]},
    {"ID": 2, "Name": "B2", "Result": [
        {"Func": "con", "Unit": "kWh", "Utl": "ELEC", "Values": [{"Time": 1706742000, "Value": 0.5}]}]},
]
INVOICES = [
    {"Billing": {"Name": "Jan"}, "Start": 1704067200, "End": 1706745600, "Parts": [
        {"Name": "Elenergi", "VAT": 30, "Items": [
            {"Quantity": 100, "QuantityUnit": "kWh", "Total": 100, "Rate": 1, "Start": 1704067200, "End": 1706745600},
            {"Quantity": 1, "QuantityUnit": "st", "Total": 20, "Rate": 20, "Start": 1704067200, "End": 1706745600}]},
        {"Name": "Varmvatten", "VAT": 40, "Items": [
            {"QuantityUnit": "m3", "Total": 160, "Rate": 80, "Start": 1704067200, "End": 1706745600}]}]},
    {"Billing": {"Name": "Feb"}, "Start": 1706745600, "End": 1709251200, "Parts": [
        {"Name": "Elenergi", "VAT": 21.5, "Items": [
            {"Quantity": "100", "QuantityUnit": "kWh", "Total": 86, "Rate": 0.86, "Start": 1706745600, "End": 1709251200}]},
        {"Name": "Kallvatten", "VAT": 0}]},
    {"Billing": {"Name": "Feb-corrected"}, "Start": 1706745600, "End": 1709251200, "Parts": [
        {"Name": "Elenergi", "VAT": 50, "Items": [
            {"Quantity": 100, "QuantityUnit": "kWh", "Total": 200, "Rate": 2, "Start": 1706745600, "End": 1709251200}]}]},
    {"Billing": {"Name": "Future"}, "Start": 1735689600, "End": 1738368000, "Parts": [
        {"Name": "Elenergi", "VAT": 10, "Items": [
            {"Quantity": 10, "QuantityUnit": "kWh", "Total": 40, "Rate": 4, "Start": 1735689600, "End": 1738368000}]}]},
    {"Billing": {"Name": "Empty"}, "Start": 1709251200, "End": 1711929600},
]


def reading_responses(spark, bodies):
    rows = [
        (i + 1, 1, 1, "ELEC[con]", None, T0 + dt.timedelta(hours=i), T0 + dt.timedelta(hours=i), 200, json.dumps(b))
        for i, b in enumerate(bodies)
    ]
    return spark.createDataFrame(rows, schemas.READING_RESPONSES)


def invoice_responses(spark, bodies):
    rows = [(i + 1, 1, T0, T0 + dt.timedelta(hours=i), 200, json.dumps(b)) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.INVOICE_RESPONSES)


@pytest.fixture(scope="module")
def land(spark):
    return Landing(spark, "unused")


def test_first_batch(spark, land):
    r = land.readings(reading_responses(spark, [FIRST]))
    rows = r.collect()
    assert len(rows) == 12
    assert sum(x.value is None for x in rows) == 3
    by = {(x.node_id, x.utl, x.ts): x.value for x in rows}
    assert by[(1, "ELEC", dt.datetime(2024, 1, 31, 22))] == 1.063
    assert by[(1, "HW", dt.datetime(2024, 1, 31, 22))] == 0.0
    marks = r.groupBy("utl").agg(F.max("ts").alias("m")).where("utl = 'T'").collect()
    assert marks[0].m == dt.datetime(2024, 2, 1, 1)


def test_second_batch_last_write_wins(spark, land):
    r = land.readings(reading_responses(spark, [FIRST, SECOND])).collect()
    assert len(r) == 14
    assert sum(x.value is None for x in r) == 4
    elec = sum(x.value for x in r if x.utl == "ELEC" and x.value is not None)
    assert abs(elec - 18.563) < 1e-9
    by = {(x.node_name, x.utl, x.ts): x.value for x in r}
    assert by[("A", "ELEC", dt.datetime(2024, 6, 30, 23))] == 9.0
    assert by[("A", "ELEC", dt.datetime(2024, 7, 1, 0))] == 1.0
    assert by[("A", "HEAT", dt.datetime(2024, 1, 31, 22))] is None
    assert ("B2", "ELEC", dt.datetime(2024, 1, 31, 23)) in by


def test_invoice_lines_first_write_wins(spark, land):
    lines = land.invoice_lines(invoice_responses(spark, [INVOICES])).collect()
    got = {(x.billing_name, x.part_name): (x.quantity, x.total_cost_with_vat, x.rate_with_vat) for x in lines}
    assert got == {
        ("Jan", "Elenergi"): (Decimal("100.000"), Decimal("130.00"), Decimal("1.25")),
        ("Jan", "Varmvatten"): (Decimal("0.000"), Decimal("200.00"), Decimal("100.00")),
        ("Feb", "Elenergi"): (Decimal("100.000"), Decimal("107.50"), Decimal("1.07")),
        ("Future", "Elenergi"): (Decimal("10.000"), Decimal("50.00"), Decimal("5.00")),
    }


def test_missing_time_rejects_only_that_response(spark, land):
    bad = json.loads(json.dumps(FIRST))
    del bad[0]["Result"][1]["Values"][0]["Time"]
    verdicts = land.reading_verdicts(reading_responses(spark, [bad, SECOND])).collect()
    reasons = {v.response_id: v.reason for v in verdicts}
    assert reasons == {1: "missing_time", 2: None}


def test_null_quantity_voids_invoice_response(spark, land):
    bad = json.loads(json.dumps(INVOICES))
    bad[0]["Parts"][0]["Items"][0]["Quantity"] = None
    long_unit = json.loads(json.dumps(INVOICES))
    long_unit[0]["Parts"][0]["Items"][0]["QuantityUnit"] = "x" * 11
    v = land.invoice_verdicts(invoice_responses(spark, [bad, long_unit, INVOICES])).collect()
    assert {x.response_id: x.reason for x in v} == {1: "bad_quantity", 2: "too_long", 3: None}
    lines = land.invoice_lines(invoice_responses(spark, [bad, long_unit]))
    assert lines.count() == 0
