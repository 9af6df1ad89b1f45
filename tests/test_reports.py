"""Reports over whole tables agree with pandas computations over the
brute-force readings and invoice lines."""

import datetime as dt
import os
from decimal import Decimal

import pandas as pd
import pytest

import brute_force
from meterflow.plans import analytics, invoices, monitoring, readings

AS_OF = dt.datetime(2024, 12, 15)
PARTS = {"ELEC": "Elenergi", "HW": "Varmvatten", "CW": "Kallvatten"}


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def frames(folder):
    reads, _ = brute_force.load_readings(os.path.join(folder, "reading_responses.parquet"))
    lines, _ = brute_force.load_invoice_lines(os.path.join(folder, "invoice_responses.parquet"))
    r = pd.DataFrame(
        [(a, *k, v) for k, (a, v) in reads.items()],
        columns=["account_id", "node_id", "node_name", "func", "unit", "utl", "ts", "value"],
    )
    li = pd.DataFrame(
        [(k[0], k[1], k[2], d["rate_with_vat"]) for k, d in lines.items()],
        columns=["account_id", "start_date", "part_name", "rate"],
    )
    return r, li


def _latest_rates(li):
    cur = li[li.start_date <= AS_OF].sort_values("start_date")
    return cur.groupby(["account_id", "part_name"]).tail(1)


def test_latest_rates(spark, folder, frames):
    _, li = frames
    want = {(r.account_id, r.part_name): r.rate for r in _latest_rates(li).itertuples()}
    got = {
        (r.account_id, r.part_name): float(r.rate_with_vat)
        for r in invoices.latest_rates(spark, folder).collect()
    }
    assert got == want


def test_high_water_marks_and_negative(spark, folder, frames):
    r, _ = frames
    want = r.groupby(["account_id", "utl"], dropna=False).ts.max().to_dict()
    got = {(x.account_id, x.utl): pd.Timestamp(x.mark) for x in readings.high_water_marks(spark, folder).collect()}
    assert got == want
    neg = r[(r.func != "val") & r.value.notna() & (r.value < 0)]
    assert monitoring.negative_consumption(spark, folder).count() == len(neg)


def test_duplicate_hours_after_rename(spark, folder, frames):
    r, _ = frames
    counts = r.groupby(["node_id", "func", "unit", "utl", "ts"], dropna=False).size()
    want = int((counts >= 2).sum())
    assert monitoring.duplicate_hours_after_rename(spark, folder).count() == want


def test_top_nodes_monthly(spark, folder, frames):
    r, _ = frames
    e = r[(r.utl == "ELEC") & (r.func == "con")].copy()
    e["month"] = (e.ts + pd.Timedelta(hours=1)).dt.to_period("M").dt.start_time
    e = e[e.value.notna()]
    usage = e.groupby(["account_id", "node_id", "month"]).value.apply(
        lambda s: float(sum(Decimal(str(v)) for v in s))
    ).reset_index()
    usage = usage.sort_values(["account_id", "month", "value", "node_id"], ascending=[True, True, False, True])
    usage["rank"] = usage.groupby(["account_id", "month"]).cumcount() + 1
    want = {(x.account_id, x.month, x.rank): (x.node_id, x.value) for x in usage[usage["rank"] <= 3].itertuples()}
    got = {
        (x.account_id, pd.Timestamp(x.month), x.rank): (x.node_id, x.usage)
        for x in analytics.top_nodes_monthly(spark, folder).collect()
    }
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0] and abs(got[k][1] - want[k][1]) < 1e-9
