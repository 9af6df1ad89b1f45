"""Loads of newly landed files, quarantine tables and published tables.

The responses are made up for the test."""

import datetime as dt
import os

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from test_golden import FIRST, INVOICES, SECOND, invoice_responses, reading_responses
from meterflow.plans import invoices, readings
from meterflow.plans.landing import Landing
from meterflow.sinks.store import InvoiceLinesStore


def _rows(df):
    return sorted(map(str, df.collect()))


def _land(df, folder, table):
    df.coalesce(1).write.mode("append").parquet(os.path.join(folder, f"{table}.parquet"))


def _unread(spark, folder):
    land = Landing(spark, folder)
    return land.unloaded_readings(land.readings_store()).unread()


@pytest.fixture
def landing(spark, scratch):
    """A folder with one good and one broken response of either kind."""
    both = reading_responses(spark, [FIRST, SECOND])
    broken = both.where("response_id = 1").withColumns({"response_id": F.lit(9).cast("long"), "body": F.lit("[{")})
    _land(both.where("response_id = 1").unionByName(broken), scratch, "reading_responses")
    lines = invoice_responses(spark, [INVOICES])
    failed = lines.withColumns({"response_id": F.lit(9).cast("long"), "http_status": F.lit(500)})
    _land(lines.unionByName(failed), scratch, "invoice_responses")
    return scratch


def test_a_load_reads_new_files_only_and_reports_parse_nothing(spark, landing):
    readings.load_readings(spark, landing)
    _land(reading_responses(spark, [FIRST, SECOND]).where("response_id = 2"), landing, "reading_responses")
    new = _unread(spark, landing)
    assert [row["response_id"] for row in new.collect()] == [2]
    report = readings.high_water_marks(spark, landing)
    assert "from_json" not in report._jdf.queryExecution().toString()

    loaded = _rows(readings.load_readings(spark, landing))
    assert loaded == _rows(Landing(spark, landing, use_stored=False).readings())
    assert _unread(spark, landing) is None
    assert _rows(readings.readings(spark, landing)) == loaded


def test_catch_up_takes_in_what_landed_since_its_last_run(spark, scratch):
    both = reading_responses(spark, [FIRST, SECOND])
    cutoff = dt.datetime(2024, 1, 1, 0, 30)
    third = both.where("response_id = 2").withColumns(
        {
            "response_id": F.lit(3).cast("long"),
            "landed_at": F.col("landed_at") + F.expr("INTERVAL 1 HOUR"),
            "body": F.regexp_replace("body", "1719792000", "1719788400"),
        }
    )
    _land(both, scratch, "reading_responses")
    readings.incremental_catch_up(spark, scratch, cutoff)
    _land(third, scratch, "reading_responses")
    again = {(x.node_id, x.utl, x.ts): x.value for x in readings.incremental_catch_up(spark, scratch, cutoff).collect()}
    # The later response corrects an hour that the first run had passed already.
    assert again[1, "ELEC", dt.datetime(2024, 6, 30, 23)] == 1.0


def test_rejects_are_kept_and_malformed_bodies_counted(spark, landing):
    assert [(x.response_id, x.reason) for x in readings.validate_readings(spark, landing).collect()] == [(9, "malformed_json")]
    assert [(x.response_id, x.reason) for x in invoices.validate_invoices(spark, landing).collect()] == [(9, "http_status")]
    land = Landing(spark, landing)
    assert land.reading_rejects_store().read().count() == land.invoice_rejects_store().read().count() == 1
    bodies = Observation()
    assert {x.response_id for x in readings.scan_reading_payloads(spark, landing, bodies).collect()} == {1}
    assert bodies.get["malformed"] == 1


def test_a_stopped_invoice_rewrite_is_finished_by_the_next_run(spark, scratch, monkeypatch):
    land = Landing(spark, "unused", use_stored=False)
    responses = invoice_responses(spark, [INVOICES[2:], INVOICES])
    store = InvoiceLinesStore(spark, os.path.join(scratch, "lines"))
    store.insert_new(land.invoice_items(responses.where("response_id = 2")))

    def stop(self, staged):
        raise RuntimeError("stopped while publishing")

    earlier = land.invoice_items(responses.where("response_id = 1"))
    with monkeypatch.context() as patch:
        patch.setattr(InvoiceLinesStore, "_publish", stop)
        with pytest.raises(RuntimeError):
            store.insert_new(earlier)
    store.insert_new(earlier.where("false"))
    assert _rows(store.read()) == _rows(land.invoice_lines(responses))
