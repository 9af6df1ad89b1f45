"""Stored tables: replays and out-of-order batches give the batch result."""

import os

from test_golden import FIRST, INVOICES, SECOND, invoice_responses, reading_responses

from meterflow.plans.landing import Landing
from meterflow.sinks.readings import ReadingsStore
from meterflow.sinks.store import InvoiceLinesStore


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_readings_out_of_order_and_replayed(spark, scratch):
    land = Landing(spark, "unused", use_stored=False)
    both = reading_responses(spark, [FIRST, SECOND])
    first = both.where("response_id = 1")
    second = both.where("response_id = 2")
    store = ReadingsStore(spark, os.path.join(scratch, "readings"))
    touched = store.upsert(land.reading_writes(second))
    assert touched, "the first upsert creates day partitions"
    store.upsert(land.reading_writes(first))
    store.upsert(land.reading_writes(second))
    assert _rows(store.read()) == _rows(land.readings(both))


def test_invoice_lines_out_of_order_and_replayed(spark, scratch):
    land = Landing(spark, "unused", use_stored=False)
    responses = invoice_responses(spark, [INVOICES[2:], INVOICES])
    later = responses.where("response_id = 1")
    earlier_landed = responses.where("response_id = 2")
    # Response 1 landed first; feed the later one (2) first, then 1, then 2 again.
    store = InvoiceLinesStore(spark, os.path.join(scratch, "lines"))
    store.insert_new(land.invoice_items(earlier_landed))
    store.insert_new(land.invoice_items(later))
    store.insert_new(land.invoice_items(earlier_landed))
    assert _rows(store.read()) == _rows(land.invoice_lines(responses))
