"""The scheduled load against plain Python, and runs that are taken up again."""

import datetime as dt
import json
import os

import pytest
from brute_force import EPOCH, clean_value, load_readings, parse_array, reading_reason, rows, to_ts

from meterflow.plans import readings, scheduled
from meterflow.plans.landing import REPORT_NOW, Landing, instant_literal
from meterflow.sinks.readings import ReadingsStore
from meterflow.sources.fetch import fetch_reading_ranges


def wanted_changes(folder):
    """{key: (account, value, old value, outcome)} of the run due at the reporting time."""
    stored, _ = load_readings(f"{folder}/reading_responses.parquet")
    marks = {}
    for key, (account, _) in stored.items():
        *_, utl, ts = key
        marks[account, utl] = max(marks.get((account, utl), ts), ts)
    exchanges = rows(f"{folder}/recorded_exchanges.parquet")
    exchanges.sort(key=lambda x: (x["recorded_at"], x["exchange_id"]))
    answers = {
        (x["domain"], x["node_id"], x["selector"], x["range_from"]): x
        for x in exchanges
        if x["interval"] == "H" and x["range_to"] is None
    }
    written = {}
    accounts = [x for x in rows(f"{folder}/meter_accounts.parquet") if x["node_id"] is not None]
    utilities = rows(f"{folder}/utility_types.parquet")
    for a, u in sorted(((a, u) for a in accounts for u in utilities), key=lambda x: (x[0]["account_id"], x[1]["utl"])):
        start = marks.get((a["account_id"], u["utl"]))
        if start is None and u["backfill_days"] is not None:
            start = REPORT_NOW.replace(minute=0) - dt.timedelta(days=u["backfill_days"])
        asked = None if start is None else int((start - EPOCH).total_seconds())
        answer = answers.get((a["domain"], a["node_id"], f"{u['utl']}[{u['func']}]", asked))
        if answer is None or reading_reason(answer):
            continue
        for node in parse_array(answer["body"]):
            for s in node["Result"]:
                for point in s["Values"]:
                    key = (node.get("ID"), node.get("Name"), s.get("Func"), s.get("Unit"), s.get("Utl"), to_ts(point["Time"]))
                    written[key] = a["account_id"], clean_value(point)
    changes = {}
    for key, (account, value) in written.items():
        old = stored[key][1] if key in stored else None
        outcome = "inserted" if key not in stored else "same" if value == old else "changed"
        changes[key] = account, value, old, outcome
    return changes


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_a_run_writes_what_plain_python_says(spark, folder, request):
    folder = request.getfixturevalue(folder)
    got = {tuple(x)[1:7]: (x[0], *x[7:]) for x in scheduled.run_scheduled_load(spark, folder).collect()}
    assert {outcome for *_, outcome in got.values()} == {"inserted", "same", "changed"}
    assert got == wanted_changes(folder)
    loaded = readings.load_readings(spark, folder).count()
    assert loaded == len(load_readings(f"{folder}/reading_responses.parquet")[0])


def test_a_stopped_run_asks_only_what_was_not_answered(spark, scratch, monkeypatch):
    calls = os.path.join(scratch, "calls")

    def transport(request):
        # Made up for the test: a stand-in for the metering API, which writes down each call.
        with open(calls, "a") as log:
            log.write(f"{request['utl']}\n")
        if request["utl"] == "HW":
            return 503, None
        values = [{"Time": 1706738400, "Value": len(request["utl"])}]
        return 200, json.dumps([{"ID": 7, "Result": [{"Utl": "SHARED", "Values": values}]}])

    planned = spark.createDataFrame(
        [(1, 7, utl, f"{utl}[con]", None) for utl in ("ELEC", "HW", "HEATING")],
        "account_id BIGINT, node_id BIGINT, utl STRING, selector STRING, from_ts TIMESTAMP_NTZ",
    )
    land, store = Landing(spark, scratch), ReadingsStore(spark, os.path.join(scratch, "readings"))

    def run(send):
        return scheduled.load_ranges(land, store, "first", planned, send, instant_literal(REPORT_NOW)).collect()

    def stop(*_):
        raise InterruptedError("stopped before the merge")

    with monkeypatch.context() as patch:
        patch.setattr(ReadingsStore, "upsert", stop)
        with pytest.raises(InterruptedError):
            run(lambda requests: fetch_reading_ranges(requests.where("utl <> 'HEATING'"), transport))
    assert not store.exists()
    for _ in range(2):
        [row] = run(lambda requests: fetch_reading_ranges(requests, transport))
        assert (row["value"], row["old_value"], row["outcome"]) == (7.0, None, "inserted")  # HEATING comes after ELEC
    with open(calls) as log:
        assert sorted(log.read().split()) == ["ELEC", "HEATING", "HW"]
    rejects = spark.read.parquet(f"{store.path}/runs/first/rejects").collect()
    assert {(x["utl"], x["reason"]) for x in rejects} == {("HW", "http_status")}


def test_a_branch_keeps_its_changes_and_its_files(spark, scratch):
    table = ReadingsStore(spark, os.path.join(scratch, "readings"))
    columns = "account_id BIGINT, node_id BIGINT, node_name STRING, func STRING, unit STRING, utl STRING, ts TIMESTAMP_NTZ"
    order = "value DOUBLE, landed_at TIMESTAMP, response_id BIGINT, node_pos INT, series_pos INT, point_pos INT"

    def write(store, value):
        row = (1, 7, "A", "con", "kWh", "ELEC", dt.datetime(2024, 5, 1), value, dt.datetime(2024, 6, int(value)), 1, 0, 0, 0)
        store.upsert(spark.createDataFrame([row], f"{columns}, {order}"))

    write(table, 1.0)
    trial = table.branch("trial")
    write(trial, 3.0)
    write(table, 2.0)
    assert [x["value"] for x in table.read().collect()] == [2.0]
    assert [x["value"] for x in table.branch("trial").read().collect()] == [3.0]
    unused = " ".join(table.unused_folders(versions=1))
    assert trial.version().folders["2024-05-01"] not in unused and "branches/trial/000000000001" in unused


def test_only_stored_readings_near_the_writes_are_compared(spark, scratch):
    """Made-up hours of two nodes, one without a utility."""
    hours = [dt.datetime(2024, 5, 1, hour) for hour in range(6)]
    schema = "node_id BIGINT, utl STRING, ts TIMESTAMP_NTZ"
    stored = spark.createDataFrame([(node, utl, ts) for node, utl in ((1, "HW"), (2, None)) for ts in hours], schema)
    writes = spark.createDataFrame([(2, None, hours[3]), (2, None, hours[4]), (3, "HW", hours[0])], schema)
    near = scheduled.near_writes(stored, writes, os.path.join(scratch, "spans"))
    assert sorted(map(tuple, near.collect())) == [(2, None, hours[3]), (2, None, hours[4])]
