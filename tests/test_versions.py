"""Versions of the stored readings: stops, repeated runs, compaction, huge values.

The responses are made up for the test."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from test_golden import FIRST, SECOND, reading_responses

from meterflow.plans import  readings
from meterflow.plans.landing import Landing
from meterflow.sinks.readings import ReadingsStore

CUTOFF = dt.datetime(2024, 1, 1, 0, 30)


def _rows(df):
    return sorted(map(str, df.collect()))


def _files(folder):
    return {os.path.join(at, x) for at, _, names in os.walk(folder) for x in names if x.endswith(".parquet")}


def _hours(spark, hours, value=1.0, landed="2024-05-01", node=1, utl="ELEC"):
    """Cleaned writes of one node, one for each hour."""
    rows = [(7, node, "n", "con", "kWh", utl, hour, value, dt.datetime.fromisoformat(landed), i) for i, hour in enumerate(hours)]
    schema = (
        "account_id BIGINT, node_id BIGINT, node_name STRING, func STRING, unit STRING, utl STRING, "
        "ts TIMESTAMP_NTZ, value DOUBLE, landed_at TIMESTAMP, response_id BIGINT"
    )
    return spark.createDataFrame(rows, schema).withColumns({x: F.lit(0) for x in ("node_pos", "series_pos", "point_pos")})


def _stop(*_args, **_kwargs):
    raise RuntimeError("stopped")


@pytest.fixture
def landing(spark, scratch):
    both = reading_responses(spark, [FIRST, SECOND])
    both.coalesce(1).write.parquet(os.path.join(scratch, "reading_responses.parquet"))
    return scratch


def test_an_upsert_writes_each_row_once(spark, scratch):
    store = ReadingsStore(spark, os.path.join(scratch, "readings"))
    hours = [dt.datetime(2024, 1, day, hour) for day in (1, 2) for hour in range(3)]
    store.upsert(_hours(spark, hours))
    assert store.upsert(_hours(spark, hours[3:5], 9.0, "2024-05-02")) == ["2024-01-02"]
    assert len(os.listdir(f"{store.path}/rows")) == 2
    assert store.files_by_month() == {"2024-01": 2}
    assert [row["value"] for row in store.read().orderBy("ts").collect()] == [1.0, 1.0, 1.0, 9.0, 9.0, 1.0]


@pytest.mark.parametrize("job", [readings.incremental_catch_up, readings.upsert_readings])
def test_a_repeated_run_writes_no_file(spark, landing, job, scratch):
    first = _rows(job(spark, landing, CUTOFF))
    kept = _files(Landing(spark, landing).root)
    assert _rows(job(spark, landing, CUTOFF)) == first
    assert _files(Landing(spark, landing).root) == kept


@pytest.mark.parametrize(("step", "nth"), [("_commit", 1), ("marks", 1), ("_commit", 2), ("_commit", 3)])
def test_a_catch_up_may_stop_at_any_step(spark, scratch, monkeypatch, step, nth):
    """The correction of an hour before the marks is ignored, wherever the first run stopped."""
    both = reading_responses(spark, [FIRST, SECOND])
    folders = [os.path.join(scratch, name) for name in ("whole", "stopped")]
    for folder in folders:
        both.coalesce(1).write.parquet(os.path.join(folder, "reading_responses.parquet"))
    whole = _rows(readings.incremental_catch_up(spark, folders[0], CUTOFF))

    calls = []
    original = getattr(ReadingsStore, step)

    def stopping(self, *args, **kwargs):
        calls.append(step)
        if len(calls) == nth:
            _stop()
        return original(self, *args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(ReadingsStore, step, stopping)
        try:
            readings.incremental_catch_up(spark, folders[1], CUTOFF)
        except RuntimeError:
            pass
    assert _rows(readings.incremental_catch_up(spark, folders[1], CUTOFF)) == whole


def test_readers_keep_their_version_and_writers_dont_overlap(spark, scratch):
    store = ReadingsStore(spark, os.path.join(scratch, "readings"))
    assert not store.exists() and store.read().isEmpty() and store.marks().isEmpty()
    hours = [dt.datetime(2024, 1, d, 5) for d in (1, 2, 3)]
    store.upsert(_hours(spark, hours), {"seen": "a"})
    reader, version = store.read(), store.version()
    assert store.upsert(_hours(spark, hours[1:2], 9.0, "2024-05-02")) == ["2024-01-02"]
    assert [r["value"] for r in reader.collect()] == [1.0] * 3
    assert sorted(r["value"] for r in store.read().collect()) == [1.0, 1.0, 9.0]
    assert store.version().notes == {"seen": "a"}
    with pytest.raises(RuntimeError, match="another job"):
        store._commit(version, {}, {})
    old = store.unused_folders(versions=1)
    assert len([x for x in old if "/versions/" in x]) == 1
    assert not any(f"written={w}" in x for x in old for w in store.version().folders.values())


def test_compacted_months_take_late_corrections(spark, scratch):
    store = ReadingsStore(spark, os.path.join(scratch, "readings"))
    january = [dt.datetime(2024, 1, d, h) for d in range(1, 6) for h in (0, 23)]
    february = [dt.datetime(2024, 2, d) for d in (1, 2)]
    store.upsert(_hours(spark, january + february))
    before, marks = _rows(store.read()), _rows(store.marks())
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ReadingsStore, "_commit", _stop)
        with pytest.raises(RuntimeError):
            store.compact(dt.date(2024, 2, 20))
    assert _rows(store.read()) == before
    assert store.compact(dt.date(2024, 2, 20)) == ["2024-01"]
    assert store.files_by_month() == {"2024-01": 1, "2024-02": 2}
    assert store.compact(dt.date(2024, 2, 20)) == []
    assert (_rows(store.read()), _rows(store.marks())) == (before, marks)

    late = [dt.datetime(2024, 1, 3, 0), dt.datetime(2024, 1, 30)]
    assert store.upsert(_hours(spark, late, None, "2024-06-01")) == ["2024-01"]
    assert {r["ts"] for r in store.read().where("value is null").collect()} == set(late)
    assert store.read().count() == len(before) + 1
    start, end = (F.lit(x).cast("timestamp_ntz") for x in ("2024-01-04 00:00:00", "2024-02-01 00:00:00"))
    opened = store.read_days(start, end).select("_metadata.file_path").distinct()
    assert {x["file_path"].split("period=")[1][:10].strip("/") for x in opened.collect()} >= {"2024-02-01"}
    assert opened.count() == 2


def test_marks_follow_a_reading_to_its_new_account(spark, scratch):
    store = ReadingsStore(spark, os.path.join(scratch, "readings"))
    hours = [dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)]
    store.upsert(_hours(spark, hours))
    store.upsert(_hours(spark, hours[1:], landed="2024-05-02").withColumn("account_id", F.lit(8).cast("long")))
    assert {(r["account_id"], r["mark"]) for r in store.marks().collect()} == {(7, hours[0]), (8, hours[1])}


def test_stored_sums_and_marks_need_no_hourly_row(spark, landing):
    marks = _rows(readings.high_water_marks(spark, landing))
    readings.load_readings(spark, landing)
    stored = readings.high_water_marks(spark, landing)
    assert _rows(stored) == marks
    assert all("/sums/" in x for x in stored.inputFiles())


def test_compaction_job_keeps_every_reading(spark, small_dir):
    rows = readings.compact_readings_store(spark, small_dir).collect()
    months = readings.readings(spark, small_dir).groupBy(F.date_trunc("month", "ts").alias("m")).count().collect()
    assert {(r["month"], r["row_count"]) for r in rows} == {(r["m"].replace(tzinfo=None), r["count"]) for r in months}
    assert all(r["files_after"] <= r["files_before"] for r in rows)
    assert sum(r["files_after"] for r in rows) < sum(r["files_before"] for r in rows) / 5
