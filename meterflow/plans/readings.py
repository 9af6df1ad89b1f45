"""Reading jobs: scan, flatten, clean, validate, load and select readings.

Each job takes a Spark session and the folder holding the landed tables and
returns a DataFrame; jobs that maintain stored tables write them under the
session's workspace (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from meterflow import schemas
from meterflow.functions.cleaning import epoch_to_utc, with_clean_value
from meterflow.functions.keys import row_id
from meterflow.operators import payloads, series
from meterflow.sources import landed
from meterflow.plans.landing import (
    BATCH_CUTOFF,
    REPORT_NOW,
    Landing,
    instant_literal,
    ts_literal,
)
from meterflow.session import scratch_path, tables_root
from meterflow.sinks.parsed import parsed_once, rejected
from meterflow.sinks.readings import ReadingsStore
from meterflow.sources.fetch import replay_reading_ranges


# ------------------------------------------------------------ payload views


def scan_reading_payloads(
    spark: SparkSession, data_dir: str, bodies: Observation | None = None
) -> DataFrame:
    """One row per node entry of every 200 response whose body parses.

    Bodies that don't parse are counted on the way: once the result has been
    computed, ``bodies.get["malformed"]`` has their number, copies included.
    """
    parsed = landed.parse_reading_bodies(Landing(spark, data_dir).reading_responses)
    parsed = payloads.count_malformed(parsed, "nodes", bodies)
    entries = payloads.reading_node_entries(parsed)
    points = F.aggregate(
        F.coalesce(F.col("node.Result"), F.array()),
        F.lit(0),
        lambda acc, s: acc + F.coalesce(F.size(s["Values"]), F.lit(0)),
    )
    return entries.select(
        "response_id",
        F.col("node_pos").cast("int").alias("node_pos"),
        F.col("node.ID").alias("node_id"),
        F.col("node.Name").alias("node_name"),
        F.col("node.Result").isNotNull().alias("has_result"),
        F.coalesce(F.size("node.Result"), F.lit(0)).cast("int").alias("n_series"),
        points.cast("int").alias("n_points"),
    ).dropDuplicates(["response_id", "node_pos"])


def _distinct_points(points: DataFrame) -> DataFrame:
    return points.dropDuplicates(["response_id", "node_pos", "series_pos", "point_pos"])


def flatten_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per point of every 200 response whose body parses."""
    parsed = landed.parse_reading_bodies_with_value_text(
        Landing(spark, data_dir).reading_responses
    )
    return _distinct_points(payloads.flatten_reading_points(parsed))


def decode_epoch_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point times as UTC wall-clock timestamps (points without Time dropped)."""
    parsed = Landing(spark, data_dir).reading_verdicts()
    points = payloads.reading_points(parsed).select(
        "response_id", "node_pos", "series_pos", "point_pos", F.col("p.Time").alias("time_epoch")
    )
    return _distinct_points(points).where(F.col("time_epoch").isNotNull()).select(
        "response_id",
        "node_pos",
        "series_pos",
        "point_pos",
        epoch_to_utc(F.col("time_epoch")).alias("ts"),
    )


def clean_reading_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every point's value coerced to 3 decimals, with an invalid flag."""
    parsed = Landing(spark, data_dir).reading_verdicts()
    points = payloads.reading_points(parsed).withColumn("raw_value", F.col("p.Value"))
    cleaned = with_clean_value(points, "raw_value")
    return _distinct_points(
        cleaned.select("response_id", "node_pos", "series_pos", "point_pos", "value", "is_invalid")
    )


def validate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put rejected reading responses into the quarantine table, with the first
    reason that applies, and return that table."""
    land = Landing(spark, data_dir)
    quarantine = land.reading_rejects_store()
    quarantine.append(payloads.reading_rejects(land.reading_verdicts()))
    return quarantine.read()


# ------------------------------------------------------------------ loads


def _job_table(spark: SparkSession, data_dir: str, job: str, cutoff: dt.datetime) -> str:
    return os.path.join(tables_root(spark, data_dir), f"{job}-{cutoff:%Y%m%dT%H%M%S}")


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readings table of all landed responses (computed, not stored)."""
    return Landing(spark, data_dir).readings()


def load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch load: quarantine rejected responses, upsert every accepted point
    into the stored readings table, and return that table.

    Only files that landed since the last load are read, so replaying the same
    landing changes nothing.  What was loaded stays: a file that is replaced is
    merged like a new one, and withdrawing a file withdraws no reading.
    """
    land = Landing(spark, data_dir)
    store = land.readings_store()
    files = land.unloaded_readings(store)
    responses = files.unread()
    if responses is not None:
        verdicts = land.reading_verdicts(landed.spread(responses, spark))
        with parsed_once(verdicts, together=False) as (heads, writes):
            land.reading_rejects_store().append(rejected(heads))
            store.upsert(writes, {"files": files.save(f"{store.path}/files")})
    return store.read()


def merge_unread(
    land: Landing, store: ReadingsStore, note: str, landed_at: F.Column, marks: DataFrame | None = None
) -> None:
    """Merge the landed responses of a time range from files that ``note`` lacks."""
    files = land.unloaded_readings(store, note)
    responses = files.unread()
    if responses is not None:
        verdicts = land.reading_verdicts(landed.spread(responses.where(landed_at), land.spark))
        with parsed_once(verdicts, together=False) as (_, writes):
            if marks is not None:
                writes = series.at_or_after_marks(writes, marks)
            store.upsert(writes, {note: files.save(f"{store.path}/files")})


def split_at(cutoff: dt.datetime) -> tuple[F.Column, F.Column]:
    landed_at, limit = F.col("landed_at"), instant_literal(cutoff)
    return landed_at < limit, landed_at >= limit


def upsert_readings(
    spark: SparkSession, data_dir: str, cutoff: dt.datetime = BATCH_CUTOFF
) -> DataFrame:
    """Merge the responses landed from ``cutoff`` on into a stored table
    holding the readings of everything landed before it, and return that table.

    The table lives at a fixed place per landing and cut-off.  A later run merges
    only files that landed since, and one that was stopped is taken up again.
    """
    land = Landing(spark, data_dir)
    store = ReadingsStore(spark, _job_table(spark, data_dir, "upsert", cutoff))
    before, since = split_at(cutoff)
    merge_unread(land, store, "history", before)
    merge_unread(land, store, "batch", since)
    return store.read()


def incremental_catch_up(
    spark: SparkSession, data_dir: str, cutoff: dt.datetime = BATCH_CUTOFF
) -> DataFrame:
    """One catch-up run over a stored state of everything landed before
    ``cutoff``: responses landed later contribute only points at or after the
    stored high-water mark of their (account, utility); older corrections are
    ignored.

    The state and its marks are built by the first run.  Later ones read only
    files that have landed since and rewrite only the days these touch; with no
    new file, nothing is read or written.  What a run has taken in is noted in
    the same commit as its readings, so it may stop anywhere.
    """
    land = Landing(spark, data_dir)
    store = ReadingsStore(spark, _job_table(spark, data_dir, "catch_up", cutoff))
    before, since = split_at(cutoff)
    merge_unread(land, store, "history", before)
    marks = store.kept_marks()
    merge_unread(land, store, "batch", since, marks)
    return store.read()


def compact_readings_store(
    spark: SparkSession, data_dir: str, cutoff: dt.datetime = BATCH_CUTOFF
) -> DataFrame:
    """Join the small files of all months before ``cutoff`` that loads up to then
    left behind, merge what landed since, and return each month's rows and files.

    ``files_before`` and ``files_after`` count the files just before and after the
    compaction.  Each run builds its own table.
    """
    land = Landing(spark, data_dir)
    store = ReadingsStore(spark, scratch_path(spark, "compacted-readings"))
    before, since = split_at(cutoff)
    merge_unread(land, store, "history", before)
    files = [store.files_by_month()]
    store.compact(cutoff.date())
    files.append(store.files_by_month())
    merge_unread(land, store, "batch", since)
    months = store.read().groupBy(F.trunc(F.to_date("ts"), "month").cast("timestamp_ntz").alias("month")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_count"),
        F.count_distinct("node_id").alias("node_count"),
    )
    for name, counted in zip(("files_before", "files_after"), files, strict=True):
        rows = [(f"{month}-01 00:00:00", n) for month, n in counted.items()]
        counts = spark.createDataFrame(rows, f"start STRING, {name} BIGINT")
        counts = counts.select(F.col("start").cast("timestamp_ntz").alias("month"), name)
        months = months.join(F.broadcast(counts), "month", "left").fillna(0, [name])
    return months


# ------------------------------------------------------------- selections


def assign_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with a key-derived id that survives updates and reloads."""
    r = readings(spark, data_dir)
    return r.select(row_id(schemas.READING_KEY).alias("id"), *schemas.READING_KEY, "value")


def high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest stored reading hour per account and utility (NULL values count)."""
    return Landing(spark, data_dir).marks()


def resume_ranges(spark: SparkSession, data_dir: str, now: dt.datetime = REPORT_NOW) -> DataFrame:
    """Start bound of the next fetch per account root node and utility."""
    land = Landing(spark, data_dir)
    return series.resume_ranges(
        land.table("meter_accounts"),
        land.table("utility_types"),
        land.marks(),
        ts_literal(now),
    )


def fetch_reading_ranges(spark: SparkSession, data_dir: str, now: dt.datetime = REPORT_NOW) -> DataFrame:
    """Responses to the next fetch of every account and utility, answered from
    the recorded exchanges with the API."""
    land = Landing(spark, data_dir)
    requests = resume_ranges(spark, data_dir, now).join(
        land.table("meter_accounts").select("account_id", "domain"), "account_id"
    )
    return replay_reading_ranges(requests, land.table("recorded_exchanges"), instant_literal(now))


def select_series(
    spark: SparkSession, data_dir: str, node_id: int = 8, selector: str = "ELEC[con]"
) -> DataFrame:
    """Readings of one node for a utility selector such as ``ELEC[con]``."""
    land = Landing(spark, data_dir)
    return series.select_series(land.readings(), land.table("utility_types"), node_id, selector)


def filter_hour_range(
    spark: SparkSession,
    data_dir: str,
    start: dt.datetime | None = dt.datetime(2024, 3, 31, 0, 30),
    end: dt.datetime | None = dt.datetime(2024, 4, 2, 10, 45),
) -> DataFrame:
    """Readings with floor(start) <= ts < floor(end); a None bound is open."""
    return Landing(spark, data_dir).readings_between(
        None if start is None else ts_literal(start),
        None if end is None else ts_literal(end),
    )


def last_24_hours(
    spark: SparkSession, data_dir: str, account_id: int = 1, now: dt.datetime = REPORT_NOW
) -> DataFrame:
    """All readings of one account from the hour containing now minus a day."""
    since = ts_literal(now) - F.expr("INTERVAL 1 DAY")
    r = Landing(spark, data_dir).readings_between(since, None)
    return r.where(F.col("account_id") == F.lit(account_id))


def resample_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """One point per series and UTC hour, averaged for 'val', else summed."""
    return series.resample(readings(spark, data_dir), "hour")


def readings_report(
    spark: SparkSession,
    data_dir: str,
    start: dt.datetime = dt.datetime(2025, 1, 20),
    end: dt.datetime = dt.datetime(2025, 1, 24, 12),
) -> DataFrame:
    """Per node and series, the sorted list of (ts, value) over a range."""
    r = Landing(spark, data_dir).readings_between(ts_literal(start), ts_literal(end))
    return series.points_report(r)


def dedupe_landed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per landed response id with its number of copies."""
    raw = Landing(spark, data_dir).reading_responses
    others = [c for c in raw.columns if c != "response_id"]
    return raw.groupBy("response_id").agg(
        *[F.any_value(c).alias(c) for c in others], F.count(F.lit(1)).alias("copies")
    )


def node_rename_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (node, name) seen in parsed 200 responses, first/last seen."""
    parsed = Landing(spark, data_dir).reading_verdicts()
    entries = payloads.reading_node_entries(parsed, "fetched_at").select(
        "response_id", "fetched_at", F.col("node.ID").alias("node_id"),
        F.col("node.Name").alias("node_name"),
    )
    per_name = entries.groupBy("node_id", "node_name").agg(
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.countDistinct("response_id").alias("n_responses"),
    )
    names = per_name.groupBy(F.col("node_id").alias("_n_node")).agg(
        F.count(F.lit(1)).alias("n_names")
    )
    return per_name.join(names, F.col("node_id").eqNullSafe(F.col("_n_node"))).select(
        "node_id", "node_name", "first_seen", "last_seen", "n_responses", "n_names"
    )


def isolate_failed_utilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and utility: responses loaded, discarded, and points loaded."""
    verdicts = Landing(spark, data_dir).reading_verdicts()
    n_points = F.aggregate(
        F.coalesce(F.col("nodes"), F.array()),
        F.lit(0),
        lambda acc, n: acc
        + F.aggregate(
            F.coalesce(n["Result"], F.array()),
            F.lit(0),
            lambda a, s: a + F.coalesce(F.size(s["Values"]), F.lit(0)),
        ),
    )
    per_response = verdicts.select(
        "response_id",
        "account_id",
        "utl",
        F.col("reason").isNull().alias("loaded"),
        n_points.cast("long").alias("n_points"),
    ).dropDuplicates(["response_id"])
    return per_response.groupBy("account_id", "utl").agg(
        F.count(F.lit(1)).alias("n_responses"),
        F.count(F.when(F.col("loaded"), 1)).alias("n_loaded"),
        F.count(F.when(~F.col("loaded"), 1)).alias("n_failed"),
        F.coalesce(F.sum(F.when(F.col("loaded"), F.col("n_points"))), F.lit(0))
        .cast("long")
        .alias("points_loaded"),
    )
