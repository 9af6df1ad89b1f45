"""The scheduled load: ask for what is new, clean it and merge it, in one run."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow import schemas
from meterflow.operators.merge import readings_from_writes
from meterflow.plans.landing import REPORT_NOW, Landing, instant_literal
from meterflow.plans.readings import load_readings, resume_ranges
from meterflow.sinks.parsed import parsed_once, rejected
from meterflow.sinks.readings import ReadingsStore
from meterflow.sinks.requests import RequestLedger
from meterflow.sinks.store import READING_REJECTS_SCHEMA, QuarantineStore
from meterflow.sources.fetch import replay_reading_ranges

CHANGES = f"{schemas.READINGS}, old_value DOUBLE, outcome STRING"


def reading_changes(writes: DataFrame, stored: DataFrame) -> DataFrame:
    """What a batch of writes does to the stored readings, one row for each key written.

    ``old_value`` is the stored value; ``outcome`` is 'inserted' for a new key,
    'same' if the value stays (NULL equals NULL), else 'changed'.
    """
    old = stored.select(*[F.col(c).alias(f"_{c}") for c in schemas.READING_KEY], F.col("value").alias("old_value"))
    same_key = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in schemas.READING_KEY]
    # A stored time is never NULL, so it tells whether the key was there.
    outcome = (
        F.when(F.col("_ts").isNull(), "inserted")
        .when(F.col("value").eqNullSafe(F.col("old_value")), "same")
        .otherwise("changed")
    )
    joined = readings_from_writes(writes).join(old, same_key, "left")
    return joined.select(*schemas.READING_COLUMNS, "old_value", outcome.alias("outcome"))


def near_writes(stored: DataFrame, writes: DataFrame, path: str) -> DataFrame:
    """The stored readings of each node and utility between its first and last hour written.

    A batch writes few of the hours that its days hold, so that little is left to
    compare.  The spans are kept at ``path``: Spark then knows how small they are, and
    reads past the other readings without shuffling them.
    """
    spans = writes.groupBy(F.col("node_id").alias("_node_id"), F.col("utl").alias("_utl"))
    spans = spans.agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    spans.write.parquet(path)
    kept = stored.sparkSession.read.schema(spans.schema).parquet(path)
    is_near = F.col("ts").between(F.col("first_ts"), F.col("last_ts"))
    same_series = F.col("node_id").eqNullSafe(F.col("_node_id")) & F.col("utl").eqNullSafe(F.col("_utl"))
    return stored.join(kept, same_series & is_near, "left_semi")


def load_ranges(
    land: Landing,
    store: ReadingsStore,
    run: str,
    planned: DataFrame,
    send: Callable[[DataFrame], DataFrame],
    landed_at: F.Column,
) -> DataFrame:
    """Send a run's requests, merge the answers into ``store``, and return its changes.

    ``planned`` is as from ``resume_ranges``, and ``send`` answers such requests
    (see ``fetch_reading_ranges``).  The answers count as landed at ``landed_at``,
    in the order of account and utility.  One that can't load whole is noted with
    its reason, and changes nothing.

    A run that stopped goes on under the same name: what was answered isn't asked
    again.  One that has ended is not repeated; its changes are returned.
    """
    spark, folder = land.spark, f"{store.path}/runs/{run}"
    notes = store.version().notes
    if notes.get("run") != run:
        ledger = RequestLedger(spark, folder)
        answers = ledger.answers(ledger.requests(planned), send).withColumn("landed_at", landed_at)
        changes = f"{folder}/changes/{uuid.uuid4().hex}"
        with parsed_once(land.reading_verdicts(answers)) as (heads, writes):
            QuarantineStore(spark, f"{folder}/rejects", READING_REJECTS_SCHEMA).append(rejected(heads))
            days = {row[0] for row in writes.select(F.date_format("ts", "yyyy-MM-dd")).distinct().toLocalIterator()}
            periods = days | {day[:7] for day in days}
            touched = {p: written for p, written in store.version().folders.items() if p in periods}
            old = near_writes(store.read_folders(touched), writes, f"{folder}/spans/{uuid.uuid4().hex}")
            reading_changes(writes, old).write.parquet(changes)
            store.upsert(writes, {"run": run, "changes": changes})
        notes = store.version().notes
    return spark.read.schema(CHANGES).parquet(notes["changes"])


def run_scheduled_load(spark: SparkSession, data_dir: str, now: dt.datetime = REPORT_NOW) -> DataFrame:
    """Rehearse one run of the scheduled load, and return the readings it writes.

    Whatever has landed is loaded, every account and utility is asked for what
    came since, and the answers are taken from the recorded exchanges.  The run
    merges into a branch, so the readings table stays as its loads left it.
    """
    load_readings(spark, data_dir)
    land = Landing(spark, data_dir)
    loaded = land.readings_store()
    run = f"{now:%Y%m%dT%H%M%S}-{loaded.version().number}"
    domains = land.table("meter_accounts").select("account_id", "node_id", "domain").distinct()
    planned = resume_ranges(spark, data_dir, now).join(domains, ["account_id", "node_id"])
    exchanges = land.table("recorded_exchanges")
    # Answers land after everything that the table holds.
    newest = land.table("reading_responses").agg(F.max("landed_at")).scalar()
    landed_at = F.greatest(newest, instant_literal(now)) + F.expr("INTERVAL 1 SECOND")
    return load_ranges(
        land,
        loaded.branch(run),
        run,
        planned,
        lambda requests: replay_reading_ranges(requests, exchanges, instant_literal(now)),
        landed_at,
    )
