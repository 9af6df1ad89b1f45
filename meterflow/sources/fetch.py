"""Parallel fetch of reading ranges from the metering API.

The request table (one row per account root node and utility, with the
resume bound from ``resume_ranges``) is spread over the cluster and each
task calls the caller's transport for its requests.  Every request yields
exactly one landed response row, success or failure, so the landing zone
records what was asked and what came back before anything is parsed.

The transport is a plain function ``transport(request) -> (status, body)``
that performs the HTTP call (authentication, retries and rate limits are
its business).  ``request`` is a dict with ``account_id``, ``node_id``,
``selector``, ``utl`` and ``from_epoch`` (epoch seconds on the hour, or
None for the whole history).  Per-request Python is inherent here: the work
is network I/O, one call per request.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow import schemas

Transport = Callable[[dict], tuple[int, str | None]]

# Status recorded when the transport itself raises (no HTTP status known).
TRANSPORT_ERROR = 599
_EPOCH = dt.datetime(1970, 1, 1)


def _epoch_hour(ts) -> int | None:
    if ts is None or pd.isna(ts):
        return None
    seconds = int((pd.Timestamp(ts).to_pydatetime().replace(tzinfo=None) - _EPOCH).total_seconds())
    return seconds - seconds % 3600


def fetch_reading_ranges(
    requests: DataFrame, transport: Transport, parallelism: int | None = None
) -> DataFrame:
    """Call the API once per request row and return the landed responses.

    ``requests`` has account_id, node_id, utl, selector and from_ts
    (TIMESTAMP_NTZ, NULL for the whole history).  The result has the landed
    reading-response schema; response_id is the row's ``request_id``, or a fresh
    one for each call if there is no such column.
    """
    if "request_id" not in requests.columns:
        requests = requests.withColumn("request_id", F.lit(None).cast("long"))
    n = parallelism or requests.sparkSession.sparkContext.defaultParallelism

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for r in pdf.itertuples(index=False):
                request = {
                    "account_id": int(r.account_id),
                    "node_id": int(r.node_id),
                    "utl": r.utl,
                    "selector": r.selector,
                    "from_epoch": _epoch_hour(r.from_ts),
                }
                fetched = dt.datetime.now(dt.timezone.utc)
                try:
                    status, body = transport(request)
                except Exception as exc:
                    status, body = TRANSPORT_ERROR, f"{type(exc).__name__}: {exc}"
                out.append(
                    {
                        "response_id": uuid.uuid4().int >> 65 if pd.isna(r.request_id) else int(r.request_id),
                        "account_id": request["account_id"],
                        "request_node_id": request["node_id"],
                        "selector": request["selector"],
                        "range_from": request["from_epoch"],
                        "fetched_at": fetched,
                        "landed_at": dt.datetime.now(dt.timezone.utc),
                        "http_status": int(status),
                        "body": body,
                    }
                )
            yield pd.DataFrame(out, columns=[c.split()[0] for c in schemas.READING_RESPONSES.split(", ")])

    spread = requests.select("account_id", "node_id", "utl", "selector", "from_ts", F.col("request_id").cast("string").alias("request_id")).repartition(
        n, "account_id", "utl"
    )
    return spread.mapInPandas(run, schemas.READING_RESPONSES)


def replay_reading_ranges(requests: DataFrame, exchanges: DataFrame, asked_at: Column) -> DataFrame:
    """Answer requests from recorded exchanges, without network access.

    ``requests`` is as for ``fetch_reading_ranges``, with the account's
    ``domain``.  A request is an hourly one without an upper bound; of several
    recorded answers the latest counts.  One that was never recorded lands as a
    transport error at ``asked_at``.  ``request_id``, if there, names the response.
    """
    asked = ["domain", "node_id", "selector", "range_from"]
    latest = (
        exchanges.where("interval = 'H' and range_to is null")
        .groupBy(*asked)
        .agg(F.max_by("exchange_id", F.struct("recorded_at", "exchange_id")).alias("exchange_id"))
        .withColumnsRenamed({"domain": "_domain", "node_id": "_node_id", "selector": "_selector", "range_from": "_from"})
    )
    matched = requests.withColumn("range_from", F.unix_seconds(F.col("from_ts").cast("timestamp"))).join(
        latest,
        (F.col("domain") == F.col("_domain"))
        & (F.col("node_id") == F.col("_node_id"))
        & (F.col("selector") == F.col("_selector"))
        & F.col("range_from").eqNullSafe(F.col("_from")),
        "left",
    )
    answers = exchanges.select("exchange_id", "recorded_at", "http_status", "body")
    answered = F.coalesce("recorded_at", asked_at)
    call = F.shiftrightunsigned(F.xxhash64("account_id", "selector", "range_from", answered), 1)
    if "request_id" in requests.columns:
        call = F.col("request_id")
    return matched.join(answers, "exchange_id", "left").select(
        call.alias("response_id"),
        "account_id",
        F.col("node_id").alias("request_node_id"),
        "selector",
        "range_from",
        answered.alias("fetched_at"),
        answered.alias("landed_at"),
        F.coalesce("http_status", F.lit(TRANSPORT_ERROR)).alias("http_status"),
        "body",
    )
