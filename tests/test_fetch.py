"""The fetch job lands one response per request and its output loads."""

import datetime as dt
import json

from pyspark.sql import functions as F

from meterflow.plans.landing import Landing
from meterflow.sources.fetch import TRANSPORT_ERROR, fetch_reading_ranges


def test_fetch_lands_every_request(spark):
    def fake_transport(request):
        # Made up for the test: a stand-in for the metering API.
        if request["utl"] == "HW":
            raise ConnectionError("made-up network failure")
        if request["utl"] == "CW":
            return 503, None
        start = request["from_epoch"] or 1706738400
        body = [{"ID": request["node_id"], "Name": "Made-up node", "Result": [
            {"Func": "con", "Unit": "kWh", "Utl": request["utl"],
             "Values": [{"Time": start, "Value": 1.5}, {"Time": start + 3600, "Value": "2"}]}]}]
        return 200, json.dumps(body)

    requests = spark.createDataFrame(
        [
            (1, 7, "ELEC", "ELEC[con]", dt.datetime(2024, 2, 1, 10, 30)),
            (1, 7, "HW", "HW[con]", None),
            (1, 7, "CW", "CW[con]", None),
            (2, 9, "ELEC", "ELEC[con]", None),
        ],
        "account_id BIGINT, node_id BIGINT, utl STRING, selector STRING, from_ts TIMESTAMP_NTZ",
    )
    landed = fetch_reading_ranges(requests, fake_transport).cache()
    rows = {(r.account_id, r.selector): r for r in landed.collect()}
    assert len(rows) == 4
    assert rows[(1, "ELEC[con]")].range_from == 1706781600
    assert rows[(1, "HW[con]")].http_status == TRANSPORT_ERROR
    assert rows[(1, "CW[con]")].http_status == 503
    readings = Landing(spark, "unused", use_stored=False).readings(landed)
    assert readings.count() == 4
    assert readings.where(F.col("value") == 2.0).count() == 2
