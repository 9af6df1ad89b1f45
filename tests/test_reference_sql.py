"""Spark jobs equal their reference SQL run in DuckDB on the same tables."""

import os

import duckdb
import pandas as pd
import pytest

from meterflow.plans import analytics, monitoring, readings
from meterflow.plans.sql import reference_sql

JOBS = {
    "landing_delay_stats": monitoring.landing_delay_stats,
    "resolve_account_nodes": analytics.resolve_account_nodes,
    "dedupe_landed_responses": readings.dedupe_landed_responses,
}


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("reading_responses", "meter_accounts", "meter_nodes"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(folder, t)}.parquet'")
    return con.execute(sql).fetch_df()


def _norm(v):
    if v is None or (not isinstance(v, (str, bytes)) and pd.isna(v)):
        return None
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    if hasattr(v, "isoformat"):
        text = v.isoformat()[:26]
        return text[:10] if text.endswith("T00:00:00") else text
    if isinstance(v, float):
        return round(v, 6)
    if hasattr(v, "item"):
        return v.item()
    return v


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_equals_reference_sql(spark, data_root, name):
    folder = os.path.join(data_root, "sf0.001")
    expected = _duck(folder, reference_sql(name))
    got = JOBS[name](spark, folder).toPandas()
    cols = list(expected.columns)
    assert list(got.columns) == cols
    assert _rows(got, cols) == _rows(expected, cols)


def _rows(df, cols):
    return sorted((tuple(_norm(v) for v in r) for r in df[cols].itertuples(index=False)), key=repr)
