"""Keyed merges: last write wins for readings, first write wins for invoices.

Both are one aggregation keyed on the table key.  ``max_by``/``min_by`` are
declarative aggregates, so Spark combines map-side before the shuffle: a hot
building whose hours are re-fetched many times collapses to one row per key
and task before anything crosses the network.  ``groupBy`` treats NULL key
values as equal, which makes replays idempotent (NULL equals NULL).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow import schemas

READING_ORDER = ("landed_at", "response_id", "node_pos", "series_pos", "point_pos")
INVOICE_ORDER = ("landed_at", "response_id", "invoice_pos", "part_pos", "item_pos")


def _order(columns: Sequence[str]):
    return F.struct(*[F.col(c) for c in columns])


def last_write_wins(
    writes: DataFrame,
    key: Sequence[str] = schemas.READING_KEY,
    order: Sequence[str] = READING_ORDER,
    payload: Sequence[str] = ("account_id", "value"),
    keep_order: bool = False,
) -> DataFrame:
    """One row per key: the payload of the write with the greatest order.

    The winning value is kept even when it is NULL.  With ``keep_order`` the
    winner's order columns are returned too, so that later merges can compare
    stored rows with new writes.
    """
    carried = list(payload) + (list(order) if keep_order else [])
    win = F.max_by(F.struct(*[F.col(c) for c in carried]), _order(order)).alias("w")
    merged = writes.groupBy(*key).agg(win)
    return merged.select(*key, *[F.col(f"w.{c}").alias(c) for c in carried])


def first_write_wins(
    writes: DataFrame,
    key: Sequence[str] = schemas.INVOICE_LINE_KEY,
    order: Sequence[str] = INVOICE_ORDER,
    payload: Sequence[str] = (),
    keep_order: bool = False,
) -> DataFrame:
    """One row per key: the payload of the write with the least order."""
    carried = list(payload) + (list(order) if keep_order else [])
    win = F.min_by(F.struct(*[F.col(c) for c in carried]), _order(order)).alias("w")
    merged = writes.groupBy(*key).agg(win)
    return merged.select(*key, *[F.col(f"w.{c}").alias(c) for c in carried])


def readings_from_writes(writes: DataFrame, keep_order: bool = False) -> DataFrame:
    """The readings table of a set of cleaned writes (last write wins)."""
    # Rows are sorted by the key, and these columns alone tell nearly all of them apart.
    key = dict.fromkeys(["node_id", "ts", *schemas.READING_KEY])
    merged = last_write_wins(writes, list(key), keep_order=keep_order)
    cols = list(schemas.READING_COLUMNS) + (list(READING_ORDER) if keep_order else [])
    return merged.select(*cols)


def invoice_lines_from_items(items: DataFrame, keep_order: bool = False) -> DataFrame:
    """The invoice-lines table of cleaned candidate lines (first write wins)."""
    payload = [c for c in schemas.INVOICE_LINE_COLUMNS if c not in schemas.INVOICE_LINE_KEY]
    merged = first_write_wins(items, payload=payload, keep_order=keep_order)
    cols = list(schemas.INVOICE_LINE_COLUMNS) + (list(INVOICE_ORDER) if keep_order else [])
    return merged.select(*cols)
