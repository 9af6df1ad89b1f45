"""Validation and flattening of parsed reading and invoice payloads.

Validation happens on the nested arrays with higher-order functions, before
anything is exploded, so a rejected response never produces rows and no
shuffle is needed to decide its fate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from meterflow import schemas
from meterflow.functions.cleaning import (
    epoch_to_utc,
    gross_rate,
    gross_total,
    is_bad_quantity,
    with_clean_quantity,
    with_clean_value,
)
from meterflow.sources.landed import selector_utility

# Rejection reasons of a reading response, in the order they are tested.
READING_REASONS = (
    "http_status",
    "malformed_json",
    "missing_result",
    "missing_values",
    "missing_time",
    "too_long",
)
# Rejection reasons of an invoice response, in the order they are tested.
INVOICE_REASONS = ("http_status", "malformed_json", "missing_field", "bad_quantity", "too_long")


def explode_with_position(df: DataFrame, keep, array: str, pos: str, item: str) -> DataFrame:
    """One row per element of ``array`` with its 0-based position.

    Uses the outer form and drops the empty rows after it: for a plain
    ``posexplode`` Catalyst infers a ``size(array) > 0`` filter and pushes it
    below the projections, which would re-run the body parse for every
    reference to the parsed array.
    """
    exploded = df.select(*keep, F.posexplode_outer(array).alias(pos, item))
    return exploded.where(F.col(pos).isNotNull())


def _any(arr: Column, pred) -> Column:
    return F.coalesce(F.exists(arr, pred), F.lit(False))


def _longer(c: Column, limit: int) -> Column:
    return F.coalesce(F.length(c) > F.lit(limit), F.lit(False))


def _series(node: Column) -> Column:
    return node["Result"]


def reading_reason(nodes: Column, status: Column) -> Column:
    """Why a reading response cannot load (NULL when it can).

    A bad ``Value`` never rejects a response; a missing ``Result``, ``Values``
    or integer ``Time``, or an over-long name or series field, rejects it whole.
    """
    return (
        F.when(status != F.lit(200), F.lit("http_status"))
        .when(nodes.isNull(), F.lit("malformed_json"))
        .when(_any(nodes, lambda n: n["Result"].isNull()), F.lit("missing_result"))
        .when(
            _any(nodes, lambda n: _any(_series(n), lambda s: s["Values"].isNull())),
            F.lit("missing_values"),
        )
        .when(
            _any(
                nodes,
                lambda n: _any(
                    _series(n), lambda s: _any(s["Values"], lambda p: p["Time"].isNull())
                ),
            ),
            F.lit("missing_time"),
        )
        .when(
            _any(
                nodes,
                lambda n: _longer(n["Name"], schemas.MAX_NODE_NAME)
                | _any(
                    _series(n),
                    lambda s: _longer(s["Func"], schemas.MAX_SERIES_FIELD)
                    | _longer(s["Unit"], schemas.MAX_SERIES_FIELD)
                    | _longer(s["Utl"], schemas.MAX_SERIES_FIELD),
                ),
            ),
            F.lit("too_long"),
        )
    )


def with_reading_verdict(parsed: DataFrame) -> DataFrame:
    """Add ``utl`` (from the selector) and ``reason`` to parsed reading responses."""
    return parsed.withColumn("utl", selector_utility(F.col("selector"))).withColumn(
        "reason", reading_reason(F.col("nodes"), F.col("http_status"))
    )


def count_malformed(parsed: DataFrame, array: str, bodies: Observation | None = None) -> DataFrame:
    """Ids and parsed bodies, observing the number of ``malformed`` ones: those
    of 200 responses that are no JSON array."""
    malformed = F.count_if((F.col("http_status") == 200) & F.col(array).isNull())
    narrow = parsed.select("response_id", "http_status", array)
    return narrow.observe(bodies or "bodies", malformed.alias("malformed"))


def keep_accepted(verdicts: DataFrame, parsed: str) -> DataFrame:
    """Null the parsed array of rejected responses, so exploding it yields
    rows of accepted responses only.

    This replaces a filter on ``reason``: Catalyst would push such a filter
    below the projection and inline the reason expression, which refers to
    the parsed body several times, re-parsing every body once per reference.
    """
    return verdicts.withColumn(parsed, F.when(F.col("reason").isNull(), F.col(parsed)))


def reading_rejects(verdicts: DataFrame) -> DataFrame:
    """One row per rejected response: response_id, account_id, utl, reason.

    Deduplicated before filtering, so the filter stays above the aggregate.
    """
    return (
        verdicts.select("response_id", "account_id", "utl", "reason")
        .dropDuplicates(["response_id"])
        .where(F.col("reason").isNotNull())
    )


def reading_node_entries(parsed: DataFrame, *extra: str) -> DataFrame:
    """One row per element of each parsed body's node array."""
    return explode_with_position(parsed, [*extra, "response_id"], "nodes", "node_pos", "node")


def reading_series(parsed: DataFrame, *extra: str) -> DataFrame:
    """One row per series of each parsed body, with its raw points as ``values``."""
    keep = list(extra) + ["response_id"]
    nodes = explode_with_position(parsed, keep, "nodes", "node_pos", "node")
    nodes = nodes.select(
        *keep,
        "node_pos",
        F.col("node.ID").alias("node_id"),
        F.col("node.Name").alias("node_name"),
        F.col("node.Result").alias("result"),
    )
    keep = keep + ["node_pos", "node_id", "node_name"]
    series = explode_with_position(nodes, keep, "result", "series_pos", "s")
    return series.select(
        *keep,
        "series_pos",
        F.col("s.Func").alias("func"),
        F.col("s.Unit").alias("unit"),
        F.col("s.Utl").alias("utl"),
        F.col("s.Values").alias("values"),
    )


def series_points(series: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per point of each series, with its position and raw fields.

    Empty or absent arrays give no rows.  ``p`` is the raw point struct.  With
    ``tasks``, all points of a node and utility come to one of so many tasks: their
    arrays cross the network whole, and what groups by node, utility and more needs
    no other shuffle, which would move a row with the whole key for each point.
    """
    if tasks:
        series = series.repartition(tasks, "node_id", "utl")
    return explode_with_position(series, [c for c in series.columns if c != "values"], "values", "point_pos", "p")


def reading_points(parsed: DataFrame, *extra: str) -> DataFrame:
    """One row per point of each parsed body, with positions and raw fields."""
    return series_points(reading_series(parsed, *extra))


def value_json(value: Column, value_text: Column) -> Column:
    """A point's value as compact JSON text; NULL when absent.

    Numbers keep their decimal text (``2.0`` stays ``2.0``); when that text
    would be in exponent form the plain decimal of the VARIANT is used.
    Strings are quoted and escaped, JSON null is ``null``.
    """
    kind = F.schema_of_variant(value)
    is_number = kind.startswith("DECIMAL") | kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
    use_text = is_number & value_text.isNotNull() & ~value_text.contains("E")
    return F.when(value.isNull(), F.lit(None).cast("string")).when(use_text, value_text).otherwise(
        F.to_json(value)
    )


def flatten_reading_points(parsed: DataFrame) -> DataFrame:
    """Points with their raw time and value text (no validation).

    ``parsed`` comes from ``parse_reading_bodies_with_value_text``.
    """
    return reading_points(parsed).select(
        "response_id",
        "node_pos",
        "series_pos",
        "point_pos",
        "node_id",
        "node_name",
        "func",
        "unit",
        "utl",
        F.col("p.Time").alias("time_epoch"),
        value_json(F.col("p.Value"), F.col("p.ValueText")).alias("value_json"),
    )


#: Columns of a response that its writes carry.
_OF_RESPONSE = ("account_id", "landed_at", "fetched_at")


def reading_writes(accepted: DataFrame, tasks: int | None = None) -> DataFrame:
    """Cleaned writes of accepted responses, one per point.

    ``tasks`` brings those of a node and utility together (see ``series_points``).
    """
    return series_writes(reading_series(accepted, *_OF_RESPONSE), tasks)


def series_writes(series: DataFrame, tasks: int | None = None) -> DataFrame:
    """Cleaned writes of the series of accepted responses, one per point.

    Carries the arrival order (landed_at, response_id, node_pos, series_pos,
    point_pos) that decides which write of a key wins.
    """
    points = series_points(series, tasks)
    cleaned = with_clean_value(points.withColumn("raw_value", F.col("p.Value")), "raw_value")
    return cleaned.select(
        "account_id",
        "response_id",
        "landed_at",
        "fetched_at",
        "node_pos",
        "series_pos",
        "point_pos",
        "node_id",
        "node_name",
        "func",
        "unit",
        "utl",
        epoch_to_utc(F.col("p.Time")).alias("ts"),
        "value",
        "is_invalid",
    )


#: Position of the row that stands for a response as a whole.
RESPONSE_ROW = -1


def response_series(verdicts: DataFrame) -> DataFrame:
    """The series of accepted responses, and before them a row for each response.

    A load needs both; together they take one parse of every body.  A response's
    own row has ``node_pos`` -1, the ``utl`` it was asked for and the ``reason`` why
    it can't load, NULL if it can.
    """
    whole = F.from_json(F.lit('[{"Result": [{}]}]'), schemas.READING_BODY)
    accepted = F.when(F.col("reason").isNull(), F.col("nodes"))
    rows = verdicts.withColumn("nodes", F.concat(whole, F.coalesce(accepted, F.slice(whole, 1, 0))))
    rows = reading_series(rows.withColumn("requested_utl", F.col("utl")), *_OF_RESPONSE, "reason", "requested_utl")
    is_response = F.col("node_pos") == F.lit(0)
    return (
        rows.withColumn("utl", F.when(is_response, F.col("requested_utl")).otherwise(F.col("utl")))
        .withColumn("node_pos", F.col("node_pos") + F.lit(RESPONSE_ROW))
        .drop("requested_utl")
    )


# ---------------------------------------------------------------- invoices


def _items_of(part: Column) -> Column:
    return F.coalesce(part["Items"], F.array())


def _parts_of(invoice: Column) -> Column:
    return F.coalesce(invoice["Parts"], F.array())


def _any_item(invoices: Column, pred) -> Column:
    """True if ``pred(invoice, part, item)`` holds for any item."""
    return _any(
        invoices,
        lambda i: _any(_parts_of(i), lambda p: _any(_items_of(p), lambda it: pred(i, p, it))),
    )


def invoice_reason(invoices: Column, status: Column) -> Column:
    """Why an invoice response cannot load (NULL when it can).

    Any bad invoice voids the whole response: a missing invoice Start/End, part
    VAT or item Total/Rate; a JSON-null or non-numeric Quantity; or a billing
    or part name over 64 characters or a quantity unit over 10.
    """
    missing = _any(invoices, lambda i: i["Start"].isNull() | i["End"].isNull()) | _any_item(
        invoices, lambda i, p, it: p["VAT"].isNull() | it["Total"].isNull() | it["Rate"].isNull()
    )
    bad_quantity = _any_item(invoices, lambda i, p, it: is_bad_quantity(it["Quantity"]))
    too_long = _any_item(
        invoices,
        lambda i, p, it: _longer(i["Billing"]["Name"], schemas.MAX_INVOICE_NAME)
        | _longer(p["Name"], schemas.MAX_INVOICE_NAME)
        | _longer(it["QuantityUnit"], schemas.MAX_QUANTITY_UNIT),
    )
    return (
        F.when(status != F.lit(200), F.lit("http_status"))
        .when(invoices.isNull(), F.lit("malformed_json"))
        .when(missing, F.lit("missing_field"))
        .when(bad_quantity, F.lit("bad_quantity"))
        .when(too_long, F.lit("too_long"))
    )


def with_invoice_verdict(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn("reason", invoice_reason(F.col("invoices"), F.col("http_status")))


def invoice_rejects(verdicts: DataFrame) -> DataFrame:
    """One row per rejected invoice response: response_id, account_id, reason."""
    return (
        verdicts.select("response_id", "account_id", "reason")
        .dropDuplicates(["response_id"])
        .where(F.col("reason").isNotNull())
    )


def invoice_entries(parsed: DataFrame, *extra: str) -> DataFrame:
    """One row per invoice element of each parsed body."""
    return explode_with_position(
        parsed, [*extra, "response_id"], "invoices", "invoice_pos", "inv"
    )


def invoice_items(parsed: DataFrame, *extra: str) -> DataFrame:
    """One row per item with invoice and part fields and positions.

    Invoices without Parts and parts without Items give no rows.
    """
    keep = list(extra) + ["response_id"]
    inv = invoice_entries(parsed, *extra)
    inv = inv.select(
        *keep,
        "invoice_pos",
        F.col("inv.Billing.Name").alias("billing_name"),
        epoch_to_utc(F.col("inv.Start")).alias("invoice_start"),
        epoch_to_utc(F.col("inv.End")).alias("invoice_end"),
        F.col("inv.Parts").alias("parts"),
    )
    keep = keep + ["invoice_pos", "billing_name", "invoice_start", "invoice_end"]
    parts = explode_with_position(inv, keep, "parts", "part_pos", "part")
    parts = parts.select(
        *keep,
        "part_pos",
        F.col("part.Name").alias("part_name"),
        F.col("part.VAT").alias("part_vat"),
        F.col("part.Items").alias("items"),
    )
    keep = keep + ["part_pos", "part_name", "part_vat"]
    return explode_with_position(parts, keep, "items", "item_pos", "it")


def flatten_invoice_items(parsed: DataFrame) -> DataFrame:
    """Items with raw fields (no validation), quantity as JSON text.

    ``parsed`` comes from ``parse_invoice_bodies_with_quantity_text``.
    """
    return invoice_items(parsed, "account_id").select(
        "response_id",
        "account_id",
        "invoice_pos",
        "part_pos",
        "item_pos",
        "billing_name",
        "invoice_start",
        "invoice_end",
        "part_name",
        "part_vat",
        value_json(F.col("it.Quantity"), F.col("it.QuantityText")).alias("quantity_json"),
        F.col("it.QuantityUnit").alias("quantity_unit"),
        F.col("it.Total").alias("total"),
        F.col("it.Rate").alias("rate"),
        epoch_to_utc(F.col("it.Start")).alias("item_start"),
        epoch_to_utc(F.col("it.End")).alias("item_end"),
    )


def invoice_item_lines(accepted: DataFrame) -> DataFrame:
    """Cleaned candidate lines of accepted responses, one per item, with
    arrival order (landed_at, response_id, invoice_pos, part_pos, item_pos)."""
    items = invoice_items(accepted, "account_id", "landed_at")
    items = with_clean_quantity(items.withColumn("raw_quantity", F.col("it.Quantity")), "raw_quantity")
    return items.select(
        "account_id",
        "response_id",
        "landed_at",
        "invoice_pos",
        "part_pos",
        "item_pos",
        "billing_name",
        F.col("invoice_start").alias("start_date"),
        F.col("invoice_end").alias("end_date"),
        "part_name",
        "part_vat",
        "quantity",
        F.col("it.QuantityUnit").alias("quantity_unit"),
        F.col("it.Total").alias("total"),
        gross_total(F.col("it.Total"), F.col("part_vat")).alias("total_cost_with_vat"),
        gross_rate(F.col("it.Rate")).alias("rate_with_vat"),
    )
