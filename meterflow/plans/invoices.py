"""Invoice jobs: scan, flatten, clean, validate, load and audit invoice lines."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.functions.cleaning import epoch_to_utc, gross_rate, gross_total, with_clean_quantity
from meterflow.functions.rounding import exact_round
from meterflow.operators import payloads, pricing
from meterflow.sources import landed
from meterflow.operators.merge import INVOICE_ORDER
from meterflow.plans.landing import BATCH_CUTOFF, REPORT_AS_OF, Landing
from meterflow.session import tables_root
from meterflow.sinks.store import InvoiceLinesStore

ITEM_POSITIONS = ("response_id", "invoice_pos", "part_pos", "item_pos")


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return Landing(spark, data_dir).invoice_verdicts()


def _distinct_items(items: DataFrame) -> DataFrame:
    return items.dropDuplicates(list(ITEM_POSITIONS))


def scan_invoice_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per invoice entry of every 200 response whose body parses."""
    entries = payloads.invoice_entries(_parsed(spark, data_dir))
    n_items = F.aggregate(
        F.coalesce(F.col("inv.Parts"), F.array()),
        F.lit(0),
        lambda acc, p: acc + F.coalesce(F.size(p["Items"]), F.lit(0)),
    )
    return entries.select(
        "response_id",
        F.col("invoice_pos").cast("int").alias("invoice_pos"),
        F.col("inv.Billing.Name").alias("billing_name"),
        epoch_to_utc(F.col("inv.Start")).alias("start_date"),
        epoch_to_utc(F.col("inv.End")).alias("end_date"),
        F.coalesce(F.size("inv.Parts"), F.lit(0)).cast("int").alias("n_parts"),
        n_items.cast("int").alias("n_items"),
    ).dropDuplicates(["response_id", "invoice_pos"])


def flatten_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per invoice item with invoice and part fields (no validation)."""
    parsed = landed.parse_invoice_bodies_with_quantity_text(
        Landing(spark, data_dir).invoice_responses
    )
    flat = payloads.flatten_invoice_items(parsed)
    return _distinct_items(
        flat.withColumns({c: F.col(c).cast("int") for c in ITEM_POSITIONS[1:]})
    )


def _raw_items(spark: SparkSession, data_dir: str) -> DataFrame:
    items = payloads.invoice_items(_parsed(spark, data_dir))
    return items.withColumns({c: F.col(c).cast("int") for c in ITEM_POSITIONS[1:]})


def clean_invoice_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item quantities as DECIMAL(18,3); absent is 0, null or junk an error."""
    items = _raw_items(spark, data_dir).withColumn("raw_quantity", F.col("it.Quantity"))
    cleaned = with_clean_quantity(items, "raw_quantity")
    return _distinct_items(
        cleaned.select(*ITEM_POSITIONS, "quantity", F.col("quantity").isNull().alias("is_error"))
    )


def gross_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each item's total plus its whole part's VAT, rounded to 2 places."""
    items = _raw_items(spark, data_dir)
    return _distinct_items(
        items.select(
            *ITEM_POSITIONS,
            gross_total(F.col("it.Total"), F.col("part_vat")).alias("total_cost_with_vat"),
        )
    )


def gross_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each item's unit rate with 25% VAT, rounded to 2 places."""
    items = _raw_items(spark, data_dir)
    return _distinct_items(
        items.select(*ITEM_POSITIONS, gross_rate(F.col("it.Rate")).alias("rate_with_vat"))
    )


def validate_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put rejected invoice responses into the quarantine table, with the first
    reason that applies, and return that table."""
    land = Landing(spark, data_dir)
    quarantine = land.invoice_rejects_store()
    quarantine.append(payloads.invoice_rejects(land.invoice_verdicts()))
    return quarantine.read()


def invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The invoice-lines table of all landed responses (computed, not stored)."""
    return Landing(spark, data_dir).invoice_lines()


def load_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch load: quarantine rejected responses, insert the unseen lines of
    accepted ones into the stored table, and return the stored lines.  Only
    files that landed since the last load are read."""
    land = Landing(spark, data_dir)
    store = land.invoice_lines_store()
    files = land.loaded_files("invoice_lines", "invoice_responses")
    responses = files.unread()
    if responses is not None:
        verdicts = land.invoice_verdicts(landed.spread(responses, spark))
        land.invoice_rejects_store().append(payloads.invoice_rejects(verdicts))
        store.insert_new(
            payloads.invoice_item_lines(payloads.keep_accepted(verdicts, "invoices"))
        )
        files.note()
    return store.read()


def insert_new_invoice_lines(
    spark: SparkSession, data_dir: str, cutoff: dt.datetime = BATCH_CUTOFF
) -> DataFrame:
    """Stored lines of everything landed before ``cutoff`` plus the unseen
    keys of the later batch (inserted twice to show the replay is a no-op).
    The table lives at a fixed place per landing and cut-off."""
    land = Landing(spark, data_dir)
    store = InvoiceLinesStore(
        spark, os.path.join(tables_root(spark, data_dir), f"insert-{cutoff:%Y%m%dT%H%M%S}")
    )
    store.insert_new(land.invoice_items(land.invoices_landed_before(cutoff)))
    batch = land.invoice_items(land.invoices_landed_from(cutoff))
    store.insert_new(batch)
    store.insert_new(batch)
    return store.read()


def invoice_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item of each account's latest accepted invoice response, in
    body order, before deduplication."""
    land = Landing(spark, data_dir)
    accepted = (
        land.invoice_verdicts()
        .select("response_id", "account_id", "landed_at", "reason")
        .dropDuplicates(["response_id"])
        .where(F.col("reason").isNull())
    )
    latest = accepted.groupBy("account_id").agg(
        F.max(F.struct("landed_at", "response_id"))["response_id"].alias("response_id")
    )
    items = land.invoice_items().join(
        latest, ["account_id", "response_id"], "left_semi"
    ).dropDuplicates(list(ITEM_POSITIONS))
    w = Window.partitionBy("account_id").orderBy("invoice_pos", "part_pos", "item_pos")
    return items.select(
        "account_id",
        (F.row_number().over(w) - 1).cast("int").alias("seq"),
        "billing_name",
        "start_date",
        "end_date",
        "part_name",
        "quantity",
        "quantity_unit",
        "total_cost_with_vat",
        "rate_with_vat",
    )


def latest_rates(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Per account and part, the newest rate in force on the as-of date."""
    r = pricing.latest_rates(invoice_lines(spark, data_dir), as_of)
    return r.select("account_id", "part_name", "rate_with_vat", "start_date")


def future_invoice_lines(
    spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_AS_OF
) -> DataFrame:
    """Lines starting after the as-of date, with the rate currently in force."""
    lines = invoice_lines(spark, data_dir)
    current = pricing.latest_rates(lines, as_of).select(
        "account_id", "part_name", F.col("rate_with_vat").alias("current_rate")
    )
    future = lines.where(F.col("start_date") > pricing.as_of_midnight(as_of))
    return future.join(current, ["account_id", "part_name"], "left").select(
        "account_id", "billing_name", "start_date", "part_name", "rate_with_vat", "current_rate"
    )


def rate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's rate beside the previous period's rate and the change."""
    lines = invoice_lines(spark, data_dir)
    w = Window.partitionBy("account_id", "part_name").orderBy("start_date")
    prev = F.lag("rate_with_vat").over(w)
    out = lines.select("account_id", "part_name", "start_date", "rate_with_vat").withColumn(
        "prev_rate", prev
    )
    change = (F.col("rate_with_vat") - F.col("prev_rate")).cast("decimal(18,2)")
    return out.withColumn("change", change).withColumn(
        "change_pct",
        F.when(
            F.col("prev_rate").isNotNull() & (F.col("prev_rate") != 0),
            F.col("change").cast("double") / F.col("prev_rate").cast("double") * F.lit(100.0),
        ),
    )


def invoice_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys that arrived in several versions: what was kept, what came last."""
    items = Landing(spark, data_dir).invoice_items()
    key = ["account_id", "start_date", "part_name"]
    order = F.struct(*[F.col(c) for c in INVOICE_ORDER])
    version = F.struct("billing_name", "total_cost_with_vat", "rate_with_vat")
    agg = items.groupBy(*key).agg(
        F.count_distinct(version).alias("n_versions"),
        F.min_by(version, order).alias("kept"),
        F.max_by(version, order).alias("last"),
    )
    return agg.where(F.col("n_versions") >= 2).select(
        *key,
        "n_versions",
        F.col("kept.billing_name").alias("kept_name"),
        F.col("kept.total_cost_with_vat").alias("kept_total"),
        F.col("last.billing_name").alias("last_name"),
        F.col("last.total_cost_with_vat").alias("last_total"),
    )


def vat_overcount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-item parts, where summing items' gross totals repeats the VAT."""
    items = Landing(spark, data_dir).invoice_items()
    key = ["account_id", "start_date", "part_name"]
    part_id = ["response_id", "invoice_pos", "part_pos"]
    # The first occurrence of each key decides which part is audited.
    first = items.groupBy(*key).agg(
        F.min(F.struct("landed_at", "response_id", "invoice_pos", "part_pos")).alias("f")
    ).select(*key, *[F.col(f"f.{c}").alias(c) for c in part_id])
    part_items = items.dropDuplicates([*part_id, "item_pos"]).join(first, [*key, *part_id])
    per_part = part_items.groupBy(*key).agg(
        F.count(F.lit(1)).cast("int").alias("n_items"),
        F.sum("total_cost_with_vat").cast("decimal(18,2)").alias("sum_gross"),
        # Net totals summed exactly, then the part's VAT added once.
        F.sum(F.col("total").try_cast("decimal(28,6)")).cast("double").alias("_net"),
        F.any_value("part_vat").alias("_vat"),
    )
    true_gross = exact_round(F.col("_net") + F.col("_vat"), 2).try_cast("decimal(18,2)")
    return (
        per_part.where(F.col("n_items") >= 2)
        .withColumn("true_gross", true_gross)
        .select(
            *key,
            "n_items",
            "sum_gross",
            "true_gross",
            (F.col("sum_gross") - F.col("true_gross")).cast("decimal(18,2)").alias("overcount"),
        )
    )
