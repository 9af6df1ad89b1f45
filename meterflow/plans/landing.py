"""The landing zone of one data folder and the pipelines derived from it.

``Landing`` wires sources and operators into the standard pipelines
(verdicts, accepted responses, cleaned writes, readings, invoice lines).
Everything is lazy; each query plan composes what it needs and Spark plans
the whole job at once, pruning columns and pushing filters to the scans.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow import schemas
from meterflow.functions.periods import truncate_ntz
from meterflow.operators import payloads, series
from meterflow.operators.merge import invoice_lines_from_items, readings_from_writes
from meterflow.session import configure_session, tables_root
from meterflow.sinks import manifest
from meterflow.sinks.readings import ReadingsStore
from meterflow.sinks.store import (
    INVOICE_REJECTS_SCHEMA,
    READING_REJECTS_SCHEMA,
    InvoiceLinesStore,
    QuarantineStore,
)
from meterflow.sources import landed

# Reporting clock of the packaged jobs: pricing date and "now".  Callers of
# the operators pass their own; these make the packaged reports reproducible.
REPORT_AS_OF = dt.date(2024, 12, 15)
REPORT_NOW = dt.datetime(2025, 1, 24, 12, 30)
# Landing time that splits history into a stored state and a new batch in the
# packaged incremental jobs.
BATCH_CUTOFF = dt.datetime(2024, 10, 1)


def ts_literal(value: dt.datetime) -> F.Column:
    """A UTC wall-clock literal as TIMESTAMP_NTZ."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def instant_literal(value: dt.datetime) -> F.Column:
    """A UTC instant literal comparable with the landed TIMESTAMP columns."""
    return F.expr(f"TIMESTAMP'{value:%Y-%m-%d %H:%M:%S}Z'")


class Landing:
    """Pipelines over the landed tables of ``data_dir``.

    ``readings()`` and ``invoice_lines()`` serve the stored tables, as the
    last batch load left them (see ``load_readings``/``load_invoice_lines``);
    only before the first load are they computed from the landed bodies.
    """

    def __init__(self, spark: SparkSession, data_dir: str, use_stored: bool = True):
        self.spark = configure_session(spark)
        self.data_dir = data_dir
        self.use_stored = use_stored

    # ------------------------------------------------------ stored tables
    @cached_property
    def root(self) -> str:
        return tables_root(self.spark, self.data_dir)

    def readings_store(self) -> ReadingsStore:
        return ReadingsStore(self.spark, f"{self.root}/readings")

    def invoice_lines_store(self) -> InvoiceLinesStore:
        return InvoiceLinesStore(self.spark, f"{self.root}/invoice_lines")

    def manifest_path(self, table: str) -> str:
        return f"{self.root}/manifests/{table}"

    def loaded_files(self, table: str, landed_table: str) -> manifest.LoadedFiles:
        return manifest.LoadedFiles(self.table(landed_table), self.manifest_path(table))

    def unloaded_readings(self, store: ReadingsStore, note: str = "files") -> manifest.LoadedFiles:
        """The landed reading files, of which a note of the store lists those taken in."""
        return manifest.LoadedFiles(self.table("reading_responses"), store.version().notes.get(note))

    @cached_property
    def readings_are_stored(self) -> bool:
        return self.use_stored and "files" in self.readings_store().version().notes

    @cached_property
    def invoice_lines_are_stored(self) -> bool:
        return self.use_stored and manifest.has_loaded(self.spark, self.manifest_path("invoice_lines"))

    def reading_rejects_store(self) -> QuarantineStore:
        return QuarantineStore(self.spark, f"{self.root}/reading_rejects", READING_REJECTS_SCHEMA)

    def invoice_rejects_store(self) -> QuarantineStore:
        return QuarantineStore(self.spark, f"{self.root}/invoice_rejects", INVOICE_REJECTS_SCHEMA)

    # ------------------------------------------------------------ tables
    def table(self, name: str) -> DataFrame:
        return landed.read_table(self.spark, self.data_dir, name)

    @cached_property
    def reading_responses(self) -> DataFrame:
        return landed.reading_responses(self.spark, self.data_dir)

    @cached_property
    def invoice_responses(self) -> DataFrame:
        return landed.invoice_responses(self.spark, self.data_dir)

    # ---------------------------------------------------------- readings
    def reading_verdicts(self, responses: DataFrame | None = None) -> DataFrame:
        """Landed reading responses (copies kept) with ``nodes``, ``utl`` and
        ``reason`` (NULL when the response loads)."""
        src = self.reading_responses if responses is None else responses
        return payloads.with_reading_verdict(landed.parse_reading_bodies(src))

    def accepted_readings(self, responses: DataFrame | None = None) -> DataFrame:
        """Verdicts whose ``nodes`` are kept only for accepted responses."""
        return payloads.keep_accepted(self.reading_verdicts(responses), "nodes")

    def reading_writes(self, responses: DataFrame | None = None) -> DataFrame:
        """Cleaned point writes of accepted responses (copies give identical
        writes, which the keyed merge collapses), those of a node and utility in one task."""
        tasks = landed.merge_tasks(self.reading_responses if responses is None else responses)
        return payloads.reading_writes(self.accepted_readings(responses), tasks=tasks)

    def readings(self, responses: DataFrame | None = None) -> DataFrame:
        """The readings table: one row per key, last write wins."""
        if responses is None and self.readings_are_stored:
            return self.readings_store().read()
        return readings_from_writes(self.reading_writes(responses))

    def ordered_readings(self) -> DataFrame:
        """Readings with their arrival order, for merges over a coarser key."""
        return self.readings_store().read_with_order() if self.readings_are_stored else self.reading_writes()

    def readings_between(self, start: F.Column | None, end: F.Column | None) -> DataFrame:
        """Readings with floor_hour(start) <= ts < floor_hour(end).

        On the stored table only the days in the range are read.
        """
        df = self.readings_store().read_days(start, end) if self.readings_are_stored else self.readings()
        return series.hour_range(df, start, end)

    def marks(self) -> DataFrame:
        """High-water marks per account and utility."""
        if self.readings_are_stored:
            return self.readings_store().marks()
        return series.high_water_marks(self.readings())

    def _landed_where(self, table: str, condition: F.Column) -> DataFrame:
        """Landed rows, filtered by the scan and spread only then."""
        return landed.spread(self.table(table).where(condition), self.spark)

    # ---------------------------------------------------------- invoices
    def invoice_verdicts(self, responses: DataFrame | None = None) -> DataFrame:
        src = self.invoice_responses if responses is None else responses
        return payloads.with_invoice_verdict(landed.parse_invoice_bodies(src))

    def accepted_invoices(self, responses: DataFrame | None = None) -> DataFrame:
        """Verdicts whose ``invoices`` are kept only for accepted responses."""
        return payloads.keep_accepted(self.invoice_verdicts(responses), "invoices")

    def invoice_items(self, responses: DataFrame | None = None) -> DataFrame:
        """Cleaned candidate lines (one per item) of accepted responses."""
        return payloads.invoice_item_lines(self.accepted_invoices(responses))

    def invoice_lines(self, responses: DataFrame | None = None) -> DataFrame:
        """The invoice-lines table: one row per key, first write wins."""
        if responses is None and self.invoice_lines_are_stored:
            return self.invoice_lines_store().read()
        return invoice_lines_from_items(self.invoice_items(responses))

    def invoices_landed_before(self, cutoff: dt.datetime) -> DataFrame:
        return self._landed_where("invoice_responses", F.col("landed_at") < instant_literal(cutoff))

    def invoices_landed_from(self, cutoff: dt.datetime) -> DataFrame:
        return self._landed_where("invoice_responses", F.col("landed_at") >= instant_literal(cutoff))
