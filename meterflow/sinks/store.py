"""Stored invoice lines and quarantined responses on plain Parquet.

Invoice lines (first write wins) are append-only: a batch adds only keys the
table does not hold yet, so stored lines never change.  Only a batch that holds an
earlier write of a stored key rewrites the table, from a staged copy which the
next run puts in place if this one is stopped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow import schemas
from meterflow.operators.merge import INVOICE_ORDER, invoice_lines_from_items
from meterflow.session import scratch_path
from meterflow.sinks.folders import remove_own_folder

INVOICE_STORE_SCHEMA = (
    schemas.INVOICE_LINES
    + ", landed_at TIMESTAMP, response_id BIGINT, invoice_pos INT, part_pos INT, item_pos INT"
)


def _exists(spark: SparkSession, path: str, schema: str) -> bool:
    try:
        spark.read.schema(schema).parquet(path).limit(0).collect()
        return True
    except AnalysisException:
        return False


def null_safe_key_join(left: DataFrame, right: DataFrame, key: Sequence[str], how: str) -> DataFrame:
    """Join on ``key`` with NULL equal to NULL."""
    r = right.select(*[F.col(k).alias(f"_k_{k}") for k in key])
    cond = None
    for k in key:
        c = F.col(k).eqNullSafe(F.col(f"_k_{k}"))
        cond = c if cond is None else cond & c
    joined = left.join(r, cond, how)
    return joined.select(*left.columns)


#: Log of publishes: the folder with the merged days, and whether they are in place.
PUBLISH_SCHEMA = "merged STRING, done BOOLEAN"


class _PublishedTable:
    """A table whose staged rewrites are put in place so that a stop loses nothing.

    What replaces stored files is noted before they go.  A publish that was
    stopped midway is repeated, from its staged copy, by the next write.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _publish(self, staged: str) -> None:
        """Put staged files in the place of stored ones."""
        raise NotImplementedError

    def _publish_noted(self, staged: str) -> None:
        self._note_publish(staged, done=False)
        self._publish(staged)
        self._note_publish(staged, done=True)

    def _note_publish(self, staged: str, done: bool) -> None:
        row = self.spark.createDataFrame([(staged, done)], PUBLISH_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(f"{self.path}-publishes")

    def _finish_interrupted(self) -> None:
        """Repeat any publish that began and didn't end."""
        log = f"{self.path}-publishes"
        if not _exists(self.spark, log, PUBLISH_SCHEMA):
            return
        begun = self.spark.read.schema(PUBLISH_SCHEMA).parquet(log).groupBy("merged").agg(F.max("done").alias("done"))
        for row in begun.where("not done").collect():
            self._publish(row["merged"])
            self._note_publish(row["merged"], done=True)


class InvoiceLinesStore(_PublishedTable):
    """The invoice-lines table at ``path`` (Parquet, append-only)."""

    def exists(self) -> bool:
        return _exists(self.spark, self.path, INVOICE_STORE_SCHEMA)

    def read_with_order(self) -> DataFrame:
        return self.spark.read.schema(INVOICE_STORE_SCHEMA).parquet(self.path)

    def read(self) -> DataFrame:
        return self.read_with_order().select(*schemas.INVOICE_LINE_COLUMNS)

    def insert_new(self, items: DataFrame) -> None:
        """Append the first candidate line of each key the table lacks.

        Batches normally arrive in landing order, so stored lines are never
        touched.  If a batch holds an earlier write of a stored key (files
        taken out of order), the table is rewritten once with the earliest
        write per key, which is what in-order arrival would have stored.
        """
        spark = self.spark
        self._finish_interrupted()
        staging = scratch_path(spark, "staging-invoice-lines")
        try:
            invoice_lines_from_items(items, keep_order=True).write.parquet(staging)
            lines = spark.read.schema(INVOICE_STORE_SCHEMA).parquet(staging)
            if not self.exists():
                lines.write.mode("append").parquet(self.path)
                return
            stored = self.read_with_order()
            if self._earlier_than_stored(lines, stored):
                merged = invoice_lines_from_items(stored.unionByName(lines), keep_order=True)
                rewrite = f"{staging}-merged"
                merged.write.parquet(rewrite)
                self._publish_noted(rewrite)
                remove_own_folder(spark, rewrite)
                return
            new = null_safe_key_join(lines, stored, schemas.INVOICE_LINE_KEY, "left_anti")
            new.write.mode("append").parquet(self.path)
        finally:
            remove_own_folder(spark, staging)

    def _publish(self, staged: str) -> None:
        """Put a rewritten table in the place of the stored one."""
        self.spark.read.schema(INVOICE_STORE_SCHEMA).parquet(staged).write.mode("overwrite").parquet(self.path)

    @staticmethod
    def _earlier_than_stored(lines: DataFrame, stored: DataFrame) -> bool:
        order = [F.col(c) for c in INVOICE_ORDER]
        s = stored.select(
            *[F.col(k).alias(f"_s_{k}") for k in schemas.INVOICE_LINE_KEY],
            F.struct(*order).alias("_s_order"),
        )
        cond = None
        for k in schemas.INVOICE_LINE_KEY:
            c = F.col(k).eqNullSafe(F.col(f"_s_{k}"))
            cond = c if cond is None else cond & c
        joined = lines.join(s, cond).where(F.struct(*order) < F.col("_s_order"))
        return len(joined.limit(1).collect()) > 0


class QuarantineStore:
    """Rejected responses with their reason (append-only, one row per id)."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def append(self, rejects: DataFrame) -> None:
        new = rejects
        if _exists(self.spark, self.path, self.schema):
            new = rejects.join(self.read().select("response_id"), "response_id", "left_anti")
        new.write.mode("append").parquet(self.path)


READING_REJECTS_SCHEMA = "response_id BIGINT, account_id BIGINT, utl STRING, reason STRING"
INVOICE_REJECTS_SCHEMA = "response_id BIGINT, account_id BIGINT, reason STRING"

__all__ = [
    "INVOICE_ORDER",
    "INVOICE_REJECTS_SCHEMA",
    "READING_REJECTS_SCHEMA",
    "InvoiceLinesStore",
    "QuarantineStore",
    "null_safe_key_join",
]
