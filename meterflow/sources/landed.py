"""Readers for the landing zone and fixed-schema parsers of response bodies.

Landed tables hold one row per API response with the JSON body as text.
Re-delivered files repeat a response as an exact copy; the jobs never shuffle
bodies to remove copies.  Copies yield identical writes that collapse in the
keyed merges, and per-response summaries are deduplicated after the body has
been reduced to a few small columns.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow import schemas

# A body is used only when it is a JSON array: from_json would otherwise
# wrap a lone object into a one-element array.
_ARRAY_TEXT = r"^\s*\["


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed or register table of a data folder (Parquet)."""
    return spark.read.parquet(table_path(data_dir, name))


def spread(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Spread a landed table over the cluster when its scan has fewer splits
    than cores.

    Parsing bodies is the expensive step and runs where the rows are read.
    A landing zone of a few large files (one Parquet row group each) would
    otherwise parse on a handful of tasks.  Rows are dealt round-robin, so
    even a response re-delivered many times spreads evenly (its copies need
    not meet: the keyed merges absorb them).  A landing of many files already
    has enough splits and is left as it is, so big inputs pay no shuffle.
    """
    target = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    # A seeded random key rather than round-robin: round-robin sorts every
    # row (bodies included) first to make retries reproducible, while the
    # seeded value is reproduced by a retried task from the same split.
    return df.repartition(target * 2, F.rand(seed=17))


#: Size of the landed files whose points one task merges.
MERGED_BYTES = 4 << 20


def merge_tasks(responses: DataFrame) -> int:
    """How many tasks should merge the points of landed responses.

    Bodies take little room in their files, and the points that come out of
    them much more, so Spark's own sizing would give each task too many.
    """
    spark = responses.sparkSession
    # Series differ in length, so there are more tasks than cores.
    least = 2 * spark.sparkContext.defaultParallelism
    size = file_bytes(responses)
    if size is None:
        return max(least, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return max(least, -(-size // MERGED_BYTES))


def file_bytes(df: DataFrame) -> int | None:
    """Size of the files that a table is read from; None if there are none."""
    files = df.inputFiles()
    return df.sparkSession.read.format("binaryFile").load(files).agg(F.sum("length")).first()[0] if files else None


def reading_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "reading_responses"), spark)


def invoice_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "invoice_responses"), spark)


def selector_utility(selector: Column) -> Column:
    """Utility code of a request selector such as ``ELEC[con]``."""
    return F.substring_index(selector, "[", 1)


def _parse(body: Column, status: Column, schema: str) -> Column:
    usable = (status == F.lit(200)) & body.rlike(_ARRAY_TEXT)
    return F.when(usable, F.from_json(body, schema))


def parse_reading_bodies(responses: DataFrame) -> DataFrame:
    """Add ``nodes``: the body parsed with the fixed reading schema.

    NULL when the status is not 200 or the body is not a JSON array
    (truncated text, a lone object, ``null``).  The body column is dropped.
    """
    return responses.withColumn(
        "nodes", _parse(F.col("body"), F.col("http_status"), schemas.READING_BODY)
    ).drop("body")


def parse_reading_bodies_with_value_text(responses: DataFrame) -> DataFrame:
    """Like ``parse_reading_bodies``, with each point also carrying
    ``ValueText``: the value parsed as text, which keeps a number's decimal
    form (``2.0``) that the VARIANT value normalises away."""
    status = F.col("http_status")
    typed = _parse(F.col("body"), status, schemas.READING_BODY)
    text = _parse(F.col("body"), status, schemas.READING_BODY_TEXT_VALUES)

    def points(p, q):
        return F.struct(p["Time"].alias("Time"), p["Value"].alias("Value"), q["Value"].alias("ValueText"))

    def series(s, t):
        return F.struct(
            s["Func"].alias("Func"),
            s["Unit"].alias("Unit"),
            s["Utl"].alias("Utl"),
            F.zip_with(s["Values"], t["Values"], points).alias("Values"),
        )

    def nodes(n, m):
        return F.struct(
            n["ID"].alias("ID"),
            n["Name"].alias("Name"),
            F.zip_with(n["Result"], m["Result"], series).alias("Result"),
        )

    return responses.withColumn("nodes", F.zip_with(typed, text, nodes)).drop("body")


def parse_invoice_bodies(responses: DataFrame) -> DataFrame:
    """Add ``invoices``: the body parsed with the fixed invoice schema."""
    return responses.withColumn(
        "invoices", _parse(F.col("body"), F.col("http_status"), schemas.INVOICE_BODY)
    ).drop("body")


def parse_invoice_bodies_with_quantity_text(responses: DataFrame) -> DataFrame:
    """Like ``parse_invoice_bodies``, with each item also carrying
    ``QuantityText``: the quantity parsed as text (a number's decimal form)."""
    status = F.col("http_status")
    typed = _parse(F.col("body"), status, schemas.INVOICE_BODY)
    text = _parse(F.col("body"), status, schemas.INVOICE_BODY_TEXT_QUANTITIES)
    item_fields = ("Quantity", "QuantityUnit", "Total", "Rate", "Start", "End")

    def items(it, jt):
        return F.struct(
            *[it[f].alias(f) for f in item_fields], jt["Quantity"].alias("QuantityText")
        )

    def parts(p, q):
        return F.struct(
            p["Name"].alias("Name"),
            p["VAT"].alias("VAT"),
            F.zip_with(p["Items"], q["Items"], items).alias("Items"),
        )

    def invoices(i, j):
        return F.struct(
            i["Billing"].alias("Billing"),
            i["Start"].alias("Start"),
            i["End"].alias("End"),
            F.zip_with(i["Parts"], j["Parts"], parts).alias("Parts"),
        )

    return responses.withColumn("invoices", F.zip_with(typed, text, invoices)).drop("body")
