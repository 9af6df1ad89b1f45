"""Corpus tables and intermediate results kept in the shared workspace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.session import configure_session, scratch_path

#: Rows in one Arrow batch.  Texts can be long, and Python workers hold a few
#: batches at a time.
BATCH_ROWS = 2000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One corpus table of a data folder, with the session set up for texts."""
    configure_session(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def keep(df: DataFrame, purpose: str) -> DataFrame:
    """Write an intermediate result to the shared workspace and read it back.

    This cuts the lineage: a lost executor costs only the stage that was
    running, and later stages never repeat the work before the table.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
