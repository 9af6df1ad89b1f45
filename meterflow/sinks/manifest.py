"""Which landed files a stored table has taken in.

A load reads only the files that its table lacks, and notes them once they are
merged.  Reports then read the stored table without looking at the landing zone.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FILES_SCHEMA = "file_path STRING, file_size BIGINT, file_modification_time TIMESTAMP"
_FILE = ["file_path", "file_size", "file_modification_time"]


def has_loaded(spark: SparkSession, path: str) -> bool:
    """Whether a load that keeps its notes at ``path`` has ended."""
    try:
        spark.read.schema(FILES_SCHEMA).parquet(path).limit(0).collect()
        return True
    except AnalysisException:
        return False


class LoadedFiles:
    """The files of a landed table, of which ``path`` notes those taken in, if any.

    A file that was replaced counts as a new one.  If a load stops before its
    files are noted, the next one merges them again, which changes nothing.
    """

    def __init__(self, landed: DataFrame, path: str | None):
        self.landed = landed
        self.path = path
        self.first = path is None or not has_loaded(landed.sparkSession, path)
        self.known = None if self.first else landed.sparkSession.read.schema(FILES_SCHEMA).parquet(path)
        self.new = landed.select(*[f"_metadata.{x}" for x in _FILE]).distinct()
        if not self.first:
            self.new = self.new.join(self.known, _FILE, "left_anti")

    def unread(self) -> DataFrame | None:
        """Rows of the new files, or None if there are none; all rows at the first load."""
        if self.first:
            return self.landed
        names = [row["file_path"] for row in self.new.select("file_path").toLocalIterator()]
        return self.landed.where(F.col("_metadata.file_path").isin(names)) if names else None

    def note(self) -> None:
        """Note the new files as taken in."""
        self.new.write.mode("append").parquet(self.path)

    def save(self, folder: str) -> str:
        """Write a list of all files, old and new, to a new place in ``folder``, and name it."""
        path = f"{folder}/{uuid.uuid4().hex}"
        files = self.new if self.known is None else self.known.unionByName(self.new)
        files.coalesce(1).write.parquet(path)
        return path
