"""The stored readings table: files that never change, and versions that name them.

A write puts its rows into a new folder, split by period: a UTC day, or a month
whose days have been compacted.  A version is one small record, written last,
that says which folder holds each period, and what the job that wrote it wants
to remember (which landed files it has taken in, say).  So readers always see one
whole version, and a job that stops at any point has changed nothing: either
its rows and its notes are both there, or neither.

An upsert merges a batch only with the periods it touches.  Their stored rows and
the batch's writes are dealt by period, and each task merges and writes what it
gets, so a row crosses the network once.  Each row keeps the arrival order of its
write, and the greatest order wins, so a batch may come twice or late.

Next to the rows lie their day sums, per account and series kind.  They give
marks, usage and cost rollups without reading any hourly row.

A branch has versions of its own and shares the files.  It begins as the newest
version, so a job can try out changes that readers of the table don't see.

One writer at a time: the second of two that overlap fails.  Folders that no
recent version names can be removed; ``unused_folders`` lists them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow import schemas
from meterflow.operators.merge import last_write_wins
from meterflow.operators.rollups import DAY_SUMS, day_sums
from meterflow.sinks.folders import list_folder, remove_own_folder
from meterflow.sources.landed import MERGED_BYTES, file_bytes, merge_tasks

_FOLDERS = "written STRING, period STRING"
ROWS = (
    schemas.READINGS
    + ", landed_at TIMESTAMP, response_id BIGINT, node_pos INT, series_pos INT, point_pos INT"
    + f", {_FOLDERS}"
)
_WRITTEN = [x.split()[0] for x in ROWS.split(", ") if not x.startswith("written")]
_VERSION = "folders MAP<STRING, STRING>, notes MAP<STRING, STRING>"


class Version(NamedTuple):
    """A state of the table: the folder of each period, and the writer's notes."""

    number: int
    folders: dict[str, str]
    notes: dict[str, str]

    def months(self) -> list[str]:
        """Periods that hold a whole month."""
        return [period for period in self.folders if len(period) == len("2024-01")]


class ReadingsStore:
    """The readings table at ``path``, or a branch of it."""

    def __init__(self, spark: SparkSession, path: str, branch: str | None = None):
        self.spark = spark
        self.path = path
        self.versions = f"{path}/branches/{branch}" if branch else f"{path}/versions"

    def branch(self, name: str) -> ReadingsStore:
        """The branch of that name; a new one begins as the newest version."""
        own = ReadingsStore(self.spark, self.path, name)
        start, before = self.version(), own.version()
        if start.number and not before.number:
            own._commit(before, start.folders, start.notes)
        return own

    # ------------------------------------------------------------ versions
    def version(self, number: int | None = None) -> Version:
        """The newest version, or an earlier one; number 0 is the empty table."""
        names = [f"{number:012d}"] if number else sorted(list_folder(self.spark, self.versions), reverse=True)
        for name in names:
            record = self.spark.read.schema(_VERSION).parquet(f"{self.versions}/{name}").first()
            if record:  # else its writer was stopped
                return Version(int(name), record["folders"], record["notes"])
        return Version(0, {}, {})

    def exists(self) -> bool:
        return self.version().number > 0

    def _commit(self, before: Version, folders: Mapping[str, str], notes: Mapping[str, str]) -> Version:
        names = list_folder(self.spark, self.versions)
        if self.version().number != before.number:
            raise RuntimeError(f"another job has changed the readings at {self.path}")
        after = Version(max(map(int, names), default=0) + 1, dict(folders), dict(notes))
        record = self.spark.createDataFrame([(after.folders, after.notes)], _VERSION)
        record.coalesce(1).write.parquet(f"{self.versions}/{after.number:012d}")
        return after

    def unused_folders(self, versions: int = 10) -> list[str]:
        """Folders that none of the last ``versions`` versions of the table or of a branch needs.

        Deleting them frees their space; it must wait for readers of older versions.
        """
        branches = [None, *list_folder(self.spark, f"{self.path}/branches")]
        live, old = set(), []
        for store in (ReadingsStore(self.spark, self.path, x) for x in branches):
            names = sorted(list_folder(self.spark, store.versions))
            live |= {f"written={x}" for n in names[-versions:] for x in store.version(int(n)).folders.values()}
            old += [f"{store.versions}/{n}" for n in names[:-versions]]
        kinds = ("rows", "sums")
        return [f"{self.path}/{k}/{x}" for k in kinds for x in list_folder(self.spark, f"{self.path}/{k}") if x not in live] + old

    # ------------------------------------------------------------- reading
    def read_with_order(self) -> DataFrame:
        """Rows with their arrival order."""
        return self._rows(self.version().folders)

    def read(self) -> DataFrame:
        """The readings: one row per key, the stored winning value."""
        return self.read_with_order().select(*schemas.READING_COLUMNS)

    def read_folders(self, folders: Mapping[str, str]) -> DataFrame:
        """The readings of some periods of a version."""
        return self._rows(folders).select(*schemas.READING_COLUMNS)

    def read_days(self, start: Column | None, end: Column | None) -> DataFrame:
        """The readings of all periods that overlap a range; other files aren't opened."""
        rows = self.read_with_order()
        # A month's name is the beginning of its days' names.
        named = [F.substring(F.date_format(x, "yyyy-MM-dd"), F.lit(1), F.length("period")) for x in (start, end) if x is not None]
        if start is not None:
            rows = rows.where(F.col("period") >= named[0])
        if end is not None:
            rows = rows.where(F.col("period") <= named[-1])
        return rows.select(*schemas.READING_COLUMNS)

    def folder(self, period: str, written: str) -> str:
        return f"{self.path}/rows/written={written}/period={period}"

    def _rows(self, folders: Mapping[str, str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], ROWS)
        paths = [self.folder(*item) for item in folders.items()]
        return self.spark.read.schema(ROWS).option("basePath", f"{self.path}/rows").parquet(*paths)

    def sums(self, version: Version | None = None) -> DataFrame:
        """Day sums of the readings (see ``rollups.day_sums``)."""
        folders = (version or self.version()).folders
        if not folders:
            return self.spark.createDataFrame([], DAY_SUMS)
        paths = [f"{self.path}/sums/written={x}" for x in sorted(set(folders.values()))]
        sums = self.spark.read.schema(f"{DAY_SUMS}, {_FOLDERS}").option("basePath", f"{self.path}/sums").parquet(*paths)
        # A write's other periods may have been written anew since.  There are as
        # many live periods as days of history.
        live = self.spark.createDataFrame([(w, p) for p, w in folders.items()], _FOLDERS)
        return sums.join(F.broadcast(live), ["written", "period"], "left_semi").drop("written", "period")

    def marks(self, by: Sequence[str] = ("account_id", "utl"), version: Version | None = None) -> DataFrame:
        """High-water marks: greatest stored ts per ``by`` (NULL values count)."""
        return self.sums(version).groupBy(*by).agg(F.max("last_ts").alias("mark"))

    def kept_marks(self) -> DataFrame:
        """High-water marks per account and utility as they were when first asked for."""
        version = self.version()
        path = version.notes.get("marks")
        if path is None:
            path = f"{self.path}/marks/{uuid.uuid4().hex}"
            self.marks().write.parquet(path)
            self._commit(version, version.folders, version.notes | {"marks": path})
        return self.spark.read.schema("account_id BIGINT, utl STRING, mark TIMESTAMP_NTZ").parquet(path)

    # ------------------------------------------------------------- writing
    def _write(self, dealt: DataFrame) -> dict[str, str]:
        """Write rows and their day sums to a new folder; the folder of each period.

        Every task writes a file for each ``period`` that it has rows of, in order
        of node and time.
        """
        written = uuid.uuid4().hex
        dealt = dealt.select(*_WRITTEN).sortWithinPartitions("period", "node_id", "ts")
        dealt.write.partitionBy("period").parquet(f"{self.path}/rows/written={written}")
        stored = self.spark.read.schema(ROWS).parquet(f"{self.path}/rows/written={written}")
        sums = f"{self.path}/sums/written={written}"
        day_sums(stored, "period").write.parquet(sums)
        periods = self.spark.read.schema("period STRING").parquet(sums).distinct().collect()
        return {row["period"]: written for row in periods}

    def upsert(self, writes: DataFrame, notes: Mapping[str, str] | None = None) -> list[str]:
        """Merge cleaned writes (see ``reading_writes``) into the table.

        ``notes`` are added to those of the version before, in the same commit.
        Returns the periods that were written.
        """
        before = self.version()
        month, day = F.date_format("ts", "yyyy-MM"), F.date_format("ts", "yyyy-MM-dd")
        rows = writes.withColumn("period", F.when(month.isin(before.months()), month).otherwise(day)).select(*_WRITTEN)
        periods = [row["period"] for row in rows.select("period").distinct().collect()]
        known = {p: before.folders[p] for p in periods if p in before.folders}
        if known:
            rows = self._rows(known).select(*_WRITTEN).unionByName(rows)
        merged = self._write(self._merged(rows, len(periods))) if periods else {}
        if merged or notes:
            self._commit(before, before.folders | merged, before.notes | dict(notes or {}))
        return sorted(merged)

    @staticmethod
    def _merged(rows: DataFrame, periods: int) -> DataFrame:
        """The last write of each key, those of a period in one task, or in several
        with their own nodes if there are many."""
        shares = max(1, -(-2 * (file_bytes(rows) or 0) // MERGED_BYTES // periods))
        rows = rows.withColumn("share", F.pmod(F.hash("node_id"), F.lit(shares)))
        dealt = rows.repartition(merge_tasks(rows), "period", "share")
        # In the order of the files, so that the merge leaves nothing to sort.
        key = dict.fromkeys(["period", "node_id", "ts", *schemas.READING_KEY, "share"])
        return last_write_wins(dealt, list(key), keep_order=True)

    def compact(self, before: dt.date) -> list[str]:
        """Join the days of each month that ended before a date into fewer files.

        A month that would not get fewer files is left as it is.  Later upserts
        rewrite the month that they touch.  Returns the months compacted.
        """
        version = self.version()
        days = {p: w for p, w in version.folders.items() if len(p) > 7 and p[:7] < f"{before:%Y-%m}"}
        if not days:
            return []
        rows = self._rows(days)
        # Each file of a month gets its own range of nodes.
        month = F.date_format("ts", "yyyy-MM")
        joined = self._write(rows.withColumn("period", month).repartitionByRange("period", "node_id"))
        was, now = (self.files_by_month(x) for x in (days, joined))
        fewer = {m: written for m, written in joined.items() if now[m] < was[m]}
        if fewer:
            kept = {p: w for p, w in version.folders.items() if p not in days or p[:7] not in fewer}
            self._commit(version, kept | fewer, version.notes)
        for m, written in joined.items():
            if m not in fewer:
                remove_own_folder(self.spark, self.folder(m, written))
        return sorted(fewer)

    def files_by_month(self, folders: Mapping[str, str] | None = None) -> dict[str, int]:
        """Number of data files of each month (``2024-01``), by default those of the newest version."""
        folders = self.version().folders if folders is None else folders
        found: dict[str, int] = {}
        for row in self._rows(folders).select("period", "_metadata.file_path").distinct().groupBy("period").count().collect():
            found[row["period"][:7]] = found.get(row["period"][:7], 0) + row["count"]
        return found
