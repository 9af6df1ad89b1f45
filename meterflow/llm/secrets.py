"""Secrets in every version of every text, found with a ledger of scanned blobs.

A text is known by the SHA-256 digest of its bytes, its blob.  The ledger, a
Parquet table that only grows, says which rule versions have scanned a blob and
what they found.  A run scans only the pairs of blob and rule version that the
ledger lacks, once however many paths and versions hold the text, and joins
the findings back to all of them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.staging import keep, read_table
from meterflow.session import scratch_path


class Rule(NamedTuple):
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0

    @property
    def version(self) -> str:
        """Changes with the definition, so that a changed rule scans all blobs anew."""
        return f"{self.kind}-{hashlib.sha256(repr(tuple(self)).encode()).hexdigest()[:12]}"


BASE_RULES = (
    Rule(
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        least=8,
        group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=16),
    Rule("hex", r"[0-9a-f]{32,}"),
)
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("url_login", r"://[^\s/:@]+:[^\s/@]+@"),
)

_SPAN = "struct<rule:string,start:int,end:int>"
#: One row for each blob and run that scanned it: the rules applied and what they found.
LEDGER_SCHEMA = f"blob binary, rules array<string>, found array<{_SPAN}>"
#: Rows with the blob of a very common text are dealt to so many tasks.
SALTS = 64


def _scan(rules: Sequence[Rule]):
    patterns = {rule.version: (re.compile(rule.pattern), rule.least, rule.group) for rule in rules}

    def spans(text: str, versions: list[str]) -> list[dict]:
        found = []
        for version in versions:
            pattern, least, group = patterns[version]
            for match in pattern.finditer(text):
                if match.end(group) - match.start(group) >= least:
                    found.append({"rule": version, "start": match.start(), "end": match.end()})
        return found

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("rule", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            todo = batch.column("todo").to_pylist()
            found = [spans(text.as_py(), rules) for text, rules in zip(batch.column("text"), todo, strict=True)]
            yield pa.record_batch(
                [batch.column("blob"), batch.column("todo"), pa.array(found, kind)], ["blob", "rules", "found"]
            )

    return scanned


def _ledger(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(path)
    except AnalysisException:  # nothing has been scanned yet
        return spark.createDataFrame([], LEDGER_SCHEMA)


def find_secrets(
    versions: DataFrame, ledger: str, key: Sequence[str] = ("path", "version"), rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Secrets in every row of ``versions``, which needs ``text`` and the ``key`` columns.

    The result has the key columns, ``blob`` (SHA-256 of the text) and ``found``,
    an array of (kind, start, end) in order of start, then of the rules.
    Positions are code points, the end is exclusive, and matches of one rule
    don't overlap.  Every input row gives one result row, repeated rows too; a
    null text counts as empty, keys may be null, and other columns are ignored.

    ``ledger`` is a folder of this function's own.  A run that was stopped
    leaves whole rows there, and the next run scans what is missing.
    """
    spark = versions.sparkSession
    texts = versions.select(*key, F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("blob", F.unhex(F.sha2("text", 256)))
    # One row of each blob is scanned: the one with the smallest spot.
    texts = texts.withColumn("spot", F.xxhash64("blob", *key))
    rows = keep(texts.drop("text"), "blobs")

    known = _ledger(spark, ledger).select("blob", F.explode("rules").alias("rule"))
    known = known.groupBy("blob").agg(F.collect_set("rule").alias("seen"))
    current = F.array(*[F.lit(rule.version) for rule in rules])
    unseen = (
        rows.groupBy("blob")
        .agg(F.min("spot").alias("spot"))
        .join(known, "blob", "left")
        .withColumn("todo", F.array_except(current, F.coalesce("seen", F.array().cast("array<string>"))))
        .where(F.size("todo") > 0)
        .select("spot", F.col("blob").alias("unseen_blob"), "todo")
    )
    # The unseen blobs grow with the input, so they are never broadcast.
    todo = texts.join(unseen.hint("shuffle_hash"), "spot").where("blob = unseen_blob").select("blob", "text", "todo")
    todo.mapInArrow(_scan(rules), LEDGER_SCHEMA).write.mode("append").parquet(ledger)

    # Few blobs hold a secret.  They are copied to every salt, so that the rows
    # of a very common text are spread.
    place = F.array_position(current, F.col("hit.rule")).cast("int")
    kind = F.element_at(F.array(*[F.lit(rule.kind) for rule in rules]), F.col("place"))
    hits = _ledger(spark, ledger).select("blob", F.explode("found").alias("hit")).withColumn("place", place)
    hits = hits.where("place > 0").select("blob", "hit.start", "place", kind.alias("kind"), "hit.end").distinct()
    found = hits.groupBy("blob").agg(F.sort_array(F.collect_list(F.struct("start", "place", "kind", "end"))).alias("found"))
    found = found.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = rows.withColumn("salt", F.pmod("spot", F.lit(SALTS)).cast("int"))
    plain = F.transform("found", lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end")))
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    return salted.join(found, ["blob", "salt"], "left").select(*key, "blob", F.coalesce(plain, none).alias("found"))


def _listed(found: Column) -> Column:
    one = F.transform(found, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"]))
    return F.array_join(one, ",")


def _number_of(kind: str) -> Column:
    return F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")


def document_secrets(spark: SparkSession, data_dir: str, ledger: str | None = None) -> DataFrame:
    """Secrets in every document: counts, a digest of the base rules' spans, and all spans.

    With a ``ledger`` folder kept between runs, only new texts and changed
    rules are scanned; without one, all are.
    """
    ledger = ledger or scratch_path(spark, "secret-ledger")
    found = find_secrets(read_table(spark, data_dir, "documents"), ledger, ["doc_id"])
    base = F.filter("found", lambda x: x["kind"].isin([rule.kind for rule in BASE_RULES]))
    return found.select(
        "doc_id",
        *[_number_of(rule.kind) for rule in BASE_RULES],
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.col("found")).alias("spans"),
    )
