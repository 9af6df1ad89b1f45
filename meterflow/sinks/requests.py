"""A ledger of API requests, so that none is sent again once its answer has landed.

Each run of a fetching job lands its requests first, under fixed ids, and then
their answers.  What reads the answers reads the ledger, so any number of actions
makes no further call.  Answers are committed task by task, and a run that is
taken up again sends only the requests that have none.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow import schemas
from meterflow.sinks.folders import list_folder

#: Requests of one account are numbered within its share of the ids.
ID_BITS = 12

# A task's files stay when its job fails later.
_COMMIT_BY_TASK = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


class RequestLedger:
    """The requests and answers of one run, kept in the folder ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def requests(self, planned: DataFrame) -> DataFrame:
        """The run's requests: ``planned`` if it has none yet, else those landed before.

        ``request_id`` ascends by account, then by utility.
        """
        place = F.row_number().over(Window.partitionBy("account_id").orderBy("utl", "node_id", "selector", "from_ts"))
        planned = planned.withColumn("request_id", F.shiftleft("account_id", ID_BITS) + place)
        landed = self._complete("requests")
        if not landed:
            landed = [f"{self.path}/requests/{uuid.uuid4().hex}"]
            planned.write.parquet(landed[0])
        return self.spark.read.schema(planned.schema).parquet(min(landed))

    def answers(self, requests: DataFrame, send: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """One landed response for each request; ``send`` gets those without one.

        ``send`` turns requests into responses whose ``response_id`` is the ``request_id``.
        """
        is_answer = F.col("request_id") == F.col("response_id")
        waiting = requests.join(self._landed().select("response_id"), is_answer, "left_anti")
        if not waiting.isEmpty():
            send(waiting).write.options(**_COMMIT_BY_TASK).parquet(f"{self.path}/answers/{uuid.uuid4().hex}")
        return self._landed()

    def _landed(self) -> DataFrame:
        names = list_folder(self.spark, f"{self.path}/answers")
        if not names:
            return self.spark.createDataFrame([], schemas.READING_RESPONSES)
        return self.spark.read.schema(schemas.READING_RESPONSES).parquet(*[f"{self.path}/answers/{x}" for x in names])

    def _complete(self, kind: str) -> list[str]:
        """Tables of a kind whose writer was not stopped."""
        paths = [f"{self.path}/{kind}/{x}" for x in list_folder(self.spark, f"{self.path}/{kind}")]
        return [x for x in paths if "_SUCCESS" in list_folder(self.spark, x)]
