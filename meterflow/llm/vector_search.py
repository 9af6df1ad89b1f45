"""Exact top-k search by inner product over sparse integer vectors.

Candidates are packed into blocks that hold, for each dimension, a postings
list of the rows with a weight there.  A query visits the postings of its own
non-zero dimensions, one at a time, and adds the weighted postings to a dense
array of scores, one for each row of the block.  The best k of each block are
selected by partitioning, and the blocks' bests are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.llm.staging import read_table

NEIGHBOURS = 20
SCALE = 64
#: Rows of a packed block: the scores of one query over it fit in the CPU's cache.
BLOCK_ROWS = 4096
QUERY_ROWS = 1024

_PACKED = "vec_ids binary, weights binary, dimensions int"
_BEST = "query_id long, vec_id long, score long"


def integer_weights(embedding: Column) -> Column:
    """Components times 64, rounded down; null for a vector that takes no part.

    That is one which is null or has a null, infinite or NaN component.
    """
    usable = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(embedding, lambda x: F.floor(x.cast("double") * SCALE).cast("long")))


def _pack(rows: int):
    """Pack rows (vec_id, weights) into blocks of at most so many, zero-padded to one width."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[np.ndarray] = []
        vectors: list[np.ndarray] = []
        for batch in batches:
            ids.extend(batch.column("vec_id").to_numpy())
            vectors.extend(x.values.to_numpy() for x in batch.column("weights"))
            while len(ids) >= rows:
                yield _block(ids[:rows], vectors[:rows])
                ids, vectors = ids[rows:], vectors[rows:]
        if ids:
            yield _block(ids, vectors)

    return packed


def _block(ids: list, vectors: list[np.ndarray]) -> pa.RecordBatch:
    table = np.zeros((len(ids), max(map(len, vectors))), np.int64)
    for row, vector in zip(table, vectors, strict=True):
        row[: len(vector)] = vector
    order = np.argsort(np.array(ids, np.int64), kind="stable")
    return pa.record_batch(
        {
            "vec_ids": pa.array([np.array(ids, np.int64)[order].tobytes()], pa.binary()),
            "weights": pa.array([table[order].tobytes()], pa.binary()),
            "dimensions": pa.array([table.shape[1]], pa.int32()),
        }
    )


def _unpack(ids: pa.Scalar, weights: pa.Scalar, dimensions: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids.as_buffer(), np.int64)
    return ids, np.frombuffer(weights.as_buffer(), np.int64).reshape(len(ids), dimensions.as_py())


def _search(k: int):
    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for q_ids, q_weights, q_width, c_ids, c_weights, c_width in zip(*batch.columns, strict=True):
                queries, q_table = _unpack(q_ids, q_weights, q_width)
                candidates, c_table = _unpack(c_ids, c_weights, c_width)
                yield _best_of_block(queries, q_table, candidates, c_table, k)

    return best


def _best_of_block(queries, q_table, candidates, c_table, k: int) -> pa.RecordBatch:
    postings = []
    for column in c_table.T:
        rows = np.flatnonzero(column)
        postings.append((rows, column[rows]))
    found = []
    scores = np.empty(len(candidates), np.int64)
    for query, weights in zip(queries, q_table[:, : len(postings)], strict=True):
        scores[:] = 0
        for dimension in np.flatnonzero(weights):
            rows, values = postings[dimension]
            scores[rows] += values * weights[dimension]
        own = np.searchsorted(candidates, query)
        others = np.ones(len(candidates), bool)
        others[own : own + 1] = candidates[own : own + 1] != query
        rows = np.flatnonzero(others)
        if len(rows) > k:
            # Rows are in order of vec_id, so the first of equal scores win.
            least = np.partition(scores[rows], -k)[-k]
            better, equal = rows[scores[rows] > least], rows[scores[rows] == least]
            rows = np.concatenate([better, equal[: k - len(better)]])
        found.append((np.full(len(rows), query), candidates[rows], scores[rows]))
    return pa.record_batch([np.concatenate(x) for x in zip(*found, strict=True)], ["query_id", "vec_id", "score"])


def nearest_by_inner_product(queries: DataFrame, candidates: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The k highest-scoring candidates of every query.

    Both inputs have ``vec_id`` (long, unique) and ``weights`` (array of
    long); rows with null weights take no part, and missing trailing weights
    count as 0.  A query is not compared with the candidate of its own id.
    The result has ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``;
    of equal scores the smaller ``vec_id`` ranks first, and a query has fewer
    rows if there are fewer candidates.

    Every block of queries meets every block of candidates, so the work is
    the stated query set times all rows; only k rows for each query and block
    leave a task.
    """
    blocks = {}
    for side, df, rows in (("q", queries, QUERY_ROWS), ("c", candidates, BLOCK_ROWS)):
        packed = df.where("weights is not null").select("vec_id", "weights").mapInArrow(_pack(rows), _PACKED)
        blocks[side] = packed.toDF(*(f"{side}_{x}" for x in packed.columns))
    # Dealing the candidate blocks out first spreads the search over all tasks.
    met = blocks["c"].repartition(F.xxhash64("c_vec_ids")).crossJoin(blocks["q"])
    found = met.select(*blocks["q"].columns, *blocks["c"].columns).mapInArrow(_search(k), _BEST)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", integer_weights(F.col("embedding")).alias("weights")
    )
    return nearest_by_inner_product(vectors.where("vec_id % 20 = 0"), vectors)
