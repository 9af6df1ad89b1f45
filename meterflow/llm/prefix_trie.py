"""The trie of all conversations' prefixes, built in sorted shards.

A conversation becomes a path of turn digests.  Sampled paths, the splitters,
cut the sorted order of all conversations into shards of bounded size, and the
conversations that start with a given node lie side by side in that order.  So a
node can only reach over a shard's edge if a splitter starts with it.  Those few
nodes, the splitters' own trie, are the skeleton, which every task is given.  All
other nodes are finished within their shard; for skeleton nodes each shard
gives partial aggregates, which are added up and completed from the leaves to the
root.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.staging import keep

#: Bytes of one turn's digest in a path.
DIGEST = 16
#: A task holds the turns of one shard: about so many, as digests and sizes.
TURNS_PER_SHARD = 1_000_000
#: Sampled conversations for each splitter, and the bytes of all of them.
SAMPLES_PER_SHARD = 20
SAMPLE_BYTES = 32 << 20

NODES = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_tokens long, ends_sha256 string"
)
#: ``shared`` and ``parent_shared`` number skeleton nodes; ``ends`` lists a shard's part of
#: a skeleton node's last members, and ``size`` has the bytes of its last text.
_PIECES = f"{NODES}, parent_shared int, shared int, shard int, size long, ends string"


class Skeleton(NamedTuple):
    """The splitters in order, and the trie of their paths.

    ``nodes[k]`` numbers the nodes along splitter k, from the root; a parent has
    a smaller number than its children.
    """

    keys: list[tuple[bytes, int]]
    nodes: list[np.ndarray]
    parents: list[int]


def _digests(path: bytes) -> np.ndarray:
    return np.frombuffer(path, np.uint64).reshape(-1, DIGEST // 8)


def _common_turns(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b)) // DIGEST
    differ = (_digests(a)[:n] != _digests(b)[:n]).any(axis=1)
    return int(differ.argmax()) if differ.any() else n


def build_skeleton(keys: list[tuple[bytes, int]]) -> Skeleton:
    nodes: list[np.ndarray] = []
    parents = [-1]
    before, along = b"", np.zeros(1, np.int64)
    for path, _ in keys:
        common = _common_turns(before, path)
        new = np.arange(len(parents), len(parents) + len(path) // DIGEST - common)
        along = np.concatenate([along[: common + 1], new])
        parents.extend(along[common:-1].tolist())
        nodes.append(along)
        before = path
    return Skeleton(keys, nodes, parents)


def _choose_splitters(paths: DataFrame) -> list[tuple[bytes, int]]:
    size = paths.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("path")), F.lit(0))).first()
    rows, path_bytes = size
    if not rows:
        return []
    tasks = int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = max(tasks, (path_bytes // DIGEST + rows) // TURNS_PER_SHARD + 1)
    part = min(1.0, SAMPLES_PER_SHARD * shards / rows, SAMPLE_BYTES / max(path_bytes, 1))
    sample = sorted((bytes(row[0]), row[1]) for row in paths.select("path", "conv_id").sample(part, seed=1).collect())
    cuts = {sample[len(sample) * k // shards] for k in range(1, shards)} if sample else set()
    return sorted(cuts)


def _deal(keys: list[tuple[bytes, int]]):
    """Number of the shard of each conversation: that of the last splitter not above it."""

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist(), strict=True)
            shard = pa.array([bisect_right(keys, row) for row in rows], pa.int32())
            yield pa.record_batch([*batch.columns, shard], ["conv_id", "path", "sizes", "shard"])

    return dealt


def _shard_pieces(skeleton: Skeleton):
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            shards = batch.column("shard").to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(shards)) + 1), len(shards)]
            for low, high in zip(edges, edges[1:], strict=False):
                if low == high:
                    continue
                if held and held[0].column("shard")[0].as_py() != shards[low]:
                    yield from _nodes_of_shard(pa.Table.from_batches(held), skeleton)
                    held = []
                held.append(batch.slice(low, high - low))
        if held:
            yield from _nodes_of_shard(pa.Table.from_batches(held), skeleton)

    return pieces


def _nodes_of_shard(rows: pa.Table, skeleton: Skeleton) -> Iterator[pa.RecordBatch]:
    """Nodes of the sorted conversations of one shard, from the deepest to the root."""
    shard = rows.column("shard")[0].as_py()
    ids = rows.column("conv_id").to_numpy()
    paths = rows.column("path")
    # Only nodes on the first and the last path can reach over the shard's edges.
    first_shared = last_shared = np.zeros(0, np.int64)
    if shard > 0:
        common = _common_turns(paths[0].as_py(), skeleton.keys[shard - 1][0])
        first_shared = skeleton.nodes[shard - 1][: common + 1]
    if shard < len(skeleton.keys):
        common = _common_turns(paths[-1].as_py(), skeleton.keys[shard][0])
        last_shared = skeleton.nodes[shard][: common + 1]

    digests = _digests(b"".join(paths.to_pylist()))
    sizes = np.concatenate([x.flatten().to_numpy() for x in rows.column("sizes").chunks]).astype(np.int64)
    length = np.concatenate([x.value_lengths().to_numpy() for x in rows.column("sizes").chunks]).astype(np.int64)
    begin = np.cumsum(length) - length

    levels = []
    row, above, depth = np.arange(len(ids)), np.zeros(len(ids), np.int64), 0
    while len(row):
        turn = begin[row] + depth - 1
        new = np.ones(len(row), bool)
        new[1:] = above[1:] != above[:-1]
        if depth:
            new[1:] |= (digests[turn[1:]] != digests[turn[:-1]]).any(axis=1)
        top = np.flatnonzero(new)
        node = np.cumsum(new) - 1
        shared = np.full(len(top), -1)
        if depth < len(first_shared):
            shared[0] = first_shared[depth]
        if depth < len(last_shared):
            shared[-1] = last_shared[depth]
        ending = length[row] == depth
        levels.append(
            {
                "conv_id": np.minimum.reduceat(ids[row], top),
                "parent": above[top],
                "n_convs": np.diff(np.append(top, len(row))),
                "size": sizes[turn[top]] if depth else np.zeros(1, np.int64),
                "shared": shared,
                "ends": _joined_ends(ids[row[ending]], node[ending], len(top)),
            }
        )
        row, above, depth = row[~ending], node[~ending], depth + 1

    children = leaves = saved = np.zeros(len(levels[-1]["conv_id"]), np.int64)
    for depth in range(len(levels) - 1, -1, -1):
        level = levels[depth]
        local = level["shared"] < 0
        # A skeleton node's own leaf and savings are known only when all shards are added up.
        leaves = np.where(local & (children == 0), 1, leaves)
        saved = saved + np.where(local, (level["n_convs"] - 1) * level["size"], 0)
        parents = levels[depth - 1] if depth else None
        yield _piece(shard, depth, level, parents, children, leaves, saved)
        if depth:
            up, n = level["parent"][local], len(parents["conv_id"])
            children = np.bincount(up, minlength=n)
            leaves, saved = (_sums(up, x[local], n) for x in (leaves, saved))


def _sums(group: np.ndarray, values: np.ndarray, groups: int) -> np.ndarray:
    total = np.zeros(groups, np.int64)
    np.add.at(total, group, values)
    return total


def _joined_ends(ids: np.ndarray, node: np.ndarray, nodes: int) -> list[str]:
    """Ids of the conversations that end at each node, in their given order."""
    edges = np.searchsorted(node, np.arange(nodes + 1))
    text = ids.astype(str).tolist()
    return [",".join(text[low:high]) for low, high in zip(edges, edges[1:], strict=False)]


def _piece(shard, depth, level, parents, children, leaves, saved) -> pa.RecordBatch:
    n = len(level["conv_id"])
    shared = level["shared"]
    above = parents["shared"][level["parent"]] if parents else np.full(n, -1)
    parent_id = parents["conv_id"][level["parent"]] if parents else np.zeros(n, np.int64)
    digest = [
        None if top >= 0 else hashlib.sha256(ends.encode()).hexdigest()
        for ends, top in zip(level["ends"], shared, strict=True)
    ]
    columns = {
        "conv_id": level["conv_id"],
        "depth": np.full(n, depth),
        "parent_conv_id": pa.array(parent_id, mask=(above >= 0) | (depth == 0)),
        "n_convs": level["n_convs"],
        "n_children": children,
        "n_leaves": leaves,
        "saved_tokens": saved,
        "ends_sha256": pa.array(digest, pa.string()),
        "parent_shared": pa.array(above.astype(np.int32), mask=above < 0),
        "shared": pa.array(shared.astype(np.int32), mask=shared < 0),
        "shard": np.full(n, shard, np.int32),
        "size": level["size"],
        "ends": pa.array([ends if ends and top >= 0 else None for ends, top in zip(level["ends"], shared, strict=True)], pa.string()),
    }
    return pa.record_batch(columns)


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each skeleton node, over its parts in order of their shards."""
    node, digest = None, None
    for batch in batches:
        done = []
        for top, ends in zip(batch.column("shared").to_pylist(), batch.column("ends"), strict=True):
            if top == node:
                digest.update(b",")
            else:
                if digest:
                    done.append((node, digest.hexdigest()))
                node, digest = top, hashlib.sha256()
            digest.update(ends.as_buffer())
        yield _digest_rows(done)
    if digest:
        yield _digest_rows([(node, digest.hexdigest())])


def _digest_rows(rows: list[tuple[int, str]]) -> pa.RecordBatch:
    return pa.record_batch(
        {"shared": pa.array([x for x, _ in rows], pa.int32()), "ends_sha256": pa.array([x for _, x in rows], pa.string())}
    )


def _skeleton_nodes(pieces: DataFrame, skeleton: Skeleton) -> DataFrame:
    """Complete the skeleton's nodes from their partial aggregates.

    The driver holds one row for each node of the splitters' trie.
    """
    spark = pieces.sparkSession
    parts = pieces.where("shared is not null")
    added = parts.groupBy("shared").agg(
        F.min("conv_id"), F.min("depth"), F.min("size"), *[F.sum(x) for x in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    )
    rows = {row[0]: list(row[1:]) for row in added.collect()}
    for node in sorted(rows, reverse=True):
        _, _, size, convs, children, leaves, saved = rows[node]
        rows[node][5:] = leaves or int(children == 0), saved + (convs - 1) * size
        if node:
            above = rows[skeleton.parents[node]]
            above[4:] = above[4] + 1, above[5] + rows[node][5], above[6] + rows[node][6]
    done = [
        (node, conv, depth, rows[skeleton.parents[node]][0] if node else None, convs, children, leaves, saved)
        for node, (conv, depth, _, convs, children, leaves, saved) in rows.items()
    ]
    table = spark.createDataFrame(done, "shared int, " + NODES.rsplit(",", 1)[0])
    ends = parts.where("ends is not null").select("shared", "shard", "ends").repartition("shared")
    ends = ends.sortWithinPartitions("shared", "shard").mapInArrow(_hash_ends, "shared int, ends_sha256 string")
    nothing = F.lit(hashlib.sha256(b"").hexdigest())
    return table.join(ends, "shared", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", nothing))


def _turn_digest(turn: Column) -> Column:
    role = F.coalesce(turn["role"], F.lit(""))
    text = F.coalesce(turn["text"], F.lit(""))
    return F.substring(F.sha2(F.concat(F.octet_length(role), F.lit(":"), role, text), 256), 1, 2 * DIGEST)


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row for every distinct beginning of a conversation.

    ``conversations`` has ``conv_id`` and ``turns``, an array of structs with
    ``role`` and ``text`` in order; other columns are ignored.  A null role or text
    equals an empty one, null ``turns`` an empty array, and rows without a
    ``conv_id`` are left out.  A repeated row counts as often as it occurs.

    A node stands for the conversations that start with its turns, its members:
    ``conv_id`` is their smallest id, ``depth`` the number of turns (0 for the
    root), ``parent_conv_id`` the parent's ``conv_id`` (null for the root) and
    ``n_convs`` their number.  ``n_children`` counts the nodes one turn longer.
    Over the node and all below it, ``n_leaves`` counts nodes without children
    and ``saved_tokens`` adds up what storing a last text once instead of for each
    member saves in UTF-8 bytes.  ``ends_sha256`` is the digest of the ids, in
    order and joined by commas, of members without further turns.  No
    conversation, no node.
    """
    sizes = F.transform("turns", lambda x: F.coalesce(F.octet_length(x["text"]), F.lit(0)))
    sizes = F.coalesce(sizes, F.array().cast("array<int>"))
    path = F.unhex(F.coalesce(F.array_join(F.transform("turns", _turn_digest), ""), F.lit("")))
    named = conversations.where("conv_id is not null")
    paths = keep(named.select(F.col("conv_id").cast("long"), path.alias("path"), sizes.alias("sizes")), "paths")

    skeleton = build_skeleton(_choose_splitters(paths))
    sharded = paths.mapInArrow(_deal(skeleton.keys), "conv_id long, path binary, sizes array<int>, shard int")
    sharded = sharded.repartitionById(len(skeleton.keys) + 1, "shard").sortWithinPartitions("shard", "path", "conv_id")
    pieces = keep(sharded.mapInArrow(_shard_pieces(skeleton), _PIECES), "trie-nodes")

    names = [name.split()[0] for name in NODES.split(", ")]
    if not skeleton.keys:
        return pieces.select(*names)
    top = keep(_skeleton_nodes(pieces, skeleton), "skeleton")
    # The skeleton is as small as the sample of splitters.
    above = F.broadcast(top.select(F.col("shared").alias("parent_shared"), F.col("conv_id").alias("above")))
    finished = pieces.where("shared is null").join(above, "parent_shared", "left")
    finished = finished.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    return finished.select(*names).unionByName(top.select(*names))
