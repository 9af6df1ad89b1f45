import hashlib
import random

import pytest

from meterflow.llm import prefix_trie

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, depth string"


def brute_force(conversations):
    """Every prefix's row, from sets of members."""
    members = {}
    for conv, turns in conversations:
        turns = tuple((role or "", text or "") for role, text in turns or [])
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append((conv, len(turns) == depth))
    smallest = {node: min(conv for conv, _ in found) for node, found in members.items()}
    children, leaves, saved = ({node: 0 for node in members} for _ in range(3))
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, found in members.items():
        own = (len(found) - 1) * len(node[-1][1].encode()) if node else 0
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += children[node] == 0
            saved[node[:depth]] += own
    return sorted(
        (
            smallest[node],
            len(node),
            smallest[node[:-1]] if node else -1,
            len(found),
            children[node],
            leaves[node],
            saved[node],
            hashlib.sha256(",".join(str(conv) for conv, ends in sorted(found) if ends).encode()).hexdigest(),
        )
        for node, found in members.items()
    )


def built(spark, conversations, tasks):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", tasks)
    try:
        rows = prefix_trie.prefix_trie(spark.createDataFrame([(*x, "x") for x in conversations], SCHEMA)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    return sorted(tuple(-1 if x is None else x for x in row) for row in rows)


@pytest.mark.parametrize("tasks", [1, 3, 40])
def test_nodes_equal_brute_force(spark, tasks):
    # Made-up turns from a tiny vocabulary, so that many conversations begin alike.
    rng = random.Random(tasks)
    turns = [("user", "é"), ("user", "b"), ("bot", "b"), (None, None), ("", "long answer")]
    conversations = [(7 * i - 50, rng.choices(turns, [9, 3, 2, 1, 1], k=rng.randrange(7))) for i in range(250)]
    conversations += [(10_000 + i, [("user", "é"), ("bot", "b")]) for i in range(150)]
    conversations += [(5, None), (6, []), (6, [("user", "b")]), (6, [("user", "b")])]
    rng.shuffle(conversations)
    assert built(spark, conversations, tasks) == brute_force(conversations)


def test_one_very_long_conversation(spark):
    long = [("user", str(i)) for i in range(150)]
    conversations = [(1, long), (2, long[:90]), (3, [])]
    assert built(spark, conversations, 4) == brute_force(conversations)


def test_no_conversation_no_node(spark):
    assert built(spark, [], 3) == []
    assert built(spark, [(None, [("user", "a")])], 3) == []
    assert built(spark, [(4, [])], 3) == brute_force([(4, [])])
