"""Near-duplicates, benchmark leaks and vector search against brute force."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from meterflow.llm import decontamination, near_duplicates, vector_search


def words(seed, n):
    random.seed(seed)
    return ["".join(random.choices("abcdefghij", k=6)) for _ in range(n)]


def classes(df):
    found = {}
    for row in df.collect():
        found.setdefault(row["class_id"], set()).add(row["doc_id"])
    assert all(min(ids) == name for name, ids in found.items())
    return sorted(map(sorted, found.values()))


def test_altered_copies_form_a_class_through_their_original(spark):
    original = words(1, 300)
    texts = [" ".join(original)]
    for k in range(30):  # each has its own six words changed, so copies differ more from each other
        copy = list(original)
        for place in range(6):
            copy[place * 50 + k] = f"new{k}x{place}"
        texts.append(" ".join(copy))
    texts += [" ".join(words(100 + k, 300)) for k in range(20)]
    texts.append(texts[0].upper().replace(" ", ", "))  # case and punctuation don't count
    docs = spark.createDataFrame([(900 - i, x) for i, x in enumerate(texts)], "doc_id long, text string")
    got = classes(near_duplicates.duplicate_classes(docs))
    family = sorted(900 - i for i in [*range(31), 51])
    assert got == sorted([family, *([900 - i] for i in range(31, 51))])


def test_classes_equal_those_of_all_pairs(spark):
    """Random mixtures of passages, so that similarities lie on both sides of the threshold."""
    rng = random.Random(4)
    passages = [words(k, 40) for k in range(12)]
    texts = []
    for _ in range(160):
        text = [w for p in rng.sample(passages, rng.choice([2, 3])) for w in p] + passages[0] * rng.randrange(3)
        for _ in range(rng.randrange(4)):
            text[rng.randrange(len(text))] = "other"
        texts.append(text)
    runs = [Counter(tuple(x[i : i + 5]) for i in range(len(x) - 4)) for x in texts]
    root = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if (runs[i] & runs[j]).total() >= 0.8 * (runs[i] | runs[j]).total():
            low, high = sorted((root[i], root[j]))
            root = [low if x == high else x for x in root]
    docs = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(texts)], "doc_id long, text string")
    wanted = sorted([i for i, x in enumerate(root) if x == name] for name in set(root))
    assert 20 < len(wanted) < 150
    assert classes(near_duplicates.duplicate_classes(docs)) == wanted


@pytest.mark.parametrize("block", [1024, 50])
def test_near_copies_are_found_among_pages_with_a_common_passage(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    common = " ".join(f"c{k}" for k in range(204))
    rows = []
    for k in range(1000):
        # Pages 0 and 1, 2 and 3, up to 199, share ten words more than the passage:
        # their similarity is 0.81, that of all others 0.74.
        more = [f"s{k // 2 if k < 200 else k}x{n}" for n in range(10)]
        rows.append((k, " ".join([common, *more, *(f"u{k}x{n}" for n in range(25))])))
    got = classes(near_duplicates.duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")))
    assert got == [*([k, k + 1] for k in range(0, 200, 2)), *([k] for k in range(200, 1000))]


def test_odd_texts_have_defined_classes(odd_docs, no_docs):
    got = classes(near_duplicates.duplicate_classes(odd_docs.union(odd_docs.where("text is null").selectExpr(
        "doc_id - 100", "text", "lang", "score", "ids"))))
    assert got == sorted([[-103], [-3], [4], [11], [18], [25], [32], [39], [46, 53]])
    assert near_duplicates.duplicate_classes(no_docs).count() == 0


def test_heavier_sets_agree_as_often_as_they_are_similar():
    key = np.arange(1, 201, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    one, two = np.full(200, 3), np.full(200, 3)
    two[:100] = 1  # shared weight 400 of 600
    rows = np.repeat([0, 1], 200)
    a, b = near_duplicates.dart_signatures(rows, np.tile(key, 2), np.concatenate([one, two]), 2, 4000)
    assert abs((a == b).mean() - 400 / 600) < 0.04


def test_leaks_are_found_wherever_they_stand(spark, odd_docs, no_docs):
    items = [(k, " ".join(words(k, 20 + k)) + ". " + " ".join(words(50 + k, 8))) for k in range(30)]
    noise = [" ".join(words(1000 + k, 400)) for k in range(10)]
    docs = [(k, f"{noise[k]} {items[3 * k][1].upper()} {noise[9 - k]}") for k in range(10)]
    docs += [(100 + k, text) for k, text in enumerate(noise)]
    docs.append((200, items[5][1].split(". ")[0]))  # a question without its answer
    docs = spark.createDataFrame(docs, "doc_id long, text string").unionByName(odd_docs.select("doc_id", "text"))
    known = spark.createDataFrame([*items, (98, None), (99, "")], "item_id long, text string")
    got = decontamination.find_leaks(docs, known).collect()
    assert sorted((x["doc_id"], x["item_id"]) for x in got) == [(k, 3 * k) for k in range(10)]
    assert decontamination.find_leaks(docs, known.where("false")).count() == 0
    assert decontamination.find_leaks(no_docs, known).count() == 0


def test_nearest_vectors_are_exact_with_ties(spark):
    random.seed(5)
    rows = [(k, [random.randint(-2, 2) for _ in range(6)]) for k in range(300)]
    rows += [(k, [1, 0, 2, 0, 0, 0]) for k in range(300, 400)] + [(400, None), (401, [2])]
    vectors = spark.createDataFrame(rows, "vec_id long, weights array<long>")
    got = {}
    queries = vectors.where("vec_id % 20 = 0")
    for x in vector_search.nearest_by_inner_product(queries, vectors, 7).orderBy("query_id", "rank").collect():
        got.setdefault(x["query_id"], []).append((-x["score"], x["vec_id"]))
    usable = {k: w for k, w in rows if w}
    for query in range(0, 400, 20):
        own = usable[query]
        scores = sorted((-sum(a * b for a, b in zip(own, w)), k) for k, w in usable.items() if k != query)
        assert got.pop(query) == scores[:7]
    assert not got


def test_vectors_with_unusable_components_take_no_part(spark):
    rows = [(1, [0.5, -0.01]), (2, [float("nan"), 1.0]), (3, [1.0, None]), (4, None), (5, [float("inf"), 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = vectors.select("vec_id", vector_search.integer_weights(vectors["embedding"]).alias("w")).collect()
    assert {x["vec_id"]: x["w"] for x in got} == {1: [32, -1], 2: None, 3: None, 4: None, 5: None}
