"""Near-duplicate classes of documents by weighted MinHash signatures.

A document is the weighted set of its five-word runs, each weighing as often
as it occurs.  Every run spans a strip of the plane weight x time, and darts
fall on all strips at random places which only the run's key determines.  The
darts that land below a run's weight count, each belongs to one of the
signature's coordinates, and the earliest dart of each coordinate is kept.
Two documents then agree in a coordinate with a probability equal to their
weighted Jaccard similarity.  Only a few darts per coordinate are thrown
whatever the length of the document, because the time span searched shrinks
as its total weight grows.

Bands of coordinates become join keys, and documents that share a key are
compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.llm.links import components
from meterflow.llm.staging import keep, read_table
from meterflow.llm.words import blocks, find_words, mix, shingles

WORDS_PER_RUN = 5
SIMILARITY = 0.8
#: With 24 bands of 5 coordinates a pair of similarity 0.8 shares a band with
#: probability 0.9999, one of similarity 0.3 with probability 0.06.
BANDS = 24
COORDINATES_PER_BAND = 5
#: Members of a shared key that the others are compared with in one round.
PIVOTS = 3
#: Keys with at most this many members have all their pairs compared.
SMALL_KEY = 8
#: Members of a key that one task compares with as many others, and the word runs
#: that it looks at together.
BLOCK = 1024
COLUMNS_AT_ONCE = 4096
#: Agreement of signatures below which no exact comparison is made: over four
#: standard deviations under the similarity sought.
SIGNATURE_SLACK = 0.16

_ELEMENT_BITS = np.uint64(48)


def _uniform(key: np.ndarray, purpose: int) -> np.ndarray:
    """Numbers in (0, 1] that depend on the key and the purpose alone."""
    bits = mix(key + np.uint64(purpose * 0xD6E8FEB86659FD93 % (1 << 64)))
    return ((bits >> np.uint64(11)) + np.uint64(1)) * 2.0**-53


def weighted_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct word runs of each text: row, key and number of occurrences."""
    key, row = shingles(find_words(texts), WORDS_PER_RUN)
    packed = (row.astype(np.uint64) << _ELEMENT_BITS) | (key >> np.uint64(16))
    packed, weight = np.unique(packed, return_counts=True)
    return (packed >> _ELEMENT_BITS).astype(np.int64), packed & np.uint64((1 << 48) - 1), weight


def dart_signatures(
    row: np.ndarray, key: np.ndarray, weight: np.ndarray, rows: int, size: int
) -> np.ndarray:
    """Weighted MinHash signatures of sparse weighted sets.

    ``row`` (ascending), ``key`` and ``weight`` (positive) list the elements
    of ``rows`` sets.  The result has ``size`` 64-bit values for each set;
    those of an empty set are all zero.
    """
    signature = np.zeros((rows, size), np.uint64)
    total = np.bincount(row, weight, rows)
    span = np.divide(size * (np.log(size) + 5), total, out=np.zeros(rows), where=total > 0)
    todo = total > 0
    while todo.any():
        part = todo[row]
        drawn = _earliest_darts(row[part], key[part], weight[part], span, rows, size)
        signature[todo] = drawn[todo]
        todo = todo & (drawn == 0).any(axis=1)  # a coordinate got no dart yet: search a longer time
        span = span * 2
    return signature


def _earliest_darts(row, key, weight, span, rows: int, size: int) -> np.ndarray:
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    low, width, level = 0.0, 1.0, 0
    while len(row):
        # Strips [0, 1), [1, 2), [2, 4), ... of the weight axis; darts arrive
        # in each at a rate equal to its width.
        strip, owner, top = mix(key + np.uint64(level)), row, weight
        limit = np.exp(-span * width)
        early = _uniform(strip, 1) > limit[owner]
        strip, owner, top = strip[early], owner[early], top[early]
        time = -np.log(_uniform(strip, 1)) / width
        while len(strip):
            landed = low + width * _uniform(strip, 2) < top
            found.append((owner[landed], strip[landed], time[landed]))
            strip = mix(strip + np.uint64(0x632BE59BD9B4E019))
            time = time - np.log(_uniform(strip, 1)) / width
            early = time < span[owner]
            strip, owner, top, time = strip[early], owner[early], top[early], time[early]
        low, width, level = low + width, max(width, low + width), level + 1
        heavier = weight > low
        row, key, weight = row[heavier], key[heavier], weight[heavier]
    owner, dart, time = (np.concatenate(x) for x in zip(*found, strict=True))
    dart = mix(dart + np.uint64(7)) | np.uint64(1)
    place = owner * size + ((dart >> np.uint64(8)) % np.uint64(size)).astype(np.int64)
    first = np.full(rows * size, np.inf)
    np.minimum.at(first, place, time)
    kept = time == first[place]
    signature = np.zeros(rows * size, np.uint64)
    signature[place[kept]] = dart[kept]
    return signature.reshape(rows, size)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    size = BANDS * COORDINATES_PER_BAND
    for batch in batches:
        texts = batch.column("text")
        for low, high in blocks(texts):
            row, key, weight = weighted_runs(texts.slice(low, high - low))
            signature = dart_signatures(row, key, weight, high - low, size)
            bands = np.zeros((high - low, BANDS), np.uint64)
            for k in range(COORDINATES_PER_BAND):
                bands = mix(bands + signature[:, k::COORDINATES_PER_BAND])
            bands = mix(bands + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
            some = np.bincount(row, minlength=high - low) > 0
            offsets = np.concatenate([[0], np.cumsum(some * BANDS)]).astype(np.int32)
            short = (signature >> np.uint64(40)).astype(np.uint8)
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id").slice(low, high - low),
                    "copy_a": batch.column("copy_a").slice(low, high - low),
                    "copy_b": batch.column("copy_b").slice(low, high - low),
                    "bands": pa.ListArray.from_arrays(offsets, bands[some].ravel()),
                    "sketch": pa.array([x.tobytes() for x in short], pa.binary()),
                }
            )


def _agreeing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose shortened signatures agree well enough to be compared."""
    size = BANDS * COORDINATES_PER_BAND
    for batch in batches:
        left, right = (
            np.frombuffer(b"".join(batch.column(x).to_pylist()), np.uint8).reshape(-1, size)
            for x in ("sketch_a", "sketch_b")
        )
        near = (left == right).mean(axis=1) >= SIMILARITY - SIGNATURE_SLACK
        yield batch.select(["a", "b"]).filter(pa.array(near))


def _run_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted keys of each text's runs, one for each occurrence."""
    for batch in batches:
        texts = batch.column("text")
        for low, high in blocks(texts):
            row, key, weight = weighted_runs(texts.slice(low, high - low))
            first = np.repeat(np.cumsum(weight) - weight, weight)
            nth = np.arange(len(first), dtype=np.int64) - first
            row, key = np.repeat(row, weight), mix(np.repeat(key, weight) + nth.astype(np.uint64))
            order = np.lexsort((key, row))
            parts = np.split(key[order], np.searchsorted(row, np.arange(1, high - low)))
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id").slice(low, high - low),
                    "runs": pa.array([x.tobytes() for x in parts], pa.binary()),
                }
            )


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose weighted Jaccard similarity reaches the threshold."""
    for batch in batches:
        near = []
        for x, y in zip(batch.column("runs_a"), batch.column("runs_b"), strict=True):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            both = np.sort(np.concatenate([x, y]))
            shared = int((both[1:] == both[:-1]).sum())
            near.append(shared >= SIMILARITY * (len(both) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))


def duplicate_classes(docs: DataFrame) -> DataFrame:
    """Class of near-duplicates of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  The
    result has ``doc_id``, ``class_id`` (the smallest doc_id of the class) and
    ``class_size``, one row per row of ``docs``.

    Documents are in one class if a chain of equal texts, or of texts with a
    similarity of at least 0.8 over five-word runs, joins them.  Case and
    ASCII punctuation don't count.  A text of under five words is one run; a
    text without words is like equal texts only; a null text is like no other.

    Equal texts are folded into one before anything is compared.  Within a
    shared band key, texts are not paired with each other but with the most
    central ones, those that share most keys with many others: of a large
    group of altered copies, that is the original.  Further rounds compare
    members that are still apart with new central ones, until a round finds no
    link.  That joins large groups of copies with few pairs.  Texts that still
    share a key without being joined, such as pages around a common passage,
    are then all compared with each other, block by block.
    """
    texts = docs.select("doc_id", "text")
    copies = {
        "copy_a": F.when(F.col("text").isNull(), F.col("doc_id")).otherwise(F.xxhash64("text")),
        "copy_b": F.when(F.col("text").isNull(), -1).otherwise(F.xxhash64(F.lit(1), "text")),
    }
    signed = keep(
        texts.withColumns(copies).mapInArrow(
            _sketches, "doc_id long, copy_a long, copy_b long, bands array<long>, sketch binary"
        ),
        "signatures",
    )
    firsts = signed.groupBy("copy_a", "copy_b").agg(F.min("doc_id").alias("first_id"))
    copy_of = keep(signed.select("doc_id", "copy_a", "copy_b").join(firsts, ["copy_a", "copy_b"]), "copies")
    distinct = signed.join(copy_of.where("doc_id = first_id").select("doc_id"), "doc_id", "left_semi")

    members = distinct.select(F.col("doc_id").alias("id"), F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    crowded = keep(members.join(shared, "band"), "bands")
    central = crowded.groupBy("id").agg(F.sum("members").alias("weight"))
    crowded = keep(crowded.join(central, "id"), "bands")

    found = None
    apart = crowded.withColumn("root", F.col("id"))
    compared = None
    while True:
        order = Window.partitionBy("band").orderBy(F.desc("weight"), "id")
        pivots = (
            apart.withColumn("place", F.row_number().over(order))
            .where(f"place <= {SMALL_KEY}")
            .where(f"members <= {SMALL_KEY} or place <= {PIVOTS}")
            .select("band", F.col("id").alias("pivot"), F.col("root").alias("pivot_root"))
        )
        pairs = (
            apart.join(pivots, "band")
            .where("id <> pivot and root <> pivot_root")
            .select(F.least("id", "pivot").alias("a"), F.greatest("id", "pivot").alias("b"))
            .distinct()
        )
        if compared is not None:
            pairs = pairs.join(compared, ["a", "b"], "left_anti")
        pairs = keep(pairs, "pairs")
        links = keep(_linked(pairs, signed, texts), "links")
        used = pivots.select("band", F.col("pivot").alias("id"))
        if links.isEmpty():
            rest = _linked_rest(apart.join(used, ["band", "id"], "left_anti"), texts)
            if not rest.isEmpty():
                found = rest if found is None else found.unionByName(rest)
                roots = keep(components(found), "roots")
            break
        found = links if found is None else found.unionByName(links)
        compared = pairs if compared is None else compared.unionByName(pairs)
        roots = keep(components(found), "roots")
        # Bands whose members are all joined by now need no further round.
        apart = crowded.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
        split = apart.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high"))
        apart = keep(
            apart.join(split.where("low < high").select("band"), "band", "left_semi").join(
                used, ["band", "id"], "left_anti"
            ),
            "bands",
        )

    if found is None:
        classes = copy_of.withColumn("class_id", F.col("first_id"))
    else:
        named = roots.select(F.col("id").alias("first_id"), F.col("root").alias("class_id"))
        classes = copy_of.join(named, "first_id", "left")
        classes = classes.withColumn("class_id", F.coalesce("class_id", "first_id"))
    classes = keep(classes.select("doc_id", "class_id"), "classes")
    sizes = classes.groupBy("class_id").agg(F.count("*").alias("class_size"))
    return classes.join(sizes, "class_id").select("doc_id", "class_id", "class_size")


def _linked(pairs: DataFrame, signed: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs of documents that are similar enough."""
    sketch = signed.select("doc_id", "sketch")
    near = pairs
    for side in "ab":
        near = near.join(sketch.select(F.col("doc_id").alias(side), F.col("sketch").alias(f"sketch_{side}")), side)
    return _similar_pairs(keep(near.mapInArrow(_agreeing, "a long, b long"), "pairs"), texts)


def _linked_rest(apart: DataFrame, texts: DataFrame) -> DataFrame:
    """Links among all members of each key that are still apart.

    ``apart`` has ``band``, ``id`` and ``root``.  The members of a key are cut into
    blocks, and each pair of blocks is compared in one task, which returns only
    links that join something new.  So no pairs are stored, however alike the
    members of a large group are.
    """
    left = keep(_with_main_root(apart), "bands")
    runs = _runs_of(left.select(F.col("id").alias("doc_id")).distinct(), texts)
    members = left.join(runs.withColumnRenamed("doc_id", "id"), "id")
    # Most members may be joined already, so only the others are compared with all.
    is_other = F.col("root") != F.col("main_root")
    parts, other_parts = (F.ceil(x / BLOCK).cast("int") for x in (F.col("others") + F.col("main"), F.col("others")))
    own = F.xxhash64("id")
    sides = [
        (members, F.pmod(own, parts), F.explode(F.sequence(F.lit(0), other_parts - 1)), False),
        (members.where(is_other), F.explode(F.sequence(F.lit(0), parts - 1)), F.pmod(own, other_parts), True),
    ]
    rows = [
        side.withColumn("part", part).withColumn("other_part", other_part)
        .select(F.xxhash64("band", F.col("part").cast("int"), F.col("other_part").cast("int")).alias("block"),
                F.lit(other).alias("other"), "id", "root", "runs")
        for side, part, other_part, other in sides
    ]
    blocks = rows[0].unionByName(rows[1]).repartition("block").sortWithinPartitions("block")
    return keep(blocks.mapInArrow(_links_of_blocks, "a long, b long").distinct(), "links")


def _links_of_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        block = batch.column("block").to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(block)) + 1), len(block)]
        for low, high in zip(edges, edges[1:], strict=False):
            if held and low < high and held[0].column("block")[0].as_py() != block[low]:
                yield _links_of_block(pa.Table.from_batches(held))
                held = []
            held.append(batch.slice(low, high - low))
    if held:
        yield _links_of_block(pa.Table.from_batches(held))


def _links_of_block(rows: pa.Table) -> pa.RecordBatch:
    """Links between the members and the others of one pair of blocks."""
    ids, roots = rows.column("id").to_numpy(), rows.column("root").to_numpy()
    other = np.array(rows.column("other").to_pylist())
    runs = [np.frombuffer(x.as_buffer(), np.uint64) for x in rows.column("runs")]
    size = np.array([len(x) for x in runs])
    shared = _shared_runs(runs, other)
    near = shared >= SIMILARITY * (size[~other][:, None] + size[other][None, :] - shared)
    near &= roots[~other][:, None] != roots[other][None, :]
    joined: dict[int, int] = {}

    def top(root: int) -> int:
        while root in joined:
            root = joined[root]
        return root

    links = []
    for i, j in zip(*np.nonzero(near), strict=True):
        one, two = top(roots[~other][i]), top(roots[other][j])
        if one != two:
            joined[one] = two
            links.append(sorted((ids[~other][i], ids[other][j])))
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.record_batch({"a": a, "b": b})


def _shared_runs(runs: list[np.ndarray], other: np.ndarray) -> np.ndarray:
    """Number of runs that each member shares with each of the others."""
    owner = np.repeat(np.arange(len(runs)), [len(x) for x in runs])
    _, column, times = np.unique(np.concatenate(runs), return_inverse=True, return_counts=True)
    common = times > 1
    owner, column = owner[common[column]], (np.cumsum(common) - 1)[column[common[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros(((~other).sum(), other.sum()), np.float32)
    for low in range(0, int(common.sum()), COLUMNS_AT_ONCE):
        part = slice(*np.searchsorted(column, [low, low + COLUMNS_AT_ONCE]))
        has = np.zeros((len(runs), min(COLUMNS_AT_ONCE, int(common.sum()) - low)), np.float32)
        has[owner[part], column[part] - low] = 1
        shared += has[~other] @ has[other].T
    return shared


def _with_main_root(members: DataFrame) -> DataFrame:
    """Members of keys with several roots: the commonest, its members and the number of others."""
    roots = members.groupBy("band", "root").agg(F.count("*").alias("n"))
    most = F.max(F.struct("n", "root"))
    roots = roots.groupBy("band").agg(most.alias("most"), F.sum("n").alias("size")).where("size > most.n")
    roots = roots.select("band", "most.root", "most.n", "size").toDF("band", "main_root", "main", "size")
    return members.select("band", "id", "root").join(roots.withColumn("others", F.expr("size - main")).drop("size"), "band")


def _runs_of(ids: DataFrame, texts: DataFrame) -> DataFrame:
    """Word runs of the texts with these ids, stored for several joins."""
    # The ids wanted grow with the corpus, so they are shuffled at every size.
    wanted = texts.join(ids.hint("shuffle_hash"), "doc_id", "left_semi")
    return keep(wanted.mapInArrow(_run_sets, "doc_id long, runs binary"), "runs")


def _similar_pairs(near: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the pairs whose texts are similar enough, compared exactly."""
    runs = _runs_of(near.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), texts)
    for side in "ab":
        near = near.join(runs.select(F.col("doc_id").alias(side), F.col("runs").alias(f"runs_{side}")), side)
    return near.mapInArrow(_similar, "a long, b long")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document of the corpus."""
    return duplicate_classes(read_table(spark, data_dir, "documents"))
