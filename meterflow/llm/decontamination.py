"""Finding benchmark items in training text.

The benchmark's items are indexed once with BM25 weights, scaled so that a
text holding every word of an item scores 1 against it.  Each document is cut
into overlapping passages, long enough that some passage holds any item whole,
and every passage is a query.  Retrieval is block-max WAND: the postings carry
the highest weight of each term within each block of items, whole blocks are
skipped when these can't add up to the threshold, and within a block only
items at a pivot that can still reach it are scored.  What is retrieved counts
as a leak when the passage repeats both the item's question and its answer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.staging import read_table
from meterflow.llm.words import Words, blocks, find_words, shingles

K1, B = 1.2, 0.75
#: Share of an item's own score that a passage must reach.
MIN_SCORE = 0.6
#: Share of the word runs of a question, and of an answer, that must recur.
MIN_OVERLAP = 0.6
RUN = 3
ITEMS_PER_BLOCK = 8
#: Text of the items in one index, which every task holds; more items make more indexes.
INDEX_BYTES = 16 << 20

_LEAKS = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
_SENTENCE_END = re.compile(r"[.!?]\s+(?=\S)")


def _runs(keys: np.ndarray) -> np.ndarray:
    """Distinct keys of the runs of a few words in a row of word keys."""
    bounds = np.array([0, len(keys)])
    return np.unique(shingles(Words(keys, bounds, bounds[:0], bounds[:0]), RUN)[0])


class ItemIndex:
    """Inverted index of benchmark items, given as (item_id, text)."""

    def __init__(self, items: list[tuple[int, str]]):
        found = [(item, text, find_words(pa.array([text])).key) for item, text in items]
        found = [x for x in found if len(x[2])]
        self.ids = [item for item, _, _ in found]
        self.longest = max((len(keys) for _, _, keys in found), default=1)
        self.parts = [self._question_and_answer(text, keys) for _, text, keys in found]
        self.terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *(keys for _, _, keys in found)]))

        weights = np.zeros((len(self.terms), len(found)))
        for column, (_, _, keys) in enumerate(found):
            weights[:, column] = np.bincount(np.searchsorted(self.terms, keys), minlength=len(self.terms))
        length = weights.sum(axis=0)
        having = (weights > 0).sum(axis=1, keepdims=True)
        rarity = np.log(1 + (len(found) - having + 0.5) / (having + 0.5))
        weights = rarity * weights * (K1 + 1) / (weights + K1 * (1 - B + B * length / max(length.sum() / max(len(found), 1), 1e-9)))
        weights /= np.maximum(weights.sum(axis=0), 1e-9)

        self.postings = []  # for each block, by term: items and their weights
        bounds = []
        for low in range(0, len(found), ITEMS_PER_BLOCK):
            block = weights[:, low : low + ITEMS_PER_BLOCK]
            bounds.append(block.max(axis=1))
            rows = np.flatnonzero(bounds[-1])
            self.postings.append({t: [(low + i, block[t, i]) for i in np.flatnonzero(block[t])] for t in rows.tolist()})
        self.bounds = np.stack(bounds, axis=1).astype(np.float32) if bounds else np.zeros((0, 0), np.float32)

    @staticmethod
    def _question_and_answer(text: str, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word runs of an item's question and of its answer, the last sentence.

        The answer has at least a quarter of the words; an item too short to be
        parted is both.
        """
        ends = [m.end() for m in _SENTENCE_END.finditer(text)]
        last = len(find_words(pa.array([text[ends[-1] :] if ends else ""])).key)
        answer = max(last, len(keys) // 4, RUN)
        if len(keys) - answer < RUN:
            return _runs(keys), _runs(keys)
        return _runs(keys[:-answer]), _runs(keys[-answer:])

    def retrieve(self, terms: list[int], block: int) -> list[tuple[int, float]]:
        """Items of one block that a passage with these terms scores enough against."""
        lists = [self.postings[block][t] for t in terms if t in self.postings[block]]
        most = [max(weight for _, weight in postings) for postings in lists]
        at = [0] * len(lists)
        found = []
        while True:
            live = sorted((lists[k][at[k]][0], k) for k in range(len(lists)) if at[k] < len(lists[k]))
            reach, pivot = 0.0, None
            for item, k in live:
                reach += most[k]
                if reach >= MIN_SCORE:
                    pivot = item
                    break
            if pivot is None:
                return found
            score = 0.0
            for item, k in live:
                while at[k] < len(lists[k]) and lists[k][at[k]][0] < pivot:
                    at[k] += 1
                if at[k] < len(lists[k]) and lists[k][at[k]][0] == pivot:
                    score += lists[k][at[k]][1]
                    at[k] += 1
            if score >= MIN_SCORE:
                found.append((pivot, score))

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, float, float, float]]:
        """Leaks in a block of texts: row, item, score and both overlaps, best first."""
        words = find_words(texts)
        if not len(self.terms) or not len(words.key):
            return
        term = np.minimum(np.searchsorted(self.terms, words.key), len(self.terms) - 1)
        place = np.flatnonzero(self.terms[term] == words.key)
        # Passages are two strides long and begin at every stride of a text.
        stride = self.longest
        row = np.searchsorted(words.first, place, side="right") - 1
        strides = np.diff(words.first) // stride + 1
        first = np.concatenate([[0], np.cumsum(strides)])
        late = (place - words.first[row]) // stride
        passage = first[row] + late
        pairs = passage * len(self.terms) + term[place]
        pairs = np.unique(np.concatenate([pairs, (pairs - len(self.terms))[late > 0]]))
        passage, term = np.divmod(pairs, len(self.terms))
        start = np.flatnonzero(np.concatenate([[True], passage[1:] != passage[:-1]])) if len(pairs) else place
        if not len(start):
            return
        stop = np.append(start[1:], len(pairs))
        reachable = np.add.reduceat(self.bounds[term], start, axis=0) >= MIN_SCORE - 1e-4
        best: dict[tuple[int, int], tuple[float, float, float]] = {}
        for k, block in zip(*np.nonzero(reachable), strict=True):
            at = int(passage[start[k]])
            text = int(np.searchsorted(first, at, side="right")) - 1
            low = words.first[text] + (at - first[text]) * stride
            for item, score in self.retrieve(term[start[k] : stop[k]].tolist(), int(block)):
                runs = _runs(words.key[low : min(low + 2 * stride, words.first[text + 1])])
                question, answer = (float(np.isin(part, runs).mean()) for part in self.parts[item])
                if min(question, answer) >= MIN_OVERLAP:
                    best[text, item] = max(best.get((text, item), (0.0,)), (float(score), question, answer))
        for (text, item), scores in best.items():
            yield text, self.ids[item], *scores


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Every document that repeats a benchmark item, once for each such item.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns are ignored, and so are rows with a null text or
    one without words.  Case and ASCII punctuation don't count.  The result
    has ``doc_id``, ``item_id``, the highest ``score`` of a passage (1 if it has
    all the item's words) and how much of the question and the answer recurs.
    """
    known = items.where("text is not null").select("item_id", "text")
    size = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    indexes = size // INDEX_BYTES + 1
    found = None
    for k in range(indexes):
        part = known.where(F.pmod(F.xxhash64("item_id"), F.lit(indexes)) == k)
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex(sorted(map(tuple, part.toLocalIterator()))))

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            names = [x.split()[0] for x in _LEAKS.split(", ")]
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64()]
            for batch in batches:
                for low, high in blocks(batch["text"]):
                    leaks = list(index.value.search(batch["text"].slice(low, high - low)))
                    if leaks:
                        row, *others = zip(*leaks, strict=True)
                        doc_ids = [batch["doc_id"][low + i].as_py() for i in row]
                        columns = [pa.array(x, kind) for x, kind in zip([doc_ids, *others], kinds, strict=True)]
                        yield pa.record_batch(columns, names)

        leaks = docs.select("doc_id", "text").mapInArrow(search, _LEAKS)
        found = leaks if found is None else found.unionByName(leaks)
    return found


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents of the corpus that repeat items of the benchmark."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
