"""Toxicity scores from compression lengths.

Text compresses better with a dictionary trained on text like it.  Two
Zstandard dictionaries are trained: one on ordinary text, and one on fragments
that recur in toxic documents and are unknown to ordinary ones.  Every window
of a text is compressed with the ordinary dictionary alone, and again with the
toxic one in front of it; the bytes saved are the toxic dictionary's own
matches.  How large a share of a text's windows saves at least so many bytes
is turned into a probability by thresholds calibrated on labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.staging import keep, read_table

#: Labelled documents that are learned from, at most.
TOXIC_SAMPLE = 1500
ORDINARY_SAMPLE = 4500
TOXIC_FROM = 0.7

FRAGMENT = 5
#: Share of the toxic documents that a fragment must occur in.
RECURRING = 0.01
TOXIC_BYTES = 1024
ORDINARY_BYTES = 8192
WINDOW = 64
OVERLAP = 12
SAVINGS = (1, 2, 3, 4, 5, 6)

_NOT_WORD = re.compile(r"[\W_]+")


class ToxicityModel(NamedTuple):
    ordinary: bytes
    toxic: bytes
    weights: np.ndarray


def plain_words(text: str) -> str:
    """Lower-case words with one space around each."""
    return _NOT_WORD.sub(" ", f" {text.lower()} ")


def _fragments(text: str) -> set[str]:
    return {text[i : i + FRAGMENT] for i in range(len(text) - FRAGMENT + 1)}


def _unfamiliar(text: str, marks: set[str]) -> list[str]:
    """The longest stretches of a text in which every fragment is a mark."""
    stretches, begin = [], None
    for i in range(len(text) - FRAGMENT + 2):
        if text[i : i + FRAGMENT] in marks:
            begin = i if begin is None else begin
        elif begin is not None:
            stretches.append(text[begin : i + FRAGMENT - 1])
            begin = None
    return stretches


def _dictionary(samples: list[bytes], size: int) -> bytes:
    """Train a dictionary; the samples themselves, if they are too few to train on."""
    try:
        return zstandard.train_dictionary(size, samples, k=24, d=6).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(dict.fromkeys(samples))[-size:]


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        3, min_match=FRAGMENT, strategy=zstandard.STRATEGY_GREEDY, write_content_size=False, write_dict_id=False
    )
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    if content:
        dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


class WindowSavings:
    """Shares of a text's windows that the toxic dictionary shortens."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        self.ordinary = _compressor(ordinary).compress
        self.toxic = _compressor(toxic + ordinary).compress

    def features(self, text: str) -> list[float]:
        data = plain_words(text).encode(errors="replace")
        saved = Counter()
        for i in range(0, len(data), WINDOW):
            window = data[max(0, i - OVERLAP) : i + WINDOW]
            saved[len(self.ordinary(window)) - len(self.toxic(window))] += 1
        windows = saved.total()
        shares = [sum(n for size, n in saved.items() if size >= least) / windows for least in SAVINGS]
        return [1.0, np.log(windows), *np.log(np.array(shares) + 1e-3)]


def _fit_thresholds(features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, with a small ridge."""
    weights = np.zeros(features.shape[1])
    ridge = 0.05 * np.eye(len(weights))
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (toxic - chance) - ridge @ weights
        curve = (features * (chance * (1 - chance))[:, None]).T @ features + ridge
        weights += np.linalg.solve(curve, slope)
    return weights


def learn_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Train dictionaries and thresholds on ``labelled`` (doc_id, text, toxic).

    At most ``TOXIC_SAMPLE`` documents labelled 1 and ``ORDINARY_SAMPLE``
    labelled 0 are used, those with the smallest hash of their id; rows with a
    null text or label are not.
    """
    known = labelled.where("text is not null and toxic in (0, 1)")
    labels = keep(known.select("doc_id", "toxic"), "labels")
    order = F.xxhash64("doc_id"), F.col("doc_id")
    toxic, ordinary = (
        labels.where(F.col("toxic") == mark).select("doc_id").orderBy(*order).limit(most)
        for mark, most in ((1, TOXIC_SAMPLE), (0, ORDINARY_SAMPLE))
    )
    chosen = F.broadcast(toxic.unionByName(ordinary))
    sample = sorted(known.select("doc_id", "toxic", "text").join(chosen, "doc_id", "left_semi").toLocalIterator())
    texts = {mark: [plain_words(x["text"]) for x in sample if x["toxic"] == mark] for mark in (0, 1)}

    familiar: set[str] = set()
    for text in texts[0]:
        familiar |= _fragments(text)
    counts = Counter()
    for text in texts[1]:
        counts.update(_fragments(text) - familiar)
    least = max(2, RECURRING * len(texts[1]))
    marks = {fragment for fragment, n in counts.items() if n >= least}
    stretches = ["".join(f"{x}\n" for x in _unfamiliar(text, marks)).encode() for text in texts[1]]
    toxic = _dictionary([x for x in stretches if x], TOXIC_BYTES)
    pieces = [text[i : i + 400].encode() for text in texts[0] for i in range(0, len(text), 400)]
    ordinary = _dictionary(pieces[:: len(pieces) // 20_000 + 1], ORDINARY_BYTES)

    savings = WindowSavings(ordinary, toxic)
    features = np.array([savings.features(x["text"]) for x in sample] or [[0.0] * (len(SAVINGS) + 2)])
    marked = np.array([x["toxic"] for x in sample] or [0], float)
    weights = _fit_thresholds(features, marked)
    # The sample holds toxic documents more often than the labelled rows do.
    share = {row["toxic"]: row["count"] for row in labels.groupBy("toxic").count().toLocalIterator()}
    if share.get(0) and share.get(1):
        weights[0] += np.log(share[1] / share[0]) - np.log(len(texts[1]) / len(texts[0]))
    return ToxicityModel(ordinary, toxic, weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Chance that a document is toxic: ``doc_id``, ``score`` and ``predicted``.

    Only ``text`` is looked at, all of it.  ``predicted`` is 1 from a score of
    0.7 up.  A null text is scored like an empty one, which has a single
    window that saves nothing.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        savings = WindowSavings(model.ordinary, model.toxic)
        for batch in batches:
            features = np.array([savings.features(text.as_py() or "") for text in batch["text"]])
            chance = 1 / (1 + np.exp(-np.clip(features.reshape(len(batch), -1) @ model.weights, -30, 30)))
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": chance})

    scored = docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def held_out() -> Column:
    """Whether a document's label is kept from learning."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def learn_from_corpus(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """The model of the corpus's own labels, without those held out."""
    labels = read_table(spark, data_dir, "labels").where(~held_out()).select("doc_id", "toxic")
    return learn_toxicity(read_table(spark, data_dir, "documents").select("doc_id", "text").join(labels, "doc_id"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels."""
    scored = score_toxicity(read_table(spark, data_dir, "documents"), learn_from_corpus(spark, data_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
