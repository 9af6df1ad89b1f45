"""Language identification by rank-order n-gram profiles.

A language's profile is the list of its most frequent letter n-grams, most
frequent first.  A document gets the same list, and its distance to a language
is the sum, over its n-grams, of how many places each is away from its place
in the language's profile; an n-gram missing there counts as a full profile
length.  The nearest language wins.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.llm.staging import read_table

PROFILE_SIZE = 300
#: Documents that each language's profile is learned from, at most.
SAMPLE_PER_LANGUAGE = 400
UNDETERMINED = "und"

_PREDICTION = "doc_id long, lang_pred string, score double"


@functools.cache
def _letter_classes() -> np.ndarray:
    """For each code point: 1 for a letter, else 0."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), np.uint8, 0x110000)


def ranked_ngrams(text: str, letters: np.ndarray) -> np.ndarray:
    """The text's most frequent letter n-grams (one to three), best first.

    Words are parted by anything but letters and padded with one space; equal
    counts rank by code.  An n-gram's code holds its code points in 21 bits each.
    A text without letters has none.
    """
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    points = np.where(letters[points], points, 32).astype(np.uint64)
    points = np.concatenate([[32], points, [32]]).astype(np.uint64)
    points = points[np.concatenate([[True], (points[1:] != 32) | (points[:-1] != 32)])]
    pairs = points[:-1] << np.uint64(21) | points[1:]
    triples = pairs[:-1] << np.uint64(21) | points[2:]
    triples = triples[points[1:-1] != 32]  # no n-gram spans two words
    grams = np.sort(np.concatenate([points[points != 32], pairs, triples]))
    if len(points) < 3:
        return grams[:0]
    starts = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
    counts = np.diff(np.append(starts, len(grams)))
    if len(starts) > PROFILE_SIZE:
        least = np.partition(counts, -PROFILE_SIZE)[-PROFILE_SIZE]
        starts, counts = starts[counts >= least], counts[counts >= least]
    best = np.argsort(-counts, kind="stable")[:PROFILE_SIZE]
    return grams[starts[best]]


def learn_profiles(labelled: DataFrame) -> dict[str, np.ndarray]:
    """Profile of every language in ``labelled`` (doc_id, text, lang).

    At most ``SAMPLE_PER_LANGUAGE`` documents of each language are used, those
    with the smallest hash of their id.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    known = labelled.where("lang is not null and text is not null").select("doc_id", "lang")
    sizes = known.groupBy("lang").agg(F.approx_count_distinct("doc_id").alias("documents"))
    # Hashes are spread evenly: about twice the sample lies below this share of
    # them, so one task can rank it however many documents a language has.
    share = F.xxhash64("doc_id") / 2.0**64 + 0.5
    chosen = (
        known.join(F.broadcast(sizes), "lang")
        .where(share * F.col("documents") <= 2 * SAMPLE_PER_LANGUAGE)
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= SAMPLE_PER_LANGUAGE)
    )
    sample = labelled.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "lang")), "doc_id")

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = _letter_classes()
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
                codes = ranked_ngrams(text, letters)
                weight = PROFILE_SIZE - np.arange(len(codes))
                yield pa.record_batch(
                    {"lang": pa.array([lang] * len(codes), pa.string()), "gram": codes.view(np.int64), "weight": weight}
                )

    votes = sample.mapInArrow(grams, "lang string, gram long, weight long")
    votes = votes.groupBy("lang", "gram").agg(F.sum("weight").alias("weight"))
    best = Window.partitionBy("lang").orderBy(F.desc("weight"), "gram")
    ranked = votes.withColumn("place", F.row_number().over(best)).where(F.col("place") <= PROFILE_SIZE)
    profiles: dict[str, list[int]] = {}
    for lang, gram in ranked.orderBy("lang", "place").select("lang", "gram").toLocalIterator():
        profiles.setdefault(lang, []).append(gram)
    return {lang: np.array(codes, np.int64).view(np.uint64) for lang, codes in profiles.items()}


def _predictor(profiles: dict[str, np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = sorted(profiles)
    known = np.unique(np.concatenate([np.zeros(0, np.uint64), *profiles.values()]))
    places = np.full((len(names), len(known) + 1), -1)
    for k, name in enumerate(names):
        places[k, np.searchsorted(known, profiles[name])] = np.arange(len(profiles[name]))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = _letter_classes()
        for batch in batches:
            guesses, scores = [], []
            for text in batch.column("text"):
                guess, score = UNDETERMINED, 0.0
                codes = ranked_ngrams(text.as_py() or "", letters) if names else np.zeros(0, np.uint64)
                if len(codes):
                    at = np.searchsorted(known, codes)
                    at[known[np.minimum(at, len(known) - 1)] != codes] = len(known)
                    own = places[:, at]
                    off = np.where(own < 0, PROFILE_SIZE, np.abs(own - np.arange(len(codes))))
                    near = 1 - off.sum(axis=1) / (PROFILE_SIZE * len(codes))
                    guess, score = names[int(near.argmax())], float(near.max())
                guesses.append(guess)
                scores.append(score)
            yield pa.record_batch(
                {"doc_id": batch.column("doc_id"), "lang_pred": pa.array(guesses, pa.string()), "score": scores}
            )

    return predict


def identify_languages(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """Language of every whole text: ``doc_id``, ``lang_pred`` and ``score``.

    Only ``text`` is looked at.  A text that is null or has no letter gets
    ``und`` and score 0, as every text does if there are no profiles.  The
    score is 1 for a text whose n-grams have just the places that they have in
    the profile, and 0 for one that has none of the profile's.  Of languages
    equally near, the first by name is taken.
    """
    return docs.select("doc_id", "text").mapInArrow(_predictor(profiles), _PREDICTION)


def held_out() -> Column:
    """Whether a document is kept from learning."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    profiles = learn_profiles(docs.where(~held_out()))
    guesses = identify_languages(docs, profiles)
    return guesses.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
