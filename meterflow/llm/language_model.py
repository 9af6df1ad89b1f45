"""Log-probabilities of texts under a log-bilinear neural language model.

The model predicts each word from the two before it.  Every word has a vector;
the context's prediction is a sum of its words' vectors, each put through the
matrix of its position, and words score by the inner product with it.  Words
with a large enough share of the corpus are modelled one by one.  All others
share classes by their endings, which the network predicts too; within its
class a word has its smoothed share of the corpus.

Training is noise-contrastive: tell the word that came next from words drawn
at random.  Every text is learned from once, in one of a few rounds.  In a round,
every task goes through its own share of the texts from common weights, whose
average over all tasks starts the next round.  As scores are
linear in the context, two matrix products give the score of any word after
any other, and a third one of their exponentials gives the normalising sum of
every context, so scoring a token is a few lookups.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.staging import keep, read_table
from meterflow.llm.words import SPACED_WORDS, blocks, find_words, text_bytes

#: Share of the learning texts' tokens, and number of times, from which a word
#: has a vector of its own.  The share bounds the vocabulary of any corpus.
VECTOR_SHARE = 5e-5
VECTOR_TIMES = 5
#: Words with vectors, at most; scoring holds three tables of this width and height.
VECTOR_WORDS = 5000
ENDINGS = 96
#: Words whose corpus counts every task holds; those of all others are joined.
FREQUENT = 1 << 16
#: Tokens that one task trains on, about, over all rounds.
TASK_TOKENS = 1 << 21
#: Tokens that are shuffled together.
CHUNK_TOKENS = 1 << 18

SIZE = 32
NOISE = 64
BATCH = 2048
#: Rows of a batch whose noise scores fit a processor's cache.
CACHED = 256
ROUNDS = 3
RATE = 0.4

_END_KEY = 1
_SMOOTH = 0.1


class Tokens(NamedTuple):
    """Words of a block of texts, each text's closed by an end."""

    key: np.ndarray
    ending: np.ndarray
    row: np.ndarray
    first: np.ndarray


def find_tokens(texts: pa.Array) -> Tokens:
    """Tokens of a block of texts; A-Z count as a-z, and white space parts words."""
    words = find_words(texts, SPACED_WORDS)
    rows = len(texts)
    first = words.first + np.arange(rows + 1)
    row = np.repeat(np.arange(rows), np.diff(first))
    ends = first[1:] - 1
    inside = np.ones(first[-1], bool)
    inside[ends] = False
    key = np.full(first[-1], _END_KEY, np.uint64)
    key[inside] = words.key
    symbols = SPACED_WORDS[text_bytes(texts)[0]].astype(np.int64)
    ending = np.full(first[-1], ENDINGS)
    before = np.where(words.end - words.start > 1, symbols[words.end - 2], 0) if len(words.end) else 0
    ending[inside] = (symbols[words.end - 1] * 37 + before * 11) % ENDINGS if len(words.end) else 0
    return Tokens(key, ending, row, first)


def count_words(docs: DataFrame) -> DataFrame:
    """Corpus counts: ``key``, ``ending``, ``everywhere`` and ``learned``.

    ``docs`` has ``text`` and a boolean ``learns``; ``learned`` counts a word
    in the documents with the latter only.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            learns = batch["learns"].to_numpy(zero_copy_only=False).astype(bool)
            found = [[np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, bool)]]
            for low, high in blocks(batch["text"]):
                tokens = find_tokens(batch["text"].slice(low, high - low))
                for part, own in zip(found, (tokens.key, tokens.ending, learns[low:high][tokens.row]), strict=True):
                    part.append(own)
            key, ending, learned = map(np.concatenate, found)
            distinct, example, which = np.unique(key, return_index=True, return_inverse=True)
            yield pa.record_batch(
                {
                    "key": distinct.view(np.int64),
                    "ending": ending[example].astype(np.int32),
                    "everywhere": np.bincount(which, minlength=len(distinct)).astype(np.int64),
                    "learned": np.bincount(which, learned, len(distinct)).astype(np.int64),
                }
            )

    counted = docs.select("text", "learns").mapInArrow(count, "key long, ending int, everywhere long, learned long")
    sums = [F.sum(x).alias(x) for x in ("everywhere", "learned")]
    return counted.groupBy("key").agg(F.min("ending").alias("ending"), *sums)


class Vocabulary(NamedTuple):
    """What every task knows about the corpus' words."""

    own: np.ndarray  # keys of the words with vectors, ascending
    frequent: np.ndarray  # keys of the words with known counts, ascending
    counts: np.ndarray
    tokens: int
    words: int
    ending_mass: np.ndarray  # log10 of the smoothed size of each ending's class
    times: np.ndarray  # occurrences of each of the network's symbols

    def symbols(self, tokens: Tokens) -> np.ndarray:
        """The network's symbol of each token: a word, an ending's class or the end."""
        at = np.minimum(np.searchsorted(self.own, tokens.key), len(self.own) - 1)
        return np.where(self.own[at] == tokens.key, at, len(self.own) + tokens.ending)


def learn_vocabulary(counts: DataFrame) -> Vocabulary:
    """Gather totals and the most frequent words of a table of corpus counts."""
    top = counts.orderBy(F.desc("everywhere"), "key").limit(FREQUENT).toArrow()
    key, ending, learned = (top[x].to_numpy() for x in ("key", "ending", "learned"))
    key = key.view(np.uint64)
    order = np.argsort(key)
    tokens = words = 0
    mass, kinds = np.zeros(ENDINGS + 1), np.zeros(ENDINGS + 1)
    known = counts.where("learned > 0").groupBy("ending").agg(F.sum("learned").alias("n"), F.count("*").alias("v"))
    for row in known.toLocalIterator():
        tokens, words = tokens + row["n"], words + row["v"]
        mass[row["ending"]], kinds[row["ending"]] = row["n"], row["v"]
    common = np.flatnonzero((key != _END_KEY) & (learned >= max(VECTOR_TIMES, VECTOR_SHARE * tokens)))
    own = common[np.lexsort((key[common], -learned[common]))][:VECTOR_WORDS]
    own = own[np.argsort(key[own])]
    np.subtract.at(mass, ending[own], learned[own])
    np.subtract.at(kinds, ending[own], 1)
    # Key 0 belongs to no word; it keeps the vocabulary from being empty.
    return Vocabulary(
        np.append(np.uint64(0), key[own]),
        key[order],
        learned[order],
        tokens,
        words,
        np.log10(mass + _SMOOTH * (kinds + 1)),
        np.concatenate([[0], learned[own], mass]),
    )


class LogBilinear:
    """A log-bilinear model over symbols 0 to n - 1, of which the last ends a text."""

    def __init__(self, times: np.ndarray):
        """An untrained model; ``times`` says how often each symbol occurs."""
        share = times + 0.5
        self.share = share / share.sum()
        self.words = np.random.default_rng(0).normal(0, 0.1, (len(share), SIZE)).astype(np.float32)
        self.places = np.stack([np.eye(SIZE, dtype=np.float32)] * 2) / 2
        self.bias = np.log(self.share).astype(np.float32)
        self.seen = [np.full_like(x, 1e-2) for x in (self.words, self.places, self.bias)]

    def learn(self, symbols: np.ndarray, random: np.random.Generator) -> None:
        """Go once through the symbols of texts on end."""
        n = len(self.share)
        contexts = contexts_of(symbols, n - 1)
        chances = np.log(self.share * NOISE).astype(np.float32)
        shuffled = random.permutation(len(symbols))
        for low in range(0, len(symbols), BATCH):
            chosen = shuffled[low : low + BATCH]
            noise = random.choice(n, NOISE, p=self.share)
            slopes = self._slopes(symbols[chosen], [x[chosen] for x in contexts], noise, chances)
            for weight, slope, past in zip((self.words, self.places, self.bias), slopes, self.seen, strict=True):
                past += slope**2
                weight += RATE * slope / np.sqrt(past)

    def state(self) -> np.ndarray:
        """All that training changes, as one array."""
        return np.concatenate([x.ravel() for x in (self.words, self.places, self.bias, *self.seen)])

    def restore(self, state: np.ndarray) -> None:
        """Take over the ``state`` of a model with as many symbols."""
        for part in (self.words, self.places, self.bias, *self.seen):
            part[...] = state[: part.size].reshape(part.shape)
            state = state[part.size :]

    def _slopes(self, word, context, noise, chances) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Gradient of the chance to tell a batch's words from noise words."""
        before = [self.words[x] for x in context]
        guess = before[0] @ self.places[0] + before[1] @ self.places[1]
        target, others = self.words[word], self.words[noise]
        real = np.einsum("ij,ij->i", guess, target) + self.bias[word] - chances[word]
        real = 1 / (1 + np.exp(np.clip(real, -30, 30)))
        to_guess = real[:, None] * target
        to_noise, to_bias = np.zeros_like(others), np.zeros(len(noise), np.float32)
        back, offset = np.ascontiguousarray(-others.T), chances[noise] - self.bias[noise]
        for low in range(0, len(word), CACHED):
            part = guess[low : low + CACHED]
            drawn = part @ back
            drawn += offset
            np.minimum(drawn, 30, out=drawn)
            np.exp(drawn, out=drawn)
            drawn += 1
            np.divide(-1, drawn, out=drawn)
            to_guess[low : low + CACHED] += drawn @ others
            to_noise += drawn.T @ part
            to_bias += drawn.sum(axis=0)
        words, bias = np.zeros_like(self.words), np.zeros_like(self.bias)
        _add_rows(words, word, real[:, None] * guess)
        _add_rows(words, noise, to_noise)
        for x, place in zip(context, self.places, strict=True):
            _add_rows(words, x, to_guess @ place.T)
        np.add.at(bias, word, real)
        np.add.at(bias, noise, to_bias)
        return words / len(word), np.stack([x.T @ to_guess for x in before]) / len(word), bias / len(word)

    def tabulate(self) -> None:
        """Scores of each word after each other, and every context's normaliser."""
        one, two = (((self.words @ place) @ self.words.T).astype(np.float32) for place in self.places)
        self.after = one + self.bias, two
        most = [x.max(axis=1, keepdims=True) for x in self.after]
        last, other = (np.exp(x - y) for x, y in zip(self.after, most, strict=True))
        self.total = np.log(np.maximum(last @ other.T, np.finfo(np.float32).tiny)) + most[0] + most[1].T

    def log10_chances(self, symbols: np.ndarray) -> np.ndarray:
        """Normalised log10 probability of each symbol of texts on end."""
        last, other = contexts_of(symbols, len(self.total) - 1)
        return (self.after[0][last, symbols] + self.after[1][other, symbols] - self.total[last, other]) / np.log(10)


def _add_rows(table: np.ndarray, index: np.ndarray, rows: np.ndarray) -> None:
    """Add rows to those of a table; an index may occur more than once."""
    order = np.argsort(index)
    index = index[order]
    begins = np.flatnonzero(np.concatenate([[True], index[1:] != index[:-1]]))
    table[index[begins]] += np.add.reduceat(rows[order], begins, axis=0)


def contexts_of(symbols: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The symbol before each one and the one before that; ends stand before a text."""
    last = np.concatenate([[end], symbols[:-1]])
    other = np.concatenate([[end], last[:-1]])
    return last, np.where(last == end, end, other)


def train_network(docs: DataFrame, vocabulary: Vocabulary) -> LogBilinear:
    """Fit the model to all texts of ``docs`` that learn, each in one of ``ROUNDS`` rounds.

    Texts are dealt by their ids, so that every task and round has a fair mixture.
    """
    context = docs.sparkSession.sparkContext
    known = context.broadcast(vocabulary)

    def translate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in blocks(batch["text"]):
                tokens = find_tokens(batch["text"].slice(low, high - low))
                symbols = known.value.symbols(tokens).astype(np.uint16)
                texts = [symbols[x:y].tobytes() for x, y in zip(tokens.first[:-1], tokens.first[1:], strict=True)]
                yield pa.record_batch([batch["doc_id"].slice(low, high - low), pa.array(texts)], ["doc_id", "symbols"])

    tasks = vocabulary.tokens // TASK_TOKENS + 1
    texts = docs.where("learns").select("doc_id", "text").mapInArrow(translate, "doc_id long, symbols binary")
    turn = F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS)).alias("turn")
    texts = texts.repartition(tasks, "doc_id").select("symbols", turn, F.xxhash64("doc_id").alias("place"), "doc_id")
    texts = keep(texts.sortWithinPartitions("turn", "place", "doc_id").select("turn", "symbols"), "symbols")
    model = LogBilinear(vocabulary.times)
    for turn in range(ROUNDS):
        common = context.broadcast(model)

        def learn(batches: Iterator[pa.RecordBatch], common=common, turn=turn) -> Iterator[pa.RecordBatch]:
            own, random, tokens = copy.deepcopy(common.value), np.random.default_rng(turn), 0
            for symbols in _chunks(batches):
                own.learn(symbols, random)
                tokens += len(symbols)
            if tokens:
                yield pa.record_batch([pa.array([tokens]), pa.array([own.state().tobytes()])], ["tokens", "state"])

        learned = texts.where(F.col("turn") == turn).select("symbols").coalesce(tasks).mapInArrow(learn, "tokens long, state binary")
        tokens, state = learned.rdd.treeAggregate((0, 0.0), _add_state, _add_sums)
        if tokens:
            model.restore(state / tokens)
    model.tabulate()
    return model


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Symbols of many texts on end."""
    texts, size = [], 0
    for batch in batches:
        for text in batch["symbols"]:
            texts.append(np.frombuffer(text.as_buffer(), np.uint16))
            size += len(texts[-1])
            if size >= CHUNK_TOKENS:
                yield np.concatenate(texts).astype(np.int64)
                texts, size = [], 0
    if texts:
        yield np.concatenate(texts).astype(np.int64)


def _add_state(total: tuple, row: Row) -> tuple:
    return total[0] + row["tokens"], total[1] + row["tokens"] * np.frombuffer(row["state"], np.float32).astype(float)


def _add_sums(one: tuple, other: tuple) -> tuple:
    return one[0] + other[0], one[1] + other[1]


_SCORED = "doc_id long, n_tokens long, n_known long, base double, model double, key long, times long"


def score_texts(docs: DataFrame) -> DataFrame:
    """Log10 probability of every whole text, with corpus counts and a unigram base.

    ``docs`` has ``doc_id`` (unique), ``text`` and a boolean ``learns``, which
    says whether the model may learn from a row; other columns are ignored.  The result has
    ``n_tokens`` (words and the end), ``n_known`` (those which the learning
    texts have), ``train_tokens`` (of all learning texts), ``base_score`` (each
    token by its smoothed share of these) and ``score`` (the network's).  A
    null text is scored like an empty one, which is an end only.

    Counts are exact: those of the most frequent words are held by every task,
    and the others are joined, so that no word is left out and no frequent one
    is shuffled.
    """
    counts = keep(count_words(docs), "word-counts")
    vocabulary = learn_vocabulary(counts)
    model = train_network(docs, vocabulary)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, model))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, network = shared.value
        for batch in batches:
            for low, high in blocks(batch["text"]):
                yield _score_block(batch.slice(low, high - low), known, network)

    scored = keep(docs.select("doc_id", "text").mapInArrow(score, _SCORED), "text-scores")
    # Words beyond the shared counts: one row for each document and word.
    rest = (
        scored.where("key is not null")
        .select("doc_id", "key", "times")
        .join(counts.select("key", "learned"), "key")
        .groupBy("doc_id")
        .agg(
            F.sum(F.when(F.col("learned") > 0, F.col("times")).otherwise(0)).alias("more_known"),
            F.sum(F.col("times") * F.log10(F.col("learned") + _SMOOTH)).alias("more"),
        )
    )
    more = F.coalesce("more", F.lit(0.0))
    return (
        scored.where("key is null")
        .join(rest, "doc_id", "left")
        .select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
            F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
            (F.col("base") + more).alias("base_score"),
            (F.col("model") + more).alias("score"),
        )
    )


def _score_block(batch: pa.RecordBatch, known: Vocabulary, network: LogBilinear) -> pa.RecordBatch:
    """One row for each text, without its rarer words' counts, and one for each of these."""
    tokens = find_tokens(batch["text"])
    rows = len(batch)
    at = np.minimum(np.searchsorted(known.frequent, tokens.key), len(known.frequent) - 1)
    counted = known.frequent[at] == tokens.key
    share = np.where(counted, np.log10(known.counts[at] + _SMOOTH), 0.0)
    length = np.diff(tokens.first)
    base = np.bincount(tokens.row, share, rows) - length * np.log10(known.tokens + _SMOOTH * (known.words + 1))

    symbols = known.symbols(tokens)
    chance = network.log10_chances(symbols)
    classed = (symbols >= len(known.own)) & (tokens.ending < ENDINGS)
    chance = chance + np.where(classed, share - known.ending_mass[tokens.ending], 0.0)

    rare = np.flatnonzero(~counted)
    order = rare[np.lexsort((tokens.key[rare], tokens.row[rare]))]
    row, key = tokens.row[order], tokens.key[order]
    begins = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (key[1:] != key[:-1])])[: len(order)])
    doc_id = batch["doc_id"].to_numpy()
    extra = len(begins)

    def column(values: np.ndarray, kind: pa.DataType) -> pa.Array:
        return pa.concat_arrays([pa.array(values, kind), pa.nulls(extra, kind)])

    return pa.record_batch(
        {
            "doc_id": np.concatenate([doc_id, doc_id[row[begins]]]),
            "n_tokens": column(length, pa.int64()),
            "n_known": column(np.bincount(tokens.row, counted & (known.counts[at] > 0), rows).astype(np.int64), pa.int64()),
            "base": column(base, pa.float64()),
            "model": column(np.bincount(tokens.row, chance, rows), pa.float64()),
            "key": pa.concat_arrays([pa.nulls(rows, pa.int64()), pa.array(key[begins].view(np.int64))]),
            "times": pa.concat_arrays([pa.nulls(rows, pa.int64()), pa.array(np.diff(np.append(begins, len(order))))]),
        }
    )


def held_out() -> Column:
    """Whether a document is kept from learning."""
    return F.crc32(F.col("doc_id").cast("string")) % 10 == 0


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model and base scores of every document, learned from nine tenths of them."""
    docs = read_table(spark, data_dir, "documents").withColumn("learns", ~held_out())
    scored = score_texts(docs).withColumn("held_out", held_out())
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
