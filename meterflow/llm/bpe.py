"""Byte-pair encoding by backtracking, and decoding from an offset table.

Merging pairs one by one takes many passes over a word.  The same tokens come
out of one walk from left to right: take the longest token that fits here and
go on, unless it can't stand beside the one before it; then take a shorter one,
and if there is none, step back.  Two tokens can stand side by side if merging
the text of both would leave exactly these two, which is looked up in a table
that fills as pairs occur.  An Aho-Corasick automaton finds the longest tokens.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.pretokens import LATIN_END, PieceEncoder, byte_symbols
from meterflow.llm.staging import read_table

#: Cuts a text into the words that byte-level BPE merges within.
WORD = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

#: Pairs of tokens that a worker remembers to stand side by side or not.
MOST_PAIRS = 250_000


class BytePairs:
    """Encoder for a byte-level BPE vocabulary file (JSON)."""

    def __init__(self, file: bytes):
        parts = json.loads(file)
        vocabulary: dict[str, int] = parts["model"]["vocab"]
        self.specials = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.symbols = byte_symbols()

        merges = [m.split(" ") if isinstance(m, str) else m for m in parts["model"]["merges"]]
        # By the token's id: the pair merged into it, and when that merge has its turn.
        self.halves = {vocabulary[a + b]: (vocabulary[a], vocabulary[b]) for a, b in merges}
        self.turn = {vocabulary[a + b]: k for k, (a, b) in enumerate(merges)}
        self.merged = {pair: token for token, pair in self.halves.items()}
        self.beside: dict[tuple[int, int], bool] = {}

        usable = {s: i for s, i in vocabulary.items() if i in self.halves or len(s) == 1}
        self.length = {i: len(s) for s, i in usable.items()}
        self.matches = ahocorasick.Automaton()
        for symbols, token in usable.items():
            self.matches.add_word(symbols, (len(symbols), token))
        self.matches.make_automaton()
        self.shorter = {i: self._longest_start(s, usable) for s, i in usable.items()}

        self.pieces = PieceEncoder(self.encode_piece, self.specials)

    @staticmethod
    def _longest_start(symbols: str, usable: dict[str, int]) -> int | None:
        """The longest token that is a proper start of another."""
        return next((usable[symbols[:n]] for n in range(len(symbols) - 1, 0, -1) if symbols[:n] in usable), None)

    def can_stand_beside(self, left: int, right: int) -> bool:
        """Whether the merges of both tokens' text end with exactly these two."""
        pair = (left, right)
        if pair not in self.beside:
            if len(self.beside) >= MOST_PAIRS:
                self.beside.clear()
            self.beside[pair] = self._merges_keep_apart(left, right)
        return self.beside[pair]

    def _merges_keep_apart(self, left: int, right: int) -> bool:
        """Undo the merges of two tokens at their border, latest first.

        At each moment of the merging a certain pair of tokens faced each
        other over the border.  If one of these pairs merges, at a turn before
        both had grown further, the border would have vanished.
        """
        never = len(self.turn)
        until = never  # the pair faces each other up to this turn
        while True:
            joint = self.turn.get(self.merged.get((left, right), -1), never)
            since = max(self.turn.get(left, -1), self.turn.get(right, -1))
            # Equal merges go from left to right, so a right neighbour that is
            # being made at the same turn comes too late.
            if joint < until:
                return False
            if since < 0:
                return True
            if self.turn.get(left, -1) > self.turn.get(right, -1):
                until, left = since, self.halves[left][1]
            else:
                until, right = since + 1, self.halves[right][0]

    def encode_word(self, word: str) -> list[int]:
        """Tokens of one word, given in the vocabulary's symbols for bytes."""
        longest: list[int | None] = [None] * len(word)
        for end, (length, token) in self.matches.iter(word):
            longest[end - length + 1] = token
        tokens: list[int] = []
        at, token = 0, longest[0]
        dead = set()  # places that no tokens lead on from
        while at < len(word):
            while token is not None:
                end = at + self.length[token]
                if end not in dead and (not tokens or self.can_stand_beside(tokens[-1], token)):
                    break
                token = self.shorter[token]
            if token is None:
                dead.add(at)
                last = tokens.pop()
                at -= self.length[last]
                token = self.shorter[last]
            else:
                tokens.append(token)
                at = end
                token = longest[at] if at < len(word) else None
        return tokens

    def encode_piece(self, piece: str) -> list[int]:
        one = piece.removeprefix(" ").isalpha() and max(piece) < LATIN_END
        found = []
        for word in [piece] if one else WORD.findall(piece):
            found += self.encode_word(word.encode().decode("latin-1").translate(self.symbols))
        return found


class TokenTexts:
    """The bytes of every token of a vocabulary file; all that decoding needs."""

    def __init__(self, file: bytes):
        parts = json.loads(file)
        vocabulary: dict[str, int] = parts["model"]["vocab"]
        specials = {t["content"]: t["id"] for t in parts["added_tokens"]}
        back = {symbol: byte for byte, symbol in byte_symbols().items()}
        texts = {i: bytes(back[c] for c in s) for s, i in vocabulary.items()}
        texts |= {i: s.encode() for s, i in specials.items()}
        sizes = [len(texts.get(i, b"")) for i in range(max(texts) + 1)]
        self.offsets = np.concatenate([[0], np.cumsum(sizes)])
        self.bytes = np.frombuffer(b"".join(texts.get(i, b"") for i in range(len(sizes))), np.uint8)

    def decode(self, ids: np.ndarray) -> bytes:
        """Text of token ids, copied from the vocabulary's bytes in one go."""
        sizes = self.offsets[ids + 1] - self.offsets[ids]
        ends = np.cumsum(sizes)
        if not len(ids):
            return b""
        return self.bytes[np.repeat(self.offsets[ids] - ends + sizes, sizes) + np.arange(ends[-1])].tobytes()


@functools.cache
def _pairs(file: bytes) -> BytePairs:
    return BytePairs(file)


@functools.cache
def _texts(file: bytes) -> TokenTexts:
    return TokenTexts(file)


def _read_file(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token ids of every text: ``doc_id`` and ``ids`` (array of int).

    Strings of special tokens in a text become these tokens, and none are
    added.  A null or empty text has no ids.  Other columns are ignored.
    """
    file = _read_file(tokenizer_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pairs(file).pieces
        for batch in batches:
            low = 0
            for ids, counts in pieces.batches(batch["text"]):
                offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                names = batch["doc_id"].slice(low, len(counts))
                yield pa.record_batch({"doc_id": names, "ids": pa.ListArray.from_arrays(offsets, pa.array(ids))})
                low += len(counts)

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Text of every row of token ids: ``doc_id``, ``ids`` and ``text``.

    Special tokens are kept.  Bytes that are no UTF-8, as when a text's ids
    were cut, become U+FFFD; null or no ids give an empty text.
    """
    file = _read_file(tokenizer_file)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _texts(file)
        for batch in batches:
            texts = [
                tokens.decode(ids.values.to_numpy()).decode(errors="replace") if ids.is_valid else ""
                for ids in batch["ids"]
            ]
            yield batch.append_column("text", pa.array(texts, pa.string()))

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")


def token_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document; digests of its ids and of its text."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    decoded = decode_ids(encode_texts(read_table(spark, data_dir, "documents"), file), file)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
