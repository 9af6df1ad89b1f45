"""Cutting texts where byte-level BPE never merges, and encoding each piece once.

The byte-level tokenizers cut a text into words, numbers, punctuation and
white space before they merge anything.  Texts are cut here a little more
coarsely, only at places where that cut always falls too, so each piece can be
encoded by itself.  Pieces repeat a lot: a block of texts is cut and its
pieces are told apart with array operations, and only pieces that a worker has
not met lately are really encoded.
"""

from __future__ import annotations

import functools
import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from meterflow.llm.words import MULTIPLIER, blocks, mix, powers, text_bytes

#: Characters with Unicode's White_Space property.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0     　" + "".join(map(chr, range(0x2000, 0x200B)))

_WHITE, _WORD, _OTHER = 0, 1, 2
#: Pieces of a block are told apart by two hashes, 128 bits in all.
_MULTIPLIERS = MULTIPLIER, 0xC2B2AE3D27D4EB4F

#: Letters below this character are letters in every version of Unicode in use.
LATIN_END = "\u0250"


def byte_symbols() -> dict[int, str]:
    """The character that stands for each byte in vocabulary files.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(0x100 + k) for k, b in enumerate(others)}


@functools.cache
def _character_classes() -> np.ndarray:
    """For each code point: white space, letter or number, or another character."""
    classes = np.fromiter((_WORD if chr(c).isalnum() else _OTHER for c in range(0x110000)), np.uint8, 0x110000)
    classes[[ord(c) for c in WHITE_SPACE]] = _WHITE
    return classes


def cut(points: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Where the pieces of a block begin.

    ``points`` are the code points of its texts on end, ``rows`` the places
    where a text begins.  A piece is a run of letters and numbers, or one of
    other characters with the letters and numbers after them, either with one
    space before it; or white space, whose last character stands alone when
    another piece follows and it is no space.
    """
    kind = _character_classes()[points]
    white = kind == _WHITE
    begins = np.zeros(len(points), bool)
    begins[1:] = (white[1:] & ~white[:-1]) | (~white[1:] & white[:-1] & (points[:-1] != 32))
    begins[1:] |= (kind[1:] == _OTHER) & (kind[:-1] == _WORD)
    rows = rows[rows < len(points)]
    last = white[:-1] & ~white[1:]
    last[rows[rows > 0] - 1] = False  # what follows is another text
    begins[:-1] |= last
    begins[rows] = True
    return np.flatnonzero(begins)


class _Memory(dict):
    """Ids of pieces as bytes; a piece not met before is encoded."""

    def __init__(self, encode: Callable[[str], list[int]]):
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        self[piece] = ids = array("i", self.encode(piece)).tobytes()
        return ids


class PieceEncoder:
    """Token ids of texts, by way of a bounded memory of pieces.

    ``encode`` gives the ids of one piece.  ``specials`` are strings that have
    an id of their own wherever they stand in a text.
    """

    def __init__(self, encode: Callable[[str], list[int]], specials: dict[str, int], most_pieces: int = 250_000):
        self.specials = specials
        self.most_pieces = most_pieces
        self.met = _Memory(encode)
        self.parts = re.compile("(" + "|".join(map(re.escape, specials)) + ")") if specials else None

    def batches(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of consecutive texts on end, and how many each text has.

        A null text has none.  The texts come in the order given, in blocks.
        """
        texts = texts.fill_null("")
        for low, high in blocks(texts):
            yield self._block(texts.slice(low, high - low))

    def _block(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = text_bytes(texts)
        whole = data.tobytes().decode()
        if self.parts is not None and self.parts.search(whole):
            return self._with_specials(texts.to_pylist())
        characters = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])[offsets]
        return self._encode(whole, characters)

    def _with_specials(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = [], []
        for text in texts:
            own = [
                np.array([self.specials[part]], np.int32)
                if part in self.specials
                else self._encode(part, np.array([0, len(part)]))[0]
                for part in self.parts.split(text)
            ]
            ids.extend(own)
            counts.append(sum(map(len, own)))
        return np.concatenate(ids), np.array(counts, np.int64)

    def _encode(self, whole: str, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and counts of texts on end; ``rows`` has their bounds in characters."""
        if not whole:
            return np.zeros(0, np.int32), np.zeros(len(rows) - 1, np.int64)
        points = np.frombuffer(whole.encode("utf-32-le"), np.uint32)
        start = cut(points, rows[:-1])
        stop = np.append(start[1:], len(points))
        keys = []
        for base in _MULTIPLIERS:
            up, down = powers(base, len(points))
            sums = np.add.reduceat((points + np.uint64(1)) * up[: len(points)], start)
            keys.append(mix(sums * down[start]))
        _, example, which = np.unique(keys[0], return_index=True, return_inverse=True)
        if (keys[1] != keys[1][example][which]).any():  # two pieces share the first hash
            _, example, which = np.unique(np.stack(keys, 1), axis=0, return_index=True, return_inverse=True)
            which = which.ravel()
        # The memory goes by the pieces themselves, so it never mixes two up.
        names = [whole[a:b] for a, b in zip(start[example].tolist(), stop[example].tolist(), strict=True)]
        if len(self.met) + len(names) > self.most_pieces:
            self.met.clear()
        own = list(map(self.met.__getitem__, names))
        pool = np.frombuffer(b"".join(own), np.int32)
        lengths = np.fromiter(map(len, own), np.int64, len(own)) // 4
        counts = lengths[which]
        ends = np.cumsum(counts)
        shift = (np.cumsum(lengths) - lengths)[which] - (ends - counts)
        ids = pool[np.repeat(shift, counts) + np.arange(ends[-1])]
        return ids, np.diff(np.concatenate([[0], ends])[np.searchsorted(start, rows)])
