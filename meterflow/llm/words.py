"""Words of Arrow text columns as arrays of 64-bit keys.

Texts are handled as the UTF-8 bytes Arrow already holds: one pass over a
block of rows finds the words and hashes them all at once, so no Python
object is made for each word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
BLOCK_ROWS = 1 << 15

MULTIPLIER = 0x9E3779B97F4A7C15
_MODULUS = 1 << 64


def _byte_classes(is_separator) -> np.ndarray:
    """Per byte: 0 for a separator, else the byte with A-Z lower-cased."""
    classes = np.zeros(256, np.uint8)
    for byte in range(256):
        if not is_separator(byte):
            classes[byte] = byte + 32 if 65 <= byte <= 90 else max(byte, 1)
    return classes


#: Words are runs of ASCII letters and digits and of any other characters
#: beyond ASCII; ASCII punctuation and white space part them.
PLAIN_WORDS = _byte_classes(lambda b: b < 128 and not chr(b).isalnum())
#: Words are runs of anything but ASCII white space.
SPACED_WORDS = _byte_classes(lambda b: b == 32 or 9 <= b <= 13)


class Words(NamedTuple):
    """Words of consecutive rows.

    ``key`` has the words' keys in text order; row ``i`` owns the words from
    ``first[i]`` to ``first[i + 1]``; ``start`` and ``end`` are byte positions
    in the block.
    """

    key: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def rows(self) -> np.ndarray:
        """Row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least n powers, from 0 up, of an odd number and of its inverse modulo 2^64."""
    if base not in _POWERS or len(_POWERS[base][0]) < n:
        table = np.ones((2, max(n, BLOCK_BYTES + 1)), np.uint64)
        table[0, 1:] = base
        table[1, 1:] = pow(base, -1, _MODULUS)
        _POWERS[base] = tuple(np.cumprod(table, axis=1, dtype=np.uint64))
    return _POWERS[base]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the byte offset of each row."""
    texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges of about a megabyte of text, so that work arrays stay small."""
    offsets = text_bytes(texts)[1]
    low = 0
    while low < len(texts):
        high = int(np.searchsorted(offsets, offsets[low] + BLOCK_BYTES, side="right")) - 1
        high = min(max(high, low + 1), low + BLOCK_ROWS, len(texts))
        yield low, high
        low = high


def find_words(texts: pa.Array, classes: np.ndarray = PLAIN_WORDS) -> Words:
    """All words of a block of texts; nulls and empty texts have none."""
    data, offsets = text_bytes(texts)
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64), none, none)
    symbols = classes[data]
    inside = symbols != 0
    joined = np.zeros(n + 1, bool)  # whether a byte goes on with the word before it
    joined[1:n] = inside[1:] & inside[:-1]
    joined[offsets] = False
    start = np.flatnonzero(inside & ~joined[:n])
    end = np.flatnonzero(inside & ~joined[1:]) + 1
    up, down = powers(MULTIPLIER, n + 1)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(symbols * up[:n], dtype=np.uint64, out=total[1:])
    key = mix((total[end] - total[start]) * down[start])
    return Words(key, np.searchsorted(start, offsets), start, end)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all runs of ``size`` words, and the row of each.

    A row with fewer words, but at least one, has one run: all its words.
    """
    n = len(words.key)
    row = words.rows()
    if not n:
        return words.key, row
    left = words.first[1:][row] - np.arange(n)  # words from here to the row's end
    whole = np.diff(words.first)[row]
    key = np.zeros(n, np.uint64)
    for k in range(min(size, n)):
        there = words.key[k:] * np.uint64(pow(MULTIPLIER, k + 1, _MODULUS))
        key[: n - k] += np.where(left[: n - k] > k, there, np.uint64(0))
    begins = (left >= size) | ((left == whole) & (whole < size))
    return mix(key[begins]), row[begins]
