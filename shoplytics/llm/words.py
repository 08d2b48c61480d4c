"""Hashes of words and word shingles for whole batches of texts, with numpy.

A word is a run of ASCII letters and digits and of any non-ASCII characters;
ASCII case is ignored. Its hash is a polynomial over its bytes, read off running
sums, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Texts are hashed together up to this many bytes; a longer text is hashed alone.
BLOCK = 1 << 19
BASE = 0x9E3779B97F4A7C15
#: Factors of the words of a shingle, by position.
PLACES = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype="u8")

_bytes = np.arange(256)
_kept = np.isin(_bytes, np.frombuffer(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", dtype="u1")) | (_bytes >= 128)
#: 0 for bytes outside words, else the lower-case byte.
WORD_BYTE = np.where(_kept, np.where((_bytes >= 65) & (_bytes <= 90), _bytes + 32, _bytes), 0).astype("u8")


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=8)
def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, dtype="u8")
    factors[0] = 1
    return np.cumprod(factors, dtype="u8")


def powers(base: int, n: int) -> np.ndarray:
    """At least n of 1, base, base²... modulo 2⁶⁴."""
    return _powers(base, max(2 * BLOCK, 1 << n.bit_length()))


def blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of texts of about BLOCK bytes: (index of the first, bytes, offsets of each text)."""
    ends = np.frombuffer(texts.buffers()[1], dtype="i4", count=len(texts) + 1, offset=4 * texts.offset).astype("i8")
    data = np.frombuffer(texts.buffers()[2] or b"", dtype="u1")
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + BLOCK, side="right")) - 1)
        yield first, data[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last


#: As WORD_BYTE, for words that are runs of anything but ASCII white space.
SPACED_WORD_BYTE = np.where(np.isin(_bytes, np.frombuffer(b" \t\n\v\f\r", dtype="u1")), 0, np.where((_bytes >= 65) & (_bytes <= 90), _bytes + 32, _bytes) + 1).astype("u8")


def hash_words(data: np.ndarray, ends: np.ndarray, word_byte: np.ndarray = WORD_BYTE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a block, and where each text's words begin (one more than texts)."""
    if not len(data):
        return np.zeros(0, dtype="u8"), np.zeros(len(ends), dtype="i8")
    code = word_byte[data]
    word = code != 0
    begins, stops = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    stops[:-1] &= ~word[1:]
    filled = ends[1:] > ends[:-1]
    for edge, at in ((begins, ends[:-1][filled]), (stops, ends[1:][filled] - 1)):  # words end with their text
        edge[at] = word[at]
    begins, stops = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    n = len(data)
    sums = np.concatenate([np.zeros(1, dtype="u8"), np.cumsum(code * powers(BASE, n)[:n], dtype="u8")])
    return mix((sums[stops] - sums[begins]) * powers(pow(BASE, -1, 1 << 64), n)[begins]), np.searchsorted(begins, ends)


def shingles(words: np.ndarray, size: int = len(PLACES)) -> np.ndarray:
    """Hash of each run of `size` words of a text (five at most); a shorter text is one shingle of all its words."""
    n = max(1, len(words) - size + 1) if len(words) else 0
    out = np.zeros(n, dtype="u8")
    for place, factor in enumerate(PLACES[:size]):
        run = words[place : place + n]
        out[: len(run)] += run * factor
    return mix(out)
