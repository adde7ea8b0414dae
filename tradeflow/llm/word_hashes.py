"""Hashes of a text's words, computed for all words at once."""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

import numpy as np

_random = np.random.default_rng(20)
BYTES = _random.integers(0, 1 << 64, 256, np.uint64)
PLACES = _random.integers(0, 1 << 63, 1024, np.uint64) * np.uint64(2) + np.uint64(1)
#: Bytes of words: ASCII letters and digits, and all of characters beyond ASCII that :func:`spaced` leaves.
INSIDE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
BETWEEN, UNSPACED = 1, 2
#: Thai, Lao, Burmese, Khmer, Japanese and Chinese characters: scripts that put no spaces between words.
UNSPACED_RANGES = (
    (0x0E01, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3005, 0x3007), (0x3040, 0x30FF), (0x31F0, 0x31FF),
    (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x20000, 0x3FFFF),
)


def mixed(values: np.ndarray) -> np.ndarray:
    """``values`` with every bit spread over all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=1)
def kinds() -> np.ndarray:
    """For each code point beyond ASCII, whether it separates words or is a word of its own."""
    found = np.zeros(sys.maxunicode + 1, np.uint8)
    for first, last in UNSPACED_RANGES:
        found[first : last + 1] = UNSPACED
    found[[code for code in range(0x80, len(found)) if unicodedata.category(chr(code))[0] in "ZPS"]] = BETWEEN
    return found


def spaced(text: str) -> str:
    """``text`` with spaces for separators beyond ASCII, and around each character of scripts without spaces."""
    if text.isascii():
        return text
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
    kind = kinds()[codes]
    if not kind.any():
        return text
    sizes = np.where(kind == UNSPACED, 3, 1)
    ends = np.cumsum(sizes)
    made = np.repeat(np.where(kind == BETWEEN, 32, codes), sizes).astype("<u4")
    apart = ends[kind == UNSPACED]
    made[apart - 1] = made[apart - 3] = 32
    return made.tobytes().decode("utf-32-le")


def word_hashes(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The 64-bit hash of each lower-cased word, where it starts, and the bytes of the text as :func:`spaced` writes it."""
    data = np.frombuffer(spaced(text.lower()).encode(), np.uint8)
    inside = INSIDE[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64), starts, data
    sizes = ends - starts
    kept = data[inside]
    first = np.cumsum(sizes) - sizes
    place = np.arange(len(kept)) - np.repeat(first, sizes)
    return mixed(np.add.reduceat(BYTES[kept] * PLACES[place & 1023], first)), starts, data


def sequences(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of each run of ``length`` words; of all words, if there are fewer."""
    length = min(length, len(words))
    found = np.zeros(max(len(words) - length + 1, 0) if length else 0, np.uint64)
    for place in range(length):
        found = mixed(found * np.uint64(3) + words[place : place + len(found)])
    return found
