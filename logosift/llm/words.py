"""Vectorised hashing of the words and word shingles of one text.

Words are runs of characters other than space and ASCII white space, with A-Z
lower-cased.  All work is on UTF-8 bytes in bounded pieces, so memory beyond
one number per word doesn't grow with the text.
"""

from __future__ import annotations

import numpy as np

_PIECE = 1 << 20
_BREAKS = b" \t\n\v\f\r"
_ODD = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers whose output bits depend on all input bits."""
    x = (x ^ (x >> np.uint64(32))) * _ODD[0]
    x = (x ^ (x >> np.uint64(29))) * _ODD[1]
    return x ^ (x >> np.uint64(32))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64))
    values[65:91] = values[97:123]
    values[list(_BREAKS)] = 0
    return values


_VALUES = _byte_values()
_IS_BREAK = np.isin(np.arange(256), list(_BREAKS))
_BASE = int(_ODD[2])
_POWERS = np.cumprod(np.full(1 << 16, _BASE, dtype=np.uint64))
_INVERSE = np.cumprod(np.full(1 << 16, pow(_BASE, -1, 1 << 64), dtype=np.uint64))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _POWERS, _INVERSE
    if n > len(_POWERS):
        size = 1 << (n - 1).bit_length()
        _POWERS = np.cumprod(np.full(size, _BASE, dtype=np.uint64))
        _INVERSE = np.cumprod(np.full(size, pow(_BASE, -1, 1 << 64), dtype=np.uint64))
    return _POWERS, _INVERSE


def word_hashes(text: str | bytes | None) -> np.ndarray:
    """The 64-bit hash of each word of ``text`` (or its UTF-8 bytes) in order; empty for null."""
    raw = text if isinstance(text, bytes) else (text or "").encode("utf-8", "surrogatepass")
    data = np.frombuffer(raw, dtype=np.uint8)
    found, at = [], 0
    while at < len(data):
        end = min(len(data), at + _PIECE)
        if end < len(data):  # end the piece between words; a longer word makes a longer piece
            breaks = np.flatnonzero(_IS_BREAK[data[at:end]])
            if len(breaks):
                end = at + int(breaks[-1]) + 1
            else:
                later = np.flatnonzero(_IS_BREAK[data[end:]])
                end = end + int(later[0]) if len(later) else len(data)
        found.append(_piece_hashes(data[at:end]))
        at = end
    return np.concatenate(found) if found else np.empty(0, dtype=np.uint64)


def _piece_hashes(data: np.ndarray) -> np.ndarray:
    outside = np.ones(len(data) + 2, dtype=bool)
    outside[1:-1] = _IS_BREAK[data]
    change = np.flatnonzero(outside[1:] != outside[:-1])
    starts, ends = change[::2], change[1::2]
    powers, inverse = _powers(len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_VALUES[data] * powers[:len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts])


def shingles(text: str | None, width: int) -> np.ndarray:
    """The sorted distinct hashes of the word sequences of length ``width``.

    A text of fewer words has one shingle, its whole sequence; a text without
    words has none.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(width, len(words))
    n = len(words) - width + 1
    total = np.full(n, width, dtype=np.uint64)
    for i in range(width):
        total = total * _ODD[0] + words[i:i + n]
    return np.unique(mix(total))
