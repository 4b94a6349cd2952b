"""Words and word shingles of whole texts as 64-bit hashes, computed with NumPy.

A text's words are hashed in one pass over its UTF-8 bytes: the running sum of
``byte * BASE**position`` gives every word's polynomial hash as a difference of
two sums, so no Python loop runs over words.  Hashes depend on the text only,
never on the process, so they can be compared across executors.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
# Lowers A-Z and turns all white space into spaces.
_PLAIN = bytes(32 if c in b" \t\n\v\f\r" else c for c in bytes(range(256)).lower())

_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the base and of its inverse modulo 2**64."""
    if len(_powers[0]) <= n:
        size = 1 << int(n).bit_length()
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            factors = np.full(size, base, dtype=np.uint64)
            factors[0] = 1
            _powers[k] = np.cumprod(factors)
    return _powers[0], _powers[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of each 64-bit value over all its bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word of ``text``, in order; A-Z count as a-z.

    Words are runs of anything but space, tab, line feed, vertical tab, form
    feed and carriage return.  A null or blank text has none.
    """
    if not text:
        return np.zeros(0, dtype=np.uint64)
    data = np.frombuffer(b" %b " % text.encode("utf-8", "surrogatepass").translate(_PLAIN), dtype=np.uint8)
    space = data == 32
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    powers, inverses = _powers_up_to(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data + np.uint64(1)) * powers[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """One hash per run of ``width`` consecutive words, in order.

    Fewer words than ``width`` make one shingle of them all; no words, none.
    """
    if len(words) == 0:
        return words
    width = min(width, len(words))
    count = len(words) - width + 1
    h = np.full(count, width, dtype=np.uint64)
    for k in range(width):
        h *= np.uint64(_BASE)
        h += words[k : k + count]
    return mix(h)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """The distinct shingles of ``text`` as a sorted array of hashes."""
    return np.unique(shingle_hashes(word_hashes(text), width))
