"""Words and word shingles of texts as 64-bit fingerprints, computed for a whole slice of documents at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32
_MIX, _STEP = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x9E3779B97F4A7C15)
#: Random factors of a letter and of its place in a word; a word's fingerprint is the sum of their products.
_LETTER, _PLACE = (np.random.default_rng(5).integers(1, 2**64, n, dtype=np.uint64) | np.uint64(1) for n in (256, 1024))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _MIX
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(data: np.ndarray, apart: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and fingerprint of every word of UTF-8 bytes, with A-Z in lower case.

    ``apart`` tells for each byte value whether it parts words; by default ASCII white space does.
    """
    inside = ~apart[data]
    at = np.flatnonzero(inside)
    if not len(at):
        return at, np.empty(0, np.uint64)
    new = np.diff(at, prepend=-2) > 1
    first = np.flatnonzero(new)
    start = at[first]
    place = at - np.repeat(start, np.diff(np.append(first, len(at))))
    letters = _LETTER[_LOWER[data[at]]] * _PLACE[place & 1023]
    if place.max() > 1023:
        letters *= (place >> 10).astype(np.uint64) * np.uint64(2) + np.uint64(1)
    return start, _mixed(np.add.reduceat(letters, first))


def shingle_sets(data: np.ndarray, ends: np.ndarray, words: int) -> Iterator[np.ndarray]:
    """For each text, its distinct shingles of ``words`` words, sorted.

    ``data`` holds the texts one after another, each followed by white space, and
    ``ends`` where each one ends. A text with fewer words is one shingle; one without
    words has none.
    """
    start, word = word_hashes(data)
    bounds = np.searchsorted(start, ends)
    run = np.zeros(max(0, len(word) - words + 1), np.uint64)
    for k in range(words):
        run = _mixed(run * _STEP + word[k : k + len(run)] + np.uint64(k + 1))
    begin = 0
    for end in bounds.tolist():
        if end - begin >= words:
            yield np.unique(run[begin : end - words + 1])
        elif end > begin:
            short = np.zeros(1, np.uint64)
            for k, x in enumerate(word[begin:end]):
                short = _mixed(short * _STEP + x + np.uint64(k + 101))
            yield short
        else:
            yield np.empty(0, np.uint64)
        begin = end
