"""Word shingles and min-max signatures of texts.

A text's words are its runs of characters other than ASCII white space, with
A-Z lower-cased.  Its shingles are its distinct runs of ``WIDTH`` words; a
shorter text is one shingle, and a text without words has none.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np

#: Words in a shingle.
WIDTH = 5
#: Shingles hashed at a time, which bounds memory on very long texts.
BLOCK = 4096

_RANDOM = np.random.default_rng(20240229)
_PLACES = _RANDOM.integers(1, 2**63, WIDTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


_LETTERS = _RANDOM.integers(0, 2**63, 256, dtype=np.uint64)
_SPACES = (b" ", b"\t", b"\n", b"\x0b", b"\x0c", b"\r")
_SPACE = np.isin(np.arange(256), list(b"".join(_SPACES)))
_STEP = 0x9E3779B97F4A7C15
#: Bytes of text hashed at a time.
PIECE = 1 << 20


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number, and of its inverse, modulo 2**64."""
    up = np.full(PIECE, _STEP, np.uint64)
    down = np.full(PIECE, pow(_STEP, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def _pieces(text: bytes) -> Iterator[bytes]:
    """A text that begins with a space, cut at spaces; a word as long as a
    piece, or longer, gives its digest instead."""
    start = 0
    while len(text) - start > PIECE:
        cut = max(text.rfind(space, start + 1, start + PIECE + 1) for space in _SPACES)
        if cut < 0:
            ends = [text.find(space, start + 1) for space in _SPACES]
            cut = min((end for end in ends if end > 0), default=len(text))
            yield hashlib.sha256(text[start + 1 : cut]).digest().hex().encode()
        else:
            yield text[start:cut]
        start = cut
    yield text[start:]


def word_hashes(text: bytes | None) -> np.ndarray:
    """A 64-bit hash of each word, in order.

    A word's hash is a polynomial of its bytes.  Running sums over the whole
    text give those of all words without a loop over words.
    """
    up, down = _powers()
    found = []
    for piece in _pieces(b" " + (text or b"").lower()):
        letters = np.frombuffer(piece, np.uint8)
        edges = np.flatnonzero(np.diff(_SPACE[letters], prepend=True, append=True))
        sums = np.zeros(len(letters) + 1, np.uint64)
        np.cumsum(_LETTERS[letters] * up[: len(letters)], out=sums[1:])
        starts = edges[::2]
        found.append((sums[edges[1::2]] - sums[starts]) * down[starts])
    return np.concatenate(found)


def shingle_hashes(text: bytes | None) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles."""
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(WIDTH, len(words))
    count = len(words) - width + 1
    mixed = np.full(count, width, np.uint64)
    for place in range(width):
        mixed += words[place : place + count] * _PLACES[place]
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


class MinMaxSignature:
    """Keeps the smallest and the largest value under each permutation.

    Either agrees between two sets with the probability of their Jaccard
    similarity, so one hash evaluation gives two values of a signature.
    Bands take ``rows`` minima, or ``rows`` maxima, of different permutations.
    """

    def __init__(self, bands: int, rows: int, seed: int = 11):
        if bands % 2:
            raise ValueError("bands come in pairs, one of minima and one of maxima")
        self.bands, self.rows = bands, rows
        random = np.random.default_rng(seed)
        count = bands // 2 * rows
        self._factors = random.integers(0, 2**63, (count, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self._mix = random.integers(0, 2**63, rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def band_keys(self, hashes: np.ndarray) -> np.ndarray:
        """One 64-bit key for each band; texts that share one are candidates."""
        low = high = None
        for start in range(0, len(hashes), BLOCK):
            ranked = hashes[start : start + BLOCK] * self._factors
            least, most = ranked.min(axis=1), ranked.max(axis=1)
            low = least if low is None else np.minimum(low, least)
            high = most if high is None else np.maximum(high, most)
        values = np.concatenate([low, high]).reshape(self.bands, self.rows)
        values = (values ^ (values >> np.uint64(29))) * self._mix
        keys = values.sum(axis=1, dtype=np.uint64)
        return (keys ^ (keys >> np.uint64(31))).view(np.int64)
