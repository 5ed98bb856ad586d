"""Hashes of words and word runs for whole batches of texts, computed with array arithmetic.

Words are runs of characters other than space, tab, line feed, vertical tab,
form feed and carriage return, with A-Z in lower case unless asked otherwise.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C13)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C13, -1, 1 << 64))
_SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Bytes of text hashed at once; a longer text is hashed alone.
_CHUNK = 1 << 19


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of a constant modulo 2**64, extended on demand."""

    def __init__(self, base: np.uint64) -> None:
        self.base, self.table = base, np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if n > len(self.table):
            size = max(n, _CHUNK + 1)
            self.table = np.full(size, self.base, dtype=np.uint64)
            self.table[0] = 1
            np.multiply.accumulate(self.table, out=self.table)
        return self.table[:n]


_UP, _DOWN = _Powers(_BASE), _Powers(_INVERSE)


def word_hashes(texts: list[str | None], fold: bool = True) -> Iterator[np.ndarray]:
    """For each text, the hashes of its words in order; none for a null text. ``fold`` takes A-Z as a-z."""
    held: list[bytes] = []
    size = 0
    for text in texts:
        data = b"" if text is None else text.encode("utf-8", "surrogatepass")
        if held and size + len(data) > _CHUNK:
            yield from _hash_chunk(held, fold)
            held, size = [], 0
        held.append(data)
        size += len(data) + 1
    if held:
        yield from _hash_chunk(held, fold)


def _hash_chunk(texts: list[bytes], fold: bool) -> Iterator[np.ndarray]:
    joined = b" ".join(texts)
    data = np.frombuffer(b" " + (joined.lower() if fold else joined) + b" ", dtype=np.uint8)
    space = _SPACES[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    # Prefix sums of byte * base**position give any word's polynomial by one subtraction.
    sums = np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _UP.upto(len(data)))
    words = mix((sums[ends - 1] - sums[starts - 1]) * _DOWN.upto(len(data))[starts])
    text_ends = np.cumsum([len(t) + 1 for t in texts]) + 1
    cuts = np.searchsorted(starts, text_ends)
    first = 0
    for last in cuts:
        yield words[first:last]
        first = last


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` words; of the whole sequence if it is shorter."""
    n = min(length, len(words))
    if n == 0:
        return words
    total = np.full(len(words) - n + 1, n, dtype=np.uint64)
    for i, factor in enumerate(_UP.upto(n + 1)[1:]):
        total += words[i:len(words) - n + 1 + i] * factor
    return mix(total)


def shingle_set(words: np.ndarray, length: int) -> np.ndarray:
    """The distinct run hashes in ascending order."""
    return np.unique(run_hashes(words, length))
