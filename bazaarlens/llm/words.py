"""Hashes of all words of many texts at once, in numpy.

A word's hash is its bytes' polynomial in an odd base, modulo 2**64.  Prefix
sums of that polynomial over a block of joined texts give every word's value by
one subtraction, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

#: Bytes of text hashed in one go; a longer text is a block of its own.
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: True for the bytes that separate words: white space only, or everything in
#: ASCII but letters and digits.
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The base's and its inverse's powers, at least ``n`` of each."""
    global _powers
    if len(_powers[0]) < n:
        if n > 4 * BLOCK_BYTES:  # for one very long text; not kept
            return tuple(np.cumprod(np.full(n, b, np.uint64)) for b in (_BASE, pow(_BASE, -1, 1 << 64)))
        n = max(n, 2 * BLOCK_BYTES)
        _powers = tuple(np.cumprod(np.full(n, b, np.uint64)) for b in (_BASE, pow(_BASE, -1, 1 << 64)))
    return _powers


def _hash_block(block: list[bytes], separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    data = _LOWER[np.frombuffer(b"\n" + b"\n".join(block) + b"\n", np.uint8)]
    up, down = _powers_to(len(data))
    apart = separators[data]
    edges = np.flatnonzero(apart[1:] != apart[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    sums = np.cumsum((data + np.uint64(1)) * up[: len(data)])
    hashes = mix((sums[ends - 1] - sums[starts - 1]) * down[starts])
    texts = np.cumsum([1, *(len(t) + 1 for t in block)])
    return hashes, np.searchsorted(starts, texts)


def hashed_words(
    texts: Sequence[str | None], separators: np.ndarray = WHITE_SPACE
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of (word hashes, bounds) covering ``texts`` in order.

    Text k of a block has the words ``hashes[bounds[k]:bounds[k + 1]]``.  A-Z
    count as lower case.  None counts as an empty text and has no words.
    """
    block: list[bytes] = []
    held = 0
    for text in texts:
        data = text.encode() if isinstance(text, str) else b""
        if block and held + len(data) > BLOCK_BYTES:
            yield _hash_block(block, separators)
            block, held = [], 0
        block.append(data)
        held += len(data) + 1
    if block:
        yield _hash_block(block, separators)


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """The distinct hashes of runs of ``size`` words, sorted.

    A text with fewer words is one run of all of them; without words it has none.
    """
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    runs = np.zeros(len(hashes) - size + 1, np.uint64)
    for k in range(size):
        runs = mix(runs * np.uint64(3) + hashes[k : k + len(runs)])
    return np.unique(runs)
