"""Sets of word shingles as 64-bit hashes, for many texts at once.

Words are runs of bytes other than space, tab and line breaks, with A-Z
lower-cased. A set holds each distinct run of five words; a shorter text is
one shingle; a text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from obralens.shipping import ship_by_value

WIDTH = 5
_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 1 << 64)
#: Bytes hashed at once; longer texts are taken alone.
BYTES_AT_ONCE = 1 << 19


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit integers that spreads every bit."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Shingler:
    """Hash tables for one task."""

    def __init__(self) -> None:
        codes = np.arange(256, dtype=np.uint64)
        codes[65:91] += np.uint64(32)
        self._value = mix(codes + np.uint64(1))
        self._space = np.isin(np.arange(256), [32, *range(9, 14)])
        self._powers = self._inverses = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self._powers) < n:
            self._powers, self._inverses = (
                np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n, odd, np.uint64)])) for odd in (_ODD, _INVERSE))

    def sets(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """The sorted shingle hashes of each text."""
        group: list[bytes] = []
        size = 0
        for text in texts:
            data = (text or "").encode("utf-8", "surrogatepass")
            if group and size + len(data) > BYTES_AT_ONCE:
                yield from self._sets(group)
                group, size = [], 0
            group.append(data)
            size += len(data) + 1
        if group:
            yield from self._sets(group)

    def _sets(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        data = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
        self._grow(len(data) + 1)
        edge = np.nonzero(np.diff(self._space[data]))[0] + 1
        start, end = edge[::2], edge[1::2]
        total = np.concatenate([[np.uint64(0)], np.cumsum(self._value[data] * self._powers[:len(data)], dtype=np.uint64)])
        words = mix((total[end] - total[start]) * self._inverses[start])

        firsts = 1 + np.cumsum([0, *(len(t) + 1 for t in texts)])
        bounds = np.searchsorted(start, firsts)
        counts = np.diff(bounds)
        last = np.repeat(bounds[1:], counts)
        at = np.arange(len(words))
        shingles = words.copy()
        padded = np.concatenate([words, np.zeros(WIDTH, np.uint64)])
        factor = 1
        for i in range(1, WIDTH):
            factor = factor * _ODD % (1 << 64)
            shingles += np.where(at + i < last, padded[i:i + len(words)], np.uint64(0)) * np.uint64(factor)
        shingles = mix(shingles)
        for first, n in zip(bounds[:-1].tolist(), counts.tolist(), strict=True):
            found = np.sort(shingles[first:first + max(min(n, 1), n - WIDTH + 1)])
            yield found[np.concatenate([[True], found[1:] != found[:-1]])] if n else found


ship_by_value(__name__)
