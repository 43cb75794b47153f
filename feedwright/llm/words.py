"""Words of whole Arrow columns of text, hashed with numpy instead of a loop per word.

A word is a run of bytes that a ``WordRule`` accepts. Each word gets a 64-bit
hash that depends on its bytes alone, so the same word has the same hash in
every task. Callers that need certainty compare the words themselves after a
hash has matched.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked on in groups of about this many bytes, which bounds memory.
GROUP_BYTES = 2 << 20
#: Bytes hashed with one running sum.
_RUN = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD1342543DE82EF95)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, in place (the finaliser of splitmix64)."""
    h ^= h >> np.uint64(30)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


class WordRule:
    """Which bytes make up words, and the byte that each counts as.

    ASCII white space always separates words.
    """

    def __init__(self, separators: bytes, lower: bool = True):
        byte = np.arange(256, dtype=np.uint8)
        if lower:
            byte[65:91] += 32
        self.is_word = ~np.isin(byte, np.frombuffer(separators, np.uint8))
        self.code = mix((byte.astype(np.uint64) + np.uint64(1)) * np.uint64(_BASE))
        self._plain = np.where(self.is_word, byte, 32).astype(np.uint8).tobytes()

    def split(self, text: bytes) -> list[bytes]:
        """The words of one text, lower-cased if the rule says so."""
        return text.translate(self._plain).split()


#: Words between ASCII white space, as written or with A-Z lower-cased.
SPACED = WordRule(b" \t\n\x0b\x0c\r", lower=False)
SPACED_LOWER = WordRule(b" \t\n\x0b\x0c\r")
#: Runs of ASCII letters, digits and anything beyond ASCII, with A-Z lower-cased.
LETTERS = WordRule(bytes(b for b in range(128) if not chr(b).isalnum()))


@dataclass
class Words:
    """The words of some texts, in order. ``rows[i]:rows[i + 1]`` are those of text i."""

    data: np.ndarray
    offsets: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    rule: WordRule

    @cached_property
    def hashes(self) -> np.ndarray:
        return _hashed(self.data, self.begins, self.ends, self.rule.code)

    def text(self, row: int) -> bytes:
        return self.data[self.offsets[row]:self.offsets[row + 1]].tobytes()

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the ``size`` words from each word on, and whether one text holds them all."""
        n = max(0, len(self.begins) - size + 1)
        h = self.hashes[:n].copy()
        for k in range(1, size):
            h *= _STEP
            h += self.hashes[k:n + k]
        left = np.repeat(self.rows[1:], np.diff(self.rows))[:n] - np.arange(n)
        return (mix(h) if size > 1 else h), left >= size

    def row_of(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.rows))


def groups(texts: pa.Array, limit: int = GROUP_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of at most ``limit`` bytes of text, or one text if that is longer."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        before = sizes[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(sizes, before + limit, "right")))
        yield texts.slice(at, to - at)
        at = to


def buffer_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and where each text begins; nulls count as empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(texts) or at[-1] == at[0]:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def words_of(texts: pa.Array, rule: WordRule) -> Words:
    """Find every word of the texts."""
    data, offsets = buffer_of(texts)
    word = np.zeros(len(data) + 2, bool)
    word[1:-1] = rule.is_word[data]
    first, last = word[1:-1] & ~word[:-2], word[1:-1] & ~word[2:]
    edge = offsets[(offsets > 0) & (offsets < len(data))]  # words end where their text ends
    first[edge] = word[1:-1][edge]
    last[edge - 1] = word[1:-1][edge - 1]
    begins, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(data, offsets, begins, ends, np.searchsorted(begins, offsets), rule)


def row_sums(flags: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` in each of the ranges ``rows[i]:rows[i + 1]``."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[rows[1:]] - total[rows[:-1]]


@lru_cache(maxsize=1)
def _run_powers() -> tuple[np.ndarray, np.ndarray]:
    return _powers(_RUN)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    up[:1] = down[:1] = 1
    return np.cumprod(up), np.cumprod(down)


def _hashed(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Polynomial hashes of byte ranges, each from two points of one running sum."""
    out = np.empty(len(begins), np.uint64)
    i = 0
    while i < len(begins):
        lo = begins[i]
        j = max(i + 1, int(np.searchsorted(ends, lo + _RUN, "right")))
        n = ends[j - 1] - lo
        up, down = _run_powers() if n <= _RUN else _powers(n)
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(code[data[lo:lo + n]] * up[:n], out=total[1:])
        b, e = begins[i:j] - lo, ends[i:j] - lo
        out[i:j] = (total[e] - total[b]) * down[b]
        i = j
    return mix(out)
