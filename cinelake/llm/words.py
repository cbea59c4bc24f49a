"""Vectorised word hashing: whole Arrow batches of texts at array speed.

Words are maximal runs of bytes other than white space (0x20, 0x09-0x0D),
with A-Z lower-cased. A word's hash is a polynomial of its bytes modulo 2^64,
taken from running sums over the text, so hashes of prefixes cost nothing
extra.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_random = np.random.default_rng(20260101)
_LETTER = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# Kinds of bytes: small letters (and all beyond ASCII), capitals, digits, any other byte itself.
_KIND = np.arange(256, dtype=np.uint8)
_KIND[97:123], _KIND[128:], _KIND[65:91], _KIND[48:58] = 97, 97, 65, 48
# Bytes hashed together: bounds the arrays held at once (a longer text is taken alone).
SLICE_BYTES = 1 << 20

_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) <= n:
        size = max(n + 1, SLICE_BYTES + 1)
        _powers = tuple(
            np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, step, np.uint64)]), dtype=np.uint64)
            for step in (_STEP, _STEP_BACK)
        )
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of a run of texts, in order."""

    first_row: int  # of the batch
    n_rows: int
    data: np.ndarray  # bytes as written
    start: np.ndarray  # first byte of each word
    end: np.ndarray  # byte after each word
    row: np.ndarray  # text of each word, counted from first_row
    sums: np.ndarray  # running sums behind the hashes

    @property
    def bounds(self) -> np.ndarray:
        """Index of each text's first word, and the number of words."""
        return np.searchsorted(self.row, np.arange(self.n_rows + 1))

    def hashes(self, longest: int | None = None) -> np.ndarray:
        """A hash per word, or of its first ``longest`` bytes."""
        end = self.end if longest is None else np.minimum(self.end, self.start + longest)
        back = _powers_to(len(self.data))[1]
        return mix((self.sums[end] - self.sums[self.start]) * back[self.start])

    def shapes(self) -> np.ndarray:
        """A hash of each word's shape: its kinds of characters in order, without repeats."""
        kind = _KIND[self.data]
        new = np.ones(len(kind), bool)
        new[1:] = kind[1:] != kind[:-1]
        new[self.start] = True
        place = np.cumsum(new)
        power, back = _powers_to(len(kind) + 1)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(np.where(new, _LETTER[kind] * power[place], np.uint64(0)))])
        return mix((sums[self.end] - sums[self.start]) * back[place[self.start]])


def hashed_words(texts: pa.Array) -> Iterator[Words]:
    """The words of a text column, slice by slice; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
        yield _words(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at], at)
        at = to


def _words(data: np.ndarray, offsets: np.ndarray, first_row: int) -> Words:
    inside = ~_SPACE[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[edges]  # a text's words end with it
    ends[edges - 1] = inside[edges - 1]
    start = np.flatnonzero(begins)
    power = _powers_to(len(data))[0]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LETTER[_LOWER[data]] * power[: len(data)], out=sums[1:])
    row = np.searchsorted(offsets, start, "right") - 1
    return Words(first_row, len(offsets) - 1, data, start, np.flatnonzero(ends) + 1, row, sums)
