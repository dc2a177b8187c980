"""Hash the words of whole texts, one Arrow batch at a time.

Words are maximal runs of characters other than space and U+0009 to U+000D,
with A-Z lower-cased. Both rules work on single UTF-8 bytes, so texts are
read as bytes and never decoded. A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4_000_000
"""Bytes of text hashed at once; one longer text is hashed alone."""

_RANDOM = np.random.default_rng(20240226)
_MULTIPLIERS = _RANDOM.integers(1, 2**63, 8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = _MULTIPLIERS[7]

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
_BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_CODES[ord("A") : ord("Z") + 1] = _BYTE_CODES[ord("a") : ord("z") + 1]
_BYTE_CODES[~_IS_WORD] = 0


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing step of common 64-bit hashes)."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes end to end, and where each begins and the last ends."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[ends[0] : ends[-1]], ends - ends[0]


def slices(offsets: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold at most ``most`` bytes, or one text."""
    first, count = 0, len(offsets) - 1
    while first < count:
        last = int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1
        last = min(max(last, first + 1), count)
        yield first, last
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, and where each text's words begin and end."""
    is_word = _IS_WORD[data]
    begins = is_word.copy()
    begins[1:] &= ~is_word[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = is_word[edges]
    starts = np.flatnonzero(begins)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), bounds
    lengths = np.diff(np.append(starts, len(data)))
    powers = np.cumprod(np.full(int(lengths.max()), _BASE, np.uint64))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    codes = _BYTE_CODES[data[starts[0] :]] * powers[place]
    return mix(np.add.reduceat(codes, starts - starts[0])), bounds


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each text's distinct ``width``-word shingles as sorted 64-bit hashes.

    A text with fewer words has its whole word sequence as its one shingle;
    a text without words has none.
    """
    data, offsets = text_bytes(texts)
    for first, last in slices(offsets):
        part = offsets[first : last + 1] - offsets[first]
        hashes, bounds = word_hashes(data[offsets[first] : offsets[last]], part)
        rolled = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
        for k in range(width):
            rolled += hashes[k : k + len(rolled)] * _MULTIPLIERS[k]
        rolled = mix(rolled)
        for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
            if end - begin >= width:
                yield np.unique(rolled[begin : end - width + 1])
            elif end > begin:
                few = hashes[begin:end] * _MULTIPLIERS[: end - begin]
                yield mix(few.sum(dtype=np.uint64, keepdims=True) + np.uint64(end - begin))
            else:
                yield np.zeros(0, np.uint64)
