"""64-bit hashes of the words of many texts at once, straight from Arrow's buffers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at a time; the arrays made on the way take some 40 times as much.
SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(0).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]
_IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all bits."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def hash_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers 0 to n - 1 of the hash's base and of its inverse."""
    up, down = np.full(n, _BASE), np.full(n, _INVERSE)
    up[:1] = down[:1] = 1
    return np.cumprod(up), np.cumprod(down)


def _hash_words(data: np.ndarray, bounds: np.ndarray, powers: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word in ``data`` and, for each text, where its words begin and end in that list."""
    inside = ~_IS_SPACE[data]
    starts_here = inside.copy()
    starts_here[1:] &= ~inside[:-1]
    # Texts follow one another without a gap, so a new text also starts a word.
    heads = bounds[:-1][bounds[:-1] < bounds[1:]]
    starts_here[heads] = inside[heads]
    starts = np.flatnonzero(starts_here)
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(bounds), np.int64)
    ends_here = inside.copy()
    ends_here[:-1] &= ~inside[1:] | starts_here[1:]
    ends = np.flatnonzero(ends_here) + 1
    up, down = powers
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts]), np.searchsorted(starts, bounds)


def texts_as_hashes(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text of a string column the hashes of its words, in order; none for null.

    Words are what lies between ASCII white space, with A to Z read in lower
    case. Equal words have equal hashes in every process.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first, powers = 0, hash_powers(min(len(data), SLICE_BYTES))
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        last = min(last, len(texts))
        size = int(offsets[last] - offsets[first])
        if size > len(powers[0]):
            powers = hash_powers(size)
        hashes, bounds = _hash_words(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], powers)
        for at in range(last - first):
            yield hashes[bounds[at] : bounds[at + 1]]
        first = last


def shingles(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` words; of the whole sequence if it is shorter, none without words."""
    n = min(n, len(words))
    if n == 0:
        return words
    # Longer runs are joined from two halves, then by one word more where their length is odd.
    total, size = words, 1
    for odd in bin(n)[3:]:
        total = total[:-size] * np.uint64(pow(int(_BASE), size, 1 << 64)) + total[size:]
        size *= 2
        if odd == "1":
            total = total[:-1] * _BASE + words[size:]
            size += 1
    return mixed(total + np.uint64(n * pow(int(_BASE), n, 1 << 64) % (1 << 64)))


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values, sorted."""
    values = np.sort(values)
    keep = np.ones(len(values), bool)
    keep[1:] = values[1:] != values[:-1]
    return values[keep]
