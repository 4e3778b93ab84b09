"""Words and shingles of many texts at once, as NumPy arrays over Arrow buffers.

A text column arrives in a task as one buffer of UTF-8 bytes.  These helpers
find and hash its words without making a Python string per word.  Words are
the runs of characters other than space and the controls U+0009 to U+000D.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are worked on in slices of about this many bytes, whose arrays fit in a processor's cache; a longer text is a slice of its own.
SLICE_BYTES = 1 << 17
#: Powers of the hash base are kept for texts of up to four times this many bytes.
_POWERS = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {True: np.ones(1, np.uint64), False: np.ones(1, np.uint64)}


def _power(n: int, inverse: bool = False) -> np.ndarray:
    """Powers 0 to n-1 of the hash base, or of its inverse, modulo 2**64."""
    have = _powers[inverse]
    if len(have) < n:
        have = np.full(max(n, _POWERS), _INVERSE if inverse else _BASE, np.uint64)
        have[0] = 1
        have = np.multiply.accumulate(have)
        if len(have) <= 4 * _POWERS:
            _powers[inverse] = have
    return have[:n]


def mix(h: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = h + np.uint64((seed * 0xD1B54A32D192ED03 + 0x9E3779B97F4A7C15) % (1 << 64))
    h ^= h >> np.uint64(30)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def lower(data: np.ndarray) -> np.ndarray:
    """The bytes with ASCII capitals in lower case."""
    return _LOWER[data]


def slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into slices: first row, UTF-8 bytes, and where each text starts and ends in them.

    A null counts as an empty text.
    """
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def _sums(data: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power(len(data)), out=sums[1:])
    return sums


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, from one running sum over all of them."""
    sums = _sums(data)
    value = (sums[ends] - sums[starts]) * _power(len(data) + 1, True)[starts]
    lengths = ends - starts
    return mix(value ^ mix(np.arange(lengths.max(initial=0) + 1, dtype=np.uint64), 1)[lengths])


def words(data: np.ndarray, bounds: np.ndarray, apart: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the index of each text's first word (one more entry than texts).

    ``apart`` says for each byte value whether it stands between words.
    """
    inside = ~apart[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, bounds)


def windows(hashes: np.ndarray, firsts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``size`` items within a text; a shorter text is one run, an empty text none.

    Returns the hashes and the index of each text's first run.
    """
    counts = np.diff(firsts)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(bounds[-1]) + np.repeat(firsts[:-1] - bounds[:-1], runs)
    end = np.repeat(firsts[1:], runs)
    total = np.zeros(len(at), np.uint64)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    for k in range(size):
        total += np.where(at + k < end, padded[at + k] | np.uint64(1), np.uint64(0)) * np.uint64(pow(_BASE, 2 * k + 1, 1 << 64))
        total = mix(total, k)
    return total, bounds


def distinct(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's hashes sorted and without repeats, and the index of each text's first."""
    hashes = hashes.copy()
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        hashes[a:b].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[bounds[:-1][np.diff(bounds) > 0]] = True
    kept = np.concatenate([[0], np.cumsum(new)])
    return hashes[new], kept[bounds]


def word_shingles(data: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The set of word shingles of each text, ASCII letters in lower case."""
    data = lower(data)
    starts, ends, firsts = words(data, bounds)
    return distinct(*windows(hash_spans(data, starts, ends), firsts, size))


def char_shingles(data: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The set of shingles of ``size`` characters of each text, ASCII letters in lower case."""
    data = lower(data)
    starts = np.flatnonzero((data & 0xC0) != 0x80)
    firsts = np.searchsorted(starts, bounds)
    counts = np.diff(firsts)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    cuts = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(cuts[-1]) + np.repeat(firsts[:-1] - cuts[:-1], runs)
    starts = np.concatenate([starts, np.full(size, len(data))])
    ends = np.minimum(starts[at + size], np.repeat(bounds[1:], runs))
    return distinct(hash_spans(data, starts[at], ends), cuts)
