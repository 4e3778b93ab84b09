"""Fast similarity sketches: every coordinate filled, at nearly constant cost per element.

A sketch of ``size`` coordinates is filled in rounds.  In each of the first
``size`` rounds every element of the set falls into one hashed coordinate.  In
the next ``size`` rounds every element goes to the coordinate that the round
names, so that none stays empty.  A coordinate keeps the smallest pair of round
and hash.  Rounds end as soon as all coordinates are filled, which takes about
``size * log(size)`` placements however large the set is.  Two sets agree in a
coordinate with a chance equal to their Jaccard similarity, and the number of
agreements is as concentrated as with independent hash functions.
"""

from __future__ import annotations

import numpy as np

from civicframe.llm.textarrays import mix

_EMPTY = np.uint64((1 << 64) - 1)


def sketch(hashes: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """One row of ``size`` coordinates per set; an empty set has only the largest value. ``size`` is at most 127."""
    sets = len(bounds) - 1
    out = np.full(sets * size, _EMPTY)
    owner = np.repeat(np.arange(sets), np.diff(bounds))
    for turn in range(2 * size):
        if not len(hashes):
            break
        drawn = mix(hashes, turn + 1)
        if turn < size:
            place = ((drawn >> np.uint64(40)) * np.uint64(size) >> np.uint64(24)).astype(np.int64)
        else:
            place = turn - size
        at = owner * size + place
        if turn:  # coordinates filled in an earlier round stay as they are
            free = out[at] == _EMPTY
            at, drawn = at[free], drawn[free]
        np.minimum.at(out, at, mix(drawn, 0) >> np.uint64(8) | np.uint64(turn << 56))
        open_sets = (out.reshape(sets, size) == _EMPTY).any(axis=1)
        more = open_sets[owner]
        hashes, owner = hashes[more], owner[more]
    return out.reshape(sets, size)


def bands(sketches: np.ndarray, rows: int) -> np.ndarray:
    """Hash each run of ``rows`` coordinates to one key; keys of different runs differ."""
    sets, size = sketches.shape
    count = size // rows
    keys = np.broadcast_to(mix(np.arange(count, dtype=np.uint64), 7), (sets, count)).copy()
    for k in range(rows):
        keys = mix(keys ^ sketches[:, k : count * rows : rows], 3)
    return keys.view(np.int64)
