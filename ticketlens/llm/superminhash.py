"""SuperMinHash signatures of many sets at once.

Every element visits the signature's slots in its own random order. Its value at the j-th
slot it visits is j plus a random fraction, so the values of one element differ in their whole
part: they are correlated, and signatures vary less than with independent hash functions. A
set is finished as soon as every slot holds a value below the next j, since later visits could
only bring larger ones.
"""

from __future__ import annotations

import numpy as np

from ticketlens.llm.words import mix

_FRACTION = float(1 << 32)


def signatures(values: np.ndarray, bounds: np.ndarray, slots: int) -> np.ndarray:
    """One row of ``slots`` numbers for each set; equal slots estimate the Jaccard similarity.

    ``values`` holds the distinct 64-bit elements of all sets, ``bounds`` where each set starts
    and ends. An empty set has infinity in every slot.
    """
    sets = len(bounds) - 1
    best = np.full(sets * slots, np.inf)
    owner = np.repeat(np.arange(sets), np.diff(bounds))
    order = None
    for j in range(slots):
        if not len(values):
            break
        random = mix(values + np.uint64(0x632BE59BD9B4E019 * (j + 1) & (1 << 64) - 1))
        pick = j + ((random & np.uint64(0xFFFFFFFF)) * np.uint64(slots - j) >> np.uint64(32)).astype(np.int64)
        if j == 0:
            slot = pick
        else:
            if order is None:  # the first visit swapped slot 0 with the picked one
                order = np.tile(np.arange(slots, dtype=np.int16), (len(values), 1))
                order[np.arange(len(values)), earlier] = 0
                order[:, 0] = earlier
            rows = np.arange(len(values))
            slot = order[rows, pick].astype(np.int64)
            order[rows, pick] = order[:, j]
        np.minimum.at(best, owner * slots + slot, j + (random >> np.uint64(32)) / _FRACTION)
        earlier = pick
        open_sets = best.reshape(sets, slots).max(axis=1) >= j + 1
        going = open_sets[owner]
        if not going.all():
            values, owner, earlier = values[going], owner[going], earlier[going]
            order = order[going] if order is not None else None
    return best.reshape(sets, slots)
