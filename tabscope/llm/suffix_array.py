"""Two-stage suffix sorting of a byte string, to a limited depth."""

from __future__ import annotations

import numpy as np


def two_stage_suffix_array(data: bytes, depth: int) -> list[int]:
    """Suffix starts in the order of their first ``depth`` bytes.

    Only suffixes smaller than their successor are sorted directly. Every other
    suffix follows by one scan over the growing array: as soon as a suffix has its
    place, the one that starts a byte earlier takes the next free place in the
    bucket of its first byte. Among suffixes that agree to the depth any order may result.
    """
    if not data:
        return []
    n, text = len(data), np.frombuffer(data, np.uint8).astype(np.int16)
    step = np.append(np.sign(text[1:] - text[:-1]), -1)  # the last suffix exceeds the empty one
    decides = np.where(step != 0, np.arange(n), n - 1)
    smaller = step[np.minimum.accumulate(decides[::-1])[::-1]] > 0

    counts = np.bincount(text, minlength=256)
    heads = np.concatenate([[0], np.cumsum(counts)[:-1]])
    direct = np.flatnonzero(smaller).tolist()
    direct.sort(key=lambda i: data[i:i + depth])
    order = np.full(n, -1)
    tails = heads + counts - np.bincount(text[smaller], minlength=256)
    first = text[direct]
    order[tails[first] + np.arange(len(direct)) - np.searchsorted(first, first)] = direct

    order, free, induced = order.tolist(), heads.tolist(), (~smaller).tolist()
    order[free[data[-1]]] = n - 1
    free[data[-1]] += 1
    for at in range(n):
        before = order[at] - 1
        if before >= 0 and induced[before]:
            byte = data[before]
            order[free[byte]] = before
            free[byte] += 1
    return order
