"""Anchor positions of byte strings: places chosen by content alone.

Of all grams within a window, the one with the smallest hash is the window's
anchor (the rightmost among equals). Equal windows have equal anchors at equal
offsets, so positions can be compared through far fewer anchors.
"""

import numpy as np

from busclock.llm.shingles import mixed, powers, prefix_hashes

_PLACE = np.uint64((1 << 24) - 1)
# Windows looked at in one step; positions within a step fit the low bits of a key.
STEP = 1 << 22


def _smallest(keys: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, by doubling."""
    span = 1
    while 2 * span <= width:
        keys = np.minimum(keys[:-span], keys[span:])
        span *= 2
    return np.minimum(keys[:len(keys) - (width - span)], keys[width - span:]) if width > span else keys


def anchors(data: np.ndarray, length: int, gram: int):
    """Anchors of all windows of ``length`` bytes: arrays ``gram hash, context hash, first window, windows, anchor``.

    Each anchor serves a run of neighbouring windows. Its context is all their
    bytes and its place among them: equal contexts mean that each window of
    one run equals its counterpart of the other.
    """
    out = []
    for at in range(0, len(data) - length + 1, STEP):
        part = data[at:at + STEP + length - 1]
        run, down = prefix_hashes(part), powers(len(part) + 1)[1]
        grams = mixed((run[gram:] - run[:-gram]) * down[:len(part) - gram + 1])
        place = np.arange(len(grams), dtype=np.uint64)
        chosen = _PLACE - (_smallest((grams & ~_PLACE) | (_PLACE - place), length - gram + 1) & _PLACE)
        first = np.flatnonzero(np.concatenate(([True], chosen[1:] != chosen[:-1])))
        last = np.concatenate((first[1:], [len(chosen)]))
        anchor = chosen[first].astype(np.int64)
        end = last - 1 + length
        context = mixed((run[end] - run[first]) * down[first] + ((anchor - first) * 1024 + last - first).astype(np.uint64))
        out.append((grams[anchor], context, first + at, last - first, anchor + at))
    return [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.uint64)] * 2 + [np.zeros(0, np.int64)] * 3


def window_hashes(data: np.ndarray, length: int, first: int, count: int) -> np.ndarray:
    """Hash of each of ``count`` windows from ``first`` on."""
    part = data[first:first + count + length - 1]
    run = prefix_hashes(part)
    return mixed((run[length:] - run[:-length]) * powers(len(part) + 1)[1][:count])
