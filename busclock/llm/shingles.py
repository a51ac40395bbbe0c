"""Hashed word shingles of texts, computed with numpy inside tasks."""

import numpy as np

# White space as the word rule of this package defines it.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15
_LETTERS = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# Longer texts are hashed in steps of about this many bytes, cut at white space.
STEP = 1 << 22
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple:
    """The first ``n`` powers of an odd base modulo 2**64, and of its inverse."""
    if len(_powers[0]) < n:
        size = max(n, 2 * len(_powers[0]), 1 << 16)
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread each hash over all 64 bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running hash of the bytes; differences of two entries describe the bytes between them."""
    up, _ = powers(len(data) + 1)
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LETTERS[data] * up[:len(data)], out=out[1:])
    return out


def word_hashes(text: str) -> np.ndarray:
    """Hash of each word of a text in order, with A-Z read as a-z."""
    data = text.encode("utf-8", "surrogatepass").lower()
    out, at = [], 0
    while at < len(data):
        stop = min(at + STEP, len(data))
        while stop < len(data) and not SPACE[data[stop]]:
            stop += 1
        part = np.frombuffer(data, np.uint8, stop - at, at)
        gap = np.concatenate(([True], SPACE[part], [True]))
        edges = np.flatnonzero(gap[1:] != gap[:-1])
        starts, ends = edges[::2], edges[1::2]
        run = prefix_hashes(part)
        out.append(mixed((run[ends] - run[starts]) * powers(len(part) + 1)[1][starts] + (ends - starts).astype(np.uint64)))
        at = stop
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def shingle_set(text: str, k: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``k`` words; a shorter text is one run, no words give none."""
    words = word_hashes(text or "")
    if not len(words):
        return words
    width = min(k, len(words))
    runs = np.zeros(len(words) - width + 1, np.uint64)
    for j in range(width):
        runs = runs * np.uint64(_BASE) + words[j:len(words) - width + 1 + j]
    return np.unique(mixed(runs + np.uint64(width)))
