"""A compact index from a token's number to where it ends in its text.

The offsets of a text's token boundaries grow almost in a straight line. The
index keeps a few line segments that miss no boundary by more than ``BOUND``
characters, and one byte per boundary with what the line misses, so that any
boundary is found exactly from its number without cutting the text again.
"""

import struct

import numpy as np

# A residual and its rounding fit into one signed byte.
BOUND = 126
# Characters that are looked at together, and boundaries that one segment covers at most.
PIECE = 1 << 20
REACH = 1 << 12
HEADER = struct.Struct("<qq")


def boundaries(text: str) -> np.ndarray:
    """Offset 0 and the end of each token, in code points.

    A token is a word with the white space before it; white space at the end of
    the text is a token of its own. White space is U+0009 to U+000D and U+0020.
    """
    ends = [np.zeros(1, dtype=np.int64)]
    for start in range(0, len(text), PIECE):
        # One character more tells whether a word goes on in the next piece.
        piece = text[start:start + PIECE + 1]
        codes = (np.frombuffer(piece.encode("ascii"), dtype=np.uint8) if piece.isascii()
                 else np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), dtype=np.uint32))
        blank = (codes == 32) | ((codes >= 9) & (codes <= 13))
        if start + PIECE >= len(text):
            blank = np.append(blank, True)
        ends.append(np.flatnonzero(~blank[:-1] & blank[1:]) + (start + 1))
    ends = np.concatenate(ends)
    return ends if ends[-1] == len(text) else np.append(ends, len(text))


def fit(offsets: np.ndarray) -> bytes:
    """The index of ascending ``offsets``: line segments and residuals, as bytes.

    A segment starts at a boundary and grows while one slope passes within
    ``BOUND`` of every boundary since.
    """
    firsts, slopes, residuals = [], [], np.zeros(len(offsets), dtype=np.int8)
    at = 0
    while at < len(offsets):
        rise = offsets[at + 1:at + REACH] - offsets[at]
        steps = np.arange(1, len(rise) + 1)
        low = np.maximum.accumulate((rise - BOUND) / steps)
        high = np.minimum.accumulate((rise + BOUND) / steps)
        apart = low > high
        covered = int(apart.argmax()) if apart.any() else len(rise)
        slope = float(low[covered - 1] + high[covered - 1]) / 2 if covered else 0.0
        residuals[at + 1:at + 1 + covered] = rise[:covered] - np.rint(slope * steps[:covered]).astype(np.int64)
        firsts.append(at)
        slopes.append(slope)
        at += covered + 1
    firsts = np.array(firsts, dtype=np.int64)
    return b"".join([HEADER.pack(len(offsets), len(firsts)), firsts.tobytes(), offsets[firsts].astype(np.int64).tobytes(),
                     np.array(slopes).tobytes(), residuals.tobytes()])


class RankIndex:
    """Reads an index made by :func:`fit`."""

    def __init__(self, data: bytes):
        self.size, n = HEADER.unpack_from(data)
        at = HEADER.size
        self.firsts = np.frombuffer(data, np.int64, n, at)
        self.offsets = np.frombuffer(data, np.int64, n, at + 8 * n)
        self.slopes = np.frombuffer(data, np.float64, n, at + 16 * n)
        self.residuals = np.frombuffer(data, np.int8, self.size, at + 24 * n)

    def offset(self, rank: int) -> int:
        """Where boundary ``rank`` lies: predicted by its segment, corrected by its residual."""
        s = int(self.firsts.searchsorted(rank, "right")) - 1
        guess = np.rint(self.slopes[s] * (rank - self.firsts[s]))
        return int(self.offsets[s]) + int(guess) + int(self.residuals[rank])
