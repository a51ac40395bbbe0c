"""A tree written as balanced parentheses, with minima over blocks to find its subtrees."""

import numpy as np


class Parentheses:
    """``bits`` holds a 1 where a node opens and a 0 where it closes, in depth-first order.

    The excess at a place is how many nodes are open after it. Its least value
    is kept for blocks of 1, 2, 4, ... places, so that a search skips whole
    blocks in which a node cannot close. All methods take many nodes at once.
    """

    def __init__(self, bits: np.ndarray):
        self.bits = bits.astype(bool)
        excess = np.cumsum(np.where(self.bits, 1, -1))
        self.places = 1 << max(0, len(excess) - 1).bit_length()
        # Block b is made of blocks 2b and 2b + 1; the single places start at block ``places``.
        self.least = np.full(2 * self.places, len(excess) + 1, dtype=np.int64)
        self.least[self.places:self.places + len(excess)] = excess
        below = self.places
        while below > 1:
            self.least[below // 2:below] = np.minimum(self.least[below:2 * below:2], self.least[below + 1:2 * below:2])
            below //= 2
        self.opens = np.flatnonzero(self.bits)
        leaf = self.bits & ~np.append(self.bits[1:], True)
        self.leaf_rank = np.concatenate([[0], np.cumsum(leaf)])

    def find_close(self, places: np.ndarray) -> np.ndarray:
        """Where the nodes that open at ``places`` close: the next place with less excess."""
        target = self.least[self.places + places] - 1
        block = self.places + places + 1
        left = np.arange(len(places))
        while len(left):
            # The largest block that starts here: a block is a left half as long as its number is even.
            here = block[left]
            here >>= np.log2(here & -here).astype(np.int64)
            found = self.least[here] <= target[left]
            block[left] = np.where(found, here, here + 1)
            left = left[~found]
        left = np.flatnonzero(block < self.places)
        while len(left):
            half = 2 * block[left]
            half += self.least[half] > target[left]
            block[left] = half
            left = left[half < self.places]
        return block - self.places

    def leaves(self, opens: np.ndarray, closes: np.ndarray) -> np.ndarray:
        """Leaves in the subtrees between those places."""
        return self.leaf_rank[closes] - self.leaf_rank[opens]
