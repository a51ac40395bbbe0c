"""Token counts that follow edits without encoding the whole text again.

A text is cut at white space into leaves, which encode independently. A
segment tree over the leaves holds the sums of their tokens and characters. An
edit encodes only the leaves it touches and one neighbour on each side, and
corrects the sums above them.
"""

import pandas as pd
from pyspark.sql import DataFrame

from busclock.llm.bpe import WordBpe, load

# Characters of a leaf, up to the next white space.
LEAF = 128


class CountTree:
    """Tokens and characters of one text: leaves from ``size`` on, each node the sum of its two children."""

    def __init__(self, text: str, codec: WordBpe):
        leaves, at = [], 0
        while at < len(text):
            end = min(at + LEAF, len(text))
            while end < len(text) and not text[end].isspace():
                end += 1
            leaves.append(text[at:end])
            at = end
        self.codec, self.text = codec, text
        self.size = max(1, len(leaves))
        self.tokens = [0] * self.size + ([self.count(x) for x in leaves] or [0])
        self.chars = [0] * self.size + ([len(x) for x in leaves] or [0])
        for i in range(self.size - 1, 0, -1):
            self.add_up(i)
        self.encoded = 0

    def count(self, text: str) -> int:
        return len(self.codec.encode(text))

    def add_up(self, i: int):
        self.tokens[i] = self.tokens[2 * i] + self.tokens[2 * i + 1]
        self.chars[i] = self.chars[2 * i] + self.chars[2 * i + 1]

    @property
    def total(self) -> int:
        return sum(self.tokens[1:2]) if self.size > 1 else self.tokens[1]

    def before(self, leaf: int) -> int:
        """Characters before a leaf, from the sums of O(log n) subtrees."""
        total, lo, hi = 0, self.size, self.size + leaf
        while lo < hi:
            if lo & 1:
                total, lo = total + self.chars[lo], lo + 1
            if hi & 1:
                hi -= 1
                total += self.chars[hi]
            lo, hi = lo // 2, hi // 2
        return total

    def leaf_at(self, place: int) -> int:
        """The last leaf that starts at or before a character."""
        lo, hi = 0, self.size - 1
        while lo < hi:
            mid = (lo + hi + 1) // 2
            lo, hi = (mid, hi) if self.before(mid) <= place else (lo, mid - 1)
        return lo

    def edit(self, start: int, length: int, new: str):
        """Replace ``length`` characters from ``start`` (both cut to the text) by ``new``."""
        start = max(0, min(start, len(self.text)))
        length = max(0, min(length, len(self.text) - start))
        first, last = self.leaf_at(max(0, start - 1)), self.leaf_at(start + length)
        # Empty leaves left by earlier edits hold no boundary: go on to the next one with text.
        while first > 0 and not self.chars[self.size + first]:
            first -= 1
        first = max(0, first - 1)
        last = min(self.size - 1, last + 1)
        begin, end = self.before(first), self.before(last) + self.chars[self.size + last]
        region = self.text[begin:start] + new + self.text[start + length:end]
        self.text = self.text[:start] + new + self.text[start + length:]
        self.encoded += len(region)
        # The region becomes the first touched leaf; the others stay as empty ones.
        changed = range(self.size + first, self.size + last + 1)
        for i in changed:
            self.tokens[i] = self.chars[i] = 0
        self.tokens[self.size + first], self.chars[self.size + first] = self.count(region), len(region)
        above = {i // 2 for i in changed}
        while above - {0}:
            for i in sorted(above - {0}, reverse=True):
                self.add_up(i)
            above = {i // 2 for i in above}


def count_edited(df: DataFrame, tokenizer: str, key: str, text: str = "text", edits: str = "edits") -> DataFrame:
    """Per row: ``key``, ``n_tokens``, and after its edits ``edited_tokens`` and ``encoded_chars``, the characters encoded again.

    ``edits`` is an array of ``struct<start, length, new>``, applied in order;
    positions outside the text are cut to it. A null text is empty; null edits
    change nothing.
    """
    def count(batches):
        codec = load(tokenizer)
        for batch in batches:
            rows = []
            for value, changes in zip(batch[text], batch[edits]):
                tree = CountTree(value or "", codec)
                before = tree.total
                for e in changes if changes is not None else ():
                    if e is not None:
                        tree.edit(int(e["start"] or 0), int(e["length"] or 0), e["new"] or "")
                rows.append((before, tree.total, tree.encoded))
            out = pd.DataFrame(rows, columns=["n_tokens", "edited_tokens", "encoded_chars"])
            out.insert(0, key, batch[key].array)
            yield out
    return df.select(key, text, edits).mapInPandas(
        count, f"`{key}` {df.schema[key].dataType.simpleString()}, n_tokens bigint, edited_tokens bigint, encoded_chars bigint")
