"""Byte-pair encoding with word ends, and its decoding.

Reads the vocabulary, merges and special tokens of a ``tokenizers`` JSON file
of this kind: normalised to NFC, white space runs to one space, lower case;
cut into pieces by a pattern; each piece's bytes merged by rank. Letters that
Unicode added after version 15 may be cut differently than by that library.
"""

import hashlib
import heapq
import json
import os
import unicodedata

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busclock.llm.tables import read_corpus

TOKENIZER_FILE = "word_bpe_49k.json"
# Pieces whose ids a task remembers before it starts afresh.
MEMORY = 400_000
# Rows whose ids or decoded texts a task holds before it passes them on.
PORTION = 500
_CODECS = {}


def byte_symbols() -> list:
    """The printable character that stands for each byte: itself where printable, else the next from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


class WordBpe:
    """Encoder and decoder over one tokenizer file."""

    def __init__(self, spec: dict):
        model = spec["model"]
        self.vocab = model["vocab"]
        self.end = model["end_of_word_suffix"] or ""
        self.ranks = {tuple(m if isinstance(m, list) else m.split(" ")): i for i, m in enumerate(model["merges"])}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = {i: t for t, i in [*self.vocab.items(), *self.special.items()]}
        cuts = [p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"]
        self.pieces = regex.compile(cuts[0]["pattern"]["Regex"])
        self.specials = regex.compile("|".join(regex.escape(t) for t in sorted(self.special, key=len, reverse=True)) or r"(?!)")
        self.symbols = byte_symbols()
        self.known = {}

    def merge(self, piece: str) -> list:
        """Token ids of one piece.

        The symbols form a doubly linked list, and a heap holds the neighbours
        that can merge, lowest rank first and leftmost among equals. A merge
        changes its neighbours' pairs; entries that no longer describe the list
        are skipped when they surface.
        """
        symbols = [self.symbols[b] for b in piece.encode("utf-8", "surrogatepass")]
        symbols[-1] += self.end
        n = len(symbols)
        before, after = list(range(-1, n - 1)), [*range(1, n), -1]
        heap = [(self.ranks[pair], i, *pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in self.ranks]
        heapq.heapify(heap)
        while heap:
            _, i, left, right = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != left or j < 0 or symbols[j] != right:
                continue
            symbols[i], symbols[j] = left + right, None
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0 and (rank := self.ranks.get((symbols[a], symbols[b]))) is not None:
                    heapq.heappush(heap, (rank, a, symbols[a], symbols[b]))
        return [self.vocab[s] for s in symbols if s is not None and s in self.vocab]

    def remembered(self, piece: str, make):
        """``make(ids)`` of a piece, kept for its next occurrence."""
        if (found := self.known.get(piece)) is None:
            if len(self.known) >= MEMORY:
                self.known.clear()
            found = self.known[piece] = make(self.merge(piece))
        return found

    def split(self, text: str) -> list:
        """Pieces of a text in order: strings to merge, or the integer id of a special token."""
        out, at = [], 0
        for m in self.specials.finditer(text):
            out += self.pieces.findall(self.normal(text[at:m.start()]))
            out.append(self.special[m.group()])
            at = m.end()
        return out + self.pieces.findall(self.normal(text[at:] if at else text))

    @staticmethod
    def normal(text: str) -> str:
        """NFC and lower case, letter by letter: a final sigma is lowered like any other."""
        text = unicodedata.normalize("NFC", text)
        return (text.replace("Σ", "σ") if "Σ" in text else text).lower()

    def encode(self, text: str) -> list:
        """Token ids of a whole text; an empty text has none."""
        ids = []
        for piece in self.split(text):
            ids += [piece] if isinstance(piece, int) else self.remembered(piece, tuple)
        return ids

    def decode(self, ids: list) -> str:
        """The tokens' vocabulary strings, joined by one space as the file names no decoder."""
        return " ".join(self.names[i] for i in ids if i in self.names)


def load(path: str) -> WordBpe:
    """The codec of a tokenizer file, read once per Python process."""
    if path not in _CODECS:
        with open(path, encoding="utf-8") as f:
            _CODECS[path] = WordBpe(json.load(f))
    return _CODECS[path]


def default_tokenizer() -> str:
    """The tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _portions(batches):
    """The rows of all batches, a few at a time."""
    for batch in batches:
        for at in range(0, len(batch), PORTION):
            yield batch[at:at + PORTION]


def encode_column(df: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Add ``ids``, the token ids of ``text`` (null: empty), as ``array<int>``."""
    def encode(batches):
        codec = load(tokenizer)
        for rows in _portions(batches):
            yield rows.assign(ids=[codec.encode(t or "") for t in rows[text]])
    return df.drop("ids").mapInPandas(encode, df.drop("ids").withColumn("ids", F.array().cast("array<int>")).schema)


def decode_column(df: DataFrame, tokenizer: str, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the text that the token ids stand for (null ids: empty)."""
    def decode(batches):
        codec = load(tokenizer)
        for rows in _portions(batches):
            yield rows.assign(decoded=[codec.decode([] if i is None else i.tolist()) for i in rows[ids]])
    return df.drop("decoded").mapInPandas(decode, df.drop("decoded").withColumn("decoded", F.lit("")).schema)


def round_trip_digests(df: DataFrame, tokenizer: str, key: str, text: str = "text") -> DataFrame:
    """Per row: ``key``, number of tokens, and SHA-256 of the ids and of the decoded text.

    Encodes and decodes in one pass over the texts, so that neither the ids nor
    the decoded texts leave the task. A null text is empty.
    """
    def digests(batches):
        codec = load(tokenizer)
        # A piece's ids as text, its tokens as text, and how many they are.
        both = lambda ids: (" ".join(map(str, ids)), codec.decode(ids), len(ids))
        special = {i: both([i]) for i in codec.special.values()}
        codec.known = {}
        for batch in batches:
            rows = []
            for t in batch[text]:
                parts = [special[p] if isinstance(p, int) else codec.remembered(p, both) for p in codec.split(t or "")]
                parts = [p for p in parts if p[2]]
                rows.append((sum(p[2] for p in parts), hashlib.sha256(" ".join([p[0] for p in parts]).encode()).hexdigest(),
                             hashlib.sha256(" ".join([p[1] for p in parts]).encode()).hexdigest()))
            out = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            out.insert(0, key, batch[key].array)
            yield out
        codec.known = {}
    kind = df.schema[key].dataType.simpleString()
    return df.select(key, text).mapInPandas(digests, f"`{key}` {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def encode_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded: token count and digests of both."""
    return round_trip_digests(read_corpus(spark, data_dir, "documents"), default_tokenizer(), "doc_id")
