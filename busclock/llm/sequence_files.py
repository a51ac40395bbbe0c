"""Token ids packed into equal-length sequences, in Arrow files that are read in place.

A table of texts becomes a folder of Arrow files. Each file continues the one
before it in the order of the documents' keys, and each row is one training
sequence: ``tokens`` and ``mask`` are lists of a fixed size, so row ``i`` lies at
a known place and is handed out without copying. ``documents`` lists the
documents that begin in a row, with the place of their first token in the file.
"""

import json
import os
import re
import uuid
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from busclock.llm.tables import read_corpus, stored
from busclock.sources.tables import workspace

TOKENIZER_FILE = "byte_bpe_50k.json"
# Rows of a file's record batches; all but a file's last batch are full.
BATCH_ROWS = 512
# Bytes of text that one file is planned for.
FILE_BYTES = 256 << 20
# Runs of text whose ids a Python process remembers before it starts afresh.
MEMORY = 1_000_000
# Characters that are encoded at a time.
STEP = 1 << 20
_ENCODERS = {}
# White space by the Unicode property White_Space, which tokenizers go by.
BLANK = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


class Numbered(dict):
    """Numbers its keys in the order in which they are first looked up, and lists the ``new`` ones."""

    def __init__(self):
        self.new = []

    def __missing__(self, key) -> int:
        self.new.append(key)
        self[key] = number = len(self)
        return number


class Encoder:
    """Encodes texts with a ``tokenizers`` file, each distinct run of text only once.

    A byte-level tokenizer always cuts where white space follows another
    character, so the runs between such places encode independently and their
    ids are remembered. Texts of any other kind of tokenizer are encoded whole.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        spec = json.loads(self.tokenizer.to_str())
        cut = spec["pre_tokenizer"] or {}
        by_run = (cut.get("type") == "ByteLevel" and cut["use_regex"] and not cut["add_prefix_space"] and not spec["normalizer"]
                  and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(f"[{BLANK}]", t["content"]) for t in spec["added_tokens"]))
        self.runs = re.compile(f"[{BLANK}]*[^{BLANK}]+|[{BLANK}]+" if by_run else r"(?s:.+)")
        self.forget()

    def forget(self):
        self.codes = Numbered()
        self.ids, self.starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def encode(self, texts: list) -> tuple:
        """Ids of all texts after one another, and how many each text has."""
        if len(self.codes) > MEMORY:
            self.forget()
        self.codes.new = []
        runs = [self.runs.findall(t) for t in texts]
        codes = np.fromiter(map(self.codes.__getitem__, chain.from_iterable(runs)), np.int64)
        found = [e.ids for e in self.tokenizer.encode_batch_fast(self.codes.new, add_special_tokens=False)]
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum([len(f) for f in found], dtype=np.int64)])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32)])
        sizes = self.starts[codes + 1] - self.starts[codes]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        places = np.repeat(self.starts[codes] - ends[:-1], sizes) + np.arange(ends[-1])
        return self.ids[places], np.diff(ends[np.cumsum([0, *map(len, runs)])])


def load(path: str) -> Encoder:
    """The encoder of a tokenizer file, made once per Python process."""
    if path not in _ENCODERS:
        _ENCODERS[path] = Encoder(path)
    return _ENCODERS[path]


def steps(keys: list, texts: list):
    """The batch in parts of about ``STEP`` characters."""
    first = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= STEP or i + 1 == len(texts):
            yield keys[first:i + 1], texts[first:i + 1]
            first, size = i + 1, 0


class Packer:
    """Writes documents' ids to one Arrow file, a batch of full sequences at a time."""

    def __init__(self, sink, length: int, ids: pa.DataType, key: pa.DataType):
        self.length, self.ids_type = length, ids
        self.begins = pa.struct([("key", key), ("at", pa.int64())])
        self.writer = pa.ipc.new_file(sink, pa.schema([("tokens", pa.list_(ids, length)), ("mask", pa.list_(pa.bool_(), length)),
                                                       ("documents", pa.list_(self.begins))]))
        self.ids = np.zeros(0, np.uint32)
        self.keys, self.starts = [], np.zeros(0, np.int64)
        self.written = self.total = 0

    def add(self, keys: list, ids: np.ndarray, counts: np.ndarray):
        """Append documents: their keys, all their ids, and how many each has (at least one)."""
        self.keys += keys
        self.starts = np.concatenate([self.starts, self.total + np.cumsum(counts) - counts])
        self.ids = np.concatenate([self.ids, ids])
        self.total += len(ids)
        full = BATCH_ROWS * self.length
        for _ in range(len(self.ids) // full):
            self.write(full)

    def write(self, size: int):
        """Write the next ``size`` ids; zeros that the mask leaves out fill up the last sequence."""
        rows = -(-size // self.length)
        tokens = np.zeros(rows * self.length, self.ids_type.to_pandas_dtype())
        tokens[:size] = self.ids[:size]
        splits = self.starts.searchsorted(self.written + np.minimum(self.length * np.arange(rows + 1), size))
        here = int(splits[-1])
        begins = pa.StructArray.from_arrays([pa.array(self.keys[:here], self.begins.field("key").type), pa.array(self.starts[:here])],
                                            fields=list(self.begins))
        self.writer.write_batch(pa.record_batch(
            [pa.FixedSizeListArray.from_arrays(pa.array(tokens), self.length),
             pa.FixedSizeListArray.from_arrays(pa.array(np.arange(len(tokens)) < size), self.length),
             pa.ListArray.from_arrays(pa.array(splits, pa.int32()), begins)], ["tokens", "mask", "documents"]))
        self.ids, self.keys, self.starts = self.ids[size:], self.keys[here:], self.starts[here:]
        self.written += size

    def close(self):
        if len(self.ids):
            self.write(len(self.ids))
        self.writer.close()


class SequenceFile:
    """Random access to the sequences of one file, which is mapped into memory rather than read."""

    def __init__(self, path: str):
        self.reader = pa.ipc.open_file(pa.memory_map(path))
        self.last = self.reader.num_record_batches - 1

    def __len__(self) -> int:
        return self.last * BATCH_ROWS + self.reader.get_batch(self.last).num_rows

    def __getitem__(self, row: int) -> tuple:
        """Token ids (a NumPy view) and mask (an Arrow slice) of one sequence, neither copied."""
        if not 0 <= row < len(self):
            raise IndexError(row)
        batch = self.reader.get_batch(row // BATCH_ROWS)
        tokens, mask = (batch.column(name)[row % BATCH_ROWS].values for name in ("tokens", "mask"))
        return tokens.to_numpy(), mask


def _located(folder: str) -> tuple:
    """File system and path of a folder given as a URI or a local path."""
    return FileSystem.from_uri(re.sub("^file:/+", "file:///", folder) if ":/" in folder else os.path.abspath(folder))


def write_sequences(df: DataFrame, key: str, text: str, tokenizer: str, folder: str, length: int = 2048,
                    end_id: int = 0) -> DataFrame:
    """Encode ``text``, close each document with ``end_id`` and write all ids in ascending ``key``.

    Returns the list of files: ``number`` (their order), ``file``, ``n_tokens``
    and ``start``, the ids in all files before. A file that a lost or repeated
    task left behind is not on the list. ``folder`` must be shared by all
    executors. Null texts are empty; null keys come first; rows that share a
    key are ordered by a hash of their text. Ids take two bytes where the
    vocabulary allows, else four. An empty table gives an empty list.
    """
    spark = df.sparkSession
    rows = df.select(F.col(key).alias("_key"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    size = rows.agg(F.sum(F.octet_length("_text"))).first()[0] or 0
    files = max(2 * spark.sparkContext.defaultParallelism, size // FILE_BYTES + 1)
    # The row number tells repeated rows apart, so that many copies of one row can go to several files.
    order = [F.col("_key").asc_nulls_first(), F.xxhash64("_text"), F.col("_row")]
    ranged = (rows.withColumn("_row", F.monotonically_increasing_id()).repartitionByRange(files, *order)
              .sortWithinPartitions(*order).drop("_row"))

    def write(batches):
        packer = None
        for batch in batches:
            if packer is None:
                encoder = load(tokenizer)
                ids_type = pa.uint16() if max(end_id + 1, encoder.tokenizer.get_vocab_size()) <= 1 << 16 else pa.uint32()
                number = TaskContext.get().partitionId()
                files, base = _located(folder)
                files.create_dir(base)
                name = f"{number:06d}-{uuid.uuid4().hex}.arrow"
                sink = files.open_output_stream(f"{base}/{name}")
                packer = Packer(sink, length, ids_type, batch.schema.field("_key").type)
            for keys, texts in steps(batch.column("_key").to_pylist(), batch.column("_text").to_pylist()):
                ids, counts = encoder.encode(texts)
                packer.add(keys, np.insert(ids, np.cumsum(counts), end_id), counts + 1)
        if packer is not None:
            packer.close()
            sink.close()
            yield pa.record_batch([pa.array([number], pa.int32()), pa.array([f"{folder}/{name}"]), pa.array([packer.total])],
                                  ["number", "file", "n_tokens"])

    written = stored(ranged.mapInArrow(write, "number int, file string, n_tokens bigint"), "sequence-files")
    before = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    return written.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def _documents(reader):
    """Per batch of a file: keys, first places and ids of the documents that end in it."""
    key = at = None
    parts = []
    for i in range(reader.num_record_batches):
        batch = reader.get_batch(i)
        ids = batch.column("tokens").flatten().to_numpy()[:batch.column("mask").flatten().true_count]
        begins = batch.column("documents").flatten()
        done = []
        first = i * BATCH_ROWS * batch.schema.field("tokens").type.list_size
        starts = begins.field("at").to_numpy()
        for new, start, cut in zip(begins.field("key").to_pylist(), starts.tolist(), (starts - first).tolist()):
            parts.append(ids[:cut] if at is None or at < first else ids[at - first:cut])
            if at is not None:
                done.append((key, at, parts))
            key, at, parts = new, start, []
        parts.append(ids[max(at - first, 0):])
        yield done
    yield [(key, at, parts)]


def read_documents(files: DataFrame, key: str, key_type: str) -> DataFrame:
    """Documents read back from the listed files: ``key``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before; ``ids`` holds the ids,
    closing one included, as little-endian unsigned 32-bit integers.
    """
    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                system, path = _located(row["file"])
                with pa.ipc.open_file(system.open_input_file(path)) as reader:
                    kind = reader.schema.field("documents").type.value_type.field("key").type
                    for done in _documents(reader):
                        ids = [np.concatenate(parts).astype("<u4") for _, _, parts in done]
                        yield pa.record_batch(
                            [pa.array([d[0] for d in done], kind), pa.array([row["start"] + d[1] for d in done], pa.int64()),
                             pa.array([len(x) for x in ids], pa.int64()), pa.array([x.tobytes() for x in ids], pa.binary())],
                            [key, "start", "n_tokens", "ids"])

    # One task per file: the list is short, its files are not.
    dealt = files.repartitionByRange(max(1, files.count()), "number").select("file", "start")
    return dealt.mapInArrow(read, f"`{key}` {key_type}, start bigint, n_tokens bigint, ids binary")


def pack_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequence files and read back: place, length and checksum of each one's ids."""
    folder = f"{workspace(spark)}/busclock/corpus/sequences-{uuid.uuid4().hex}"
    docs = read_corpus(spark, data_dir, "documents")
    files = write_sequences(docs, "doc_id", "text", os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), folder)
    return read_documents(files, "doc_id", docs.schema["doc_id"].dataType.simpleString()).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
