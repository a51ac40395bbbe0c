"""Sequence files against the tokenizer library, and read back in place."""

import os
import sys
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from busclock.llm import sequence_files as sf


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], sf.TOKENIZER_FILE)


# Made-up texts: all kinds of white space, controls that are none, special tokens, scripts and long runs.
ODD = ["", " ", "\n", "word", "  two  spaces  ", "a\u3000b \x1c c\x1cd !\x1c!", "tab\tand\r\nline \n\n  end\n ", "don't we'll I'M",
       "x<|endoftext|>y  <|endoftext|> z <|endoftext|>", "\u180e a\u180e \u200b b", "naïve é e\u0301 中文字 \U0001f68c\U0001f68c", "1234 5,6.7 $8",
       "a" * 5000, " " * 3000 + "b", "ab " * 4000]


def test_runs_encode_as_whole_texts_do(path):
    library = Tokenizer.from_file(path)
    # Every character of the basic plane that is white space, a control or a sign, between a letter, a sign and blanks.
    texts = ODD + [f"a{c}b!{c}! {c} {c}{c}c" for c in map(chr, [*range(0x300), *range(0x1680, 0x1681), *range(0x2000, 0x2070), 0x3000, 0xFEFF])]
    ids, counts = sf.Encoder(path).encode(texts)
    want = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert counts.tolist() == [len(w) for w in want]
    assert ids.tolist() == [i for w in want for i in w]


@pytest.mark.parametrize("length,batch_rows", [(4, 2), (7, 3), (2048, 512)])
def test_files_hold_all_documents_in_order(spark, path, tmp_path, monkeypatch, length, batch_rows):
    monkeypatch.setattr(sf, "BATCH_ROWS", batch_rows)
    # Tasks run in other processes: send them this module as it stands here.
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[sf.__name__])
    try:
        rows = [(i * 3 % 101, (ODD[i % len(ODD)][:40] or None)) for i in range(101)] + [(None, "a null key"), (7, "twice"), (7, "twice")]
        df = spark.createDataFrame(rows, "id int, text string").repartition(5)
        files = sf.write_sequences(df, "id", "text", path, str(tmp_path / "out"), length, end_id=9)
        got = sorted(sf.read_documents(files, "id", "int").collect(), key=lambda r: r.start)
    finally:
        cloudpickle.unregister_pickle_by_value(sys.modules[sf.__name__])
    library, at = Tokenizer.from_file(path), 0
    assert [r.id for r in got] == sorted((r[0] for r in rows), key=lambda k: (k is not None, k))
    texts = {}
    for key, text in rows:
        texts.setdefault(key, []).append(library.encode(text or "", add_special_tokens=False).ids + [9])
    for r in got:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        texts[r.id].remove(ids)
        assert r.start == at and r.n_tokens == len(ids)
        at += len(ids)
    assert not any(texts.values())
    # Every sequence, read in place, continues the one before; only a file's last one is padded.
    whole = np.concatenate([np.frombuffer(r.ids, "<u4") for r in got])
    for f in files.collect():
        mapped, seen = sf.SequenceFile(f.file), f.start
        for i in range(len(mapped)):
            tokens, mask = mapped[i]
            real = sum(mask.to_pylist())
            assert len(tokens) == length and not tokens.flags.owndata and (real == length or i == len(mapped) - 1)
            assert tokens[:real].tolist() == whole[seen:seen + real].tolist() and not tokens[real:].any()
            seen += real
        assert seen == f.start + f.n_tokens
        with pytest.raises(IndexError):
            mapped[len(mapped)]


def test_an_empty_table_gives_no_files(spark, path, tmp_path):
    empty = spark.createDataFrame([], "id int, text string")
    files = sf.write_sequences(empty, "id", "text", path, str(tmp_path / "none"))
    assert files.count() == 0 and sf.read_documents(files, "id", "int").count() == 0


def test_query_equals_the_library(spark, sf_small, path):
    docs = sorted(spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").collect())
    library, at, want = Tokenizer.from_file(path), 0, {}
    for d in docs:
        ids = np.array(library.encode(d.text or "", add_special_tokens=False).ids + [0], "<u4")
        want[d.doc_id] = (at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in sf.pack_documents_job(spark, sf_small).collect()}
    assert got == want
