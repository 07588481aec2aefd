"""Token shards: exact round trips through the files, and the key index."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from objtable.llm.token_shards import KeyIndex, document_tokens, read_documents, token_shards, token_summary


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def expected(rows, tokenizer_file):
    tokenizer, start, out = Tokenizer.from_file(tokenizer_file), 0, []
    for i, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        out.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()), ids))
        start += len(ids)
    return out


def test_index_finds_every_key_and_rejects_others():
    keys = np.unique(np.random.default_rng(1).integers(-2**62, 2**62, 5000))
    index = KeyIndex(*KeyIndex.build(keys, np.arange(len(keys))))
    assert (index.rows(keys) == np.arange(len(keys))).all()
    assert len(index.slots) == len(keys)
    assert (index.rows(keys + 1) == -1).mean() > 0.999
    assert len(KeyIndex(*KeyIndex.build(keys[:0], keys[:0])).rows(keys[:0])) == 0


def test_round_trip_with_odd_rows(spark, tokenizer_file):
    rows = [(None, "no key"), (-5, "It's 3 o'clock,\tisn't IT?"), (0, None), (1, ""), (2, "ÉCOLE école İstanbul ΣΑΣ x　y \x1c z"),
            (3, "a <|endoftext|> b<|STARTOFTEXT|>"), (4, "long word " + "ab" * 5000), (7, "same"), (7, "same"), (2**40, "far 漢字 🙂")]
    docs = spark.createDataFrame([(t, i, "x") for i, t in rows], "text string, doc_id long, ids string").repartition(4)
    shards = token_shards(spark, docs, tokenizer_file)
    want = expected(rows, tokenizer_file)
    got = sorted((tuple(r) for r in token_summary(shards).collect()), key=lambda r: r[1])
    assert got == [r[:4] for r in want]
    found = sorted((r.doc_id, r.ids) for r in read_documents(shards, [7, 2, 2**40, 99]).collect())
    assert found == sorted((i, ids) for i, _, _, _, ids in want if i in (7, 2, 2**40))


def test_empty_table(spark, tokenizer_file):
    assert token_summary(token_shards(spark, spark.createDataFrame([], "doc_id long, text string"), tokenizer_file)).count() == 0


def test_stored_documents(spark, small, tokenizer_file):
    rows = sorted((r.doc_id, r.text) for r in spark.read.parquet(f"{small}/documents.parquet").collect())
    got = sorted(tuple(r) for r in document_tokens(spark, small).collect())
    assert got == [r[:4] for r in expected(rows, tokenizer_file)]
