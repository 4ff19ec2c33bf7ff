"""An archive gives back what the tokenizer says, by document id."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from attrition_lens.llm import token_archive as A
from attrition_lens.session import new_job_dir

# Made up for the test: marks, cases and scripts that split words in unusual ways.
TEXTS = ["", None, "One two, three.", "  two  blanks ", "a\n\nb \n c\t d", "it's 12 o'clock, isn't it?!.", "é à 漢字 🙂 x.",
         "end <|endoftext|> of", "<|ENDOFTEXT|> <|startoftext|>, x", "x" * 5000, "word " * 3000, "a ́b é. İ. ΣΑΣ. ΣΑΣ",
         "\xa0nbsp\xa0 ", "?. .. ,. a,. 1. v1, ｗ．", "ẞ, ǅ. ŉ.",
         "\u1fbc\u0301 \u0391\u0345\u0301."]


@pytest.fixture(scope="module")
def expected():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], A.VOCABULARY))
    return [tokenizer.encode(t or "", add_special_tokens=False).ids + [A.END_ID] for t in TEXTS]


def test_round_trip(spark, expected, monkeypatch):
    monkeypatch.setattr(A, "KEYS_AT_ONCE", 4)
    docs = spark.createDataFrame([(1000 - 7 * i, t, "kept out") for i, t in enumerate(TEXTS)], "doc_id long, text string, key string")
    archive = A.write_archive(docs.repartition(3), new_job_dir(spark, "archive-test"))
    assert archive.key_files > 3
    found = {r.doc_id: r for r in A.read_records(docs.select("doc_id"), archive).collect()}
    start = 0
    for i in reversed(range(len(TEXTS))):
        row = found.pop(1000 - 7 * i)
        assert np.frombuffer(row.ids, "<u4").tolist() == expected[i], TEXTS[i]
        assert (row.start, row.n_tokens) == (start, len(expected[i]))
        assert [a.tolist() for a in archive.get(1000 - 7 * i)] == [expected[i]]
        start += len(expected[i])
    assert not found
    assert archive.get(5) == []
    assert A.read_records(spark.createDataFrame([(5,), (6,)], "doc_id long"), archive).count() == 0


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([("a", "one"), (None, "two"), ("a", "one"), ("a", "three four"), (None, None)], "doc_id string, text string")
    archive = A.write_archive(docs, new_job_dir(spark, "archive-test"))
    found = A.read_records(docs.select("doc_id").distinct(), archive).orderBy("start").collect()
    assert [r.doc_id for r in found] == [None, None, "a", "a", "a"]
    assert sorted(r.n_tokens for r in found[:2]) == [1, 2] and sorted(r.n_tokens for r in found[2:]) == [2, 2, 3]
    assert len(archive.get("a")) == 3


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    archive = A.write_archive(docs, new_job_dir(spark, "archive-test"))
    assert A.read_records(docs.select("doc_id"), archive).count() == 0


def test_numbers_are_minimal_and_perfect():
    draw = np.random.default_rng(3)
    keys, prints = draw.integers(0, 1 << 63, (2, 50_000), np.uint64)
    keys[:100] = keys[0]  # only the second hash tells these apart
    known = A.PerfectHash.build(keys, prints)
    assert np.array_equal(np.sort(known.numbers(keys, prints)), np.arange(50_000))


def test_query_columns(spark, tmp_path, expected):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = A.archived_documents(spark, str(tmp_path)).orderBy("doc_id").collect()
    starts = np.cumsum([0, *map(len, expected)])
    assert [tuple(r) for r in rows] == [
        (i, starts[i], len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())) for i, ids in enumerate(expected)]
