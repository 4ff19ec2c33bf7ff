"""Packing keeps every token id once, in sequences of one length."""

import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from attrition_lens.llm.packing import pack

# Made up for the test: blanks, marks and scripts that split words in unusual ways.
TEXTS = ["", None, "one", "two words", "  two  blanks ", "a\n\nb \n c\t d", "it's 12 o'clock, isn't it?", "é à 漢字 🙂 x",
         "end <|endoftext|> of", "x" * 5000, "word " * 3000, " lead", "trail ", "  nbsp  ", "same", "same"]


def test_pieces_hold_every_id_once(spark):
    docs = spark.createDataFrame([(i, t, "kept out") for i, t in enumerate(TEXTS)], "doc_id long, text string, part string")
    pieces = [r.asDict() for r in pack(docs.repartition(3), length=64).collect()]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    by_doc, by_sequence = defaultdict(dict), defaultdict(dict)
    for p in pieces:
        ids = np.frombuffer(p["ids"], "<u4").tolist()
        assert len(ids) == p["length"]
        by_doc[p["doc_id"]][p["start"]] = ids
        by_sequence[p["sequence_id"]][p["offset"]] = len(ids)
    for i, text in enumerate(TEXTS):
        whole = [x for _, ids in sorted(by_doc[i].items()) for x in ids]
        assert whole == tokenizer.encode(text or "", add_special_tokens=False).ids + [0], text
    for number in range(len(by_sequence)):
        at = 0
        for offset, size in sorted(by_sequence[number].items()):
            assert offset == at
            at += size
        assert at == 64 or number == len(by_sequence) - 1


def test_empty_table_has_no_piece(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack(docs).count() == 0


def test_checksum_is_that_of_32_bit_ids(spark):
    row = pack(spark.createDataFrame([(1, "one")], "doc_id long, text string")).selectExpr("ids", "crc32(ids) c").first()
    assert row.c == zlib.crc32(bytes(row.ids))
