"""Pack tokenized documents into sequences of one length by concatenating and cutting.

All documents, each with an end id, form one long row of token ids that is cut
every ``length`` ids, so only the last sequence is short.  Two passes find the
place of each document without bringing the documents together:

1. tokenize, and write each document's ids with the number of ids before it in
   its partition;
2. sum the partition totals to offsets of the partitions, and cut each document
   where its global offset crosses a sequence boundary.

The ids are written before the offsets are computed, so a task that is run
again cannot shift them.  A null text counts as empty and yields the end id
alone; repeated rows are packed as often as they occur; an empty table yields
no piece.  Columns other than ``doc_id`` and ``text`` are not read.
"""

from __future__ import annotations

import base64
import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attrition_lens.llm.common import id_type, read_documents, slices
from attrition_lens.session import materialize

VOCABULARY = "byte_bpe_50k.tiktoken"
END_ID = 0
#: Splits a text into the pieces within which byte pairs merge; belongs to the vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"
CACHED_WORDS = 400_000
#: A blank before other white space or at the end.
_LOOSE_BLANK = re.compile(r" (?:\s|\Z)")


def as_bytes(ids: list[int]) -> bytes:
    """Ids as little-endian 32-bit numbers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class WordIds(dict):
    """Ids of a word with the blank before it, as bytes, kept for words seen before."""

    def __init__(self, encoding):
        super().__init__()
        self.encoding = encoding

    def __missing__(self, word: str) -> bytes:
        ids = as_bytes(self.encoding.encode_ordinary(" " + word))
        if len(self) >= CACHED_WORDS:
            self.clear()
        if len(word) < 64:
            self[word] = ids
        return ids


def load_encoding(folder: str | None, vocabulary: str):
    """The byte-pair encoding in ``folder``, or in the folder that TOKENIZER_DIR names."""
    import tiktoken

    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], vocabulary), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding(vocabulary, pat_str=SPLIT, mergeable_ranks=ranks,
                             special_tokens={SPECIAL: len(ranks)})


def encode_text(text: str, encoding, word_ids: WordIds) -> bytes:
    """Token ids of ``text`` as little-endian 32-bit numbers.

    A blank with a word right behind it always starts a new piece, so if all
    blanks are like that, the words can be encoded one by one and looked up
    when they come again.
    """
    if SPECIAL in text:
        return as_bytes(encoding.encode(text, allowed_special="all"))
    if _LOOSE_BLANK.search(text):
        return as_bytes(encoding.encode_ordinary(text))
    first, *words = text.split(" ")
    return as_bytes(encoding.encode_ordinary(first)) + b"".join(map(word_ids.__getitem__, words))


def tokenize(docs: DataFrame, folder: str | None = None, vocabulary: str = VOCABULARY) -> DataFrame:
    """Per document its ids with the end id, the partition, and how many ids come before it there."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(folder, vocabulary)
        kind = "<u2" if encoding.n_vocab <= 1 << 16 else "<u4"
        word_ids, part, before = WordIds(encoding), TaskContext.get().partitionId(), 0
        end = np.array([END_ID], "<u4").tobytes()
        for batch in slices(batches):
            found, starts, counts = [], [], []
            for text in batch["text"].to_pylist():
                ids = np.frombuffer(encode_text(text or "", encoding, word_ids) + end, "<u4")
                found.append(ids.astype(kind).tobytes())
                starts.append(before)
                counts.append(len(ids))
                before += len(ids)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([part] * len(found), pa.int32()), pa.array(starts, pa.int64()),
                 pa.array(counts, pa.int64()), pa.array(found, pa.binary())],
                names=["doc_id", "part", "before", "doc_tokens", "ids"])

    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {id_type(docs)}, part int, before long, doc_tokens long, ids binary")


def pack(docs: DataFrame, length: int = 1024, folder: str | None = None,
         vocabulary: str = VOCABULARY) -> DataFrame:
    """Pieces of documents with their place in the packed sequences.

    Returns doc_id, start (the document's ids before the piece), length, ids
    (32-bit little-endian), doc_tokens, sequence_id and offset in the sequence.
    """
    tokens = materialize(tokenize(docs, folder, vocabulary), "tokens")
    # One row per partition of the corpus, however many documents it has.
    totals = tokens.groupBy("part").agg(F.max(F.col("before") + F.col("doc_tokens")).alias("total"))
    running = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("total").over(running), F.lit(0)).alias("base"))
    placed = tokens.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("base") + F.col("before")).alias("at"), "doc_tokens", "ids")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows, starts, sizes, places, found, totals = [], [], [], [], [], []
            for row, (at, n, raw) in enumerate(zip(batch["at"].to_pylist(), batch["doc_tokens"].to_pylist(),
                                                   batch["ids"].to_pylist(), strict=True)):
                ids = raw if len(raw) == 4 * n else np.frombuffer(raw, "<u2").astype("<u4").tobytes()
                start = 0
                while start < n:
                    size = min(n - start, length - (at + start) % length)
                    rows.append(row)
                    starts.append(start)
                    sizes.append(size)
                    places.append(at + start)
                    totals.append(n)
                    found.append(ids[4 * start:4 * (start + size)])
                    start += size
            place = np.array(places, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()),
                 pa.array(sizes, pa.int64()), pa.array(found, pa.binary()), pa.array(totals, pa.int64()),
                 pa.array(place // length), pa.array(place % length)],
                names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    return placed.mapInArrow(cut, f"doc_id {id_type(docs)}, start long, length long, ids binary, "
                                  "doc_tokens long, sequence_id long, offset long")


def packed_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every token of the corpus lies in sequences of 1024 ids, with a checksum per piece."""
    return pack(read_documents(spark, base_dir)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
