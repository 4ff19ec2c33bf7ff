"""Token ids of a corpus in plain binary files, with constant-time access by document id.

An archive is a folder under the shared folder of the cluster:

* ``ids-N``: the ids of a range of documents in ascending order of ``doc_id``,
  as little-endian unsigned numbers without anything between them (16 bits wide
  if the vocabulary allows, else 32), then where each document starts (unsigned
  64-bit), then the number of documents.
* ``keys-N``: a minimal perfect hash of a share of the document ids. It gives
  each id a place of its own in arrays that are exactly as long as there are
  ids: the number of its first record, how many records it has, and a
  fingerprint of the id, by which ids that the archive lacks are told apart.

Each file is written by one task under a name of its own and then renamed, so a
task that runs again or twice does no harm. :func:`write_archive` writes an
archive, :func:`read_records` reads the ids of a table of documents back with
Spark, and :class:`Archive` reads single documents from anywhere.

A null text counts as empty and gets the end id alone. A null ``doc_id`` is a
key like any other. Rows that share a ``doc_id`` are records next to each other
under one key. An empty table gives an archive without keys. Columns other than
``doc_id`` and ``text`` are not read.
"""

from __future__ import annotations

import io
import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyarrow import fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition_lens.llm.common import id_type, read_documents, slices
from attrition_lens.session import materialize, new_job_dir

VOCABULARY = "word_bpe_49k.json"
END_ID = 1
#: Document ids in one ``keys`` file, about.
KEYS_AT_ONCE = 1 << 20
#: Beyond this many, only the words of the last batch are kept.
CACHED_WORDS = 500_000
LONGEST_CACHED = 64
#: New words encoded together, and documents whose distinct words are looked up together.
WORDS_AT_ONCE = 20_000
TEXTS_AT_ONCE = 5_000
_SEED = 42


# --- encoding -------------------------------------------------------------

def _spaced(texts: pa.Array) -> pa.Array:
    """Texts with the same ids, but fewer distinct words between their blanks.

    The vocabulary ignores case, and marks behind a letter or digit are a piece of
    their own. Texts stay as they are if they may name special tokens or have the
    Greek iota below, which composes otherwise with small letters.
    """
    texts = pc.replace_substring(pc.fill_null(texts, ""), "\n", " ")
    # The one capital whose lower case is two characters.
    lower = pc.utf8_lower(pc.replace_substring(texts, "\u0130", "i\u0307"))
    apart = pc.replace_substring_regex(lower, r"([\p{L}\p{N}])([!-/:-@\[-`{-~]+) ", r"\1 \2 ")
    return pc.if_else(pc.match_substring_regex(texts, r"<\||[\x{345}\x{1F80}-\x{1FFC}]"), texts, apart)


class WordIds(dict):
    """Ids of words as bytes, kept for words seen before.

    The vocabulary drops white space and never merges across it, so a text's
    ids are those of what stands between its blanks, in a row. Each distinct word
    of a batch is looked up once.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        size = self.tokenizer.get_vocab_size()
        self.kind = id_kind(size)
        #: True for ids that end a word.
        self.ends = np.array([(self.tokenizer.id_to_token(i) or "").endswith("</w>") for i in range(size)])

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.kind)

    def _learn(self, words: list[str]) -> None:
        """Words of letters alone are one piece each, so many can be encoded at once and told apart again."""
        letters = [word for word in words if word.isalpha()]
        for start in range(0, len(letters), WORDS_AT_ONCE):
            some = letters[start:start + WORDS_AT_ONCE]
            ids = self._ids(" ".join(some))
            cuts = [0, *((np.flatnonzero(self.ends[ids]) + 1) * ids.itemsize).tolist()]
            if len(cuts) == len(some) + 1:
                raw = ids.tobytes()
                self.update(zip(some, map(raw.__getitem__, map(slice, cuts, cuts[1:]))))
        for word in words:
            if word not in self:
                self[word] = self._ids(word).tobytes()

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each with the end id, and how many each text has."""
        lists = pc.split_pattern(_spaced(texts), " ")
        offsets, coded = lists.offsets.to_numpy(), lists.flatten().dictionary_encode()
        del lists
        words = coded.dictionary.to_pylist()
        self._learn([word for word in words if word not in self])
        known = [self[word] for word in words]
        if len(self) > CACHED_WORDS:
            kept = {word: ids for word, ids in zip(words, known) if len(word) <= LONGEST_CACHED}
            self.clear()
            self.update(kept)
        del words

        sizes = np.fromiter(map(len, known), np.int64, len(known)) // np.dtype(self.kind).itemsize
        starts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        held = pa.ListArray.from_arrays(pa.array(starts), pa.array(np.frombuffer(b"".join(known), self.kind)))
        ids = held.take(coded.indices).flatten().to_numpy()
        before = np.concatenate([[0], np.cumsum(sizes[coded.indices.to_numpy()])])
        cuts = before[offsets - offsets[0]]
        return np.insert(ids, cuts[1:], end_id), np.diff(cuts) + 1


def id_kind(vocabulary_size: int) -> str:
    """The narrowest unsigned little-endian number that holds all ids."""
    return "<u2" if vocabulary_size <= 1 << 16 else "<u4"


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """One table of words per Python process, kept from task to task."""
    return WordIds(path)


# --- minimal perfect hash -------------------------------------------------

def _places(keys: np.ndarray, prints: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = (keys + np.uint64(level) * prints) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    return (mixed * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(8)) % np.uint64(size)


class PerfectHash:
    """Numbers distinct keys from 0 without gaps, at a few bits a key.

    On each level the keys that have a place to themselves set its bit, and the
    others try again on a smaller level. A key's number is the count of bits set
    before its own. Keys are pairs of 64-bit hashes.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        counts = [np.bitwise_count(words).astype(np.int64) for words in levels]
        before = np.cumsum(np.concatenate([[0], *counts]))
        ends = np.cumsum([0, *map(len, levels)])
        self.ranks = [before[a:b] for a, b in zip(ends, ends[1:])]

    @classmethod
    def build(cls, keys: np.ndarray, prints: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            size = 64 * (len(keys) // 32 + 1)
            places = _places(keys, prints, len(levels), size)
            taken = np.bincount(places.astype(np.int64), minlength=size)
            levels.append(np.packbits(taken == 1, bitorder="little").view("<u8"))
            shared = taken[places] > 1
            keys, prints = keys[shared], prints[shared]
        return cls(levels)

    def numbers(self, keys: np.ndarray, prints: np.ndarray) -> np.ndarray:
        """The number of each key; any number or -1 for other keys."""
        found, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, (words, ranks) in enumerate(zip(self.levels, self.ranks)):
            places = _places(keys[left], prints[left], level, 64 * len(words))
            at, bit = places >> np.uint64(6), np.uint64(1) << (places & np.uint64(63))
            hit = words[at] & bit != 0
            found[left[hit]] = (ranks[at] + np.bitwise_count(words[at] & (bit - np.uint64(1))))[hit]
            left = left[~hit]
        return found


# --- files ----------------------------------------------------------------

def _key_hashes() -> tuple[Column, Column]:
    """Two hashes of the id as text: the key's, and its fingerprint."""
    text = F.col("doc_id").cast("string")
    return F.xxhash64(text), F.xxhash64(F.lit("fingerprint"), text)


@dataclass
class Archive:
    """What is needed to find a document: the folder, how many key files it has, and its id files in order."""

    folder: str
    key_files: int
    parts: list[int]
    first_records: list[int]
    first_ids: list[int]
    kind: str = "<u4"
    _keys: tuple = field(default=(None, None), repr=False)

    def _at(self, name: str) -> tuple[arrow_fs.FileSystem, str]:
        files, folder = arrow_fs.FileSystem.from_uri(self.folder)
        return files, f"{folder}/{name}"

    def write(self, name: str, fill) -> None:
        """Let ``fill`` write a file that appears under ``name`` when it is complete."""
        files, path = self._at(name)
        context = TaskContext.get()
        own = f"{path}.{context.taskAttemptId() if context else os.getpid()}"
        with files.open_output_stream(own) as out:
            fill(out)
        files.move(own, path)

    def open(self, name: str) -> pa.NativeFile:
        files, path = self._at(name)
        return files.open_input_file(path)

    def find(self, number: int, keys: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First record and number of records (0 if unknown) of keys that belong to one key file."""
        if self._keys[0] != number:
            with self.open(f"keys-{number}") as source:
                stored = dict(np.load(io.BytesIO(source.read())))
            levels = [stored[f"level{i}"] for i in range(len(stored) - 3)]
            self._keys = number, (PerfectHash(levels), stored["first"], stored["count"], stored["fingerprint"])
        known, first, count, fingerprint = self._keys[1]
        place = known.numbers(keys, prints)
        if not len(first):
            return place, np.zeros(len(place), np.int64)
        return first[place], np.where((place >= 0) & (fingerprint[place] == prints), count[place], 0)

    def place(self, records: np.ndarray) -> np.ndarray:
        """Which of the id files holds each record."""
        return np.searchsorted(np.array(self.first_records), records, side="right") - 1

    def read(self, place: int, records: np.ndarray) -> list[tuple[int, bytes]]:
        """Start in the corpus, and 32-bit ids, of ascending records of one id file; neighbours are read at once."""
        found, width = [], np.dtype(self.kind).itemsize
        own = records - self.first_records[place]
        with self.open(f"ids-{self.parts[place]}") as source:
            size = source.size()
            n = int.from_bytes(source.read_at(8, size - 8), "little")
            directory = size - 8 * (n + 2)
            for run in np.split(own, np.flatnonzero(np.diff(own) != 1) + 1):
                starts = np.frombuffer(source.read_at(8 * (len(run) + 1), directory + 8 * int(run[0])), "<u8").astype(np.int64)
                raw = source.read_at(width * int(starts[-1] - starts[0]), width * int(starts[0]))
                ids = np.frombuffer(raw, self.kind).astype("<u4").tobytes()
                ends = 4 * (starts - starts[0])
                found += [(self.first_ids[place] + int(s), ids[a:b]) for s, a, b in zip(starts, ends, ends[1:])]
        return found

    def get(self, doc_id) -> list[np.ndarray]:
        """The ids of each record of a document, with the end id; none if the archive lacks it."""
        text = str(doc_id).encode()
        key = xxhash.xxh64_intdigest(text, _SEED)
        fingerprint = xxhash.xxh64_intdigest(text, xxhash.xxh64_intdigest(b"fingerprint", _SEED))
        signed = key - (key >> 63 << 64)
        first, count = self.find(signed % self.key_files, np.array([key], np.uint64), np.array([fingerprint], np.uint64))
        records = np.arange(int(count[0])) + int(first[0])
        return [np.frombuffer(ids, "<u4") for r in records for _, ids in self.read(int(self.place(r)), np.array([r]))]


def _write_ids(docs: DataFrame, archive: Archive, vocabulary: str) -> DataFrame:
    """Write the id files; returns per document its key, file and place there, and how many ids the file then had."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, words = TaskContext.get().partitionId(), word_ids(vocabulary)
        batches = (b.slice(at, TEXTS_AT_ONCE) for b in batches for at in range(0, b.num_rows, TEXTS_AT_ONCE))
        first = next(batches, None)
        if first is None:
            return
        keys, prints, sizes = [], [], []

        def fill(out) -> None:
            batch = first
            while batch is not None:
                ids, counts = words.encode(batch["text"], END_ID)
                out.write(ids.tobytes())
                sizes.append(counts)
                keys.append(batch["key"].to_numpy())
                prints.append(batch["print"].to_numpy())
                batch = next(batches, None)
            starts = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
            out.write(starts.astype("<u8").tobytes() + (len(starts) - 1).to_bytes(8, "little"))

        archive.write(f"ids-{part}", fill)
        ends = np.cumsum(np.concatenate(sizes))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(keys)), pa.array(np.concatenate(prints)), pa.array(np.full(len(ends), part, np.int32)),
             pa.array(np.arange(len(ends))), pa.array(ends)], names=["key", "print", "part", "record", "ids"])

    key, fingerprint = _key_hashes()
    ordered = (docs.select("doc_id", "text", key.alias("key"), fingerprint.alias("print"), F.xxhash64("text").alias("tie"))
               .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie"))
    return materialize(ordered.select("text", "key", "print").mapInArrow(
        write, "key long, print long, part int, record long, ids long"), "archive-entries")


def write_archive(docs: DataFrame, folder: str, tokenizers: str | None = None, vocabulary: str = VOCABULARY) -> Archive:
    """Tokenize ``docs`` into an archive at ``folder``, which must be new and shared by all executors.

    ``tokenizers`` is the folder that holds the vocabulary; by default the one
    that TOKENIZER_DIR names.
    """
    files, path = arrow_fs.FileSystem.from_uri(folder)
    files.create_dir(path)
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], vocabulary)
    archive = Archive(folder, 1, [], [0], [0], word_ids(vocabulary).kind)
    entries = _write_ids(docs, archive, vocabulary)

    # One row per id file.
    for row in (entries.groupBy("part").agg(F.count("*").alias("records"), F.max("ids").alias("ids")).orderBy("part").collect()):
        archive.parts.append(row.part)
        archive.first_records.append(archive.first_records[-1] + row.records)
        archive.first_ids.append(archive.first_ids[-1] + row.ids)
    archive.key_files = archive.first_records.pop() // KEYS_AT_ONCE + 1
    archive.first_ids.pop()

    bases = docs.sparkSession.createDataFrame(
        list(zip(archive.parts, archive.first_records)), "part int, base long")

    def write_keys(group: pd.DataFrame) -> pd.DataFrame:
        keys, prints = (group[c].to_numpy().view(np.uint64) for c in ("key", "print"))
        known = PerfectHash.build(keys, prints)
        order = np.argsort(known.numbers(keys, prints))
        arrays = {"first": group["first"].to_numpy()[order], "count": group["count"].to_numpy()[order],
                  "fingerprint": prints[order]}
        held = io.BytesIO()
        np.savez(held, **arrays, **{f"level{i}": words for i, words in enumerate(known.levels)})
        archive.write(f"keys-{group['file'][0]}", lambda out: out.write(held.getbuffer()))
        return group[["file"]][:1]

    (entries.join(F.broadcast(bases), "part")
     .groupBy("key", "print").agg(F.min(F.col("base") + F.col("record")).alias("first"), F.count("*").alias("count"))
     .withColumn("file", F.pmod("key", F.lit(archive.key_files)).cast("int"))
     .groupBy("file").applyInPandas(write_keys, "file int").collect())
    return archive


def read_records(keys: DataFrame, archive: Archive) -> DataFrame:
    """The ids of the documents that ``keys`` names (each ``doc_id`` once), read from the archive.

    Returns doc_id, start (the ids of all documents before it), n_tokens and ids.
    Ids that the archive lacks give no row.
    """
    kind = id_type(keys)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            own = batch["file"].to_numpy()
            for number in np.unique(own):
                rows = np.flatnonzero(own == number)
                first, count = archive.find(int(number), *(batch[c].to_numpy()[rows].view(np.uint64) for c in ("key", "print")))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(rows)), pa.array(first), pa.array(count)], names=["doc_id", "first", "count"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = archive.place(batch["record"].to_numpy())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places.astype(np.int32))], names=["doc_id", "record", "place"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            places, records = batch["place"].to_numpy(), batch["record"].to_numpy()
            found = [row for p in np.unique(places) for row in archive.read(int(p), records[places == p])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([s for s, _ in found], pa.int64()),
                 pa.array([len(ids) // 4 for _, ids in found], pa.int64()), pa.array([ids for _, ids in found], pa.binary())],
                names=["doc_id", "start", "n_tokens", "ids"])

    key, fingerprint = _key_hashes()
    hashed = keys.select("doc_id", key.alias("key"), fingerprint.alias("print")).withColumn(
        "file", F.pmod("key", F.lit(archive.key_files)).cast("int"))
    records = (hashed.repartition("file").sortWithinPartitions("file")
               .mapInArrow(find, f"doc_id {kind}, first long, count long").where("count > 0")
               .select("doc_id", F.explode(F.sequence("first", F.col("first") + F.col("count") - 1)).alias("record")))
    return (records.mapInArrow(place, f"doc_id {kind}, record long, place int")
            .repartitionByRange("record").sortWithinPartitions("record")
            .mapInArrow(read, f"doc_id {kind}, start long, n_tokens long, ids binary"))


def archived_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the corpus to an archive and read every document back by its id, with a checksum of its ids."""
    docs = read_documents(spark, base_dir)
    archive = write_archive(docs, new_job_dir(spark, "token-archive"))
    return read_records(docs.select("doc_id").distinct(), archive).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
