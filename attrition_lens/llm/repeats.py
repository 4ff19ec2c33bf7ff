"""Remove passages that repeat, found in prefix-partitioned suffix trees.

A word is removed when it lies in a window of ``window`` consecutive words that
also starts somewhere else in the corpus.  In a suffix tree over all word
positions these windows are the internal nodes at depth ``window`` or below, so
the tree is needed down to that depth only.  It is built in parts, and a part
is split by a longer prefix only where shorter ones do not settle it:

1. *Phrase.*  Among the phrases of a window, the one with the least hash is its
   phrase; equal windows have it at the same offset.  Neighbouring windows with
   one phrase form a run, and runs are partitioned by their phrase.  A phrase
   found once holds no internal node: about nine tenths of the corpus end here.
2. *Run.*  Sorted below their phrase, equal runs are neighbours.  All windows of
   a run that has an equal one repeat, whatever the number of copies.
3. *Window.*  Where different runs share a phrase, as at the edges of copied
   passages, one run of each kind is split into its windows.

Each part is a sorted list that is read as a stream and compared with its
neighbours, so a prefix that much of the corpus shares needs no more memory
than a rare one.  Words are compared by 64-bit hashes of what they spell.

A null text has no words.  Texts shorter than a window stay whole.  Rows that
repeat, id included, are repeats of each other; rows with one id and different
texts are told apart.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition_lens.llm.common import id_type, read_documents, slices, text_bytes
from attrition_lens.session import materialize

WINDOW = 35
PHRASE = 8
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
#: Room for a word's place beside the hash of its phrase.
PLACE_BITS = 24


class WordSums:
    """Hash of any stretch of a text's words, from running sums."""

    powers = np.ones(1, np.uint64)
    inverses = np.ones(1, np.uint64)

    def __init__(self, words: list[bytes]):
        digest, n = xxhash.xxh3_64_intdigest, len(words)
        hashes = np.fromiter(map(digest, words), np.uint64, n)
        if len(self.powers) <= n:
            size = 2 * n + 1024
            WordSums.powers = np.cumprod(np.r_[np.uint64(1), np.full(size, _BASE)])
            WordSums.inverses = np.cumprod(np.r_[np.uint64(1), np.full(size, _BASE_INVERSE)])
        self.sums = np.r_[np.uint64(0), np.cumsum(hashes * self.powers[:n])]

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        found = (self.sums[ends] - self.sums[starts]) * self.inverses[starts]
        found ^= found >> np.uint64(32)
        return found * _BASE


def runs(sums: WordSums, n: int, window: int, phrase: int, place_bits: int = PLACE_BITS) -> tuple[np.ndarray, ...]:
    """First window, number of windows, and hashes of the phrase and of all words of each run.

    A phrase is chosen by numbers that hold part of its hash and its place, so a
    long text is taken in stretches whose places fit. A run that is cut between
    two of them is told apart from whole ones, and so compared window by window.
    """
    windows, size = n - window + 1, (1 << place_bits) - window
    found = [_runs_between(sums, first, min(first + size, windows), window, phrase, np.uint64(place_bits))
             for first in range(0, windows, size)]
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def _runs_between(sums: WordSums, start: int, end: int, window: int, phrase: int, bits: np.uint64) -> tuple[np.ndarray, ...]:
    starts = np.arange(start, end + window - phrase)
    phrases = sums.between(starts, starts + phrase)
    least = (phrases >> bits << bits) | (starts - start).astype(np.uint64)
    wide, width = least, 1
    while 2 * width <= window - phrase + 1:
        wide, width = np.minimum(wide[:-width], wide[width:]), 2 * width
    rest = window - phrase + 1 - width
    owner = (np.minimum(wide[:len(wide) - rest], wide[rest:]) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
    count = np.diff(np.r_[first, len(owner)])
    whole = sums.between(start + first, start + first + count - 1 + window) + (owner[first] - first).astype(np.uint64)
    return start + first, count, phrases[owner[first]], whole


def with_neighbours(keys: list[str], judge: Callable) -> Callable:
    """A map over sorted rows that gives ``judge`` each row's keys, and those before and after it.

    ``judge`` gets three lists of key columns, of the rows, of those before and
    of those after, and returns which rows to keep with the columns to add.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, known = None, False  # the last one or two rows so far; known: the first of them is done
        for batch in chain(batches, [None]):
            if batch is not None and not batch.num_rows:
                continue
            table = [x for x in (held, batch) if x is not None]
            if not table:
                return
            rows = pa.Table.from_batches(table).combine_chunks().to_batches()[0]
            n, start, end = rows.num_rows, int(known), rows.num_rows - (batch is not None)
            if end > start:
                columns = [rows[k].to_numpy(zero_copy_only=False) for k in keys]
                place = np.arange(start, end)
                before, after = np.maximum(place - 1, 0), np.minimum(place + 1, n - 1)
                keep, added = judge([c[place] for c in columns],
                                    [c[before] for c in columns], place > 0,
                                    [c[after] for c in columns], place < n - 1)
                if keep.any():
                    picked = rows.take(pa.array(place[keep]))
                    rest = [c for c in rows.schema.names if c not in keys]
                    yield pa.RecordBatch.from_arrays([picked[c] for c in rest] + [pa.array(a[keep]) for a in added.values()],
                                                     names=rest + list(added))
            held, known = rows.slice(max(0, n - 2)), n > 1

    return run


def judge_runs(own, before, has_before, after, has_after):
    """Runs that have an equal neighbour, and runs to be split as their phrase has other runs."""
    same_phrase = [has_before & (own[0] == before[0]), has_after & (own[0] == after[0])]
    same_run = [same_phrase[0] & (own[1] == before[1]), same_phrase[1] & (own[1] == after[1])]
    repeats = same_run[0] | same_run[1]
    splits = (same_phrase[0] & ~same_run[0]) | (same_phrase[1] & ~same_run[1])
    return repeats | splits, {"repeats": repeats, "splits": splits}


def judge_windows(own, before, has_before, after, has_after):
    """Windows with an equal neighbour."""
    return (has_before & (own[0] == before[0])) | (has_after & (own[0] == after[0])), {}


def repeated_windows(texts: DataFrame, window: int, phrase: int, place_bits: int = PLACE_BITS) -> DataFrame:
    """Stretches (text_key, first, count) of windows that start elsewhere too."""

    def list_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            keys, found = [], []
            for key, text in zip(batch["text_key"].to_pylist(), batch["text"].to_pylist(), strict=True):
                words = text.split()
                if len(words) >= window:
                    found.append(runs(WordSums(words), len(words), window, phrase, place_bits))
                    keys.append(np.full(len(found[-1][0]), key, np.int64))
            if found:
                first, count, phrases, whole = (np.concatenate(x) for x in zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(phrases.view(np.int64)), pa.array(whole.view(np.int64)), pa.array(np.concatenate(keys)),
                     pa.array(first.astype(np.int32)), pa.array(count.astype(np.int32))],
                    names=["phrase", "run", "text_key", "first", "count"])

    def list_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for key, text, splits in zip(batch["text_key"].to_pylist(), batch["text"].to_pylist(),
                                         batch["splits"].to_pylist(), strict=True):
                sums = WordSums(text.split())
                starts = np.unique(np.concatenate([np.arange(s["first"], s["first"] + s["count"]) for s in splits]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(sums.between(starts, starts + window).view(np.int64)),
                     pa.array(np.full(len(starts), key, np.int64)), pa.array(starts.astype(np.int32))],
                    names=["words", "text_key", "first"])

    judged = materialize(
        texts.mapInArrow(list_runs, "phrase long, run long, text_key long, first int, count int")
        .repartition("phrase").sortWithinPartitions("phrase", "run")
        .mapInArrow(with_neighbours(["phrase", "run"], judge_runs),
                    "text_key long, first int, count int, repeats boolean, splits boolean"), "runs")
    splits = judged.where("splits").groupBy("text_key").agg(F.collect_list(F.struct("first", "count")).alias("splits"))
    windows = texts.join(splits, "text_key").select("text_key", "text", "splits")
    edges = (windows.mapInArrow(list_windows, "words long, text_key long, first int")
             .repartition("words").sortWithinPartitions("words")
             .mapInArrow(with_neighbours(["words"], judge_windows), "text_key long, first int"))
    return judged.where("repeats").select("text_key", "first", "count").union(
        edges.select("text_key", "first", F.lit(1)))


def cut_repeats(docs: DataFrame, window: int = WINDOW, phrase: int = PHRASE, place_bits: int = PLACE_BITS) -> DataFrame:
    """doc_id, n_words, n_removed and the kept words joined by single blanks."""
    if phrase > window:
        raise ValueError("a phrase must fit into a window")
    texts = docs.select("doc_id", text_bytes().alias("text"),
                        F.xxhash64(F.col("doc_id").cast("string"), "text").alias("text_key"))
    covers = repeated_windows(texts.drop("doc_id"), window, phrase, place_bits).groupBy("text_key").agg(
        F.collect_list(F.struct("first", "count")).alias("covers"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts, removed, kept = [], [], []
            for text, covers in zip(batch["text"].to_pylist(), batch["covers"].to_pylist(), strict=True):
                words = text.split()
                stay = words
                if covers:
                    change = np.zeros(len(words) + 1, np.int64)
                    first = np.array([c["first"] for c in covers])
                    np.add.at(change, first, 1)
                    np.add.at(change, first + np.array([c["count"] for c in covers]) - 1 + window, -1)
                    stay = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                counts.append(len(words))
                removed.append(len(words) - len(stay))
                kept.append(b" ".join(stay))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary())], names=["doc_id", "n_words", "n_removed", "kept"])

    return (texts.join(covers, "text_key", "left").select("doc_id", "text", "covers")
            .mapInArrow(cut, f"doc_id {id_type(docs)}, n_words long, n_removed long, kept binary")
            .withColumn("kept", F.col("kept").cast("string")))


def repeats_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, how many words repeated passages take and a digest of the words that stay."""
    return cut_repeats(read_documents(spark, base_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
