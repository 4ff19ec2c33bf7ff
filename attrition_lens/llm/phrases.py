"""Phrases whose words stand together more often than their parts would by chance.

Counting every phrase of up to five words as text would shuffle many times the
corpus, and nearly all of them are rare. Two passes over the texts avoid that:

1. Each task hashes the words of a block of texts and takes the fingerprints of
   all word pairs from prefix polynomials (Rabin and Karp). A shuffle adds up the
   fingerprints, and those that are frequent set a bit in a filter of fixed size.
2. A longer phrase can only be frequent if all word pairs in it are. At each word
   only the longest phrase that passes the filter is taken, since the shorter ones
   are its first words. Each task keeps a pointer to the first occurrence of a
   fingerprint in its block, compares the words of the others with it, so that
   phrases with one fingerprint stay apart, and writes the phrase's text with its
   count. Phrases that share their first two words meet in one task in order, where
   the counts of all their first words are added up and the frequent ones stay.

Each distinct word of a block has one row, and each word starts at most one row of
several words, however many phrases are frequent. A full filter would let longer
phrases through to the second shuffle and change no result. All counts are exact
and cover all texts.

Phrases are counted for each ``lang`` by itself; a null ``lang`` counts as
``und``. Null and empty texts have no words. Repeated rows count as often as they
occur. An empty table gives an empty result. Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attrition_lens.llm.common import slices
from attrition_lens.session import materialize

#: Longest phrase in words.
LONGEST = 5
LEAST_COUNT = 100
#: A phrase goes if a longer one has this share, in per cent, of its occurrences.
COVERED_PERCENT = 100
TOP = 2000
FILTER_BITS = 1 << 26
BLOCK_BYTES = 2 << 20
#: Ends a piece; it cannot be part of a word.
STOP = "."
#: Stands between the words of a counted phrase. It sorts before all that a word can hold, as words have it escaped.
BETWEEN = "\0"
ESCAPES = (("\1", "\1\2"), ("\0", "\1\1"))
UNKNOWN_LANGUAGE = "und"

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


# --- words and fingerprints -----------------------------------------------

def blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The rows in blocks of about ``size`` bytes; a longer text has a block of its own."""
    held, total = [], 0
    for batch in slices(batches):
        held.append(batch)
        total += batch.nbytes
        if total >= size:
            yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            held, total = [], 0
    if total:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


class Words:
    """All words of a block in a row, with a stop after each piece.

    ``at`` holds the number of each word in ``spelt``.
    """

    powers = inverses = np.ones(1, np.uint64)

    def __init__(self, block: pa.RecordBatch):
        texts = pc.replace_substring(pc.ascii_lower(pc.fill_null(block["text"], "")), "\t", " ")
        texts = pc.replace_substring_regex(pc.binary_join_element_wise(texts, STOP, ""), r"[.,;:!?\n-\r]", f" {STOP} ")
        lists = pc.split_pattern(texts, " ")
        coded = lists.flatten().dictionary_encode()
        spelt = coded.dictionary
        for plain, escaped in ESCAPES:
            spelt = pc.replace_substring(spelt, plain, escaped)
        at, self.spelt = coded.indices.to_numpy(), spelt.to_pylist()
        languages = block["lang"].dictionary_encode()
        self.languages = languages.dictionary.to_pylist()
        language = np.repeat(languages.indices.to_numpy(), np.diff(lists.offsets.to_numpy()))
        number = {word: i for i, word in enumerate(self.spelt)}
        present = at != number.get("", -1)
        self.at, self.language = at[present], language[present]
        self.stops = self.at == number.get(STOP, -1)

        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, self.spelt), np.uint64, len(self.spelt))[self.at]
        n = len(hashes)
        if len(Words.powers) < n:
            Words.powers, Words.inverses = (
                np.cumprod(np.r_[np.uint64(1), np.full(n - 1, base, np.uint64)]) for base in (_BASE, _BASE_INVERSE))
        self.sums = np.r_[np.uint64(0), np.cumsum(hashes * self.powers[:n])]
        self.salts = np.array([xxhash.xxh3_64_intdigest(name) for name in self.languages], np.uint64)

    def starts(self, length: int) -> np.ndarray:
        """Where phrases of ``length`` words start."""
        free = ~self.stops
        found = free[:len(free) - length + 1].copy()
        for i in range(1, length):
            found &= free[i:len(free) - length + 1 + i]
        return np.flatnonzero(found)

    def fingerprints(self, starts: np.ndarray, length: int) -> np.ndarray:
        """One number for the language and the words of each phrase."""
        found = (self.sums[starts + length] - self.sums[starts]) * self.inverses[starts]
        found = (found ^ self.salts[self.language[starts]]) + np.uint64(length)
        found ^= found >> np.uint64(32)
        found *= np.uint64(0xD6E8FEB86659FD93)
        return found ^ found >> np.uint64(32)

    def distinct(self, starts: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """First occurrences and counts of distinct phrases.

        Occurrences whose words differ from those of the first with the same
        fingerprint are taken again by themselves.
        """
        while len(starts):
            _, first, same, count = np.unique(
                self.fingerprints(starts, length), return_index=True, return_inverse=True, return_counts=True)
            pointer = starts[first][same]
            equal = self.language[starts] == self.language[pointer]
            for i in range(length):
                equal &= self.at[starts + i] == self.at[pointer + i]
            yield starts[first], count if equal.all() else np.bincount(same[equal], minlength=len(first))
            starts = starts[~equal]

    def phrase(self, start: int, length: int) -> str:
        return BETWEEN.join([self.spelt[i] for i in self.at[start:start + length].tolist()])


def _has_bit(bits: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    place = fingerprints % np.uint64(64 * len(bits))
    return bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1) != 0


# --- the two passes -------------------------------------------------------

def _count_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, BLOCK_BYTES):
        words = Words(block)
        found, count = np.unique(words.fingerprints(words.starts(2), 2), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(count)], names=["fingerprint", "n"])


def frequent_bits(texts: DataFrame, least: int, size: int = FILTER_BITS) -> np.ndarray:
    """A filter that has a bit for every frequent word pair, in ``size`` bits however many there are."""
    place = F.expr(f"pmod(fingerprint + if(fingerprint < 0, {(1 << 64) % size}, 0), {size})")
    rows = (texts.mapInArrow(_count_fingerprints, "fingerprint long, n long")
            .groupBy("fingerprint").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
            .select(place.alias("place")).groupBy(F.expr("place div 64").alias("word"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(place % 64 as int)))").alias("bits"))).toArrow()
    bits = np.zeros(size // 64, np.uint64)
    bits[rows["word"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return bits


def _count_phrases(filter_bits, longest: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = filter_bits.value
        for block in blocks(batches, BLOCK_BYTES):
            words = Words(block)
            # The number of words of each language stands by an empty phrase.
            totals = np.bincount(words.language[~words.stops], minlength=len(words.languages))
            yield pa.RecordBatch.from_arrays([pa.array(words.languages, pa.string()), pa.array([""] * len(totals)), pa.array(totals)],
                                             names=["lang", "phrase", "f"])
            pairs = words.starts(2)
            pairs = pairs[_has_bit(bits, words.fingerprints(pairs, 2))]
            frequent, chosen = np.zeros(len(words.at) + longest, bool), {1: words.starts(1), 2: pairs}
            frequent[pairs] = True
            for longer in range(3, longest + 1):
                chosen[longer] = chosen[longer - 1][frequent[chosen[longer - 1] + longer - 2]]
            for length in range(1, longest + 1):
                starts = chosen[length]
                if 1 < length < longest:
                    goes_on = np.zeros(len(words.at), bool)
                    goes_on[chosen[length + 1]] = True
                    starts = starts[~goes_on[starts]]
                for first, count in words.distinct(starts, length):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(words.languages, pa.string()).take(pa.array(words.language[first])),
                         pa.array([words.phrase(s, length) for s in first.tolist()], pa.string()), pa.array(count)],
                        names=["lang", "phrase", "f"])

    return run


def _first_words(phrase: str, length: int) -> str:
    found = " ".join(phrase.split(BETWEEN)[:length])
    for plain, escaped in reversed(ESCAPES):
        found = found.replace(escaped, plain)
    return found


def _add_up(longest: int, least: int) -> Callable:
    """Counts of the first words of all phrases, which come in order; single words have rows of their own."""
    def frequent(rows: pa.RecordBatch, at: np.ndarray, counts: np.ndarray, length: int) -> pa.RecordBatch:
        kept = counts >= least
        if length == 1:
            kept |= pc.equal(rows["phrase"], "").to_numpy(zero_copy_only=False)[at]
        found = rows.take(pa.array(at[kept]))
        return pa.RecordBatch.from_arrays(
            [found["lang"], pa.array([_first_words(p, length) for p in found["phrase"].to_pylist()], pa.string()),
             pa.array(counts[kept])], names=["lang", "phrase", "f"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last row, and the counts so far of its first words, which may go on in the next batch.
        last, begun = None, np.zeros(longest + 1, np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([last, batch] if last else [batch]).combine_chunks().to_batches()[0]
            f = rows["f"].to_numpy().copy()
            if last:
                f[0] = 0
            lists = pc.split_pattern(rows["phrase"], BETWEEN)
            lengths = np.diff(lists.offsets.to_numpy())
            words = np.full((len(f), longest), -1)
            words[np.arange(longest) < lengths[:, None]] = lists.flatten().dictionary_encode().indices.to_numpy()
            language = rows["lang"].dictionary_encode().indices.to_numpy()
            differs = np.r_[True, language[1:] != language[:-1]]
            for length in range(1, longest + 1):
                differs[1:] |= words[1:, length - 1] != words[:-1, length - 1]
                first = np.flatnonzero(differs)
                counts = np.add.reduceat(np.where(lengths == 1 if length == 1 else lengths >= length, f, 0), first)
                counts[0] += begun[length]
                begun[length] = counts[-1]
                yield frequent(rows, first[:-1], counts[:-1], length)
            last = rows.slice(len(f) - 1)
        if last:
            for length in range(1, longest + 1):
                yield frequent(last, np.zeros(1, int), begun[length:length + 1], length)

    return run


def frequent_phrases(docs: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT) -> DataFrame:
    """``lang, phrase, f``: phrases of up to ``longest`` words that occur ``least`` times or more.

    The row with an empty phrase holds the number of words of the language.
    """
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), "text")
    held = docs.sparkSession.sparkContext.broadcast(frequent_bits(texts, least))
    schema = "lang string, phrase string, f long"
    counted = (texts.mapInArrow(_count_phrases(held, longest), schema)
               .repartition("lang", F.substring_index("phrase", BETWEEN, 2)).sortWithinPartitions("lang", "phrase")
               .mapInArrow(_add_up(longest, least), schema))
    return materialize(counted, "frequent-phrases")


# --- scores ---------------------------------------------------------------

def collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT, covered_percent: int = COVERED_PERCENT,
                 top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language by how much closer their words stand than by chance.

    A phrase that occurs ``a`` times is cut in two at each word; with ``l`` and
    ``r`` occurrences of the parts among ``n`` words, the cut scores
    ``1000 * a * n / (l * r)``, rounded down, and the lowest cut counts. Phrases
    that a longer one covers are left out.
    """
    phrases = frequent_phrases(docs, longest, least).withColumn("words", F.split("phrase", " "))
    totals = phrases.where("phrase = ''").select("lang", F.col("f").alias("n"))
    found = phrases.where("size(words) > 1").withColumnRenamed("f", "a")

    def part(first, length):
        return F.array_join(F.slice("words", first, length), " ")

    spans = F.expr("""flatten(transform(sequence(2, size(words) - 1), k ->
                      transform(sequence(1, size(words) - k + 1), i -> array_join(slice(words, i, k), ' '))))""")
    covers = (found.where("size(words) > 2").select("lang", "a", F.explode(spans).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    left = (found.join(covers, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a"))))

    cuts = (left.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
            .select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"),
                    part(F.col("k") + 1, F.size("words")).alias("rest")))
    for name, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(name), F.col("f").alias(count)), ["lang", name])
    a, n, l, r = (f"cast({c} as decimal(19, 0))" for c in "anlr")
    scored = cuts.join(totals, "lang").withColumn("score", F.expr(f"(1000 * {a} * {n}) div ({l} * {r})"))
    best = (scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (best.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def language_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The strongest collocations of each language in the corpus."""
    return collocations(spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet").select("lang", "text"))
