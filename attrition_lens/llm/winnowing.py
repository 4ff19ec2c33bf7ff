"""Find benchmark passages in documents by winnowed phrase fingerprints.

Of every ``SPAN - PHRASE + 1`` consecutive phrases of ``PHRASE`` words, the
least hash is kept, in documents and in benchmark items alike.  Any ``SPAN``
shared words hold such a group of phrases, so they share a kept hash: no
passage of that length can be missed.  Documents that share a hash are
candidates; around the shared phrases their words are compared with the items'
windows, which extends the hits and drops chance matches.

An item shorter than ``SPAN`` words is one window of its own length, and is
looked up by the hash of all its words.

Null texts and texts without words match nothing and are not contaminated.
Rows that share an id are judged by their own texts.  Items that share an id
count as one item.  An empty benchmark leaves every document clean.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition_lens.llm.common import read_documents, text_key
from attrition_lens.session import materialize

SPAN = 10
PHRASE = 5
#: All ASCII characters but letters and digits.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Words of ASCII letters, digits and all other characters, with A to Z made small."""
    small = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.array_remove(F.split(F.coalesce(small, F.lit("")), BETWEEN_WORDS), "")


def _each(count: Column, make) -> Column:
    """An array of ``make(i)`` for i from 1 to ``count``, empty if that is below 1."""
    return F.transform(F.when(count > 0, F.sequence(F.lit(1), count)).otherwise(F.array().cast("array<int>")), make)


def with_value(value: Column, make) -> Column:
    """``make`` of a value that is worked out once, however often ``make`` uses it."""
    return F.element_at(F.transform(F.array(value), make), 1)


def phrases(words: Column) -> Column:
    """A hash of every PHRASE consecutive words."""
    return _each(F.size(words) - (PHRASE - 1), lambda i: F.xxhash64(*(F.get(words, i + (j - 1)) for j in range(PHRASE))))


def kept_prints(hashes: Column) -> Column:
    """The least of every group of phrase hashes that a span holds."""
    group = SPAN - PHRASE + 1
    return F.array_distinct(_each(F.size(hashes) - (group - 1),
                                  lambda i: F.least(*(F.get(hashes, i + (j - 1)) for j in range(group)))))


def all_prints(words: Column, short: list[int]) -> Column:
    """Kept hashes of a text's words, and those of all its phrases of ``short`` lengths."""
    def whole(w: Column, size: int) -> Column:
        return _each(F.size(w) - (size - 1), lambda i: F.xxhash64(F.slice(w, i, size)))

    return with_value(words, lambda w: F.concat(with_value(phrases(w), kept_prints), *(whole(w, n) for n in short)))


def benchmark_windows(items: DataFrame) -> tuple[DataFrame, DataFrame, list[int]]:
    """Hashes to look for, windows with their items, and the lengths of items shorter than a window."""
    items = materialize(items.select(F.col("item_id").cast("string").alias("item"), words_of(F.col("text")).alias("words"))
                        .where(F.size("words") > 0), "items")
    short = sorted(r.n for r in items.select(F.size("words").alias("n")).where(F.col("n") < SPAN).distinct().collect())
    long_prints = items.where(F.size("words") >= SPAN).select(F.explode(all_prints(F.col("words"), [])).alias("print"))
    short_prints = items.where(F.size("words") < SPAN).select(F.xxhash64("words").alias("print"))
    length = F.least(F.size("words"), F.lit(SPAN))
    windows = items.select("item", F.explode(_each(
        F.size("words") - length + 1, lambda i: F.array_join(F.slice("words", i, length), " "))).alias("window"))
    return (materialize(long_prints.union(short_prints).distinct(), "item-prints"),
            materialize(windows.groupBy("window").agg(F.collect_set("item").alias("items")), "item-windows"), short)


def find_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """For texts with benchmark passages: their key, the number of words in passages, and the items.

    The key is ``text_key`` of the row.
    """
    prints, windows, short = benchmark_windows(items)
    texts = docs.select(text_key().alias("text_key"), "text")
    shared = (texts.select("text_key", F.explode(all_prints(words_of(F.col("text")), short)).alias("print"))
              .join(prints, "print").groupBy("text_key").agg(F.collect_set("print").alias("shared")))

    def places(words: Column) -> Column:
        """Windows around shared phrases, with their words."""
        def window(start: Column, size: int) -> Column:
            return F.struct(start.alias("start"), F.lit(size).alias("length"),
                            F.array_join(F.slice(words, start, size), " ").alias("window"))

        def short_windows(size: int) -> Column:
            every = _each(F.size(words) - (size - 1), lambda i: i)
            shared = F.filter(every, lambda i: F.array_contains("shared", F.xxhash64(F.slice(words, i, size))))
            return F.transform(shared, lambda i: window(i, size))

        near = with_value(phrases(words), lambda hashes: F.filter(
            _each(F.size(hashes), lambda i: i), lambda i: F.array_contains("shared", F.get(hashes, i - 1))))
        starts = F.array_distinct(F.flatten(F.transform(
            near, lambda i: F.sequence(F.greatest(F.lit(1), i - (SPAN - PHRASE)), i))))
        whole = F.filter(starts, lambda i: i + (SPAN - 1) <= F.size(words))
        return F.concat(F.transform(whole, lambda i: window(i, SPAN)), *(short_windows(n) for n in short))

    found = texts.join(materialize(shared, "candidates"), "text_key").select(
        "text_key", F.explode(with_value(words_of(F.col("text")), places)).alias("place"))
    return (found.select("text_key", "place", F.col("place.window").alias("window"))
            .join(windows, "window")
            .groupBy("text_key").agg(
                F.size(F.array_distinct(F.flatten(F.collect_set(
                    F.sequence("place.start", F.col("place.start") + F.col("place.length") - 1))))).alias("n_hit"),
                F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """doc_id, n_words, n_hit, items and contaminated for every row of ``docs``."""
    counted = docs.select("doc_id", text_key().alias("text_key"), F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    return counted.join(find_passages(docs, items), "text_key", "left").select(
        "doc_id", "n_words", F.coalesce(F.col("n_hit").cast("long"), F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), F.col("n_hit").isNotNull().alias("contaminated"))


def read_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/benchmark.parquet").select("item_id", "text")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the words it shares with the benchmark and a digest of the items they come from."""
    return contamination(read_documents(spark, base_dir), read_benchmark(spark, base_dir)).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
