"""Collocations against counting every phrase in plain Python."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from attrition_lens.llm import phrases as P


def count_all(rows, longest):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i:i + k])) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    return counts, totals


def best_of_all(rows, longest, least, percent, top):
    f, totals = count_all(rows, longest)
    candidates = {key: n for key, n in f.items() if n >= least and len(key[1]) > 1}
    found = {}
    for (lang, words), a in candidates.items():
        longer = [n for (other, more), n in candidates.items() if other == lang and len(more) > len(words)
                  and any(more[i:i + len(words)] == words for i in range(len(more)))]
        if not any(100 * n >= percent * a for n in longer):
            cuts = [(1000 * a * totals[lang] // (f[lang, words[:k]] * f[lang, words[k:]]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            found.setdefault(lang, []).append(
                (-score, -a, " ".join(words).encode(), f[lang, words[:k]], f[lang, words[k:]], totals[lang]))
    return {(lang, i, phrase.decode(), -a, l, r, n, -score) for lang, rows in found.items()
            for i, (score, a, phrase, l, r, n) in enumerate(sorted(rows)[:top], 1)}


@pytest.fixture(scope="module")
def rows():
    """Texts made up for the test, with phrases that stick together and odd white space and marks."""
    draw = random.Random(7)
    words = ["New", "york", "city", "É", "é", "a\x00b", "x\x1cy", "of", "the", "zip\xa0zap", "漢字", "OF"]
    glue = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", "\x0b", "!? "]
    texts = ["".join(draw.choice(words) + draw.choice(glue) for _ in range(draw.randint(0, 60))) + "new york city hall" * draw.randint(0, 2)
             for _ in range(150)]
    return [(draw.choice(["en", "fr", None]), t) for t in texts] + [("en", None), ("en", ""), (None, " . "), ("de", "alone")]


@pytest.mark.parametrize("percent", [100, 60])
def test_equals_a_count_of_every_phrase(spark, rows, percent):
    docs = spark.createDataFrame([(lang, text, 1) for lang, text in rows], "lang string, text string, phrase int").repartition(3)
    found = {tuple(r) for r in P.collocations(docs, longest=4, least=4, covered_percent=percent, top=40).collect()}
    assert found == best_of_all(rows, 4, 4, percent, 40)


def test_equal_fingerprints_and_a_full_filter(spark, rows, monkeypatch):
    """With a few hundred fingerprints and a filter of 64 bits, the counts stay the same."""
    import pyarrow as pa
    true = P.Words.fingerprints
    monkeypatch.setattr(P.Words, "fingerprints", lambda self, starts, length: true(self, starts, length) % np.uint64(50))
    names, texts = zip(*rows)
    block = pa.RecordBatch.from_arrays([pa.array([n or "und" for n in names]), pa.array(texts)], names=["lang", "text"])

    class Held:
        value = np.full(1, ~np.uint64(0))

    counts = Counter()
    counted = pa.Table.from_batches(P._count_phrases(Held, 3)(iter([block]))).sort_by([("lang", "ascending"), ("phrase", "ascending")])
    for batch in P._add_up(3, 1)(iter(counted.to_batches(max_chunksize=7))):
        for r in batch.to_pylist():
            counts[r["lang"], tuple(r["phrase"].split(" "))] += r["f"]
    expected, totals = count_all(rows, 3)
    assert {k: n for k, n in counts.items() if k[1] != ("",)} == expected
    assert all(counts[lang, ("",)] == n for lang, n in totals.items())


def test_a_word_starts_one_row_however_many_phrases_pass():
    """Each phrase of a text without repeats passes the filter; it has a row for each word and one for each longest phrase."""
    import pyarrow as pa
    words = [f"w{i}" for i in range(1000)]
    block = pa.RecordBatch.from_arrays([pa.array(["en"]), pa.array([" ".join(words)])], names=["lang", "text"])

    class Held:
        value = np.full(1, ~np.uint64(0))

    rows = [r["phrase"] for batch in P._count_phrases(Held, 5)(iter([block])) for r in batch.to_pylist()]
    assert len(rows) == 1 + 1000 + 999


def test_words_with_control_characters(spark):
    """Made-up words with the characters that sort before a blank or stand between counted words."""
    words = ["a", "a\x00", "a\x01", "\x01\x02", "\x00\x01", "b", "\x1f"]
    draw = random.Random(3)
    rows = [(lang, " ".join(draw.choices(words, k=40))) for lang in ("en", "e\x00n") for _ in range(40)]
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    found = {(r.lang, r.phrase): r.f for r in P.frequent_phrases(docs, 5, 3).collect() if r.phrase}
    assert found == {(lang, " ".join(phrase)): n for (lang, phrase), n in count_all(rows, 5)[0].items() if n >= 3}


def test_scores_beyond_64_bits(spark, monkeypatch):
    big = 10 ** 13
    monkeypatch.setattr(P, "frequent_phrases", lambda *_: spark.createDataFrame(
        [("en", "", 50 * big), ("en", "a", 3 * big), ("en", "b", 7 * big), ("en", "a b", 2 * big)], "lang string, phrase string, f long"))
    assert [r.score for r in P.collocations(None).collect()] == [1000 * 2 * 50 // 21]


def test_empty_table(spark):
    assert P.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
