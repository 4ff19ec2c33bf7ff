"""Removed words equal those found by comparing all windows."""

import random
from collections import Counter

import pytest

from attrition_lens.llm.repeats import cut_repeats


def plain_cut(texts, window):
    split = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in split for i in range(len(w) - window + 1))
    out = []
    for words in split:
        gone = set()
        for i in range(len(words) - window + 1):
            if seen[tuple(words[i:i + window])] > 1:
                gone.update(range(i, i + window))
        out.append((len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return out


@pytest.mark.parametrize(("window", "phrase", "vocabulary"), [(10, 3, 4), (35, 8, 500), (12, 12, 3)])
def test_matches_plain_search(spark, window, phrase, vocabulary):
    draw = random.Random(window)
    words = [f"w{i}" for i in range(vocabulary)]
    passages = [[draw.choice(words) for _ in range(n)] for n in (window - 1, window, window + 1, 3 * window, 90)]
    texts = []
    for _ in range(120):
        parts = [[draw.choice(words) for _ in range(draw.randrange(40))]]
        for _ in range(draw.randrange(4)):
            passage = list(draw.choice(passages))
            if draw.random() < 0.4:
                passage[draw.randrange(len(passage))] = "changed"
            parts += [passage, [draw.choice(words) for _ in range(draw.randrange(30))]]
        texts.append(" ".join(x for p in parts for x in p))
    texts += [None, "", "short one", texts[3], texts[3], "a " * 5000, "é\t\n" + texts[5]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    rows = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in cut_repeats(docs, window, phrase).collect()}
    assert rows == dict(enumerate(plain_cut(texts, window)))


def test_texts_longer_than_places_have_room_for(spark):
    """With room for 128 places, texts of thousands of words are taken in stretches."""
    draw = random.Random(2)
    passage = " ".join(f"p{i}" for i in range(40))
    texts = [" ".join(f"{passage if i % 7 == k else ''} " + " ".join(f"w{draw.randrange(900)}" for _ in range(draw.randrange(60)))
                      for i in range(60)) for k in range(4)] + [passage, "b " * 700]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in cut_repeats(docs, 35, 8, place_bits=7).collect()}
    assert rows == dict(enumerate(plain_cut(texts, 35)))


def test_repeated_rows_and_empty_table(spark):
    text = " ".join(map(str, range(50)))
    rows = cut_repeats(spark.createDataFrame([(1, text), (1, text), (2, "x " + text[:20])], "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_removed) for r in rows) == [(1, 50), (1, 50), (2, 0)]
    assert cut_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
