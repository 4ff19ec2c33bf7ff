"""Hits equal those of comparing every window with every text."""

import random
import re

from attrition_lens.llm.winnowing import contamination


def words(text):
    small = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", small)


def plain(text, items):
    own, hit, found = words(text), set(), set()
    for item, item_text in items:
        its = words(item_text)
        size = min(10, len(its))
        windows = {tuple(its[i:i + size]) for i in range(len(its) - size + 1)} if its else set()
        for i in range(len(own) - size + 1):
            if size and tuple(own[i:i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(item))
    return len(own), len(hit), sorted(found)


def test_matches_plain_search(spark):
    draw = random.Random(2)
    pool = [f"Wort{i}é" if i % 5 == 0 else f"w{i}" for i in range(40)]
    items = [(i, " ".join(draw.choices(pool, k=n))) for i, n in enumerate([10, 11, 25, 40, 60, 3, 1, 7, 7])]
    items += [(9, None), (10, " .,"), (2, "another text of item two that is long enough to be a window"), (11, items[3][1])]
    texts = [None, "", "!!", items[0][1], items[3][1].upper(), items[6][1], "ÉTÉ " * 30, "w1 " * 20_000]
    for _ in range(60):
        parts = [" ".join(draw.choices(pool, k=draw.randrange(1, 30)))]
        for _ in range(draw.randrange(3)):
            its = (draw.choice(items)[1] or "").split()
            start = draw.randrange(len(its) + 1)
            parts += [", ".join(its[start:start + draw.randrange(30)]), " ".join(draw.choices(pool, k=draw.randrange(9)))]
        texts.append(" ".join(parts))
    docs = spark.createDataFrame([*enumerate(texts), (5, texts[5]), (5, "w1")], "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    rows = [(r.doc_id, r.n_words, r.n_hit, r["items"], r.contaminated)
            for r in contamination(docs.withColumn("items", docs.text), bench).collect()]
    expected = [(i, *plain(t, items)) for i, t in [*enumerate(texts), (5, texts[5]), (5, "w1")]]
    assert sorted(rows) == sorted((*e, e[2] > 0) for e in expected)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert contamination(docs, none).first().contaminated is False
    assert contamination(docs.limit(0), none).count() == 0
