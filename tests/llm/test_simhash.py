"""SimHash groups equal those of comparing every pair."""

import random

import xxhash
from pyspark.sql import functions as F

from attrition_lens.llm.simhash import drop_near_copies, fingerprint, similar_groups


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a, x in prints.items():
            for b, y in prints.items():
                if (x ^ y).bit_count() <= 3 and group[a] > group[b]:
                    group[a], changed = group[b], True
    return group


def test_groups_match_brute_force(spark):
    draw = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    texts = []
    for _ in range(60):
        base = [draw.choice(words) for _ in range(draw.choice([2, 5, 60, 200]))]
        for _ in range(draw.choice([1, 1, 4])):
            copy = list(base)
            for _ in range(draw.choice([0, 1, 2])):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            texts.append(" ".join(copy))
    texts += [None, "", " \n", "Same TEXT", "same text", texts[0]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = similar_groups(docs.withColumn("fingerprint", docs.text)).collect()
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {r.doc_id: r.fingerprint % 2**64 for r in rows} == prints
    assert {r.doc_id: r.component_id for r in rows} == plain_groups(prints)


def test_long_text_and_empty_table(spark):
    assert fingerprint(b"a b " * 100_000) == plain_fingerprint("a b " * 100_000)
    assert similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_one_row_of_each_group_stays(spark):
    """Made up for the test: ids that repeat with the same and with other texts, and rows without an id."""
    a, b, c = (" ".join(f"{x}{i}" for i in range(50)) for x in "abc")
    rows = [(1, a), (1, a), (2, a), (2, b), (3, b), (4, c), (4, c + " "), (None, c), (None, None)]
    kept = drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string").withColumn("n", F.lit(1))).collect()
    assert [(r.doc_id, r.text) for r in kept if r.doc_id in (1, 2, 3)] in ([(1, a), (2, b)], [(2, b), (1, a)])
    assert len([r for r in kept if r.doc_id == 4]) == 1 and len([r for r in kept if r.doc_id is None]) == 2
