"""The context tree's mixture equals a plain recursion, and predicts held-out text."""

import math
from collections import Counter

import numpy as np

from attrition_lens.llm.context_tree import ContextTree, byte_strings, score_texts, tally

# Made up for the test.
TRAINING = ["the cat sat on the mat", "a cat and a hat", "", "that is the hat of the cat", "é à é"]


def plain_score(text, depth):
    """log10 probability by the recursion over (context, decisions so far), with nothing pruned."""
    counts = Counter()
    for t in TRAINING:
        row = bytes(depth) + t.encode() + b"\0"
        for i in range(depth, len(row)):
            for d in range(depth + 1):
                for j in range(8):
                    counts[row[i - d:i], j, row[i] >> (8 - j), row[i] >> (7 - j) & 1] += 1
    nodes = {k[:3] for k in counts}

    def own(node):
        a, b = counts[*node, 0], counts[*node, 1]
        return math.lgamma(a + .5) + math.lgamma(b + .5) - math.lgamma(a + b + 1) - math.log(math.pi)

    def children(node):
        return [n for n in nodes if n[1:] == node[1:] and len(n[0]) == len(node[0]) + 1 and n[0].endswith(node[0])]

    def mixed(node):
        if len(node[0]) == depth:
            return own(node)
        return np.logaddexp(own(node), sum(map(mixed, children(node)))) - math.log(2)

    def chance(row, i, j, d=0):
        node = (row[i - d:i], j, row[i] >> (8 - j))
        kt = (counts[*node, 1] + .5) / (counts[*node, 0] + counts[*node, 1] + 1)
        deeper = (row[i - d - 1:i], j, row[i] >> (8 - j))
        if node not in nodes:
            return .5
        if d == depth or deeper not in nodes:
            return kt
        weight = math.exp(own(node) - math.log(2) - mixed(node))
        return weight * kt + (1 - weight) * chance(row, i, j, d + 1)

    row, total = bytes(depth) + text.encode() + b"\0", 0
    for i in range(depth, len(row)):
        for j in range(8):
            p = chance(row, i, j)
            total += math.log10(p if row[i] >> (7 - j) & 1 else 1 - p)
    return total


def test_mixture_matches_plain_recursion():
    strings = byte_strings([t.encode() for t in TRAINING], 2)
    tree = ContextTree.fit(*tally(strings), depth=2, least_seen=1)
    for text in ("the hat", "a cat zoo", ""):
        found = tree.look_up(byte_strings([text.encode()], 2)).sum()
        assert abs(found - plain_score(text, 2)) < 1e-4
    assert np.allclose(tree.look_up(tree.strings), tree.scores, atol=1e-4)


def test_scores_of_texts(spark):
    texts = [*TRAINING * 3, None, "the cat on the hat", "zzz qqq xxx www", "x" * 100_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = {r.doc_id: r for r in score_texts(docs.withColumn("n", docs.text), docs.where("doc_id < 15"), depth=3).collect()}
    words = Counter(w for t in TRAINING * 3 for w in [*t.lower().split(), ""])
    total, distinct = sum(words.values()), len(words)
    for i, text in enumerate(texts):
        tokens = [*(text or "").lower().split(), ""]
        base = sum(math.log10((words[w] + .5) / (total + .5 * (distinct + 1))) for w in tokens)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(tokens), sum(words[w] > 0 for w in tokens), total)
        assert abs(rows[i].base_score - base) < 1e-6 * max(1, -base)
    assert rows[16].score > rows[17].score and rows[16].bits_per_byte < 2 < rows[17].bits_per_byte


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert score_texts(none, none).count() == 0
    one = spark.createDataFrame([(1, "ab")], "doc_id long, text string")
    assert abs(score_texts(one, none).first().score - 24 * math.log10(.5)) < 1e-4


def test_scores_do_not_depend_on_how_many_strings_are_held(spark):
    texts = [*TRAINING, None, "the cat on the hat", "zzz qqq"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    whole, parts = ({r.doc_id: r.score for r in score_texts(docs, docs.where("doc_id < 5"), 4, most).collect()} for most in (1000, 20))
    assert whole.keys() == parts.keys() and all(abs(whole[i] - parts[i]) < 1e-4 for i in whole)
