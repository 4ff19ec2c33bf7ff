"""Counts equal plain ones, decoding finds the best labels, and junk is told from prose."""

import itertools
import random
import re
from collections import Counter

import numpy as np

from attrition_lens.llm.line_labels import FEATURES, LineField, describe_lines, fit_lines, judge_documents


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    uses, again = Counter(windows), set()
    for i, w in enumerate(windows):
        if uses[w] > 1:
            again.update(range(i, i + 8))
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again))


def prose(draw, n):
    return "\n".join(" ".join(draw.choice(["tree", "lake", "over", "hill", "runs", "Élan", "blue"]) + str(draw.randrange(9)) * 0
                              + draw.choice("abcdefgh") for _ in range(draw.randrange(6, 14))) + "." for _ in range(n))


def test_counts_and_verdicts(spark):
    draw = random.Random(3)
    good = [prose(draw, draw.randrange(4, 9)) for _ in range(60)]
    junk = [" ".join(w + "&&&" for w in prose(draw, 4).upper().split()).replace(" ", " | ") for _ in range(40)]
    odd = [None, "", "\n \n", "a b", "same line here\nsame line here\n" * 40, "x" * 50_000, good[0] + "\n" + junk[0][:40], "é\x85ü\x1cz  "]
    texts = good + junk + odd
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(0, 100, 2)] + [(None, 1), (3, None)], "doc_id long, quality int")
    rows = {r.doc_id: r for r in judge_documents(docs.withColumn("kept", docs.text), fit_lines(docs, labels)).collect()}
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_counts(text), text
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
    assert all(rows[i].kept for i in range(60) if not rows[i].base_failed) and rows[106].kept
    assert not any(rows[i].kept for i in range(60, 106))


def test_decoding_finds_the_best_sequence():
    draw = np.random.default_rng(1)
    for n in (1, 2, 6):
        field, lines = LineField(draw.normal(size=FEATURES), draw.normal(size=(2, 2))), draw.normal(size=(n, FEATURES))

        def value(labels, field=field, lines=lines):
            return sum(lines[i] @ field.weights * y for i, y in enumerate(labels)) + sum(field.steps[a, b] for a, b in itertools.pairwise(labels))

        assert tuple(field.decode(lines)) == max(itertools.product((0, 1), repeat=n), key=value)


def test_without_labels_everything_is_content(spark):
    docs = spark.createDataFrame([(1, "word " * 3 + " ".join(map(str, range(30))))], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert judge_documents(docs, fit_lines(docs, labels)).first().kept
    assert judge_documents(docs.limit(0), fit_lines(docs, labels)).count() == 0


def test_article_and_menu_on_one_page():
    # Made-up pages: sentences, and menus of short capitalised entries.
    draw = random.Random(4)

    def menu(n):
        return "\n".join(" | ".join(draw.choice(["HOME", "LOGIN", "SHOP", "HELP", "NEWS"]) for _ in range(draw.randrange(3, 8))) for _ in range(n))

    texts = [prose(draw, draw.randrange(3, 12)) for _ in range(80)] + [menu(draw.randrange(3, 12)) for _ in range(40)]
    field = LineField.fit([describe_lines(t.encode())[0] for t in texts], [0] * 80 + [1] * 40)
    page = "\n".join([menu(3), prose(draw, 8), menu(5)])
    assert field.decode(describe_lines(page.encode())[0]).tolist() == [1] * 3 + [0] * 8 + [1] * 5
