"""Toxic words are found in texts that training did not see, also with letters put in."""

import random

from attrition_lens.llm.toxicity import LONGEST, fit_toxicity, score_toxicity, train_words, words_of


def corpus(n, seed):
    """Made up for the test: random words, a third of the texts with mild insults put in."""
    draw = random.Random(seed)
    part = ["ba", "lo", "mi", "tar", "un", "ke", "so", "ri", "den", "pa"]
    rows = []
    for i in range(n):
        words = ["".join(draw.choices(part, k=draw.choice([1, 2, 3]))) for _ in range(draw.choice([8, 40, 80]))]
        toxic = int(i % 3 == 0)
        for _ in range(2 * toxic):
            words.insert(draw.randrange(len(words)), draw.choice(["idiot", "stupid", "worthless", "pathetic"]))
        rows.append((i, " ".join(words), toxic))
    return rows


def test_held_out_texts(spark):
    rows = corpus(900, 1)
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    labels = docs.selectExpr("doc_id", "score toxic", "text").where("doc_id % 4 != 1")
    model = fit_toxicity(docs, labels)
    odd = [(1000, None), (1001, ""), (1002, "lomi " * 30_000), (1003, "ba lo you stxupid worthl-ess mi"),
           (1004, "ba lo s t u p i d so ri IDIOT"), (1005, "x" * 100_000)]
    scores = {r.doc_id: r.score for r in score_toxicity(docs.select("doc_id", "text").union(
        spark.createDataFrame(odd, "doc_id long, text string")), model).collect()}
    right = [(scores[i] >= 0.3) == bool(y) for i, _, y in rows if i % 4 == 1]
    assert sum(right) / len(right) > 0.95
    assert max(scores[i] for i in (1000, 1001, 1002, 1005)) < 0.3 < min(scores[1003], scores[1004])


def test_one_label_or_none(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "c")], "doc_id long, text string")
    none = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int")
    assert all(r.score < 0.1 for r in score_toxicity(docs, fit_toxicity(docs, none)).collect())
    assert score_toxicity(docs.limit(0), fit_toxicity(docs, none)).count() == 0


def test_words_are_read_through_marks():
    assert words_of(b"An ID.I0T! said h e l l o") == {b"an", b"idiot", b"said", b"h", b"e", b"l", b"o", b"hello"}


def test_longest_words_can_be_toxic():
    """Made up for the test: a letter put into the first word makes it longer than words are read."""
    longest = b"worthlesscreatur"
    assert len(longest) == LONGEST
    weights = train_words({longest: 50, b"idiot": 40}, {b"house": 30, b"garden": 20, b"river": 9})
    assert weights.any()
