"""Certain spans equal a plain search; other spellings are found, other numbers are not."""

import random
import re
import time

from attrition_lens.llm.personal_data import KINDS, find_personal_data, fit_judge, sample_spans

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else int(d) * 2 - 9 * (int(d) > 4) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    out = []
    for rank, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m.group())
            if {"email": True, "ip": all(int(p) <= 255 for p in m.group().split(".")) if kind == "ip" else 0,
                "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]:
                out.append((m.start(), rank, m.end()))
    return sorted(out)


# All names, numbers and addresses are made up for the test.
TEXTS = [None, "", "nothing here 3.14 and 2020", "mail a.b@c.example.com, or x@y.example;a@b-c.d_e@f.g @x a@b", "at 10.0.0.1.5 or 300.1.1.1 and 001.02.3.4",
         "card 4111 1111 1111 1111 and 4111-1111-1111-1112 5500005555555559", "é+1 (017) 555-7713, +12 34, +49.30.1234567-, 🙂 +1+2 333 444 5555",
         "9" * 60_000, "1 " * 30_000, "a" * 60_000 + "@b", "x@" * 20_000, "1.2.3." * 5_000, "+" + "1" * 12 + " " * 30_000, "a@b.c 1.2.3.4 a@b.c"]


def test_certain_spans_match_plain_search(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    rows = {r.doc_id: r for r in find_personal_data(docs.withColumn("spans", docs.text), None).collect()}
    for i, text in enumerate(TEXTS):
        assert [(s.start, s.rank, s.end) for s in rows[i].certain] == plain_spans(text), (text or "")[:80]
    assert rows[3].redacted.startswith("mail [EMAIL], or [EMAIL];[EMAIL]") and rows[0].redacted == ""


def test_proposals(spark):
    texts = [f"call me on +1 ({i:03}) 555-{7000 + i} today or write to u{i}@mail{i % 7}.example.com from 10.0.{i}.9" for i in range(200)]
    texts += ["pay with 4111111111111111 now"] * 40
    odd = ["write to jane.doe (at) mail.example (dot) com", "phone (017) 555-7713", "on 2021-04-17 we paid 123456789 for it", "u1@mail1.example.com"]
    docs = spark.createDataFrame(list(enumerate(texts + odd)), "doc_id long, text string")
    rows = {r.doc_id: r for r in find_personal_data(docs, fit_judge(docs.where("doc_id < 240"))).collect()}
    found = [[KINDS[s.rank] for s in rows[240 + i].spans] for i in range(4)]
    assert found == [["email"], ["phone"], [], ["email"]]
    assert rows[0].redacted == "call me on [PHONE] today or write to [EMAIL] from [IP]"
    assert find_personal_data(docs.limit(0), fit_judge(docs.limit(0))).count() == 0


def test_numbers_beside_other_digits(spark):
    # All numbers and addresses are made up for the test.
    texts = [f"call me on +1 ({i:03}) 555-{7000 + i} today or write to u{i}@mail{i % 7}.example.com from 10.0.{i}.9" for i in range(200)]
    texts += ["pay with 4111111111111111 now"] * 40
    odd = ["Des +1 (826) 555-4081 190.137.223.204 du", "call 555-123-4567 2nd floor", "phone (017) 555-7713 100 apples",
           "jane (at) mail.example.com . bob (at) mail.example.com"]
    docs = spark.createDataFrame(list(enumerate(texts + odd)), "doc_id long, text string")
    rows = {r.doc_id: r.redacted for r in find_personal_data(docs, fit_judge(docs.where("doc_id < 240"))).collect()}
    assert [rows[240 + i] for i in range(4)] == ["Des [PHONE] [IP] du", "call [PHONE] 2nd floor", "phone [PHONE] 100 apples",
                                                 "[EMAIL] . [EMAIL]"]


def test_judge_is_fitted_whatever_kinds_occur(spark):
    # The many addresses come first, the phone numbers last; all are made up for the test.
    texts = [f"write to u{i}@mail{i % 7}.example.com" for i in range(400)]
    odd = ["write to jane.doe (at) mail.example (dot) com", "phone (217) 555-7713", "on 2021-04-17 we paid 123456789 for it"]
    docs = spark.createDataFrame(list(enumerate(texts + odd)), "doc_id long, text string").coalesce(1)
    rows = {r.doc_id: r for r in find_personal_data(docs, fit_judge(docs.where("doc_id < 400"))).collect()}
    assert [[KINDS[s.rank] for s in rows[400 + i].spans] for i in range(3)] == [["email"], ["phone"], []]
    phones = spark.createDataFrame([(i, f"+1 (217) 555-{i}") for i in range(1000, 1020)], "doc_id long, text string")
    counts = {r["rank"]: r["count"] for r in sample_spans(docs.unionByName(phones), 40).groupBy("rank").count().collect()}
    assert counts == {0: 10, 3: 10}


def test_tables_of_numbers_stay(spark):
    # All names and numbers are made up for the test.
    draw = random.Random(5)

    def table(n, row, digits=(100, 99_999)):
        numbers = [str(draw.randint(*digits)) for _ in range(n)]
        return "\n".join(" ".join(numbers[i:i + row]) for i in range(0, n, row))

    def added(row):
        """Characters in spans that only the judge takes; long numbers with a right check digit are certain."""
        return sum(s.end - s.start for s in row.spans if s not in row.certain)

    tables = [table(4_000, 4_000), table(2_000, 3), table(2_000, 7), " ".join(f"{draw.uniform(-99, 999):.2f}" for _ in range(2_000)),
              "\n".join(f"{name} {table(4, 4)}" for name in ["North", "South", "East", "West"] * 50)]
    phones = "\n".join(f"{name} (017) 555-{7000 + i}, room {i}" for i in range(400) for name in ["Ann", "Bo"])
    texts = [*tables, phones, f"{table(900, 900)} and phone (017) 555-7713 of jane (at) mail.example.com", table(20_000, 20_000), table(100_000, 100_000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    judge = fit_judge(docs.limit(0))
    rows = {r.doc_id: r for r in find_personal_data(docs.where("doc_id < 7"), judge).collect()}
    for i, text in enumerate(tables):
        assert added(rows[i]) < 0.01 * len(text), i
    assert rows[5].redacted == "\n".join(f"{name} [PHONE], room {i}" for i in range(400) for name in ["Ann", "Bo"])
    assert rows[6].redacted == texts[6].replace("(017) 555-7713", "[PHONE]").replace("jane (at) mail.example.com", "[EMAIL]")
    seconds = []
    for i in (7, 8):
        start = time.monotonic()
        found = find_personal_data(docs.where(f"doc_id = {i}"), judge).first()
        seconds.append(time.monotonic() - start)
        assert added(found) < 0.01 * len(texts[i])
    assert seconds[1] < 10 * seconds[0] + 5


def test_places_in_long_texts(spark):
    # Numbers and addresses at every place around the ends of the pieces; all are made up for the test.
    texts = ["é" * n + " call (017) 555-7713 or jane (at) mail.example.com now" + " word" * 900 for n in range(1980, 2060, 3)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in find_personal_data(docs.withColumn("spans", docs.text), fit_judge(docs.limit(0))).collect():
        assert r.redacted == texts[r.doc_id].replace("(017) 555-7713", "[PHONE]").replace("jane (at) mail.example.com", "[EMAIL]")
