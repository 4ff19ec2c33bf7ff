"""Find and redact personal data: mail addresses, IP addresses, card and phone numbers.

Strict patterns find what is certain.  Generators with high recall propose
further, overlapping spans, such as phone numbers without a plus sign or
addresses written with ``(at)``.  Boosted trees judge each proposal by its format
and the words before it, and it is taken when its chance reaches a threshold
that was calibrated on rows kept out of training.

The trees learn from at most ``SAMPLE`` certain spans, as many of each kind, chosen
from the whole corpus by their hash, and from ``TYPICAL`` built-in ones of each
kind, so that they know the kinds that the corpus lacks.  These and other
spellings of them are the examples; numbers made of their digits that are no
personal data (wrong check digits, dates, amounts) are the counterexamples.
The fitted trees become one column expression, so all texts are searched by
built-in functions within one scan.

Proposals are made and judged in pieces of ``PIECE`` characters that see a little
of their neighbours, so the time grows in line with a text's length.  A row of
eight or more plain numbers, divided by white space only, is a table of figures:
nothing in it is proposed, though what the strict patterns find there stays.

A null text counts as empty and has no spans.  Rows are searched one by one,
repeated ids too; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition_lens.llm.common import read_documents
from attrition_lens.llm.winnowing import with_value
from attrition_lens.session import materialize

KINDS = ("email", "ip", "card", "phone")
SAMPLE = 3000
TYPICAL = 60
LEAST_PRECISION = 0.99
#: Characters before a proposal that count as its context.
CONTEXT = 24
SPANS = "array<struct<start: int, rank: int, end: int, found: string>>"

# A match starts where a run of its characters does, or where the last match
# ended; repeated parts give nothing back.  This keeps long runs linear.
_LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: What a text must have for a pattern to be worth a search.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]++\.[0-9]", "card": r"[0-9](?:[ -]?[0-9]){13}", "phone": r"\+[0-9]"}
#: Where a number of seven digits or more can start.
NUMBER_START = r"(?<![A-Za-z0-9])[+(]?(?=[0-9](?:[ ()./-]{0,2}[0-9]){6})[0-9]++"
#: Eight or more plain numbers in a row, over at least 30 characters.
FIGURES = r"(?<!\S)(?=[-0-9.\s]{30})(?:-?[0-9]++(?:\.[0-9]++)?(?:\s++|\z)){8,}+"
#: Numbers of so many digits, each up to the end of a group of digits.
NUMBERS = [rf"^[+(]?[0-9](?:[ ()./-]{{0,2}}[0-9]){{{n - 1}}}(?![A-Za-z0-9])" for n in range(7, 20)]
_AT, _DOT, _PART = r" ?(?:@|\(at\)|\[at\])", r" ?(?:\.|\(dot\)|\[dot\])", " ?[A-Za-z0-9-]{1,40}"
ADDRESS_START = rf"(?<![A-Za-z0-9])[A-Za-z0-9][A-Za-z0-9._-]{{0,40}}{_AT}(?={_PART}{_DOT}{_PART})"
#: Addresses with so many dots behind the at sign.
ADDRESSES = [rf"^[A-Za-z0-9][A-Za-z0-9._-]{{0,40}}{_AT}{_PART}(?:{_DOT}{_PART}){{{n}}}" for n in range(1, 5)]
#: No proposal is longer, with the character after it.
LONGEST_NUMBER, LONGEST_ADDRESS = 60, 300
#: Characters judged together, and how many before them they see.
PIECE, SEEN_BEFORE = 2048, 100
#: Items whose running values are gathered together.
BLOCK = 256
NUMBER_HINT, ADDRESS_HINT = r"[0-9](?:[ ()./-]{0,2}[0-9]){6}", r"@|\(at\)|\[at\]"
#: A blank behind one dot of a host but not behind another: the next sentence is in it.
MIXED_DOTS = r"(?:@|\(at\)|\[at\]).*[A-Za-z0-9]\.[A-Za-z0-9].*\. "
TELLING = r"(?i)(?:tel|phone|call|fax|mobile|card|visa|mail|contact|reach|address|\bip)[^0-9A-Za-z]*(?:[A-Za-z]+[^0-9A-Za-z]*)?$"


def before_each(items: Column, step: Callable[[Column, Column], Column]) -> Column:
    """For each item, the running value that ``step`` made of the items before it, 0 at first.

    Appending copies an array, so values are gathered in blocks and these put together.
    """
    def state(at: Column, values: Column) -> Column:
        return F.struct(at.alias("at"), values.alias("values"))

    def add_block(done: Column, first: Column) -> Column:
        block = F.aggregate(F.slice(items, first, F.lit(BLOCK)), state(done["at"], F.array().cast("array<int>")),
                            lambda s, item: state(step(s["at"], item), F.concat(s["values"], F.array(s["at"]))))
        return with_value(block, lambda b: state(b["at"], F.concat(done["values"], b["values"])))

    firsts = F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(BLOCK))
    return F.aggregate(firsts, state(F.lit(0), F.array().cast("array<int>")), add_block, lambda done: done["values"])


def pieces_of(text: Column) -> Column:
    """The text cut every ``PIECE`` characters."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))


def matches(text: Column, pattern: str, rank: int) -> Column:
    """Leftmost matches that don't overlap, with their places in characters."""
    def place(found: Column, gaps: Column) -> Column:
        sizes = F.transform(found, lambda f, i: F.struct(F.length(F.get(gaps, i)).alias("gap"), F.length(f).alias("own")))

        def spans(sizes: Column, ends: Column) -> Column:
            def span(f: Column, i: Column) -> Column:
                start = F.get(ends, i) + F.get(sizes, i)["gap"]
                return F.struct(start.alias("start"), F.lit(rank).alias("rank"), (start + F.get(sizes, i)["own"]).alias("end"), f.alias("found"))
            return F.transform(found, span)

        return with_value(sizes, lambda z: with_value(
            before_each(z, lambda at, size: at + size["gap"] + size["own"]), lambda ends: spans(z, ends)))

    return with_value(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                      lambda found: with_value(F.split(text, pattern, -1), lambda gaps: place(found, gaps)))


def digits_of(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """The check-digit rule of card numbers."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 0, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(0), F.least(F.length(digits), F.lit(40)) - 1), F.lit(0), add) % 10 == 0


def small_parts(found: Column) -> Column:
    """True if no part between dots is above 255."""
    return F.forall(F.split(found, r"\."), lambda part: (F.length(F.ltrim(part, F.lit("0"))) < 4)
                    & (F.coalesce(F.right(part, F.lit(3)).cast("int"), F.lit(0)) <= 255))


CHECKS: dict[str, Callable[[Column], Column]] = {
    "email": lambda found: F.lit(True),
    "ip": small_parts,
    "card": lambda found: with_value(digits_of(found), lambda d: F.when(
        F.length(d).between(14, 19), passes_luhn(d)).otherwise(False)),
    "phone": lambda found: F.length(digits_of(found)).between(10, 15),
}


def certain_spans(text: Column) -> Column:
    """Spans of the strict patterns that pass their kind's check, by start and kind."""
    def of(rank: int, kind: str) -> Column:
        check = CHECKS[kind]
        return F.when(text.rlike(HINTS[kind]), F.filter(matches(text, PATTERNS[kind], rank), lambda s: check(s["found"]))
                      ).otherwise(F.array().cast(SPANS))

    return F.array_sort(F.concat(*(of(rank, kind) for rank, kind in enumerate(KINDS))))


def proposals(text: Column) -> Column:
    """Spans that may be personal data; they overlap, as each start is tried with several ends."""
    def from_start(start: Column, shapes: list[str], longest: int) -> Column:
        def ends(piece: Column) -> Column:
            found = F.filter(F.array(*(F.regexp_extract(piece, shape, 0) for shape in shapes)), lambda f: f != "")
            return F.transform(found, lambda f: F.struct(
                start.alias("start"), F.lit(0).alias("rank"), (start + F.length(f)).alias("end"), f.alias("found")))

        return with_value(F.substr(text, start + 1, F.lit(longest)), ends)

    none = F.array().cast(SPANS)
    starts = F.filter(matches(text, f"{FIGURES}|{NUMBER_START}", 0), lambda s: ~s["found"].rlike(r"\s"))
    numbers = F.when(text.rlike(NUMBER_HINT), F.flatten(F.transform(
        starts, lambda s: from_start(s["start"], NUMBERS, LONGEST_NUMBER)))).otherwise(none)
    addresses = F.when(text.rlike(ADDRESS_HINT), F.flatten(F.transform(
        matches(text, ADDRESS_START, 0), lambda s: from_start(s["start"], ADDRESSES, LONGEST_ADDRESS)))).otherwise(none)
    return F.concat(numbers, addresses)


def longest_apart(spans: Column) -> Column:
    """The longest spans that don't overlap, the first of equally long ones."""
    def step(kept: Column, span: Column) -> Column:
        return F.when(F.exists(kept, lambda k: (k["start"] < span["end"]) & (span["start"] < k["end"])), kept
                      ).otherwise(F.concat(kept, F.array(span)))

    by_length = F.array_sort(F.transform(spans, lambda s: F.struct((s["start"] - s["end"]).alias("order"), s.alias("span"))))
    return F.aggregate(F.transform(by_length, lambda s: s["span"]), F.array().cast(SPANS), step)


def features(found: Column, before: Column) -> Column:
    """Format and context of a proposal, as an array of numbers."""
    def of(digits: Column) -> Column:
        groups = F.regexp_extract_all(found, F.lit("[0-9]+"), F.lit(0))
        at = found.rlike(r"@|\(at\)|\[at\]")
        values = [F.length(digits), F.length(found), F.size(groups), F.array_max(F.transform(groups, F.length)),
                  F.length(F.regexp_replace(found, r"[^.]", "")), F.length(F.regexp_replace(found, r"[^/]", "")),
                  found.startswith("+"), found.contains("("), F.when(F.length(digits).between(14, 19), passes_luhn(digits)),
                  F.when(found.rlike(r"^[0-9]+(\.[0-9]+){3}$"), small_parts(found)), at,
                  found.rlike(r"(19|20)[0-9]{2}[-/. ]?[01][0-9][-/. ]?[0-3][0-9]"), before.rlike(TELLING),
                  F.length(F.get(groups, F.lit(0))), F.length(F.element_at(groups, F.when(F.size(groups) > 0, -1).otherwise(None))),
                  found.contains("(") == found.contains(")"), found.rlike(MIXED_DOTS), found.rlike("^[0-9]+( +[0-9]+)+$")]
        return F.transform(F.array(*(v.cast("double") for v in values)), lambda v: F.coalesce(v, F.lit(0.0)))

    return with_value(digits_of(found), of)


@dataclass
class ProposalJudge:
    """Fitted trees as text, one (weight, lines) each, and the least chance that counts."""

    trees: list[tuple[float, list[str]]]
    threshold: float

    def chance(self, values: Column) -> Column:
        """The chance of a proposal with these features, as a column expression."""
        def node(lines: list[str]) -> Column:
            line = lines.pop(0).strip()
            if line.startswith("Predict:"):
                return F.lit(float(line.split()[1]))
            number, limit = re.search(r"feature (\d+) <= ([-\d.E]+)", line).groups()
            below = node(lines)
            lines.pop(0)
            return F.when(F.get(values, F.lit(int(number))) <= float(limit), below).otherwise(node(lines))

        margin = sum((weight * node(list(lines)) for weight, lines in self.trees), F.lit(0.0))
        return 1 / (1 + F.exp(-2 * margin))


def read_trees(debug: str) -> list[tuple[float, list[str]]]:
    """The trees in the description that a fitted model prints."""
    trees = []
    for line in debug.splitlines():
        if head := re.match(r"\s*Tree \d+ \(weight ([-\d.E]+)\)", line):
            trees.append((float(head[1]), []))
        elif trees and line.strip():
            trees[-1][1].append(line)
    return trees


def training_rows(spans: DataFrame) -> DataFrame:
    """Examples and counterexamples (found, before, label) from certain spans."""
    found, kind = F.col("found"), F.col("rank")
    digits = digits_of(found)
    last = F.right(digits, F.lit(1)).cast("int")
    wrong = F.concat(F.substr(digits, F.lit(1), F.length(digits) - 1), ((last + 1 + kind % 3) % 10).cast("string"))
    date = F.concat(F.lit("20"), F.substr(digits, F.lit(1), F.lit(2)), F.lit("-0"), (last % 9 + 1).cast("string"), F.lit("-1"), last.cast("string"))

    def row(text: Column, label: int, before: Column = F.col("before")) -> Column:
        return F.struct(text.alias("found"), before.alias("before"), F.lit(label).alias("label"))

    plain = F.lit("the number ")
    extra = F.concat(F.lit(" "), F.substr(digits, F.lit(2), 1 + last % 3))
    less = F.regexp_replace(found, "[ .-][0-9]+$", "")
    local = F.ltrim(F.regexp_replace(found, r"^\+[0-9]+", ""))
    dashed = F.regexp_replace(F.regexp_replace(local, "^[^0-9]+", ""), r"[ ()]+", "-")
    spaced = F.regexp_replace(dashed, "-", " ")
    letters = F.regexp_replace(found, "[0-9]", "")
    examples = F.when(kind == 0, F.array(
        row(found, 1), row(letters, 1), row(F.regexp_replace(letters, "@", " (at) "), 1), row(F.regexp_replace(found, "@", " (at) "), 1),
        row(F.regexp_replace(F.regexp_replace(found, "@", "[at]"), r"\.", " [dot] "), 1),
        row(F.concat(F.regexp_replace(found, "@", " (at) "), F.lit(". Then")), 0))
    ).when(kind == 1, F.array(row(found, 1), row(F.concat(F.lit("9"), found, F.lit("99")), 0), row(F.concat(digits, F.lit(".50")), 0, plain))
    ).when(kind == 2, F.array(row(found, 1), row(F.regexp_replace(digits, "(....)(?=.)", "$1-"), 1), row(wrong, 0), row(F.concat(found, extra), 0),
                              row(F.regexp_replace(digits, "^(.{5})(.{5})", "$1 $2 "), 0), row(F.regexp_replace(digits, "^(.{5})(.{4})(.{5})", "$1 $2 $3 "), 0),
                              row(wrong, 0, plain), row(date, 0), row(F.substr(digits, F.lit(1), F.lit(9)), 0, plain))
    ).otherwise(F.array(row(found, 1), row(local, 1, F.when(local.rlike("^[0-9 ]+$"), "phone ").otherwise(F.col("before"))),
                        row(dashed, 1), row(spaced, 1, F.lit("phone ")), row(spaced, 0, plain), row(spaced, 0, F.lit("1204 377 ")), row(F.regexp_replace(dashed, "-", "."), 1),
                        row(F.regexp_replace(F.regexp_replace(found, r"^\+", ""), r"[ ()]+", "-"), 1, F.lit("phone ")),
                        row(digits, 0, plain), row(F.substr(digits, F.lit(1), F.lit(8)), 0, plain), row(date, 0, plain),
                        row(F.concat(found, extra), 0), row(F.concat(local, extra), 0),
                        row(F.concat(dashed, extra), 0), row(less, 0)))
    return spans.select(F.explode(examples).alias("r")).select("r.*").where("length(found) > 0")


def typical_spans(spark: SparkSession) -> DataFrame:
    """``TYPICAL`` spans of each kind, in the usual formats."""
    i = F.col("id")
    card = F.concat(F.lit("4"), F.lpad((i * 104_729_000_003 % 10**14).cast("string"), 14, "0"))
    checked = F.concat(card, F.element_at(F.filter(F.array(*(F.lit(str(d)) for d in range(10))), lambda d: passes_luhn(F.concat(card, d))), 1))
    area, line = F.lpad((i * 37 % 800 + 200).cast("string"), 3, "0"), F.lpad((i * 7919 % 10_000).cast("string"), 4, "0")
    phone = F.when(i % 3 == 0, F.concat(F.lit("+1 ("), area, F.lit(") 555-"), line)
                   ).when(i % 3 == 1, F.concat(F.lit("+1 "), area, F.lit("-555-"), line)
                          ).otherwise(F.concat(F.lit("+44 20 7946 "), line))
    found = [F.concat(F.lit("user"), i, F.lit("@mail"), i % 7, F.lit(".example.com")),
             F.concat_ws(".", F.lit(10), i, i * 7 % 256, F.lit(9)), checked, phone]
    before = F.get(F.array(*map(F.lit, ("mail to ", "from ", "and ", "call "))), (i % 4).cast("int"))
    return spark.range(TYPICAL).select(F.explode(F.array(*(
        F.struct(F.lit(rank).alias("rank"), f.alias("found"), before.alias("before")) for rank, f in enumerate(found)))).alias("s")).select("s.*")


def sample_spans(docs: DataFrame, sample: int) -> DataFrame:
    """rank, found and before of at most ``sample`` distinct certain spans, each kind having an equal share."""
    text = F.coalesce(F.col("text"), F.lit(""))
    spans = materialize(
        docs.select(text.alias("text")).select("text", F.explode(certain_spans(F.col("text"))).alias("s"))
        .select("s.rank", "s.found", before_of(F.col("text"), F.col("s.start")).alias("before"))
        .groupBy("rank", "found").agg(F.min("before").alias("before")), "certain-spans")
    chosen = [spans.where(F.col("rank") == rank).orderBy(F.xxhash64("found"), "found").limit(sample // len(KINDS))
              for rank in range(len(KINDS))]
    return reduce(DataFrame.unionByName, chosen)


def fit_judge(docs: DataFrame, sample: int = SAMPLE) -> ProposalJudge:
    """Trees and threshold from at most ``sample`` certain spans of ``docs`` and the typical ones."""
    spans = sample_spans(docs, sample).unionByName(typical_spans(docs.sparkSession))
    rows = materialize(training_rows(spans).select(
        array_to_vector(features(F.col("found"), F.col("before"))).alias("features"), F.col("label").cast("double").alias("label"),
        (F.pmod(F.xxhash64("found", "before"), F.lit(3)) == 0).alias("kept_out")).coalesce(1), "proposals")
    train, test = rows.where("not kept_out"), rows.where("kept_out")
    model = GBTClassifier(maxIter=8, maxDepth=4, seed=1).fit(train)
    # At most a few rows for each span.
    scored = sorted(((r.p, r.label) for r in model.transform(test).select(
        vector_to_array("probability")[1].alias("p"), "label").collect()), reverse=True)
    threshold, right = 0.999, 0
    for n, (p, label) in enumerate(scored, 1):
        right += label
        if p > 0.5 and right >= LEAST_PRECISION * n:
            threshold = min(threshold, p)
    return ProposalJudge(read_trees(model.toDebugString), threshold)


def before_of(text: Column, start: Column) -> Column:
    """The characters before a place that count as its context."""
    return F.substr(text, F.greatest(F.lit(1), start - (CONTEXT - 1)), F.least(start, F.lit(CONTEXT)))


def all_spans(text: Column, certain: Column, judge: ProposalJudge | None) -> Column:
    """Certain spans and, of the accepted proposals that touch none of them, the longest ones that are apart."""
    if judge is None:
        return certain

    def accepted(seen: Column, near: Column, span: Column) -> Column:
        first, last = span["start"] + seen["offset"], span["end"] + seen["offset"]
        own = span["start"].between(seen["head"], seen["head"] + PIECE - 1)
        free = ~F.exists(near, lambda c: (c["start"] < last) & (first < c["end"]))
        return own & free & (with_value(features(span["found"], before_of(seen["text"], span["start"])), judge.chance) >= judge.threshold)

    def named(span: Column, offset: Column) -> Column:
        """A proposal at its place in the whole text, with the kind that its format stands for."""
        digits = F.length(digits_of(span["found"]))
        rank = (F.when(span["found"].rlike(r"@|\(at\)|\[at\]"), 0).when(span["found"].rlike(r"^[0-9]+(\.[0-9]+){3}$"), 1)
                .when(digits >= 14, 2).otherwise(3))
        return F.struct((span["start"] + offset).alias("start"), rank.alias("rank"), (span["end"] + offset).alias("end"), span["found"].alias("found"))

    def in_piece(seen: Column) -> Column:
        near = F.filter(certain, lambda c: (c["start"] < seen["offset"] + F.length(seen["text"])) & (seen["offset"] < c["end"]))
        found = with_value(near, lambda n: F.filter(proposals(seen["text"]), lambda s: accepted(seen, n, s)))
        return F.transform(longest_apart(found), lambda s: named(s, seen["offset"]))

    def with_neighbours(pieces: Column) -> Column:
        def widen(piece: Column, i: Column) -> Column:
            head = F.coalesce(F.right(F.get(pieces, i - 1), F.lit(SEEN_BEFORE)), F.lit(""))
            tail = F.coalesce(F.left(F.get(pieces, i + 1), F.lit(LONGEST_ADDRESS)), F.lit(""))
            return F.struct(F.concat(head, piece, tail).alias("text"), F.length(head).alias("head"), (i * PIECE - F.length(head)).alias("offset"))
        return F.transform(pieces, widen)

    def apart(spans: Column) -> Column:
        """Without those that reach into the next piece's first one."""
        ends = before_each(spans, lambda at, s: F.when(s["start"] >= at, s["end"]).otherwise(at))
        return with_value(ends, lambda e: F.filter(spans, lambda s, i: s["start"] >= F.get(e, i)))

    more = F.flatten(F.transform(with_value(pieces_of(text), with_neighbours), in_piece))
    found = F.array_sort(F.concat(certain, with_value(F.array_sort(more), apart)))
    return F.when(text.rlike(NUMBER_HINT) | text.rlike(ADDRESS_HINT), found).otherwise(certain)


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; what overlaps is taken out with the first."""
    def cuts(ends: Column) -> Column:
        def cut(span: Column, i: Column) -> Column:
            at = F.get(ends, i)
            name = F.concat(F.lit("["), F.upper(F.get(F.array(*map(F.lit, KINDS)), span["rank"])), F.lit("]"))
            return F.struct(F.greatest(at, span["start"]).alias("start"), F.greatest(at, span["end"]).alias("end"),
                            F.when(span["start"] >= at, name).otherwise("").alias("name"))
        return F.transform(spans, cut)

    def blank(piece: Column, first: Column, cuts: Column) -> Column:
        def step(done: Column, cut: Column) -> Column:
            gap = F.substr(piece, done["at"] + 1, F.greatest(F.lit(0), cut["start"] - first - done["at"]))
            name = F.when(cut["start"] >= first, cut["name"]).otherwise("")
            return F.struct((cut["end"] - first).alias("at"), F.concat(done["text"], gap, name).alias("text"))

        own = F.filter(cuts, lambda c: (c["start"] < c["end"]) & (c["start"] < first + PIECE) & (first < c["end"]))
        return F.aggregate(own, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), step,
                           lambda done: F.concat(done["text"], F.substr(piece, done["at"] + 1)))

    ends = before_each(spans, lambda at, span: F.greatest(at, span["end"]))
    blanked = with_value(with_value(ends, cuts), lambda c: F.array_join(
        F.transform(pieces_of(text), lambda piece, i: blank(piece, i * PIECE, c)), ""))
    return F.when(F.size(spans) == 0, text).otherwise(blanked)


def find_personal_data(docs: DataFrame, judge: ProposalJudge | None) -> DataFrame:
    """doc_id with the arrays ``certain`` and ``spans`` of every row, and the redacted text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    found = with_value(text, lambda t: with_value(certain_spans(t), lambda c: with_value(
        all_spans(t, c, judge), lambda s: F.struct(c.alias("certain"), s.alias("spans"), redact(t, s).alias("redacted")))))
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")


def as_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(F.array(*map(F.lit, KINDS)), s["rank"]), s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of certain spans per document, a digest of them, and all spans found."""
    docs = read_documents(spark, base_dir)
    found = find_personal_data(docs, fit_judge(docs))

    def count(rank: int) -> Column:
        return F.size(F.filter("certain", lambda s: s["rank"] == rank)).cast("long")

    return found.select("doc_id", *(count(rank).alias(f"n_{kind}") for rank, kind in enumerate(KINDS)),
                        F.sha2(as_text(F.col("certain")), 256).alias("base_sha256"), as_text(F.col("spans")).alias("spans"))


def redact_documents(docs: DataFrame, judge: ProposalJudge | None) -> DataFrame:
    """``docs`` with redacted texts and, where there is such a column, their new n_chars.  Null texts stay null."""
    blanked = with_value(F.col("text"), lambda t: with_value(
        certain_spans(t), lambda c: with_value(all_spans(t, c, judge), lambda s: redact(t, s))))
    docs = docs.withColumn("text", F.when(F.col("text").isNotNull(), blanked))
    if "n_chars" in docs.columns:
        docs = docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return docs
