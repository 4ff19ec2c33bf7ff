"""Repairs against a search through all edits of short conversations."""

import hashlib
import heapq
import random

import pytest

from attrition_lens.llm.turn_repair import conversation_digests, repair_conversations

SPACE = " \t\n\x0b\x0c\r"


def judged(turns):
    rows = sorted(turns, key=lambda r: (r[0] is not None, r[0] or 0, (r[1] or " ").encode() if r[1] is not None else b" ",
                                        (r[2] if r[2] is not None else " ").encode()))
    seen, found = set(), []
    for _, role, text in rows:
        role, text = " " if role is None else role, " " if text is None else text
        bare = text.strip(SPACE)
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None
        seen.add((role, text))
        found.append((role, text, fault))
    return found


def cheapest(rows):
    """The least (cost, letters) by trying all edits in order of cost."""
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, state, made = heapq.heappop(queue)
        if (i, state) in done:
            continue
        done.add((i, state))
        if i == len(rows) and state in ("", "a"):
            return cost, audit, made
        follows = "a" if state == "u" else "u"
        full = {"a": "assistant", "u": "user"}[follows]
        options = [(2, "I", i, follows, (full, ""))]
        if i < len(rows):
            role, text, fault = rows[i]
            options.append((3, "D", i + 1, state, None))
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                options.append((2 + extra, "R", i + 1, follows, (full, text)))
                if role[:1] == follows or (role[:1], state) == ("s", ""):
                    options.append((extra, "K", i + 1, role[0], (role, text)))
        for more, letter, j, after, turn in options:
            heapq.heappush(queue, (cost + more, audit + letter, j, after, made + ((turn,) if turn else ())))


def expected(turns):
    rows = judged(turns)
    cost, audit, made = cheapest(rows)
    numbers = {t for t, _, _ in turns if t is not None}
    pairs = [a[0][:1] + b[0][:1] for a, b in zip(rows, rows[1:])]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *(sum(r[2] == f for r in rows) for f in ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit,
            hashlib.sha256("\n".join(f"{role}:{text}" for role, text in made).encode()).hexdigest())


@pytest.mark.parametrize("chunk_turns", [1, 3, 1 << 16])
def test_equals_a_search_through_all_edits(spark, chunk_turns):
    """Chunks of a few turns make nearly every conversation cross a border."""
    draw = random.Random(11)
    # Roles and texts made up for the test.
    roles = ["user", "assistant"] * 6 + ["system", None, "tool", "", "User", "unknown"]
    texts = ["Yes.", "No!", "Why?\n", "cut off", "Well. then", "", None, " \t", "ends. ", "one. ", "two?"]
    conversations = {c: [(draw.choice([None, *range(9)]), draw.choice(roles), draw.choice(texts)) for _ in range(draw.randint(1, 11))]
                     for c in range(150)}
    rows = [(c, *turn, "kept out") for c, turns in conversations.items() for turn in turns]
    df = spark.createDataFrame([*rows, (None, 1, "user", "x", "y")], "conv_id long, turn long, role string, text string, chunk string")
    summary, repaired = repair_conversations(df.repartition(3), chunk_turns)
    digests = {r.conv_id: r.repaired_sha256 for r in conversation_digests(repaired).collect()}
    nothing = hashlib.sha256(b"").hexdigest()
    found = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, digests.get(r.conv_id, nothing))
             for r in summary.collect()}
    assert found == {c: expected(turns) for c, turns in conversations.items()}


def test_empty_table(spark):
    summary, repaired = repair_conversations(spark.createDataFrame([], "conv_id string, turn int, role string, text string"))
    assert summary.count() == repaired.count() == conversation_digests(repaired).count() == 0
