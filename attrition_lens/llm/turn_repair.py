"""Repair the order of speakers in conversations with the cheapest edits.

A good conversation has an optional system turn and then pairs of a user and an
assistant turn, and may be empty. Turns are judged first: *blank* without a
visible character, *duplicate* if role and text came before in the conversation,
*truncated* if the text does not end a sentence. Then each turn is kept (K),
given the role user or assistant (R, cost 2) or deleted (D, cost 3), and empty
user or assistant turns are inserted (I, cost 2). Blank and duplicate turns must
go, and a truncated turn that stays adds 1. Among the cheapest repairs, the one
whose letters come first in the alphabet is taken.

This is a shortest path through four states (nothing yet, after system, after
user, after assistant), solved backwards over chunks of turns, so that a
conversation of any length is spread over many tasks:

1. Every chunk is solved from a speculative vector of costs at its end, as if the
   conversation ended there. For nearly all conversations that is true.
2. Chunks whose successor found other costs at the border are solved again, until
   all vectors agree but for a constant, which changes no decision. Paths through
   different states soon meet, so this takes few rounds.
3. With the costs known everywhere, the repair is traced forwards. The chunks of
   a long conversation first tell to which state each state leads them.

Turns are taken by ``turn`` (nulls first), then role and text. A null role or text
counts as one blank. Rows that repeat are duplicates. Rows without a ``conv_id``
belong to no conversation and are left out. An empty table gives empty results.
Other columns are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attrition_lens.session import materialize

CHUNK_TURNS = 1 << 16
_SPACE = r"\x20\x09-\x0D"

# States, and what turn may follow in each.
START, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_ROLE = {USER: "user", ASSISTANT: "assistant"}
_INITIAL = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
#: Cost of ending in each state.
_FINAL = (0, 4, 2, 0)
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1

# A turn is one letter: its role's initial (x for others), in upper case if truncated, or d if it must go.
# Its initial is then kept in a second string.


# --- shortest paths -------------------------------------------------------

def _kept(letter: str, state: int) -> int | None:
    """State after keeping a turn, if it may follow."""
    after = _INITIAL.get(letter.lower())
    return after if after is not None and (after == _NEXT[state] or (state, after) == (START, SYSTEM)) else None


@lru_cache(maxsize=None)
def _costs_before(letter: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """Least cost from each state before a turn, given those behind it."""
    found = []
    for state in range(4):
        options = [DELETE + after[state]]
        if letter != "d":
            extra = TRUNCATED * letter.isupper()
            options.append(REROLE + extra + after[_NEXT[state]])
            kept = _kept(letter, state)
            if kept is not None:
                options.append(extra + after[kept])
        found.append(min(options))
    for _ in range(2):
        found = [min(cost, INSERT + found[_NEXT[state]]) for state, cost in enumerate(found)]
    return tuple(found)


@lru_cache(maxsize=None)
def _relative(costs: tuple[int, ...]) -> tuple[int, ...]:
    least = min(costs)
    return tuple(c - least for c in costs)


@lru_cache(maxsize=None)
def _edit(letter: str, after: tuple[int, ...], state: int) -> tuple[str, int, int, tuple]:
    """The edits up to and including a turn: letters, next state, cost, and the turns that come out.

    Each of those is (is it the turn itself, its new role or none).
    """
    costs, edits, made, spent = _costs_before(letter, after), "", (), 0
    while True:
        if DELETE + after[state] == costs[state]:
            return edits + "D", state, spent + DELETE, made
        if INSERT + costs[_NEXT[state]] == costs[state]:
            state = _NEXT[state]
            edits, spent, made = edits + "I", spent + INSERT, (*made, (False, _ROLE[state]))
            continue
        extra, kept = TRUNCATED * letter.isupper(), _kept(letter, state)
        if kept is not None and extra + after[kept] == costs[state]:
            return edits + "K", kept, spent + extra, (*made, (True, None))
        state = _NEXT[state]
        return edits + "R", state, spent + REROLE + extra, (*made, (True, _ROLE[state]))


def _vectors(letters: str, end: tuple[int, ...]) -> list[tuple[int, ...]]:
    """Relative costs behind each turn, last turn first, and before the first turn."""
    found = [end]
    for letter in reversed(letters):
        found.append(_relative(_costs_before(letter, found[-1])))
    return found


def _as_text(costs: tuple[int, ...]) -> str:
    return ",".join(map(str, costs))


def _from_text(costs: str) -> tuple[int, ...]:
    return tuple(map(int, costs.split(",")))


# --- turns and chunks -----------------------------------------------------

def judged_turns(turns: DataFrame) -> DataFrame:
    """Every turn in order with its fault; ``at`` numbers the turns of a conversation without gaps in each chunk."""
    keys = ["conv_id", "role", "text"]
    rows = (turns.where("conv_id is not null")
            .select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
            .groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies")))
    place = F.struct(F.col("turn").isNotNull().alias("has_turn"), "turn")
    first = rows.groupBy(*keys).agg(F.min(place).alias("first"))
    marked = (rows.join(first, keys)
              .select(*keys, "turn", (place != F.col("first")).alias("again"), F.explode(F.sequence(F.lit(1), "copies")).alias("copy")))
    fault = (F.when(~F.col("text").rlike(f"[^{_SPACE}]"), "blank").when(F.col("again") | (F.col("copy") > 1), "duplicate")
             .when(~F.col("text").rlike(rf"[.!?][{_SPACE}]*\z"), "truncated"))
    order = ["conv_id", "turn", "role", "text", "copy"]
    return materialize(marked.withColumn("fault", fault).repartitionByRange(*order).sortWithinPartitions(*order)
                       .select("conv_id", "turn", "role", "text", "fault", F.monotonically_increasing_id().alias("at")), "turns")


def _chunks(judged: DataFrame, size: int) -> DataFrame:
    """Turns as letters, a chunk a row, with the number of the next chunk and the initial it starts with."""
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin(*_INITIAL), initial).otherwise("x")
    letter = (F.when(F.col("fault").isin("blank", "duplicate"), "d").when(F.col("fault") == "truncated", F.upper(known))
              .otherwise(known))

    def joined(field: str) -> Column:
        return F.array_join(F.transform("held", lambda x: x[field]), "")

    chunks = materialize(
        judged.select("conv_id", F.floor(F.col("at") / size).alias("chunk"), "at", letter.alias("letter"), known.alias("initial"))
        .groupBy("conv_id", "chunk").agg(F.array_sort(F.collect_list(F.struct("at", "letter", "initial"))).alias("held"))
        .select("conv_id", "chunk", F.col("held")[0]["at"].alias("first_at"), joined("letter").alias("letters"),
                joined("initial").alias("initials")), "turn-chunks")
    order = Window.partitionBy("conv_id").orderBy("chunk")
    links = chunks.select("conv_id", "chunk", F.lead("chunk").over(order).alias("next"), F.lag("chunk").over(order).alias("previous"),
                          F.lead(F.substring("initials", 1, 1)).over(order).alias("next_initial"))
    return materialize(chunks.join(links, ["conv_id", "chunk"]), "linked-chunks")


def _map(df: DataFrame, keep: list[str], added: str, work: Callable[[dict], dict]) -> DataFrame:
    """Columns ``keep`` of each row and those that ``work`` makes of the row."""
    names = [c.split()[0] for c in added.split("; ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                made = [work(row) for row in part.to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*(part[c] for c in keep), *(pa.array([m[c] for m in made], types[c]) for c in names)], names=[*keep, *names])

    spark_types = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in df.select(*keep).schema), *added.split("; ")])
    types = {"start": pa.string(), "exits": pa.list_(pa.int32()), "audit": pa.string(), "cost": pa.int64(), "illegal": pa.int64(),
             "made": pa.list_(pa.struct([("at", pa.int64()), ("role", pa.string())]))}
    return df.mapInArrow(run, spark_types)


def _settle(chunks: DataFrame) -> DataFrame:
    """``chunks`` with ``end``, the relative costs behind each, once all borders agree."""
    def solve(df: DataFrame) -> DataFrame:
        return _map(df, ["conv_id", "chunk", "next", "end"], "start string",
                    lambda row: {"start": _as_text(_vectors(row["letters"], _from_text(row["end"]))[-1])})

    solved = materialize(solve(chunks.withColumn("end", F.lit(_as_text(_FINAL)))), "chunk-costs")
    while True:
        starts = solved.select("conv_id", F.col("chunk").alias("next"), F.col("start").alias("found"))
        wrong = solved.join(starts, ["conv_id", "next"]).where("found != end").select("conv_id", "chunk", F.col("found").alias("end"))
        if wrong.isEmpty():
            return chunks.join(solved.select("conv_id", "chunk", "end"), ["conv_id", "chunk"])
        again = solve(chunks.join(wrong, ["conv_id", "chunk"]))
        solved = materialize(solved.join(wrong, ["conv_id", "chunk"], "left_anti").unionByName(again), "chunk-costs")


def _with_entry(chunks: DataFrame) -> DataFrame:
    """``chunks`` with ``entry``, the state in which the repair reaches each."""
    def leads_to(row: dict) -> dict:
        vectors, exits = _vectors(row["letters"], _from_text(row["end"])), []
        for state in range(4):
            for letter, after in zip(row["letters"], reversed(vectors[:-1]), strict=True):
                state = _edit(letter, after, state)[1]
            exits.append(state)
        return {"exits": exits}

    several = chunks.where("next is not null or previous is not null")
    exits = _map(several, ["conv_id", "chunk"], "exits array<int>", leads_to)
    # A few numbers for each chunk of a conversation.
    entries = (exits.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("chunk", "exits"))).alias("held"))
               .select("conv_id", F.expr("""inline(aggregate(held, named_struct('state', 0, 'found', cast(array() as array<struct<chunk: bigint, entry: int>>)),
                   (a, x) -> named_struct('state', x.exits[a.state],
                                          'found', array_append(a.found, named_struct('chunk', x.chunk, 'entry', a.state))),
                   a -> a.found))""")))
    return chunks.join(entries, ["conv_id", "chunk"], "left").withColumn("entry", F.coalesce("entry", F.lit(START)))


def _trace(row: dict) -> dict:
    letters, state, cost, edits, made = row["letters"], row["entry"], 0, [], []
    for i, (letter, after) in enumerate(zip(letters, reversed(_vectors(letters, _from_text(row["end"]))[:-1]), strict=True)):
        done, state, spent, turns = _edit(letter, after, state)
        edits.append(done)
        cost += spent
        made += [{"at": row["first_at"] + i if own else None, "role": role} for own, role in turns]
    while row["next"] is None and _FINAL[state]:
        state = _NEXT[state]
        edits.append("I")
        cost += INSERT
        made.append({"at": None, "role": _ROLE[state]})
    initials = row["initials"] + (row["next_initial"] or "")
    illegal = sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(initials, initials[1:])))
    return {"audit": "".join(edits), "cost": cost, "illegal": illegal, "made": made}


# --- results --------------------------------------------------------------

def repair_conversations(turns: DataFrame, chunk_turns: int = CHUNK_TURNS) -> tuple[DataFrame, DataFrame]:
    """A summary of each conversation, and the repaired turns.

    The summary has conv_id, gaps (turn numbers that are missing between the
    first and the last), the number of blank, duplicate and truncated turns and of
    illegal neighbours, the cost and the edits (``audit``). The turns have conv_id,
    role and text, in the order of chunk and place.
    """
    judged = judged_turns(turns)
    traced = materialize(_map(_with_entry(_settle(_chunks(judged, chunk_turns))), ["conv_id", "chunk"],
                              "audit string; cost long; illegal long; made array<struct<at: bigint, role: string>>", _trace), "repairs")
    edits = traced.groupBy("conv_id").agg(
        F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("chunk", "audit"))), lambda x: x["audit"]), "").alias("audit"))
    faults = judged.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.coalesce(F.col("fault") == f, F.lit(False))).alias(f) for f in ("blank", "duplicate", "truncated")])
    made = traced.select("conv_id", "chunk", F.posexplode("made").alias("place", "made")).select(
        "conv_id", "chunk", "place", F.col("made.at").alias("at"), F.col("made.role").alias("new_role"))
    repaired = made.join(judged.select("at", "role", "text"), "at", "left").select(
        "conv_id", "chunk", "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return faults.join(edits, "conv_id"), repaired


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, read as a stream in their order."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        for batch in batches:
            done = []
            for conv, line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist(), strict=True):
                if running is None or conv != current:
                    if running is not None:
                        done.append((current, running.hexdigest()))
                    current, running = conv, hashlib.sha256(line.encode())
                else:
                    running.update(b"\n" + line.encode())
            yield _digest_rows(done, batch.schema.field("conv_id").type)
            kind = batch.schema.field("conv_id").type
        if running is not None:
            yield _digest_rows([(current, running.hexdigest())], kind)

    lines = repaired.select("conv_id", "chunk", "place", F.concat("role", F.lit(":"), "text").alias("line"))
    return (lines.repartition("conv_id").sortWithinPartitions("conv_id", "chunk", "place").select("conv_id", "line")
            .mapInArrow(digest, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string"))


def _digest_rows(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], kind), pa.array([r[1] for r in rows], pa.string())],
                                      names=["conv_id", "repaired_sha256"])
