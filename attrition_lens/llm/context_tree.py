"""Score texts with a context tree over bytes, and with a word-frequency baseline.

The language model is context-tree weighting over binary decisions: a byte is
eight decisions, and each decision has a tree whose nodes are the last 0 to
``DEPTH`` bytes.  A node estimates its decision by Krichevsky and Trofimov's
rule from the counts of all training texts; going up, each node weighs its own
estimate against the product of its children's, and these weights mix the
estimates of all depths into one probability.  Text that the deepest context
has not seen is scored from the longest one that has.

Training counts are gathered over all training texts: byte strings of one more
than the depth, and words.  The tree is worked out from the distinct byte
strings.  If there are more than ``MOST_STRINGS``, it is cut into branches by the
last ``BRANCH`` bytes of the context: the nodes above are weighed from the
estimates of all branches, and then the branches are completed and score their
share of each text one after another, with the same result.  Word counts stay distributed, but for the words that make up at
least one in ``FREQUENT_SHARE`` tokens, of which there can be no more than that.

A null text is empty and is scored by its end alone.  Rows are scored one by
one, repeated ids too.  An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import starmap

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition_lens.llm.common import held_back, id_type, read_documents, slices, text_bytes
from attrition_lens.session import materialize

DEPTH = 5
#: The deepest contexts are kept when seen this often; rarer ones are scored a byte shorter.
LEAST_SEEN = 4
#: Byte strings that are held at once.
MOST_STRINGS = 1 << 22
BRANCH = 2
FREQUENT_SHARE = 1 << 22
BYTES_AT_ONCE = 1 << 22
_ONE, _EIGHT = np.uint64(1), np.uint64(8)


def byte_strings(texts: list[bytes], depth: int) -> np.ndarray:
    """Every byte of the texts with the ``depth`` bytes before it, each text ended by a zero byte."""
    row = np.frombuffer(bytes(depth) + bytes(depth).join([t + b"\0" for t in texts]), np.uint8)
    found = np.zeros(len(row) - depth, np.uint64)
    for i in range(depth + 1):
        found = (found << _EIGHT) | row[i:len(row) - depth + i]
    sizes = np.array([len(t) + 1 for t in texts])
    starts = np.r_[0, np.cumsum(sizes[:-1] + depth)]
    inside = np.ones(len(found), bool)
    for i in range(depth):
        inside[starts[1:] - 1 - i] = False
    return found[inside]


def tally(codes: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes in order, and how often each occurs."""
    if counts is None:
        codes = np.sort(codes)
    else:
        order = np.argsort(codes, kind="stable")
        codes, counts = codes[order], counts[order]
    first = np.flatnonzero(np.r_[len(codes) > 0, codes[1:] != codes[:-1]])
    if counts is None:
        return codes[first], np.diff(np.r_[first, len(codes)])
    return codes[first], np.add.reduceat(counts, first) if len(first) else counts


class Tally:
    """Adds up counts of codes, merging them when many have come together."""

    def __init__(self):
        self.parts, self.size = [], 0

    def add(self, codes: np.ndarray) -> None:
        self.parts.append(tally(codes))
        self.size += len(self.parts[-1][0])
        if self.size > 1 << 22 and len(self.parts) > 1:
            self.parts = [self.total()]
            self.size = 0

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        if not self.parts:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        return tally(*(np.concatenate(x) for x in zip(*self.parts, strict=True)))


def words_of(text: bytes) -> np.ndarray:
    """Hashes of the lower-cased words and of the end, which no word equals."""
    words = text.lower().split()
    words.append(b"")
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def count_corpus(docs: DataFrame, depth: int) -> DataFrame:
    """Counts (kind, code, n) of words and of byte strings over all of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, strings = Tally(), Tally()
        for group in grouped(batches):
            texts = group["text"].to_pylist()
            words.add(np.concatenate([words_of(t) for t in texts]))
            strings.add(byte_strings(texts, depth))
        for kind, (codes, counts) in (("word", words.total()), ("string", strings.total())):
            for start in range(0, len(codes), 1 << 16):
                part = codes[start:start + (1 << 16)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([kind] * len(part)), pa.array(part.view(np.int64)),
                     pa.array(counts[start:start + (1 << 16)], pa.int64())], names=["kind", "code", "n"])

    return (docs.select(text_bytes().alias("text")).mapInArrow(count, "kind string, code long, n long")
            .groupBy("kind", "code").agg(F.sum("n").alias("n")))


def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in groups of about ``BYTES_AT_ONCE`` bytes of text."""
    for batch in slices(batches):
        sizes = np.cumsum([len(t) for t in batch["text"].to_pylist()])
        start = 0
        while start < batch.num_rows:
            below = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, below + BYTES_AT_ONCE)))
            yield batch.slice(start, end - start)
            start = end


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, moved up by seven to be exact for small values."""
    up = x + 7
    below = np.zeros_like(x)
    for i in range(7):
        below += np.log(x + i)
    return (up - 0.5) * np.log(up) - up + 0.5 * math.log(2 * math.pi) + 1 / (12 * up) - 1 / (360 * up**3) - below


def low(n_bytes: int, more_bits: int = 0) -> np.uint64:
    """A mask of the last bytes and some bits before them."""
    return (_ONE << np.uint64(8 * n_bytes + more_bits)) - _ONE


def levels_of(strings: np.ndarray, counts: np.ndarray, depth: int, top: int = 0) -> list:
    """For each depth from ``top`` on, the byte strings cut to it and their counts; None above."""
    levels = [None] * (depth + 1)
    level, n = strings, counts
    for d in range(depth, top - 1, -1):
        if d < depth:
            level, n = tally(level & low(d + 1), n)
        levels[d] = (level, n)
    return levels


def chain_of(levels: list, j: int, top: int = 0) -> list[dict]:
    """For each depth from ``top`` on, the nodes of decision ``j`` with their own estimates."""
    chain = []
    for d in range(top, len(levels)):
        level, n = levels[d]
        prefix = level >> np.uint64(8 - j)
        first = np.flatnonzero(np.r_[len(prefix) > 0, prefix[1:] != prefix[:-1]])
        ones = np.add.reduceat(n * ((level >> np.uint64(7 - j)) & _ONE).astype(np.int64), first).astype(float)
        both = np.add.reduceat(n, first).astype(float)
        keys = prefix[first]
        parent = np.searchsorted(chain[-1]["keys"], keys & low(d - 1, j)) if chain else None
        own = (log_gamma(ones + 0.5) + log_gamma(both - ones + 0.5) - log_gamma(both + 1) - math.log(math.pi))
        chain.append({"keys": keys, "parent": parent, "own": own, "kt": (ones + 0.5) / (both + 1), "n": both})
    return chain


def weigh(chain: list[dict], children: np.ndarray | None = None) -> np.ndarray:
    """Sets the nodes' weights from the deepest up and returns the mixed estimates of the first level.

    ``children`` are the summed estimates below the deepest nodes; without them these are leaves.
    """
    below = None
    for d in range(len(chain) - 1, -1, -1):
        own = chain[d].pop("own")
        if below is not None:
            children = np.bincount(chain[d + 1]["parent"], weights=below, minlength=len(own))
        if children is None:
            chain[d]["weight"], below = np.ones(len(own)), own
        else:
            mixed = np.logaddexp(own, children)
            chain[d]["weight"], below = np.exp(own - mixed), mixed - math.log(2)
    return below


def branch_estimates(strings: np.ndarray, counts: np.ndarray, depth: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each decision: the nodes at depth ``BRANCH`` and their mixed estimates."""
    order = np.argsort(strings)
    levels = levels_of(strings[order], counts[order], depth, BRANCH)
    found = []
    for j in range(8):
        chain = chain_of(levels, j, BRANCH)
        found.append((chain[0]["keys"], weigh(chain)))
    return found


@dataclass
class Crown:
    """The nodes above all branches, and what they leave to the branches: (keys, done, rest) for each decision."""

    nodes: list[list[tuple[np.ndarray, np.ndarray]]]
    left: list[tuple[np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def fit(cls, strings: np.ndarray, counts: np.ndarray, branches: list[list[tuple[np.ndarray, np.ndarray]]]) -> Crown:
        """From the counted strings of ``BRANCH`` bytes and the estimates of all branches."""
        levels = levels_of(*tally(strings, counts), BRANCH - 1)
        nodes, left = [[None] * 8 for _ in range(BRANCH)], []
        for j in range(8):
            chain = chain_of(levels, j)
            keys, below = (np.concatenate(x) for x in zip(*(b[j] for b in branches), strict=True))
            parent = np.searchsorted(chain[-1]["keys"], keys & low(BRANCH - 1, j))
            weigh(chain, np.bincount(parent, weights=below, minlength=len(chain[-1]["keys"])))
            done, rest = 0.0, 1.0
            for d, node in enumerate(chain):
                if d:
                    done, rest = done[node["parent"]], rest[node["parent"]]
                nodes[d][j] = (node["keys"], (done + rest * node["kt"]).astype(np.float32))
                done, rest = done + rest * node["weight"] * node["kt"], rest * (1 - node["weight"])
            left.append((chain[-1]["keys"], done, rest))
        return cls(nodes, left)


@dataclass
class ContextTree:
    """For each depth and decision: the nodes in order, and their chance of a set bit."""

    depth: int
    nodes: list[list[tuple[np.ndarray, np.ndarray]]]
    strings: np.ndarray
    scores: np.ndarray

    @classmethod
    def fit(cls, strings: np.ndarray, counts: np.ndarray, depth: int, least_seen: int = LEAST_SEEN,
            crown: Crown | None = None) -> ContextTree:
        """The weighted tree of the counted byte strings, or with a ``crown`` the branches that they make up."""
        order = np.argsort(strings)
        strings, counts = strings[order], counts[order]
        top = BRANCH if crown else 0
        levels = levels_of(strings, counts, depth, top)
        nodes: list[list] = [[None] * 8 for _ in range(depth + 1)]
        total = np.zeros(len(strings))
        for j in range(8):
            chain = chain_of(levels, j, top)
            weigh(chain)
            done, rest = 0.0, 1.0
            if crown:
                keys, done, rest = crown.left[j]
                chain[0]["parent"] = np.searchsorted(keys, chain[0]["keys"] & low(top - 1, j))
                for d in range(top):
                    nodes[d][j] = crown.nodes[d][j]
            for d, node in enumerate(chain, top):
                if d:
                    done, rest = done[node["parent"]], rest[node["parent"]]
                node["chance"] = done + rest * node["kt"]
                if d < depth:
                    weight = node.pop("weight")
                    done, rest = done + rest * weight * node.pop("kt"), rest * (1 - weight)
                nodes[d][j] = (node["keys"], node["chance"].astype(np.float32))
            last = chain[-1]
            if depth:
                context = last["keys"] >> np.uint64(j)
                seen = np.add.reduceat(last["n"], start := np.flatnonzero(np.r_[len(context) > 0, context[1:] != context[:-1]]))
                # all nodes of a context share the fate of its first decision
                often = np.repeat(seen, np.diff(np.r_[start, len(context)])) >= least_seen
                last["chance"] = np.where(often, last["chance"], chain[-2]["chance"][last["parent"]])
                nodes[depth][j] = (last["keys"][often], last["chance"][often].astype(np.float32))
            own = last["chance"][np.searchsorted(last["keys"], strings >> np.uint64(8 - j))]
            bit = (strings >> np.uint64(7 - j)) & _ONE
            total += np.log10(np.where(bit == 1, own, 1 - own))
        return cls(depth, nodes, strings, total.astype(np.float32))

    def look_up(self, strings: np.ndarray) -> np.ndarray:
        """log10 of the chance of each string's last byte after the others, from the longest contexts seen."""
        total = np.zeros(len(strings))
        for j in range(8):
            chance, open_ = np.full(len(strings), 0.5), np.arange(len(strings))
            for d in range(self.depth, -1, -1):
                keys, chances = self.nodes[d][j]
                wanted = (strings[open_] & ((_ONE << np.uint64(8 * (d + 1))) - _ONE)) >> np.uint64(8 - j)
                if len(keys):
                    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                    hit = keys[at] == wanted
                    chance[open_[hit]] = chances[at[hit]]
                    open_ = open_[~hit]
            bit = (strings >> np.uint64(7 - j)) & _ONE
            total += np.log10(np.where(bit == 1, chance, 1 - chance))
        return total


class ScoreTable:
    """Hash table from byte strings to scores; strings that come anew are worked out once."""

    def __init__(self, tree: ContextTree):
        self.tree = tree
        self.bits = np.uint64(64 - max(12, int(3 * len(tree.strings)).bit_length()))
        self.free = np.uint64((1 << 64) - 1)
        self.keys = np.full(1 << (64 - int(self.bits)), self.free)
        self.values = np.zeros(len(self.keys), np.float32)
        self.room = len(self.keys) // 2 - len(tree.strings)
        self.put(tree.strings, tree.scores)

    def slot(self, codes: np.ndarray) -> np.ndarray:
        return ((codes * np.uint64(0x9E3779B97F4A7C15)) >> self.bits).astype(np.int64)

    def put(self, codes: np.ndarray, values: np.ndarray) -> None:
        at = self.slot(codes)
        while len(codes):
            empty = self.keys[at] == self.free
            self.keys[at[empty]] = codes[empty]
            placed = self.keys[at] == codes
            self.values[at[placed]] = values[placed]
            codes, values, at = codes[~placed], values[~placed], (at[~placed] + 1) % len(self.keys)

    def score(self, codes: np.ndarray) -> np.ndarray:
        at = self.slot(codes)
        found, key = self.values[at], self.keys[at]
        rest = np.flatnonzero(key != codes)
        at, new = at[rest], []
        while len(rest):
            key = self.keys[at]
            hit, gone = key == codes[rest], key == self.free
            found[rest[hit]] = self.values[at[hit]]
            new.append(rest[gone])
            stay = ~(hit | gone)
            rest, at = rest[stay], (at[stay] + 1) % len(self.keys)
        new = np.concatenate(new) if new else rest
        if len(new):
            distinct, back = np.unique(codes[new], return_inverse=True)
            scores = self.tree.look_up(distinct).astype(np.float32)
            found[new] = scores[back]
            if len(distinct) <= self.room:
                self.room -= len(distinct)
                self.put(distinct, scores)
        return found


def collect_counts(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts as arrays; callers check their number first."""
    table = counts.select("code", "n").toArrow()
    return (table["code"].to_numpy().view(np.uint64).copy(), table["n"].to_numpy().copy())


def branch_of(strings: np.ndarray) -> np.ndarray:
    return (strings >> _EIGHT) & low(BRANCH)


def shares_of(strings: DataFrame, most: int) -> list[tuple[int, int]]:
    """Ranges (first, last) of branches with at most ``most`` byte strings each, or with a single branch."""
    branch = F.shiftrightunsigned("code", 8).bitwiseAND(int(low(BRANCH)))
    # There are at most 65,536 branches.
    sizes = strings.groupBy(branch.alias("branch")).count().orderBy("branch").collect()
    starts, held = [0], 0
    for row in sizes:
        if held and held + row["count"] > most:
            starts.append(row["branch"])
            held = 0
        held += row["count"]
    return list(zip(starts, [s - 1 for s in starts[1:]] + [int(low(BRANCH))], strict=True))


def fit_shares(strings: DataFrame, depth: int, most: int) -> Iterator[tuple[int, int, ContextTree]]:
    """The tree in shares (first branch, last branch, tree), each worked out when it is asked for."""
    if depth <= BRANCH or strings.count() <= most:
        yield 0, int(low(BRANCH)), ContextTree.fit(*collect_counts(strings), depth)
        return
    branch = F.shiftrightunsigned("code", 8).bitwiseAND(int(low(BRANCH)))
    shares = [(a, b, strings.where(branch.between(a, b))) for a, b in shares_of(strings, most)]
    short = strings.groupBy(F.col("code").bitwiseAND(int(low(BRANCH))).alias("code")).agg(F.sum("n").alias("n"))
    crown = Crown.fit(*collect_counts(short), [branch_estimates(*collect_counts(share), depth) for _, _, share in shares])
    for a, b, share in shares:
        yield a, b, ContextTree.fit(*collect_counts(share), depth, crown=crown)


def score_share(docs: DataFrame, first: int, last: int, tree: ContextTree, depth: int) -> DataFrame:
    """row and more_score, what the bytes after contexts of these branches add to each text's score."""
    model = docs.sparkSession.sparkContext.broadcast(tree)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = model.value
        if not hasattr(tree, "table"):
            tree.table = ScoreTable(tree)
        for group in grouped(batches):
            texts = group["text"].to_pylist()
            yield pa.RecordBatch.from_arrays(
                [group["row"], pa.array(sum_scores(tree, texts, depth, first, last))], names=["row", "more_score"])

    scored = materialize(docs.select("row", "text").mapInArrow(score, "row long, more_score double"), "more-scores")
    model.destroy()
    return scored


def sum_scores(tree: ContextTree, texts: list[bytes], depth: int, first: int, last: int) -> np.ndarray:
    """For each text, the summed scores of its bytes after contexts of the branches ``first`` to ``last``."""
    strings = byte_strings(texts, depth)
    starts = np.r_[0, np.cumsum([len(t) + 1 for t in texts])[:-1]]
    if (first, last) == (0, int(low(BRANCH))):
        return np.add.reduceat(tree.table.score(strings).astype(float), starts)
    branch, scores = branch_of(strings), np.zeros(len(strings))
    mine = (branch >= first) & (branch <= last)
    scores[mine] = tree.table.score(strings[mine])
    return np.add.reduceat(scores, starts)


def score_texts(docs: DataFrame, training: DataFrame, depth: int = DEPTH, most_strings: int = MOST_STRINGS) -> DataFrame:
    """Scores of all rows of ``docs`` by models of the ``training`` rows.

    Adds to doc_id: n_tokens, n_known, train_tokens, base_score (by word
    frequency), score (log10 of the text's probability) and bits_per_byte.
    """
    spark = docs.sparkSession
    counts = materialize(count_corpus(training, depth), "corpus-counts")
    words, strings = counts.where("kind = 'word'"), counts.where("kind = 'string'")
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    shares = fit_shares(strings, depth, most_strings)
    first, last, tree = next(shares)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", text_bytes().alias("text"))
    if last < int(low(BRANCH)):
        # Rows keep their numbers while the shares take turns.
        rows = materialize(rows, "numbered-texts")
    frequent = max(1, tokens // FREQUENT_SHARE)
    model = spark.sparkContext.broadcast(
        (tree, *tally(*collect_counts(words.where(F.col("n") > frequent)))))
    del tree

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, known, uses = model.value
        if not hasattr(tree, "table"):
            tree.table = ScoreTable(tree)
        logs = np.log10(uses + 0.5)
        for group in grouped(batches):
            texts = group["text"].to_pylist()
            tokens_of = [words_of(t) for t in texts]
            ends = np.cumsum([len(t) for t in tokens_of])
            starts = np.r_[0, ends[:-1]]
            codes = np.concatenate(tokens_of)
            at = np.minimum(np.searchsorted(known, codes), max(0, len(known) - 1))
            hit = known[at] == codes if len(known) else np.zeros(len(codes), bool)
            part = np.where(hit, logs[at], 0.0) if len(known) else np.zeros(len(codes))
            rare = codes.view(np.int64)[~hit]
            yield pa.RecordBatch.from_arrays(
                [group["row"], group["doc_id"], pa.array(ends - starts),
                 pa.array(np.add.reduceat(hit.astype(np.int64), starts)), pa.array(np.add.reduceat(part, starts)),
                 pa.array(sum_scores(tree, texts, depth, first, last)), pa.array([len(t) + 1 for t in texts], pa.int64()),
                 pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(np.add.reduceat((~hit).astype(np.int64), starts))], pa.int32()),
                                          pa.array(rare))],
                names=["row", "doc_id", "n_tokens", "hits", "part", "score", "n_bytes", "rare"])

    scored = materialize(rows.mapInArrow(
        score, f"row long, doc_id {id_type(docs)}, n_tokens long, hits long, part double, score double, "
               "n_bytes long, rare array<long>"), "scores")
    model.destroy()
    # starmap lets go of each tree before the next one is worked out.
    more = list(starmap(lambda a, b, tree: score_share(rows, a, b, tree, depth), shares))
    if more:
        added = reduce(DataFrame.unionByName, more).groupBy("row").agg(F.sum("more_score").alias("more_score"))
        scored = scored.join(added, "row").withColumn("score", F.col("score") + F.col("more_score")).drop("more_score")
    rare = (scored.select("row", F.explode("rare").alias("code"))
            .join(words.where(F.col("n") <= frequent).select("code", "n"), "code")
            .groupBy("row").agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("n") + 0.5)).alias("rare_part")))
    unseen = F.col("n_tokens") - F.col("hits") - F.coalesce("rare_known", F.lit(0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_tokens") - unseen).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("part") + F.coalesce("rare_part", F.lit(0.0)) + unseen * math.log10(0.5)
         - F.col("n_tokens") * math.log10(tokens + 0.5 * (distinct + 1))).alias("base_score"),
        "score", (-F.col("score") / F.lit(math.log10(2)) / F.col("n_bytes")).alias("bits_per_byte"))


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's probability under models of the four fifths that are not held out."""
    docs, held_out = read_documents(spark, base_dir), held_back(5, 1)
    return score_texts(docs, docs.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
