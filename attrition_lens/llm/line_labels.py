"""Keep or reject documents by labelling their lines with a conditional random field.

Each line is described by a few shares (symbols, capitals, digits, repeated
words, ...).  A linear-chain conditional random field weighs them together with
the label of the line before; Viterbi decoding marks each line as content or
boilerplate.  A document stays when content lines hold at least
``LEAST_CONTENT`` of the characters in its words, and when it passes two plain
limits: at least ``LEAST_WORDS`` words, and at most ``MOST_REPEATED`` percent
of them in repeated windows of ``REPEAT_WINDOW`` words.

The field is fitted on the lines of at most ``SAMPLE`` documents with a quality
label, each line taking its document's label.  As no document has both labels,
chains that join the start of a good one and of a bad one are added, so that the
field learns how content gives way to boilerplate within a page.  If there is no
labelled document, or only one label among them, every line counts as content.

A null or empty text has no words and is rejected.  Repeated rows are judged
one by one; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition_lens.llm.common import id_type, labelled_texts, read_documents, slices, text_bytes

SYMBOLS = b"#*$%&|<>"
LEAST_WORDS = 20
MOST_REPEATED = 30
REPEAT_WINDOW = 8
LEAST_CONTENT = 0.5
SAMPLE = 4000
#: Lines that training takes together; longer documents are split for it.
CHAIN = 32

_CAPITALS = bytes(range(65, 91))
_DIGITS = bytes(range(48, 58))
_MARKS = b"!?;:~_=+^{}[]\\/@"
FEATURES = 10


def describe_line(line: bytes, words: list[bytes], seen: bool) -> tuple[float, ...]:
    """The features of one line that has a word."""
    size = len(line)
    return (1.0, (size - len(line.translate(None, SYMBOLS))) / size * 4, (size - len(line.translate(None, _CAPITALS))) / size,
            (size - len(line.translate(None, _DIGITS))) / size, (size - len(line.translate(None, _MARKS))) / size * 4,
            1 - len(set(words)) / len(words), float(len(words) < 4), float(seen), min(size / len(words), 20) / 20,
            float(line.rstrip()[-1:] in b".!?"))


def describe_lines(text: bytes) -> tuple[np.ndarray, np.ndarray, int]:
    """Features and word bytes of each line with a word, and how many such lines repeat an earlier one."""
    seen, found, sizes, repeated = set(), [], [], 0
    for line in text.split(b"\n"):
        if words := line.split():
            again = line in seen
            repeated += again
            seen.add(line)
            found.append(describe_line(line, words, again))
            sizes.append(sum(map(len, words)))
    return np.array(found).reshape(-1, FEATURES), np.array(sizes, float), repeated


def fails_limits(n_words: int, n_repeated: int) -> bool:
    """True for texts that are too short or repeat themselves too much."""
    return n_words < LEAST_WORDS or 100 * n_repeated > MOST_REPEATED * n_words


def joined_chains(documents: list[np.ndarray], labels: list[int]) -> list[tuple[np.ndarray, list[int]]]:
    """Lines and labels of the start of each good document with that of a bad one, in turn first and last."""
    good, bad = ([d[:CHAIN // 2] for d, y in zip(documents, labels, strict=True) if y == label and len(d)] for label in (0, 1))
    chains = []
    for k, pair in enumerate(zip(good, bad, strict=False)):
        order = (0, 1) if k % 2 else (1, 0)
        chains.append((np.concatenate([pair[y] for y in order]), [y for y in order for _ in pair[y]]))
    return chains


@dataclass
class LineField:
    """Weights of a two-label chain; label 1 is boilerplate, label 0 scores nothing by itself."""

    weights: np.ndarray
    steps: np.ndarray

    def decode(self, lines: np.ndarray) -> np.ndarray:
        """The best label sequence, by Viterbi's algorithm."""
        scores = (lines @ self.weights).tolist()
        (to00, to01), (to10, to11) = self.steps.tolist()
        content, junk, back = 0.0, scores[0], []
        for score in scores[1:]:
            stay, leave = content + to00 >= junk + to10, junk + to11 >= content + to01
            back.append((0 if stay else 1, 1 if leave else 0))
            content, junk = (content + to00 if stay else junk + to10), (junk + to11 if leave else content + to01) + score
        labels = [int(junk > content)]
        for choice in reversed(back):
            labels.append(choice[labels[-1]])
        return np.array(labels[::-1])

    def content_share(self, lines: np.ndarray, sizes: np.ndarray) -> float:
        """The part of the characters in words that content lines hold."""
        return float((sizes * (self.decode(lines) == 0)).sum() / sizes.sum()) if len(lines) else 0.0

    def keeps(self, text: bytes, n_repeated: int) -> bool:
        """Whether a text with that many repeated words is worth keeping."""
        if fails_limits(len(text.split()), n_repeated):
            return False
        lines, sizes, _ = describe_lines(text)
        return self.content_share(lines, sizes) >= LEAST_CONTENT

    @classmethod
    def fit(cls, documents: list[np.ndarray], labels: list[int], rounds: int = 200) -> LineField:
        """Maximum likelihood, by forward and backward sums over all chains at once."""
        if len(set(labels)) < 2:
            return cls(np.r_[-1.0, np.zeros(FEATURES - 1)], np.zeros((2, 2)))
        chains = [(d[i:i + CHAIN], [y] * len(d[i:i + CHAIN])) for d, y in zip(documents, labels, strict=True) for i in range(0, len(d), CHAIN)]
        chains += joined_chains(documents, labels)
        x, inside = np.zeros((CHAIN, len(chains), FEATURES)), np.zeros((CHAIN, len(chains)))
        for k, (lines, _) in enumerate(chains):
            x[:len(lines), k], inside[:len(lines), k] = lines, 1
        y = np.zeros_like(inside)
        for k, (_, own) in enumerate(chains):
            y[:len(own), k] = own
        pairs = inside[1:]
        known = np.array([[(pairs * (y[:-1] == a) * (y[1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
        theta, mean, square = np.zeros(FEATURES + 4), 0.0, 0.0
        for step in range(1, rounds + 1):
            weights, steps = theta[:FEATURES], theta[FEATURES:].reshape(2, 2)
            score = np.stack([np.zeros_like(inside), (x @ weights) * inside], -1)
            forward, backward = np.zeros_like(score), np.zeros_like(score)
            forward[0] = score[0]
            for t in range(1, CHAIN):
                moved = np.logaddexp.reduce(forward[t - 1][:, :, None] + steps, 1) + score[t]
                forward[t] = np.where(inside[t][:, None] > 0, moved, forward[t - 1])
            for t in range(CHAIN - 2, -1, -1):
                moved = np.logaddexp.reduce(steps + (score[t + 1] + backward[t + 1])[:, None, :], 2)
                backward[t] = np.where(inside[t + 1][:, None] > 0, moved, 0)
            total = np.logaddexp.reduce(forward[-1], 1)
            junk = np.exp(forward[..., 1] + backward[..., 1] - total) * inside
            both = np.exp(forward[:-1, :, :, None] + steps + (score[1:] + backward[1:])[:, :, None, :] - total[:, None, None])
            slope = np.r_[np.einsum("tk,tkf->f", y - junk, x), (known - (both * pairs[..., None, None]).sum((0, 1))).ravel()]
            slope = slope / inside.sum() - 1e-3 * theta
            mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
            theta = theta + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        return cls(theta[:FEATURES], theta[FEATURES:].reshape(2, 2))


def fit_lines(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> LineField:
    """A field for ``docs`` from the quality labels (1 good, 0 not) of at most ``sample`` of them."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [describe_lines(t)[0].astype("<f4").tobytes() for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["quality"], pa.array(found, pa.binary())], names=["quality", "lines"])

    # At most ``sample`` rows.
    rows = (labelled_texts(docs, labels, "quality", sample)
            .mapInArrow(describe, "quality int, lines binary").toArrow().to_pylist())
    rows = [(np.frombuffer(r["lines"], "<f4").reshape(-1, FEATURES).astype(float), 1 - r["quality"]) for r in rows if r["lines"]]
    return LineField.fit([r[0] for r in rows], [r[1] for r in rows])


def repeated_words(words: list[list[bytes]], window: int = REPEAT_WINDOW) -> np.ndarray:
    """For each text, how many of its words lie in windows that it has twice or more."""
    sizes = np.array([len(w) for w in words])
    text = np.repeat(np.arange(len(words)), sizes)
    hashes = np.fromiter((hash(x) for w in words for x in w), np.int64, int(sizes.sum())).view(np.uint64)
    n = len(hashes) - window + 1
    if n < 1:
        return np.zeros(len(words), np.int64)
    windows = np.zeros(n, np.uint64)
    for i in range(window):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashes[i:n + i]
    windows ^= text[:n].astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
    whole = np.flatnonzero(text[:n] == text[window - 1:])
    order = whole[np.argsort(windows[whole], kind="stable")]
    same = windows[order[1:]] == windows[order[:-1]]
    twice = order[np.r_[same, False] | np.r_[False, same]] if len(order) else order
    change = np.zeros(len(hashes) + 1, np.int64)
    change[twice] += 1
    change[twice + window] -= 1
    return np.bincount(text[np.cumsum(change[:-1]) > 0], minlength=len(words))


def judge_documents(docs: DataFrame, field: LineField) -> DataFrame:
    """Counts, share of content and verdict for every row of ``docs``."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch["text"].to_pylist()
            words = [t.split() for t in texts]
            again = repeated_words(words)
            counts, content, kept, failed = [], [], [], []
            for text, own, n_again in zip(texts, words, again.tolist(), strict=True):
                lines, sizes, n_lines = describe_lines(text)
                share = field.content_share(lines, sizes)
                counts.append((len(own), len(b"".join(own).decode("utf-8", "replace")),
                               len(text) - len(text.translate(None, SYMBOLS)), n_lines, n_again))
                failed.append(fails_limits(len(own), n_again))
                content.append(share)
                kept.append(not failed[-1] and share >= LEAST_CONTENT)
            columns = list(zip(*counts, strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c, pa.int64()) for c in columns), pa.array(failed, pa.bool_()),
                 pa.array(content, pa.float64()), pa.array(kept, pa.bool_())],
                names=["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       "base_failed", "content_share", "kept"])

    return docs.select("doc_id", text_bytes().alias("text")).mapInArrow(
        judge, f"doc_id {id_type(docs)}, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
               "n_repeat_words long, base_failed boolean, content_share double, kept boolean")


def read_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/labels.parquet")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality counts of every document and whether it is worth keeping."""
    docs = read_documents(spark, base_dir)
    return judge_documents(docs, fit_lines(docs, read_labels(spark, base_dir)))


def keep_documents(docs: DataFrame, field: LineField) -> DataFrame:
    """The rows of ``docs``, with all their columns, that are worth keeping."""
    place = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [(t or "").encode() for t in batch.column(place).to_pylist()]
            again = repeated_words([t.split() for t in texts]).tolist()
            yield batch.filter(pa.array([field.keeps(t, n) for t, n in zip(texts, again, strict=True)], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
