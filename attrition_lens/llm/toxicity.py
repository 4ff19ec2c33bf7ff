"""Score texts for toxicity with a subsequence string kernel on their words.

Two words are alike when they share subsequences of four letters; letters in
between cost a factor each, so ``idixot`` stays close to ``idiot``.  A support
vector machine separates words of toxic texts from others in the space that
this kernel spans over a few hundred landmark words (Nyström's approximation).
Marks inside words are taken out and digits that stand for letters are read as
such first, and letters set apart by blanks are put together.

The machine's decision is linear in a word's subsequences once it is trained,
so it is folded into one table of weights per subsequence.  Words are scored by
looking it up, and a text by its two most toxic words, turned into a
probability that is fitted on labelled texts whose words trained nothing.

Training takes at most ``SAMPLE`` labelled documents.  If they hold one label
only, every text gets the share of that label.  A null or empty text has no
word and gets the score of harmless ones; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition_lens.llm.common import held_back, id_type, labelled_texts, read_documents, slices, text_bytes
from attrition_lens.session import materialize

SAMPLE = 24_000
LANDMARKS = 320
TRAINING_WORDS = 12_000
#: What each letter in between costs.
DECAY = 0.5
TOXIC_FROM = 0.3
LONGEST = 16
CACHED_WORDS = 600_000
#: Word scores outside these limits say no more than the limits do.
CLIP = (-1.0, 3.0)
#: Places of the second, third and fourth letter after the first: at most two letters lie in between.
GAPS = [(1, 2, 3), (1, 2, 4), (1, 3, 4), (2, 3, 4), (1, 2, 5), (1, 3, 5), (1, 4, 5), (2, 3, 5), (2, 4, 5), (3, 4, 5)]
#: Subsequences are numbered by a hash below this.
CODES = 1 << 20

#: Capitals as small letters, and digits as the letters they imitate.
_READ_AS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ013457", b"abcdefghijklmnopqrstuvwxyzoieast")
_LEFT_OUT = bytes(b for b in range(128) if not chr(b).isalnum() and b not in b" \t\n\r\x0b\x0c")
_SPACED = re.compile(rb"(?<!\S)(?:[a-z]\s){3,}[a-z](?!\S)")
_LETTER = np.array([60 if b == 94 else 61 if b == 36 else b - 96 if 97 <= b <= 122 else 27 + b % 32 if b > 127 else 0
                    for b in range(256)])


def words_of(text: bytes) -> set[bytes]:
    """The distinct words as they are read; overlong ones in overlapping pieces."""
    text = text.translate(_READ_AS, _LEFT_OUT)
    words = set(text.split())
    words.update(b"".join(m.split()) for m in _SPACED.findall(text))
    for word in [w for w in words if len(w) > LONGEST]:
        words.remove(word)
        words.update(word[i:i + LONGEST] for i in range(0, len(word), LONGEST // 2))
    return words


def subsequences(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of each word's subsequences and their weights, scaled to length one; unused places weigh nothing."""
    width = LONGEST + 2
    letters = np.frombuffer(b"".join((b"^" + w + b"$").ljust(width, b"\0") for w in words), np.uint8)
    letters = _LETTER[letters].reshape(-1, width)
    codes, weights = [], []
    for gaps in GAPS:
        span = gaps[-1]
        taken = [letters[:, at:width - span + at] for at in (0, *gaps)]
        code = ((taken[0] * 64 + taken[1]) * 64 + taken[2]) * 64 + taken[3]
        codes.append(code * 0x9E3779B1 % (1 << 32) // ((1 << 32) // CODES))
        weights.append(np.where(np.minimum.reduce(taken) > 0, DECAY ** (span - 3), 0))
    codes, weights = np.concatenate(codes, 1), np.concatenate(weights, 1)
    return codes, weights / np.maximum(np.sqrt((weights**2).sum(1, keepdims=True)), 1e-9)


def with_insertions(words: list[bytes]) -> list[bytes]:
    """The words of five letters or more with one letter put into them, at places and of kinds that vary.

    What grows too long is cut to its first piece, as in :func:`words_of`.
    """
    return [(w[:at] + bytes([97 + (7 * k + at) % 26]) + w[at:])[:LONGEST] for k, w in enumerate(words) if len(w) > 4
            for at in (2, len(w) // 2 + 1, len(w) - 1)]


def train_words(toxic: dict[bytes, int], harmless: dict[bytes, int], penalty: float = 1e-5) -> np.ndarray:
    """Weights per subsequence, and a last one for all words: a machine with squared hinge loss.

    Takes words with the number of texts that have them; common words weigh more.
    """
    uses = np.sqrt([*toxic.values(), *harmless.values()])
    toxic, harmless = list(toxic), list(harmless)
    inserted = with_insertions(toxic[:LANDMARKS // 2])
    landmarks = toxic[:LANDMARKS // 2] + harmless[:LANDMARKS // 2]
    codes, weights = subsequences(toxic + harmless + inserted)
    own_codes, own_weights = subsequences(landmarks)
    kernel, table = np.zeros((len(codes), len(landmarks))), np.zeros(CODES)
    for j in range(len(landmarks)):
        np.add.at(table, own_codes[j], own_weights[j])
        kernel[:, j] = (table[codes] * weights).sum(1)
        table[own_codes[j]] = 0
    at = list(range(len(toxic[:LANDMARKS // 2]))) + list(range(len(toxic), len(toxic) + len(harmless[:LANDMARKS // 2])))
    values, vectors = np.linalg.eigh((kernel[at] + kernel[at].T) / 2)
    use = values > 1e-4
    root = vectors[:, use] / np.sqrt(values[use])
    x = np.c_[kernel @ root, np.ones(len(kernel))]
    y = np.r_[np.ones(len(toxic)), -np.ones(len(harmless)), np.ones(len(inserted))]
    cost = np.r_[uses, np.full(len(inserted), uses[0] / 8)]
    cost = np.where(y > 0, cost / cost[y > 0].sum(), cost / cost[y < 0].sum()) / 2
    w = np.zeros(x.shape[1])
    for _ in range(30):
        inside = y * (x @ w) < 1
        part = x[inside] * cost[inside, None]
        new = np.linalg.solve(part.T @ x[inside] + penalty * np.eye(len(w)), part.T @ y[inside])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    for beta, own, weight in zip(root @ w[:-1], own_codes, own_weights, strict=True):
        np.add.at(table, own, beta * weight)
    return np.r_[table, w[-1]].astype(np.float32)


@dataclass
class ToxicityModel:
    """Weights of subsequences, and of a constant and the two highest word scores."""

    table: np.ndarray
    calibration: np.ndarray

    def top_words(self, texts: list[bytes], cache: dict[bytes, float]) -> np.ndarray:
        """The two highest word scores of each text, -2 where it has no such word."""
        words = [words_of(t) for t in texts]
        if new := list(set().union(*words).difference(cache)):
            if len(cache) + len(new) > CACHED_WORDS:
                cache.clear()
                new = list(set().union(*words))
            for start in range(0, len(new), 4096):
                codes, weights = subsequences(part := new[start:start + 4096])
                cache.update(zip(part, ((self.table[codes] * weights).sum(1) + self.table[-1]).tolist(), strict=True))
        return np.array([sorted([-2.0, -2.0, *map(cache.__getitem__, w)])[-2:][::-1] for w in words]).reshape(-1, 2)

    def score(self, top: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.calibration[0] + np.clip(top, *CLIP) @ self.calibration[1:], -30, 30)))


def fit_probability(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression with a light penalty, by Newton's method."""
    x, w = np.c_[np.ones(len(x)), np.clip(x, *CLIP)], np.zeros(x.shape[1] + 1)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (y - p) - 0.05 * w
        w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(len(w)), slope)
    return w


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """A model from the labels (1 toxic, 0 not) of at most ``sample`` rows of ``docs``."""
    rows = materialize(labelled_texts(docs, labels, "toxic", sample).select(
        "toxic", "text", (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2)) == 0).alias("for_words")), "labelled")

    def list_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = [words_of(t) for t in batch["text"].to_pylist()]
            repeat = pa.array(np.repeat(np.arange(len(words)), [len(w) for w in words]))
            kinds = pa.array([min(map(xxhash.xxh3_64_intdigest, w), default=0) for w in words], pa.uint64())
            yield pa.RecordBatch.from_arrays([pa.array([x for w in words for x in w], pa.binary()),
                                              batch["toxic"].take(repeat), kinds.view(pa.int64()).take(repeat)],
                                             names=["word", "toxic", "kind"])

    sizes = {r.toxic: r["count"] for r in rows.where("for_words").groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel(np.zeros(CODES + 1, np.float32), np.array([30.0 if 1 in sizes else -30.0, 0, 0]))
    share = sizes[1] / (sizes[0] + sizes[1])
    # Near copies mostly share their least word hash; each kind of text counts once, or their words would seem telling.
    counts = (rows.where("for_words").select("text", "toxic").mapInArrow(list_words, "word binary, toxic int, kind long")
              .groupBy("word", "kind").agg(F.max("toxic").alias("toxic"))
              .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")))
    excess = (F.col("toxic") - F.col("n") * share) / F.sqrt(F.col("n") * share)
    marked = counts.where((excess > 4) & (F.col("toxic") > 0.7 * F.col("n"))).orderBy(excess.desc(), "word").limit(TRAINING_WORDS // 4)
    usual = counts.where("toxic < 0.4 * n and n > 2")
    others = usual.orderBy(F.desc("n"), "word").limit(TRAINING_WORDS // 3).union(
        usual.orderBy(F.xxhash64("word")).limit(TRAINING_WORDS // 3 * 2))
    toxic, harmless = ({bytes(r.word): r.n for r in t.select("word", "n").collect()} for t in (marked, others))
    table = train_words(toxic, harmless) if toxic and harmless else np.zeros(CODES + 1, np.float32)
    model = ToxicityModel(table, np.zeros(3))

    def top(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache: dict[bytes, float] = {}
        for batch in slices(batches):
            found = model.top_words(batch["text"].to_pylist(), cache)
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(found[:, 0]), pa.array(found[:, 1])],
                                             names=["toxic", "first", "second"])

    seen = rows.where("not for_words").select("text", "toxic").mapInArrow(top, "toxic int, first double, second double").toArrow()
    x = np.c_[seen["first"].to_numpy(), seen["second"].to_numpy()]
    model.calibration = fit_probability(x, seen["toxic"].to_numpy())
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and the probability that the text is toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache: dict[bytes, float] = {}
        for batch in slices(batches):
            found = shared.value.score(shared.value.top_words(batch["text"].to_pylist(), cache))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found)], names=["doc_id", "score"])

    return docs.select("doc_id", text_bytes().alias("text")).mapInArrow(score, f"doc_id {id_type(docs)}, score double")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of three quarters of the ids."""
    docs, held_out = read_documents(spark, base_dir), held_back(4, 2)
    labels = spark.read.parquet(f"{base_dir.rstrip('/')}/labels.parquet").where(~held_out)
    return score_toxicity(docs, fit_toxicity(docs, labels)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
