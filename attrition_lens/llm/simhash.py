"""Near-duplicate documents by SimHash and an inverted index of fingerprint bytes.

A document's fingerprint has a bit set when more than half of its word shingles
have it set in their 64-bit hash.  Two fingerprints are linked when at most
three bits differ.  Then at most three of the eight bytes differ, so at least
five bytes are equal at their positions: the guaranteed minimum.

The index posts positional bytes.  A single byte has 256 values only and its
postings would pair up most of the corpus, so each posting holds three bytes of
one half of the fingerprint.  Of five equal bytes, three lie in the same half,
so eight postings per fingerprint reach every linked pair.  Within a posting,
the equal positional bytes of each pair are tallied, pairs below the minimum go,
and the rest are verified by their differing bits.  Pairs are never listed: a
posting yields only the links that hold its groups together.

Equal fingerprints are merged before indexing, so exact copies cost nothing
here.  A null or empty text has no shingle and fingerprint zero, which links
like any other.  Rows that repeat an id count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition_lens.llm.common import id_type, read_documents, slices, text_bytes, text_key, without
from attrition_lens.llm.components import connected_components
from attrition_lens.session import materialize

SHINGLE_WORDS = 3
MOST_BITS = 3
HASH_SEED = 42
#: Positions of the bytes that a posting holds: all triples within each half.
POSTINGS = [(0, 1, 2), (0, 1, 3), (0, 2, 3), (1, 2, 3), (4, 5, 6), (4, 5, 7), (4, 6, 7), (5, 6, 7)]
LEAST_EQUAL_BYTES = 8 - MOST_BITS


def fingerprint(text: bytes, size: int = SHINGLE_WORDS) -> int:
    """SimHash of the lower-cased text's shingles of ``size`` words, repeats included."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(size)), strict=False) if len(words) >= size else [words]
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.array([digest(join(s), HASH_SEED) for s in shingles], "<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, text_key and the signed 64-bit fingerprint of every row."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = np.array([fingerprint(t, shingle_words) for t in batch["text"].to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_key"], pa.array(found.view(np.int64))],
                                             names=["doc_id", "text_key", "fingerprint"])

    return docs.select("doc_id", text_key().alias("text_key"), text_bytes().alias("text")).mapInArrow(
        compute, f"doc_id {id_type(docs)}, text_key long, fingerprint long")


def link_posting(prints: np.ndarray, nodes: np.ndarray) -> tuple[list[int], list[int]]:
    """Links that connect what is similar among the fingerprints of one posting.

    Walks from fingerprint to fingerprint and takes away what has been reached,
    so a dense group costs one step per member and yields one link per member.
    """
    ones, others, rest, ids = [], [], prints, nodes
    while len(rest) > 1:
        queue, root = [(rest[0], ids[0])], int(ids[0])
        rest, ids = rest[1:], ids[1:]
        while queue and len(rest):
            value, _ = queue.pop()
            differing = rest ^ value
            equal_bytes = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(1)
            near = (equal_bytes >= LEAST_EQUAL_BYTES) & (np.bitwise_count(differing) <= MOST_BITS)
            if near.any():
                queue += zip(rest[near], ids[near], strict=True)
                others += ids[near].tolist()
                ones += [root] * int(near.sum())
                rest, ids = rest[~near], ids[~near]
    return ones, others


def link_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each run of equal postings, for rows sorted by posting."""

    def links(postings, prints, nodes):
        edges = np.flatnonzero(np.r_[True, postings[1:] != postings[:-1], True])
        a, b = [], []
        for i in np.flatnonzero(np.diff(edges) > 1):
            x, y = link_posting(prints[edges[i]:edges[i + 1]], nodes[edges[i]:edges[i + 1]])
            a += x
            b += y
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    kept: list[tuple[np.ndarray, ...]] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        now = tuple(batch[c].to_numpy(zero_copy_only=False) for c in ("posting", "fingerprint", "node"))
        now = (now[0], now[1].view(np.uint64), now[2])
        if now[0][-1] == now[0][0] and (not kept or kept[-1][0][-1] == now[0][0]):
            kept.append(now)
            continue
        whole = tuple(np.concatenate(x) for x in zip(*kept, now, strict=True))
        cut = int(np.searchsorted(whole[0], whole[0][-1]))
        yield links(*(x[:cut] for x in whole))
        kept = [tuple(x[cut:] for x in whole)]
    if kept:
        yield links(*(np.concatenate(x) for x in zip(*kept, strict=True)))


def similar_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, text_key, fingerprint and component_id, the least doc_id reachable over links."""
    prints = materialize(fingerprints(docs, shingle_words), "fingerprints")
    nodes = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    byte = [F.shiftrightunsigned("fingerprint", 8 * i).bitwiseAND(255) for i in range(8)]
    postings = [F.shiftleft(F.lit(k).cast("long"), 24) + F.shiftleft(byte[a], 16) + F.shiftleft(byte[b], 8) + byte[c]
                for k, (a, b, c) in enumerate(POSTINGS)]
    indexed = nodes.where("node is not null").select(F.explode(F.array(*postings)).alias("posting"), "fingerprint", "node")
    links = (indexed.repartition("posting").sortWithinPartitions("posting")
             .mapInArrow(link_sorted, "a long, b long"))
    groups = materialize(nodes.join(connected_components(materialize(links, "similar")), "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")), "groups")
    return prints.join(groups, "fingerprint").select("doc_id", "text_key", "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row of each group, that with the least id; rows without an id all stay.

    Where several rows of a group have its least id, one of them stays.
    """
    groups = materialize(similar_groups(docs, shingle_words).where("doc_id is not null"), "near-copies")
    first = groups.where("doc_id = component_id").groupBy("component_id").agg(
        F.min("text_key").alias("first_key"), F.count("*").alias("n"))
    dropped = groups.join(first.where("n > 1"), "component_id", "left").where(
        "doc_id != component_id or text_key != first_key").select("text_key").distinct()
    # Equal rows share their key, so they are found here and merged.
    repeated = materialize(groups.groupBy("text_key").count().where("count > 1").select("text_key"), "repeated-rows")
    kept = without(docs, dropped, "text_key", text_key())
    merged = (kept.join(repeated.withColumnRenamed("text_key", "_repeated_key"), text_key() == F.col("_repeated_key"), "left_semi")
              .dropDuplicates(["doc_id", "text"]))
    return without(kept, repeated, "text_key", text_key()).unionByName(merged)


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and its group of near copies."""
    return similar_groups(read_documents(spark, base_dir)).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
