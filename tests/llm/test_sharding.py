"""Shards follow the weights, and change only where the tree does."""

from collections import Counter

from attrition_lens.llm import sharding
from attrition_lens.llm.sharding import Shard, assign_shards, even_tree


def ids(spark, n):
    return spark.range(n).withColumnRenamed("id", "doc_id")


def test_new_shard_takes_rows_only_into_itself(spark):
    rows = assign_shards(ids(spark, 20_000), even_tree(8), even_tree(9)).collect()
    moved = [r for r in rows if r.shard != r.grown_shard]
    assert moved and all(r.grown_shard == 8 for r in moved)
    assert abs(len(moved) / 20_000 - 1 / 9) < 0.02


def test_slots_are_gapless(spark):
    rows = assign_shards(ids(spark, 5_000), even_tree(5)).collect()
    for shard in range(5):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_rows_of_one_id_are_numbered_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(sharding, "BLOCK_BITS", 4)
    docs = spark.range(300).selectExpr("7L as doc_id", "id as slot").repartition(3)
    assert sorted(r.slot for r in assign_shards(docs, even_tree(3)).collect()) == list(range(300))


def test_weights_and_confined_movement(spark):
    tree = [Shard("a", "a1", 0), Shard("a", "a2", 1), Shard("b", "b1", 2, 2.0), Shard("b", "b1", 3, 0.0)]
    heavier = tree[:2] + [Shard("b", "b1", 2, 4.0)]
    rows = assign_shards(ids(spark, 20_000), tree, heavier).collect()
    share = Counter(r.shard for r in rows)
    assert abs(share[2] / 20_000 - 0.5) < 0.02 and share[3] == 0
    assert all(r.grown_shard == 2 for r in rows if r.shard != r.grown_shard)


def test_weight_shifts_stay_in_their_subtree(spark):
    """As weight moves within a rack or a region, no document leaves it."""
    def tree(*weights):
        return [Shard(f"r{n // 4}", f"k{n // 2}", n, w) for n, w in enumerate(weights)]

    before = tree(1, 1, 1, 1, 1, 1, 1, 1)
    for after, size in ((tree(1.8, 0.2, 1, 1, 1, 1, 1, 1), 2), (tree(1.5, 1.5, 0.5, 0.5, 1, 1, 1, 1), 4)):
        moved = [r for r in assign_shards(ids(spark, 8_000), before, after).collect() if r.shard != r.grown_shard]
        assert len(moved) > 300
        assert all(r.shard // size == r.grown_shard // size == 0 for r in moved)


def test_each_draw_follows_the_descent(spark):
    """Shares by level match the summed weights, and equal a descent worked out node by node."""
    tree = [Shard("a", "a1", 0, 1), Shard("a", "a1", 1, 3), Shard("a", "a2", 2, 4), Shard("b", "b1", 3, 8)]
    share = Counter(r.shard for r in assign_shards(ids(spark, 20_000), tree).collect())
    assert all(abs(share[n] / 20_000 - w / 16) < 0.015 for n, w in enumerate((1, 3, 4, 8)))
    draws = ids(spark, 500).select("doc_id", *[sharding._draw(node, w).alias(node) for node, w in (
        ("/a", 8), ("/b", 8), ("/a/a1", 4), ("/a/a2", 4), ("/a/a1/0", 1), ("/a/a1/1", 3))]).collect()
    chosen = {r.doc_id: r.shard for r in assign_shards(ids(spark, 500), tree).collect()}
    for r in draws:
        expected = 3 if r["/b"] < r["/a"] else 2 if r["/a/a2"] < r["/a/a1"] else int(r["/a/a1/1"] < r["/a/a1/0"])
        assert chosen[r.doc_id] == expected


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "x"), (1, "y"), (1, "y")], "doc_id long, first string")
    rows = assign_shards(docs.select("doc_id"), even_tree(2)).collect()
    assert len(rows) == 3 and len({r.shard for r in rows if r.doc_id == 1}) == 1
    assert assign_shards(ids(spark, 0), even_tree(2)).count() == 0
