"""Deal documents out to shards by a weighted hash tree of regions, racks and shards.

At each node, every child draws a waiting time for a document: an exponential
variable with the child's weight as its rate, made from a hash of the document id
and the child's name. The weight of a region or rack is the sum of its shards'.
The document descends to the child with the least time. So each shard gets its
share by weight, and a change of weights moves documents only where it can: weight
that shifts between the shards of a rack moves none out of the rack, and one that
shifts between racks moves none out of the region. A new region takes documents
only into itself.

A null id is hashed like any other value, repeated ids go to one shard, and an
empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attrition_lens.llm.common import read_documents, text_bytes
from attrition_lens.session import materialize

#: Rows are numbered in blocks of two to this power.
BLOCK_BITS = 16


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree; ``number`` is what documents are given."""

    region: str
    rack: str
    number: int
    weight: float = 1.0


def even_tree(shards: int, shards_per_rack: int = 2, racks_per_region: int = 2) -> list[Shard]:
    """Shards of equal weight, filling racks and regions in turn."""
    return [Shard(f"region{n // (shards_per_rack * racks_per_region)}", f"rack{n // shards_per_rack}", n)
            for n in range(shards)]


def _draw(node: str, weight: float) -> Column:
    key = F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit("\0")), F.lit(node))
    uniform = (F.shiftrightunsigned(key, 11) + 0.5) / float(1 << 53)
    return -F.log(uniform) / F.lit(float(weight))


def choose_shard(tree: list[Shard]) -> Column:
    """Number of the shard that a row's ``doc_id`` descends to."""

    def descend(shards: list[Shard], levels: tuple[str, ...], node: str) -> Column:
        if not levels:
            return F.lit(shards[0].number)
        names = dict.fromkeys(getattr(s, levels[0]) for s in shards)
        children = [[s for s in shards if getattr(s, levels[0]) == name] for name in names]
        below = [descend(child, levels[1:], f"{node}/{name}") for name, child in zip(names, children)]
        if len(below) == 1:
            return below[0]
        draws = [F.struct(_draw(f"{node}/{name}", sum(s.weight for s in child)).alias("time"), F.lit(i).alias("child"))
                 for i, (name, child) in enumerate(zip(names, children))]
        return F.get(F.array(*below), F.least(*draws)["child"])

    usable = [s for s in tree if s.weight > 0]
    if not usable:
        raise ValueError("the tree has no shard with a weight above 0")
    return descend(usable, ("region", "rack", "number"), "")


def assign_shards(docs: DataFrame, tree: list[Shard], grown: list[Shard] | None = None) -> DataFrame:
    """``docs`` with a shard, the shard under the grown tree, and a gapless slot within the shard.

    Slots come from two steps, so that no task numbers a whole shard or all rows
    of one id: counts per shard and block of rows give each block its first
    slot, then each block numbers its own rows.  The rows are written with their
    numbers first, so a task that runs again cannot shift them.  Columns of
    ``docs`` named shard, grown_shard or slot are replaced.
    """
    dealt = materialize(docs.withColumn("shard", choose_shard(tree))
                        .withColumn("grown_shard", choose_shard(grown) if grown else F.lit(None).cast("int"))
                        .withColumn("_row", F.monotonically_increasing_id()), "dealt")
    dealt = dealt.withColumn("_block", F.shiftright("_row", BLOCK_BITS))
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (dealt.groupBy("shard", "_block").count()
              .select("shard", "_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first")))
    within = Window.partitionBy("shard", "_block").orderBy("_row")
    return (dealt.withColumn("slot", F.row_number().over(within) - 1)
            .join(firsts, ["shard", "_block"])
            .withColumn("slot", F.col("_first") + F.col("slot"))
            .drop("_first", "_block", "_row"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's shard of eight, and of nine once one more is added in a region of its own."""
    docs = read_documents(spark, base_dir).select(
        "doc_id", (F.octet_length(text_bytes()) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"))
    return assign_shards(docs, even_tree(8), even_tree(9)).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
