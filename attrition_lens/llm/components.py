"""Connected components of a link table, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrition_lens.session import materialize


def _star(links: DataFrame, smaller_only: bool) -> DataFrame:
    """Links every node's neighbours to the least node among them and itself."""
    if smaller_only:
        sides = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
    else:
        sides = links.select(F.col("a").alias("node"), F.col("b").alias("near")).union(
            links.select(F.col("b").alias("node"), F.col("a").alias("near")))
    least = sides.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("least"))
    joined = sides.join(least, "node")
    if smaller_only:
        moved = joined.select(F.col("near").alias("a"), F.col("least").alias("b")).union(
            least.select(F.col("node").alias("a"), F.col("least").alias("b")))
    else:
        moved = joined.where("near > node").select(F.col("near").alias("a"), F.col("least").alias("b"))
    return moved.where("a != b").distinct()


def connected_components(links: DataFrame, most_rounds: int = 60) -> DataFrame:
    """For links (a, b) between numbers, every linked node with the least node it can reach.

    Nodes without a link do not appear.  Each round is written to the shared
    folder, so a lost executor repeats one round at most, and only a checksum
    of the links reaches the driver.
    """
    current, seen = links.where("a != b").select("a", "b").distinct(), None
    for _ in range(most_rounds):
        current = materialize(_star(_star(current, smaller_only=False), smaller_only=True), "links")
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                current.select("b", "b").distinct())
        seen = state
    raise RuntimeError(f"links did not settle in {most_rounds} rounds")
