"""Groups of everything that links connect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windsock.llm.text import stored


def linked_groups(links: DataFrame) -> DataFrame:
    """``key, group`` for every key in ``links`` (one, two): the smallest key it is connected to.

    Two steps take turns: every key hands its larger neighbours to the smallest
    key around it, then itself and its smaller neighbours.  Both keep what is
    connected, and in the end every key hangs on its group's smallest.
    """
    def hand_over(near: DataFrame, moved: Column) -> DataFrame:
        least = near.groupBy("key").agg(F.least(F.min("other"), F.col("key")).alias("one"))
        return (near.join(least, "key").select("one", F.explode(moved).alias("two"))
                .where("one != two").distinct())

    def turn(edges: DataFrame) -> DataFrame:
        both = edges.select(F.explode(F.array(
            F.struct(F.col("one").alias("key"), F.col("two").alias("other")),
            F.struct(F.col("two").alias("key"), F.col("one").alias("other")))).alias("edge")).select("edge.*")
        larger = stored(hand_over(both, F.when(F.col("other") > F.col("key"), F.array("other"))))
        # The smaller key of a pair comes first, so ``two`` has only smaller neighbours here.
        return stored(hand_over(larger.select(F.col("two").alias("key"), F.col("one").alias("other")), F.array("other", "key")))

    def content(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("one", "two").cast("decimal(20,0)"))).first())

    edges, before = stored(links), None
    while (now := content(edges)) != before:
        edges, before = turn(edges), now
    members = edges.select(F.col("two").alias("key"), F.col("one").alias("group"))
    return members.unionByName(members.select(F.col("group").alias("key"), "group").distinct())
