"""Communities of linked documents, by label propagation under a size quota."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.sources.warehouse import materialize


def communities(links: DataFrame, most: int) -> DataFrame:
    """The community of every document in ``links`` (a, b): ``node``, ``community``.

    Every document starts as its own community. In each round it asks for the community that most of
    its neighbours and itself are in (ties: the smallest). A community that is asked by more than it
    has places for, of ``most``, draws among them. Rounds go on while the number of links between
    different communities falls; the labels with the fewest such links are returned. A draw may let
    in slightly more than there are places. Repeated links count once, links to oneself not at all.

    Votes are counted before they are shuffled by document, so a document with very many links, or a
    community that very many ask for, is never gathered in one task.
    """
    both = materialize(links.select("a", "b").union(links.select("b", "a")).filter("a != b").distinct())
    labels = materialize(both.select(F.col("a").alias("node")).distinct().withColumn("community", F.col("node")))
    fewest, best, turn = None, labels, 0
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").select(F.col("a").alias("node"), "community", F.lit(False).alias("own"))
        votes = near.union(labels.withColumn("own", F.lit(True))).groupBy("node", "community")
        votes = votes.agg(F.count(F.lit(1)).alias("votes"), F.max("own").alias("own"))
        asked = materialize(
            votes.groupBy("node").agg(
                F.min(F.when(F.col("own"), F.col("community"))).alias("community"),
                F.min(F.struct((-F.col("votes")).alias("against"), "community")).alias("choice"),
                F.sum(F.when(F.col("own"), 0).otherwise(F.col("votes"))).alias("cut"),
            ).select("node", "community", F.col("choice.community").alias("asked"), "cut")
        )
        cut = asked.agg(F.coalesce(F.sum("cut"), F.lit(0))).first()[0]
        if fewest is not None and cut >= fewest:
            return best
        fewest, best, turn = cut, labels, turn + 1
        if cut == 0:
            return best
        sizes = labels.groupBy(F.col("community").alias("asked")).agg(F.count(F.lit(1)).alias("size"))
        places = asked.filter("asked != community").groupBy("asked").agg(F.count(F.lit(1)).alias("asking")).join(sizes, "asked", "left")
        places = places.select("asked", "asking", F.greatest(F.lit(most) - F.coalesce("size", F.lit(0)), F.lit(0)).alias("free"))
        drawn = F.pmod(F.xxhash64(F.lit(turn), "node"), F.col("asking")) < F.col("free")
        moves = (F.col("asked") != F.col("community")) & F.coalesce(drawn, F.lit(False))
        moved = asked.join(places, "asked", "left")
        labels = materialize(moved.select("node", F.when(moves, F.col("asked")).otherwise(F.col("community")).alias("community")))
