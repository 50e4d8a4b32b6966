"""Shards of equal size that keep linked documents together, by balanced label propagation.

1. Documents are linked when they belong to the same group (for example, have equal texts) or when a
   table of links says so. Joins move each document, round by round, to the community that most of
   its neighbours are in, under the quota of one shard, while that leaves fewer links cut.
2. Each community takes the shard that most of its members start in by hash. A shard accepts
   communities while it has places for all their members; those that it refuses go where places are
   left. Unlinked documents fill the places that remain, so every shard gets its exact size.

Communities that take much of a shard go first, the largest ahead, each to the shard that it fills
best. Only one that fits into no shard is divided, into as few parts as the free places allow.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.communities import communities
from tillwise.llm.ranks import number_within, with_row_numbers
from tillwise.sources.warehouse import materialize

PARTS_OF_A_SHARD = 8
"""Groups above this part of a shard are placed one by one; there are at most this many a shard."""


def propagate_shards(docs: DataFrame, shards: int, links: DataFrame | None = None) -> DataFrame:
    """Shard and slot of every row of (id, link): id, ``link``, ``shard``, ``slot``.

    Rows with equal ``link`` are linked; a null links nothing. ``links`` (a, b) may link further ids.
    Row counts of shards are at most one apart, slots are gapless from 0 in each shard. Ids must be
    unique; links to unknown ids count for nothing. An empty table gives an empty result.
    """
    most = -(-docs.count() // shards)
    edges = group_links(docs, most)
    if links is not None:
        known = docs.select("id")
        links = links.select("a", "b").join(known.withColumnRenamed("id", "a"), "a", "left_semi")
        edges = edges.union(links.join(known.withColumnRenamed("id", "b"), "b", "left_semi").select("a", "b"))
    found = communities(edges, most).withColumnRenamed("node", "id")
    members = docs.join(found, "id", "left").select(F.struct("id", "link").alias("id"), F.col("community").alias("link"))
    return fill_shards(materialize(members), shards).select("id.id", "id.link", "shard", "slot")


def group_links(docs: DataFrame, most: int) -> DataFrame:
    """Links (a, b) from the members of each group of (id, link) to its smallest id.

    A group of more than ``most`` is linked in parts of that size, as no shard can hold it whole.
    """
    sizes = materialize(docs.filter("link is not null").groupBy("link").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("a")).filter("n > 1"))
    large = F.broadcast(sizes.filter(F.col("n") > most).select("link"))  # fewer than there are shards
    whole = docs.join(sizes.filter(F.col("n") <= most).select("link", "a"), "link").select("a", F.col("id").alias("b"))
    parts = number_within(docs.join(large, "link", "left_semi"), "link", "id", "nth")
    parts = materialize(parts.select("link", F.floor(F.col("nth") / most).alias("part"), "id"))
    heads = F.broadcast(parts.groupBy("link", "part").agg(F.min("id").alias("a")))  # at most two a shard
    return whole.union(parts.join(heads, ["link", "part"]).select("a", F.col("id").alias("b")))


def fill_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Shard and slot of every row of (id, link), rows with equal ``link`` in one shard where it has places."""
    total = docs.count()
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    groups = materialize(agreed_labels(docs, shards))
    is_large = F.col("n") > total // shards // PARTS_OF_A_SHARD
    parts = place_singly(groups.filter(is_large).collect(), room)

    asked = materialize(number_within(groups.filter(~is_large), "label", "link", "first", size="n"))
    accepted = F.col("first") + F.col("n") <= F.get(F.lit(room), F.col("label"))
    for label, n in asked.filter(accepted).groupBy("label").agg(F.sum("n")).collect():
        room[label] -= n
    refused = in_free_places(asked.filter(~accepted).select("link", "n", "tie", "label"), "link", room, size="n")
    refused = materialize(refused)
    for shard, n in refused.filter("fits").groupBy("shard").agg(F.sum("n")).collect():
        room[shard] -= n
    parts += place_singly(refused.filter("not fits").collect(), room)  # at most one at each border of two shards
    whole = asked.filter(accepted).select("link", F.col("label").alias("shard")).union(refused.filter("fits").select("link", "shard"))

    link = docs.schema["link"].dataType.simpleString()
    singly = F.broadcast(docs.sparkSession.createDataFrame(parts, f"link {link}, begin bigint, end bigint, shard int"))
    members = number_within(docs.join(singly, "link", "left_semi"), "link", "id", "nth")
    members = members.join(singly, "link").filter("nth >= begin and nth < end").select("id", "link", "shard")
    others = materialize(docs.join(singly, "link", "left_anti").join(whole, "link", "left").select("id", "link", "shard"))
    unlinked = in_free_places(others.filter("shard is null").drop("shard"), "id", room).select("id", "link", "shard")
    placed = materialize(members.union(others.filter("shard is not null")).union(unlinked))
    return number_within(placed, "shard", "id", "slot")


def agreed_labels(docs: DataFrame, shards: int) -> DataFrame:
    """For each group of two or more: ``link``, members ``n``, ``tie`` and the ``label`` most of them start with."""
    start = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("label")
    counts = docs.filter("link is not null").groupBy("link", start).agg(F.count(F.lit(1)).alias("n"))
    most = F.max(F.struct("n", F.xxhash64("link", "label").alias("tie"), "label")).alias("most")
    return counts.groupBy("link").agg(F.sum("n").alias("n"), most).filter("n > 1").select("link", "n", "most.tie", "most.label")


def place_singly(groups: list[Row], room: list[int]) -> list[tuple]:
    """Parts (link, begin, end, shard) of the members of each group; their places leave ``room``."""
    parts = []
    for group in sorted(groups, key=lambda g: (-g["n"], g["tie"])):
        begin = 0
        while begin < group["n"]:
            left = group["n"] - begin
            fitting = [shard for shard, free in enumerate(room) if free >= left] or [max(range(len(room)), key=room.__getitem__)]
            shard = min(fitting, key=lambda s: (room[s], s != group["label"]))
            taken = min(left, room[shard])
            parts.append((group["link"], begin, begin + taken, shard))
            room[shard] -= taken
            begin += taken
    return parts


def in_free_places(rows: DataFrame, order: str, room: list[int], size: str | None = None) -> DataFrame:
    """Line up ``rows`` along the free places of all shards: ``shard``, and whether the row ``fits`` there."""
    ends: Column = F.lit(list(accumulate(room)))
    lined = number_within(rows.withColumn("all", F.lit(0)), "all", order, "first", slices=8192, size=size)
    lined = lined.withColumn("shard", F.size(F.filter(ends, lambda end: end <= F.col("first"))))
    last = F.col("first") + (F.lit(1) if size is None else F.col(size))
    return lined.withColumn("fits", last <= F.get(ends, F.col("shard")))


def document_shards(spark: SparkSession, source: str, shards: int = 24) -> DataFrame:
    """Every document's shard, with equal texts together and row counts at most one apart.

    ``size`` is the text's UTF-8 bytes plus 8 for the id; null counts as the empty text.
    Rows that repeat a doc_id are placed one by one. ``grown_shard`` is null: under the law ``rows`` one more shard means a new layout.
    """
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{source}/documents.parquet").select(
        "doc_id",
        F.struct(F.xxhash64(text).alias("hash"), F.crc32(text).alias("crc"), (F.octet_length(text) + F.lit(8)).cast("long").alias("size")).alias("link"),
    )
    rows = with_row_numbers(docs, "row").select(F.struct("row", "doc_id").alias("id"), "link")
    return propagate_shards(rows, shards).select(
        F.col("id.doc_id").alias("doc_id"),
        F.col("link.size").alias("size"),
        F.col("link.crc").alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
