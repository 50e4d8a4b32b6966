"""Near duplicates: one-permutation MinHash finds candidates, whole shingle sets confirm them.

1. Every text becomes its set of word shingles. Texts with equal sets are one from here on.
2. One hash per shingle assigns it to one of the signature's bins and ranks it there; each bin
   keeps its minimum. Empty bins borrow from the first non-empty bin in a random order of their own
   (optimal densification), so short texts get full signatures as well.
3. Groups of bins form bands; texts that agree on a band share a bucket. The texts of a bucket form
   a star around the smallest id: each is compared with that centre, so a bucket of n texts gives
   n - 1 candidates. Whole shingle sets confirm them.
4. A star can hold texts that are similar to one another but not to its centre. Where its members
   are in several classes after step 3, those outside the largest class are compared with all other
   members, in blocks of bounded size. Then every two texts that share a bucket are in one class
   or have been compared.

Bands are long and many rather than short and few: texts that share eight minima are nearly always
similar enough, so a star's centre is linked to its members and little is left for step 4.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.components import connected_components
from tillwise.llm.ranks import with_row_numbers
from tillwise.llm.texts import mixed, shingles_of, text_blocks, words_of
from tillwise.sources.warehouse import Warehouse, materialize, new_run_id

SHINGLE_WORDS = 5
"""Words of a shingle unless a caller asks for another length."""

PERCENT = 80
BANDS, ROWS = 64, 8
"""A pair at similarity 0.8 shares no band with a probability of (1 - 0.8**8)**64, 0.0008 %."""

BLOCK_SHINGLES = 1 << 18
"""Shingles on either side of a block of comparisons, 2 MB. Larger stars make more blocks."""

FILTER_BITS = 1 << 27
"""Size of the map of ids that share a bucket, 16 MB; bounds memory, not results."""

SETS_AT_ONCE = 2048
"""Signatures built in one go, 8 MB; very short texts make blocks of very many rows."""

_BINS = BANDS * ROWS
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)

# For every bin the order in which it asks the others for their minimum, and each one's turn in it.
_DONORS = np.argsort(mixed(np.arange(_BINS * _BINS, dtype=np.uint64).reshape(_BINS, _BINS) + np.uint64(1)), 1).astype(np.int16)
_TURNS = np.argsort(_DONORS, 1).astype(np.int16)
QUICK_DONORS = 48


def distinct_shingles(hashes: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each row."""
    return [np.unique(hashes[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The densified one-permutation signature [row, bin] of non-empty shingle sets."""
    sizes = np.array([len(one) for one in sets])
    draws = mixed(np.concatenate(sets) ^ np.uint64(0x5851F42D4C957F2D))
    bins = ((draws >> np.uint64(32)) * np.uint64(_BINS)) >> np.uint64(32)
    cells = np.repeat(np.arange(len(sets)), sizes) * _BINS + bins.astype(np.int64)
    minima = np.full(len(sets) * _BINS, _EMPTY, np.uint64)
    np.minimum.at(minima, cells, mixed(draws))
    minima = minima.reshape(-1, _BINS)
    filled = minima != _EMPTY
    dense, rows, numbers = minima.copy(), *np.nonzero(~filled)
    for donor in _DONORS.T[:QUICK_DONORS]:
        donors = donor[numbers]
        found = filled[rows, donors]
        dense[rows[found], numbers[found]] = minima[rows[found], donors[found]]
        rows, numbers = rows[~found], numbers[~found]
    starts = np.flatnonzero(np.diff(rows, prepend=-1))
    for row, empty in zip(rows[starts], np.split(numbers, starts[1:]), strict=False):  # texts of few shingles
        full = np.flatnonzero(filled[row])
        dense[row, empty] = minima[row, full[_TURNS[np.ix_(empty, full)].argmin(1)]]
    return dense


def sketch_texts(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """For each row of (id, text): shingle count, a 128-bit name of its shingle set, band keys."""

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                sets = distinct_shingles(*shingles_of(words_of(block), shingle_words))
                counts = np.array([len(one) for one in sets], np.int64)
                filled = np.flatnonzero(counts)
                names, keys = np.zeros((2, len(sets)), np.uint64), np.zeros((len(sets), BANDS), np.uint64)
                if len(filled):
                    for part, seed in enumerate((1, 2)):
                        names[part, filled] = [mixed(sets[i] + np.uint64(seed)).sum(dtype=np.uint64) for i in filled]
                for some in np.split(filled, range(SETS_AT_ONCE, len(filled), SETS_AT_ONCE)) if len(filled) else ():
                    dense = signatures([sets[i] for i in some]).reshape(len(some), BANDS, ROWS)
                    key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), dense.shape[:2])
                    for row in range(ROWS):
                        key = mixed(key * np.uint64(31) + dense[:, :, row])
                    keys[some] = key
                listed = [own if count else own[:0] for own, count in zip(keys.view(np.int64), counts, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(block.first, block.last - block.first),
                        pa.array(counts),
                        pa.array(names[0].view(np.int64)),
                        pa.array(names[1].view(np.int64)),
                        pa.array(listed, pa.list_(pa.int64())),
                    ],
                    ["id", "n_shingles", "name_a", "name_b", "bands"],
                )

    return docs.mapInArrow(sketched, "id bigint, n_shingles bigint, name_a bigint, name_b bigint, bands array<bigint>")


def shingle_sets(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The size and the whole shingle set of each row of (id, text), as sorted 64-bit hashes in one binary."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                sets = distinct_shingles(*shingles_of(words_of(block), shingle_words))
                ids = batch.column(0).slice(block.first, block.last - block.first)
                sizes = pa.array([len(one) for one in sets], pa.int64())
                packed_sets = pa.array([one.tobytes() for one in sets], pa.binary())
                yield pa.RecordBatch.from_arrays([ids, sizes, packed_sets], ["id", "n_shingles", "shingles"])

    return docs.mapInArrow(packed, "id bigint, n_shingles bigint, shingles binary")


def confirmed_links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets have 100 * |intersection| >= PERCENT * |union|."""

    def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column(2), batch.column(3), strict=True):
                one, other = (np.frombuffer(side.as_buffer(), np.uint64) for side in (left, right))
                if 100 * min(len(one), len(other)) < PERCENT * max(len(one), len(other)):
                    keep.append(False)
                    continue
                at = np.minimum(np.searchsorted(one, other), len(one) - 1)
                common = int((one[at] == other).sum())
                keep.append(100 * common >= PERCENT * (len(one) + len(other) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("shingles_a"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("shingles_b"))
    joined = pairs.join(left, "a").join(right, "b").select("a", "b", "shingles_a", "shingles_b")
    return joined.mapInArrow(confirmed, "a bigint, b bigint")


def near_copy_classes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """The class of near copies of every document.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. Two texts are linked
    when their sets of shingles of ``shingle_words`` words have a Jaccard similarity of at least
    0.8; classes are the connected components. Returns per input row: the id, ``n_shingles``, ``component_id`` (the
    smallest id of its class) and ``kept`` (whether it is that document). Null texts and texts
    without words have no shingles and are classes of their own. Rows that repeat an id count as
    one document. Ids must be integers; other columns are not read.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    folder = Warehouse.of(spark).path("near-copies", new_run_id())
    sketch_texts(texts, shingle_words).write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")
    name = ["n_shingles", "name_a", "name_b"]
    unique = sketches.filter("n_shingles > 0").groupBy(*name).agg(F.min("id").alias("id"))
    signed = sketches.join(unique, [*name, "id"], "left_semi").dropDuplicates(["id"])
    members = signed.select("id", F.explode("bands").alias("bucket"))
    centres = members.groupBy("bucket").agg(F.min("id").alias("centre"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    members.join(centres, "bucket").select("centre", "id").distinct().write.parquet(f"{folder}/stars")
    stars = spark.read.parquet(f"{folder}/stars")
    wanted = stars.select("id").distinct()
    # The exact join comes after the sets are built, as Spark would else run it ahead of the filter.
    sets = shingle_sets(likely_members(texts, wanted), shingle_words)
    sets.join(wanted, "id", "left_semi").dropDuplicates(["id"]).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")

    links = materialize(confirmed_links(similar_in_size(stars, sets), sets))
    classes = connected_components(links)
    further = materialize(links_beside_centres(stars, classes, sets))
    if not further.isEmpty():
        classes = connected_components(links.union(further))
    return labelled(sketches, unique, classes, id_col)


def likely_members(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``id`` is not in ``wanted``, before they are shuffled.

    The wanted ids set bits in a map of FILTER_BITS, held in at most 4096 rows of 4 KB, so what is
    broadcast has a fixed bound. No wanted row is lost; with very many wanted ids more rows pass.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    bits = wanted.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket"))
    bits = bits.agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = F.getbit(byte, (at % 8).cast("int"))
    found = rows.join(F.broadcast(bits), F.bitmap_bucket_number(place) == F.col("bucket"))
    return found.filter(marked == 1).select(*rows.columns)


def similar_in_size(stars: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) of centre and member, without those that their sizes alone rule out."""
    sizes = sets.select("id", "n_shingles")
    centres = sizes.select(F.col("id").alias("centre"), F.col("n_shingles").alias("centre_shingles"))
    sized = stars.filter("id != centre").join(sizes, "id").join(centres, "centre")
    possible = 100 * F.least("n_shingles", "centre_shingles") >= PERCENT * F.greatest("n_shingles", "centre_shingles")
    return sized.filter(possible).select(F.col("centre").alias("a"), F.col("id").alias("b"))


def links_beside_centres(stars: DataFrame, classes: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) between members of a star that are in different classes.

    Of two such members at least one is outside the star's largest class. These are the queries;
    all members are targets. Both are dealt into parts of about ``BLOCK_SHINGLES``, and each part of
    the queries meets each part of the targets in a group of its own. A star that fits into one
    group sends every set once, for both uses.
    """
    stars = stars.join(sets.select("id", "n_shingles"), "id")
    placed = stars.join(classes.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    weights = placed.groupBy("centre", "component").agg(F.sum("n_shingles").alias("weight"))
    largest = weights.groupBy("centre").agg(
        F.max(F.struct("weight", "component")).alias("top"), F.sum("weight").alias("weight"), F.count(F.lit(1)).alias("classes")
    )
    unsettled = largest.filter("classes > 1").select(
        "centre",
        F.col("top.component").alias("largest"),
        F.ceil(F.col("weight") / BLOCK_SHINGLES).alias("target_parts"),
        F.ceil((F.col("weight") - F.col("top.weight")) / BLOCK_SHINGLES).alias("query_parts"),
    )
    rows = placed.join(unsettled, "centre").withColumn("is_query", F.col("component") != F.col("largest"))

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        return side.select(
            "centre", "id", "component", "is_query", "is_target",
            F.pmod(F.xxhash64("id"), f"{own}_parts").alias(f"{own}_part"),
            F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}_parts") - 1)).alias(f"{other}_part"),
        )

    queries = rows.filter("is_query and target_parts > 1").withColumn("is_target", F.lit(False))
    targets = rows.withColumns({"is_target": F.lit(True), "is_query": F.expr("is_query and target_parts = 1")})
    blocks = dealt(queries, "query", "target").unionByName(dealt(targets, "target", "query"))
    blocks = blocks.join(sets.select("id", "shingles"), "id")
    return blocks.groupBy("centre", "query_part", "target_part").applyInArrow(block_links, "a bigint, b bigint").distinct()


def block_links(block: pa.Table) -> pa.Table:
    """Links between the queries and the targets of a block, one for each query and class."""
    ids, components = block["id"].to_numpy(), block["component"].to_numpy()
    sets = [np.frombuffer(one.as_buffer(), np.uint64) for one in block["shingles"]]
    sizes = np.array([len(one) for one in sets])
    queries, targets = (np.flatnonzero(block[use].to_numpy()) for use in ("is_query", "is_target"))
    targets = targets[np.argsort(sizes[targets], kind="stable")]
    lengths = sizes[targets]
    ends = np.append(0, np.cumsum(lengths))
    known, codes = np.unique(np.concatenate([sets[i] for i in targets] or [np.zeros(0, np.uint64)]), return_inverse=True)
    links = []
    for query in queries if len(targets) else ():
        size = sizes[query]
        first = np.searchsorted(100 * lengths, PERCENT * size, "left")  # only sets of a similar size can match
        last = np.searchsorted(PERCENT * lengths, 100 * size, "right")
        if first == last:
            continue
        at = np.minimum(np.searchsorted(known, sets[query]), len(known) - 1)
        held = np.zeros(len(known), bool)
        held[at[known[at] == sets[query]]] = True
        common = np.add.reduceat(held[codes[ends[first] : ends[last]]], ends[first:last] - ends[first], dtype=np.int64)
        near = targets[first:last][100 * common >= PERCENT * (size + lengths[first:last] - common)]
        near = near[components[near] != components[query]]
        near = near[np.unique(components[near], return_index=True)[1]]
        links += [(min(ids[query], ids[i]), max(ids[query], ids[i])) for i in near]
    pairs = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})


def labelled(sketches: DataFrame, unique: DataFrame, classes: DataFrame | None, id_col: str) -> DataFrame:
    """Give each document the class of the text that stands for its shingle set."""
    name = ["n_shingles", "name_a", "name_b"]
    if classes is not None:
        unique = unique.join(classes.withColumnRenamed("node", "id"), "id", "left")
        unique = unique.select(*name, F.coalesce("component", "id").alias("component_id"))
    else:
        unique = unique.withColumnRenamed("id", "component_id")
    rows = sketches.select("id", *name).join(unique, name, "left")
    component = F.coalesce("component_id", "id")
    return rows.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), (component == F.col("id")).alias("kept"))


def without_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each class of near copies, all columns unchanged.

    A row with the smallest id of its class stays. Ids may repeat, with the same or another text.
    """
    rows = with_row_numbers(docs, "_row")
    classes = materialize(near_copy_classes(rows, "_row", text_col).select("_row", "component_id"))
    members = classes.join(rows.select("_row", F.col(id_col).alias("_id")), "_row")
    kept = members.groupBy("component_id").agg(F.min(F.struct("_id", "_row")).alias("first")).select("first._row")
    dropped = classes.select("_row").join(kept, "_row", "left_anti")
    return rows.join(dropped, "_row", "left_anti").select(docs.columns)


def near_copy_report(spark: SparkSession, source: str) -> DataFrame:
    """Every document with its class of near copies, compared by shingles of four words."""
    return near_copy_classes(spark.read.parquet(f"{source}/documents.parquet"), shingle_words=4)
