"""Best-fit packing of token sequences, by hierarchical rounds over the parts that stay open.

Pieces are spread over groups of bounded size. Each group packs its pieces best-fit, largest
first. Sequences that are nearly full, or that no remaining item would fit, are final. The rest are
packed again as single items, in groups that merge those of the round before, until one group
holds all open sequences or a round closes none.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.byte_bpe import codec_of, text_slices
from tillwise.sources.warehouse import Warehouse, new_run_id

SEQUENCE_TOKENS = 2048
SEPARATOR = 0
GROUP_ITEMS = 200_000
"""Items packed by one task. More items make more groups, never larger ones."""

NEARLY_FULL = 0.998


def cut_documents(docs: DataFrame, tokenizer_json: str, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of at most ``most`` tokens: doc_id, piece, start, length, ids_crc32.

    A document is its text's ids and a closing separator, so a null or empty text is one piece of
    one token. All pieces but the first have ``most`` tokens.
    """

    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(tokenizer_json)
        for batch in text_slices(batches):
            rows = []
            for doc, ids in zip(batch.column(0).to_pylist(), codec.encode(batch.column(1)), strict=True):
                ids = np.append(ids, np.array([SEPARATOR], "<u4"))
                stops = range((len(ids) - 1) % most + 1, len(ids) + 1, most)
                for piece, stop in enumerate(stops):
                    start = stop - most if piece else 0
                    rows.append((doc, piece, start, stop - start, zlib.crc32(ids[start:stop].tobytes())))
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds, strict=True)], names)

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack items into bins, largest first, each into the fullest bin it fits: bin and offset of each.

    Open bins are kept by free space, so finding a bin looks at no more than ``capacity`` stacks.
    """
    free: list[list[int]] = [[] for _ in range(capacity + 1)]
    usable = 0  # bit s is set while a bin with s free tokens is open
    bins, offsets = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    opened = 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = usable >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            chosen = free[space].pop()
            if not free[space]:
                usable ^= 1 << space
        else:
            space, chosen, opened = capacity, opened, opened + 1
        bins[item], offsets[item] = chosen, capacity - space
        if space > size:
            free[space - size].append(chosen)
            usable |= 1 << (space - size)
    return bins, offsets


def pack_round(items: DataFrame, groups: int, turn: int, capacity: int) -> DataFrame:
    """Pack whole items of (item, size, ...) within ``groups`` groups: item, bin, at, used.

    Bin numbers are unique within the round: group in the high bits, bin of the group in the low.
    """

    def packed(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("item", ignore_index=True)  # the same result when a task is repeated
        bins, offsets = best_fit(part["size"].to_numpy(), capacity)
        used = np.bincount(bins, part["size"]).astype(np.int64)
        return pd.DataFrame({"item": part["item"], "bin": (int(key[0]) << 32) + bins, "at": offsets, "used": used[bins]})

    grouped = items.select("item", "size").groupBy(F.pmod(F.xxhash64(F.lit(turn), "item"), F.lit(groups)).alias("g"))
    return grouped.applyInPandas(packed, "item bigint, bin bigint, at bigint, used bigint")


def pack_sequences(pieces: DataFrame, folder: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place every piece of (doc_id, piece, length, ...) in a sequence of at most ``capacity``.

    Adds ``sequence_id`` and ``offset``; offsets in a sequence are gapless from 0. Pieces must have
    1 to ``capacity`` tokens and (doc_id, piece) must be unique. Each round is written below
    ``folder``, which must be new and shared by the cluster.
    """
    spark = pieces.sparkSession
    keep = lambda df, name: (df.write.parquet(f"{folder}/{name}"), spark.read.parquet(f"{folder}/{name}"))[1]
    numbered = keep(pieces.withColumn("item", F.monotonically_increasing_id()), "pieces")
    whole = numbered.filter(F.col("length") >= capacity).select("item", F.col("item").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    where = numbered.filter(F.col("length") < capacity).select("item", F.col("item").alias("unit"), F.lit(0).cast("long").alias("offset"))
    units = numbered.filter(F.col("length") < capacity).select("item", F.col("length").alias("size"))
    placed, turn, before = [whole], 0, None
    while (n := units.count()) and n != before:
        before, turn = n, turn + 1
        groups = -(-n // GROUP_ITEMS)
        layout = keep(pack_round(units, groups, turn, capacity), f"round-{turn}")
        least = layout.agg(F.min("used")).first()[0]  # no open sequence is shorter
        closed = (F.col("used") >= NEARLY_FULL * capacity) | (F.col("used") + least > capacity) | F.lit(groups == 1)
        moved = where.join(layout.withColumnRenamed("item", "unit"), "unit").select(
            "item", F.col("bin").alias("unit"), (F.col("offset") + F.col("at")).alias("offset"), closed.alias("closed")
        )
        moved = keep(moved, f"places-{turn}")
        # Rounds number sequences alike; the round in the low bits keeps them apart for good.
        placed.append(moved.filter("closed").select("item", (-(F.col("unit") * 64 + turn) - 1).alias("sequence_id"), "offset"))
        where = moved.filter("not closed").select("item", "unit", "offset")
        units = layout.filter(~closed).select(F.col("bin").alias("item"), F.col("used").alias("size")).distinct()
    if n:  # nothing merged any more: what is open stays as it is
        placed.append(where.select("item", (-(F.col("unit") * 64 + 63) - 1).alias("sequence_id"), "offset"))
    places = placed[0]
    for more in placed[1:]:
        places = places.union(more)
    return numbered.join(places, "item").drop("item")


def pack_documents(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Cut ``docs`` (doc_id, text) into pieces and pack them; rows that repeat a doc_id are packed
    one by one. An empty table gives no sequences."""
    folder = Warehouse.of(docs.sparkSession).path("packing", new_run_id())
    return pack_sequences(cut_documents(docs, tokenizer_json), folder)


def packed_documents(spark: SparkSession, source: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Training sequences of 2048 tokens from all documents."""
    return pack_documents(spark.read.parquet(f"{source}/documents.parquet"), read_tokenizer(tokenizer_dir))


def read_tokenizer(tokenizer_dir: str | None = None) -> str:
    """The byte-level tokenizer in a folder of public tokenizers, by default TOKENIZER_DIR."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json").to_str()
