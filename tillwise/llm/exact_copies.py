"""Exact duplicates: counting quotient filters find repeated fingerprints, bytes confirm them.

Every task builds a counting quotient filter over its own rows. A 64-bit fingerprint is split into
a quotient, which names a slot range, and a remainder; a filter is the sorted remainders of each
range with their counts. Filters of the same range merge without loss by merging sorted remainders
and adding counts, so the merged filter counts every fingerprint of the corpus. Only documents
whose fingerprint is counted more than once go on to the comparison of whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.ranks import with_row_numbers

QUOTIENT_BITS = 11
"""The filter has 2**11 slot ranges; each is merged by one group, so a group holds 1/2048 of the
fingerprints whatever their text repeats (a repeated text is a count, not more entries)."""

REMAINDER_BITS = 64 - QUOTIENT_BITS


def partition_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One counting quotient filter per batch of fingerprints: a row for each non-empty range."""
    for batch in batches:
        prints, counts = np.unique(batch.column(0).to_numpy().view(np.uint64), return_counts=True)
        quotients = (prints >> np.uint64(REMAINDER_BITS)).astype(np.int32)
        ranges, first = np.unique(quotients, return_index=True)
        remainders = (prints & np.uint64((1 << REMAINDER_BITS) - 1)).astype(np.int64)
        ends = np.append(first, len(prints)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(ranges),
                pa.ListArray.from_arrays(ends, remainders),
                pa.ListArray.from_arrays(ends, counts.astype(np.int64)),
            ],
            ["quotient", "remainders", "counts"],
        )


def merged_repeats(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
    """Merge the filters of one slot range and return its fingerprints counted more than once."""
    remainders = np.concatenate(parts["remainders"].to_list())
    counts = np.concatenate(parts["counts"].to_list())
    order = np.argsort(remainders, kind="stable")  # merges runs that are already sorted
    remainders, counts = remainders[order], counts[order]
    first = np.flatnonzero(np.append(True, remainders[1:] != remainders[:-1]))
    totals = np.add.reduceat(counts, first)
    repeated = remainders[first][totals > 1].astype(np.uint64)
    return pd.DataFrame({"fingerprint": (repeated | np.uint64(int(key[0]) << REMAINDER_BITS)).view(np.int64)})


def repeated_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """The values of a one-column table of 64-bit fingerprints that occur on two or more rows."""
    filters = fingerprints.mapInArrow(partition_filters, "quotient int, remainders array<bigint>, counts array<bigint>")
    return filters.groupBy("quotient").applyInPandas(merged_repeats, "fingerprint bigint")


def mark_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which document stays of every group of equal texts.

    Texts are equal when their UTF-8 bytes are; null counts as the empty text. Of equal texts the
    one with the largest id stays. Returns one row per input row: the id, ``keep_id`` (the id that
    stays), ``group_size`` (rows with that text), ``kept`` and ``text_sha256`` (lowercase hex).
    Rows that repeat an id with the same text are copies in ``group_size`` and are all marked kept
    if their id stays. Other columns are ignored; an empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    docs = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    rows = docs.select("id", F.xxhash64("text").alias("fingerprint"), F.sha2("text", 256).alias("text_sha256"))
    repeats = repeated_fingerprints(rows.select("fingerprint"))
    groups = (
        docs.withColumn("fingerprint", F.xxhash64("text"))
        .join(repeats, "fingerprint", "left_semi")
        .groupBy("text")  # compares whole texts; copies are combined before the shuffle
        .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    return rows.join(groups, "text_sha256", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("keep_id", "id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.coalesce("keep_id", "id") == F.col("id")).alias("kept"),
        "text_sha256",
    )


def without_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct text, all columns unchanged.

    Of equal texts a row with the largest id stays. Ids may repeat, with the same or another text.
    """
    rows = with_row_numbers(docs, "_row")
    marks = mark_exact_copies(rows.select(F.struct(id_col, "_row").alias("_key"), text_col), "_key", text_col)
    dropped = marks.filter(~F.col("kept")).select("_key._row")
    return rows.join(dropped, "_row", "left_anti").select(docs.columns)


def exact_copy_report(spark: SparkSession, source: str) -> DataFrame:
    """Every document with the document that stays of its group of equal texts."""
    return mark_exact_copies(spark.read.parquet(f"{source}/documents.parquet"))
