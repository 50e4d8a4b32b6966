"""Products bought together: frequent product pairs and frequent itemsets of receipts.

Both use Spark ML's FP-Growth, an exact, distributed frequent-itemset miner (parallel FP-growth):
it first counts single products, drops those below the support threshold, and grows itemsets
per frequent product in parallel. Pairs are its itemsets of size two, so no job ever lists
every product pair of a receipt. A transaction is the set of distinct non-null products of one
receipt.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.sources.warehouse import materialize


def receipt_baskets(bills_item: DataFrame) -> DataFrame:
    """One row per receipt with a non-null product: its distinct products as an array."""
    return (
        bills_item.filter(F.col("material").isNotNull())
        .groupBy("billnum")
        .agg(F.collect_set("material").alias("items"))
    )


def frequent_itemsets(bills_item: DataFrame, min_support: float, max_size: int | None = None) -> DataFrame:
    """Every product set on at least ``min_support`` of receipts: (items, receipts, support).

    Items are sorted in byte order; support is receipts over the number of receipts with at
    least one product.
    """
    baskets = materialize(receipt_baskets(bills_item))  # counted here and read several times by the miner
    total = baskets.agg(F.count(F.lit(1)).alias("r")).scalar()
    partitions = bills_item.sparkSession.conf.get("spark.sql.shuffle.partitions")
    # FP-growth rounds its count threshold in floating point; mine slightly below it and apply
    # the exact threshold receipts >= min_support * R in decimal arithmetic afterwards.
    loose = min_support * (1 - 1e-9)
    model = FPGrowth(itemsCol="items", minSupport=loose, minConfidence=1.0, numPartitions=int(partitions)).fit(baskets)
    found = model.freqItemsets.filter(F.col("freq") >= F.lit(Decimal(repr(min_support))) * total)
    if max_size is not None:
        found = found.filter(F.size("items") <= max_size)
    return found.select(
        F.sort_array("items").alias("items"),
        F.col("freq").cast("bigint").alias("receipts"),
        (F.col("freq") / total).cast("double").alias("support"),
    )


def material_pair_counts(bills_item: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Product pairs on at least ``min_support`` of receipts: (material_a, material_b, receipts, support)."""
    sets = frequent_itemsets(bills_item, min_support, max_size=2).filter(F.size("items") == 2)
    return sets.select(
        F.col("items")[0].alias("material_a"),
        F.col("items")[1].alias("material_b"),
        "receipts",
        "support",
    )
