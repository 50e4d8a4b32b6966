"""A store mart kept current as receipt lines, door counts and coupons land.

The three landing streams are unioned into one stream of tagged rows, so one micro-batch holds
the deliveries of all three tables that arrived together. For each batch the job

1. appends the batch's raw rows to three exactly-once logs (the facts landed so far);
2. finds the stores the batch can change: stores of its receipt lines and of every other header
   of those receipts, stores of its door counts, and every store with a coupon whose id is among
   its coupons or on those receipt items;
3. recomputes the mart rows of just those stores from the facts landed so far, with the same
   operators as the batch mart, and upserts them into the stored mart. A mart kept by day gets the
   rows that each landing day of the batch brought about, all in one pass;
4. writes the full mart (one row per store, small) as a new snapshot and repoints the catalog
   table at it, so readers switch from one complete mart to the next.

Stores the batch cannot change keep their rows. After every batch the stored mart equals the
batch mart over everything landed so far, and a mart kept by day can be read as of any day.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.model import MART_COLUMNS, MART_SCHEMA, RAW_SCHEMAS
from tillwise.operators import history as H
from tillwise.operators import mart as M
from tillwise.sources.raw import RawSources
from tillwise.streaming.landing import StreamJob
from tillwise.streaming.sinks import BATCH_COLUMN, BatchLog, KeyedHistory, KeyedTable, run_available

FACTS = ("receipt_lines", "traffic_intervals", "coupons")


def tagged_union(streams: dict[str, DataFrame]) -> DataFrame:
    """One stream of rows tagged by source table, each table's row in its own struct column."""
    parts = []
    for name in FACTS:
        cols = []
        for other in FACTS:
            struct_type = RAW_SCHEMAS[other]
            if other == name:
                cols.append(F.struct(*[F.col(c) for c in struct_type.fieldNames()]).alias(other))
            else:
                cols.append(F.lit(None).cast(struct_type).alias(other))
        parts.append(streams[name].select(F.lit(name).alias("source"), *cols))
    return reduce(DataFrame.unionByName, parts)


def touched_stores(lines_batch: DataFrame, traffic_batch: DataFrame, coupons_batch: DataFrame, lines_all: DataFrame, coupons_all: DataFrame) -> DataFrame:
    """Store codes whose mart row a batch can change.

    A coupon id is priced once, at its first match. A new coupon row, or a new receipt item that
    makes one match, can move that match to another store, so every store that has a coupon with
    the same id is touched.
    """
    receipts = lines_batch.select("billnum").distinct()
    items = lines_batch.select("billnum", "material").distinct()
    coupon_ids = (
        coupons_all.join(items, ["billnum", "material"], "left_semi").select("coupon_id")
        .unionByName(coupons_batch.select("coupon_id"))
        .distinct()
    )
    return reduce(
        DataFrame.unionByName,
        [
            lines_all.join(receipts, "billnum", "left_semi").select("plant"),
            coupons_all.join(coupon_ids, "coupon_id", "left_semi").select("plant"),
            traffic_batch.select("plant"),
        ],
    ).filter(F.col("plant").isNotNull()).distinct()


def facts_of_stores(raw: RawSources, keep: DataFrame) -> RawSources:
    """The facts that the mart rows of the stores in ``keep`` depend on.

    A store's sales come from receipts with a line in that store. Its coupons may point at receipts
    of other stores, and share their id with coupons of other stores, which decides where the id is
    priced. All lines of those receipts, all coupons with those ids and the store's door counts are
    all its mart row needs. Restricting the inputs first keeps a batch's work
    proportional to the stores it touched rather than to the whole history.
    """
    coupon_ids = raw.coupons.join(keep, "plant", "left_semi").select("coupon_id").distinct()
    coupons = raw.coupons.join(coupon_ids, "coupon_id", "left_semi")
    receipts = (
        raw.receipt_lines.join(keep, "plant", "left_semi").select("billnum")
        .unionByName(coupons.select("billnum"))
        .distinct()
    )
    lines = raw.receipt_lines.join(receipts, "billnum", "left_semi")
    traffic = raw.traffic_intervals.join(keep, "plant", "left_semi")
    return RawSources(raw.stores.join(keep, "plant", "left_semi"), raw.promo_types, raw.promos, lines, traffic, coupons)


def mart_history(job: StreamJob) -> KeyedHistory:
    """The stored mart of a job that keeps it by day, as it was after each landing day."""
    return KeyedHistory(job.warehouse, job.folder("mart_rows"), MART_SCHEMA, ["plant"])


def maintain_mart(
    job: StreamJob,
    spark: SparkSession,
    stores: DataFrame,
    promo_types: DataFrame,
    promos: DataFrame,
    streams: dict[str, DataFrame],
    table: str,
    by_day: bool = False,
) -> DataFrame:
    """Run the mart-maintaining stream over everything landed so far; returns the stored mart.

    With ``by_day`` the mart of every landing day is kept (:func:`mart_history`), however many days
    land together.
    """
    logs = {name: BatchLog(job.warehouse, job.folder("facts", name), RAW_SCHEMAS[name]) for name in FACTS}
    mart_rows = mart_history(job) if by_day else KeyedTable(job.warehouse, job.folder("mart_rows"), MART_SCHEMA, ["plant"])
    current = mart_rows.as_of if by_day else mart_rows.current

    def rows_of(raw: RawSources) -> DataFrame:
        if by_day:
            return H.mart_versions(raw.stores, raw.promos, raw.receipt_lines, raw.traffic_intervals, raw.coupons)
        return M.store_performance_from_raw(raw)

    def handle(batch: DataFrame, batch_id: int) -> None:
        for name in FACTS:
            logs[name].write(batch.filter(F.col("source") == name).select(f"{name}.*"), batch_id)
        logged = {name: logs[name].read(before=batch_id + 1) for name in FACTS}
        parts = {name: rows.filter(F.col(BATCH_COLUMN) == batch_id).drop(BATCH_COLUMN) for name, rows in logged.items()}
        landed = {name: rows.drop(BATCH_COLUMN) for name, rows in logged.items()}
        raw = RawSources(stores, promo_types, promos, landed["receipt_lines"], landed["traffic_intervals"], landed["coupons"])
        if not mart_rows.committed(before=batch_id):
            # The first batch computes every store.
            mart_rows.write(rows_of(raw), batch_id)
        else:
            previous = current(before=batch_id)
            touched = touched_stores(
                parts["receipt_lines"], parts["traffic_intervals"], parts["coupons"],
                landed["receipt_lines"], landed["coupons"],
            )
            unseen = stores.select("plant").join(previous.select("plant"), "plant", "left_anti")
            refresh = touched.unionByName(unseen).distinct()
            mart_rows.write(rows_of(facts_of_stores(raw, refresh)), batch_id)
        snapshot = current(before=batch_id + 1).orderBy("plant").coalesce(1)
        location = job.warehouse.write_once(snapshot, job.folder("snapshots", f"batch-{batch_id:012d}"))
        job.warehouse.expose(table, location)

    run_available(tagged_union(streams), "append", handle, job.checkpoint("mart"))
    return job.warehouse.read(table).select(*MART_COLUMNS).orderBy("plant")
