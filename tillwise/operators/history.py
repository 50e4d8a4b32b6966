"""How figures came about: what was known when, what each delivery changed, and where two loads differ."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions import measures
from tillwise.functions.money import coupon_discount
from tillwise.model import LINE_CONTENT, MART_SCHEMA, TRAFFIC_CONTENT
from tillwise.operators import mart as M

REFRESH_HOUR = 5
"""Daily refreshes start at this hour and know the rows that landed before."""

LINE_KEY = ["billnum", "plant", "calday", "material"]
TOTALS = ["gross_revenue", "discount", "sold_quantity", "bills_count", "traffic", "promo_sold"]
DELTAS = ["gross_revenue", "discount", "net_revenue", "sold_quantity", "bills_count", "traffic", "promo_sold"]


def traffic_as_of(traffic_intervals: DataFrame) -> DataFrame:
    """Every visitor count that a store day has had: a row for each daily refresh that changed it.

    Each interval counts from the refresh after its first landing. A store day has at most one row
    for each refresh before counts are added up over time, however many intervals it has.
    """
    refresh = F.date_add(F.to_date(F.col("loaded_at") - F.make_dt_interval(hours=F.lit(REFRESH_HOUR))), 1)
    known = traffic_intervals.groupBy(*TRAFFIC_CONTENT).agg(F.min(refresh).alias("known_from"))
    added = known.groupBy("plant", F.to_date("ts").alias("traffic_date"), "known_from").agg(F.sum("quantity").alias("added"))
    so_far = Window.partitionBy("plant", "traffic_date").orderBy("known_from")
    counts = added.withColumn("quantity", F.sum("added").over(so_far))
    counts = counts.withColumn("before", F.lag(F.struct("quantity")).over(so_far))
    changed = F.col("before").isNull() | ~F.col("quantity").eqNullSafe(F.col("before.quantity"))
    return counts.filter(changed).select("plant", "traffic_date", "known_from", "quantity")


def load_differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """Receipt items that only one of two loads has, or whose revenue or quantity differs.

    ``old`` and ``new`` are `mart.bill_lines` of stored loads. First every store day is reduced to a
    digest; only the items of store days whose digests differ are matched one by one, so what two
    loads have in common is read but not shuffled. Two different store days have the same digest
    with a probability of 2^-128.
    """
    content = [*LINE_KEY, "rpa_sat", "qty"]
    day = ["plant", "calday"]

    def digests(load: DataFrame, side: str) -> DataFrame:
        digest = F.struct(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*content)), F.bit_xor(F.xxhash64(F.lit(1), *content)))
        return load.groupBy(*[F.col(c).alias(f"{side}_{c}") for c in day]).agg(digest.alias(side))

    same_day = reduce(lambda a, b: a & b, [F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}")) for c in day])
    differing = digests(old, "old").join(digests(new, "new"), same_day, "full").filter(~F.col("old").eqNullSafe(F.col("new")))
    # Which side has the day is told by its digest, as plant and date may be null.
    differing = differing.select(*[F.when(F.col("old").isNotNull(), F.col(f"old_{c}")).otherwise(F.col(f"new_{c}")).alias(f"other_{c}") for c in day])

    def of_differing_days(load: DataFrame, side: str) -> DataFrame:
        same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"other_{c}")) for c in day])
        values = F.struct("rpa_sat", "qty")
        return load.join(differing, same, "left_semi").select(*LINE_KEY, *[(values if side == s else F.lit(None)).alias(s) for s in ("old", "new")])

    both = of_differing_days(old, "old").unionByName(of_differing_days(new, "new"))
    matched = both.groupBy(*LINE_KEY).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    values = [F.col(f"{side}.{c}").alias(f"{side}_{c}") for c in ("rpa_sat", "qty") for side in ("old", "new")]
    return matched.filter(~F.col("old").eqNullSafe(F.col("new"))).select(*LINE_KEY, change.alias("change"), *values)


def _of_items(coupons: DataFrame, items: DataFrame) -> DataFrame:
    """``coupons`` with the columns of their items.

    Coupons of a promotion name a product. The comparison is null-safe all the same: otherwise Spark
    filters the receipt lines below ``items``, which then no longer share a shuffle with other uses.
    """
    items = items.withColumnsRenamed({"billnum": "i_billnum", "material": "i_material"})
    same = (F.col("billnum") == F.col("i_billnum")) & F.col("material").eqNullSafe(F.col("i_material"))
    return coupons.join(items, same).drop("i_billnum", "i_material")


def _discount_changes(linked: DataFrame, items: DataFrame, promos: DataFrame) -> DataFrame:
    """(plant, landed, discount): what each landing date adds to and takes from the stores' discounts.

    ``linked`` are coupons with the date on which their item first landed, and ``items`` what each date added to an item.
    A coupon id is priced by its first match, which may change when another match lands, and a
    price may change when more lines of the item land. Both are followed as spans of dates.
    """
    key = ["billnum", "material", "promo_id", "plant", "type_id", "discount"]
    matches = linked.join(promos.select("promo_id", "material", "type_id", "discount"), ["promo_id", "material"])
    order = F.struct(*[part for c in key for part in (F.col(c).isNull().alias(f"{c}_null"), F.col(c))])
    best = matches.groupBy("coupon_id", F.greatest("landed", "item_landed").alias("start")).agg(F.min(order).alias("match"))

    dates = Window.partitionBy("coupon_id").orderBy("start")
    best = best.withColumn("match", F.min("match").over(dates))
    best = best.withColumn("before", F.lag("match").over(dates)).filter(~F.col("match").eqNullSafe(F.col("before")))
    best = best.select("coupon_id", "start", F.lead("start").over(dates).alias("stop"), *[F.col(f"match.{c}").alias(c) for c in key])

    so_far = Window.partitionBy("billnum", "material").orderBy("landed")
    versions = items.select(
        "billnum", "material", F.sum("rpa_sat").over(so_far).cast("decimal(18,2)").alias("rpa_sat"), F.sum("qty").over(so_far).alias("qty"),
        F.col("landed").alias("item_start"), F.lead("landed").over(so_far).alias("item_stop"),
    )
    priced = _of_items(best, versions).select(
        "plant",
        F.greatest("start", "item_start").alias("start"),
        F.least("stop", "item_stop").alias("stop"),  # null while it lasts
        coupon_discount(F.col("type_id"), F.col("discount"), F.col("rpa_sat"), F.col("qty")).alias("amount"),
    ).filter("amount is not null and (stop is null or start < stop)")
    change = lambda date, amount: F.struct(F.col(date).alias("landed"), amount.alias("discount"))
    changes = F.array(change("start", F.col("amount")), change("stop", -F.col("amount")))
    return priced.select("plant", F.inline(changes)).filter("landed is not null")


def totals_by_landing(stores: DataFrame, promos: DataFrame, receipt_lines: DataFrame, traffic_intervals: DataFrame, coupons: DataFrame) -> DataFrame:
    """(plant, landed, totals): the unrounded totals of every store after each landing date that added to them.

    Every fact is dated by when it first could count: a line meets a receipt header on the later of
    their landing dates, a linked coupon its item, and so on. The signed changes of a store and
    date then add up to its totals on that date, for all dates in one pass and without reading any
    history again. Items are only built where a coupon names them.
    """
    landed = F.to_date("loaded_at")
    receipt_lines = receipt_lines.filter("billnum is not null")
    lines = receipt_lines.groupBy(*LINE_CONTENT).agg(F.min(landed).alias("landed"))
    headers = receipt_lines.groupBy("billnum", "plant", "calday").agg(F.min(landed).alias("header_landed"))
    revenue = lines.groupBy("billnum", "landed").agg(F.sum("rpa_sat").alias("gross_revenue"), F.sum("qty").alias("sold_quantity"))
    sales = headers.join(revenue, "billnum").withColumn("landed", F.greatest("landed", "header_landed"))
    # A receipt counts once in a store, from the first date on which it has sales there.
    first = F.row_number().over(Window.partitionBy("billnum", "plant").orderBy("landed")) == 1
    sales = sales.select("plant", "landed", "gross_revenue", "sold_quantity", first.cast("bigint").alias("bills_count"))

    visits = traffic_intervals.groupBy(*TRAFFIC_CONTENT).agg(F.min(landed).alias("landed")).select("plant", "landed", F.col("quantity").alias("traffic"))
    redeemed = coupons.withColumn("landed", landed).drop("loaded_at")
    redeemed = redeemed.join(promos.select("promo_id", "material").distinct(), ["promo_id", "material"], "left_semi")
    wanted = redeemed.select(F.col("billnum").alias("c_billnum"), F.col("material").alias("c_material")).distinct()
    # Null-safe on material, so that Spark adds no filter and both uses of the lines share one shuffle.
    of_coupons = lines.join(wanted, (F.col("billnum") == F.col("c_billnum")) & F.col("material").eqNullSafe(F.col("c_material")), "left_semi")
    items = of_coupons.groupBy("billnum", "material", "landed").agg(F.sum("rpa_sat").alias("rpa_sat"), F.sum("qty").alias("qty"))
    # The whole first row is taken, as the pricing of coupons needs all columns: so items are found once for both.
    first = F.min(F.struct(F.col("landed").isNull().alias("undated"), "landed", "rpa_sat", "qty"))
    linked = _of_items(redeemed, items.groupBy("billnum", "material").agg(first["landed"].alias("item_landed")))
    sold = linked.groupBy("plant", "coupon_id").agg(F.min(F.greatest("landed", "item_landed")).alias("landed"))
    sold = sold.select("plant", "landed", F.lit(1).cast("bigint").alias("promo_sold"))
    discounts = _discount_changes(linked, items, promos)

    changes = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [sales, visits, sold, discounts])
    daily = changes.groupBy("plant", "landed").agg(*[F.coalesce(F.sum(total), F.lit(0)).alias(total) for total in TOTALS])
    daily = daily.join(stores.select("plant"), "plant", "left_semi")

    dates = Window.partitionBy("plant").orderBy("landed")
    so_far = daily.select("plant", "landed", *[F.sum(total).over(dates).alias(total) for total in TOTALS])
    return so_far.withColumn("discount", F.col("discount").cast("decimal(38,12)"))


def mart_versions(stores: DataFrame, promos: DataFrame, receipt_lines: DataFrame, traffic_intervals: DataFrame, coupons: DataFrame) -> DataFrame:
    """Every row that the store mart has had: the mart columns, with ``since`` and ``until``.

    ``since`` is the landing date that brought the row about and ``until`` the date that replaced it,
    null while it stands. Each store begins with a row without sales, whose ``since`` is null.
    """
    stores = stores.dropDuplicates(["plant"])
    totals = totals_by_landing(stores, promos, receipt_lines, traffic_intervals, coupons)
    start = stores.select("plant", F.lit(None).cast("date").alias("landed"))
    until = F.lead("landed").over(Window.partitionBy("plant").orderBy("landed"))
    spine = totals.unionByName(start, allowMissingColumns=True).withColumn("until", until).withColumnRenamed("landed", "since")
    mart = M.mart_measures(spine.join(stores.select("plant", "store_name"), "plant"), ("plant", "store_name", "since", "until"))
    return mart.select(*[F.col(f.name).cast(f.dataType) for f in MART_SCHEMA.fields], "since", "until")


def mart_deltas(stores: DataFrame, promos: DataFrame, receipt_lines: DataFrame, traffic_intervals: DataFrame, coupons: DataFrame) -> DataFrame:
    """What the rows of each landing date changed in every store's totals, as rounded in the store mart."""
    so_far = totals_by_landing(stores, promos, receipt_lines, traffic_intervals, coupons)
    dates = Window.partitionBy("plant").orderBy("landed")
    gross, discount = F.col("gross_revenue"), F.col("discount")
    mart = so_far.select(
        "plant",
        "landed",
        measures.gross_revenue(gross).alias("gross_revenue"),
        measures.discount(discount).alias("discount"),
        measures.net_revenue(gross, discount).alias("net_revenue"),
        *[measures.zero_filled(F.col(total), "bigint").alias(total) for total in TOTALS[2:]],
    )
    types = dict(mart.dtypes)
    moved = mart.select(F.col("landed").alias("landing_date"), "plant", *[(F.col(c) - F.lag(c, 1, 0).over(dates)).cast(types[c]).alias(c) for c in DELTAS])
    return moved.filter(reduce(lambda a, b: a | b, [F.col(c) != 0 for c in DELTAS]))
