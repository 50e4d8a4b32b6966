"""Store, product, promotion and calendar reports built on the model tables.

All of them are aggregations, joins and windows over data already reduced by an aggregation, so
every window partition holds at most one row per store and day (or product), never raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.money import rounded_ratio, round_money, unscaled
from tillwise.model import MONEY_SUM
from tillwise.operators import mart as M
from tillwise.operators.normalize import clean_receipt_lines, daily_traffic_intervals, link_coupons
from tillwise.operators.sketches import descending_rank


def _money_sum(col: str = "rpa_sat") -> F.Column:
    return F.sum(col).cast(MONEY_SUM)


def _money_sum_or_zero(col: str = "rpa_sat") -> F.Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast(MONEY_SUM)


# Calendar views of the mart ------------------------------------------------------------------


def month(column: str) -> F.Column:
    """First day of the calendar month of a date column."""
    return F.trunc(F.col(column), "month")


def store_monthly_performance(model: M.ModelTables, coupons: DataFrame, receipt_lines: DataFrame) -> DataFrame:
    """The mart's measures per store and calendar month, for every store and every month with facts.

    Every fact is restricted to its month first (receipts by sales date, traffic by day, coupons
    by redemption date) and the mart's rules then apply within the month. The month grid comes
    from a scalar subquery over the (few) distinct months, exploded per store.
    """
    lines = M.bill_lines(model.bills_head, model.bills_item).filter(F.col("calday").isNotNull())
    sales = lines.groupBy("plant", month("calday").alias("month")).agg(
        F.sum("rpa_sat").cast("decimal(28,2)").alias("gross_revenue"),
        F.sum("qty").alias("sold_quantity"),
        F.countDistinct("billnum").alias("bills_count"),
    )
    traffic = (
        model.traffic.filter(F.col("traffic_date").isNotNull())
        .groupBy("plant", month("traffic_date").alias("month"))
        .agg(F.sum("quantity").alias("traffic"))
    )
    dated = coupons.filter(F.col("coupon_date").isNotNull()).withColumn("month", month("coupon_date"))
    linked = link_coupons(dated, receipt_lines, model.promos)
    counts = linked.groupBy("plant", "month").agg(F.countDistinct("coupon_id").alias("promo_sold"))
    priced = M.coupon_discounts(
        linked.withColumn("coupon_id", F.struct("coupon_id", "month")), model.bills_item, model.promos
    )
    discounts = (
        priced.select(F.col("coupon_id.month").alias("month"), "plant", "discount_amount")
        .groupBy("plant", "month")
        .agg(F.sum("discount_amount").cast("decimal(38,12)").alias("discount"))
    )
    months = (
        lines.select(month("calday").alias("month"))
        .unionByName(model.traffic.filter(F.col("traffic_date").isNotNull()).select(month("traffic_date").alias("month")))
        .unionByName(dated.select("month"))
        .distinct()
    )
    month_list = months.agg(F.sort_array(F.collect_list("month")).alias("months")).scalar()
    grid = model.stores.select("plant", F.explode(month_list).alias("month"))
    spine = grid
    for total in (sales, discounts, traffic, counts):
        spine = spine.join(total, ["plant", "month"], "left")
    return M.mart_measures(spine, keys=("plant", "month"))


def store_daily_performance(lines: DataFrame, traffic: DataFrame) -> DataFrame:
    """Revenue, units, receipts, visitors and conversion per store and day (full outer join)."""
    sales = (
        lines.filter(F.col("plant").isNotNull() & F.col("calday").isNotNull())
        .groupBy("plant", F.col("calday").alias("sales_date"))
        .agg(
            F.sum("rpa_sat").alias("gross_revenue"),
            F.sum("qty").alias("sold_quantity"),
            F.countDistinct("billnum").alias("bills_count"),
        )
    )
    visitors = (
        traffic.filter(F.col("plant").isNotNull() & F.col("traffic_date").isNotNull())
        .groupBy("plant", F.col("traffic_date").alias("sales_date"))
        .agg(F.sum("quantity").alias("traffic"))
    )
    joined = sales.join(visitors, ["plant", "sales_date"], "full")
    bills = F.coalesce("bills_count", F.lit(0)).cast("bigint")
    visits = F.coalesce("traffic", F.lit(0)).cast("bigint")
    return joined.select(
        "plant",
        "sales_date",
        F.coalesce("gross_revenue", F.lit(0)).cast("decimal(18,2)").alias("gross_revenue"),
        F.coalesce("sold_quantity", F.lit(0)).cast("bigint").alias("sold_quantity"),
        bills.alias("bills_count"),
        visits.alias("traffic"),
        rounded_ratio(bills, visits, multiplier=100, precision=8).alias("conversion_rate_pct"),
    )


def store_month_rollup(lines: DataFrame) -> DataFrame:
    """Revenue and receipts per store and month, with store subtotals and a grand total."""
    rolled = lines.rollup("plant", F.trunc("calday", "month").alias("month")).agg(
        _money_sum().alias("gross_revenue"),
        F.countDistinct("billnum").alias("bills_count"),
        F.grouping_id().alias("gid"),
    )
    level = F.when(F.col("gid") == 0, "store_month").when(F.col("gid") == 1, "store").otherwise("total")
    return rolled.select(level.alias("level"), "plant", "month", "gross_revenue", F.col("bills_count").cast("bigint"))


def daily_conversion(lines: DataFrame, traffic: DataFrame) -> DataFrame:
    """Receipts per 100 visitors for every store day with counted visitors."""
    bills = lines.groupBy("plant", F.col("calday").alias("traffic_date")).agg(
        F.countDistinct("billnum").alias("bills_count")
    )
    counted = traffic.filter(F.col("quantity") > 0)
    joined = counted.join(bills, ["plant", "traffic_date"], "left")
    n = F.coalesce("bills_count", F.lit(0)).cast("bigint")
    return joined.select(
        "plant",
        "traffic_date",
        F.col("quantity").alias("traffic"),
        n.alias("bills_count"),
        rounded_ratio(n, F.col("quantity"), multiplier=100, precision=8).alias("conversion_rate_pct"),
    )


def sales_without_traffic(lines: DataFrame, traffic: DataFrame) -> DataFrame:
    """Store days with receipts but no counted visitors (no row, or only null or zero counts)."""
    days = (
        lines.filter(F.col("plant").isNotNull() & F.col("calday").isNotNull())
        .groupBy("plant", "calday")
        .agg(F.countDistinct("billnum").alias("bills_count"), _money_sum_or_zero().alias("gross_revenue"))
    )
    counted = traffic.filter(F.col("quantity").isNotNull() & (F.col("quantity") != 0)).select(
        "plant", F.col("traffic_date").alias("calday")
    )
    return days.join(counted, ["plant", "calday"], "left_anti").select(
        "plant", "calday", F.col("bills_count").cast("bigint"), "gross_revenue"
    )


def _daily_revenue(lines: DataFrame) -> DataFrame:
    return (
        lines.filter(F.col("plant").isNotNull() & F.col("calday").isNotNull())
        .groupBy("plant", "calday")
        .agg(_money_sum_or_zero().alias("gross_revenue"))
    )


def rolling_7day_store_revenue(lines: DataFrame) -> DataFrame:
    """Daily revenue per store with the trailing seven-calendar-day total."""
    daily = _daily_revenue(lines)
    day_number = F.datediff(F.col("calday"), F.lit("1970-01-01"))
    window = Window.partitionBy("plant").orderBy(day_number).rangeBetween(-6, 0)
    return daily.select("plant", "calday", "gross_revenue", F.sum("gross_revenue").over(window).cast(MONEY_SUM).alias("revenue_7d"))


def month_to_date_revenue(lines: DataFrame) -> DataFrame:
    """Daily revenue per store with the running total since the first of the month."""
    daily = _daily_revenue(lines)
    window = (
        Window.partitionBy("plant", F.trunc("calday", "month"))
        .orderBy("calday")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.select("plant", "calday", "gross_revenue", F.sum("gross_revenue").over(window).cast(MONEY_SUM).alias("revenue_mtd"))


def week_over_week_growth(lines: DataFrame) -> DataFrame:
    """Weekly revenue per store (weeks start on Monday) against the week before."""
    weekly = (
        lines.filter(F.col("plant").isNotNull() & F.col("calday").isNotNull())
        .groupBy("plant", F.date_trunc("week", F.col("calday")).cast("date").alias("week_start"))
        .agg(_money_sum_or_zero().alias("gross_revenue"))
    )
    previous = weekly.select(
        "plant", F.date_add("week_start", 7).alias("week_start"), F.col("gross_revenue").alias("prev_revenue")
    )
    joined = weekly.join(previous, ["plant", "week_start"], "left")
    change = unscaled(F.col("gross_revenue") - F.col("prev_revenue"), 2)
    growth = F.when(
        F.col("prev_revenue").isNotNull() & (F.col("prev_revenue") != 0),
        rounded_ratio(change, unscaled(F.col("prev_revenue"), 2), multiplier=100, precision=18),
    )
    return joined.select("plant", "week_start", "gross_revenue", "prev_revenue", growth.alias("growth_pct"))


# Products, promotions and baskets -----------------------------------------------------------


def material_sales(bills_item: DataFrame) -> DataFrame:
    """Revenue, units and receipts per product over all stores."""
    return bills_item.groupBy("material").agg(
        _money_sum().alias("revenue"), F.sum("qty").alias("units"), F.countDistinct("billnum").alias("receipts")
    )


def top_materials_per_store(lines: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` products of each store by revenue (ties by product code, byte order)."""
    per_product = (
        lines.filter(F.col("plant").isNotNull() & F.col("material").isNotNull() & F.col("rpa_sat").isNotNull())
        .groupBy("plant", "material")
        .agg(_money_sum().alias("revenue"), F.sum("qty").alias("units"))
    )
    window = Window.partitionBy("plant").orderBy(F.col("revenue").desc(), F.col("material").asc())
    ranked = per_product.withColumn("rank", F.row_number().over(window))
    return ranked.filter(F.col("rank") <= top).select("plant", F.col("rank").cast("int"), "material", "revenue", "units")


def promo_performance(promos: DataFrame, coupons: DataFrame, priced: DataFrame) -> DataFrame:
    """Per promotion: products covered, coupons redeemed and priced, discount granted."""
    products = promos.groupBy("promo_id").agg(F.countDistinct("material").alias("products"))
    redeemed = coupons.groupBy("promo_id").agg(F.countDistinct("coupon_id").alias("coupons_redeemed"))
    granted = priced.groupBy("promo_id").agg(
        F.count(F.lit(1)).alias("coupons_priced"), F.sum("discount_amount").alias("discount_sum")
    )
    joined = products.join(redeemed, "promo_id", "left").join(granted, "promo_id", "left")
    return joined.select(
        "promo_id",
        F.col("products").cast("bigint"),
        F.coalesce("coupons_redeemed", F.lit(0)).cast("bigint").alias("coupons_redeemed"),
        F.coalesce("coupons_priced", F.lit(0)).cast("bigint").alias("coupons_priced"),
        round_money(F.coalesce("discount_sum", F.lit(0))).alias("discount_total"),
    )


def promo_type_discounts(priced: DataFrame) -> DataFrame:
    """Priced coupons, undefined amounts and discount granted per promotion type."""
    return priced.groupBy("type_id").agg(
        F.count(F.lit(1)).alias("coupons"),
        F.count(F.when(F.col("discount_amount").isNull(), 1)).alias("null_amounts"),
        round_money(F.coalesce(F.sum("discount_amount"), F.lit(0))).alias("discount_total"),
    )


def basket_size_distribution(lines: DataFrame) -> DataFrame:
    """Receipts per store and basket size in units (a basket is a receipt within one store)."""
    baskets = lines.groupBy("billnum", "plant").agg(F.sum("qty").alias("units"))
    return baskets.groupBy("plant", "units").agg(F.count(F.lit(1)).alias("receipts"))


def receipt_amounts(lines: DataFrame) -> DataFrame:
    """Amount of each receipt within each store; receipts whose amounts are all null left out."""
    return (
        lines.groupBy("plant", "billnum")
        .agg(F.sum("rpa_sat").alias("amount"))
        .filter(F.col("amount").isNotNull())
    )


# Store diagnostics ---------------------------------------------------------------------------


def header_conflicts(bills_head: DataFrame) -> DataFrame:
    """Receipts with two or more headers, with their distinct stores and dates."""
    return (
        bills_head.groupBy("billnum")
        .agg(
            F.count(F.lit(1)).alias("headers"),
            F.sort_array(F.collect_set("plant")).alias("plants"),
            F.sort_array(F.collect_set("calday")).alias("caldays"),
        )
        .filter(F.col("headers") >= 2)
    )


def coupon_store_mismatch(priced: DataFrame, bills_head: DataFrame) -> DataFrame:
    """Priced coupons whose store is none of the stores of their receipt's headers."""
    receipt_plants = bills_head.groupBy("billnum").agg(F.sort_array(F.collect_set("plant")).alias("receipt_plants"))
    joined = priced.join(receipt_plants, "billnum", "left")
    plants = F.coalesce("receipt_plants", F.array().cast("array<string>"))
    return joined.filter(~F.array_contains(plants, F.col("plant"))).select(
        "coupon_id", "plant", "billnum", plants.alias("receipt_plants"), "discount_amount"
    )


def coupon_orphans(coupons: DataFrame, receipt_lines: DataFrame, promos: DataFrame) -> DataFrame:
    """Coupon rows that cannot be linked, flagging a missing receipt line and/or promotion."""
    lines = receipt_lines.select("billnum", "material").distinct().withColumn("_line", F.lit(True))
    offers = promos.select("promo_id", "material").distinct().withColumn("_promo", F.lit(True))
    flagged = coupons.join(lines, ["billnum", "material"], "left").join(offers, ["promo_id", "material"], "left")
    out = flagged.select(
        *coupons.columns,
        F.col("_line").isNull().alias("missing_line"),
        F.col("_promo").isNull().alias("missing_promo"),
    )
    return out.filter(F.col("missing_line") | F.col("missing_promo"))


def hourly_traffic_profile(traffic_intervals: DataFrame) -> DataFrame:
    """Average visitors per store and hour of day over the days the store reported."""
    intervals = daily_traffic_intervals(traffic_intervals)
    per_hour = intervals.groupBy("plant", F.hour("ts").alias("hour")).agg(F.sum("quantity").alias("visitors"))
    days = intervals.groupBy("plant").agg(F.countDistinct(F.to_date("ts")).alias("days"))
    joined = per_hour.join(days, "plant")
    return joined.select(
        "plant",
        F.col("hour").cast("int"),
        "visitors",
        F.col("days").cast("bigint"),
        (F.col("visitors") / F.col("days")).cast("double").alias("avg_visitors"),
    )


def traffic_coverage(traffic_intervals: DataFrame) -> DataFrame:
    """Reporting sensors and intervals per store and day, with null and conflicting counts."""
    per_interval = traffic_intervals.groupBy("plant", "sensor_id", "ts").agg(
        F.count("quantity").alias("non_null"), F.countDistinct("quantity").alias("values")
    )
    return per_interval.groupBy("plant", F.to_date("ts").alias("traffic_date")).agg(
        F.countDistinct("sensor_id").alias("sensors"),
        F.count(F.lit(1)).alias("intervals"),
        F.count(F.when(F.col("non_null") == 0, 1)).alias("null_counts"),
        F.count(F.when(F.col("values") >= 2, 1)).alias("conflicting"),
    )


def late_arrival_report(receipt_lines: DataFrame, traffic_intervals: DataFrame, coupons: DataFrame) -> DataFrame:
    """Rows per source and whole days between the described day and the landing day."""
    sources = [
        ("receipt_lines", receipt_lines, F.col("calday")),
        ("traffic_intervals", traffic_intervals, F.to_date("ts")),
        ("coupons", coupons, F.col("coupon_date")),
    ]
    frames = [
        df.select(F.lit(name).alias("table_name"), event.alias("event_date"), F.to_date("loaded_at").alias("landed"))
        .filter(F.col("event_date").isNotNull())
        .select("table_name", F.datediff("landed", "event_date").cast("int").alias("days_late"))
        for name, df, event in sources
    ]
    unioned = frames[0].unionByName(frames[1]).unionByName(frames[2])
    return unioned.groupBy("table_name", "days_late").agg(F.count(F.lit(1)).alias("rows"))


def duplicate_rows(df: DataFrame, name: str) -> DataFrame:
    """Row count, distinct rows, distinct content (all but loaded_at) and the copies between them."""
    content = [c for c in df.columns if c != "loaded_at"]
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    per_content = per_row.groupBy(*content).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("versions"))
    totals = per_content.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.sum("versions"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_content"),
    )
    return totals.select(
        F.lit(name).alias("table_name"),
        "row_count",
        "distinct_rows",
        "distinct_content",
        (F.col("row_count") - F.col("distinct_rows")).alias("exact_copies"),
        (F.col("distinct_rows") - F.col("distinct_content")).alias("resent_copies"),
    )


def store_revenue_rank(mart: DataFrame) -> DataFrame:
    """Competition ranks of stores by net revenue and by revenue per visitor.

    Ranked with range buckets rather than one ordered window, since the store list grows with
    the facts.
    """
    ranked = descending_rank(mart.select("plant", "net_revenue", "revenue_per_visitor"), "net_revenue", "net_rank")
    ranked = descending_rank(ranked, "revenue_per_visitor", "visitor_rank")
    return ranked.select("plant", "net_revenue", "net_rank", "revenue_per_visitor", "visitor_rank")


def promo_basket_uplift(lines: DataFrame, linked_coupons: DataFrame) -> DataFrame:
    """Per store: average receipt amount of receipts that redeemed a coupon against those that
    did not, and the uplift in percent.

    A receipt is a (billnum, plant) pair of ``bill_lines`` with a non-null amount; it counts as a
    coupon receipt when any linked coupon names its receipt number. Averages are rounded half away
    from zero to cents and are null for an empty group; the uplift is exact to two decimals and
    null when either group is empty or the average without coupons is 0.
    """
    amounts = receipt_amounts(lines.filter(F.col("plant").isNotNull()))
    with_coupon = linked_coupons.select("billnum").distinct().withColumn("_coupon", F.lit(True))
    flagged = amounts.join(with_coupon, "billnum", "left").withColumn("_coupon", F.col("_coupon").isNotNull())
    per_store = flagged.groupBy("plant").agg(
        F.count(F.when(F.col("_coupon"), 1)).alias("n_with"),
        F.count(F.when(~F.col("_coupon"), 1)).alias("n_without"),
        F.sum(F.when(F.col("_coupon"), F.col("amount"))).alias("s_with"),
        F.sum(F.when(~F.col("_coupon"), F.col("amount"))).alias("s_without"),
    )

    def average(total: str, n: str) -> F.Column:
        return F.when(F.col(n) > 0, rounded_ratio(F.col(total), F.col(n), numerator_scale=2))

    # 100 * (with/n_with - without/n_without) / (without/n_without), over whole cents.
    with_cents, without_cents = unscaled(F.col("s_with"), 2), unscaled(F.col("s_without"), 2)
    diff = with_cents * F.col("n_without") - without_cents * F.col("n_with")
    base = without_cents * F.col("n_with")
    uplift = F.when(
        (F.col("n_with") > 0) & (F.col("n_without") > 0) & (F.col("s_without") != 0),
        rounded_ratio(diff, base, multiplier=100),
    )
    return per_store.select(
        "plant",
        F.col("n_with").cast("bigint").alias("receipts_with_coupons"),
        F.col("n_without").cast("bigint").alias("receipts_without"),
        average("s_with", "n_with").alias("avg_amount_with"),
        average("s_without", "n_without").alias("avg_amount_without"),
        uplift.alias("uplift_pct"),
    )


def overdiscounted_items(priced_coupons: DataFrame) -> DataFrame:
    """Items on which more coupons were redeemed than units sold, or discounted above their revenue.

    Points at misuse and at promotions priced too high. Every priced coupon of an item counts,
    whichever store accepted it; a comparison with a missing value is not a finding.
    """
    total = F.coalesce(F.sum("discount_amount"), F.lit(0))
    items = priced_coupons.groupBy("billnum", "material", "rpa_sat", "qty").agg(
        F.count(F.lit(1)).alias("coupons"), total.alias("discount_total")
    )
    flagged = items.withColumn("too_many_coupons", F.coalesce(F.col("coupons") > F.col("qty"), F.lit(False))).withColumn(
        "above_revenue", F.coalesce(F.col("discount_total") > F.col("rpa_sat"), F.lit(False))
    )
    return flagged.filter(F.col("too_many_coupons") | F.col("above_revenue")).select(
        "billnum", "material", "rpa_sat", "qty", "coupons",
        round_money(F.col("discount_total")).alias("discount_total"), "too_many_coupons", "above_revenue",
    )


def month_close_restatements(receipt_lines: DataFrame, close_hour: int = 5) -> DataFrame:
    """Revenue and receipts per store and month: as first reported, and as known now.

    A month is first reported at ``close_hour`` on the first day of the next one, from the lines
    landed by then. Copies of a line count from their first landing, so a copy sent again after
    the close changes nothing.
    """
    lines = clean_receipt_lines(receipt_lines)
    heads = (
        lines.filter(F.col("plant").isNotNull() & F.col("calday").isNotNull())
        .groupBy("billnum", "plant", "calday")
        .agg(F.min("loaded_at").alias("head_landed"))
        .withColumn("month", month("calday"))
        .withColumn("close", F.add_months("month", 1).cast("timestamp_ntz") + F.expr(f"interval {close_hour} hours"))
    )
    sold = heads.join(lines.select("billnum", "rpa_sat", "loaded_at"), "billnum")
    reported = (F.col("head_landed") < F.col("close")) & (F.col("loaded_at") < F.col("close"))
    revenue = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast("decimal(28,2)")
    totals = sold.groupBy("plant", "month").agg(
        revenue(F.when(reported, F.col("rpa_sat"))).alias("reported_revenue"),
        revenue(F.col("rpa_sat")).alias("current_revenue"),
        F.countDistinct(F.when(reported, F.col("billnum"))).alias("reported_bills"),
        F.countDistinct("billnum").alias("current_bills"),
    )
    change = (F.col("current_revenue") - F.col("reported_revenue")).cast("decimal(28,2)")
    percent = rounded_ratio(unscaled(change, 2), unscaled(F.col("reported_revenue"), 2), multiplier=100)
    return totals.select(
        "plant", "month", "reported_revenue", "current_revenue", change.alias("change"),
        F.when(F.col("reported_revenue") != 0, percent).alias("change_pct"), "reported_bills", "current_bills",
    )
