"""Store segments for assortment planning, a visitor forecast for staffing, and the response to promotions.

All are plain, reproducible models built from the mart, the daily traffic and the receipt items
with Spark's own operators.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.money import half_away_quotient, unscaled, whole
from tillwise.sources.warehouse import materialize

SEGMENT_FEATURES = (
    "top_product_share",
    "avg_items_per_bill",
    "conversion_rate_pct",
    "promo_rate_pct",
    "avg_bill_amount",
)

FEATURE_PARTS = 16


def top_product_share(lines: DataFrame, top: int = 20) -> DataFrame:
    """Per store: share of revenue from the chain's ``top`` products by revenue (its sales mix)."""
    valid = lines.filter(F.col("plant").isNotNull() & F.col("material").isNotNull() & F.col("rpa_sat").isNotNull())
    leaders = (
        valid.groupBy("material")
        .agg(F.sum("rpa_sat").alias("revenue"))
        .orderBy(F.col("revenue").desc(), F.col("material"))
        .limit(top)
        .select("material", F.lit(True).alias("leader"))
    )
    flagged = valid.join(leaders, "material", "left")
    return flagged.groupBy("plant").agg(
        (
            F.sum(F.when(F.col("leader"), F.col("rpa_sat")).otherwise(0)).cast("double")
            / F.nullif(F.sum("rpa_sat").cast("double"), F.lit(0.0))
        ).alias("top_product_share")
    )


def store_segments(mart: DataFrame, mix: DataFrame, segments: int = 4, seed: int = 7) -> DataFrame:
    """K-means segments of stores on standardised sales mix, basket size, conversion, promotion
    use and average receipt. One row per store; stores without sales get zero features.

    The features are stored once, dealt and sorted by store: the fit starts from the same rows in
    the same places every time, so the same tables give the same segments."""
    features = mart.join(mix, "plant", "left").select(
        "plant",
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in SEGMENT_FEATURES],
    )
    features = materialize(features.repartition(FEATURE_PARTS, "plant").sortWithinPartitions("plant", *SEGMENT_FEATURES))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(SEGMENT_FEATURES), outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            KMeans(k=segments, seed=seed, featuresCol="features", predictionCol="segment"),
        ]
    )
    model = pipeline.fit(features)
    return model.transform(features).select("plant", F.col("segment").cast("int"), *SEGMENT_FEATURES)


def segment_profile(segments: DataFrame) -> DataFrame:
    """One row per segment: its stores and the means of their measures, by falling average receipt."""
    means = [F.avg(c).alias(c) for c in ("avg_bill_amount", "avg_items_per_bill", "conversion_rate_pct", "promo_rate_pct")]
    profile = segments.groupBy("segment").agg(
        F.array_sort(F.collect_list("plant")).alias("plants"), F.count(F.lit(1)).alias("stores"), *means
    )
    ranked = Window.orderBy(F.col("avg_bill_amount").desc(), F.col("plants")[0])  # a row per segment
    return profile.withColumn("segment", F.row_number().over(ranked))


def daily_visitors(traffic: DataFrame) -> DataFrame:
    """Visitors by store code and day; a null count is 0, rows without a store or a day are left out."""
    known = traffic.filter(F.col("plant").isNotNull() & F.col("traffic_date").isNotNull())
    return known.select("plant", "traffic_date", F.coalesce("quantity", F.lit(0)).alias("quantity"))


def traffic_forecast(
    traffic: DataFrame,
    horizon_days: int = 14,
    end: Column | None = None,
    history_days: int = 56,
    level_days: int = 28,
    weekday_shrink: float = 0.2,
) -> DataFrame:
    """Daily visitors for ``horizon_days`` after ``end``, for every store code ever counted.

    Level times weekday index: the level is the store's mean daily count over the last
    ``level_days`` days; the index is its mean for that weekday over the last ``history_days`` days
    divided by its mean over them, pulled ``weekday_shrink`` of the way toward 1 so that a few
    unusual weeks do not swing it. A day without a count has 0 visitors from the store's first day
    on, so a store that stopped counting gets a forecast of 0. ``end`` defaults to the last day
    counted anywhere.
    """
    daily = daily_visitors(traffic)
    end = daily.agg(F.max("traffic_date")).scalar() if end is None else end
    opened = daily.groupBy("plant").agg(F.min("traffic_date").alias("opened"))
    begin = F.greatest("opened", F.date_sub(end, history_days - 1))
    every_day = opened.select("plant", F.explode(F.sequence(begin, end)).alias("traffic_date"))
    history = every_day.join(daily, ["plant", "traffic_date"], "left").select(
        "plant", "traffic_date", F.dayofweek("traffic_date").alias("weekday"), F.coalesce("quantity", F.lit(0)).alias("quantity")
    )
    level = history.groupBy("plant").agg(
        F.avg(F.when(F.col("traffic_date") > F.date_sub(end, level_days), F.col("quantity"))).alias("level"),
        F.avg("quantity").alias("store_mean"),
    )
    by_weekday = history.groupBy("plant", "weekday").agg(F.avg("quantity").alias("weekday_mean"))
    days = level.withColumn("forecast_date", F.explode(F.sequence(F.date_add(end, 1), F.date_add(end, horizon_days))))
    joined = days.withColumn("weekday", F.dayofweek("forecast_date")).join(by_weekday, ["plant", "weekday"], "left")
    raw_index = F.coalesce(F.col("weekday_mean") / F.nullif(F.col("store_mean"), F.lit(0.0)), F.lit(1.0))
    index = F.lit(weekday_shrink) + F.lit(1.0 - weekday_shrink) * raw_index
    visitors = F.greatest(F.col("level") * index, F.lit(0.0))
    return joined.select("plant", "forecast_date", visitors.cast("double").alias("visitors_forecast"))


def forecast_accuracy(traffic: DataFrame, held_out_days: int = 14) -> DataFrame:
    """The forecast for the last ``held_out_days`` days from earlier counts only, and its error.

    One row per store code counted before them. ``naive_abs_error`` is the error of repeating the
    week before.
    """
    daily = materialize(daily_visitors(traffic))
    last = F.lit(daily.agg(F.max("traffic_date")).first()[0]).cast("date")
    cut = F.date_sub(last, held_out_days)
    earlier = daily.filter(F.col("traffic_date") <= cut)
    days = traffic_forecast(earlier, held_out_days, cut).withColumnRenamed("forecast_date", "traffic_date")
    repeats = F.array(*[F.date_add("traffic_date", ahead) for ahead in range(7, held_out_days + 7, 7)])
    week_before = earlier.filter(F.col("traffic_date") > F.date_sub(cut, 7))
    naive = week_before.select("plant", F.explode(repeats).alias("traffic_date"), F.col("quantity").alias("naive"))
    scored = days.join(daily, ["plant", "traffic_date"], "left").join(naive, ["plant", "traffic_date"], "left")
    actual = F.coalesce("quantity", F.lit(0))
    by_day = F.array_sort(F.collect_list(F.struct("traffic_date", "visitors_forecast")))
    return scored.groupBy("plant").agg(
        by_day["visitors_forecast"].alias("forecast"),
        F.sum(actual).cast("bigint").alias("actual_visitors"),
        F.avg(F.abs(actual - F.col("visitors_forecast"))).alias("mean_abs_error"),
        F.avg(F.abs(actual - F.coalesce("naive", F.lit(0)))).cast("double").alias("naive_abs_error"),
    )


def promo_response(items: DataFrame, priced_coupons: DataFrame) -> DataFrame:
    """Per product: how the units on a receipt rise with the depth of its coupon discount, in percent.

    A least-squares line through all receipt items with positive revenue and quantity. The fit
    needs only six sums for each product, which Spark combines map-side in whole numbers, so a product on very
    many receipts is no burden and the result does not depend on the order of rows. Products with
    fewer than three items or a single depth are left out.
    """
    granted = priced_coupons.groupBy("billnum", "material").agg(
        F.sum("discount_amount").alias("amount"), F.count("discount_amount").alias("coupons")
    )
    sold = items.filter("material is not null and qty > 0 and rpa_sat > 0").join(granted, ["billnum", "material"], "left")
    # Discount per coupon over unit price, in units of 0.0001 percent.
    depth = half_away_quotient(
        whole(unscaled(F.col("amount"), 12) * F.col("qty")), whole(whole(F.col("coupons")) * unscaled(F.col("rpa_sat"), 2) * 10_000)
    )
    points = sold.select("material", F.when(F.col("coupons") > 0, depth).otherwise(0).cast("decimal(38,0)").alias("x"), whole(F.col("qty")).alias("y"))
    total = lambda column: F.sum(column).cast("decimal(38,0)")
    sums = points.groupBy("material").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if(F.col("x") != 0).alias("discounted_items"),
        total(F.col("x")).alias("x"),
        total(F.col("y")).alias("y"),
        total(F.col("x") * F.col("x")).alias("xx"),
        total(F.col("x") * F.col("y")).alias("xy"),
        total(F.col("y") * F.col("y")).alias("yy"),
    )

    def together(a: str, b: str) -> Column:
        """``items`` squared times the covariance of a and b, exactly."""
        return (whole(F.col("items")) * F.col(a + b) - F.col(a) * F.col(b)).cast("double")

    fitted = sums.filter("items >= 3").withColumns({"xx": together("x", "x"), "xy": together("x", "y"), "yy": together("y", "y")}).filter("xx > 0")
    slope = F.col("xy") / F.col("xx")
    return fitted.select(
        "material",
        "items",
        "discounted_items",
        F.round((F.col("y").cast("double") - slope * F.col("x").cast("double")) / F.col("items"), 6).alias("base_units"),
        F.round(slope * 10_000, 6).alias("units_per_point"),
        F.round(F.when(F.col("yy") > 0, slope * F.col("xy") / F.col("yy")), 6).alias("r_squared"),
    )
