"""Shop receipt analytics over ``shopping_rows``.

Receipts are counted once per invoice number (rows equal in ``invoice_no``
are copies).  Dates are the day/month/year text read strictly; malls and
labels are trimmed and lower-cased so that case and padding do not split
groups.  Revenue is the exact decimal price times quantity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kassa.functions import dmy_date, month_text, norm_label, weekday_name
from kassa.operators import profiling
from kassa.operators.ranking import top_n_per_group
from kassa.plans.views import receipts, with_receipt_measures
from kassa.sources import read_table

MONEY = "decimal(38,2)"


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "shopping_rows")


def _money_sum(c: str = "revenue"):
    return F.sum(c).cast(MONEY)


# ------------------------------------------------------------ profiles

def count_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, and rows that repeat an earlier row in every column (nulls equal)."""
    return profiling.count_duplicate_rows(_rows(spark, tables_dir))


def count_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per receipt column (NaN counts as missing, blank text does not)."""
    return profiling.count_nulls(_rows(spark, tables_dir))


def profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, name, type and non-null count of each receipt column, with the row count."""
    return profiling.profile_columns(_rows(spark, tables_dir))


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of age, quantity and price."""
    return profiling.describe_numeric(_rows(spark, tables_dir), ["age", "quantity", "price"])


def describe_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary of the normalised invoice dates (all rows, repeats included)."""
    rows = _rows(spark, tables_dir).select(dmy_date("invoice_date").alias("d"))
    return profiling.describe_dates(rows, "d")


def invalid_invoice_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts whose date text is present but not a valid day/month/year date."""
    rows = _rows(spark, tables_dir)
    return rows.where(F.col("invoice_date").isNotNull() & dmy_date("invoice_date").isNull()).select(
        "invoice_no", F.col("invoice_date").alias("invoice_date_text")
    )


def earliest_receipts(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` earliest receipts by normalised date, then invoice number.

    Planned as a distributed top-k (``TakeOrderedAndProject``): each task keeps
    its own ``n`` best rows, only those reach the final merge.
    """
    rows = _rows(spark, tables_dir).withColumn("invoice_date", dmy_date("invoice_date"))
    top = rows.orderBy(F.col("invoice_date").asc_nulls_last(), F.col("invoice_no").asc()).limit(n)
    w = Window.orderBy(F.col("invoice_date").asc_nulls_last(), F.col("invoice_no").asc())
    return top.select((F.row_number().over(w) - 1).cast("int").alias("position"), *rows.columns)


# ------------------------------------------------------------ sales by day, mall, weekday, month

def daily_sales_by_mall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts, units and revenue per sale date and mall."""
    r = with_receipt_measures(receipts(spark, tables_dir, ["invoice_date", "shopping_mall", "price", "quantity"]))
    return r.where(F.col("sale_date").isNotNull()).groupBy("sale_date", "mall").agg(
        F.count(F.lit(1)).alias("receipts"), F.sum("quantity").cast("long").alias("units"), _money_sum().alias("revenue")
    )


def weekday_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts and revenue per weekday name, with the weekday's share of revenue."""
    r = with_receipt_measures(receipts(spark, tables_dir, ["invoice_date", "price", "quantity"]))
    per_day = r.where(F.col("sale_date").isNotNull()).groupBy(weekday_name("sale_date").alias("day_of_week")).agg(
        F.count(F.lit(1)).alias("receipts"), _money_sum().alias("revenue")
    )
    # At most seven rows: a window over all of them is tiny.
    total = F.sum(F.col("revenue").cast("double")).over(Window.partitionBy())
    return per_day.withColumn("share", F.col("revenue").cast("double") / total)


def monthly_sales_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per calendar month with the previous month's revenue and growth.

    Months without receipts between the first and last month appear with 0.
    The previous month is found with an equi-join on the month, not a window.
    """
    r = with_receipt_measures(receipts(spark, tables_dir, ["invoice_date", "price", "quantity"]))
    dated = r.where(F.col("sale_date").isNotNull()).withColumn("m", F.trunc("sale_date", "month"))
    monthly = dated.groupBy("m").agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("revenue"))
    span = dated.agg(F.min("m").alias("lo"), F.max("m").alias("hi"))
    months = span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("m")
    )
    filled = months.join(monthly, "m", "left").select("m", F.coalesce("revenue", F.lit(0).cast(MONEY)).alias("revenue"))
    prev = filled.select(F.add_months("m", 1).alias("m"), F.col("revenue").alias("prev_revenue"))
    out = filled.join(prev, "m", "left")
    return out.select(
        month_text("m").alias("month"), "revenue", "prev_revenue",
        F.when(F.col("prev_revenue") != 0, F.col("revenue").cast("double") / F.col("prev_revenue").cast("double") - 1).alias("growth"),
    )


def cumulative_sales_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per sale date and the running total from the first date.

    The running total is a window over the per-day table, whose size is the
    number of calendar days in the data, not the number of receipts.
    """
    r = with_receipt_measures(receipts(spark, tables_dir, ["invoice_date", "price", "quantity"]))
    daily = r.where(F.col("sale_date").isNotNull()).groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("receipts"), F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("revenue")
    )
    w = Window.orderBy("sale_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("cumulative_revenue", F.sum("revenue").over(w).cast(MONEY))


def rolling_7day_mall_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per mall and day, that day's revenue and the revenue of the 7 days ending on it.

    The frame is a calendar range (days without receipts add 0), over the
    per-(mall, day) table whose size is bounded by malls times days.
    """
    r = with_receipt_measures(receipts(spark, tables_dir, ["invoice_date", "shopping_mall", "price", "quantity"]))
    daily = r.where(F.col("sale_date").isNotNull()).groupBy("mall", "sale_date").agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("revenue")
    )
    w = Window.partitionBy("mall").orderBy(F.unix_date("sale_date")).rangeBetween(-6, 0)
    return daily.withColumn("revenue_7d", F.sum("revenue").over(w).cast(MONEY))


# ------------------------------------------------------------ segments

def category_sales_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts, units and revenue per category and normalised gender."""
    r = with_receipt_measures(receipts(spark, tables_dir, ["category", "gender", "price", "quantity"]))
    return r.groupBy("category", norm_label("gender").alias("gender")).agg(
        F.count(F.lit(1)).alias("receipts"), F.sum("quantity").cast("long").alias("units"), _money_sum().alias("revenue")
    )


def age_band_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers, receipts and revenue per ten-year age band (``invalid`` outside 1..120)."""
    r = with_receipt_measures(receipts(spark, tables_dir, ["customer_id", "age", "price", "quantity"]))
    lo = (F.floor(F.col("age") / 10) * 10).cast("int")
    band = (
        F.when(F.col("age").isNull(), F.lit(None))
        .when((F.col("age") < 1) | (F.col("age") > 120), F.lit("invalid"))
        .otherwise(F.concat(lo.cast("string"), F.lit("-"), (lo + 9).cast("string")))
    )
    return r.groupBy(band.alias("age_band")).agg(
        F.countDistinct("customer_id").alias("customers"), F.count(F.lit(1)).alias("receipts"),
        _money_sum().alias("revenue"), F.count("revenue").alias("_paid"),
    ).select(
        "age_band", "customers", "receipts", "revenue",
        (F.col("revenue").cast("double") / F.col("_paid")).alias("avg_receipt"),
    )


def payment_mix_by_mall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of receipts paid by each payment method within each mall."""
    r = with_receipt_measures(receipts(spark, tables_dir, ["shopping_mall", "payment_method"]))
    mix = r.groupBy("mall", norm_label("payment_method").alias("payment_method")).agg(F.count(F.lit(1)).alias("receipts"))
    # One row per (mall, method): each window partition is a handful of rows.
    return mix.withColumn("share", F.col("receipts") / F.sum("receipts").over(Window.partitionBy("mall")))


def customer_spend_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: receipts, units, revenue, first and last purchase day, malls visited."""
    r = with_receipt_measures(
        receipts(spark, tables_dir, ["customer_id", "invoice_date", "shopping_mall", "price", "quantity"])
    )
    return r.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("receipts"), F.sum("quantity").cast("long").alias("units"),
        _money_sum().alias("revenue"), F.min("sale_date").alias("first_date"), F.max("sale_date").alias("last_date"),
        F.countDistinct("mall").alias("malls"),
    )


def top_customers_by_spend(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest revenue (distributed top-k)."""
    r = with_receipt_measures(receipts(spark, tables_dir, ["customer_id", "price", "quantity"]))
    spend = r.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("receipts"), _money_sum().alias("revenue")
    ).where(F.col("revenue").isNotNull())
    order = [F.col("revenue").desc(), F.col("customer_id").asc()]
    top = spend.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "customer_id", "receipts", "revenue")


def top_categories_per_mall(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Each mall's ``n`` best categories by revenue."""
    r = with_receipt_measures(receipts(spark, tables_dir, ["shopping_mall", "category", "price", "quantity"]))
    per = r.where(F.col("mall").isNotNull()).groupBy("mall", "category").agg(_money_sum().alias("revenue")).where(
        F.col("revenue").isNotNull()
    )
    ranked = top_n_per_group(per, ["mall"], [F.col("revenue").desc(), F.col("category").asc_nulls_last()], n)
    return ranked.select("mall", F.col("rank").cast("int"), "category", "revenue")


def mall_category_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue by mall and category with per-mall subtotals and a grand total."""
    r = with_receipt_measures(receipts(spark, tables_dir, ["shopping_mall", "category", "price", "quantity"]))
    rolled = r.rollup("mall", "category").agg(
        F.grouping_id().alias("gid"), F.count(F.lit(1)).alias("receipts"), _money_sum().alias("revenue")
    )
    level = F.when(F.col("gid") == 0, 2).when(F.col("gid") == 1, 1).otherwise(0)
    return rolled.select(level.cast("int").alias("level"), "mall", "category", "receipts", "revenue")


PAYMENT_COLUMNS = {"cash": "cash", "credit card": "credit_card", "debit card": "debit_card"}


def category_payment_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per category, one column per payment method (and ``other``)."""
    r = with_receipt_measures(receipts(spark, tables_dir, ["category", "payment_method", "price", "quantity"]))
    method = norm_label("payment_method")
    bucket = F.coalesce(
        *[F.when(method == k, F.lit(v)) for k, v in PAYMENT_COLUMNS.items()], F.lit("other")
    )
    columns = list(PAYMENT_COLUMNS.values()) + ["other"]
    pivot = r.withColumn("_method", bucket).groupBy("category").pivot("_method", columns).agg(F.sum("revenue"))
    return pivot.select("category", *[F.coalesce(F.col(c), F.lit(0)).cast(MONEY).alias(c) for c in columns])


def mall_sales_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each mall's revenue and its share of all revenue."""
    r = with_receipt_measures(receipts(spark, tables_dir, ["shopping_mall", "price", "quantity"]))
    per = r.groupBy("mall").agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("revenue"))
    # One row per mall.
    return per.withColumn(
        "share", F.col("revenue").cast("double") / F.sum(F.col("revenue").cast("double")).over(Window.partitionBy())
    )


def repeat_customer_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per mall, customers and the ones who came back for a second receipt."""
    r = with_receipt_measures(receipts(spark, tables_dir, ["customer_id", "shopping_mall"]))
    visits = r.where(F.col("customer_id").isNotNull()).groupBy("mall", "customer_id").agg(F.count(F.lit(1)).alias("n"))
    return visits.groupBy("mall").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("n") >= 2).alias("repeat_customers")
    ).withColumn("repeat_rate", F.col("repeat_customers") / F.col("customers"))


def price_outliers_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts whose price is more than three standard deviations from the category mean.

    Category statistics are an aggregate joined back null-safely on the
    category; a window per category would put a large category in one task.
    """
    r = receipts(spark, tables_dir, ["category", "price"]).where(F.col("price").isNotNull() & ~F.isnan("price"))
    stats = r.groupBy(F.col("category").alias("_category")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("price").alias("category_mean"), F.stddev_samp("price").alias("sd")
    ).where((F.col("n") >= 2) & (F.col("sd") > 0))
    joined = r.join(stats, F.col("category").eqNullSafe(F.col("_category"))).select(
        "invoice_no", "category", "price", "category_mean", "sd"
    )
    return joined.where(F.abs(F.col("price") - F.col("category_mean")) > 3 * F.col("sd")).select(
        "invoice_no", "category", "price", "category_mean",
        ((F.col("price") - F.col("category_mean")) / F.col("sd")).alias("z"),
    )


def duplicate_invoice_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice numbers on more than one row, and how many distinct rows they have."""
    rows = _rows(spark, tables_dir)
    per_row = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("n"))
    return per_row.groupBy("invoice_no").agg(
        F.sum("n").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    ).where(F.col("rows") > 1)


# ------------------------------------------------------------ approximate

def approx_distinct_customers_by_mall_day(spark: SparkSession, tables_dir: str, lg_k: int = 12) -> DataFrame:
    """Estimated distinct customers per sale date and mall (theta sketch).

    ``lg_k = 12`` gives a relative standard error of about 1.6%; the sketch
    counts exactly up to 4,096 values, and sketches merge across
    map-side partial aggregates, so no customer list is ever shuffled.
    """
    r = with_receipt_measures(_rows(spark, tables_dir).select("invoice_date", "shopping_mall", "customer_id"))
    return r.where(F.col("sale_date").isNotNull()).groupBy("sale_date", "mall").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("customer_id", lg_k)).alias("customers")
    )


def approx_price_quantiles_by_category(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate price quartiles and 95th percentile per category.

    ``percentile_approx`` keeps a bounded quantile summary per group (rank
    error at most ``count / accuracy``) and returns values seen in the data.
    """
    rows = _rows(spark, tables_dir).where(F.col("price").isNotNull() & ~F.isnan("price"))
    q = F.percentile_approx("price", [0.25, 0.5, 0.75, 0.95], accuracy)
    return rows.groupBy("category").agg(F.count(F.lit(1)).alias("count"), q.alias("q")).select(
        "category", "count", *[F.col("q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75", "p95"])]
    )


# Jobs of this module, each a function (spark, tables_dir) -> DataFrame.
JOBS = [
    "count_duplicate_rows",
    "count_nulls",
    "profile_columns",
    "describe_numeric",
    "describe_dates",
    "invalid_invoice_dates",
    "earliest_receipts",
    "daily_sales_by_mall",
    "weekday_sales",
    "monthly_sales_trend",
    "cumulative_sales_by_date",
    "rolling_7day_mall_sales",
    "category_sales_by_gender",
    "age_band_sales",
    "payment_mix_by_mall",
    "customer_spend_summary",
    "top_customers_by_spend",
    "top_categories_per_mall",
    "mall_category_rollup",
    "category_payment_pivot",
    "mall_sales_share",
    "repeat_customer_rate",
    "price_outliers_by_category",
    "duplicate_invoice_report",
    "approx_distinct_customers_by_mall_day",
    "approx_price_quantiles_by_category",
]
