"""Shop transactions: parsing, cleaning, deduplication, enrichment with
customers, products, regions and exchange rates, the paid daily aggregate
and the profile reports over the fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sabana.functions.dates import event_time_format, month_of, parse_event_time
from sabana.functions.numbers import parse_amount, to_double
from sabana.functions.text import map_strict
from sabana.operators.aggregate import top_k, trailing_mean
from sabana.operators.density import binned_density
from sabana.operators.joins import enrich, keep_first, key_stats
from sabana.operators.profile import box_stats_long, histogram_long, null_profile

# Accepted status spellings and their canonical value; anything else is null.
STATUS = {"paid": "paid", "Paid": "paid", "PAID": "paid", "cancelled": "cancelled", "refunded": "refunded", "Refunded": "refunded"}

FACT_COLUMNS = [
    "txn_id", "customer_id", "product_id", "ts", "date", "month", "country", "region", "category",
    "status", "currency", "amount", "amount_usd",
]
DAILY_KEYS = ["date", "region", "country", "category"]
LOOKUP_KEYS = [("shoppers", "customer_id"), ("products", "product_id"), ("country_region", "country"), ("fx_rates", "currency")]


def parse_transactions(tx: DataFrame) -> DataFrame:
    """Typed amounts, UTC event times and canonical status; incomplete rows dropped."""
    parsed = tx.select(
        "txn_id", "customer_id", "product_id",
        parse_event_time(F.col("ts")).alias("ts"),
        map_strict(F.col("status"), STATUS).alias("status"),
        F.col("currency"),
        parse_amount(F.col("amount")).alias("amount"),
        F.col("ingest_ts"),
    )
    required = ["txn_id", "customer_id", "product_id", "ts", "status"]
    return parsed.na.drop(how="any", subset=required)


def enrich_transactions(clean: DataFrame, shoppers: DataFrame, products: DataFrame, regions: DataFrame, fx: DataFrame, validate: bool = True) -> DataFrame:
    """Customer country, product category, region and USD amount, by exact keys."""
    out = enrich(clean, shoppers.select("customer_id", "country"), "customer_id", validate=validate, name="shoppers")
    out = enrich(out, products.select("product_id", "category"), "product_id", validate=validate, name="products")
    out = enrich(out, regions.select("country", "region"), "country", validate=validate, name="country_region")
    out = enrich(out, fx.select("currency", to_double(F.col("rate_to_usd")).alias("__rate")), "currency", validate=validate, name="fx_rates")
    return out.withColumns(
        {
            "amount_usd": F.col("amount") * F.col("__rate"),
            "date": F.to_date(F.col("ts")),
            "month": month_of(F.col("ts")),
        }
    ).drop("__rate")


def transactions_fact(tx: DataFrame, shoppers: DataFrame, products: DataFrame, regions: DataFrame, fx: DataFrame) -> DataFrame:
    """One row per transaction id: parsed, cleaned, earliest copy kept, enriched.

    Deduplication runs before the joins so the joins see one row per id;
    lookups must have unique keys.
    """
    clean = parse_transactions(tx)
    first = keep_first(clean, "txn_id", ["ts", "ingest_ts"])
    return enrich_transactions(first, shoppers, products, regions, fx).select(*FACT_COLUMNS)


def transactions_daily(fact: DataFrame) -> DataFrame:
    """Paid USD total and row count per date, region, country and category."""
    paid = fact.where(F.col("status") == "paid").na.drop(how="any", subset=DAILY_KEYS)
    return paid.groupBy(*DAILY_KEYS).agg(
        F.coalesce(F.sum("amount_usd"), F.lit(0.0)).alias("total_usd"), F.count(F.lit(1)).alias("n")
    )


def daily_revenue_moving_average(daily: DataFrame) -> DataFrame:
    """Trailing mean of seven rows of the daily total in (date, region, country, category) order.

    The order runs over all rows, so a date with many regions fills several means.
    """
    return trailing_mean(daily, "total_usd", DAILY_KEYS, 7, "rolling7").select(
        *DAILY_KEYS, "total_usd", "n", "rolling7"
    )


def daily_revenue_seven_day_mean(daily: DataFrame) -> DataFrame:
    """Paid revenue per date with the mean over the dates among the last seven calendar days.

    Each date is sent to the seven days that it counts for and summed up there,
    so no task has to see all dates in order.
    """
    per_date = daily.groupBy("date").agg(F.sum("total_usd").alias("total_usd"), F.sum("n").alias("n"))
    counted = F.explode(F.sequence(F.lit(0), F.lit(6)))
    reached = per_date.select("date", "total_usd", "n", counted.alias("later")).withColumn("own", F.col("later") == 0)
    sums = reached.groupBy(F.date_add("date", F.col("later")).alias("date")).agg(
        F.max(F.when(F.col("own"), F.col("total_usd"))).alias("total_usd"),
        F.max(F.when(F.col("own"), F.col("n"))).alias("n"),
        F.count(F.lit(1)).cast("int").alias("days"),
        F.avg("total_usd").alias("mean_7_days"),
    )
    return sums.where(F.col("n").isNotNull()).orderBy("date")


def amount_density(fact: DataFrame) -> DataFrame:
    """Density curves of the original and the dollar amount."""
    amounts = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).alias("v")) for c in ("amount", "amount_usd")])
    return binned_density(fact.select(F.inline(amounts)), "measure")


def products_bought_together(fact: DataFrame) -> DataFrame:
    """Pairs of products with customers in common, and how much more often than chance.

    A customer's products are one sorted array; pairs are made from it inside
    the row and counted before they are shuffled.  Their number per customer is
    bounded by the assortment, not by how often the customer buys.
    """
    bought = fact.where("status = 'paid'").select("customer_id", "product_id").distinct()
    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("customers"))
    baskets = bought.groupBy("customer_id").agg(F.array_sort(F.collect_list("product_id")).alias("products"))
    firsts = baskets.select("products", F.posexplode("products").alias("at", "product_a"))
    pairs = firsts.select("product_a", F.explode(F.slice("products", F.col("at") + 2, F.size("products"))).alias("product_b"))
    both = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("customers_both"))
    for side in "ab":
        both = both.join(buyers.select(F.col("product_id").alias(f"product_{side}"), F.col("customers").alias(f"customers_{side}")), f"product_{side}")
    everyone = F.broadcast(baskets.agg(F.count(F.lit(1)).alias("everyone")))
    lift = F.col("customers_both") * F.col("everyone") / (F.col("customers_a").cast("double") * F.col("customers_b"))
    return both.crossJoin(everyone).select("product_a", "product_b", "customers_a", "customers_b", "customers_both", lift.alias("lift"))


def top_regions(fact: DataFrame, k: int = 10) -> DataFrame:
    g = fact.where(F.col("region").isNotNull()).groupBy("region").agg(F.coalesce(F.sum("amount_usd"), F.lit(0.0)).alias("total_usd"))
    return top_k(g, [F.desc("total_usd"), F.asc("region")], k)


def currency_share(fact: DataFrame) -> DataFrame:
    counts = fact.where(F.col("currency").isNotNull()).groupBy("currency").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("__t"))
    return counts.crossJoin(F.broadcast(total)).select("currency", "n", (F.col("n") * 100.0 / F.col("__t")).alias("percent"))


def active_customers_by_month(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("month").isNotNull()).groupBy("month").agg(F.count_distinct("customer_id").alias("clientes_activos"))


def approx_active_customers(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per month (relative std ``rsd``)."""
    return fact.where(F.col("month").isNotNull()).groupBy("month").agg(
        F.approx_count_distinct("customer_id", rsd).alias("approx_clientes")
    )


def active_customers_by_region(fact: DataFrame) -> DataFrame:
    g = fact.where(F.col("region").isNotNull()).groupBy("region").agg(F.count_distinct("customer_id").alias("clientes"))
    return g.orderBy(F.desc("clientes"), F.asc("region"))


def _month_number(month):
    return F.substring_index(month, "-", 1).cast("int") * 12 + F.substring_index(month, "-", -1).cast("int")


def customer_retention(fact: DataFrame) -> DataFrame:
    """Share of each month's new customers who are active again in each later month.

    A customer is new in the month of its earliest row.  Customers are reduced
    to their set of months in one shuffle, so a very active one costs no more
    than another.
    """
    per_customer = fact.groupBy("customer_id").agg(F.min("month").alias("cohort_month"), F.collect_set("month").alias("months"))
    active = per_customer.select("cohort_month", F.explode("months").alias("month"))
    counts = active.groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("customers"))
    # Every member is active in the cohort's own month.
    size = F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return counts.select(
        "cohort_month", (_month_number(F.col("month")) - _month_number(F.col("cohort_month"))).alias("months_since"),
        size.alias("cohort_size"), "customers", (F.col("customers") / size).alias("retention"),
    )


def sales_after_refunds(fact: DataFrame, tx: DataFrame, rates: DataFrame) -> DataFrame:
    """Sales, refunds and net dollars per month of sale and category.

    A sale counts as refunded when any row sent for its id says so, also one
    that came later and is not in the fact table.  ``rates`` gives dollars per
    currency; an unknown amount or rate adds 0.
    """
    refund_words = [word for word, status in STATUS.items() if status == "refunded"]
    refunded = tx.where(F.col("status").isin(refund_words)).select("txn_id").distinct().withColumn("refunded", F.lit(True))
    sales = fact.where(F.col("status").isin("paid", "refunded")).select("txn_id", "month", "category", "currency", "amount")
    sales = sales.join(refunded, "txn_id", "left")
    sales = enrich(sales, rates.select("currency", F.col("rate_to_usd").alias("rate")), "currency", name="currency_rates")
    usd = F.coalesce(F.col("amount") * F.col("rate"), F.lit(0.0))
    is_refund = F.col("refunded").isNotNull()
    totals = sales.groupBy("month", "category").agg(
        F.count(F.lit(1)).alias("sales"),
        F.count_if(is_refund).alias("refunds"),
        F.sum(usd).alias("sales_usd"),
        F.sum(F.when(is_refund, usd).otherwise(0.0)).alias("refunded_usd"),
        F.sum(F.when(is_refund, 0.0).otherwise(usd)).alias("net_usd"),
    )
    return totals.withColumn("refund_rate", F.col("refunds") / F.col("sales"))


def ticket_by_category(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("category").isNotNull()).groupBy("category").agg(
        F.count("amount_usd").alias("count"), F.avg("amount_usd").alias("mean"), F.stddev_samp("amount_usd").alias("std"),
        F.min("amount_usd").alias("min"), F.max("amount_usd").alias("max"),
    )


def rare_country_category(fact: DataFrame, k: int = 10) -> DataFrame:
    g = fact.na.drop(subset=["country", "category"]).groupBy("country", "category").agg(F.count(F.lit(1)).alias("n"))
    return top_k(g, [F.asc("n"), F.asc("country"), F.asc("category")], k)


def transactions_summary(fact: DataFrame, daily_with_average: DataFrame) -> DataFrame:
    f = fact.agg(
        F.count(F.lit(1)).alias("fact_rows"),
        (F.count(F.lit(1)) - F.count_distinct("txn_id")).alias("duplicates_txn_id"),
        F.count_if(F.col("ts").isNull()).alias("invalid_ts"),
    )
    d = daily_with_average.agg(F.count(F.lit(1)).alias("daily_rows"))
    return f.crossJoin(d).select(
        "fact_rows", F.lit(len(fact.columns)).alias("fact_cols"), "daily_rows",
        F.lit(len(daily_with_average.columns)).alias("daily_cols"), "duplicates_txn_id", "invalid_ts",
    )


def transactions_null_profile(fact: DataFrame) -> DataFrame:
    return null_profile(fact, FACT_COLUMNS, digits=None)


def amount_box_stats(fact: DataFrame) -> DataFrame:
    long = fact.select(F.lit("amount_usd").alias("measure"), F.col("amount_usd").alias("v")).where(F.col("v").isNotNull())
    return box_stats_long(long, ["measure"], many_values=True).drop("measure")


def amount_histograms(fact: DataFrame, bins: int = 30) -> DataFrame:
    long = fact.select(
        F.explode(F.array(F.struct(F.lit("amount").alias("measure"), F.col("amount").alias("v")), F.struct(F.lit("amount_usd").alias("measure"), F.col("amount_usd").alias("v")))).alias("m")
    ).select("m.*").where(F.col("v").isNotNull())
    return histogram_long(long, ["measure"], bins)


def txn_duplicate_count(tx: DataFrame) -> DataFrame:
    """Ids sent more than once, with their copies and distinct status texts."""
    g = tx.where(F.col("txn_id").isNotNull()).groupBy("txn_id").agg(
        F.count(F.lit(1)).alias("copies"), F.count_distinct("status").alias("distinct_status")
    )
    return g.where(F.col("copies") > 1)


def ts_format_census(tx: DataFrame, shoppers: DataFrame) -> DataFrame:
    a = tx.select(F.lit("transactions").alias("source"), event_time_format(F.col("ts")).alias("format"))
    b = shoppers.select(F.lit("shoppers").alias("source"), event_time_format(F.col("signup_ts")).alias("format"))
    return a.unionByName(b).groupBy("source", "format").agg(F.count(F.lit(1)).alias("n"))


def lookup_cardinality_check(lookups: dict[str, DataFrame]) -> DataFrame:
    """Key statistics of each many-to-one lookup; ok when no key repeats."""
    parts = []
    for name, key in LOOKUP_KEYS:
        s = key_stats(lookups[name], key)
        parts.append(s.select(F.lit(name).alias("lookup"), F.lit(key).alias("key"), "rows", "distinct_keys", "repeated_keys", "null_keys", (F.col("repeated_keys") == 0).alias("ok")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


