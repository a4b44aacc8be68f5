"""Used-car listings: cleaning, brand country and new-car price enrichment
(exact key first, then the best fuzzy key), validation, the snowflake schema
and the listing reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sabana.functions.dates import date_parts, parse_date
from sabana.functions.text import lower_trim
from sabana.operators.aggregate import mean_rounded, top_k
from sabana.operators.fuzzy import fuzzy_best
from sabana.operators.joins import enrich, sized_broadcast, surplus
from sabana.operators.profile import null_profile
from sabana.operators.quality import Rule
from sabana.operators.warehouse import attach_keys, build_dimension, dense_ids, key_integrity

TEXT = ["brand", "model", "city", "state", "fuel", "transmission", "seller_type"]
DATE_FORMATS = ["yyyy-MM-dd", "yyyy/MM/dd"]
FUZZY_THRESHOLD = 60
CURATED_COLUMNS = [
    "listing_id", "brand", "model", "year", "mileage_km", "price_usd", "city", "state", "fuel", "transmission",
    "seller_type", "listing_date", "brand_country", "listing_key", "price_clean", "currency", "match",
]

LISTING_RULES = [
    Rule("not_null_listing_id", "not_null", "listing_id"),
    Rule("not_null_price_clean", "not_null", "price_clean"),
    Rule("price_clean_min_0", "between", "price_clean", low=0),
    Rule("not_null_currency", "not_null", "currency"),
    Rule("row_count_1_300", "row_count_between", low=1, high=300),
    Rule("not_null_model", "not_null", "model"),
    Rule("year_1980_2030", "between", "year", low=1980, high=2030),
    Rule("unique_listing_id", "unique", "listing_id", counted=False),
]


def listing_key(brand, model):
    """``brand model`` from trimmed, lower-cased parts; a null part gives no key."""
    return F.concat(lower_trim(brand), F.lit(" "), lower_trim(model))


def fuzzy_price_match(listings: DataFrame, prices: DataFrame, threshold: int = FUZZY_THRESHOLD) -> DataFrame:
    """Listing keys with no exact price key, matched to the best-scoring price key.

    matched_key is kept only when the score reaches ``threshold``; the best
    score is reported either way.
    """
    keys = listings.select(listing_key(F.col("brand"), F.col("model")).alias("listing_key")).where(F.col("listing_key").isNotNull()).distinct()
    pk = prices.select(F.col("key").alias("listing_key")).distinct()
    missing = keys.join(sized_broadcast(pk), "listing_key", "left_anti")
    best = fuzzy_best(missing, "listing_key", prices.select("key"), "key")
    return best.select(
        "listing_key",
        F.when(F.col("score") >= threshold, F.col("best_key")).alias("matched_key"),
        F.col("score").cast("int").alias("score"),
    )


def clean_listings(raw: DataFrame) -> DataFrame:
    base = raw.drop("url", "source").distinct()
    return base.withColumns({c: lower_trim(F.col(c)) for c in TEXT}).withColumn(
        "listing_date", parse_date(F.col("listing_date"), DATE_FORMATS)
    )


def curate_listings(raw: DataFrame, brands: DataFrame, prices: DataFrame, fuzzy: DataFrame) -> DataFrame:
    """Cleaned distinct listings with brand country and new-car price (exact, fuzzy or none)."""
    cl = clean_listings(raw).withColumn("listing_key", listing_key(F.col("brand"), F.col("model")))
    out = enrich(cl, brands.select("brand", F.col("country").alias("brand_country")), "brand", name="brands")
    exact = prices.select(F.col("key").alias("__ek"), F.col("price_clean").alias("__ep"), F.col("currency").alias("__ec"), F.lit(True).alias("__em"))
    out = enrich(out, exact, "listing_key", "__ek", name="new car prices")
    fz = fuzzy.where(F.col("matched_key").isNotNull()).select(F.col("listing_key").alias("__fk"), "matched_key")
    out = enrich(out, fz, "listing_key", "__fk", name="fuzzy matches")
    fp = prices.select(F.col("key").alias("__mk"), F.col("price_clean").alias("__fp"), F.col("currency").alias("__fc"))
    out = enrich(out, fp, "matched_key", "__mk", validate=False)
    has_exact = F.coalesce(F.col("__em"), F.lit(False))
    has_fuzzy = F.col("matched_key").isNotNull()
    return out.select(
        *[c for c in CURATED_COLUMNS if c not in ("price_clean", "currency", "match")],
        F.when(has_exact, F.col("__ep")).otherwise(F.col("__fp")).alias("price_clean"),
        F.when(has_exact, F.col("__ec")).otherwise(F.col("__fc")).alias("currency"),
        F.when(has_exact, F.lit("exact")).when(has_fuzzy, F.lit("fuzzy")).otherwise(F.lit("none")).alias("match"),
    ).select(*CURATED_COLUMNS)


def listing_duplicate_count(raw: DataFrame) -> DataFrame:
    a = surplus(raw).select(F.lit("row").alias("scope"), "surplus", "groups")
    b = surplus(raw, ["listing_id"]).select(F.lit("listing_id").alias("scope"), "surplus", "groups")
    return a.unionByName(b)


def listings_null_profile(curated: DataFrame) -> DataFrame:
    return null_profile(curated, CURATED_COLUMNS, digits=4)


# ---------------------------------------------------------------- snowflake


def build_snowflake(curated: DataFrame) -> dict[str, DataFrame]:
    """dim_brand → dim_model, dim_location, dim_date and fact_listings."""
    dim_brand = build_dimension(curated, ["brand", "brand_country"], "brand_id")
    models = curated.select("brand", "model").distinct()
    brand_ids = dim_brand.select(F.col("brand").alias("__b"), "brand_id")
    models = models.join(sized_broadcast(brand_ids), models["brand"].eqNullSafe(brand_ids["__b"]), "left").drop("__b")
    dim_model = dense_ids(models, ["brand", "model"], "model_id")
    dim_location = build_dimension(curated, ["city", "state", "brand_country"], "location_id")
    dates = curated.select("listing_date").where(F.col("listing_date").isNotNull()).distinct()
    dim_date = dense_ids(dates, ["listing_date"], "date_id").withColumns(date_parts(F.col("listing_date")))
    fact = attach_keys(
        curated,
        [
            (dim_model, ["brand", "model"], "model_id"),
            (dim_location, ["city", "state", "brand_country"], "location_id"),
            (dim_date.select("date_id", "listing_date"), ["listing_date"], "date_id"),
        ],
    )
    fact = fact.select(
        F.col("listing_id").alias("listing_natural_id"), "listing_key", "model_id", "location_id",
        F.col("date_id").alias("listing_date_id"), "seller_type", "fuel", "transmission", "year", "mileage_km",
        "price_usd", "price_clean", "currency",
    )
    return {"dim_brand": dim_brand, "dim_model": dim_model, "dim_location": dim_location, "dim_date": dim_date, "fact_listings": fact}


def snowflake_constraints(sf: dict[str, DataFrame]) -> DataFrame:
    dims = [
        ("pk_dim_brand", sf["dim_brand"], "brand_id"),
        ("pk_dim_model", sf["dim_model"], "model_id"),
        ("pk_dim_location", sf["dim_location"], "location_id"),
        ("pk_dim_date", sf["dim_date"], "date_id"),
        ("pk_fact_listings", sf["fact_listings"], "listing_natural_id"),
    ]
    fks = [
        ("fk_model_id", "model_id", sf["dim_model"], "model_id"),
        ("fk_location_id", "location_id", sf["dim_location"], "location_id"),
    ]
    rep = key_integrity(sf["fact_listings"], dims, fks)
    dated = key_integrity(
        sf["fact_listings"].where(F.col("listing_date_id").isNotNull()), [], [("fk_listing_date_id", "listing_date_id", sf["dim_date"], "date_id")]
    )
    brand_fk = key_integrity(sf["dim_model"], [], [("fk_brand_id", "brand_id", sf["dim_brand"], "brand_id")])
    return rep.unionByName(dated).unionByName(brand_fk)


def _brand_fact(sf: dict[str, DataFrame]) -> DataFrame:
    f = sf["fact_listings"]
    m = sized_broadcast(sf["dim_model"].select("model_id", "brand_id"))
    b = sized_broadcast(sf["dim_brand"].select("brand_id", F.col("brand").alias("brand_name")))
    loc = sized_broadcast(sf["dim_location"].select("location_id"))
    return f.join(m, "model_id").join(b, "brand_id").join(loc, "location_id")


def listings_by_brand(sf: dict[str, DataFrame], k: int = 10) -> DataFrame:
    g = _brand_fact(sf).groupBy("brand_name").agg(F.count(F.lit(1)).alias("total_listings"))
    return top_k(g, [F.desc("total_listings"), F.asc("brand_name")], k)


def price_by_brand(sf: dict[str, DataFrame]) -> DataFrame:
    g = _brand_fact(sf).groupBy("brand_name").agg(F.round(F.avg("price_usd"), 2).alias("avg_price"))
    return g.orderBy(F.desc_nulls_first("avg_price"), F.asc("brand_name"))


def price_by(sf: dict[str, DataFrame], attr: str) -> DataFrame:
    g = sf["fact_listings"].groupBy(attr).agg(F.round(F.avg("price_usd"), 2).alias("avg_price"), F.count(F.lit(1)).alias("n"))
    return g.orderBy(F.desc_nulls_last("avg_price"), F.asc_nulls_first(attr))


def mileage_by_year(sf: dict[str, DataFrame]) -> DataFrame:
    g = sf["fact_listings"].where(F.col("year").isNotNull()).groupBy("year").agg(mean_rounded(F.col("mileage_km"), 0).alias("avg_mileage"))
    return g.orderBy("year")


def listings_by_country(sf: dict[str, DataFrame]) -> DataFrame:
    loc = sized_broadcast(sf["dim_location"].select("location_id", F.col("brand_country").alias("country")))
    g = sf["fact_listings"].join(loc, "location_id").groupBy("country").agg(F.count(F.lit(1)).alias("total"))
    return g.orderBy(F.desc("total"), F.asc_nulls_first("country"))


#: Groups whose prices are compared, from wide to narrow, and how many of their listings weigh as
#: much as the wider estimate before them: few for the year, which decides most of a price.
PRICE_GROUPS = ((("year",), 1.0), (("year", "brand"), 50.0), (("year", "brand", "model"), 50.0))


def used_price_estimate(curated: DataFrame) -> DataFrame:
    """A fair price for each listing from the other ones.

    Prices are averaged on a log scale, first over all listings, then over ever
    narrower groups, each drawn towards the estimate before it as far as it is
    small.  A listing's own price is taken out of every sum, so it has no part
    in its estimate.  Groups are joined as sums, never as listings.
    """
    own = F.when(F.col("price_usd") > 0, F.ln("price_usd"))
    rows = curated.select("listing_id", "price_usd", "brand", "model", "year", F.coalesce(own, F.lit(0.0)).alias("own"), own.isNotNull().cast("long").alias("counts"))
    total = rows.agg(F.sum("own").alias("sum_all"), F.sum("counts").alias("n_all"))
    out = rows.crossJoin(F.broadcast(total))
    others = F.col("n_all") - F.col("counts")
    estimate = F.when(others > 0, (F.col("sum_all") - F.col("own")) / others)
    for i, (keys, wider) in enumerate(PRICE_GROUPS):
        sums = rows.groupBy(*[F.col(k).alias(f"{k}_{i}") for k in keys]).agg(F.sum("own").alias(f"sum_{i}"), F.sum("counts").alias(f"n_{i}"))
        same = [F.col(k).eqNullSafe(F.col(f"{k}_{i}")) for k in keys]
        out = out.join(sized_broadcast(sums), same).drop(*[f"{k}_{i}" for k in keys])
        near = F.col(f"n_{i}") - F.col("counts")
        estimate = (F.col(f"sum_{i}") - F.col("own") + wider * estimate) / (near + wider)
    fair = F.exp(estimate)
    return out.select("listing_id", "price_usd", fair.alias("estimated_usd"), (F.col("price_usd") / fair).alias("price_ratio"))


def listing_price_gap(curated: DataFrame, rates: DataFrame) -> DataFrame:
    """Used price against the matched new-car price per brand, greatest depreciation first.

    Only listings with both prices known in dollars are compared.  A brand
    without one, or with a mean new price of 0, has no ratio and no rank.
    """
    priced = enrich(curated, rates.select("currency", F.col("rate_to_usd").alias("rate")), "currency", name="currency_rates")
    new_usd = F.col("price_clean") * F.col("rate")
    both = F.col("price_usd").isNotNull() & new_usd.isNotNull()
    brands = priced.groupBy("brand").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_if(both).alias("compared"),
        F.avg(F.when(both, F.col("price_usd"))).alias("avg_used_usd"),
        F.avg(F.when(both, new_usd)).alias("avg_new_usd"),
    )
    brands = brands.withColumn("used_to_new", F.when(F.col("avg_new_usd") != 0, F.col("avg_used_usd") / F.col("avg_new_usd")))
    # One row per brand is left by now.
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("used_to_new"), F.asc("brand")))
    return brands.withColumn("depreciation_rank", F.when(F.col("used_to_new").isNotNull(), place)).orderBy(
        F.asc_nulls_last("depreciation_rank"), F.asc("brand")
    )
