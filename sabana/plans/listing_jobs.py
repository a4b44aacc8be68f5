"""Listing warehouse jobs: each takes a session and the input folder and returns a DataFrame."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sabana.operators.quality import validate
from sabana.operators.warehouse import require_integrity
from sabana.plans import listings as L
from sabana.plans import pages as P
from sabana.plans.page_chain import page_chain
from sabana.session import job_folder
from sabana.sources.files import load, replace_table, write_json
from sabana.sources.stores import InputFrames, stored_database

class ListingWarehouse(InputFrames):
    """Shared frames of the listing warehouse for one input folder."""

    TABLES = ("car_listings", "web_pages")

    @cached_property
    def raw(self) -> DataFrame:
        return self.table("car_listings")

    @cached_property
    def pages(self) -> DataFrame:
        return self.table("web_pages")

    @cached_property
    def brands(self) -> DataFrame:
        return P.extract_brand_countries(self.pages).persist()

    @cached_property
    def cards(self) -> DataFrame:
        return P.extract_price_cards(self.pages).persist()

    @cached_property
    def prices(self) -> DataFrame:
        return P.new_car_prices(self.cards).persist()

    @cached_property
    def fuzzy(self) -> DataFrame:
        return L.fuzzy_price_match(self.raw, self.prices).persist()

    @cached_property
    def curated(self) -> DataFrame:
        return L.curate_listings(self.raw, self.brands, self.prices, self.fuzzy).persist()

    @cached_property
    def snowflake(self) -> dict[str, DataFrame]:
        sf = L.build_snowflake(self.curated)
        sf["fact_listings"] = sf["fact_listings"].persist()
        return sf


def _wh(spark, folder) -> ListingWarehouse:
    return ListingWarehouse.of(spark, folder)


def extract_brand_countries(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).brands


def extract_price_cards(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).cards


def new_car_prices(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).prices


def fuzzy_price_match(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).fuzzy


def _write_validation(spark: SparkSession, curated: DataFrame, out: str) -> DataFrame:
    report = validate(curated, L.LISTING_RULES)
    rows = report.collect()
    write_json(spark.createDataFrame(rows, report.schema).coalesce(1), f"{out}/validation")
    curated.where(F.col("price_clean") < 0).write.json(f"{out}/negative_price_rows")
    return spark.createDataFrame(rows, report.schema).select("rule", "success", "unexpected_count", "unexpected_percent")


def curate_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Curated listings written to the shared folder; validation is reported, never fatal."""
    w = _wh(spark, folder)
    out = job_folder(spark, "curated_listings")
    _write_validation(spark, w.curated, out)
    w.curated.write.parquet(f"{out}/curated")
    return spark.read.parquet(f"{out}/curated")


def validate_listings(spark: SparkSession, folder: str) -> DataFrame:
    return _write_validation(spark, _wh(spark, folder).curated, job_folder(spark, "listing_validation"))


def load_listings_snowflake(spark: SparkSession, folder: str) -> DataFrame:
    """Brand before model, then location and date, and the fact last; keys checked first."""
    sf = _wh(spark, folder).snowflake
    require_integrity(L.snowflake_constraints(sf))
    db = stored_database(spark, "cars", folder)
    for name in ("dim_brand", "dim_model", "dim_location", "dim_date", "fact_listings"):
        replace_table(sf[name], f"{db}.{name}")
    return spark.table(f"{db}.fact_listings")


def listings_by_brand(spark: SparkSession, folder: str) -> DataFrame:
    return L.listings_by_brand(_wh(spark, folder).snowflake)


def price_by_brand(spark: SparkSession, folder: str) -> DataFrame:
    return L.price_by_brand(_wh(spark, folder).snowflake)


def price_by_fuel(spark: SparkSession, folder: str) -> DataFrame:
    return L.price_by(_wh(spark, folder).snowflake, "fuel")


def price_by_transmission(spark: SparkSession, folder: str) -> DataFrame:
    return L.price_by(_wh(spark, folder).snowflake, "transmission")


def mileage_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return L.mileage_by_year(_wh(spark, folder).snowflake)


def listings_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return L.listings_by_country(_wh(spark, folder).snowflake)


def listing_price_gap(spark: SparkSession, folder: str) -> DataFrame:
    return L.listing_price_gap(_wh(spark, folder).curated, load(spark, folder, "currency_rates"))


def used_price_estimate(spark: SparkSession, folder: str) -> DataFrame:
    return L.used_price_estimate(_wh(spark, folder).curated)


def listing_page_chain(spark: SparkSession, folder: str) -> DataFrame:
    return page_chain(P.next_links(_wh(spark, folder).pages))


def listing_duplicate_count(spark: SparkSession, folder: str) -> DataFrame:
    return L.listing_duplicate_count(load(spark, folder, "car_listings"))


def listings_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return L.listings_null_profile(_wh(spark, folder).curated)


REPORTS = {
    "listings_by_brand": L.listings_by_brand,
    "price_by_brand": L.price_by_brand,
    "price_by_fuel": lambda sf: L.price_by(sf, "fuel"),
    "price_by_transmission": lambda sf: L.price_by(sf, "transmission"),
    "mileage_by_year": L.mileage_by_year,
    "listings_by_country": L.listings_by_country,
}


def listing_warehouse_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Extraction, cleaning, matching, validation, snowflake load and reports, fully refreshed."""
    pages = load(spark, folder, "web_pages")
    raw = load(spark, folder, "car_listings")
    db = stored_database(spark, "cars", folder)
    counts = []

    def store(name, df):
        replace_table(df, f"{db}.{name}")
        t = spark.table(f"{db}.{name}")
        counts.append((name, t.count()))
        return t

    brands = store("extract_brand_countries", P.extract_brand_countries(pages))
    cards = store("extract_price_cards", P.extract_price_cards(pages))
    prices = store("new_car_prices", P.new_car_prices(cards))
    fuzzy = store("fuzzy_price_match", L.fuzzy_price_match(raw, prices))
    curated = store("curate_listings", L.curate_listings(raw, brands, prices, fuzzy))
    store("validate_listings", validate(curated, L.LISTING_RULES))
    sf = L.build_snowflake(curated)
    require_integrity(L.snowflake_constraints(sf))
    stored = {n: store(n, sf[n]) for n in ("dim_brand", "dim_model", "dim_location", "dim_date", "fact_listings")}
    for name, fn in REPORTS.items():
        store(name, fn(stored))
    return spark.createDataFrame(counts, "stage string, rows long")
