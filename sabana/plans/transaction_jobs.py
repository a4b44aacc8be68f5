"""Transaction warehouse jobs: each takes a session and the folder holding the
input Parquet tables and returns its result as a DataFrame.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from sabana.operators.joins import require_unique
from sabana.plans import transactions as X
from sabana.session import job_folder
from sabana.sources.files import CSV_TEXT, Stages, as_text, load, replace_table, write_csv, write_json
from sabana.sources.stores import InputFrames, run_key, stored_database, stored_table

INPUTS = ["transactions", "shoppers", "products", "country_region", "fx_rates"]


class TransactionWarehouse(InputFrames):
    """Shared frames of the transaction warehouse for one input folder."""

    TABLES = tuple(INPUTS)

    @cached_property
    def lookups(self) -> dict[str, DataFrame]:
        return {n: self.table(n) for n in INPUTS[1:]}

    def check_lookups(self) -> None:
        for name, key in X.LOOKUP_KEYS:
            require_unique(self.lookups[name], key, name)

    @cached_property
    def fact(self) -> DataFrame:
        lk = self.lookups
        return X.transactions_fact(self.table("transactions"), lk["shoppers"], lk["products"], lk["country_region"], lk["fx_rates"]).persist()

    @cached_property
    def daily(self) -> DataFrame:
        return X.transactions_daily(self.fact).persist()


def _wh(spark, folder) -> TransactionWarehouse:
    return TransactionWarehouse.of(spark, folder)


def transactions_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the inputs as text and store the fact table."""
    w = _wh(spark, folder)
    for name in INPUTS:
        stored_table(as_text(w.table(name)), "shop", folder, f"raw_{name}")
    return stored_table(w.fact, "shop", folder, "fact_transactions")


def transactions_daily(spark: SparkSession, folder: str) -> DataFrame:
    return stored_table(_wh(spark, folder).daily, "shop", folder, "agg_daily")


def daily_revenue_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    return X.daily_revenue_moving_average(_wh(spark, folder).daily)


def daily_revenue_seven_day_mean(spark: SparkSession, folder: str) -> DataFrame:
    return X.daily_revenue_seven_day_mean(_wh(spark, folder).daily)


def amount_density(spark: SparkSession, folder: str) -> DataFrame:
    return X.amount_density(_wh(spark, folder).fact)


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return X.products_bought_together(_wh(spark, folder).fact)


def top_regions(spark: SparkSession, folder: str) -> DataFrame:
    return X.top_regions(_wh(spark, folder).fact)


def currency_share(spark: SparkSession, folder: str) -> DataFrame:
    return X.currency_share(_wh(spark, folder).fact)


def active_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return X.active_customers_by_month(_wh(spark, folder).fact)


def active_customers_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return X.active_customers_by_region(_wh(spark, folder).fact)


def approx_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    return X.approx_active_customers(_wh(spark, folder).fact)


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    return X.customer_retention(_wh(spark, folder).fact)


def sales_after_refunds(spark: SparkSession, folder: str) -> DataFrame:
    w = _wh(spark, folder)
    return X.sales_after_refunds(w.fact, w.table("transactions"), w.table("currency_rates"))


def ticket_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return X.ticket_by_category(_wh(spark, folder).fact)


def rare_country_category(spark: SparkSession, folder: str) -> DataFrame:
    return X.rare_country_category(_wh(spark, folder).fact)


def transactions_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Shapes, repeated ids and unparseable times; also written as JSON."""
    w = _wh(spark, folder)
    s = X.transactions_summary(w.fact, X.daily_revenue_moving_average(w.daily))
    write_json(s.coalesce(1), f"{job_folder(spark, 'transactions_summary')}/summary")
    return s


def transactions_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return X.transactions_null_profile(_wh(spark, folder).fact)


def amount_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    return X.amount_box_stats(_wh(spark, folder).fact)


def amount_histograms(spark: SparkSession, folder: str) -> DataFrame:
    return X.amount_histograms(_wh(spark, folder).fact)


def txn_duplicate_count(spark: SparkSession, folder: str) -> DataFrame:
    return X.txn_duplicate_count(load(spark, folder, "transactions"))


def ts_format_census(spark: SparkSession, folder: str) -> DataFrame:
    return X.ts_format_census(load(spark, folder, "transactions"), load(spark, folder, "shoppers"))


def lookup_cardinality_check(spark: SparkSession, folder: str) -> DataFrame:
    """Key statistics of the four lookups; enrichment refuses to run when one fails."""
    return X.lookup_cardinality_check(_wh(spark, folder).lookups)


def transactions_store_load(spark: SparkSession, folder: str) -> DataFrame:
    """Fact and daily tables as CSV and as stored tables, replacing earlier contents."""
    w = _wh(spark, folder)
    out = job_folder(spark, "transactions_store")
    db = stored_database(spark, "shop", folder)
    rows = []
    for name, df in (("fact_transactions", w.fact), ("agg_daily", w.daily)):
        write_csv(df, f"{out}/{name}_csv")
        replace_table(df, f"{db}.{name}")
        rows.append((name, spark.read.options(**CSV_TEXT, multiLine=True).csv(f"{out}/{name}_csv").count(), spark.table(f"{db}.{name}").count()))
    return spark.createDataFrame(rows, "table string, rows_written long, rows_stored long")


def transaction_warehouse_refresh(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Stage inputs as text, build fact and daily, store them and write the profiles.

    Committed stages are skipped on restart with the same ``run_id``.
    """
    st = Stages(spark, job_folder(spark, "transaction_warehouse", run_id or run_key(spark, folder, INPUTS)))
    counts: list[tuple[str, int]] = []

    def stage(name, build, fmt="parquet"):
        df = st.run(name, build, fmt)
        counts.append((name, st.rows(name)))
        return df

    raw = {n: stage(f"raw_{n}", lambda n=n: as_text(load(spark, folder, n))) for n in INPUTS}
    typed_lookups = {n: load(spark, folder, n) for n in INPUTS[1:]}
    for name, key in X.LOOKUP_KEYS:
        require_unique(typed_lookups[name], key, name)
    tx = load(spark, folder, "transactions")
    fact = stage("transactions_fact", lambda: X.transactions_fact(tx, typed_lookups["shoppers"], typed_lookups["products"], typed_lookups["country_region"], typed_lookups["fx_rates"]))
    daily = stage("transactions_daily", lambda: X.transactions_daily(fact))
    db = stored_database(spark, "shop", folder)
    for name, stage_name, df in (("fact_transactions", "transactions_fact", fact), ("agg_daily", "transactions_daily", daily)):
        st.run(f"csv_{name}", lambda d=df: d, "csv")
        st.show_as(stage_name, f"{db}.{name}")
    reports = {
        "transactions_null_profile": lambda: X.transactions_null_profile(fact),
        "amount_box_stats": lambda: X.amount_box_stats(fact),
        "currency_share": lambda: X.currency_share(fact),
        "top_regions": lambda: X.top_regions(fact),
        "active_customers_by_month": lambda: X.active_customers_by_month(fact),
        "active_customers_by_region": lambda: X.active_customers_by_region(fact),
        "ticket_by_category": lambda: X.ticket_by_category(fact),
        "rare_country_category": lambda: X.rare_country_category(fact),
        "daily_revenue_moving_average": lambda: X.daily_revenue_moving_average(daily),
    }
    for name, build in reports.items():
        stage(name, build, "csv")
    stage("transactions_summary", lambda: X.transactions_summary(fact, X.daily_revenue_moving_average(daily)).coalesce(1), "json")
    return spark.createDataFrame(counts, "stage string, rows long")
