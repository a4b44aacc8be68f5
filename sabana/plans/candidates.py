"""Job candidates: text cleaning, e-mail deduplication, date parsing, country
unification, the hire flag and the hiring reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sabana.functions.dates import parse_date
from sabana.functions.text import canonicalize, squish, title_case
from sabana.operators.aggregate import crosstab
from sabana.operators.joins import duplicate_members, keep_first
from sabana.operators.profile import correlation, describe

TEXT_COLUMNS = ["first_name", "last_name", "country", "technology"]
DATE_FORMATS = ["yyyy-MM-dd", "dd/MM/yyyy", "yyyy/MM/dd"]
# Country spellings unified to USA after cleaning.
USA_ALIASES = {"Usa": "USA", "United States Of America": "USA", "United States Minor Outlying Islands": "USA"}
HIRE_THRESHOLD = 7
FOCUS_COUNTRIES = ["USA", "Brazil", "Colombia", "Ecuador"]
# Spellings counted for each canonical country, matched as whole words, case-insensitive.
COUNTRY_PATTERNS = {
    "USA": ["USA", "United States", "U.S.A.", "U.S.", "Estados Unidos", "United States Of America", "United States Minor Outlying Islands"],
    "Brazil": ["Brazil", "Brasil"],
    "Colombia": ["Colombia", "Columbia"],
    "Ecuador": ["Ecuador"],
}
NUMERIC = ["years_of_experience", "code_challenge_score", "technical_interview_score"]
CURATED_COLUMNS = [
    "id", "first_name", "last_name", "email", "application_date", "country", "years_of_experience",
    "seniority", "technology", "code_challenge_score", "technical_interview_score", "hired",
]


def clean_text(raw: DataFrame) -> DataFrame:
    """Names, country and technology squished and title-cased; e-mail lower-cased."""
    return raw.withColumns({c: title_case(squish(F.col(c))) for c in TEXT_COLUMNS}).withColumn("email", F.lower(F.col("email")))


def hired_flag(code, interview):
    """1 when both scores reach the threshold, else 0 (a null score gives 0)."""
    ok = (code >= HIRE_THRESHOLD) & (interview >= HIRE_THRESHOLD)
    return F.when(F.coalesce(ok, F.lit(False)), F.lit(1)).otherwise(F.lit(0))


def curate_candidates(raw: DataFrame) -> DataFrame:
    """Clean, keep the lowest id per e-mail (null e-mails are one group), type dates, flag hires."""
    cleaned = clean_text(raw)
    unique = keep_first(cleaned, "email", ["id"])
    return unique.select(
        "id", "first_name", "last_name", "email",
        parse_date(F.col("application_date"), DATE_FORMATS).alias("application_date"),
        canonicalize(F.col("country"), USA_ALIASES).alias("country"),
        "years_of_experience", "seniority", "technology", "code_challenge_score", "technical_interview_score",
        hired_flag(F.col("code_challenge_score"), F.col("technical_interview_score")).cast("int").alias("hired"),
    )


def curation_report(raw: DataFrame, curated: DataFrame) -> DataFrame:
    """Rows removed as repeated e-mails and countries replaced by USA."""
    cleaned = clean_text(raw)
    usa = cleaned.agg(F.count_if(F.col("country").isin(*USA_ALIASES)).alias("usa_in_input"))
    n_in = raw.agg(F.count(F.lit(1)).alias("rows_in"))
    n_out = curated.agg(F.count(F.lit(1)).alias("rows_out"), F.count_if(F.col("country") == "USA").alias("usa_rows"))
    j = n_in.crossJoin(n_out).crossJoin(usa)
    return j.select("rows_in", "rows_out", (F.col("rows_in") - F.col("rows_out")).alias("duplicates_removed"), F.col("usa_in_input").alias("usa_replacements_before_dedup"))


def candidate_email_duplicates(raw: DataFrame) -> DataFrame:
    lowered = raw.select("id", F.lower(F.col("email")).alias("email"), "first_name", "last_name").where(F.col("email").isNotNull())
    return duplicate_members(lowered, "email", "copies").select("id", "email", "first_name", "last_name", "copies").orderBy("email", "id")


def application_date_formats(raw: DataFrame) -> DataFrame:
    t = F.col("application_date")
    day_first = t.contains("/") & F.try_to_date(t, "dd/MM/yyyy").isNotNull() & t.rlike(r"/\d{4}$")
    year_first = t.contains("/") & t.rlike(r"^\d{4}/")
    iso = t.rlike(r"^\d{4}-\d{1,2}-\d{1,2}$") & F.try_to_date(t, "yyyy-MM-dd").isNotNull()
    fmt = F.when(day_first, "dd/MM/yyyy").when(year_first, "yyyy/MM/dd").when(iso, "yyyy-MM-dd").otherwise("unrecognised")
    return raw.where(t.isNotNull()).groupBy(fmt.alias("format")).agg(F.count(F.lit(1)).alias("n"))


def _whole_word(spellings: list[str]) -> str:
    import re

    alts = "|".join(re.escape(s) for s in sorted(spellings, key=len, reverse=True))
    return rf"(?i)(?<![\p{{L}}\p{{N}}])(?:{alts})(?![\p{{L}}\p{{N}}])"


def country_variant_census(raw: DataFrame) -> DataFrame:
    """Distinct cleaned country spellings matching each canonical pattern, with row counts."""
    cleaned = raw.select(title_case(squish(F.col("country"))).alias("spelling")).where(F.col("spelling").isNotNull())
    counts = cleaned.groupBy("spelling").agg(F.count(F.lit(1)).alias("n"))
    tags = F.array(*[F.when(F.col("spelling").rlike(_whole_word(v)), F.lit(k)) for k, v in COUNTRY_PATTERNS.items()])
    return counts.select(F.explode(F.filter(tags, lambda x: x.isNotNull())).alias("canonical"), "spelling", "n")


def hires_by(curated: DataFrame, attr: str, only_with_hires: bool) -> DataFrame:
    g = curated.groupBy(attr).agg(F.sum("hired").cast("long").alias("hires"))
    if only_with_hires:
        g = g.where(F.col("hires") > 0)
    return g


def hires_by_technology(curated: DataFrame) -> DataFrame:
    return hires_by(curated, "technology", False).orderBy(F.desc("hires"), F.asc("technology"))


def hires_by_seniority(curated: DataFrame) -> DataFrame:
    return hires_by(curated, "seniority", True).orderBy(F.desc("hires"), F.asc("seniority"))


def hires_by_year(curated: DataFrame) -> DataFrame:
    y = curated.where(F.col("application_date").isNotNull()).withColumn("year", F.year("application_date"))
    return hires_by(y, "year", True).orderBy("year")


def hire_share(curated: DataFrame) -> DataFrame:
    counts = curated.groupBy("hired").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("__t"))
    return counts.crossJoin(F.broadcast(total)).select("hired", "n", (F.col("n") * 100.0 / F.col("__t")).alias("percent"))


def hires_by_country_year(curated: DataFrame) -> DataFrame:
    h = curated.where((F.col("hired") == 1) & F.col("country").isin(*FOCUS_COUNTRIES) & F.col("application_date").isNotNull())
    return crosstab(h.withColumn("year", F.year("application_date")), "year", "country", FOCUS_COUNTRIES).orderBy("year")


def candidate_score_correlation(curated: DataFrame) -> DataFrame:
    return correlation(curated, NUMERIC + ["hired"])


def candidate_describe(raw: DataFrame) -> DataFrame:
    return describe(raw, NUMERIC)
