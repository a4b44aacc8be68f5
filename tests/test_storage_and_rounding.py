"""Text kept by CSV, runs that follow their input, and rounding in one step."""

from pyspark.sql import functions as F

from sabana.functions.numbers import grouped_integer
from sabana.operators.aggregate import mean_rounded, rate_per
from sabana.sources.stores import run_key
from sabana.sources.files import Stages, read_csv, read_raw_csv, write_csv


def test_csv_gives_text_back(spark, tmp_path):
    rows = [(1, " Nariño "), (2, ""), (3, None), (4, 'a "quoted", word'), (5, "two\nlines"), (6, "back\\slash"), (7, "NA")]
    df = spark.createDataFrame(rows, "id int, name string")
    write_csv(df, str(tmp_path / "csv"))
    assert sorted(map(tuple, read_csv(spark, str(tmp_path / "csv"), df.schema).collect())) == rows
    kept = Stages(spark, str(tmp_path / "stages")).write("names", df, "csv")
    assert sorted((int(r.id), r.name) for r in kept.collect()) == rows


def test_period_files_become_one_table(spark, tmp_path):
    for period in ("20241", "20242"):
        (tmp_path / f"{period}.csv").write_text(f"periodo;region\n{period};NA\n{period};\n")
    got = read_raw_csv(spark, [str(tmp_path / "20241.csv"), str(tmp_path / "20242.csv")], sep=";")
    assert sorted(map(str, got.collect())) == sorted(f"Row(periodo='{p}', region={r})" for p in ("20241", "20242") for r in ("'NA'", None))


def test_run_key_follows_the_input(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "t.parquet"))
    first = run_key(spark, str(tmp_path), ["t"])
    assert run_key(spark, str(tmp_path), ["t"]) == first
    spark.range(4).write.mode("append").parquet(str(tmp_path / "t.parquet"))
    assert run_key(spark, str(tmp_path), ["t"]) != first


def test_rounding_happens_once(spark):
    # The mean is 0.49996: at four decimals it would be 0.5 and then 1.
    df = spark.range(100_000).select(F.when(F.col("id") < 49_996, 1).otherwise(0).alias("v"))
    assert df.agg(mean_rounded(F.col("v"), 0)).first()[0] == 0.0
    halves = spark.createDataFrame([(1, 2), (-1, 2), (5, 0), (None, 3)], "a long, b long")
    assert [r[0] for r in halves.select(rate_per(F.col("a"), F.col("b"), 1, 0)).collect()] == [1.0, -1.0, None, None]


def test_population_with_dots_is_not_a_number(spark):
    df = spark.createDataFrame([("1.234",), ("1 234",), ("1 234",)], "c string")
    assert [r[0] for r in df.select(grouped_integer(F.col("c"), dots=False)).collect()] == [None, 1234, 1234]
