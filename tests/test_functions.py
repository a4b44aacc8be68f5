import datetime as dt

from pyspark.sql import functions as F

from sabana.functions.categorical import stratum, to_binary
from sabana.functions.dates import event_time_format, parse_date, parse_event_time
from sabana.functions.numbers import all_digits, decimal_comma, grouped_integer, parse_amount, to_double, to_int_half_even
from sabana.functions.text import canonicalize, fold_upper, map_strict, place_key, squish, title_case


def col(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_fold_and_place_key(spark):
    assert col(spark, [" Nariño ", "Bogotá D.C.", "Sipí", None], lambda c: fold_upper(c, keep_enye=True)) == [
        "NARIÑO", "BOGOTA D.C.", "SIPI", None,
    ]
    assert col(spark, ["Villa Real, D.C.", "  villa  real d.c. ", "Ñayo", None], place_key) == [
        "VILLA REAL DC", "VILLA REAL DC", "NAYO", None,
    ]


def test_squish_and_title_case(spark):
    assert col(spark, ["  ana   maria ", None], squish) == ["ana maria", None]
    assert col(spark, ["o'neil-smith", "MARÍA  josé", "usa", None], title_case) == ["O'Neil-Smith", "María  José", "Usa", None]


def test_aliases(spark):
    assert col(spark, ["BOGOTÁ D.C.", "CALI", None], lambda c: canonicalize(c, {"BOGOTÁ D.C.": "BOGOTÁ, D.C.", "X": None})) == [
        "BOGOTÁ, D.C.", "CALI", None,
    ]
    assert col(spark, ["PAID", "paid", "Cancelled"], lambda c: map_strict(c, {"paid": "paid", "PAID": "paid"})) == ["paid", "paid", None]


def test_numbers(spark):
    assert col(spark, ["2.5", "3.5", "x", " 57.0 ", "nan", "12d", None], to_int_half_even) == [2, 4, None, 57, None, None, None]
    assert col(spark, ["$12,50", "1,234.50", "", "€12.50", " 7 "], parse_amount) == [12.5, None, None, 12.5, 7.0]
    assert col(spark, ["0,861", "0,78", "-"], decimal_comma) == [0.861, 0.78, None]
    assert col(spark, ["Población 12.345", "Población 1 234", "Población n/d"], lambda c: grouped_integer(c, "Población")) == [
        12345, 1234, None,
    ]
    assert col(spark, ["7 400 000", "1 953 931"], grouped_integer) == [7400000, 1953931]
    assert col(spark, ["us$45.000", "$81.990.000", "sin precio", None], all_digits) == [45000, 81990000, None, None]
    assert col(spark, ["1e2", "abc"], to_double) == [100.0, None]


def test_event_time(spark):
    values = ["2025-03-04T10:30:00Z", "2025-03-04T12:30:00+02:00", "2025-03-04 10:30:00", "2025/03/04 10:30", "31/02/2024 25:61", "junk", None]
    got = col(spark, values, parse_event_time)
    want = dt.datetime(2025, 3, 4, 10, 30)
    assert got[:4] == [want] * 4
    assert got[4:] == [None, None, None]
    assert col(spark, values, event_time_format) == ["iso_z", "iso_offset", "iso_space", "slash_minute", "unrecognised", "unrecognised", "null"]
    assert col(spark, ["2025-02-31 10:00:00"], event_time_format) == ["unrecognised"]


def test_dates(spark):
    fmts = ["yyyy-MM-dd", "dd/MM/yyyy", "yyyy/MM/dd"]
    got = col(spark, ["2020-01-02", "03/04/2021", "2019/05/06", "N/A", "31/02/2020", None], lambda c: parse_date(c, fmts))
    assert got == [dt.date(2020, 1, 2), dt.date(2021, 4, 3), dt.date(2019, 5, 6), None, None, None]


def test_categorical(spark):
    assert col(spark, ["Estrato 3", "Sin Estrato", "Estrato 9", "4", None], stratum) == [3, 0, None, 4, None]
    assert col(spark, ["Si", "S", "no", "N", "tal vez", None], to_binary) == [1, 1, 0, 0, None, None]
