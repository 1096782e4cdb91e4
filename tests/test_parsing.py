"""Raw text parsers, on hand-made values including odd ones."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from caskline.functions import parsing as P


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_integers(spark):
    vals = [None, "", "12", " 12 ", "+7", "-3", "12.0", "1e3", "abc", " ", "99999999999999999999"]
    assert _one(spark, vals, P.integer_value) == [None, None, 12, 12, 7, -3, None, None, None, None, None]
    assert _one(spark, vals, P.integer_valid) == [True, True, True, True, True, True,
                                                  False, False, False, False, False]


def test_decimals(spark):
    vals = [None, "", "12", "1e3", "1.005", "-0.125", "abc", " ", "NaN", "1_000", "8.600000e+01", "12345678901"]
    got = _one(spark, vals, lambda c: P.decimal_value(c, 12, 2))
    assert got == [None, None, Decimal("12.00"), Decimal("1000.00"), Decimal("1.01"), Decimal("-0.13"),
                   None, None, None, None, Decimal("86.00"), None]
    valid = _one(spark, vals, lambda c: P.decimal_valid(c, 12, 2))
    assert valid == [True, True, True, True, True, True, False, False, False, False, True, False]
    # a value too large for DECIMAL(10,2) is null there
    assert _one(spark, ["123456789.1"], lambda c: P.decimal_value(c, 10, 2)) == [None]


def test_sale_date(spark):
    good = ["2019-01-07T00:00:00.000", "2019-01-07", "2019-1-7"]
    bad = [None, "", "2019", "2019-02-30", "01/07/2019", "0000-01-01", "2019-1-7T00:00", "20190107"]
    assert _one(spark, good, P.sale_date) == [dt.date(2019, 1, 7)] * 3
    assert _one(spark, bad, P.sale_date) == [None] * len(bad)


def test_geojson_to_wkt(spark):
    vals = ['{"type":"Point","coordinates":[-93.570,41.60]}', '{"coordinates":[-93,41]}', "{}",
            '{"coordinates":[1]}', '{"coordinates":[1,2,3]}', '{"coordinates":[1e-4,1E2]}',
            '{"coordinates":["a",2]}', "POINT (1 2)", "", None, "{not json"]
    assert _one(spark, vals, P.geojson_to_wkt) == [
        "POINT (-93.57 41.6)", "POINT (-93 41)", None, None, None, "POINT (0.0001 100)", None,
        "POINT (1 2)", "", None, None]


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 1, 1, 23, 30, tzinfo=dt.timezone.utc),)], "t timestamp")
    prev = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
        assert df.select(P.utc_date("t")).collect()[0][0] == dt.date(2020, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", prev)


def test_county_leading_zeros(spark):
    assert _one(spark, ["007", "7", "0", "00", None, "70"], P.strip_leading_zeros) == ["7", "7", "0", "0", None, "70"]


def test_numbers_end_with_the_text(spark):
    row = spark.range(1).select(P.integer_valid(F.lit("12\n")).alias("i"), P.decimal_valid(F.lit("1.5\n")).alias("d")).first()
    assert not row.i and not row.d


def test_geojson_numbers_are_exact_and_unquoted(spark):
    cases = {'{"coordinates": ["1", "2"]}': None, '{"coordinates": [1, "2"]}': None, '{"coordinates": [1, 2, 3]}': None,
             '{"coordinates": [-93.12345678901234567, 41.50]}': "POINT (-93.12345678901234567 41.5)",
             '{"coordinates": [1e-20, 1.25E2]}': "POINT (0.00000000000000000001 125)",
             '{"coordinates": [-0.0, 100]}': "POINT (0 100)", "POINT (1 2)": "POINT (1 2)"}
    got = spark.createDataFrame([(k,) for k in cases], "c string").select("c", P.geojson_to_wkt("c").alias("w")).collect()
    assert {r.c: r.w for r in got} == cases


def test_coordinates_of_any_exponent(spark):
    cases = {"-1.50e-3": "-0.0015", "0.5e1": "5", "12.5E-1": "1.25", "1e0005": "100000", "-12e+3": "-12000",
             "0e99999999999": "0", "-0": "0", "10.050": "10.05", "-93.00": "-93", "1e-120": "0." + "0" * 119 + "1",
             "1e999999999": None}
    assert dict(zip(cases, _one(spark, cases, P.plain_number))) == cases


def test_number_text_is_worked_out_once(spark):
    """Every load types its rows with this expression, so it must stay small."""
    plan = spark.createDataFrame([], "s string").select(P.plain_number(F.col("s")).alias("n"))
    text = plan._jdf.queryExecution().analyzed().toString()
    assert text.count("regexp_") + text.count("RLIKE") < 20
