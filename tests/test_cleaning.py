import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lakestrata.functions import (
    cast_int_strict,
    clean_numeric,
    decimal_comma,
    line_total,
    normalize_code,
    normalize_key_alnum,
    normalize_upper,
    parse_date_dmy,
    parse_date_iso,
    percent_to_fraction,
    strip_unit,
    trim_text,
    try_cast_int,
    weekday_name_upper,
)


def one_col(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def fails(spark, value, fn):
    df = spark.createDataFrame([(value,)], "v string")
    with pytest.raises(Exception):
        df.select(fn(F.col("v"))).collect()


def test_text_normalizers(spark):
    assert one_col(spark, ["  NovaWave ", "\tNova "], trim_text) == ["NovaWave", "\tNova"]
    assert one_col(spark, [" CE", None], normalize_code) == ["ce", None]
    assert one_col(spark, ["VOLT@", " Ab-1* ", "@@"], normalize_key_alnum) == ["volt", "ab1", ""]
    assert one_col(spark, ["friday "], normalize_upper) == ["FRIDAY"]


def test_dates(spark):
    assert one_col(spark, ["01-08-2025", None], parse_date_dmy) == [dt.date(2025, 8, 1), None]
    fails(spark, "31-02-2025", parse_date_dmy)
    assert one_col(spark, ["31-02-2025"], lambda c: parse_date_dmy(c, fail_on_error=False)) == [None]
    assert one_col(spark, ["2025-08-01"], parse_date_iso) == [dt.date(2025, 8, 1)]
    fails(spark, "01-08-2025", parse_date_iso)
    days = spark.createDataFrame([(dt.date(2025, 8, 1),)], "d date").select(weekday_name_upper(F.col("d"))).first()[0]
    assert days == "FRIDAY"


def test_integers(spark):
    assert one_col(spark, [" 2 ", "-1", "+3", "Two", "2.0", "2.5", None, ""], try_cast_int) == [2, -1, 3, None, None, None, None, None]
    assert one_col(spark, [" 7", None], cast_int_strict) == [7, None]
    fails(spark, "Two", cast_int_strict)


def test_units_and_commas(spark):
    assert one_col(spark, ["305g", "1.2kg", "-5g", "305", None], strip_unit) == [305.0, 1.2, 5.0, 305.0, None]
    fails(spark, "g", strip_unit)
    assert one_col(spark, ["22,2", "22.2", "22"], decimal_comma) == [22.2, 22.2, 22.0]
    fails(spark, "1.234,5", decimal_comma)


def test_clean_numeric_is_lossy_as_specified(spark):
    # Malformed amounts made up for the test.
    values = ["$864", "$1,234.50", "22,2", "1e3", "(5)", "Rs. 50", "1.2.3", "N/A", None]
    assert one_col(spark, values, clean_numeric) == [864.0, 1234.5, 222.0, 13.0, 5.0, 0.5, None, None, None]
    assert one_col(spark, ["10%", "0.1", "10.5%", "x"], percent_to_fraction) == [0.1, 0.001, 0.105, None]


def test_line_total_is_exact_and_rounds_half_up(spark):
    rows = [(2, "864", "10%", "12.5"), (1, "10.05", "50%", "0"), (3, "$0.35", "0", "$0.00"), (-1, "10.05", "50", "0")]
    df = spark.createDataFrame(rows, "q int, p string, d string, t string")
    got = [r[0] for r in df.select(line_total(F.col("q"), F.col("p"), F.col("d"), F.col("t"))).collect()]
    # 5.025 is an exact tie: half-up gives 5.03, where binary doubles would give 5.02.
    assert got == [Decimal("1567.70"), Decimal("5.03"), Decimal("1.05"), Decimal("-5.03")]


def test_no_number_is_too_large_or_too_fine(spark):
    from lakestrata.functions.cleaning import line_total

    assert one_col(spark, ["12.34567%", "12345678%"], percent_to_fraction) == [pytest.approx(0.1234567), 123456.78]
    rows = [(1, "99999999999999999", "0", "0"), (2000, "9999999999999999", "0", "0"), (3, "1.23456", "0", "0"), (1, "5.025", "0", "0")]
    df = spark.createDataFrame(rows, "q int, p string, d string, t string")
    found = [float(r[0]) for r in df.select(line_total(F.col("q"), F.col("p"), F.col("d"), F.col("t"))).collect()]
    assert found == [pytest.approx(1e17), pytest.approx(2e19), 3.7, 5.03]


def test_line_total_is_exact_to_ten_decimals(spark):
    rows = [(100, "1.00135", "0", "0"), (7, "0.0071428571", "0", "0"), (1, "10.0500000001", "50", "0"), (3, "2.5", "33.3333333333%", "0.0000000001"), (1, "1" + "0" * 40, "0", "0")]
    df = spark.createDataFrame(rows, "q int, p string, d string, t string")
    got = [r[0] for r in df.select(line_total(F.col("q"), F.col("p"), F.col("d"), F.col("t"))).collect()]
    assert got == [Decimal("100.14"), Decimal("0.05"), Decimal("5.03"), Decimal("5.00"), None]
