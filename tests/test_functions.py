"""Tests for periods and scalar expressions."""

from datetime import date
from decimal import Decimal

import pytest

from tallyhouse import Period
from tallyhouse.functions.accounting import to_home_currency, movement
from tallyhouse.functions.dates import (
    detect_date_format,
    parse_date,
    format_date_variants,
    utc_date,
    utc_hour,
)
from tallyhouse.functions.sql import is_in, literal
from tallyhouse.functions.text import try_cast_text
from tests.support import jan_timestamp, make_df, jan, to_tuples


def evaluate(spark, expression, data_type, values):
    return dict(
        to_tuples(
            make_df(spark, f"x {data_type}", [(value,) for value in values]).selectExpr(
                "x", expression
            )
        )
    )


def test_period_arithmetic():
    assert Period.month_before(date(2020, 3, 15)) == Period(
        date(2020, 2, 1), date(2020, 2, 29)
    )
    assert Period(jan(1), jan(2)).with_eve().days() == [
        date(2017, 12, 31),
        jan(1),
        jan(2),
    ]
    assert [month.last for month in Period(date(2017, 12, 31), jan(1)).months()] == [
        date(2017, 12, 31),
        jan(31),
    ]
    with pytest.raises(ValueError, match="before it starts"):
        Period(jan(2), jan(1))


def test_parse_date_accepts_only_valid_dates_in_exact_formats(spark):
    valid = dict.fromkeys(["2018-01-09", "09.01.2018", "09-01-2018"], jan(9)) | {
        "29.02.2016": date(2016, 2, 29)
    }
    padded = [" 09.01.2018", "09.01.2018\n", "2018-01-09 00:00"]
    invalid = ["29.02.2018", "9.1.2018", "09.01.18", "0000-01-01", "", None, *padded]
    assert evaluate(
        spark, parse_date("x"), "string", [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_date_formats_are_detected_and_configurable(spark):
    expected_formats = {
        "09.01.2018": "dd.MM.yyyy",
        "31-02-2018": "bad",
        "": "missing",
        None: "missing",
    }
    assert (
        evaluate(spark, detect_date_format("x"), "string", expected_formats)
        == expected_formats
    )
    formats = ["MM/dd/yyyy", "yyyyMMdd"]
    assert format_date_variants([jan(9)], formats) == ["01/09/2018", "20180109"]
    expected_dates = {"01/09/2018": jan(9), "20180109": jan(9), "2018-01-09": None}
    assert (
        evaluate(spark, parse_date("x", formats), "string", expected_dates)
        == expected_dates
    )


def test_utc_date_and_hour_ignore_session_time_zone(spark):
    assert evaluate(spark, utc_date("x"), "timestamp", [jan_timestamp(9, 23, 59)]) == {
        jan_timestamp(9, 23, 59): jan(9)
    }
    assert evaluate(spark, utc_hour("x"), "timestamp", [jan_timestamp(9, 23, 59)]) == {
        jan_timestamp(9, 23, 59): jan_timestamp(9, 23)
    }


def test_bigint_cast_accepts_zero_fractional_part(spark):
    expected = {
        "643": 643,
        "643.00": 643,
        "643.5": None,
        "1e3": None,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
    }
    assert evaluate(spark, try_cast_text("x", "bigint"), "string", expected) == expected


def test_currency_conversion_rounds_once_half_away_from_zero(spark):
    values = [("0.01", "0.499999"), ("0.01", 0.5), ("-0.01", 0.5)]
    df = make_df(spark, "amount decimal(28,2), rate decimal(12,6)", values)
    converted = to_tuples(df.selectExpr(to_home_currency("amount", "rate")))
    assert converted == [(Decimal("0.00"),), (Decimal("0.01"),), (Decimal("-0.01"),)]


def test_movement_recognizes_only_uppercase_cyrillic_account_types(spark):
    expected = {"А": 7, "П": -7, "A": None, "п": None}
    assert evaluate(spark, movement("x", "10", "3"), "string", expected) == expected


def test_sql_literals_preserve_special_characters(spark):
    texts = [
        "it's",
        "back\\slash\\",
        "' OR true --",
        "${env:HOME}",
        "line\nbreak",
        "100%_",
    ]
    assert to_tuples(
        spark.range(1).selectExpr(*map(literal, texts), is_in("id", []))
    ) == [(*texts, False)]
