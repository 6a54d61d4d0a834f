"""Tests for column expressions: strict parsing, name normalisation and signup months."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stayrate.functions import parsing
from stayrate.operators.features import SnapshotAnchor
from stayrate.schema import DOUBLE, INT
from tests.tables import make_df


def evaluate(spark, column_fn, data_type: str, inputs) -> dict:
    df = make_df(spark, f"x {data_type}", [(value,) for value in inputs]).repartition(1)
    return dict(df.select("x", column_fn(F.col("x"))).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_lifetime_total_parsing(spark, settings, ansi):
    settings("spark.sql.ansi.enabled", ansi)
    valid = {
        **dict.fromkeys([None, "", "   ", "0e50", "1e-999999999", "0.004"], "0"),
        **{
            " 29.85 ": "29.85",
            "1.25e3": "1250",
            "1000.005": "1000.01",
            "-42.105": "-42.11",
        },
        **{"+.5": "0.5", "5.": "5", "5E-3": "0.01", "9999999999.994": "9999999999.99"},
        **{"0" * 60 + "7": "7", "0.00" + "4" + "9" * 60: "0"},
    }
    malformed = [
        "\t",
        "1\n",
        "$5",
        "1,284.50",
        "NaN",
        "Infinity",
        "1d",
        "1e",
        ".",
        "-",
        "1 2",
    ]
    too_large = ["9999999999.995", "1e10", "1e2147483647", "1e99999999999", "9" * 500]
    expected = {text: Decimal(value) for text, value in valid.items()}
    expected |= dict.fromkeys(malformed + too_large)
    assert evaluate(spark, parsing.lifetime_total, "string", expected) == expected


def test_to_type_returns_null_for_malformed_or_overflowing_integers(spark):
    expected = {"+7": 7, "-2147483648": -(2**31), "007": 7}
    expected |= dict.fromkeys(["2147483648", "1.0", "1e1", " 1", ""])
    assert (
        evaluate(spark, lambda text: parsing.to_type(text, INT), "string", expected)
        == expected
    )


def test_to_type_raises_for_unsupported_type(spark):
    with pytest.raises(ValueError, match="double"):
        parsing.to_type(F.lit("1"), DOUBLE)


def test_to_date_accepts_only_valid_iso_dates(spark):
    expected = {"2024-02-29": dt.date(2024, 2, 29)}
    expected |= dict.fromkeys(
        ["2023-02-29", "2024-1-01", "2024-01", "2024-01-01T0", "0000-01-01"]
    )
    assert evaluate(spark, parsing.to_date, "string", expected) == expected


def test_snake_case_keeps_acronyms_and_is_idempotent(spark):
    expected = {
        "customerID": "customer_id",
        "StreamingTV": "streaming_tv",
        "SMSOptIn (v2)": "sms_opt_in_v2",
        " Total  Charges ": "total_charges",
        "?": "",
    }
    expected |= {normalised: normalised for normalised in expected.values()}
    assert evaluate(spark, parsing.snake_case, "string", expected) == expected


def test_signup_month_is_null_outside_supported_date_range(spark):
    def signup_month_as_string(tenure):
        return SnapshotAnchor().signup_month(tenure).cast("string")

    expected = {0: "2024-01-01", 37: "2020-12-01", -1: "2024-02-01"}
    expected |= {24_276: "0001-01-01", -95_711: "9999-12-01"}
    expected |= dict.fromkeys([None, 24_277, -95_712, 2**31 - 1, -(2**31)])
    assert evaluate(spark, signup_month_as_string, "int", expected) == expected
