"""Contract binding and casting rules for uploaded text."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from nutrilake.functions.text import null_if_token
from nutrilake.operators import contracts


@pytest.mark.parametrize("text,expected", [
    ("41", 41), ("41.0", 41), ("+41", 41), ("-3", -3), ("41.", 41), ("0.000", 0), (".0", 0),
    ("30.5", None), ("abc", None), ("forty", None), (" 41", None), ("41 ", None), ("1e3", None),
    ("4,1", None), ("99999999999999999999", None),
])
def test_whole_numbers(spark, text, expected):
    got = spark.createDataFrame([(text,)], "v string").select(contracts.cast_text(F.col("v"), "bigint")).first()[0]
    assert got == expected


@pytest.mark.parametrize("text,expected", [
    ("72.5", 72.5), ("-1.5", -1.5), ("+2", 2.0), (".5", 0.5), ("5.", 5.0), ("0", 0.0),
    ("72,5", None), ("12O.5", None), ("1e3", None), ("Infinity", None), (" 7", None), ("", None),
])
def test_decimal_numbers(spark, text, expected):
    got = spark.createDataFrame([(text,)], "v string").select(contracts.cast_text(F.col("v"), "double")).first()[0]
    assert got == expected


def test_missing_tokens_and_failures(spark):
    rows = [("NA",), ("NULL",), ("NaN",), ("N/A",), ("null",), ("None",), ("",), ("na",), (" NA",)]
    df = spark.createDataFrame(rows, "v string").select(null_if_token(F.col("v")).alias("v"))
    assert [r.v for r in df.collect()] == [None] * 7 + ["na", " NA"]
    typed = spark.createDataFrame([("1", "x"), (None, "2.5"), ("bad", None)], "age string, weight_kg string")
    counts = {r.column_name: r.failures for r in contracts.cast_failure_counts(
        typed, {"age": "bigint", "weight_kg": "double"}).collect()}
    assert counts == {"age": 1, "weight_kg": 1}


def test_require_columns_names_every_missing_column(spark):
    df = spark.createDataFrame([("u",)], "user_id string")
    with pytest.raises(contracts.ContractError, match="age, gender"):
        contracts.require_columns(df, {"user_id": "string", "age": "bigint", "gender": "string"})
