"""Text helpers: missing-value tokens and the food-name normal form."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Texts that an upload uses for a missing value (compared exactly).
NULL_TOKENS = ["NA", "NULL", "NaN", "N/A", "null", "None"]


def null_if_token(c: Column) -> Column:
    """Empty text and the missing-value tokens become null; other text is kept as is."""
    return F.when((c != "") & ~c.isin(NULL_TOKENS), c)


def normal_food_name(text: str | None) -> str | None:
    """NFC, Unicode default lower case, outer white space removed, inner runs made one space."""
    if text is None:
        return None
    return " ".join(unicodedata.normalize("NFC", text).lower().split())


def _series_normaliser():
    """Build the vectorised normaliser as a closure, so it ships to Python workers by value."""
    def normalise(names: pd.Series) -> pd.Series:
        import unicodedata as ud
        return names.map(lambda t: " ".join(ud.normalize("NFC", t).lower().split()), na_action="ignore")
    return normalise


_normal_food_name_udf = F.pandas_udf(_series_normaliser(), StringType())


def normal_food_name_col(c: Column) -> Column:
    """Arrow-batched column version of :func:`normal_food_name`.

    Spark has no built-in Unicode normalisation, so this runs in Python.
    Callers aggregate by the raw name first and apply it to the (few)
    distinct names, never to every log row.
    """
    return _normal_food_name_udf(c)


def with_food_name(df: DataFrame, raw: str = "food_item", out: str = "food_name") -> DataFrame:
    """Add the normal form of ``raw`` to an already aggregated frame."""
    return df.withColumn(out, normal_food_name_col(F.col(raw)))


def join_food_names(df: DataFrame, names_from: DataFrame | None = None, raw: str = "food_item",
                    out: str = "food_name") -> DataFrame:
    """Add the normal form of ``raw`` to a frame with many rows per name.

    The normaliser runs once per distinct raw name; the resulting lookup is
    joined back (null-safe), and adaptive execution broadcasts it when it
    is small.  Where ``df`` is costly, ``names_from`` is a cheaper frame
    that holds all its names.
    """
    names = (df if names_from is None else names_from).select(F.col(raw).alias("_raw_name")).distinct()
    lookup = names.withColumn(out, normal_food_name_col(F.col("_raw_name")))
    joined = df.join(lookup, df[raw].eqNullSafe(lookup["_raw_name"]), "left")
    return joined.drop("_raw_name")
