"""Input contracts and the checks that bind data to them.

A contract is an ordered mapping of column name to Spark type.  Uploads are
bound to it **by name** (never by position), cast with ``try_cast`` so that a
bad value becomes null instead of failing the job, and every such failure
can be counted or quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Raw client export: column -> type.
CLIENT_CONTRACT = {
    "user_id": "string",
    "age": "bigint",
    "gender": "string",
    "weight_kg": "double",
    "height_cm": "double",
    "goal": "string",
    "activity_level": "string",
    "join_date": "string",
}

# Raw weekly food log: column -> type.
LOG_CONTRACT = {
    "log_id": "string",
    "user_id": "string",
    "timestamp": "string",
    "meal_type": "string",
    "food_item": "string",
    "calories": "double",
    "protein_g": "double",
    "carbs_g": "double",
    "fat_g": "double",
}

CLIENT_COLUMNS = list(CLIENT_CONTRACT)
LOG_COLUMNS = list(LOG_CONTRACT)

# Optional extra column each upload kind may carry and that is kept.
CLIENT_EXTRA = "coach_id"
LOG_EXTRA = "app_version"

# A number: optional sign, digits with an optional '.' fraction.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
# A whole number: as above with an all-zero fraction.
WHOLE_PATTERN = r"^[+-]?([0-9]+\.?0*|\.0+)$"


class ContractError(ValueError):
    """Raised when input lacks required columns; nothing has been written."""


def missing_columns(columns: list[str], contract: dict[str, str]) -> list[str]:
    """Required names absent from ``columns`` (case-sensitive, order free)."""
    have = set(columns)
    return [c for c in contract if c not in have]


def require_columns(df: DataFrame, contract: dict[str, str], label: str = "input") -> DataFrame:
    """Return ``df`` unchanged, or raise naming every missing column."""
    missing = missing_columns(df.columns, contract)
    if missing:
        raise ContractError(f"{label} is missing required columns: {', '.join(missing)}")
    return df


def cast_text(c: Column, type_name: str) -> Column:
    """Cast upload text to a contract type; unparseable text becomes null.

    Integers accept a whole decimal such as ``41.0`` and reject fractions;
    doubles accept digits with an optional sign and '.' fraction only.
    """
    if type_name == "string":
        return c
    if type_name in ("bigint", "long", "int"):
        digits = F.regexp_replace(c, r"\.0*$", "")
        value = F.when(digits.isin("", "+", "-"), F.lit(0).cast("bigint")).otherwise(
            digits.try_cast("bigint"))
        return F.when(c.rlike(WHOLE_PATTERN), value)
    if type_name == "double":
        return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))
    raise ValueError(f"unsupported contract type {type_name}")


def cast_fails(c: Column, type_name: str) -> Column:
    """True when ``c`` holds a value that :func:`cast_text` turns into null."""
    return c.isNotNull() & cast_text(c, type_name).isNull()


def cast_to_contract(df: DataFrame, contract: dict[str, str]) -> DataFrame:
    """Cast the contract columns in place, keep every other column.

    String inputs are parsed with :func:`cast_text`; columns that already
    have a numeric type are cast directly (NaN is treated as missing).
    """
    types = dict(df.dtypes)
    out = []
    for name in df.columns:
        target = contract.get(name)
        if target is None or types[name] == target:
            out.append(F.col(name))
        elif types[name] == "string":
            out.append(cast_text(F.col(name), target).alias(name))
        else:
            out.append(F.col(name).try_cast(target).alias(name))
    return df.select(*out)


def cast_failure_counts(df: DataFrame, contract: dict[str, str]) -> DataFrame:
    """One row per typed contract column: values present that fail to cast."""
    typed = [c for c, t in contract.items() if t != "string" and c in df.columns]
    if not typed:
        return df.sparkSession.createDataFrame([], "column_name string, failures bigint")
    row = df.agg(*[F.count_if(cast_fails(F.col(c), contract[c])).alias(c) for c in typed])
    return row.unpivot([], typed, "column_name", "failures")
