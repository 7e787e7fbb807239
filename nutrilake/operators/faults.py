"""Repeatable fault injection for testing cleaning jobs at scale.

Draws come from :func:`nutrilake.functions.hashing.uniform` on the row's
key, so rows sharing a key get the same draws and the result does not
depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nutrilake.functions.hashing import uniform
from nutrilake.functions.numeric import round_half_even


def inject_nulls(df: DataFrame, columns: Sequence[str] = ("height_cm", "activity_level"),
                 rate: float = 0.02, seed: int = 42, key: str = "user_id") -> DataFrame:
    """Null each named column with probability ``rate``, drawn per (seed, column, key)."""
    out = df
    for c in columns:
        out = out.withColumn(c, F.when(uniform(seed, c, F.col(key)) >= rate, F.col(c)))
    return out


def perturb_values(df: DataFrame, col: str = "calories", rate: float = 0.10, low: float = 0.75,
                   high: float = 1.30, seed: int = 42, key: str = "log_id") -> DataFrame:
    """Scale ``col`` by a factor in [low, high) on about ``rate`` of rows, half-even to 1 dp."""
    chosen = uniform(seed, "perturb-choice", F.col(key)) < rate
    factor = low + uniform(seed, "perturb-factor", F.col(key)) * (high - low)
    return df.withColumn(col, F.when(chosen & F.col(col).isNotNull(),
                                     round_half_even(F.col(col) * factor, 1)).otherwise(F.col(col)))


def inject_duplicates(df: DataFrame, rate: float = 0.01, seed: int = 42, id_col: str = "log_id",
                      prefix: str = "L", digits: int = 12) -> DataFrame:
    """Append a copy of about ``rate`` of distinct ids under new, higher ids of the same form.

    A copy's number is the original number plus the width of the range of
    input numbers, which keeps new ids unique and above all input ids.
    """
    number = F.substring(F.col(id_col), len(prefix) + 1, digits).try_cast("bigint")
    low, top = df.agg(F.coalesce(F.min(number), F.lit(0)), F.coalesce(F.max(number), F.lit(0))).first()
    offset = top - low + 1
    if top + offset >= 10**digits:
        raise ValueError("no room for new ids of the same width")
    chosen = df.filter(uniform(seed, "repeat", F.col(id_col)) < rate).dropDuplicates([id_col])
    copies = chosen.withColumn(id_col, F.concat(F.lit(prefix), F.lpad((number + offset).cast("string"), digits, "0")))
    return df.unionByName(copies)
