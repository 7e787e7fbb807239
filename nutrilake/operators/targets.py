"""Daily calorie target: revised Harris-Benedict basal rate, activity and goal."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Activity multipliers of the basal rate; any other label uses the default.
ACTIVITY_MULTIPLIERS = {"sedentary": 1.2, "light": 1.375, "moderate": 1.55, "active": 1.725}
DEFAULT_MULTIPLIER = 1.55
# Daily kcal added for a goal; any other goal adds nothing.
GOAL_OFFSETS = {"weight_loss": -500, "muscle_gain": 300}

# Shares of energy from protein, carbohydrate and fat for a goal; any other goal uses the default.
MACRO_SHARES = {"weight_loss": (0.30, 0.40, 0.30), "muscle_gain": (0.30, 0.50, 0.20)}
DEFAULT_SHARES = (0.25, 0.50, 0.25)


def lookup(key: Column, table: dict, default) -> Column:
    """Exact-text lookup of ``key`` in a small constant table."""
    expr = None
    for k, v in table.items():
        expr = (F.when(key == k, F.lit(v)) if expr is None else expr.when(key == k, F.lit(v)))
    return expr.otherwise(F.lit(default))


def basal_rate(gender: str = "gender", weight: str = "weight_kg", height: str = "height_cm",
               age: str = "age") -> Column:
    """Basal metabolic rate; coefficients for gender exactly 'male', else the second set."""
    w, h, a = F.col(weight), F.col(height), F.col(age).cast("double")
    male = 88.362 + 13.397 * w + 4.799 * h - 5.677 * a
    other = 447.593 + 9.247 * w + 3.098 * h - 4.330 * a
    return F.when(F.col(gender) == "male", male).otherwise(other)


def calorie_target(multipliers: dict = ACTIVITY_MULTIPLIERS, default_multiplier: float = DEFAULT_MULTIPLIER,
                   offsets: dict = GOAL_OFFSETS) -> Column:
    """Basal rate x activity multiplier + goal offset, rounded half-to-even to an integer."""
    daily = (basal_rate() * lookup(F.col("activity_level"), multipliers, default_multiplier)
             + lookup(F.col("goal"), offsets, 0))
    return F.rint(daily).cast("bigint")


def macro_targets(energy: Column, goal: Column, kcal_per_gram: tuple = (4, 4, 9)) -> list[Column]:
    """Grams of protein, carbohydrate and fat that make up ``energy`` in the goal's shares, not rounded."""
    return [lookup(goal, {g: shares[i] for g, shares in MACRO_SHARES.items()}, DEFAULT_SHARES[i]) * energy / kcal
            for i, kcal in enumerate(kcal_per_gram)]
