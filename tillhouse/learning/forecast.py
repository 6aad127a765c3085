"""Daily revenue forecasts for each category.

A forecast is the category's level multiplied by a shop-wide profile of trend and weekly and yearly seasonality.
Sharing the profile prevents overfitting in small categories, which have no sales on most days.
"""

from datetime import timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import amount_or_zero, total
from tillhouse.model import Period
from tillhouse.plans.selection import in_date_range
from tillhouse.sources.scratch import materialize

BASELINE_DAYS = 28
# Half-life, in days, of an observation's weight when estimating a category's level.
LEVEL_HALF_LIFE = 182
# A day whose residual is this many times the typical residual gets half weight when fitting the profile.
OUTLIER_SCALE = 3
_DAYS_PER_YEAR = 365.25


def fit_revenue_profile(daily_totals: np.ndarray, horizon: int) -> np.ndarray:
    """Estimate revenue for each training day and the next ``horizon`` days, relative to a typical training day.

    Uses the same ridge-penalised Poisson regression for any training period length: when the data cannot separate
    yearly seasonality from trend, the penalty shrinks both. Outlier days are downweighted, so that a single unusual
    order does not distort the profile.
    """
    num_training_days = len(daily_totals)
    if not daily_totals.any():
        return np.ones(num_training_days + horizon)
    day = np.arange(num_training_days + horizon)
    features = np.column_stack(
        [
            day / num_training_days - 0.5,
            *(day % 7 == weekday for weekday in range(7)),
            *(
                trig_fn(2 * np.pi * harmonic * day / _DAYS_PER_YEAR)
                for harmonic in (1, 2)
                for trig_fn in (np.sin, np.cos)
            ),
        ]
    )
    observed = daily_totals / np.median(daily_totals[daily_totals != 0])
    x_train = features[:num_training_days]
    coefs = np.zeros(features.shape[1])
    for _ in range(50):
        expected = np.exp(x_train @ coefs)
        abs_residuals = np.abs(observed - expected) / np.sqrt(expected)
        robust_weights = 1 / (
            1
            + (abs_residuals / (OUTLIER_SCALE * (np.median(abs_residuals) + 0.1))) ** 2
        )
        hessian = x_train.T @ (x_train * (robust_weights * expected)[:, None]) + np.eye(
            len(coefs)
        )
        coefs += np.clip(
            np.linalg.solve(
                hessian, x_train.T @ (robust_weights * (observed - expected)) - coefs
            ),
            -1,
            1,
        )
    return np.exp(features @ coefs)


def forecast_revenue(
    enriched_lines: DataFrame, training_period: Period, horizon: int = 28
) -> DataFrame:
    """Forecast the ``horizon`` days after ``training_period`` for each category with sales in that period.

    Each row also includes the actual revenue, which does not affect the forecast, and the mean daily revenue of the
    last four training weeks as a baseline.
    """
    full_period = Period(
        training_period.first, training_period.last + timedelta(days=horizon)
    )
    daily_revenue = materialize(
        enriched_lines.filter(
            F.col("category").isNotNull() & in_date_range("order_date", full_period)
        )
        .groupBy(
            "category",
            F.datediff("order_date", F.lit(training_period.first)).alias("day"),
        )
        .agg(total("gross_revenue").alias("revenue"))
    )
    day, revenue = F.col("day"), F.col("revenue")

    # Only one row per training day is collected to the driver, regardless of the number of sales or categories.
    totals = dict(
        daily_revenue.filter(day < training_period.days)
        .groupBy(day)
        .agg(F.sum(revenue).cast("double"))
        .collect()
    )
    profile = fit_revenue_profile(
        np.array([totals.get(i, 0.0) for i in range(training_period.days)]), horizon
    )
    profile_factor = F.get(
        F.from_json(F.lit(str(profile.tolist())), "array<double>"), day
    )

    baseline_days = min(BASELINE_DAYS, training_period.days)
    decay = 0.5 ** (1 / LEVEL_HALF_LIFE)
    recent_revenue = F.when(day >= training_period.days - baseline_days, revenue)
    weight = decay ** (training_period.days - day)
    levels = F.collect_list(
        F.struct((revenue / profile_factor).alias("value"), weight.alias("weight"))
    )
    category_levels = (
        daily_revenue.filter(day < training_period.days)
        .groupBy("category")
        .agg(
            (total(recent_revenue).cast("double") / baseline_days).alias(
                "baseline_revenue"
            ),
            _weighted_median(
                levels, sum(decay**age for age in range(1, training_period.days + 1))
            ).alias("level"),
        )
    )
    return (
        category_levels.withColumn(
            "day",
            F.explode(
                F.sequence(F.lit(training_period.days), F.lit(full_period.days - 1))
            ),
        )
        .join(daily_revenue, ["category", "day"], "left")
        .select(
            "category",
            F.date_add(F.lit(training_period.first), day).alias("forecast_date"),
            amount_or_zero(revenue).alias("actual_revenue"),
            "baseline_revenue",
            (F.col("level") * profile_factor).alias("forecast_revenue"),
        )
    )


def _weighted_median(entries: Column, total_weight: float) -> Column:
    """Return the weighted median, which minimises absolute error. Weight not in ``entries`` counts as zero-sales days."""

    def accumulate(acc: Column, entry: Column) -> Column:
        next_acc = F.struct(
            entry["value"].alias("value"),
            (acc["weight"] + entry["weight"]).alias("weight"),
        )
        return F.when(acc["weight"] < total_weight / 2, next_acc).otherwise(acc)

    def finish(acc: Column) -> Column:
        return F.when(acc["weight"] < total_weight / 2, 0.0).otherwise(acc["value"])

    initial_value = F.struct(F.lit(0.0).alias("value"), F.lit(0.0).alias("weight"))
    return F.aggregate(
        F.sort_array(entries, asc=False), initial_value, accumulate, finish
    )
