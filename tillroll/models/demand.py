"""Forecast daily unit sales by region.

A single region's daily sales are too noisy to estimate seasonality, so the demand curve is fitted
on all regions pooled: a Poisson regression of daily units on weekday, trend and time of year. A
region's forecast is that curve scaled by the region's recency-weighted share.

The same model is fitted to the full history, whatever its length. Regularization keeps trend and
seasonality near zero until there is enough data to estimate them. Outlier days, such as those
caused by mass duplicate deliveries, are down-weighted more the larger they are.
"""

import math
from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import to_day, in_period
from tillroll.runtime.checkpoints import checkpoint, materialize

_DAYS_PER_YEAR = 365.25
_SHARE_HALF_LIFE_DAYS = 180
_YEARLY_HARMONICS = 2

# A day's weight is halved at this multiple of the 90th percentile of non-zero daily units.
_HALF_WEIGHT_FACTOR = 8

# Regularization strength, in days of data. Weekday features are scaled up to reduce their penalty.
_PENALTY_DAYS = 2
_WEEKDAY_SCALE = 30.0


def forecast_demand(
    sales: DataFrame, history_from: date, first_day: date, horizon_days: int = 28
) -> DataFrame:
    """Forecast ``horizon_days`` days starting at ``first_day``, training only on earlier days.

    Returns one row per ``sale_day`` for each region with history, with ``forecast_units``,
    ``actual_units`` as recorded in ``sales``, and ``naive_units``, a seasonal naive baseline that
    repeats the last week of history.
    """
    day, units = F.col("day"), F.col("units")
    daily = checkpoint(
        sales.filter(
            in_period("sold_at", history_from, first_day + timedelta(horizon_days))
        )
        .groupBy("region", F.datediff(to_day("sold_at"), F.lit(first_day)).alias("day"))
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"))
    )
    pooled_history, num_days = _build_pooled_history(
        daily, (first_day - history_from).days
    )
    curve = _fit_demand_curve(pooled_history, num_days)

    weight = F.col("trust") * F.pow(2.0, day / _SHARE_HALF_LIFE_DAYS)
    expected_units = pooled_history.agg(F.sum(weight * curve)).scalar()
    # Safe to broadcast: the pooled history has one row per day.
    weights = F.broadcast(pooled_history.select("day", weight.alias("weight")))
    weighted = daily.join(weights, "day", "left").fillna({"weight": 0.0})
    # Each region's map is bounded: one entry per day of the last week of history and the horizon.
    regions = weighted.groupBy("region").agg(
        F.sum(F.when(day < 0, F.col("weight") * units)).alias("sold"),
        F.map_from_entries(
            F.collect_list(F.when(day >= -7, F.struct(day, units)))
        ).alias("on"),
    )

    def get_units(day_offset: Column) -> Column:
        return F.coalesce(F.col("on")[day_offset], F.lit(0))

    share = F.greatest(F.try_divide(F.col("sold"), expected_units), F.lit(0.0))
    return (
        regions.filter(F.col("sold").isNotNull())
        .withColumn("day", F.explode(F.sequence(F.lit(0), F.lit(horizon_days - 1))))
        .select(
            "region",
            F.date_add(F.lit(first_day), day).alias("sale_day"),
            get_units(day).alias("actual_units"),
            get_units(day % 7 - 7).alias("naive_units"),
            (share * curve).alias("forecast_units"),
        )
    )


def _build_pooled_history(daily: DataFrame, history_days: int) -> tuple[DataFrame, int]:
    """Return the zero-filled daily history since the first sale, and its row count.

    ``units`` is summed across regions, and ``trust`` is a sample weight that discounts outliers.
    """
    history = daily.filter(F.col("day") < 0).select("day", "units")
    date_spine = daily.sparkSession.range(-history_days, 0, numPartitions=1).select(
        F.col("id").cast("int").alias("day"), F.lit(0).alias("units")
    )
    first_sale_day = F.coalesce(history.agg(F.min("day")).scalar(), F.lit(-1))
    pooled = materialize(
        history.unionByName(date_spine.filter(F.col("day") >= first_sale_day))
        .groupBy("day")
        .agg(F.greatest(F.sum("units"), F.lit(0)).cast("double").alias("units")),
        busy=F.percentile(F.nullifzero("units"), 0.9),
    )
    outlier_ratio = F.col("units") / (
        _HALF_WEIGHT_FACTOR * (pooled.metrics["busy"] or 1)
    )
    return (
        pooled.frame.withColumn("trust", 1 / (1 + F.pow(outlier_ratio, 4))),
        pooled.rows,
    )


def _fit_demand_curve(pooled_history: DataFrame, num_days: int) -> Column:
    """Fit the pooled daily units, and return the fitted curve as an expression of ``day``."""
    day = F.col("day")
    angles = [
        day * (2 * math.pi * n / _DAYS_PER_YEAR)
        for n in range(1, _YEARLY_HARMONICS + 1)
    ]
    terms = [
        F.when(F.pmod(day, F.lit(7)) == n, _WEEKDAY_SCALE).otherwise(0.0)
        for n in range(7)
    ]
    terms += [day / _DAYS_PER_YEAR, *map(F.sin, angles), *map(F.cos, angles)]

    regression = GeneralizedLinearRegression(
        family="poisson", weightCol="trust", regParam=_PENALTY_DAYS / num_days, tol=1e-4
    )
    # Adding 0.01 to the label keeps the log link finite when sales are always zero.
    training_columns = {
        "features": array_to_vector(F.array(*terms)),
        "label": F.col("units") + 0.01,
    }
    model = regression.fit(pooled_history.withColumns(training_columns))
    weighted_terms = [
        float(coef) * term for coef, term in zip(model.coefficients, terms)
    ]
    return F.exp(sum(weighted_terms, F.lit(model.intercept)))
