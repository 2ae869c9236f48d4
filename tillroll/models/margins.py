"""Impute missing profit margins using hierarchical shrinkage.

The estimate starts at the global mean and is refined by the mean of the sale's category, then its
product, then its product at that unit price, which reflects any discount. Each level is weighted
by its sample size, so sparse or unseen groups fall back to the coarser estimate.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import start_of_day
from tillroll.functions.keys import is_non_empty
from tillroll.functions.numbers import finite_or_null
from tillroll.operators.joins import join_lookup
from tillroll.runtime.checkpoints import MeasuredFrame, materialize
from tillroll.runtime.parallel import run_concurrently

# Grouping keys for each level, coarse to fine, and the prior's weight as a pseudo-count of sales.
_SHRINKAGE_LEVELS = (
    (("category",), 5.0),
    (("_product",), 1.5),
    (("_product", "_price"), 0.2),
)


def estimate_margins(training: DataFrame, sales: DataFrame) -> DataFrame:
    """Add ``estimated_margin`` to ``sales``, learned from the finite margins in ``training``."""
    margin = finite_or_null("profit_margin")
    groups = materialize(
        _with_features(training)
        .groupBy("category", "_product", "_price")
        .agg(F.sum(margin).alias("_sum"), F.count(margin).alias("_rows")),
        mean=F.try_divide(F.sum("_sum"), F.sum("_rows")),
    )

    def aggregate_level(keys: tuple[str, ...]) -> MeasuredFrame:
        sums = [F.sum(name).alias(name) for name in ("_sum", "_rows")]
        return materialize(groups.frame.dropna(subset=keys).groupBy(*keys).agg(*sums))

    totals = run_concurrently(
        sales.sparkSession,
        *[partial(aggregate_level, keys) for keys, _ in _SHRINKAGE_LEVELS]
    )
    global_mean = F.lit(groups.metrics["mean"]).cast("double")

    features = _with_features(sales)
    estimated = features.withColumn("estimated_margin", global_mean)
    prior = F.col("estimated_margin")
    for (keys, prior_weight), lookup in zip(_SHRINKAGE_LEVELS, totals):
        smoothed_mean = (F.col("_sum") + prior_weight * prior) / (
            F.col("_rows") + prior_weight
        )
        estimated = (
            join_lookup(estimated, lookup, keys, "left", key_source=features)
            .withColumn(
                "estimated_margin", F.coalesce(finite_or_null(smoothed_mean), prior)
            )
            .drop("_sum", "_rows")
        )
    return estimated.select(*sales.columns, "estimated_margin")


def estimate_missing_margins(sales: DataFrame, test_from: date) -> DataFrame:
    """Estimate margins for sales without a finite one, and for a held-out evaluation ``split``.

    Sales with a margin loaded on or after ``test_from`` are ``test``; earlier ones are used for
    training.
    """
    split = F.when(finite_or_null("profit_margin").isNull(), "missing").when(
        F.col("loaded_at") >= start_of_day(test_from), "test"
    )
    sales_to_score = sales.withColumn("split", split).filter(F.col("split").isNotNull())
    return estimate_margins(
        sales.filter(F.col("loaded_at") < start_of_day(test_from)), sales_to_score
    )


def _with_features(sales: DataFrame) -> DataFrame:
    price_in_cents = F.rint(F.try_divide("total_amount", "quantity") * 100)
    product = F.when(is_non_empty("product_id"), F.col("product_id"))
    return sales.withColumns(
        {"_product": product, "_price": finite_or_null(price_in_cents)}
    )
