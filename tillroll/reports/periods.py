"""Sales over time: growth, trailing totals, the revenue bridge between years and product trends.

Sales are aggregated by day or month first, so window functions run over calendar periods rather
than individual sales.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import to_day, in_period, month_index, month_start
from tillroll.functions.keys import is_non_empty
from tillroll.functions.numbers import is_finite, safe_divide
from tillroll.operators.normalize import nullify_non_finite
from tillroll.operators.summaries import (
    CELL_KEYS,
    MEASURES,
    aggregate_sales,
    with_mean_margin,
)

# Growth ratios are null when the base is less than half a cent.
MIN_GROWTH_BASE = 0.005


def monthly_growth(sales: DataFrame) -> DataFrame:
    """Summarize sales by month and compare with exactly one and twelve months earlier."""
    dated_sales = nullify_non_finite(sales.filter(F.col("sold_at").isNotNull()))
    monthly = with_mean_margin(
        aggregate_sales(
            dated_sales, [month_start("sold_at").alias("sale_month"), *CELL_KEYS]
        )
    )
    month_window = Window.partitionBy(*CELL_KEYS).orderBy(month_index("sale_month"))

    def lag_sales(months_back: int) -> Column:
        return F.max("total_sales").over(
            month_window.rangeBetween(-months_back, -months_back)
        )

    def growth_ratio(base_col: str) -> Column:
        return F.when(
            F.col(base_col) >= MIN_GROWTH_BASE, F.col("total_sales") / F.col(base_col)
        )

    return monthly.select(
        "sale_month",
        *CELL_KEYS,
        *MEASURES,
        lag_sales(1).alias("prior_month_sales"),
        lag_sales(12).alias("prior_year_sales"),
    ).withColumns(
        {
            "month_ratio": growth_ratio("prior_month_sales"),
            "year_ratio": growth_ratio("prior_year_sales"),
        }
    )


def trailing_totals(sales: DataFrame) -> DataFrame:
    """Return daily sales per region with trailing 7-day, 28-day and year-to-date totals."""
    daily = (
        sales.filter(F.col("sold_at").isNotNull() & is_finite("total_amount"))
        .groupBy("region", to_day("sold_at").alias("sale_day"))
        .agg(F.sum("total_amount").alias("day_sales"))
    )
    day_window = Window.partitionBy("region").orderBy(F.unix_date("sale_day"))
    ytd_window = Window.partitionBy("region", F.year("sale_day")).orderBy("sale_day")
    return daily.select(
        "*",
        F.sum("day_sales").over(day_window.rangeBetween(-6, 0)).alias("sales_7d"),
        F.sum("day_sales").over(day_window.rangeBetween(-27, 0)).alias("sales_28d"),
        F.sum("day_sales").over(ytd_window).alias("sales_ytd"),
    )


def revenue_bridge(sales: DataFrame, base_year: int, current_year: int) -> DataFrame:
    """Decompose the sales change between two years per category and region, excluding refunds.

    ``base_sales + volume_effect + price_effect + new_sales - lost_sales = current_sales``. The
    two effects cover products sold in both years, with volume valued at the base year's price.
    """
    amount = F.col("total_amount")
    quantity = F.col("quantity")
    in_base = _sold_in_years(base_year, base_year)
    in_current = _sold_in_years(current_year, current_year)
    product_totals = (
        sales.filter(
            (in_base | in_current) & (quantity > 0) & (amount > 0) & is_finite(amount)
        )
        .groupBy(*CELL_KEYS, "product_id")
        .agg(
            F.sum(F.when(in_base, amount)).alias("base"),
            F.sum(F.when(in_current, amount)).alias("current"),
            F.sum(F.when(in_base, quantity)).alias("base_units"),
            F.sum(F.when(in_current, quantity)).alias("current_units"),
        )
    )
    # A year without sales sums to null, so the effects are null unless the product sold in both.
    base, current = F.col("base"), F.col("current")
    volume_effect = (
        (F.col("current_units") - F.col("base_units")) * base / F.col("base_units")
    )
    components = {
        "base_sales": base,
        "current_sales": current,
        "volume_effect": volume_effect,
        "price_effect": current - base - volume_effect,
        "new_sales": F.when(base.isNull(), current),
        "lost_sales": F.when(current.isNull(), base),
    }
    sums = [
        F.coalesce(F.sum(expr), F.lit(0.0)).alias(name)
        for name, expr in components.items()
    ]
    return product_totals.groupBy(*CELL_KEYS).agg(*sums)


def product_trends(sales: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Fit a least-squares line to each product's monthly units, from January of ``first_year``.

    Months without sales count as zero. They add nothing to any sum, so they need no rows. The
    sums are exact so that a constant series can be detected and given a null ``r_squared``.
    """
    n = (last_year - first_year + 1) * 12
    is_valid = _sold_in_years(first_year, last_year) & F.col("quantity").isNotNull()
    monthly_units = (
        sales.filter(is_valid & is_non_empty("product_id"))
        .groupBy("product_id", (month_index("sold_at") - first_year * 12).alias("x"))
        .agg(F.sum("quantity").alias("y"))
    )
    y = F.col("y").cast("decimal(19,0)")
    sums = monthly_units.groupBy("product_id").agg(
        F.sum("y").alias("units_sold"),
        F.count("*").cast("int").alias("active_months"),
        F.sum(y * F.col("x")).alias("sum_xy"),
        F.sum(y * y).alias("sum_yy"),
    )

    # The variances and the covariance are scaled by n squared.
    sum_x = sum(range(n))
    sum_y = F.col("units_sold").cast("decimal(19,0)")
    scaled_var_x = n * sum(x * x for x in range(n)) - sum_x**2
    scaled_var_y = (n * F.col("sum_yy") - sum_y * sum_y).cast("double")
    scaled_cov_xy = (n * F.col("sum_xy") - sum_x * sum_y).cast("double")
    slope = scaled_cov_xy / scaled_var_x
    return sums.select(
        "product_id",
        "units_sold",
        "active_months",
        slope.alias("slope"),
        ((F.col("units_sold") - slope * sum_x) / n).alias("intercept"),
        safe_divide(slope * scaled_cov_xy, scaled_var_y).alias("r_squared"),
    )


def _sold_in_years(first_year: int, last_year: int) -> Column:
    return in_period("sold_at", date(first_year, 1, 1), date(last_year + 1, 1, 1))
