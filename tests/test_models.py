"""Model accuracy on held-out sales, plus data leakage and robustness checks."""

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.compare import (
    assert_rows_equal,
    collect_rows,
    fetch_sql_rows,
    collect_values,
)
from tests.frames import INF, NAN, at, make_sale, sales
from tillroll.models import queries
from tillroll.models.categories import (
    categorize_names,
    summarize_with_imputed_categories,
)
from tillroll.models.clusters import cluster_by_region
from tillroll.models.demand import forecast_demand
from tillroll.models.margins import estimate_missing_margins
from tillroll.sources.tables import read_sales

TEST_FROM = date(2024, 7, 1)
LATER = at("2024-07-01")


@pytest.fixture(params=["sf0.01", "sf0.1"])
def sample_dir(data_root, request):
    return str(data_root / request.param)


def root_mean_square(values):
    return math.sqrt(np.mean(np.square(values)))


def test_clusters_are_compact_and_products_are_assigned_to_nearest_centroid(
    spark, sample_dir
):
    sql = "SELECT product_id, region FROM retail_sales WHERE product_id > '' AND region > ''"
    counts = (
        pd.DataFrame(fetch_sql_rows(sql, sample_dir))
        .value_counts()
        .unstack(fill_value=0)
    )
    counts = counts[counts.sum(axis=1) >= 5]
    profiles = counts.div(counts.sum(axis=1), axis=0)

    clusters_pdf = (
        queries.product_region_clusters(spark, sample_dir)
        .toPandas()
        .set_index("product_id")
    )
    assert clusters_pdf.row_count.to_dict() == counts.sum(axis=1).to_dict()
    clusters_pdf = clusters_pdf.loc[profiles.index]
    centroids = profiles.groupby(clusters_pdf.cluster).mean()
    assert list(centroids.index) == list(range(6))
    distances = np.square(profiles.values[:, None] - centroids.values).sum(axis=2)
    assert np.allclose(
        clusters_pdf.distance,
        distances[np.arange(len(clusters_pdf)), clusters_pdf.cluster],
    )
    assert np.mean(distances.argmin(axis=1) == clusters_pdf.cluster) >= 0.98
    assert (
        clusters_pdf.distance.sum()
        <= 0.85 * np.square(profiles - profiles.mean()).values.sum()
    )


def test_clusters_are_independent_of_input_partitioning(spark, data_root):
    sales_df = read_sales(spark, str(data_root / "sf0.001"))
    assert_rows_equal(
        cluster_by_region(sales_df.repartition(5)),
        collect_rows(cluster_by_region(sales_df)),
    )


def test_fewer_products_than_clusters_yields_singleton_clusters(configure):
    configure({"spark.sql.pivotMaxValues": "1"})
    rows = [
        make_sale(),
        make_sale(product_id="P2", region="South"),
        make_sale(product_id="P3", region=""),
    ] * 5
    clusters_df = cluster_by_region(sales(*rows, make_sale(product_id="rare")))
    assert_rows_equal(clusters_df.drop("cluster"), [("P1", 5, 0.0), ("P2", 5, 0.0)])


def test_category_classifier_meets_accuracy_threshold_on_unseen_names(
    spark, sample_dir
):
    predictions_pdf = queries.category_from_name(spark, sample_dir).toPandas()
    train, test = (
        predictions_pdf[predictions_pdf.split == split] for split in ("train", "test")
    )
    assert set(predictions_pdf.predicted_category) <= set(train.known_category)
    assert (
        len(test) >= 100
        and np.mean(test.predicted_category == test.known_category) >= 0.7
    )


def test_category_classifier_is_fit_on_train_split_only(any_size):
    sales_df = sales(
        make_sale(product_name="Red Kite"),
        make_sale(product_name="Box Kite"),
        make_sale(product_name="Green Tea", category="Tea"),
        make_sale(product_name="Green Tea", loaded_at=LATER),
        make_sale(product_name="BLACK-TEA", category="Books", loaded_at=LATER),
        make_sale(product_name="???", category=""),
    )
    assert_rows_equal(
        categorize_names(sales_df, TEST_FROM),
        [
            ("Red Kite", "Toys", "train", "Toys"),
            ("Box Kite", "Toys", "train", "Toys"),
            ("Green Tea", "Tea", "train", "Tea"),
            ("BLACK-TEA", "Books", "test", "Tea"),
            ("???", None, "unlabelled", "Toys"),
        ],
    )


def test_missing_categories_are_imputed_from_product_name(any_size):
    labelled = [make_sale(), make_sale(product_name="Green Tea", category="Tea")]
    unlabelled = [
        make_sale(product_name=name, category="")
        for name in ("Kite", "Kite", "Black Tea", None)
    ]
    summary_df = summarize_with_imputed_categories(
        sales(*labelled, *unlabelled, make_sale(region=None))
    )
    assert_rows_equal(
        summary_df.select(
            "category", "region", "row_count", "placed_rows", "placed_sales"
        ),
        [
            ("Toys", "North", 3, 2, 20.0),
            ("Tea", "North", 2, 1, 10.0),
            (None, "North", 1, 1, 10.0),
            ("Toys", None, 1, 0, 0.0),
        ],
    )


def test_category_imputation_preserves_region_totals(spark, awkward_dir):
    sql = """
        SELECT region, count(*), sum(total_amount) FILTER (isfinite(total_amount))
        FROM retail_sales GROUP BY region
    """
    summary_df = queries.summary_with_placed_categories(spark, awkward_dir)
    region_totals_df = summary_df.groupBy("region").sum("row_count", "total_sales")
    assert_rows_equal(region_totals_df, fetch_sql_rows(sql, awkward_dir))


def test_predictions_are_null_without_training_data():
    sales_df = sales(make_sale(loaded_at=LATER))
    assert collect_values(
        categorize_names(sales_df, TEST_FROM), "predicted_category"
    ) == [None]
    assert collect_values(
        estimate_missing_margins(sales_df, TEST_FROM), "estimated_margin"
    ) == [None]


def test_margin_estimates_outperform_mean_baseline(spark, sample_dir):
    sql = """
        SELECT avg(profit_margin) FROM retail_sales
        WHERE isfinite(profit_margin) AND loaded_at < '2024-10-01'
    """
    [(mean,)] = fetch_sql_rows(sql, sample_dir)
    estimates_pdf = queries.missing_margin_estimate(spark, sample_dir).toPandas()
    assert np.isfinite(estimates_pdf.estimated_margin).all()
    test = estimates_pdf[estimates_pdf.split == "test"]
    rmse = root_mean_square(test.estimated_margin - test.profit_margin)
    assert rmse <= 0.75 * root_mean_square(mean - test.profit_margin)


def test_margin_estimates_are_finite_for_invalid_and_unseen_values_without_leakage(
    any_size,
):
    sales_df = sales(
        make_sale(),
        make_sale(profit_margin=900.0, loaded_at=LATER),
        make_sale(profit_margin=INF, quantity=0),
        make_sale(profit_margin=None, category=None, product_id=None, total_amount=NAN),
        make_sale(profit_margin=NAN, category="New", product_id="new", loaded_at=LATER),
    )
    estimates_df = estimate_missing_margins(sales_df, TEST_FROM).select(
        "split", "estimated_margin"
    )
    assert_rows_equal(estimates_df, [("test", 20.0), *[("missing", 20.0)] * 3])


def test_forecast_outperforms_seasonal_naive_baseline(spark, sample_dir):
    forecast_pdf = queries.region_demand_forecast(spark, sample_dir).toPandas()
    assert set(forecast_pdf.groupby("region", dropna=False).size()) == {28}
    rmse = root_mean_square(forecast_pdf.forecast_units - forecast_pdf.actual_units)
    assert rmse < root_mean_square(forecast_pdf.naive_units - forecast_pdf.actual_units)
    assert forecast_pdf.forecast_units.sum() == pytest.approx(
        forecast_pdf.actual_units.sum(), rel=0.2
    )


def test_forecast_captures_weekly_seasonality_and_ignores_outliers_and_future_data():
    weekday_units = [5, 5, 5, 5, 10, 40, 2]
    history = [
        make_sale(sold_at=LATER + timedelta(n), quantity=weekday_units[n % 7])
        for n in range(-56, 0)
    ]
    future = [
        make_sale(sold_at=LATER, quantity=9000),
        make_sale(sold_at=LATER, region="New"),
    ]
    refunds_only = make_sale(sold_at=LATER - timedelta(2), region=None, quantity=-1)
    outlier = make_sale(sold_at=LATER - timedelta(10), quantity=1_000_000)
    sales_df = sales(*history, *future, refunds_only, outlier)
    forecast_pdf = (
        forecast_demand(sales_df, date(2024, 1, 1), TEST_FROM, 7)
        .orderBy("sale_day")
        .toPandas()
    )
    north = forecast_pdf[forecast_pdf.region == "North"]
    others = forecast_pdf[forecast_pdf.region != "North"]
    assert list(north.forecast_units) == pytest.approx(weekday_units, rel=0.02)
    assert (list(north.naive_units), list(north.actual_units)) == (
        weekday_units,
        [9000] + [0] * 6,
    )
    assert (set(others.region), set(others.forecast_units)) == ({None}, {0})


def test_forecast_learns_seasonality_from_one_week_of_history():
    weekday_units = [5, 5, 5, 5, 10, 40, 2]
    sales_df = sales(
        *[
            make_sale(sold_at=LATER + timedelta(n), quantity=weekday_units[n])
            for n in range(-7, 0)
        ]
    )
    forecast_df = forecast_demand(sales_df, date(2024, 1, 1), TEST_FROM, 7).orderBy(
        "sale_day"
    )
    assert collect_values(forecast_df, "forecast_units") == pytest.approx(
        weekday_units, rel=0.05
    )


@pytest.mark.parametrize(
    ("query", "estimate"),
    [
        (queries.product_region_clusters, "distance"),
        (queries.missing_margin_estimate, "estimated_margin"),
        (queries.region_demand_forecast, "forecast_units"),
    ],
)
def test_estimates_are_finite_on_edge_case_data(spark, awkward_dir, query, estimate):
    estimates = collect_values(query(spark, awkward_dir), estimate)
    assert estimates and all(map(math.isfinite, estimates))
