"""Landing folder validation, load rollback and month-end close. All files are synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_all_match_sql, assert_rows_equal, collect_values
from tests.frames import (
    NAN,
    at,
    get_physical_plan,
    count_shuffled_rows,
    make_sale,
    sales,
    get_plan_operators,
)
from tests.small_run import stored
from tillroll.cli import main
from tillroll.errors import RecordCountMismatchError
from tillroll.operators.items import SUMMARY_KEYS
from tillroll.plans import month_close, vetted_landing
from tillroll.plans.month_close import close_months
from tillroll.plans.queries import month_close_job
from tillroll.plans.rollback import ReversibleSales
from tillroll.quality.files import judge_records
from tillroll.sinks.keyed_store import TableStore

MAY, JUNE, JULY = (at(f"2024-{month:02d}-10") for month in (5, 6, 7))
JUNE_DATE_RANGE = date(2024, 6, 1), date(2024, 7, 1)

DELIVERY_CSV = 'sale_id,category,amount\n1,Tea,5\n1,Tea,5\n,Tea,1\n,Tea,1\n2,"Tea,7\n3,Tea\n\n4,,20\n'


def test_every_landing_record_is_published_or_quarantined(
    spark, land, tmp_path, output, capsys
):
    files = {
        "a.csv": DELIVERY_CSV,
        "again.csv": DELIVERY_CSV,
        "cut.csv": DELIVERY_CSV[:-2],
    }
    folder = land({**files, "other.csv": "category,sale_id,amount\nTea,9,9\n"})
    path_args = ["--output-root", output, "--records", str(tmp_path / "records")]
    assert main(["publish-vetted", "--csv-folder", folder, *path_args]) == 0
    counts = ["malformed: 3", "published: 4", "redelivered: 14", "repeated: 1"]
    assert capsys.readouterr().out.splitlines() == counts
    published_df = stored(spark, output, "summary_store").select(
        "category", "total_sales"
    )
    assert_rows_equal(published_df, [("Tea", 7), ("UNKNOWN_CATEGORY", 20)])
    duplicates_df = spark.read.parquet(str(tmp_path / "records" / "outcome=repeated"))
    assert_rows_equal(duplicates_df, [("a.csv", 3, "1,Tea,5")])


def test_record_count_mismatch_aborts_publish(
    spark, land, tmp_path, output, monkeypatch
):
    def validate_and_drop_record(*args):
        return judge_records(*args).filter("line_no <> 2")

    monkeypatch.setattr(vetted_landing, "judge_records", validate_and_drop_record)
    store = TableStore(spark, str(tmp_path / "store"), SUMMARY_KEYS)
    with pytest.raises(RecordCountMismatchError):
        vetted_landing.publish_vetted(
            spark, land({"a.csv": DELIVERY_CSV}), store, output
        )
    assert not (tmp_path / "store").exists()


def test_rollback_deletes_or_restores_sales_when_retried_after_failure(
    spark, tmp_path, output, monkeypatch
):
    store = TableStore(spark, str(tmp_path / "store"), SUMMARY_KEYS)
    history = ReversibleSales(spark, output, store)
    history.load(
        sales(
            make_sale(loaded_at=MAY),
            make_sale(loaded_at=JUNE, total_amount=NAN),
            make_sale(sale_id=2, loaded_at=JUNE),
            make_sale(sale_id=2, loaded_at=JULY, total_amount=5.0),
            make_sale(sale_id=None, loaded_at=JUNE, category="Tea"),
        )
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(TableStore, "replace_keys", lambda *_: 1 / 0)
        history.withdraw(*JUNE_DATE_RANGE)
    assert_rows_equal(
        store.read().select("category", "total_sales"), [("Toys", None), ("Tea", 10)]
    )

    for _ in range(2):
        assert (
            collect_values(history.withdraw(*JUNE_DATE_RANGE).withdrawn, "loaded_at")
            == [JUNE] * 3
        )
        assert_rows_equal(
            history.read().select("sale_id", "loaded_at"), [(1, MAY), (2, JULY)]
        )
        assert_rows_equal(
            store.read().select("category", "total_sales"), [("Toys", 15)]
        )


def test_rolled_back_version_is_never_restored(spark, tmp_path, output, capsys):
    folder = str(tmp_path / "deliveries")
    sales(make_sale(loaded_at=JUNE), make_sale(loaded_at=JULY)).write.parquet(folder)
    assert (
        main(["load-history", "--parquet-folder", folder, "--output-root", output]) == 0
    )
    for period in (["2024-07-01", "2024-08-01"], ["2024-06-10", "2024-06-11"]):
        assert main(["withdraw-loads", *period, "--output-root", output]) == 0
    assert (
        capsys.readouterr().out
        == "withdrawn: 1\nrestored: 1\nwithdrawn: 1\nrestored: 0\n"
    )
    assert stored(spark, output, "summary_store").isEmpty()


def test_post_close_changes_are_classified_as_late_sales_or_corrections(spark, output):
    before_close = at("2024-04-03T23:59:59.999999")
    at_close = at("2024-04-04")
    deliveries_df = sales(
        make_sale(),
        make_sale(loaded_at=before_close, total_amount=12.0),
        make_sale(loaded_at=MAY, total_amount=11.0),
        make_sale(sale_id=2, loaded_at=at_close, total_amount=100.0),
        make_sale(sale_id=3),
        make_sale(sale_id=3, loaded_at=MAY, region="South"),
        make_sale(sale_id=None, total_amount=NAN),
    )
    assert_rows_equal(
        close_months(spark, deliveries_df, output).drop("sale_month", "category"),
        [
            ("North", 3, 3, 22.0, 100.0, -11.0, 111.0),
            ("South", 0, 1, 0.0, 0.0, 10.0, 10.0),
        ],
    )


def test_monthly_totals_update_until_close_then_freeze(spark, tmp_path, output):
    folder = str(tmp_path / "deliveries")
    closed_sales = []
    for run, overrides in enumerate([{}, {}, {"loaded_at": MAY}, {}]):
        sales(make_sale(sale_id=run, **overrides)).write.mode("append").parquet(folder)
        path_args = [
            "--parquet-folder",
            folder,
            "--target",
            output,
            "--output",
            f"{tmp_path}/{run}",
        ]
        assert main(["close-months", *path_args]) == 0
        closed_sales += collect_values(
            spark.read.parquet(f"{tmp_path}/{run}"), "closed_sales"
        )
    assert closed_sales == [10.0, 20.0, 20.0, 20.0]


def test_month_close_shuffles_deliveries_once_and_prunes_product_columns(spark, output):
    sales(make_sale(), make_sale(loaded_at=MAY), make_sale(sale_id=None)).write.parquet(
        output
    )
    totals_df = month_close._compute_close_totals(
        spark.read.parquet(output), month_close.CLOSING_DELAY
    )
    # The second shuffle aggregates the totals.
    assert get_plan_operators(totals_df).count("Exchange") == 2
    assert "product_name" not in get_physical_plan(
        totals_df
    ) and "product_id" not in get_physical_plan(totals_df)


def test_month_close_deduplicates_sales_but_counts_all_null_id_rows(
    spark, any_size, output
):
    null_row = dict.fromkeys(make_sale()) | {"loaded_at": MAY}
    deliveries_df = sales(
        *[
            make_sale(),
            make_sale(product_id=None, product_name=""),
            make_sale(sale_id=None),
        ]
        * 2,
        make_sale(sale_id=None, loaded_at=MAY, total_amount=1.0),
        make_sale(sale_id=2, profit_margin=None, region="South"),
        make_sale(sale_id=2, profit_margin=NAN, region=None),
        make_sale(sale_id=3, region=""),
        null_row | {"sale_id": 3},
        null_row,
    )
    assert_rows_equal(
        close_months(spark, deliveries_df, output).drop("sale_month", "category"),
        [
            ("North", 3, 4, 30.0, 1.0, 0.0, 31.0),
            (None, 1, 1, 10.0, 0.0, 0.0, 10.0),
            ("", 1, 0, 10.0, 0.0, -10.0, 0.0),
        ],
    )


@pytest.mark.parametrize("hot_id", [0, None])
def test_month_close_avoids_shuffling_hot_key_rows(spark, configure, tmp_path, hot_id):
    configure({"spark.sql.adaptive.enabled": "false"})
    row_id = F.col("id")
    overrides = {
        "sale_id": F.when(row_id % 2 == 0, F.lit(hot_id)).otherwise(row_id),
        "loaded_at": F.timestamp_add("DAY", row_id % 90, "loaded_at"),
        "total_amount": row_id / 4,
    }
    deliveries_df = (
        spark.range(20_000)
        .crossJoin(sales(make_sale()))
        .withColumns(overrides)
        .drop("id")
    )
    deliveries_df.write.parquet(table_path := str(tmp_path / "retail_sales.parquet"))
    assert_all_match_sql(spark, [month_close_job], str(tmp_path))
    totals_df = month_close._compute_close_totals(
        spark.read.parquet(table_path), month_close.CLOSING_DELAY
    )
    assert count_shuffled_rows(totals_df) < 11_000
