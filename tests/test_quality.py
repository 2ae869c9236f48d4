"""Tests for data quality checks, using synthetic, deliberately corrupted files and numbers."""

import random
from datetime import date, timedelta
from statistics import median

import pytest

from tests.compare import assert_rows_equal, collect_values
from tests.frames import INF, NAN, at, frame, make_sale, sales
from tillroll.quality.arrivals import check_daily_volumes, summarize_load_delays
from tillroll.quality.coverage import audit_coverage
from tillroll.quality.files import quarantine_records, resolve_headers
from tillroll.quality.numbers import quarantine_numbers
from tillroll.quality.outliers import find_price_outliers
from tillroll.quality.profile import profile_columns
from tillroll.quality.redeliveries import find_truncated_files, find_redeliveries
from tillroll.quality.repeats import gross_and_net_totals
from tillroll.quality.uploads import check_uploads


def make_lines_df(files, step=1):
    rows = [
        (path, position * step, line)
        for path, lines in files.items()
        for position, line in enumerate(lines, start=1)
    ]
    return frame("file_path string, line_no bigint, line_text string", reversed(rows))


def test_headers_resolve_by_alias_priority_and_preserve_spelling(any_size):
    files = {
        "ok": ['amount,"Sale_Total",CATEGORY, region,margin,profit', "category,qty"],
        "twice": ["amount,Amount"],
        "accented": ["category,Région,RÉGION"],
        "padded": ["category "],
        "blank": ["", "category"],
    }
    unresolved = [None] * 6
    assert_rows_equal(
        resolve_headers(make_lines_df(files, step=3)),
        [
            ("ok", "ok", "Sale_Total", None, "profit", None, None, None),
            ("twice", "ambiguous", *unresolved),
            ("accented", "ambiguous", *unresolved),
            ("padded", "missing_category", *unresolved),
            ("blank", "missing_category", *unresolved),
        ],
    )


def test_every_record_is_either_accepted_or_quarantined(spark, any_size, tmp_path):
    records = ['"a,""b""",1', ",", "", '"cut,1', 'a"b,1,2', "a", "a", "a,1,"]
    lines_df = make_lines_df(
        {"good": ["category,qty", *records], "bad": ["qty", '"cut']}
    )
    quarantined_df = quarantine_records(lines_df, str(tmp_path / "out"))
    assert_rows_equal(
        quarantined_df.select("file_path", "line_no", "reason"),
        [
            ("good", 5, "bad_quoting"),
            ("good", 6, "bad_quoting"),
            ("good", 7, "too_few_fields"),
            ("good", 8, "too_few_fields"),
            ("good", 9, "too_many_fields"),
            ("bad", 2, "bad_header"),
        ],
    )
    accepted_df = spark.read.parquet(str(tmp_path / "out" / "verdict=accepted"))
    assert sorted(collect_values(accepted_df, "line_text")) == records[:2]


def test_duplicate_files_require_identical_lines_in_same_order(any_size):
    content = ["h", "x", "x", "y"]
    files = {
        "b": content,
        "cut": content[:3],
        "mixed": ["h", "x", "y", "x"],
        "case": list("hXXy"),
    }
    lines_df = make_lines_df(files).union(make_lines_df({"a": content}, step=10))
    assert_rows_equal(
        find_redeliveries(lines_df),
        [
            ("a", 4, "a", 2, False),
            ("b", 4, "a", 2, True),
            ("cut", 3, "cut", 1, False),
            ("mixed", 4, "mixed", 1, False),
            ("case", 4, "case", 1, False),
        ],
    )


@pytest.mark.parametrize("step", [1, 3])
def test_truncated_file_detection_matches_brute_force(any_size, step):
    rng = random.Random(1)
    files = {
        f"{n:02d}": ["h", *rng.choices(["x", "xy", "y", ""], k=n % 7)]
        for n in range(60)
    }
    texts = {path: "\n".join(lines) for path, lines in files.items()}
    expected = []
    for path, text in texts.items():
        longer_paths = [
            other_path
            for other_path, other_text in texts.items()
            if other_text[:-1].startswith(text)
        ]
        if longer_paths and any(files[path][1:]):
            expected.append((path, len(files[path]), min(longer_paths)))
    assert_rows_equal(find_truncated_files(make_lines_df(files, step)), expected)


def test_detects_truncation_with_line_number_gaps_or_partial_lines():
    complete_df = make_lines_df(
        {"whole": ["h", "one", "two", "three"], "other": ["h", "one", "too"]}
    )
    truncated_df = make_lines_df(
        {"gaps": ["h", "one", "two"], "early": ["h", "on"]}, step=5
    )
    expected = [("gaps", 3, "late"), ("early", 2, "gaps"), ("late", 4, "whole")]
    partial_last_line_df = make_lines_df({"late": ["h", "one", "two", "th"]})
    assert_rows_equal(
        find_truncated_files(
            complete_df.union(truncated_df).union(partial_last_line_df)
        ),
        expected,
    )


def test_rows_with_invalid_numbers_are_quarantined_unchanged(spark, tmp_path):
    valid_rows = [
        ("1", "\t7.5e0 ", "2.0"),
        ("2", "", None),
        ("3", ".5", "-9223372036854775808"),
    ]
    invalid_rows = [
        ("4", "-nan", "1e3"),
        ("5", "1e999", "9223372036854775808"),
        ("6", "7d", " 1.90"),
    ]
    feed_df = frame(
        "sale_id string, amount string, qty string", valid_rows + invalid_rows
    )
    errors_df = quarantine_numbers(
        feed_df.selectExpr("*", "'' AS category"), str(tmp_path), ["sale_id"]
    )
    assert_rows_equal(
        errors_df,
        [
            ("4", "amount", "-nan", "not_finite"),
            ("4", "qty", "1e3", "not_a_number"),
            ("5", "amount", "1e999", "out_of_range"),
            ("5", "qty", "9223372036854775808", "out_of_range"),
            ("6", "amount", "7d", "not_a_number"),
            ("6", "qty", " 1.90", "fraction_lost"),
        ],
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "quarantine")).drop("category"), invalid_rows
    )
    typed_df = spark.read.parquet(str(tmp_path / "typed")).select(
        "total_amount", "quantity"
    )
    assert_rows_equal(typed_df, [(7.5, 2), (None, None), (0.5, -(2**63))])


def test_profile_distinguishes_values_for_each_data_type():
    dst_gap = at("2024-03-10T02:30")
    df = frame(
        "`a.b` string, real double, time timestamp_ntz, tags map<string,int>, none string",
        [
            ("  ", 0.0, dst_gap, {"a": 1}, None),
            ("\N{NO-BREAK SPACE}", -0.0, dst_gap + timedelta(hours=1), {}, None),
            ("🛒🛒🛒", NAN, dst_gap + timedelta(microseconds=1), {"a": 1}, None),
            ("", NAN, dst_gap, None, None),
            (None, -INF, None, None, None),
        ],
    )
    assert_rows_equal(
        profile_columns(df),
        [
            ("a.b", 5, 1, 4, 2, 3, None),
            ("real", 5, 0, 3, None, None, 3),
            ("time", 5, 1, 3, None, None, None),
            ("tags", 5, 2, 2, None, None, None),
            ("none", 5, 5, 0, 0, None, None),
        ],
    )


def test_non_finite_amount_invalidates_only_its_group_total():
    sales_df = sales(
        make_sale(category=None, total_amount=NAN),
        make_sale(total_amount=None),
        make_sale(total_amount=INF),
        make_sale(),
        make_sale(category=""),
    )
    assert_rows_equal(
        audit_coverage(sales_df).select("outcome", "row_count", "total_sales"),
        [
            ("null_key", 1, None),
            ("no_amount", 1, None),
            ("non_finite", 1, None),
            ("spoiled_total", 1, 10.0),
            ("reported", 1, 10.0),
        ],
    )


def test_duplicates_inflate_only_gross_totals():
    duplicate_rows = [
        make_sale(profit_margin=NAN),
        make_sale(profit_margin=NAN, loaded_at=at("2025-01-01")),
    ]
    other_rows = [
        make_sale(quantity=2),
        make_sale(sale_id=None),
        make_sale(sale_id=None),
    ]
    totals_df = gross_and_net_totals(sales(*duplicate_rows, *other_rows))
    assert_rows_equal(totals_df, [("Toys", "North", 5, 50.0, 6, 4, 40.0, 5)])


def test_price_outliers_match_per_product_median_reference(any_size):
    rng = random.Random(1)
    base_prices = [0.1, 9, 10, 11, 12, 900]
    prices = {
        f"P{size}": [rng.choice(base_prices) * rng.uniform(1, 2) for _ in range(size)]
        for size in (4, 5, 6, 7, 30, 301)
    }
    prices["border"] = [1.0, 10.0, 10.0, 10.0, 100.0]
    rows = [
        make_sale(product_id=product_id, quantity=2, total_amount=2 * price)
        for product_id in prices
        for price in prices[product_id]
    ]
    ignored_rows = [
        make_sale(product_id="P5", quantity=0),
        make_sale(product_id="P5", total_amount=NAN),
    ]
    expected = [
        (product_id, price, median(unit_prices), len(unit_prices))
        for product_id, unit_prices in prices.items()
        for price in unit_prices
        if len(unit_prices) >= 5
        and not median(unit_prices) / 10 <= price <= median(unit_prices) * 10
    ]
    outliers_df = find_price_outliers(sales(*rows, *ignored_rows))
    assert_rows_equal(
        outliers_df.select("product_id", "unit_price", "median_price", "product_rows"),
        expected,
    )


def test_load_delay_is_assigned_to_first_matching_bucket():
    loaded_at = make_sale()["loaded_at"]
    sale_times = [
        None,
        *[loaded_at - timedelta(hours=hours) for hours in (-1, 0, 24, 25, 721)],
    ]
    delays_df = summarize_load_delays(
        sales(*[make_sale(sold_at=sold_at) for sold_at in sale_times])
    )
    assert dict(delays_df.select("delay", "row_count").collect()) == {
        "no_sale_time": 1,
        "clock_ahead": 1,
        "within_a_day": 2,
        "within_three_days": 1,
        "later": 1,
    }


def test_volume_check_flags_missing_and_duplicated_deliveries():
    rows_per_week = {
        "lost": [40] * 4,
        "doubled": [40] * 4 + [80],
        "steady": [40] * 4 + [45],
    }
    rows = [
        make_sale(region=region, sold_at=at("2024-03-01") + timedelta(weeks=week))
        for region, counts in rows_per_week.items()
        for week, count in enumerate(counts)
        for _ in range(count)
    ]
    volumes_df = check_daily_volumes(sales(*rows))
    assert_rows_equal(
        volumes_df.filter(volumes_df.sale_day == date(2024, 3, 29)).drop("sale_day"),
        [
            ("lost", 0, 40.0, "low"),
            ("doubled", 80, 40.0, "high"),
            ("steady", 45, 40.0, "usual"),
        ],
    )


def test_steady_feed_has_no_volume_alerts_despite_clock_resets():
    sale_times = [at("2024-03-01") + timedelta(days=day) for day in range(35)]
    rows = [
        make_sale(sold_at=sold_at, loaded_at=sold_at) for sold_at in sale_times
    ] * 60
    volumes_df = check_daily_volumes(
        sales(*rows, *[make_sale(sold_at=at("2000-01-01"))] * 20)
    )
    assert (
        collect_values(volumes_df.orderBy("sale_day"), "status")
        == ["no_history"] * 7 + ["usual"] * 28
    )


def test_upload_check_flags_anomalies_but_not_weekly_or_permanent_closures():
    first_day = at("2024-03-04T21:00")
    uploads = {
        day: range(day * 100, day * 100 + 50) for day in range(42) if day % 7 != 6
    }
    uploads |= {1: [], 9: uploads[9][:5], 17: [*uploads[17]] * 2}
    uploads |= {25: [], 26: [*uploads[25], *uploads[26]]}
    rows = [
        (sale_id, first_day + timedelta(day), "North")
        for day, ids in uploads.items()
        for sale_id in ids
    ]
    rows.append((None, first_day + timedelta(90), "South"))
    statuses_df = check_uploads(
        frame("sale_id long, loaded_at timestamp_ntz, region string", rows)
    )
    anomalies = {
        1: "lost",
        9: "partial",
        17: "sent_again",
        25: "late",
        26: "catching_up",
    }
    assert_rows_equal(
        statuses_df.filter("status <> 'usual'").select("upload_day", "status"),
        [
            (first_day.date() + timedelta(day), status)
            for day, status in anomalies.items()
        ],
    )
