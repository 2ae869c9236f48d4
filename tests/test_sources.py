"""Tests for the CSV folder, catalog table and order table sources. All data is synthetic."""

import gzip
from datetime import date
from pathlib import Path

import pytest

from tests.compare import assert_rows_equal, collect_rows, collect_values
from tests.frames import (
    NAN,
    at,
    single_column_df,
    frame,
    get_physical_plan,
    make_sale,
    sales,
)
from tillroll.errors import (
    AmbiguousColumnError,
    MissingColumnError,
    NoReadableSourceError,
)
from tillroll.sinks.catalog_table import save_sales_table, create_scratch_database
from tillroll.sources import fallback
from tillroll.sources.csv_folder import read_csv_builtin, read_csv_text
from tillroll.sources.csv_types import (
    describe_columns,
    infer_types,
    with_inferred_types,
)
from tillroll.sources.fallback import Source, read_first_available, standard_sources
from tillroll.sources.mixed_csv import read_layouts, read_mixed_sales, skipped_files
from tillroll.sources.order_lines import (
    OrderTables,
    order_line_product_totals,
    order_line_sales,
)
from tillroll.sources.tables import read_period
from tillroll.sources.text_lines import read_lines


def test_read_csv_text_reads_recursively_and_preserves_raw_values(spark, land):
    folder = land(
        {
            "a/1 + 1%.csv": 'x,y\n" Café, ""bar"" ",07\n\n"",\nshort\n1,2,surplus\n',
            "b/c/2.csv": 'x,y\r\n"cut off,1\r\nnext,2',
            "header only.csv": "x,y\n",
        }
    )
    first_rows = [(' Café, "bar" ', "07"), (None, None), ("short", None), ("1", "2")]
    second_rows = [("cut off,1", None), ("next", "2")]
    assert_rows_equal(
        read_csv_text(spark, folder, with_path=True),
        [("a/1 + 1%.csv", *row) for row in first_rows]
        + [("b/c/2.csv", *row) for row in second_rows],
    )


@pytest.mark.parametrize("read", [read_csv_text, read_csv_builtin])
def test_csv_readers_skip_only_first_line_and_empty_lines(spark, configure, land, read):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "50",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    folder = land(
        {"long.csv": "x,y\n" * 40, "a.csv": "x,y\n   \n\n1,2\n", "b.csv": "x,y\n\t"}
    )
    assert_rows_equal(
        read(spark, folder),
        [("x", "y")] * 39 + [("   ", None), ("1", "2"), ("\t", None)],
    )


def test_logs_hidden_files_skipped_by_spark(spark, land, caplog):
    read_csv_text(spark, land({"a.csv": "x\n", "_SUCCESS": "", "may/_b.csv": "x\n1\n"}))
    assert "skipping 1 entries" in caplog.text and "may/_b.csv" in caplog.text


def test_rejects_mismatched_headers(spark, land):
    folder = land({"1.csv": "x,y\n1,2\n", "2.csv": "y,x\n2,1\n"})
    with pytest.raises(Exception, match="header does not conform"):
        read_csv_text(spark, folder).collect()


def test_rejects_duplicate_column_names(spark, land):
    with pytest.raises(AmbiguousColumnError):
        read_csv_text(spark, land({"1.csv": "category,amount,Amount\nToys,1,2\n"}))


def test_infer_types_picks_first_type_matching_all_values():
    columns = [
        (["+1", "-2147483648"], "int"),
        (["1", "2147483648"], "bigint"),
        (["1", "9" * 21], "double"),
        (["1.", "-.5e3"], "double"),
        (["2024-02-29", None], "date"),
        (["2024-02-29", "2024-03-10T02:30:00"], "timestamp_ntz"),
        (["TRUE", "false"], "boolean"),
        (["2024-02-29", "2023-02-29"], "string"),
        (["1", "7d"], "string"),
        (["1", " 2"], "string"),
        (["1", "３"], "string"),
        (["1", "NaN"], "string"),
        (["1", "true"], "string"),
        ([None, None], "string"),
    ]
    schema = ", ".join(f"`c.{index}` string" for index in range(len(columns)))
    raw_df = frame(schema, zip(*[values for values, _ in columns]))
    assert list(infer_types(raw_df).values()) == [dtype for _, dtype in columns]


def test_type_inference_considers_all_rows():
    typed_df = with_inferred_types(
        single_column_df("string", ["1"] * 5000 + [None, "0.5"])
    )
    assert sum(filter(None, collect_values(typed_df, "x"))) == 5000.5
    assert collect_rows(describe_columns(typed_df)) == [("x", 1, "double", 5001)]


def test_prefers_catalog_table_over_csv_folder(spark, land):
    sales(make_sale()).createOrReplaceTempView("preferred_sales")
    folder = land({"1.csv": "category\nBooks\n"})
    result = read_first_available(standard_sources(spark, "preferred_sales", folder))
    assert (result.source, result.failures) == ("catalog", {})
    assert collect_values(result.sales, "category") == ["Toys"]


def test_missing_table_falls_back_to_csv_and_reports_failure(spark, land):
    folder = land({"1.csv": "category,amount\nBooks,NaN\n"})
    result = read_first_available(standard_sources(spark, "absent_sales", folder))
    assert result.source == "csv_text" and "absent_sales" in result.failures["catalog"]
    assert collect_rows(result.sales.select("category", "total_amount")) == [
        ("Books", None)
    ]


def test_corrupt_table_falls_back_to_csv(spark, land, output):
    table = f"{create_scratch_database(spark)}.sales"
    sales(make_sale()).write.saveAsTable(table, path=output)
    for path in Path(output).glob("*.parquet"):
        path.write_text("made unreadable for the test")
    result = read_first_available(
        standard_sources(spark, table, land({"1.csv": "category\nTea\n"}))
    )
    assert (result.source, list(result.failures)) == ("csv_text", ["catalog"])


def test_falls_back_to_typed_reader_when_text_reader_fails(spark, land, monkeypatch):
    def failing_reader(*_):
        raise OSError("out of order")

    monkeypatch.setattr(fallback, "read_csv_text", failing_reader)
    folder = land({"1.csv": "category,qty\nTea,1e1\n"})
    result = read_first_available(standard_sources(spark, None, folder))
    assert (result.source, result.failures) == (
        "csv_typed",
        {"csv_text": "out of order"},
    )
    assert result.schema.simpleString() == "struct<category:string,qty:double>"
    assert collect_values(result.sales, "quantity") == [10]


def test_error_lists_all_failures_when_no_source_is_readable(spark, tmp_path):
    with pytest.raises(NoReadableSourceError, match="catalog.*csv_text.*csv_typed"):
        read_first_available(
            standard_sources(spark, "absent_sales", str(tmp_path / "absent"))
        )


def test_fallback_does_not_mask_schema_error_in_primary_source():
    sources = [
        Source("main", lambda: single_column_df("int", [1])),
        Source("spare", lambda: sales(make_sale())),
    ]
    with pytest.raises(MissingColumnError):
        read_first_available(sources)


def test_read_mixed_sales_parses_each_file_with_its_own_header(spark, any_size, land):
    folder = land(
        {
            "aliases.csv": "Qty,amount,sale_total,margin,PROFIT,category\n1.9,1,50,2,5,Toys\n",
            "bare.csv": "\ufeffcategory\nBooks\n  \n",
            "deep/_hidden.csv": "category\nTea\n",
            "blank.csv": '"sale_region",category,sale_amount,amount\n,Tea,,9\n',
            "nameless.csv": "region,amount\nNorth,1\n",
            "twice.csv": "category,amount,Amount\nToys,1,2\n",
        }
    )
    Path(folder, "packed.csv.gz").write_bytes(
        gzip.compress(b"amount,category\n4,Pets\n")
    )
    layouts = read_layouts(spark, folder)
    assert_rows_equal(
        read_mixed_sales([folder], layouts).drop("product_id", "product_name"),
        [
            ("aliases.csv", "UNKNOWN", "Toys", 50.0, 1, 10.0),
            ("bare.csv", "UNKNOWN", "Books", 0.0, 1, 0.0),
            ("bare.csv", "UNKNOWN", "  ", 0.0, 1, 0.0),
            ("blank.csv", None, "Tea", None, 1, 0.0),
            ("packed.csv.gz", "UNKNOWN", "Pets", 4.0, 1, 0.0),
        ],
    )
    skipped = [("nameless.csv", "missing_category"), ("twice.csv", "ambiguous")]
    assert_rows_equal(
        skipped_files(layouts), [*skipped, ("deep/_hidden.csv", "hidden_name")]
    )


def test_line_numbers_are_continuous_across_file_splits(spark, configure, land):
    configure({"spark.sql.files.maxPartitionBytes": "300"})
    files = {
        "long.csv": [f"line {n}" if n % 7 else "" for n in range(200)],
        "b/short.csv": ["x"],
    }
    folder = land({name: "\n".join(lines) + "\n" for name, lines in files.items()})
    expected = [
        (name, *line) for name, lines in files.items() for line in enumerate(lines, 1)
    ]
    assert_rows_equal(read_lines(spark, folder), expected)


def test_read_period_prunes_month_partitions(spark, tmp_path):
    table = f"{create_scratch_database(spark)}.sales"
    timestamps = [
        None,
        *map(at, ["2024-01-31", "2024-02-14", "2024-02-15", "2024-03-01"]),
    ]
    save_sales_table(
        sales(*[make_sale(sold_at=ts) for ts in timestamps]), table, str(tmp_path)
    )
    for path in tmp_path.rglob("*.parquet"):
        if "2024-02" not in path.parent.name:
            path.write_text("made unreadable for the test")

    period_df = read_period(spark, table, date(2024, 2, 15), date(2024, 3, 1))
    assert collect_values(period_df, "sold_at") == [at("2024-02-15")]
    assert "PartitionFilters" in get_physical_plan(period_df)


def test_drops_order_lines_with_unmatched_join_keys(any_size):
    matched_lines = [(1, 1, 2.9, 40.0, 0.5)] * 2 + [(1, 1, NAN, None, 0.0)]
    unmatched_lines = [
        (*keys, 1.0, 1.0, 0.0) for keys in [(1, 9), (1, None), (2, 1), (3, 1)]
    ]
    tables = OrderTables(
        frame(
            "l_orderkey long, l_partkey long, l_quantity double, l_extendedprice double,"
            " l_discount double",
            matched_lines + unmatched_lines,
        ),
        frame("o_orderkey long, o_custkey long", [(1, 1), (2, None), (3, 2)]),
        frame("c_custkey long, c_nationkey int", [(1, 1), (2, 9)]),
        frame("n_nationkey int, n_regionkey int", [(1, 1)]),
        frame("r_regionkey int, r_name string", [(1, "North")]),
        frame(
            "p_partkey long, p_name string, p_type string, p_retailprice double",
            [(1, None, "Toys", 5.0)],
        ),
    )
    columns = ("region", "category", "total_amount", "quantity", "profit_margin")
    assert_rows_equal(
        order_line_sales(tables).select(*columns),
        [("North", "Toys", 20.0, 2, 27.5)] * 2 + [("North", "Toys", None, None, None)],
    )
    assert_rows_equal(
        order_line_product_totals(tables), [("North", "1", None, 4, 40.0)]
    )
