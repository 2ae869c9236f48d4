"""Column expressions for numbers, dates, keys and CSV text."""

import csv
import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tests.compare import assert_rows_equal, collect_values
from tests.frames import INF, NAN, at, single_column_df, frame
from tillroll.functions import csv_text, dates, keys, numbers
from tillroll.functions.columns import create_literal_df, row_hash

# Synthetic valid and malformed numbers: (input string, expected amount, expected quantity).
NUMBER_PARSING_CASES = [
    ("7", 7.0, 7),
    (" 7.5\t", 7.5, 7),
    ("+7.50", 7.5, 7),
    ("-1.9", -1.9, -1),
    ("-.5", -0.5, 0),
    ("5.", 5.0, 5),
    ("1e3", 1000.0, None),
    ("9223372036854775807", 2.0**63, 2**63 - 1),
    ("9223372036854775808", 2.0**63, None),
    ("NaN", NAN, None),
    ("-inf", -INF, None),
    ("INFINITY", INF, None),
    *[
        (text, None, None)
        for text in ("", " ", ".", "-", "-NaN", "$7", "7,5", "(7)", "2 pcs")
    ],
    *[(text, None, None) for text in ("7d", "0x1p3", "７", " 7", None)],
]


def assert_expression_results(data_type, build_exprs, cases):
    """Check ``build_exprs`` against cases of the form ``(input, *expected_outputs)``."""
    input_df = single_column_df(data_type, [case[0] for case in cases])
    assert_rows_equal(input_df.select("x", *build_exprs(F.col("x"))), cases)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_strings_parse_to_number_or_null_in_either_ansi_mode(configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    assert_expression_results(
        "string",
        lambda x: [numbers.parse_double(x), numbers.parse_long(x)],
        NUMBER_PARSING_CASES,
    )


def test_doubles_are_cast_to_long_only_when_in_range():
    cases = [(1.9, 1), (-1.9, -1), (-(2.0**63), -(2**63)), (2.0**63, None), (NAN, None)]
    assert_expression_results(
        "double", lambda x: [numbers.as_long(x, DoubleType())], [*cases, (-INF, None)]
    )


def test_non_finite_values():
    cases = [(1.0, 1.0, 1.0), (NAN, None, None), (-INF, None, -INF), (None, None, None)]
    assert_expression_results(
        "double", lambda x: [numbers.finite_or_null(x), numbers.nan_to_null(x)], cases
    )


def test_round_to_cents_matches_decimal_rounding():
    rng = random.Random(1)
    amounts = [
        Decimal(rng.randint(-(10**n), 10**n)) / 1000
        for n in range(1, 15)
        for _ in range(80)
    ]
    rounded = collect_values(
        single_column_df("double", map(float, amounts)),
        numbers.round_to_cents(F.col("x")),
    )
    assert rounded == [
        float(amount.quantize(Decimal("0.01"), ROUND_HALF_UP)) for amount in amounts
    ]


def test_round_to_cents_ignores_floating_point_error_and_preserves_special_values():
    amounts_df = single_column_df(
        "double", [1.005 - 1e-12, -1.005 + 1e-12, -1e-9, INF, NAN, None]
    )
    rounded = collect_values(amounts_df, numbers.round_to_cents(F.col("x")))
    assert list(map(repr, rounded)) == ["1.01", "-1.01", "0.0", "inf", "nan", "None"]


def test_calendar_keys_apply_no_timezone_conversion():
    cases = [
        (at("2024-03-31T23:59:59"), date(2024, 3, 31), date(2024, 3, 1), 202403),
        (at("2024-01-01T00:00:00"), date(2024, 1, 1), date(2024, 1, 1), 202401),
        (None, None, None, 0),
    ]
    calendar_keys = [
        dates.to_day("x"),
        dates.month_start("x"),
        dates.month_partition_key("x"),
    ]
    assert_expression_results("timestamp_ntz", lambda _: calendar_keys, cases)


def test_in_period_includes_start_and_excludes_end():
    is_in_period = dates.in_period("x", date(2024, 1, 1), date(2024, 2, 1))
    cases = [(at("2024-01-01"), True), (at("2024-02-01"), False), (None, False)]
    assert_expression_results(
        "timestamp_ntz",
        lambda _: [is_in_period],
        [*cases, (at("2023-12-31T23:59:59.999999"), False)],
    )


def test_only_valid_iso_timestamps_are_parsed():
    invalid = [
        "2023-02-30T00:00:00",
        "2023-04-07",
        "2023-04-07T09:30:05Z",
        "epoch",
        "",
        None,
    ]
    cases = [
        ("2024-03-10T02:30:00", at("2024-03-10T02:30")),
        *[(text, None) for text in invalid],
    ]
    assert_expression_results("string", lambda x: [dates.parse_timestamp(x)], cases)


@pytest.mark.parametrize(
    ("data_type", "blanks", "filled", "as_text"),
    [
        ("string", [None, ""], " ", " "),
        ("int", [None, 0], -3, "-3"),
        ("double", [0.0, NAN, INF], 1.5, "1.5"),
        ("boolean", [None, False], True, "true"),
    ],
)
def test_blank_keys_of_any_type_get_the_default(data_type, blanks, filled, as_text):
    regions_df = single_column_df(data_type, [*blanks, filled]).toDF("region")
    actual = collect_values(
        regions_df, keys.key_or_default("region", regions_df.schema[0].dataType)
    )
    assert actual == ["UNKNOWN_REGION"] * len(blanks) + [as_text]


def test_normalize_key_standardizes_case_and_whitespace_but_preserves_accents():
    cases = [
        (" café \t bar ", "CAFÉ BAR"),
        ("Cafe", "CAFE"),
        ("straße", "STRASSE"),
        (" ", ""),
        (None, None),
    ]
    assert_expression_results("string", lambda x: [keys.normalize_key(x)], cases)


def test_quoting_and_fields_match_csv_module_on_all_short_lines():
    def parse_if_validly_quoted(line):
        fields = next(csv.reader([line]))
        quoting_variants = [
            ['"' + field.replace('"', '""') + '"']
            + ([] if set(field) & set('",') else [field])
            for field in fields
        ]
        return fields if line in map(",".join, product(*quoting_variants)) else None

    lines = ["".join(chars) for n in range(1, 7) for chars in product('a,"', repeat=n)]
    valid_cases = [
        (line, fields) for line in lines if (fields := parse_if_validly_quoted(line))
    ]
    x = F.col("x")
    valid_df = single_column_df("string", lines).filter(csv_text.has_valid_quoting(x))
    assert_rows_equal(
        valid_df.select(x, csv_text.field_count(x), csv_text.parse_header(x)),
        [(line, len(fields), fields) for line, fields in valid_cases],
    )


def test_very_long_csv_line_is_fully_validated():
    line = '"' + 'a""' * 50_000 + '",' + "b," * 50_000
    lines_df = single_column_df("string", [line, line + '"'])
    x = F.col("x")
    assert collect_values(lines_df, csv_text.has_valid_quoting(x)) == [True, False]
    assert collect_values(lines_df, csv_text.field_count(x))[0] == 50_002


def test_literal_df_preserves_arbitrary_strings(spark):
    texts = ["", 'a"b\\', "\U0001f6d2", "\n", "null"]
    assert (
        collect_values(create_literal_df(spark, zip(texts), "x string"), "x") == texts
    )


def test_row_hash_equality_matches_grouping_semantics():
    values = [None, 0.0, -0.0, 1.0, NAN, -NAN]
    df = frame("a double, b double", [(a, b) for a in values for b in values])
    hashes = collect_values(df, row_hash(["a", "b"], seed=0))
    assert len(set(hashes)) == df.distinct().count() == 16
