"""Edge-case datasets for query tests. All rows are synthetic and deliberately dirty."""

import csv
import io
import random
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.frames import INF, NAN, at

_FEED_ROW_COUNTS = {
    "retail_sales": 1500,
    "till_sales": 400,
    "partner_sales": 300,
    "kiosk_sales": 60,
    "text_sales": 400,
    "lineitem": 300,
    "depot_sales": 300,
}
_KEYED_TABLES = ("orders", "customer", "part")
_UNCHANGED_TABLES = ("nation", "region", "summary_store", "top_five_store")
_HEADERS = {
    "raw_csv_lines": [
        "sale_id,sold_at,sale_region,category,product_id,item_name,sale_amount,qty,profit"
    ],
    "branch_csv_lines": [
        "region,category,product_id,product_name,total_amount,quantity,profit_margin",
        "qty,amount,sale_total,margin,profit,category,sale_region",
        "Region,CATEGORY,amount,Qty",
        "category",
        "region,total_amount",
        "category,amount,Amount",
    ],
}
TABLES = (*_FEED_ROW_COUNTS, *_KEYED_TABLES, *_UNCHANGED_TABLES, *_HEADERS)

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
_REGIONS = ["North"] * 6 + [
    "north",
    " North\u00a0",
    "",
    "None",
    "UNKNOWN_REGION",
    "Ａ",
    "🛒",
]
_CATEGORIES = ["Toys"] * 5 + [
    "toys",
    "Café",
    "Cafe\u0301",
    "",
    "UNKNOWN_CATEGORY",
    'a.b`, "c"',
]
_NAMES = [
    "Kite",
    "kite ",
    "Kites",
    "Bite",
    "Big  Kite",
    "",
    'Pipe, 12"',
    "Straße",
    "🪁",
    "x" * 300,
]
# Multiples of 0.25 sum exactly in floating point, so totals do not depend on summation order.
_AMOUNTS = (
    [quarters / 4 for quarters in range(-20, 160)]
    + [0.0, -0.0, 5000.0] * 3
    + [NAN, INF, -INF]
)
_TIMESTAMPS = [
    at("2000-01-01"),
    at("2024-03-10T02:30:00.000120"),
    at("2023-12-31T23:59:59.999999"),
    *[
        datetime(year, month, 1)
        for year in (2023, 2024)
        for month in (1, 2, 7, 10, 11, 12)
    ],
    at("2024-12-04"),
    at("2025-01-01"),
]
_NUMERIC_STRINGS = [
    *["7.50", "3", "-2", "0", "0.75"] * 4,
    *["", " 4 ", "+7.50", "1.9", "2.0", "5.", "1e3", "7,50", "$7", "7d", "0x1p3", "３"],
    *[".5", "-.5", "00012", "+", "1.5.2", "1e", "1e400", "NaN", "-inf", "Infinity"],
]
_VALUE_POOLS = {
    ("sale_id",): range(1, 500),
    ("sold_at", "loaded_at"): _TIMESTAMPS,
    ("settled_on",): [date(2024, 2, 29), date(1999, 12, 31)],
    ("region", "sale_region"): _REGIONS,
    ("category", "p_type"): _CATEGORIES,
    ("product_id",): ["P1"] * 4
    + ["P10", "P9", "p1", "", "UNKNOWN_PRODUCT", "Ａ", "🛒"],
    ("product_name", "item_name", "p_name"): _NAMES,
    ("quantity", "quantity_sold", "qty"): [1, 1, 1, 2, 3, 0, -1, 40],
    (
        "total_amount",
        "sale_amount",
        "amount",
        "profit",
        "profit_margin",
        "margin",
    ): _AMOUNTS,
    ("l_extendedprice", "l_quantity", "p_retailprice"): _AMOUNTS,
    ("l_discount",): [0.0, 0.25, 1.0],
    ("l_orderkey", "l_partkey", "o_custkey", "c_nationkey"): range(30),
    ("sale_total",): [Decimal("0.00"), Decimal("-1.25"), Decimal("9999999999.75")],
    ("is_gift",): [True, False],
    ("tags",): [[], [None], ["été", 'say "hi"', None]],
    ("note",): ["", "  ", "\u00a0", "two\nlines"],
}
_VALUES_BY_COLUMN = {
    name: values for names, values in _VALUE_POOLS.items() for name in names
}
_NON_NULL_COLUMNS = ("loaded_at", "l_orderkey")


def write_empty_tables(source_dir: Path, output_dir: Path) -> None:
    """Write empty tables with the same schemas as those in ``source_dir``."""
    for name in TABLES:
        schema = pq.read_schema(source_dir / f"{name}.parquet")
        pq.write_table(schema.empty_table(), output_dir / f"{name}.parquet")


def write_edge_case_tables(source_dir: Path, output_dir: Path, seed: int = 1) -> None:
    """Write tables of edge-case values with the same schemas as those in ``source_dir``.

    About a third of each feed consists of duplicates of a single row.
    """
    rng = random.Random(seed)
    for name in TABLES:
        table = pq.read_table(source_dir / f"{name}.parquet")
        if name in _FEED_ROW_COUNTS:
            rows = [
                _random_row(rng, table.schema) for _ in range(_FEED_ROW_COUNTS[name])
            ]
            rows += rng.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 2)
        elif name in _KEYED_TABLES:
            rows = [
                _random_row(rng, table.schema) | {table.schema.names[0]: key}
                for key in range(27)
            ]
        elif name in _HEADERS:
            rows = [
                line
                for n in range(12)
                for line in _random_csv_lines(rng, n, _HEADERS[name])
            ]
        else:
            rows = table.to_pylist()
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), output_dir / f"{name}.parquet"
        )


def _random_row(rng: random.Random, schema: pa.Schema) -> dict:
    return {field.name: _random_value(rng, field.name, field.type) for field in schema}


def _random_value(rng: random.Random, name: str, data_type: pa.DataType):
    if name not in _VALUES_BY_COLUMN or (
        name not in _NON_NULL_COLUMNS and rng.random() < 0.08
    ):
        return None
    if name == "category" and pa.types.is_integer(data_type):
        return rng.choice([0, 7, 10, -1])
    value = rng.choice(_VALUES_BY_COLUMN[name])
    if data_type != pa.string() or isinstance(value, str):
        return value
    if isinstance(value, datetime):
        return value.isoformat(timespec="seconds")
    return str(value) if name == "sale_id" else rng.choice(_NUMERIC_STRINGS)


def _random_csv_lines(
    rng: random.Random, file_index: int, headers: list[str]
) -> list[dict]:
    """Generate the lines of one CSV file, including records with too few or too many fields."""
    header = headers[file_index % len(headers)]
    buffer = io.StringIO()
    for _ in range(rng.choice([0, 3, 40])):
        fields = [
            _random_value(rng, name, pa.string()) for name in header.lower().split(",")
        ]
        csv.writer(buffer).writerow(
            rng.choice([fields] * 6 + [fields[:-2], [*fields, "x"], []])
        )
    path = f"in box/{file_index % 4}/100% a+b #{file_index}.csv"
    return [
        {"file_path": path, "line_no": line_no, "line_text": line}
        for line_no, line in enumerate(
            [header, *buffer.getvalue().splitlines()], start=1
        )
    ]
