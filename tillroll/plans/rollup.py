"""End-to-end rollup job: read and aggregate sales, publish both stores, write charts, report."""

import logging
import posixpath
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.operators.items import PRODUCT_ITEM_KEYS, SUMMARY_KEYS
from tillroll.operators.summaries import cell_summary
from tillroll.plans.publish import (
    Rollup,
    publish_rollup,
    publish_summary,
    compute_rollup,
)
from tillroll.runtime.parallel import run_concurrently
from tillroll.schema import ColumnSource, resolve_column_sources
from tillroll.sinks.chart_datasets import write_charts
from tillroll.sinks.keyed_store import ItemStore, TableStore
from tillroll.sources.fallback import SalesInput, read_first_available, standard_sources

log = logging.getLogger(__name__)

OpenStore = Callable[[str, Sequence[str]], ItemStore]


class OutputCount(NamedTuple):
    """Row count and total units of an output, used for reconciliation with the input.

    ``row_count`` is None if the output could not be written.
    """

    output: str
    row_count: int | None
    units: int | None

    def __str__(self) -> str:
        if self.row_count is None:
            return f"{self.output}: failed"
        units_suffix = "" if self.units is None else f", {self.units} units"
        return f"{self.output}: {self.row_count} rows{units_suffix}"


@dataclass(frozen=True)
class Preview:
    """The schema and the first few rows of a DataFrame."""

    schema: StructType
    first_rows: list[Row]


@dataclass(frozen=True)
class RollupReport:
    """Summary of a run's input and outputs.

    ``results`` holds the ``summary``, ``regions`` and ``top_five`` DataFrames, and ``previews``
    holds a preview of each of them and of the ``input``. ``columns`` lists the source of each
    canonical column.
    """

    source: str
    source_failures: dict[str, str]
    columns: list[ColumnSource]
    results: dict[str, DataFrame]
    previews: dict[str, Preview]
    counts: list[OutputCount]
    chart_failures: dict[str, Exception]


def run_rollup(
    spark: SparkSession,
    *,
    table: str | None,
    csv_folder: str | None,
    output_root: str,
    mixed_headers: bool = False,
    summary_store: str = "summary_store",
    top_five_store: str = "top_five_store",
    open_store: OpenStore | None = None,
    preview_rows: int = 10,
) -> RollupReport:
    """Roll up the catalog ``table`` in a single scan, falling back to ``csv_folder``.

    The two stores are tables under ``<output_root>/stores`` unless ``open_store(name, keys)``
    supplies others, and charts are written to ``<output_root>/plots``. An unreadable source or a
    missing category column raises before anything is written. A failed store write also raises,
    while a failed chart is only reported. Empty input leaves the outputs unchanged.
    """
    sales_input = read_first_available(
        standard_sources(spark, table, csv_folder, mixed_headers)
    )
    rollup = compute_rollup(sales_input.sales)
    results = {
        "summary": cell_summary(rollup.cells.frame),
        "regions": rollup.regions.frame,
        "top_five": rollup.top_five.frame,
    }
    preview_dfs = {"input": sales_input.sales, **results}

    open_store = open_store or table_stores(spark, output_root)
    stores = open_store(summary_store, SUMMARY_KEYS), open_store(
        top_five_store, PRODUCT_ITEM_KEYS
    )
    previews, store_counts, charts = run_concurrently(
        spark,
        lambda: {
            name: _preview(name, df, preview_rows) for name, df in preview_dfs.items()
        },
        lambda: _publish_and_count(rollup, *stores),
        lambda: write_charts(rollup.cells, output_root),
    )

    chart_counts = [OutputCount(chart.name, chart.rows, None) for chart in charts]
    counts = [*result_counts(rollup), *store_counts, *chart_counts]
    log.info("finished with %s", "; ".join(map(str, counts)))
    chart_failures = {chart.name: chart.error for chart in charts if chart.error}
    columns = resolve_column_sources(sales_input.schema.names)
    return RollupReport(
        sales_input.source,
        sales_input.failures,
        columns,
        results,
        previews,
        counts,
        chart_failures,
    )


def run_summary(
    spark: SparkSession, *, table: str | None, csv_folder: str | None, store: ItemStore
) -> SalesInput:
    """Publish only the summary from the first readable source, and return that input."""
    sales_input = read_first_available(standard_sources(spark, table, csv_folder))
    publish_summary(sales_input.sales, store)
    return sales_input


def result_counts(rollup: Rollup) -> list[OutputCount]:
    """Return counts for the input and the three results from metrics already collected."""
    cells = rollup.cells
    results = {"summary": cells, "regions": rollup.regions, "top_five": rollup.top_five}
    return [
        OutputCount("input", cells.metrics["sales"] or 0, cells.metrics["units"]),
        *[OutputCount(name, r.rows, r.metrics["units"]) for name, r in results.items()],
    ]


def table_stores(spark: SparkSession, output_root: str) -> Callable[..., TableStore]:
    """Return a factory that opens table stores under ``<output_root>/stores`` by name and keys."""
    return lambda name, keys: TableStore(
        spark, posixpath.join(output_root, "stores", name), keys
    )


def _preview(name: str, df: DataFrame, num_rows: int) -> Preview:
    first_rows = df.take(num_rows)
    formatted_rows = "".join(f"\n  {tuple(row)}" for row in first_rows)
    log.info("%s: %s%s", name, df.schema.simpleString(), formatted_rows)
    return Preview(df.schema, first_rows)


def _publish_and_count(
    rollup: Rollup, summary_store: ItemStore, top_five_store: ItemStore
) -> list[OutputCount]:
    """Publish the rollup and return counts per table store. External stores are not read back."""
    publish_rollup(rollup, summary_store, top_five_store)
    outputs = [
        ("summary_store", summary_store, rollup.cells.frame, "total_quantity"),
        ("top_five_store", top_five_store, rollup.top_five.frame, "units_sold"),
    ]
    return [
        OutputCount(
            name,
            *store.read(like=result_df).agg(F.count("*"), F.sum(units_col)).first(),
        )
        for name, store, result_df, units_col in outputs
        if isinstance(store, TableStore)
    ]
