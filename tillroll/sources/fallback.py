"""Read sales from the first available source in a fallback chain."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.errors import NoReadableSourceError
from tillroll.operators.normalize import normalize_sales
from tillroll.sources.csv_folder import read_csv_builtin, read_csv_text
from tillroll.sources.csv_types import with_inferred_types
from tillroll.sources.mixed_csv import read_mixed_folder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Source:
    """A named feed reader. With ``finite_only``, NaN and infinite values are treated as invalid."""

    name: str
    read: Callable[[], DataFrame]
    finite_only: bool = False


@dataclass(frozen=True)
class SalesInput:
    """Normalised sales, the source's name and schema, and errors from sources tried before it."""

    sales: DataFrame
    source: str
    schema: StructType
    failures: dict[str, str]


def standard_sources(
    spark: SparkSession,
    table: str | None,
    csv_folder: str | None,
    mixed_headers: bool = False,
) -> list[Source]:
    """Return sources in fallback order: catalog table, CSV as strings, CSV with inferred types.

    With ``mixed_headers``, headers may differ and each CSV file is parsed using its own header.
    """

    def read_catalog() -> DataFrame:
        if not spark.catalog.tableExists(table):
            raise FileNotFoundError(f"the catalog has no table {table}")
        return spark.table(table)

    def read_untyped_csv() -> DataFrame:
        return read_csv_text(spark, csv_folder)

    def read_typed_csv() -> DataFrame:
        return with_inferred_types(read_csv_builtin(spark, csv_folder))

    sources = [Source("catalog", read_catalog)] if table else []
    if csv_folder and mixed_headers:
        sources.append(
            Source("csv_mixed", lambda: read_mixed_folder(spark, csv_folder))
        )
    elif csv_folder:
        sources.append(Source("csv_text", read_untyped_csv, finite_only=True))
        sources.append(Source("csv_typed", read_typed_csv, finite_only=True))
    return sources


def read_first_available(sources: Sequence[Source]) -> SalesInput:
    """Open the first readable source and normalise it.

    A readable source that lacks a required column raises instead of falling back to the next,
    since publishing from a fallback would hide that the primary feed is broken.
    """
    failures = {}
    for source in sources:
        try:
            raw_df = source.read()
            # Reads are lazy, so fetch a row to detect a table with unreadable files.
            raw_df.take(1)
        except (PySparkException, Py4JJavaError, OSError) as error:
            failures[source.name] = " ".join(str(error).splitlines()[:2])
            log.warning(
                "source %s is not readable: %s", source.name, failures[source.name]
            )
        else:
            log.info("reading source %s: %s", source.name, raw_df.schema.simpleString())
            sales_df = normalize_sales(raw_df, finite_only=source.finite_only)
            return SalesInput(sales_df, source.name, raw_df.schema, failures)
    raise NoReadableSourceError(f"no source could be read: {failures}")
