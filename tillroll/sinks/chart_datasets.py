"""Chart datasets, stored as plain Parquet at ``plots/<chart name>`` so any tool can read them.

A new dataset is staged in ``plots_drafts`` and renamed into place once complete. The previous
version is kept in ``plots_previous`` for the operator to compare, restore or expire.
"""

import logging
import posixpath
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.errors import ChartError
from tillroll.functions.columns import create_empty_df
from tillroll.operators.charts import CHARTS, POINT_SCHEMA, Chart
from tillroll.runtime.checkpoints import MeasuredFrame, materialize
from tillroll.runtime.files import Folder, escape_glob
from tillroll.runtime.parallel import run_concurrently

log = logging.getLogger(__name__)

PLOTS = "plots"


@dataclass(frozen=True)
class ChartOutcome:
    """Result of writing a chart: its bar or matrix row count and location, or the error."""

    name: str
    rows: int | None = None
    location: str | None = None
    error: Exception | None = None


def write_charts(
    cells: MeasuredFrame, output_root: str, charts: Mapping[str, Chart] = CHARTS
) -> list[ChartOutcome]:
    """Replace each chart's dataset. Empty or failed charts keep their existing dataset.

    Charts are a secondary output, so failures are logged and returned rather than raised.
    """
    root = Folder(cells.frame.sparkSession, output_root)

    def write(name: str) -> ChartOutcome:
        try:
            points = materialize(charts[name](cells), series=F.min("series"))
            if not points.rows:
                return ChartOutcome(name, rows=0)
            outcome = ChartOutcome(
                name, _count_chart_rows(points), _replace(root, name, points.frame)
            )
        except Exception as error:
            log.exception("chart %s was not written", name)
            return ChartOutcome(name, error=error)
        log.info("chart %s has %d points in %s", name, points.rows, outcome.location)
        return outcome

    return run_concurrently(
        cells.frame.sparkSession, *[partial(write, name) for name in charts]
    )


def require_written(outcomes: Sequence[ChartOutcome]) -> None:
    """Raise ``ChartError`` if any chart failed. Intended for jobs that only produce charts."""
    if failed := [outcome for outcome in outcomes if outcome.error]:
        raise ChartError(
            f"charts {[chart.name for chart in failed]} failed"
        ) from failed[0].error


def read_charts(spark: SparkSession, output_root: str) -> DataFrame:
    """Read the points of all published charts, with the ``chart`` name as the first column."""
    plots_folder = Folder(spark, posixpath.join(output_root, PLOTS))
    chart_dfs = [
        spark.read.schema(POINT_SCHEMA)
        .parquet(escape_glob(plots_folder.child(name)), recursiveFileLookup=True)
        .select(F.lit(name).alias("chart"), "*")
        for name in CHARTS
        if plots_folder.exists(name)
    ]
    empty_df = create_empty_df(
        spark, StructType.fromDDL(f"chart string, {POINT_SCHEMA}")
    )
    return reduce(DataFrame.unionByName, chart_dfs, empty_df)


def _count_chart_rows(points: MeasuredFrame) -> int:
    """Count a chart's bars or matrix rows. Each series of a matrix has one point per row."""
    series = points.metrics["series"]
    return (
        points.rows
        if series is None
        else points.frame.filter(F.col("series") == series).count()
    )


def _replace(root: Folder, name: str, points_df: DataFrame) -> str:
    version = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
    target = posixpath.join(PLOTS, name)
    staging, backup = (
        f"{PLOTS}_{suffix}/{name}/{version}" for suffix in ("drafts", "previous")
    )
    points_df.write.parquet(root.child(staging))
    try:
        if root.exists(target):
            root.rename(target, backup)
        root.rename(staging, target)
    finally:
        if root.exists(backup) and not root.exists(target):
            root.rename(backup, target)
    return root.child(target)
