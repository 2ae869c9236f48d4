"""Row numbers and running sums for data too large to sort in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.runtime.checkpoints import checkpoint
from tillroll.runtime.session import get_shuffle_partitions

# A DataFrame known to have at most this many rows is numbered in a single task.
MAX_SINGLE_TASK_ROWS = 100_000


def running_sums(
    df: DataFrame,
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute running sums of non-null ``amounts`` by ``order_by``, per ``by`` group or globally.

    For each amount ``x`` the result has ``x``, the sum up to and including the current row, and
    ``x_total``, the group total.

    A plain window would sort a whole group in one task. Instead, rows are range-partitioned into
    slices of similar size, regardless of group boundaries. Each slice is summed independently,
    and a group that spans slices is offset by its sums from the preceding slices.
    """
    group_key = F.struct(*by) if by else F.lit(0)
    # Checkpoint to pin the range boundaries, which Spark resamples on every evaluation.
    partitioned = checkpoint(
        df.repartitionByRange(*by, *order_by).withColumns(
            {"_group": group_key, "_slice": F.spark_partition_id(), **amounts}
        )
    )
    slice_window = Window.partitionBy("_group", "_slice").orderBy(*order_by)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    sums = []
    for name in amounts:
        offset = F.coalesce(F.col(f"_before_{name}"), F.lit(0))
        total = F.coalesce(F.col(f"_total_{name}"), F.sum(name).over(full_window))
        sums += [
            (F.sum(name).over(running_window) + offset).alias(name),
            total.alias(f"{name}_total"),
        ]

    # At most two rows per slice are broadcast: only its first and last group can span slices.
    offsets = F.broadcast(_compute_slice_offsets(partitioned, list(amounts)))
    other_cols = [name for name in df.columns if name not in amounts]
    repartitioned = partitioned.repartitionById(
        get_shuffle_partitions(df.sparkSession), "_slice"
    )
    return repartitioned.join(offsets, ["_group", "_slice"], "left").select(
        *other_cols, *sums
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], name: str, max_rows: int
) -> DataFrame:
    """Add a 1-based row number by ``order_by``. ``max_rows`` must be an upper bound on the row count."""
    if max_rows <= MAX_SINGLE_TASK_ROWS:
        return df.withColumn(name, F.row_number().over(Window.orderBy(*order_by)))
    numbered = running_sums(df, order_by, {name: F.lit(1)})
    return numbered.select(*df.columns, F.col(name).cast("int"))


def _compute_slice_offsets(
    partitioned: DataFrame, amount_cols: Sequence[str]
) -> DataFrame:
    """Compute per-slice offsets and group totals for groups that span multiple slices."""
    group_window = Window.partitionBy("_group").orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        partitioned.groupBy("_group", "_slice")
        .agg(*[F.sum(name).alias(name) for name in amount_cols])
        .select(
            "_group",
            "_slice",
            F.count("*").over(full_window).alias("_slices"),
            *[
                F.sum(name).over(preceding_window).alias(f"_before_{name}")
                for name in amount_cols
            ],
            *[
                F.sum(name).over(full_window).alias(f"_total_{name}")
                for name in amount_cols
            ],
        )
        .filter(F.col("_slices") > 1)
    )
