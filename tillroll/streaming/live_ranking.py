"""Incrementally maintain the top products per region from a stream of sales and refunds."""

import posixpath

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillroll.functions.columns import create_empty_df
from tillroll.operators.history import narrow_history
from tillroll.operators.joins import join_null_safe
from tillroll.operators.normalize import normalize_sales
from tillroll.operators.ranking import (
    PRODUCT_KEYS,
    DEFAULT_TOP_K,
    rank_top_products,
    first_per_group,
    product_totals,
)
from tillroll.runtime.checkpoints import materialize
from tillroll.sinks.snapshots import Snapshot


def live_top_products(
    feed: DataFrame, table: str, checkpoint_dir: str, k: int = DEFAULT_TOP_K
) -> DataStreamWriter:
    """Build a writer that overwrites ``table`` with each region's running top ``k`` after each batch.

    Only updated totals and the previous top ``k`` are ranked. A refund on a top product can promote
    one that is not in the batch, so updated totals are also appended to a history table in the
    checkpoint directory. Only the affected regions are fully re-ranked from that table.
    """
    spark = feed.sparkSession
    totals = product_totals(normalize_sales(feed))
    schema = rank_top_products(create_empty_df(spark, totals.schema), k).schema
    Snapshot.latest(spark, table).declare(schema)

    def update_ranking(updated_totals: DataFrame, batch_id: int) -> None:
        part_name = str(batch_id)
        history = Snapshot.latest(
            spark, posixpath.join(checkpoint_dir, "product_totals")
        )
        tagged_df = updated_totals.withColumns(
            {"batch": F.lit(batch_id), "region_hash": F.xxhash64("region")}
        )
        # Rewrite replayed batches, since the state store is only updated when the batch is evaluated.
        history = history.compacted("region_hash", _latest_totals).put_part(
            part_name, tagged_df
        )

        ranking = Snapshot.latest(spark, table)
        candidates = history.read([part_name])
        # A stream starting from batch 0 recomputes all totals, so it ignores any previous ranking.
        if batch_id:
            candidates = _with_top_k_candidates(
                candidates, ranking.read().drop("rank"), history
            )
        ranking.overwrite(rank_top_products(candidates.drop("batch", "region_hash"), k))

    writer = totals.writeStream.outputMode("update")
    return writer.foreachBatch(update_ranking).option(
        "checkpointLocation", checkpoint_dir
    )


def _with_top_k_candidates(
    updated_totals: DataFrame, top_products: DataFrame, history: Snapshot
) -> DataFrame:
    """Return the updated totals plus all other top-k candidates, deduplicated by product key."""
    previous_units = top_products.select(
        *PRODUCT_KEYS, F.col("units_sold").alias("units_before")
    )
    joined_df = join_null_safe(updated_totals, previous_units, PRODUCT_KEYS, "inner")
    decreases = materialize(
        joined_df.filter(F.col("units_sold") < F.col("units_before")).select(
            "region_hash"
        )
    )
    candidates = updated_totals.unionByName(top_products, allowMissingColumns=True)
    if decreases.rows:
        affected_region_totals = narrow_history(
            history.read(), decreases.frame, "region_hash"
        )
        candidates = candidates.unionByName(affected_region_totals)
    return _latest_totals(candidates)


def _latest_totals(totals: DataFrame) -> DataFrame:
    return first_per_group(totals, PRODUCT_KEYS, [F.desc_nulls_last("batch")])
