"""Roll back bad loads after later loads have been applied.

A sale delivered once is deleted along with its load. Only redelivered sales can revert to an
earlier version, so version history is stored only for those. A rollback rewrites the affected load
months and the redelivered sales, leaving other months untouched.
"""

import operator
import posixpath
from datetime import date, timedelta
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import in_period, month_partition_key
from tillroll.operators.items import SUMMARY_KEYS, build_summary_items
from tillroll.operators.joins import join_lookup
from tillroll.operators.summaries import aggregate_sales, with_default_keys
from tillroll.operators.versions import VERSION_ORDER, select_current_versions
from tillroll.runtime.checkpoints import materialize
from tillroll.schema import require_columns
from tillroll.sinks.keyed_store import TableStore
from tillroll.sinks.snapshots import Snapshot

# The part holding the current version of each redelivered sale. Other parts are per load month.
_REDELIVERED = "redelivered"


class RollbackResult(NamedTuple):
    """The rows removed by a rollback and the versions restored in their place."""

    withdrawn: DataFrame
    restored: DataFrame


class ReversibleSales:
    """Current sales and their published summary, with support for rolling back loads."""

    def __init__(self, spark: SparkSession, path: str, store: TableStore):
        self.spark = spark
        self.path = path
        self.store = store

    def load(self, deliveries: DataFrame) -> None:
        """Overwrite the full history with canonical ``deliveries`` and publish its summary.

        Previously rolled-back periods remain excluded.
        """
        require_columns(deliveries.columns, ["sale_id", *VERSION_ORDER])
        delivery_counts = (
            deliveries.dropna(subset=["sale_id"]).groupBy("sale_id").count()
        )
        redelivered_ids = materialize(
            delivery_counts.filter(F.col("count") > 1).select("sale_id")
        )
        single_version_df = join_lookup(
            deliveries, redelivered_ids, ["sale_id"], "left_anti"
        )
        multi_version_df = join_lookup(
            deliveries, redelivered_ids, ["sale_id"], "left_semi"
        )
        versions = self._table("versions").overwrite(multi_version_df)
        current = self._table("current")
        self._replace(current, list(current.parts), single_version_df, versions)
        self.store.upsert(build_summary_items(aggregate_sales(self.read())))

    def withdraw(self, start: date, end: date) -> RollbackResult:
        """Roll back rows loaded from ``start`` (inclusive) to ``end`` (exclusive).

        The side output, the table and the store are each updated atomically, in that order.
        Rerunning therefore completes an interrupted rollback and is otherwise a no-op.
        """
        current, versions, withdrawn = map(
            self._table, ("current", "versions", "withdrawn")
        )
        first_month, last_month = (
            f"{day:%Y%m}" for day in (start, end - timedelta(days=1))
        )
        months = [name for name in current.parts if first_month <= name <= last_month]
        period = f"{start}..{end}"
        if period not in withdrawn.parts:
            candidates = current.read(months).unionByName(versions.read())
            should_withdraw = in_period("loaded_at", start, end) & ~self._is_withdrawn()
            withdrawn = withdrawn.put_part(period, candidates.filter(should_withdraw))

        updated = self._replace(
            current, [*months, _REDELIVERED], current.read(months), versions
        )
        affected_keys = with_default_keys(withdrawn.read(), SUMMARY_KEYS).select(
            *SUMMARY_KEYS
        )
        self.store.replace_keys(
            build_summary_items(aggregate_sales(updated.read())),
            materialize(affected_keys.distinct()),
        )
        restored = updated.read([_REDELIVERED]).exceptAll(current.read([_REDELIVERED]))
        return RollbackResult(withdrawn.read([period]), restored)

    def read(self) -> DataFrame:
        """Return the current version of each sale, plus all rows with a null ``sale_id``."""
        return self._table("current").read()

    def _replace(
        self,
        current: Snapshot,
        parts: list[str],
        single_version_df: DataFrame,
        versions: Snapshot,
    ) -> Snapshot:
        """Rebuild ``parts`` from single-version and redelivered sales, excluding withdrawn rows."""
        is_retained = ~self._is_withdrawn()
        monthly_df = single_version_df.filter(is_retained).withColumn(
            "_part", month_partition_key("loaded_at").cast("string")
        )
        latest_versions = select_current_versions(versions.read().filter(is_retained))
        combined = monthly_df.unionByName(
            latest_versions.withColumn("_part", F.lit(_REDELIVERED))
        )
        return current.replace_parts(parts, combined, F.col("_part"))

    def _is_withdrawn(self) -> Column:
        periods = [
            map(date.fromisoformat, name.split(".."))
            for name in self._table("withdrawn").parts
        ]
        conditions = [in_period("loaded_at", start, end) for start, end in periods]
        return reduce(operator.or_, conditions, F.lit(False))

    def _table(self, name: str) -> Snapshot:
        return Snapshot.latest(self.spark, posixpath.join(self.path, name))
