"""Synthetic landing files and the items a pipeline run is expected to publish from them."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.sinks.snapshots import Snapshot

HEADER = "sold_at,sale_region,category,product_id,sale_amount,qty,profit\n"
FILES = {
    "march/1.csv": HEADER
    + "2024-03-01T09:00:00,North,Toys,P1,10,2,1\n,North,Toys,P2,30,1,9\n",
    "april/2.csv": HEADER + "2024-04-01T09:00:00,,Tea,,n/a,4,1\n",
}
EXPECTED_SUMMARY_ITEMS = [
    ("Toys", "North", 40, 20, 3),
    ("Tea", "UNKNOWN_REGION", None, None, 4),
]
EXPECTED_TOP_ITEMS = [
    ("North", "P1", "UNKNOWN_NAME", 2, 10, 1),
    ("North", "P2", "UNKNOWN_NAME", 1, 30, 2),
    ("UNKNOWN_REGION", "UNKNOWN_PRODUCT", "UNKNOWN_NAME", 4, None, 1),
]


def stored(spark: SparkSession, output_root: str, store_name: str) -> DataFrame:
    """Read the latest snapshot of a store written by a pipeline run."""
    return Snapshot.latest(spark, f"{output_root}/stores/{store_name}").read()
