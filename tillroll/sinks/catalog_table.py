"""Sales tables in the catalog, partitioned by month of sale."""

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.columns import quoted
from tillroll.functions.dates import month_start
from tillroll.runtime.checkpoints import create_scratch_folder
from tillroll.sources.tables import SALE_MONTH


def save_sales_table(sales_df: DataFrame, table: str, location: str) -> None:
    """Write ``sales_df`` under ``location`` and publish it in the catalog as ``table``.

    Each load creates its own external table in a new subfolder. ``table`` is a view that is
    switched to it atomically once the load completes. A load that fails at any point therefore
    leaves the previous data readable, and reloading is idempotent.

    Rows are rebalanced by month so that late-arriving data does not produce small files. Spark
    splits large months across tasks.
    """
    spark = sales_df.sparkSession
    exists = spark.catalog.tableExists(table)
    if exists and spark.catalog.getTable(table).tableType != "VIEW":
        raise ValueError(
            f"{table} is no view of an external table, so it cannot be replaced"
        )

    load_id = uuid.uuid4().hex
    load_path = posixpath.join(location, load_id)
    output_df = sales_df.withColumn(SALE_MONTH, month_start("sold_at"))
    output_df.hint("rebalance", SALE_MONTH).write.partitionBy(SALE_MONTH).parquet(
        load_path
    )

    load_table = ".".join(map(quoted, f"{table}_{load_id}".split(".")))
    spark.sql(
        f"CREATE TABLE {load_table} ({output_df.schema.toNullable().toDDL()}) USING parquet"
        f" PARTITIONED BY ({SALE_MONTH}) LOCATION :folder",
        {"folder": load_path},
    )
    spark.catalog.recoverPartitions(load_table)
    view = ".".join(map(quoted, table.split(".")))
    spark.sql(
        f"{'ALTER' if exists else 'CREATE'} VIEW {view} AS SELECT * FROM {load_table}"
    )


def create_scratch_database(spark: SparkSession) -> str:
    """Create a uniquely named database in the shared scratch space, and return its name."""
    name = f"tillroll_{uuid.uuid4().hex}"
    spark.sql(
        "CREATE DATABASE IDENTIFIER(:name) LOCATION :folder",
        {"name": name, "folder": create_scratch_folder(spark, "database")},
    )
    return name
