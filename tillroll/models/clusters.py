"""Cluster products by their regional sales distribution."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillroll.functions.keys import is_non_empty
from tillroll.operators.joins import join_lookup
from tillroll.operators.ordering import with_row_number
from tillroll.runtime.checkpoints import MeasuredFrame, checkpoint, materialize

_MAX_ITERATIONS = 100

# Target number of (product, region) pairs per task in each k-means iteration.
PAIRS_PER_TASK = 250_000


def cluster_by_region(
    sales: DataFrame, num_clusters: int = 6, min_rows: int = 5, seed: int = 1
) -> DataFrame:
    """Assign each product with at least ``min_rows`` sales to a k-means ``cluster``.

    A product's profile is its share of rows in each region. ``distance`` is the squared
    Euclidean distance from the profile to its cluster's centroid.
    """
    profiles = _build_region_profiles(sales, min_rows)
    if profiles.rows:
        kmeans = KMeans(
            k=num_clusters, seed=seed, maxIter=_MAX_ITERATIONS, predictionCol="cluster"
        )
        model = kmeans.fit(profiles.frame)
        assignments = checkpoint(model.transform(profiles.frame).drop("features"))
    else:
        assignments = profiles.frame.withColumn("cluster", F.lit(0))

    # The model's centroids lag the final assignments by one iteration, so recompute them.
    shares = assignments.select(
        "product_id", "row_count", "cluster", F.inline("shares")
    )
    totals = shares.groupBy("cluster", "axis").agg(F.sum("share").alias("total"))
    # Both broadcast tables have only one row per cluster.
    cluster_stats = totals.join(
        F.broadcast(assignments.groupBy("cluster").count()), "cluster"
    )
    centroids = materialize(
        cluster_stats.select(
            "cluster", "axis", (F.col("total") / F.col("count")).alias("mean")
        )
    )
    share, mean = F.col("share"), F.col("mean")
    squared_norms = centroids.frame.groupBy("cluster").agg(
        F.sum(mean * mean).alias("squared_length")
    )
    # Regions where the product has no sales still contribute the centroid's squared share.
    distance = F.col("squared_length") + F.sum(share * (share - 2 * mean))
    return (
        join_lookup(shares, centroids, ["cluster", "axis"])
        .join(F.broadcast(squared_norms), "cluster")
        .groupBy("product_id", "row_count", "cluster", "squared_length")
        .agg(F.greatest(distance, F.lit(0.0)).alias("distance"))
        .drop("squared_length")
    )


def _build_region_profiles(sales: DataFrame, min_rows: int) -> MeasuredFrame:
    """Compute ``row_count``, ``shares`` and ``features`` per product, in a deterministic layout.

    K-means samples its initial centroids per partition. Deterministic partitioning and row order
    ensure that a seed gives the same result on any Spark cluster and input file layout.
    """
    counts = materialize(
        sales.filter(is_non_empty("product_id") & is_non_empty("region"))
        .groupBy("product_id", "region")
        .agg(F.count("*").alias("rows"))
    )
    region_names = counts.frame.select("region").distinct()
    regions = materialize(with_row_number(region_names, ["region"], "pos", counts.rows))

    def to_share(entry: Column) -> Column:
        share = entry["rows"] / F.col("row_count")
        return F.struct((entry["pos"] - 1).alias("axis"), share.alias("share"))

    entries = F.array_sort(F.collect_list(F.struct("pos", "rows")))
    return materialize(
        join_lookup(counts.frame, regions, ["region"])
        .repartition(counts.rows // PAIRS_PER_TASK + 1, "product_id")
        .groupBy("product_id")
        .agg(F.sum("rows").alias("row_count"), entries.alias("entries"))
        .filter(F.col("row_count") >= min_rows)
        .select(
            "product_id", "row_count", F.transform("entries", to_share).alias("shares")
        )
        .withColumn(
            "features", _sparse_vector(regions.rows, "shares.axis", "shares.share")
        )
        .sortWithinPartitions("product_id")
    )


def _sparse_vector(size: int, indices_col: str, values_col: str) -> Column:
    """Build a sparse vector via a JSON round trip, as Spark has no built-in function for it."""
    parts = F.lit(0), F.lit(size), F.col(indices_col), F.col(values_col)
    fields = [part.alias(name) for part, name in zip(parts, VectorUDT.sqlType().names)]
    vector = F.struct(*fields).alias("vector")
    schema = StructType([StructField("vector", VectorUDT())])
    return F.from_json(F.to_json(F.struct(vector)), schema)["vector"]
