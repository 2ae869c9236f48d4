"""Joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from tillroll.functions.columns import named
from tillroll.runtime.checkpoints import MeasuredFrame
from tillroll.runtime.session import get_shuffle_partitions

# Sampling fraction for estimating key frequencies, and the sample count a hot key must exceed.
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLE_COUNT = 10

_LOOKUP_JOINS = ("inner", "left", "left_semi", "left_anti")
_SALT = "_salt"
_CHEAP_TYPES = (NumericType, DateType, TimestampType, TimestampNTZType)


def join_lookup(
    df: DataFrame,
    lookup: MeasuredFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table that has at most one row per key.

    The lookup is broadcast if its measured size allows, which avoids shuffling ``df``. Larger
    lookups use a shuffle join with hot keys salted.

    ``how`` is inner, left, left_semi or left_anti. With ``null_safe``, null keys match each other.
    ``key_source`` is a cheaper DataFrame with the same keys as ``df``, used to detect skew.
    """
    if how not in _LOOKUP_JOINS:
        raise ValueError(f"a lookup cannot be joined with how={how!r}")
    join = join_null_safe if null_safe else _join_plain
    keys_df = df if key_source is None else key_source
    hot_keys = [] if lookup.fits_broadcast else find_hot_keys(keys_df, keys)
    if not hot_keys:
        return join(df, lookup.join_side(), keys, how)

    salted_df, salted_lookup = _salt_join_inputs(df, lookup.join_side(), keys, hot_keys)
    if how in ("inner", "left"):
        return join(salted_df, salted_lookup, [*keys, _SALT], how).drop(_SALT)
    # Use a left join and filter, as Spark would push a semi or anti join below the repartition.
    flagged = join(
        salted_df,
        salted_lookup.withColumn("_found", F.lit(True)),
        [*keys, _SALT],
        "left",
    )
    filtered = flagged.filter(F.col("_found").isNotNull() == (how == "left_semi"))
    return filtered.select(*[name for name in flagged.columns if name in df.columns])


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner or left-sided join, keeping the key columns from ``left``."""
    aliases = {key: f"_right_{key}" for key in keys}
    # Only plain equality lets Spark recognise that both sides are already partitioned by the salt.
    join_conditions = [
        (
            F.col(key) == F.col(alias)
            if key == _SALT
            else F.col(key).eqNullSafe(F.col(alias))
        )
        for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of keys that have more rows than an average shuffle partition.

    There are always fewer hot keys than partitions. The result is an estimate that only affects
    partitioning, never the join output.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    hashes = df.select(*keys).sample(_SAMPLE_FRACTION, seed=0).select(F.xxhash64(*keys))
    counts = hashes.toDF("key").rollup("key").count()
    top_counts = counts.orderBy(F.desc("count"), "key").take(num_partitions + 1)
    if not top_counts:
        return []
    (_, total), *key_counts = top_counts
    skew_threshold = max(total / num_partitions, _MIN_SAMPLE_COUNT)
    return [key for key, count in key_counts if count > skew_threshold]


def _join_plain(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    return left.join(right, list(keys), how)


def _salt_join_inputs(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], hot_keys: Sequence[int]
) -> tuple[DataFrame, DataFrame]:
    """Salt and repartition both sides of a join, using the salt as the partition id.

    A regular key maps to one partition. Each task distributes its rows for a hot key across all
    partitions, and the matching lookup row is replicated to each. Hash partitioning on the salt
    would instead put several salt values in the same partition.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    is_hot = F.xxhash64(*keys).isin(list(hot_keys))
    key_bucket = F.pmod(F.xxhash64(*keys), F.lit(num_partitions)).cast("int")
    # Unlike a random salt, this is deterministic across task retries. Numeric and temporal columns
    # are cheap to read and spread a task's rows; the partition id separates exact duplicates.
    hash_cols = [
        named(field.name)
        for field in df.schema
        if isinstance(field.dataType, _CHEAP_TYPES)
    ]
    row_bucket = F.pmod(F.xxhash64(*keys, *hash_cols), F.lit(num_partitions)).cast(
        "int"
    )
    row_salt = F.when(
        is_hot, (row_bucket + F.spark_partition_id()) % num_partitions
    ).otherwise(key_bucket)
    lookup_salts = F.when(
        is_hot, F.sequence(F.lit(0), F.lit(num_partitions - 1))
    ).otherwise(F.array(key_bucket))
    # Equal keys only produce the same hash if they have the same type on both sides.
    key_casts = {key: F.col(key).try_cast(df.schema[key].dataType) for key in keys}
    salted_lookup = lookup.withColumns(key_casts).withColumn(
        _SALT, F.explode(lookup_salts)
    )
    return (
        df.withColumn(_SALT, row_salt).repartitionById(num_partitions, _SALT),
        salted_lookup.repartitionById(num_partitions, _SALT),
    )
