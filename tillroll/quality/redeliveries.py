"""Detect files redelivered under another path, whose sales a folder scan would double-count.

Files are given as ``lines(file_path, line_no, line_text)``. They are compared by fingerprints
built from hashes of their numbered lines, so no task has to hold or sort a whole file.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import join_lookup
from tillroll.operators.ordering import running_sums
from tillroll.runtime.checkpoints import checkpoint, materialize

# The header and the first record.
_PREFIX_LINES = 2


def find_redeliveries(lines: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Return, for each file, the first path and the number of files with identical content.

    Files are only compared if they have the same values for ``group_keys``.
    """
    file_keys = [*group_keys, "file_path"]
    _, fingerprints = _index_and_fingerprint_lines(lines, file_keys)
    content_keys = [*group_keys, "line_count", "hash_a", "hash_b"]
    originals = fingerprints.groupBy(*content_keys).agg(
        F.min("file_path").alias("original_path"), F.count("*").alias("deliveries")
    )
    is_duplicate = F.col("file_path") != F.col("original_path")
    return join_lookup(fingerprints, materialize(originals), content_keys).select(
        *file_keys,
        "line_count",
        "original_path",
        "deliveries",
        is_duplicate.alias("is_repeat"),
    )


def find_truncated_files(lines: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Find files that are a prefix of a longer file, as left by an interrupted transfer.

    Truncation may occur mid-line. Returns each file's ``line_count`` and ``whole_path``, the first
    matching longer file with the same ``group_keys``. Files without records duplicate no sales
    and are excluded.
    """
    file_keys = [*group_keys, "file_path"]
    text = F.col("line_text")
    position = F.col("position")
    hashes = {
        name: value.cast("decimal(19,0)")
        for name, value in _line_hashes(position).items()
    }
    hash_sums = running_sums(
        _select_candidate_lines(lines, group_keys), ["position"], hashes, file_keys
    )
    prefix_hashes = [
        (F.col(name) - line_hash).alias(name) for name, line_hash in hashes.items()
    ]
    data_lines = checkpoint(
        hash_sums.filter(position > 1).select(
            *file_keys, "line_count", position, text, *prefix_hashes
        )
    )

    # Lines that match on ``prefix_keys`` are preceded by identical lines.
    prefix_keys = [*group_keys, "position", *hashes]
    is_last = position == F.col("line_count")
    last_lines = data_lines.filter(is_last)
    # The number of distinct lengths per group is bounded by the length of its longest line.
    lengths = materialize(
        last_lines.groupBy(*prefix_keys).agg(
            F.collect_set(F.length(text)).alias("cuts")
        )
    )
    longer_files = (
        join_lookup(data_lines, lengths, prefix_keys)
        .withColumn("cut", F.explode("cuts"))
        .filter(F.col("cut") < F.length(text) + (~is_last).cast("int"))
        .groupBy(*prefix_keys, F.left(text, "cut").alias("line_text"))
        .agg(F.min("file_path").alias("whole_path"))
    )
    truncated = join_lookup(
        last_lines, materialize(longer_files), [*prefix_keys, "line_text"]
    )
    return truncated.select(*file_keys, "line_count", "whole_path")


def _index_and_fingerprint_lines(
    lines: DataFrame, file_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the lines with a 1-based ``position``, and the file fingerprints."""
    indexed = lines.withColumn("position", F.col("line_no").cast("bigint"))
    hashed = materialize(
        _compute_file_fingerprints(indexed, file_keys),
        with_gaps=F.count_if(~F.col("gapless")),
    )
    if not hashed.metrics["with_gaps"]:
        return indexed, hashed.frame

    # Line numbers with gaps only give the order, so recompute positions with a running count.
    files_with_gaps = materialize(
        hashed.frame.filter(~F.col("gapless")).select(*file_keys)
    )
    lines_to_reindex = join_lookup(lines, files_with_gaps, file_keys)
    reindexed = running_sums(
        lines_to_reindex, ["line_no"], {"position": F.lit(1)}, file_keys
    )
    gapless_lines = join_lookup(indexed, files_with_gaps, file_keys, "left_anti")
    fingerprints = hashed.frame.filter("gapless").unionByName(
        _compute_file_fingerprints(reindexed, file_keys)
    )
    return gapless_lines.unionByName(reindexed.drop("position_total")), checkpoint(
        fingerprints
    )


def _select_candidate_lines(lines: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Select each file's prefix lines, or all its lines if a file of another size shares them."""
    file_keys = [*group_keys, "file_path"]
    prefix_keys = [*group_keys, "opening"]
    indexed, fingerprints = _index_and_fingerprint_lines(lines, file_keys)
    prefixes = fingerprints.groupBy(*prefix_keys).agg(
        (F.min("size") < F.max("size")).alias("varies")
    )
    file_stats = join_lookup(
        fingerprints.filter("has_records"), materialize(prefixes), prefix_keys
    )
    return join_lookup(
        indexed,
        materialize(file_stats.select(*file_keys, "line_count", "varies")),
        file_keys,
    ).filter(F.col("varies") | (F.col("position") <= _PREFIX_LINES))


def _line_hashes(position: Column) -> dict[str, Column]:
    """Hash each line to 128 bits, including its position so equal or swapped lines don't cancel."""
    return {
        "hash_a": F.xxhash64(position, "line_text"),
        "hash_b": F.xxhash64(F.bitwise_not(position), "line_text"),
    }


def _compute_file_fingerprints(lines: DataFrame, file_keys: Sequence[str]) -> DataFrame:
    position = F.col("position")
    text = F.col("line_text")
    prefix_hash = F.when(
        position <= _PREFIX_LINES, F.xxhash64(position, text)
    ).otherwise(0)
    return lines.groupBy(*file_keys).agg(
        F.count("*").alias("line_count"),
        F.sum(F.octet_length(text) + 1).alias("size"),
        F.bool_or((position > 1) & (text != "")).alias("has_records"),
        F.bit_xor(prefix_hash).alias("opening"),
        *[
            F.bit_xor(value).alias(name)
            for name, value in _line_hashes(position).items()
        ],
        ((F.min(position) == 1) & (F.max(position) == F.count("*"))).alias("gapless"),
    )
