"""Validate a landing folder and publish its summary, excluding duplicate and malformed records."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.errors import RecordCountMismatchError
from tillroll.functions.csv_text import parse_fields
from tillroll.operators.items import SUMMARY_KEYS, build_summary_items
from tillroll.operators.joins import join_lookup
from tillroll.operators.normalize import normalize_sales
from tillroll.operators.summaries import aggregate_sales, with_default_keys
from tillroll.quality.files import judge_records
from tillroll.quality.redeliveries import find_truncated_files, find_redeliveries
from tillroll.runtime.checkpoints import materialize
from tillroll.runtime.files import escape_glob
from tillroll.runtime.parallel import run_concurrently
from tillroll.schema import CATEGORY, require_columns
from tillroll.sinks.keyed_store import ItemStore
from tillroll.sources.csv_folder import read_header, text_schema
from tillroll.sources.text_lines import read_lines

PUBLISHED = "published"


@dataclass(frozen=True)
class ValidationResult:
    """Record counts per outcome, and the aggregates of the published records."""

    records: dict[str, int]
    cells: DataFrame


def publish_vetted(
    spark: SparkSession, folder: str, store: ItemStore, output: str
) -> ValidationResult:
    """Write records to a new ``output`` folder, partitioned by ``outcome``, and upsert the summary.

    A record is ``redelivered`` if its file duplicates an earlier file or is a prefix of a longer
    one. Otherwise it is ``malformed`` if its quoting is invalid, its field count differs from the
    header's, or its file's header differs from the folder's. Among identical lines with a
    ``sale_id``, all but the first are ``repeated``. The rest are ``published``. The summary is only
    upserted if the outcome counts add up to the input record count.
    """
    column_names = read_header(spark, folder)
    require_columns(column_names, [CATEGORY, "sale_id"])
    schema = text_schema(column_names)
    lines = read_lines(spark, folder)
    classified = _with_outcomes(lines, schema)
    classified.write.partitionBy("outcome").parquet(output)
    written = spark.read.schema(classified.schema).parquet(escape_glob(output))

    is_published = F.col("outcome") == PUBLISHED
    fields = parse_fields(F.col("line_text"), schema).alias("fields")
    parsed = written.filter(is_published).select(fields).select("fields.*")
    sales = normalize_sales(parsed, finite_only=True)
    cells, rejected_counts, input_count = run_concurrently(
        spark,
        lambda: materialize(
            aggregate_sales(with_default_keys(sales, SUMMARY_KEYS)),
            records=F.sum("row_count"),
        ),
        lambda: dict(
            written.filter(~is_published).groupBy("outcome").count().collect()
        ),
        lambda: lines.filter(
            (F.col("line_no") > 1) & (F.col("line_text") != "")
        ).count(),
    )
    outcome_counts = {PUBLISHED: cells.metrics["records"] or 0, **rejected_counts}
    if sum(outcome_counts.values()) != input_count:
        raise RecordCountMismatchError(
            f"{input_count} records came, but {outcome_counts} were filed"
        )
    store.upsert(build_summary_items(cells.frame))
    return ValidationResult(outcome_counts, cells.frame)


def _with_outcomes(lines: DataFrame, schema: StructType) -> DataFrame:
    """Return each record's ``file_path``, ``line_no``, raw ``line_text`` and ``outcome``."""
    duplicate_files, truncated_files, validated = run_concurrently(
        lines.sparkSession,
        lambda: find_redeliveries(lines).filter("is_repeat").select("file_path"),
        lambda: find_truncated_files(lines).select("file_path"),
        lambda: judge_records(lines, schema.names),
    )
    redelivered_files = materialize(
        duplicate_files.union(truncated_files)
        .distinct()
        .withColumn("again", F.lit(True))
    )
    rejection_reason = F.when(F.col("again"), "redelivered").when(
        F.col("reason").isNotNull(), "malformed"
    )
    records = join_lookup(
        validated, redelivered_files, ["file_path"], "left"
    ).withColumn("refusal", rejection_reason)

    # Count hashes first so that only candidate duplicates are shuffled and compared in full.
    valid_records = records.filter(F.col("refusal").isNull()).withColumn(
        "hash", F.xxhash64("line_text")
    )
    duplicate_hashes = materialize(
        valid_records.groupBy("hash").count().filter(F.col("count") > 1).drop("count")
    )
    candidates = join_lookup(valid_records, duplicate_hashes, ["hash"], "left_semi")
    has_id = parse_fields(F.col("line_text"), schema)["sale_id"].isNotNull()
    position = F.struct("file_path", "line_no")
    first_occurrences = materialize(
        candidates.groupBy("line_text").agg(
            F.when(has_id, F.min(position)).alias("first")
        )
    )
    outcome = F.coalesce(
        "refusal", F.when(position != F.col("first"), "repeated"), F.lit(PUBLISHED)
    )
    return join_lookup(records, first_occurrences, ["line_text"], "left").select(
        "file_path", "line_no", "line_text", outcome.alias("outcome")
    )
