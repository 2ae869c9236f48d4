"""Training data pipeline: filter, deduplicate, mix and tokenize raw documents.

Every stage takes ``(spark, docs, sf_dir)``. All but the last return rows of ``docs`` with their
columns unchanged. See each stage's operator for how null, empty and duplicate rows are handled.
Stages that pass text to Python workers cap the session's Arrow batches at ``ARROW_BATCH_BYTES``.
"""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.exact_dedup import drop_exact_duplicates
from tillroll.llm.mixing import apply_mix
from tillroll.llm.near_dedup import drop_near_duplicates
from tillroll.llm.pieces import encode_documents, load_pieces
from tillroll.llm.quality import drop_low_quality, train_quality_model
from tillroll.llm.queries import standard_mix, training_labels
from tillroll.runtime.checkpoints import create_scratch_folder
from tillroll.runtime.files import escape_glob
from tillroll.sources.tables import read_table

# Arrow batches are held off-heap in the JVM and again in each Python worker. The operators process
# 1 MB at a time anyway, so Spark's 64 MB default would only add memory pressure on small executors.
ARROW_BATCH_BYTES = 2 << 20
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels in ``sf_dir`` and drop low-scoring documents."""
    _limit_arrow_batch_size(spark)
    return drop_low_quality(
        docs, train_quality_model(docs, training_labels(spark, sf_dir))
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate group (Jaccard >= 0.8 on five-word shingles)."""
    _limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its share of the standard mix."""
    return apply_mix(docs, standard_mix(docs))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece token ids and flag whether they round-trip."""
    _limit_arrow_batch_size(spark)
    return encode_documents(docs, load_pieces()).drop("text")


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is written to shared storage and read back, so losing an executor never
    recomputes an earlier stage. These files are kept for the lifetime of the application. The
    session's original Arrow batch size is restored even if a stage fails.
    """
    scratch_dir = create_scratch_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    original_batch_bytes = spark.conf.get(ARROW_BATCH_SETTING)
    try:
        for name, stage in STAGES:
            path = posixpath.join(scratch_dir, name)
            stage(spark, docs, sf_dir).write.parquet(path)
            docs = spark.read.parquet(escape_glob(path))
    finally:
        spark.conf.set(ARROW_BATCH_SETTING, original_batch_bytes)
    return docs


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
