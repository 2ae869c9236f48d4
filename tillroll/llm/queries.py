"""Predefined corpus queries over a data directory's documents, labels, pages and embeddings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import create_literal_df
from tillroll.llm.exact_dedup import exact_duplicates
from tillroll.llm.language_model import backoff_scores
from tillroll.llm.licenses import common_notice_templates, scan_licenses
from tillroll.llm.mixing import plan_mix, round_robin_weights
from tillroll.llm.near_dedup import SimilarityConfig, near_duplicates
from tillroll.llm.pieces import encode_documents, load_pieces
from tillroll.llm.quality import MIN_SCORE, train_quality_model
from tillroll.llm.token_counts import count_section_tokens
from tillroll.llm.url_filter import (
    ALLOW,
    BLOCK,
    classify_urls,
    mine_url_rules,
    url_path,
)
from tillroll.llm.vector_search import build_index, quantize_embedding, search_index
from tillroll.runtime.checkpoints import checkpoint
from tillroll.sources.tables import read_table

# Allow and block rules that override mined rules, as (host, path prefix, verdict).
SITE_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def held_out() -> Column:
    """Return whether a document is in the 20% holdout set, whose labels are not trained on."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels of documents outside the holdout set."""
    return read_table(spark, data_dir, "labels").filter(~held_out())


def standard_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix of 150% of the corpus, cycling source weights 3, 1, 2, with max 2 copies a row."""
    return plan_mix(docs, round_robin_weights([3, 1, 2]), budget=1.5, max_copies=2)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.85 on three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicates(docs, SimilarityConfig(shingle_words=3, threshold=0.85))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect common license notices in each document."""
    return scan_licenses(
        read_table(spark, data_dir, "documents"), common_notice_templates(spark)
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that differ only in whitespace and identify the one to keep per group."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    encoded = encode_documents(read_table(spark, data_dir, "documents"), load_pieces())
    return encoded.select("doc_id", "n_tokens", "round_trip", "token_ids")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    score = train_quality_model(docs, training_labels(spark, data_dir)).score(
        F.col("text")
    )
    scored = docs.select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= MIN_SCORE).cast("int"))


def line_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document and per line, assigning each token to the line it starts on."""
    counts = count_section_tokens(
        read_table(spark, data_dir, "documents"), rule="first"
    )
    return counts.drop("name")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document."""
    plan = standard_mix(read_table(spark, data_dir, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page using ``SITE_RULES``, falling back to rules mined from labeled pages.

    Pages are joined to labels on the document id at the end of the URL path. A page is a ``BLOCK``
    training example if its document is toxic or low quality.
    """
    pages = read_table(spark, data_dir, "pages")
    doc_id = F.regexp_extract(url_path(F.col("url")), r"/(\d+)(?:\.html|/)?$", 1)
    should_block = (F.col("quality") == 0) | (F.col("toxic") == 1)
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id",
        F.when(should_block, BLOCK).when(~should_block, ALLOW).alias("verdict"),
    )
    examples = pages.select("url", doc_id.try_cast("bigint").alias("doc_id")).join(
        labels, "doc_id"
    )
    site_rules = create_literal_df(
        spark, SITE_RULES, "host string, path string, verdict string"
    )
    return classify_urls(pages, site_rules, mine_url_rules(examples))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 inner product matches for each embedding whose id is a multiple of 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize_embedding(F.col("embedding")).alias("vector")
    )
    index = checkpoint(build_index(vectors))
    return search_index(index, vectors.filter(F.col("vec_id") % 100 == 0), k=10)


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram language model built from all other documents."""
    return backoff_scores(read_table(spark, data_dir, "documents"))
