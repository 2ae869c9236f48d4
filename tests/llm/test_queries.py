"""Tests for the built-in corpus queries and pipeline on sample, edge-case and empty tables."""

from collections import Counter
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

import corpus_pipeline
from tests.compare import (
    assert_all_match_sql,
    assert_rows_equal,
    collect_rows,
    fetch_sql_rows,
    collect_values,
)
from tests.llm.corpus import with_extra_columns
from tillroll.llm import queries
from tillroll.llm.__main__ import main
from tillroll.runtime.parallel import run_concurrently
from tillroll.sources.tables import read_table

TABLES = ("documents", "labels", "pages", "embeddings")
QUERIES_WITH_SQL = (
    queries.exact_duplicate_groups,
    queries.near_duplicate_groups,
    queries.nearest_embeddings,
    queries.language_scores,
)
QUERIES_WITHOUT_SQL = (
    queries.document_licenses,
    queries.document_pieces,
    queries.quality_scores,
    queries.line_token_counts,
    queries.source_mix,
    queries.url_verdicts,
)


def with_nulls(table):
    """Return the table with every seventh value of each non-ID column set to null."""
    rows = table.to_pylist()
    for offset, column in enumerate(table.column_names[1:]):
        for row in rows[offset::7]:
            row[column] = None
    return pa.Table.from_pylist(rows, table.schema)


@pytest.fixture
def changed_tables(data_root, tmp_path):
    def write_tables(transform):
        for name in TABLES:
            table = pq.read_table(data_root / "sf0.001" / f"{name}.parquet")
            pq.write_table(transform(table), tmp_path / f"{name}.parquet")
        return str(tmp_path)

    return write_tables


def distinct_ids(spark, folder, query):
    result_df = query(spark, folder)
    return len({row[0] for row in result_df.collect()})


def test_queries_match_sql_on_sample_tables(spark, data_dir):
    assert_all_match_sql(spark, QUERIES_WITH_SQL, data_dir)


@pytest.mark.parametrize("change", [with_nulls, lambda table: table.slice(0, 0)])
def test_queries_handle_nulls_and_empty_tables(spark, changed_tables, change):
    folder = changed_tables(change)
    assert_all_match_sql(spark, QUERIES_WITH_SQL, folder)
    doc_count, page_count = (
        read_table(spark, folder, name).count() for name in ("documents", "pages")
    )
    counts = run_concurrently(
        spark, *[partial(distinct_ids, spark, folder, q) for q in QUERIES_WITHOUT_SQL]
    )
    assert counts == [doc_count] * 5 + [page_count]


def test_each_pipeline_stage_produces_expected_output(spark, data_dir, tmp_path):
    source_df = read_table(spark, data_dir, "documents")
    nulls_df = source_df.limit(5).selectExpr(*["NULL"] * len(source_df.columns))
    duplicates_df = source_df.filter("doc_id < 50")
    docs_df = with_extra_columns(
        source_df.union(nulls_df).union(duplicates_df), "row", "score", "copies"
    )
    input_dtypes, stage_ids = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        stage(spark, docs_df, data_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        stage_ids[name] = Counter(
            collect_values(docs_df.dropna(subset=["doc_id"]), "doc_id")
        )

    labels = dict(fetch_sql_rows("SELECT doc_id, quality FROM labels", data_dir))
    label_matches = [
        (doc_id in stage_ids["quality_classifier"]) == label
        for doc_id, label in labels.items()
    ]
    assert sum(label_matches) >= 0.98 * len(labels)
    texts = {row.doc_id: "".join(row.text.split()) for row in source_df.collect()}
    distinct_texts = {texts[doc_id] for doc_id in stage_ids["quality_classifier"]}
    assert sorted(
        texts[doc_id] for doc_id in stage_ids["exact_dedup"].elements()
    ) == sorted(distinct_texts)
    assert (
        set(stage_ids["source_mixing"])
        < set(stage_ids["near_dedup"])
        < set(stage_ids["exact_dedup"])
    )
    assert len(stage_ids["near_dedup"]) > 0.95 * len(stage_ids["exact_dedup"])
    assert set(stage_ids["source_mixing"].values()) == {1, 2}
    assert stage_ids["sentencepiece"] == stage_ids["source_mixing"]
    assert_rows_equal(docs_df.select("round_trip").distinct(), [(True,)])


def test_pipeline_runs_on_empty_tables(spark, changed_tables):
    encoded_df = corpus_pipeline.run(
        spark, changed_tables(lambda table: table.slice(0, 0))
    )
    assert "token_ids" in encoded_df.columns and collect_rows(encoded_df) == []


def test_failed_pipeline_preserves_session_arrow_batch_size(spark, configure, tmp_path):
    pq.write_table(
        pa.table({"doc_id": [1], "text": ["words"]}), tmp_path / "documents.parquet"
    )
    configure({corpus_pipeline.ARROW_BATCH_SETTING: "5m"})
    with pytest.raises(AnalysisException, match="labels"):
        corpus_pipeline.run(spark, str(tmp_path))
    assert spark.conf.get(corpus_pipeline.ARROW_BATCH_SETTING) == "5m"


def test_cli_writes_full_result(spark, data_dir, output):
    main(["exact_duplicate_groups", "--data-dir", data_dir, "--output", output])
    assert (
        spark.read.parquet(output).count()
        == read_table(spark, data_dir, "documents").count()
    )
