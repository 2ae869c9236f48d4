"""Tests for source mixing: weighted targets and the systematic sampling that meets them."""

import random
from collections import Counter

import pytest

from tests.compare import assert_rows_equal, collect_rows, fetch_sql_rows
from tests.frames import NAN, frame
from tests.llm.corpus import assert_no_python_udfs, with_extra_columns, words_of
from tillroll.llm import mixing
from tillroll.llm.queries import source_mix, standard_mix

SCHEMA = "doc_id bigint, source string, text string"


def reference_source_targets(sizes, weights, budget, max_copies):
    """Allocate the budget by weight, repeatedly capping sources and redistributing the excess."""
    capped = {}
    while True:
        remaining = budget * sum(sizes.values()) - sum(capped.values())
        total_weight = sum(weights[source] for source in sizes if source not in capped)
        shares = {
            source: remaining * weights[source] / total_weight
            for source in sizes
            if source not in capped
        }
        newly_capped = {
            s: max_copies * sizes[s]
            for s in shares
            if shares[s] > max_copies * sizes[s]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


@pytest.mark.parametrize("budget", [0.1, 1.5, 3.0])
def test_targets_match_iterative_redistribution(as_if_large, budget):
    rng = random.Random(1)
    sizes = {None: 0, **{f"s{n}": rng.randint(1, 30) ** 3 for n in range(50)}}
    weights = {source: rng.uniform(0.1, 5) for source in sizes}
    rows = [(source, size, weights[source]) for source, size in sizes.items()]
    sources = frame("source string, source_size bigint, weight double", rows)
    targets = mixing.compute_source_targets(sources, budget, 2).select(
        "source", "target"
    )
    assert dict(collect_rows(targets)) == pytest.approx(
        reference_source_targets(sizes, weights, budget, 2)
    )


def test_sample_sources_are_within_one_document_of_target(spark, data_dir):
    texts = fetch_sql_rows("SELECT doc_id, text FROM documents", data_dir)
    plan = source_mix(spark, data_dir).toPandas()
    assert dict(zip(plan.doc_id, plan["size"])) == {
        doc_id: len(words_of(text)) for doc_id, text in texts
    }
    sources = plan.groupby("source")
    sizes = sources["size"].sum().to_dict()
    targets = reference_source_targets(
        sizes, dict(zip(sorted(sizes), [3, 1, 2] * len(sizes))), 1.5, 2
    )
    assert sources.target.max().to_dict() == pytest.approx(targets)
    assert (
        (sources.taken.sum() - sources.target.max()).abs() <= sources["size"].max()
    ).all()
    assert ((plan.copies - plan.target / plan.source_size).abs() < 1).all()


def test_sampling_depends_on_seed_but_not_partitioning(configure, as_if_large):
    docs = frame(SCHEMA, [(n, "hot", "w " * (n % 9)) for n in range(3000)])

    def get_copy_counts(df, seed):
        plan = mixing.plan_mix(
            df, mixing.fixed_weights({"hot": 1}), budget=0.37, seed=seed
        )
        assert_no_python_udfs(plan)
        return dict(collect_rows(plan.select("doc_id", "copies")))

    baseline = get_copy_counts(docs, seed=0)
    assert sum(baseline.values()) == 1110
    configure({"spark.sql.shuffle.partitions": "3"})
    assert (
        get_copy_counts(docs.repartition(7), seed=0)
        == baseline
        != get_copy_counts(docs, seed=1)
    )


def test_round_robin_weights_follow_code_point_order_with_nulls_last():
    sources = ["B", "a", "Ａ", "🛒", None]
    plan = mixing.plan_mix(
        frame(SCHEMA, [(n, source, "w " * 20) for n, source in enumerate(sources)]),
        mixing.round_robin_weights([3, 1, 2]),
    )
    assert_rows_equal(
        plan.select("source", "target"), zip(sources, [30.0, 10.0, 20.0, 30.0, 10.0])
    )


def test_excludes_sources_without_words_or_positive_weight():
    rows = [
        (1, "blank", None),
        (2, "nan", "w"),
        (3, "minus", "w"),
        (4, "new", "w"),
        (5, None, "w"),
    ]
    weight_fn = mixing.fixed_weights({"blank": 9, "nan": NAN, "minus": -1, None: 1})
    plan = mixing.plan_mix(frame(SCHEMA, rows), weight_fn)
    assert_rows_equal(
        plan.select("doc_id", "copies"), [(1, 0), (2, 0), (3, 0), (4, 0), (5, 4)]
    )


def test_emits_planned_copies_of_edge_case_and_duplicate_rows(any_size):
    rows = [(1, None, "same")] * 10 + [
        (None, None, text) for text in ("a", "b", "", None)
    ]
    docs = with_extra_columns(
        frame(SCHEMA, [*rows, (2, None, "w " * 500_000)]), "copies", "size", "row"
    )
    plan = standard_mix(docs)
    mixed_df = mixing.apply_mix(docs, plan)
    assert mixed_df.dtypes == docs.dtypes
    assert_no_python_udfs(mixed_df)
    copy_counts = Counter(
        doc_id for (doc_id,) in collect_rows(mixed_df.select("doc_id"))
    )
    assert (
        copy_counts == dict(collect_rows(plan.groupBy("doc_id").sum("copies")))
        and copy_counts[1] == 15
    )
