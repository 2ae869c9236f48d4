"""Tests for license notice detection. The surrounding texts and the long license are synthetic."""

import math
import random
import re
from itertools import product

from tests.compare import assert_rows_equal, collect_rows, fetch_sql_rows
from tests.frames import frame
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    assert_no_python_udfs,
    documents,
    random_words,
    with_extra_columns,
)
from tillroll.llm import licenses
from tillroll.llm.queries import document_licenses

TEMPLATE_SCHEMA = "license string, text string"


def shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:], words[2:]))


def test_sample_document_licenses_match_brute_force(spark, data_dir):
    templates = [(name, shingles(text)) for name, text in licenses.COMMON_NOTICES]
    expected = []
    for doc_id, text in fetch_sql_rows("SELECT doc_id, text FROM documents", data_dir):
        doc_shingles = shingles(text)
        names = {
            name
            for name, template in templates
            if len(template & doc_shingles) >= 0.8 * len(template)
        }
        expected.append((doc_id, sorted(names)))
    assert sum(bool(names) for _, names in expected) > 10
    assert_rows_equal(
        document_licenses(spark, data_dir).select("doc_id", "licenses"), expected
    )


def test_detects_notice_at_every_word_offset(spark):
    filler = random_words(random.Random(1), 200)
    notices = {
        "All-Rights-Reserved": "ALL rights\nreserved.",
        "CC-BY-NC-4.0": "(cc by-nc 4.0)",
    }
    cases = [(name, offset) for name in notices for offset in range(len(filler) + 1)]
    docs = documents(
        " ".join([*filler[:offset], notices[name], *filler[offset:]])
        for name, offset in cases
    )
    matches_df = licenses.find_license_matches(
        docs, licenses.common_notice_templates(spark)
    )
    assert_no_python_udfs(matches_df)
    assert_rows_equal(
        matches_df,
        [(doc_id, name, 1.0, offset) for doc_id, (name, offset) in enumerate(cases)],
    )


def test_modified_license_matches_down_to_containment_threshold(any_size):
    rng = random.Random(1)
    terms = random_words(rng, 102)
    filler = random_words(rng, 1000)
    modified_terms = [*terms[:50], "amended", *terms[51:]]
    texts = [
        filler + modified_terms,
        terms[:82],
        terms[:81],
        terms[:60] + filler + terms[50:],
    ]
    templates = frame(TEMPLATE_SCHEMA, [("Long", " ".join(terms))])
    matches_df = licenses.find_license_matches(
        documents(map(" ".join, texts)), templates
    )
    assert_rows_equal(matches_df, [(0, "Long", 0.97, 1000), (1, "Long", 0.8, 0)])


def test_band_count_bounds_false_negative_rate_for_any_notice_length():
    for min_shingles, containment in product([1, 2, 5, 100], [0.1, 0.5, 0.8, 1]):
        bands = licenses.required_band_count(min_shingles, containment, 1e-4)
        for size in range(min_shingles, 200):
            collision_prob = math.ceil(containment * size) / (
                size + licenses.WINDOW_SHINGLES - 1
            )
            assert (1 - collision_prob) ** bands <= 1e-4


def test_returns_a_result_for_every_edge_case_row(spark):
    two_notices = "under the MIT license, all rights reserved"
    rows = [
        (1, None),
        (2, ""),
        (3, two_notices),
        (3, two_notices),
        (None, "word " * 300_000 + "CC BY 4.0"),
    ]
    docs = with_extra_columns(
        frame(DOCUMENT_SCHEMA, rows), "license", "words", "key", "band"
    )
    invalid_df = frame(
        TEMPLATE_SCHEMA, [(None, "word word word"), ("x", None), ("y", "word word")]
    )
    templates = (
        licenses.common_notice_templates(spark)
        .union(licenses.common_notice_templates(spark))
        .union(invalid_df)
    )
    assert_rows_equal(
        licenses.scan_licenses(docs, templates),
        [(doc_id, [], None, None, None) for doc_id in (1, 2)]
        + [(3, ["All-Rights-Reserved", "MIT"], "MIT", 1.0, 0)] * 2
        + [(None, ["CC-BY-4.0"], "CC-BY-4.0", 1.0, 300_000)],
    )


def test_returns_no_matches_without_templates():
    docs = documents(["all rights reserved"])
    assert (
        collect_rows(licenses.find_license_matches(docs, frame(TEMPLATE_SCHEMA, [])))
        == []
    )
