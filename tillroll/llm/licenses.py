"""Detect license notices anywhere in a text using MinHash LSH over small sliding windows.

Texts and templates are tokenized into lowercase alphanumeric words and split into three-word
shingles. A template is a candidate for a window when their MinHash values match in any band. The
passage around the window is then verified against the template's exact shingles. Only candidate
passages are shuffled.

A notice may be much shorter or longer than a window, so Jaccard similarity is low and each band
uses a single MinHash value. Suppose a passage contains c of a template's n shingles. In each band,
the template's minimum-hash shingle is one of those c and is also the minimum of its w-shingle
window with probability at least c / (n + w - 1). ``required_band_count`` derives the number of
bands from the worst case.
"""

import math
import random

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import create_literal_df
from tillroll.operators.joins import join_lookup
from tillroll.runtime.checkpoints import MeasuredFrame, measure, materialize

SHINGLE_WORDS = 3
WINDOW_SHINGLES = 4
WINDOW_STRIDE = 2

# Common notice text for each license, labeled with its SPDX identifier where one exists.
COMMON_NOTICES = (
    ("AGPL-3.0", "GNU Affero General Public License, version 3"),
    ("All-Rights-Reserved", "All rights reserved"),
    ("Apache-2.0", "under the Apache License, Version 2.0"),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification",
    ),
    ("CC-BY-4.0", "CC BY 4.0"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0"),
    ("CC-BY-NC-4.0", "CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0"),
    ("CC-BY-ND-4.0", "CC BY-ND 4.0"),
    ("CC-BY-SA-4.0", "CC BY-SA 4.0"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("GPL-2.0", "GNU General Public License, version 2"),
    ("GPL-3.0", "GNU General Public License, version 3"),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose",
    ),
    ("LGPL-3.0", "Lesser General Public License, version 3"),
    ("MIT", "under the MIT License"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
    ),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

_MIN_PASSAGE_STEP = 64
_LOW_32_BITS = (1 << 32) - 1


def common_notice_templates(spark: SparkSession) -> DataFrame:
    """Return ``COMMON_NOTICES`` as a DataFrame of templates."""
    return create_literal_df(spark, COMMON_NOTICES, "license string, text string")


def required_band_count(
    min_shingles: int, min_containment: float, miss_probability: float
) -> int:
    """Return the band count needed to find matching templates with at least ``min_shingles``."""
    if not (0 < min_containment <= 1 and 0 < miss_probability < 1):
        raise ValueError(
            "min_containment and miss_probability must lie between 0 and 1"
        )
    min_overlap = max(min_containment * min_shingles, 1)
    collision_prob = min_overlap / (
        max(min_shingles, 1 / min_containment) + WINDOW_SHINGLES - 1
    )
    return math.ceil(math.log(miss_probability) / math.log1p(-collision_prob))


def find_license_matches(
    docs: DataFrame,
    templates: DataFrame,
    min_containment: float = 0.8,
    miss_probability: float = 1e-4,
) -> DataFrame:
    """Return one row per ``doc_id`` and matching ``license`` from ``templates(license, text)``.

    ``containment`` is the highest fraction of a template's shingles found in a single passage, and
    ``first_word`` is the zero-based word index where the match starts. A passage is at least three
    times as long as the longest template. Texts and templates that are null or shorter than three
    words never match. Rows with the same id, including a null id, count as one document.
    """
    prepared = _prepare_templates(templates)
    num_bands = required_band_count(
        prepared.metrics["fewest"] or 1, min_containment, miss_probability
    )
    step = max((prepared.metrics["most"] or 0) + SHINGLE_WORDS, _MIN_PASSAGE_STEP)
    # Multiplying by an odd number permutes the 32-bit hashes. Each band uses its own multiplier.
    multipliers = random.Random(0).sample(range(1, 1 << 31, 2), num_bands)
    band_col = F.explode(F.lit(multipliers).cast("array<bigint>")).alias("band")

    template_minhash = F.array_min(F.transform("hashes", _permute_hash))
    index_df = prepared.frame.select("*", band_col).select(
        _band_key(template_minhash), "template"
    )
    hash_names = [f"hash_{i}" for i in range(WINDOW_SHINGLES)]
    window_minhash = F.least(*[_permute_hash(F.col(name)) for name in hash_names])
    candidates_df = (
        _explode_windows(_split_passages(docs, step), hash_names)
        .select("*", band_col)
        .select("doc_id", "start", "words", _band_key(window_minhash))
        .join(measure(index_df).join_side(), "key")
        .select("doc_id", "start", "words", "template")
        .distinct()
    )

    template_shingles = prepared.select("template", "license", wanted="shingles")
    overlap_df = (
        join_lookup(candidates_df, template_shingles, ["template"])
        .withColumn("present", _shingles(F.col("words")))
        .withColumn("found", F.array_intersect("present", "wanted"))
    )
    containment = F.size("found") / F.size("wanted")
    first_word = F.col("start") + F.array_position("present", F.get("found", 0)) - 1
    return (
        overlap_df.groupBy("doc_id", "license")
        .agg(
            F.max(containment).alias("containment"),
            F.min_by(first_word, F.struct(-containment, first_word)).alias(
                "first_word"
            ),
        )
        .filter(F.col("containment") >= min_containment)
    )


def scan_licenses(
    docs: DataFrame, templates: DataFrame, **match_options: float
) -> DataFrame:
    """Return each row's ``doc_id``, sorted ``licenses`` and best ``find_license_matches`` result.

    The best match has the highest containment, with ties broken by earliest position. Its
    ``license``, ``containment`` and ``first_word`` are null for documents with no notice.
    """
    sort_key = F.struct(-F.col("containment"), "first_word", "license", "containment")
    matches = materialize(
        find_license_matches(docs, templates, **match_options)
        .groupBy("doc_id")
        .agg(
            F.array_sort(F.collect_list("license")).alias("all"),
            F.min(sort_key).alias("best"),
        )
    )
    return join_lookup(
        docs.select("doc_id"), matches, ["doc_id"], "left", null_safe=True
    ).select(
        "doc_id",
        F.coalesce("all", F.array().cast("array<string>")).alias("licenses"),
        *("best.license", "best.containment", "best.first_word"),
    )


def _prepare_templates(templates: DataFrame) -> MeasuredFrame:
    """Return each valid ``template`` with its ``license``, distinct ``shingles`` and ``hashes``."""
    words = F.col("words")
    tokenized_df = (
        templates.select("license", _tokenize(F.col("text"))).dropna().distinct()
    )
    shingled_df = tokenized_df.filter(F.size(words) >= SHINGLE_WORDS).select(
        F.xxhash64("license", words).alias("template"),
        "license",
        F.array_distinct(_shingles(words)).alias("shingles"),
        F.transform(
            _shingle_starts(words), lambda pos: _shingle_hash(words, pos)
        ).alias("hashes"),
    )
    return materialize(
        shingled_df, fewest=F.min(F.size("shingles")), most=F.max(F.size("shingles"))
    )


def _split_passages(docs: DataFrame, step: int) -> DataFrame:
    """Split texts into chunks of ``step`` words, with up to ``step`` words of context on each side.

    ``start`` is the passage's word offset in the text. Within the passage, the chunk itself runs
    from ``first`` to ``last``.
    """
    words, chunk_start = F.col("words"), F.col("cut")
    left_context = F.least(chunk_start, F.lit(step))
    tokenized_df = docs.select("doc_id", _tokenize(F.col("text")))
    return tokenized_df.withColumn(
        "cut", F.explode(_shingle_starts(words, step))
    ).select(
        "doc_id",
        (chunk_start - left_context).alias("start"),
        F.slice(words, chunk_start - left_context + 1, left_context + 2 * step).alias(
            "words"
        ),
        left_context.alias("first"),
        (
            left_context
            + F.least(F.size(words) - SHINGLE_WORDS - chunk_start, F.lit(step - 1))
        ).alias("last"),
    )


def _explode_windows(passages: DataFrame, hash_names: list[str]) -> DataFrame:
    """Return one row per window, with its shingle hashes in the columns named by ``hash_names``."""
    window_start = F.explode(F.sequence("first", "last", F.lit(WINDOW_STRIDE))).alias(
        "at"
    )
    hash_cols = [
        _shingle_hash(F.col("words"), F.col("at") + i).alias(name)
        for i, name in enumerate(hash_names)
    ]
    return passages.select("*", window_start).select(
        "doc_id", "start", "words", *hash_cols
    )


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0).alias(
        "words"
    )


def _shingle_starts(words: Column, step: int = 1) -> Column:
    last_start = F.size(words) - SHINGLE_WORDS
    return F.when(last_start >= 0, F.sequence(F.lit(0), last_start, F.lit(step)))


def _shingle_words(words: Column, pos: Column) -> list[Column]:
    return [F.get(words, pos + i) for i in range(SHINGLE_WORDS)]


def _shingles(words: Column) -> Column:
    starts = _shingle_starts(words)
    return F.transform(
        starts, lambda pos: F.concat_ws(" ", *_shingle_words(words, pos))
    )


def _shingle_hash(words: Column, pos: Column) -> Column:
    return F.xxhash64(*_shingle_words(words, pos)).bitwiseAND(_LOW_32_BITS)


def _permute_hash(shingle_hash: Column) -> Column:
    return (shingle_hash * F.col("band")).bitwiseAND(_LOW_32_BITS)


def _band_key(minhash: Column) -> Column:
    return F.shiftleft("band", 32).bitwiseOR(minhash).alias("key")
