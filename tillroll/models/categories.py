"""Predict a product's category from its name.

The model is a decision list (Yarowsky, 1994): each word maps to its most frequent category, and a
name is classified by its highest-confidence word. Product names usually contain one informative
noun among brands, adjectives and codes, whose weak evidence would only add noise if summed. The
model is a table with one row per word, so the vocabulary size is unbounded.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import start_of_day
from tillroll.functions.keys import is_non_empty
from tillroll.operators.joins import join_lookup
from tillroll.operators.summaries import (
    CELL_KEYS,
    merge_partial_aggregates,
    aggregate_sales,
)
from tillroll.runtime.checkpoints import MeasuredFrame, checkpoint, materialize

# Pseudo-count of counterexamples added to each word, which lowers the confidence of rare words.
_CONFIDENCE_SMOOTHING = 3


def label_names(sales: DataFrame, test_from: date) -> DataFrame:
    """Label each product name with its most frequent ``known_category`` and its ``split``.

    Names first loaded on or after ``test_from`` are held out as ``test``, so the model is
    evaluated on products newer than any in the training set.
    """
    category = F.when(is_non_empty("category"), F.col("category"))
    category_counts = (
        sales.filter(is_non_empty("product_name"))
        .groupBy("product_name", category.alias("category"))
        .agg(F.count("*").alias("votes"), F.min("loaded_at").alias("first_loaded"))
    )
    known_category = _most_frequent_category()["category"]
    split = (
        F.when(known_category.isNull(), "unlabelled")
        .when(F.min("first_loaded") >= start_of_day(test_from), "test")
        .otherwise("train")
    )
    return category_counts.groupBy("product_name").agg(
        known_category.alias("known_category"), split.alias("split")
    )


def learn_word_rules(names: DataFrame) -> MeasuredFrame:
    """Learn one ``rule`` per ``word`` from ``product_name`` and ``known_category``."""
    category_counts = (
        names.select(
            _explode_words().alias("word"), F.col("known_category").alias("category")
        )
        .groupBy("word", "category")
        .agg(F.count("*").alias("votes"))
    )
    confidence = F.max("votes") / (F.sum("votes") + _CONFIDENCE_SMOOTHING)
    risk = F.when(F.col("word") != "", 1 - confidence).otherwise(1.0)
    rule = F.struct(
        risk.alias("risk"), _most_frequent_category()["category"].alias("category")
    )
    return materialize(category_counts.groupBy("word").agg(rule.alias("rule")))


def predict_categories(names: DataFrame, rules: MeasuredFrame) -> DataFrame:
    """Add ``predicted_category`` to distinct rows that have a ``product_name``."""
    words = names.withColumn("word", _explode_words())
    return (
        join_lookup(words, rules, ["word"], "left")
        .groupBy(*names.columns)
        .agg(F.min("rule")["category"].alias("predicted_category"))
    )


def categorize_names(sales: DataFrame, test_from: date) -> DataFrame:
    """Fit on the ``train`` split and predict a category for every product name in ``sales``."""
    names = checkpoint(label_names(sales, test_from))
    return predict_categories(
        names, learn_word_rules(names.filter(F.col("split") == "train"))
    )


def summarize_with_imputed_categories(sales: DataFrame) -> DataFrame:
    """Aggregate sales by category and region, imputing missing categories from product names.

    Each name uses its most frequent known category, or a predicted one if it has none.
    ``placed_rows`` and ``placed_sales`` report the imputed portion of each group. Sales with
    neither a category nor a name keep a null category.
    """
    names = checkpoint(label_names(sales, test_from=date.max))
    rules = learn_word_rules(names.filter(F.col("split") == "train"))
    predicted = predict_categories(names.filter(F.col("split") != "train"), rules)
    category_lookup = (
        names.filter(F.col("split") == "train")
        .select("product_name", F.col("known_category").alias("category"))
        .union(predicted.select("product_name", "predicted_category"))
    )
    uncategorized = checkpoint(
        aggregate_sales(
            sales.filter(~is_non_empty("category")), ["product_name", "region"]
        )
    )
    imputed = join_lookup(
        uncategorized, materialize(category_lookup), ["product_name"], "left"
    ).withColumns(
        {"placed_rows": F.col("row_count"), "placed_sales": F.col("total_sales")}
    )
    partials = aggregate_sales(sales.filter(is_non_empty("category"))).unionByName(
        imputed, allowMissingColumns=True
    )
    sums = [
        F.zeroifnull(F.sum(name)).alias(name)
        for name in ("placed_rows", "placed_sales")
    ]
    return merge_partial_aggregates(partials, CELL_KEYS, *sums)


def _explode_words() -> Column:
    """Explode the product name into its distinct words, plus the empty string.

    Every name yields the empty string, so its rule predicts the most frequent category overall.
    That rule ranks last and acts as the fallback.
    """
    words = F.split(
        F.concat(F.lower("product_name"), F.lit(" ")), r"[^\p{L}\p{M}\p{N}]+"
    )
    return F.explode(F.array_distinct(words))


def _most_frequent_category() -> Column:
    candidate = F.struct((-F.col("votes")).alias("rarity"), "category")
    return F.min(F.when(F.col("category").isNotNull(), candidate))
