"""Allow or block URLs using site rules, falling back to mined association rules.

A URL's host starts after the first ``://`` and ends at ``/``, ``?``, ``#`` or the end of the
string; only ASCII letters are lowercased. The path runs from there to ``?``, ``#`` or the end. A
null URL or one without ``://`` has an empty host and path, no tokens, and gets the default verdict.
"""

import string
from collections.abc import Iterator
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import create_literal_df
from tillroll.operators.joins import join_lookup
from tillroll.runtime.checkpoints import MeasuredFrame, checkpoint, measure, materialize

ALLOW, BLOCK = "allow", "block"

_RULE_COUNT_SCHEMA = (
    "tokens array<string>, verdict string, confidence double, count bigint"
)
_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_VERDICT_PREFIX = "verdict="


def url_host(url: Column) -> Column:
    """Extract the host from a URL."""
    return _lowercase_ascii(_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path from a URL."""
    return _url_part(url, 2)


def url_tokens(url: Column) -> Column:
    """Extract distinct alphanumeric tokens, prefixed by URL component, e.g. ``host:shop``."""

    def extract_tokens(name: str, group: int) -> Column:
        tokens = F.regexp_extract_all(
            F.lower(_url_part(url, group)), F.lit(r"[\p{L}\p{N}]+"), 0
        )
        return F.transform(tokens, lambda token: F.concat(F.lit(f"{name}:"), token))

    return F.array_distinct(
        F.concat(
            extract_tokens("host", 1),
            extract_tokens("path", 2),
            extract_tokens("query", 3),
        )
    )


def mine_url_rules(
    examples: DataFrame,
    min_support: float = 0.002,
    min_confidence: float = 0.8,
    min_examples: int = 10,
    max_combination: int = 12,
) -> DataFrame:
    """Mine token-to-verdict association rules from ``examples(url, verdict)``.

    Returns ``tokens`` (rarest first), ``verdict``, ``confidence`` and ``support``. Each rule has a
    support of at least ``min_support`` and at least ``min_examples`` supporting examples. Examples
    are deduplicated, and those containing a null are dropped.

    FP-growth enumerates all 2^n subsets of a URL's n frequent tokens, so it only runs on "narrow"
    URLs, with at most ``max_combination`` of them. The remaining "wide" URLs are mined level-wise,
    pruning only dominated rules. This threshold does not affect any verdict.
    """
    labelled = materialize(examples.select("url", "verdict").dropna().distinct())
    min_count = max(min_support * labelled.rows, min_examples, 1)
    occurrences = labelled.frame.withColumn(
        "token", F.explode(url_tokens(F.col("url")))
    )
    frequent_tokens = materialize(
        occurrences.groupBy("token").count().filter(F.col("count") >= min_count)
    )
    baskets = materialize(
        join_lookup(occurrences, frequent_tokens, ["token"])
        .groupBy("url", "verdict")
        .agg(_collect_tokens_by_rarity().alias("present"))
        .select(
            "verdict", "present", (F.size("present") > max_combination).alias("wide")
        ),
        wide=F.count_if("wide"),
    )
    rules = _mine_narrow_url_rules(baskets, frequent_tokens, min_count, min_confidence)
    if baskets.metrics["wide"]:
        # FP-growth skipped the wide URLs, so it undercounts any rule that matches one.
        rules = checkpoint(rules)
        undercounted = _join_matching_rules(
            baskets.frame.filter("wide").select("present"), rules
        )
        fully_counted = rules.join(
            undercounted.select("tokens").distinct(), "tokens", "left_anti"
        )
        rules = reduce(
            DataFrame.unionByName,
            _mine_wide_url_rules(baskets.frame, min_count),
            fully_counted,
        )
    support = F.try_divide("count", F.lit(labelled.rows)).alias("support")
    confident_rules = rules.filter(F.col("confidence") >= min_confidence)
    return confident_rules.select("tokens", "verdict", "confidence", support)


def classify_urls(
    pages: DataFrame,
    site_rules: DataFrame,
    mined_rules: DataFrame,
    default: str = ALLOW,
) -> DataFrame:
    """Assign a verdict to each row of ``pages(page_id, url)``, preserving duplicates.

    A rule in ``site_rules(host, path, verdict)`` matches its host and all subdomains when its path
    is a prefix of the URL's path. The longest match wins. If none matches, the ``mined_rules``
    whose tokens all occur in the URL are ranked by confidence, then support. Ties resolve to
    blocking. Rules with a null field or no tokens are ignored.

    Returns ``page_id``, ``host``, ``path``, the site ``rule``, the ``verdict``, and the best
    ``mined_rule`` with its ``confidence``.
    """
    url = F.col("url")
    urls = checkpoint(pages.select("url").dropna().distinct())
    classified = pages.select("page_id", "url")
    for best_rules in (
        _best_site_rules(urls, site_rules),
        _best_mined_rules(urls, mined_rules),
    ):
        classified = join_lookup(
            classified, best_rules, ["url"], "left", key_source=pages
        )
    return classified.select(
        "page_id",
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        F.col("site.rule").alias("rule"),
        F.coalesce("site.verdict", "mined.verdict", F.lit(default)).alias("verdict"),
        F.col("mined.rule").alias("mined_rule"),
        F.col("mined.confidence").alias("confidence"),
    )


def _mine_narrow_url_rules(
    baskets: MeasuredFrame,
    frequent_tokens: MeasuredFrame,
    min_count: float,
    min_confidence: float,
) -> DataFrame:
    """Run FP-growth on the narrow baskets and return each rule with its support ``count``."""
    narrow_count = baskets.rows - baskets.metrics["wide"]
    if narrow_count < min_count:
        return create_literal_df(baskets.frame.sparkSession, [], _RULE_COUNT_SCHEMA)
    items = F.array_append(
        "present", F.concat(F.lit(_VERDICT_PREFIX), "verdict")
    ).alias("items")
    # Subtract an epsilon so rounding error cannot raise the minimum count by one.
    fp_growth = FPGrowth(
        minSupport=(min_count - 1e-6) / narrow_count, minConfidence=min_confidence
    )
    model = fp_growth.fit(baskets.frame.filter(~F.col("wide")).select(items))

    consequent = F.col("consequent")[0]
    rules = model.associationRules.filter(
        consequent.startswith(_VERDICT_PREFIX)
    ).select(
        "antecedent",
        F.explode("antecedent").alias("token"),
        F.substr(consequent, F.lit(len(_VERDICT_PREFIX) + 1)).alias("verdict"),
        "confidence",
        F.round(F.col("support") * narrow_count).cast("bigint").alias("backers"),
    )
    return (
        join_lookup(rules, frequent_tokens, ["token"])
        .groupBy("antecedent", "verdict", "confidence", "backers")
        .agg(_collect_tokens_by_rarity().alias("tokens"))
        .select("tokens", "verdict", "confidence", F.col("backers").alias("count"))
    )


def _mine_wide_url_rules(baskets: DataFrame, min_count: float) -> Iterator[DataFrame]:
    """Yield the rules matching a wide URL, one itemset size at a time, counted over all baskets.

    An itemset is only extended with a more frequent token that some of its examples lack. A token
    they all share would lengthen it and its extensions without improving confidence or support.
    """
    projected_baskets = baskets.withColumns(
        {"tokens": F.array().cast("array<string>"), "examples": F.lit(0).cast("bigint")}
    )
    itemset_window = Window.partitionBy("tokens")
    while True:
        candidates = projected_baskets.select(
            "*", F.posexplode("present").alias("place", "token")
        ).select(
            "verdict",
            "wide",
            F.col("examples").alias("before"),
            F.array_append("tokens", F.col("token")).alias("tokens"),
            F.slice("present", F.col("place") + 2, F.size("present")).alias("present"),
        )
        rule_counts = checkpoint(
            candidates.groupBy("tokens", "before", "verdict")
            .agg(F.count("*").alias("count"), F.bool_or("wide").alias("wide"))
            .withColumn("examples", F.sum("count").over(itemset_window))
            .withColumn("wide", F.bool_or("wide").over(itemset_window))
            .filter("wide AND examples != before")
            .filter(F.col("count") >= min_count)
        )
        frequent_itemsets = measure(rule_counts.select("tokens", "examples").distinct())
        if not frequent_itemsets.rows:
            return
        confidence = (F.col("count") / F.col("examples")).alias("confidence")
        yield rule_counts.select("tokens", "verdict", confidence, "count")
        projected_baskets = checkpoint(
            join_lookup(candidates, frequent_itemsets, ["tokens"])
        )


def _best_site_rules(urls: DataFrame, rules: DataFrame) -> MeasuredFrame:
    """Find each URL's longest matching rule, joining on host suffixes up to the max rule depth."""
    valid_rules = rules.select(
        _lowercase_ascii(F.col("host")).alias("domain"), "path", "verdict"
    ).dropna()
    rule_lookup = materialize(
        valid_rules, depth=F.max(F.size(F.split("domain", r"\.")))
    )
    depths = range(1, (rule_lookup.metrics["depth"] or 1) + 1)
    domains = F.array_distinct(
        F.array(*[F.substring_index("host", ".", -n) for n in depths])
    )
    rule = F.concat("domain", "path")
    return materialize(
        urls.withColumn("host", url_host(F.col("url")))
        .select("url", F.explode(domains).alias("domain"))
        .join(rule_lookup.join_side(), "domain")
        .filter(url_path(F.col("url")).startswith(F.col("path")))
        .groupBy("url")
        .agg(
            F.max(F.struct(F.length(rule), "verdict", rule.alias("rule"))).alias("site")
        )
    )


def _best_mined_rules(urls: DataFrame, rules: DataFrame) -> MeasuredFrame:
    non_null_rules = rules.select("tokens", "verdict", "confidence", "support").dropna()
    valid_rules = checkpoint(non_null_rules.filter(F.size("tokens") > 0))
    tokenized = urls.withColumn("present", url_tokens(F.col("url")))
    rule = F.array_join(F.array_sort("tokens"), " ").alias("rule")
    priority = F.struct("confidence", "support", "verdict", -F.size("tokens"), rule)
    matches = _join_matching_rules(tokenized, _drop_dominated_rules(valid_rules))
    return materialize(matches.groupBy("url").agg(F.max(priority).alias("mined")))


def _join_matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each URL to the rules whose ``tokens`` are a subset of its ``present`` tokens.

    The join uses an inverted index keyed on each rule's rarest token.
    """
    index = materialize(rules.withColumn("token", F.get("tokens", 0)))
    return (
        urls.withColumn("token", F.explode_outer("present"))
        .join(index.join_side(), "token")
        .filter(F.size(F.array_except("tokens", "present")) == 0)
    )


def _drop_dominated_rules(rules: DataFrame) -> DataFrame:
    """Drop a rule if another rule with one of its tokens removed ranks at least as high."""
    priority = F.struct("confidence", "support", "verdict")
    parent_rules = rules.select(
        F.array_sort("tokens").alias("fewer"), priority.alias("rival")
    )
    return (
        rules.withColumn("token", F.explode("tokens"))
        .withColumn("fewer", F.array_sort(F.array_remove("tokens", F.col("token"))))
        .join(parent_rules, "fewer", "left")
        .groupBy(*rules.columns)
        .agg(F.count_if(F.col("rival") >= priority).alias("better"))
        .filter(F.col("better") == 0)
        .drop("better")
    )


def _collect_tokens_by_rarity() -> Column:
    return F.array_sort(F.collect_list(F.struct("count", "token")))["token"]


def _url_part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PATTERN, group), F.lit(""))


def _lowercase_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
