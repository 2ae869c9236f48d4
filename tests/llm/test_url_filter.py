"""Tests for URL classification with site rules and mined association rules. URLs are synthetic."""

import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, collect_rows, collect_values
from tests.frames import frame
from tests.llm.corpus import assert_no_python_udfs, with_extra_columns
from tillroll.llm.queries import SITE_RULES
from tillroll.llm.url_filter import classify_urls, mine_url_rules

MINED_RULE_SCHEMA = (
    "tokens array<string>, verdict string, confidence double, support double"
)


def pages(urls):
    return frame("page_id bigint, url string", enumerate(urls))


def make_site_rules(rules=SITE_RULES):
    return frame("host string, path string, verdict string", rules)


def examples(rows):
    return frame("url string, verdict string", rows)


def random_shop_urls(rng, count):
    """Yield (url, verdict) pairs, blocking only URLs with both ``free`` and ``pills``."""
    for i in range(count):
        host = rng.choice(["free", "fair", "top"])
        path = rng.choice(["pills", "tea", "toys"])
        url = f"https://{host}.test/{path}?n={rng.getrandbits(40)}{i}"
        yield url, "block" if (host, path) == ("free", "pills") else "allow"


def test_longest_matching_site_rule_takes_precedence(any_size):
    cases = {
        "http://WWW.Example.ORG/es/x?y#z": (
            "www.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "https://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "https://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "ftp://com/de/\n": ("com", "/de/\n", "com/de/", "block"),
        "https://a.org?to=http://b.com/de/": ("a.org", "", None, "unsure"),
        "https://É.com:80/de/": ("É.com:80", "/de/", None, "unsure"),
        "example.org/es/": ("", "", None, "unsure"),
        "": ("", "", None, "unsure"),
        None: ("", "", None, "unsure"),
    }
    rules_df = make_site_rules(
        [*SITE_RULES, (None, "/", "block"), ("org", None, "block")]
    )
    classified_df = classify_urls(
        pages(cases), rules_df, frame(MINED_RULE_SCHEMA, []), default="unsure"
    )
    assert_no_python_udfs(classified_df)
    assert_rows_equal(
        classified_df,
        [(n, *result, None, None) for n, result in enumerate(cases.values())],
    )


def test_mined_rules_match_brute_force_itemset_counts():
    rows = list(random_shop_urls(random.Random(1), 300))
    transactions, itemsets = [], set()
    for url, verdict in rows:
        host, path = re.search(r"(\w+)\.test/(\w+)", url).groups()
        items = sorted([f"host:{host}", "host:test", f"path:{path}", "query:n"])
        transactions.append((set(items), verdict))
        itemsets.update(
            itemset for size in range(1, 5) for itemset in combinations(items, size)
        )
    expected = []
    for tokens in itemsets:
        verdicts = [verdict for items, verdict in transactions if items >= set(tokens)]
        for verdict in set(verdicts):
            if (count := verdicts.count(verdict)) >= max(30, 0.8 * len(verdicts)):
                expected.append(
                    (" ".join(tokens), verdict, count / len(verdicts), count / 300)
                )
    rules_df = mine_url_rules(
        examples([*rows, *rows[:9], (None, "block"), ("x://y", None)]), 0.1
    )
    assert_rows_equal(
        rules_df.withColumn("tokens", F.array_join(F.array_sort("tokens"), " ")),
        expected,
    )


def test_multi_token_rule_blocks_unseen_urls(any_size):
    rng = random.Random(1)
    rules_df = mine_url_rules(examples(random_shop_urls(rng, 400)))
    urls, verdicts = zip(*random_shop_urls(rng, 200))
    classified_df = classify_urls(pages(urls), make_site_rules([]), rules_df)
    assert_rows_equal(classified_df.select("page_id", "verdict"), enumerate(verdicts))


def test_site_rule_overrides_mined_rule_and_ties_resolve_to_block():
    mined_rules = [
        (["path:a"], "allow", 0.9, 0.1),
        (["path:b", "path:a"], "block", 0.9, 0.1),
    ]
    mined_rules += [
        (["path:c"], "allow", 1.0, 0.1),
        ([], "block", 1.0, 1.0),
        (None, "block", 1.0, 1.0),
    ]
    urls = ["x://a.org/a/b", "x://a.net/a/b", "x://a.net/a/b/c", "x://a.net/b"]
    classified_df = classify_urls(
        pages(urls), make_site_rules(), frame(MINED_RULE_SCHEMA, mined_rules)
    ).orderBy("page_id")
    assert collect_values(classified_df, "verdict") == [
        "allow",
        "block",
        "allow",
        "allow",
    ]
    assert collect_values(classified_df, "mined_rule") == ["path:a path:b"] * 2 + [
        "path:c",
        None,
    ]


def test_mines_and_classifies_long_and_duplicate_urls():
    long_url = "x://" + "a." * 20_000 + "net/" + "/".join(map(str, range(300)))
    rules_df = mine_url_rules(
        examples((f"{long_url}?{n}", "block") for n in range(10)), max_combination=4
    )
    pages_df = frame(
        "page_id bigint, url string", [(None, long_url), (1, long_url), (1, long_url)]
    )
    classified_df = classify_urls(
        with_extra_columns(pages_df, "host", "verdict", "site", "token"),
        make_site_rules(),
        rules_df,
    )
    assert_rows_equal(
        classified_df.select("page_id", "verdict"),
        [(None, "block"), (1, "block"), (1, "block")],
    )


def test_mines_rule_for_rarest_token_in_url_with_many_tokens():
    common_prefix = "/".join(f"f{i}" for i in range(40))
    rows = [(f"x://{common_prefix}/tea?{n}", "allow") for n in range(30)]
    rows += [(f"x://{common_prefix}/pills?{n}", "block") for n in range(10)]
    expected = [("path:tea", "allow", 1.0, 0.75), ("path:pills", "block", 1.0, 0.25)]
    rules_df = mine_url_rules(examples(rows))
    assert_rows_equal(
        rules_df.withColumn("tokens", F.array_join("tokens", " ")), expected
    )


@pytest.mark.parametrize("max_combination", [0, 5])
def test_max_combination_does_not_affect_verdicts(max_combination, as_if_large):
    rng = random.Random(2)
    rows = [
        ("&".join([url, *rng.sample("abcd", rng.randint(0, 3))]), verdict)
        for url, verdict in random_shop_urls(rng, 300)
    ]
    noisy_df = examples(
        (url, "block" if rng.random() < 0.1 else verdict) for url, verdict in rows
    )
    pages_df = pages(url for url, _ in rows)
    expected = collect_rows(
        classify_urls(pages_df, make_site_rules([]), mine_url_rules(noisy_df))
    )
    rules_df = mine_url_rules(noisy_df, max_combination=max_combination)
    assert_rows_equal(classify_urls(pages_df, make_site_rules([]), rules_df), expected)


def test_too_few_examples_produce_no_rules():
    assert collect_rows(mine_url_rules(examples([("x://a/b", "block")]))) == []
