"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.frames import frame, get_plan_operators

DOCUMENT_SCHEMA = "doc_id bigint, text string"

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at zero."""
    return frame(DOCUMENT_SCHEMA, enumerate(texts))


def with_extra_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add the named columns, a column whose name needs escaping, and a map column."""
    extra_columns = {name: F.lit("extra") for name in (*column_names, "a.b `c`")}
    return df.withColumns({**extra_columns, "tags": F.create_map(F.lit("k"), F.lit(1))})


def random_words(rng: random.Random, count: int) -> list[str]:
    """Generate ``count`` random words of two to nine letters."""
    return [
        "".join(rng.choices("abcdeéfghilmnorstu", k=rng.randint(2, 9)))
        for _ in range(count)
    ]


def words_of(text: str | None) -> list[str]:
    """Split ``text`` on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )


def assert_no_python_udfs(df: DataFrame) -> None:
    """Assert that no operator in the physical plan runs Python."""
    assert [
        op for op in get_plan_operators(df) if re.search("Python|Pandas|Arrow", op)
    ] == []
