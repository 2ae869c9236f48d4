"""Grouping key helpers: empty checks, default values and normalization."""

import re
import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, NumericType

# Default values for blank keys in store items.
KEY_DEFAULTS = {
    "category": "UNKNOWN_CATEGORY",
    "region": "UNKNOWN_REGION",
    "product_id": "UNKNOWN_PRODUCT",
}

# Unicode whitespace, excluding the four ASCII separators that Python's \s also matches.
_WHITE_SPACE = re.compile(r"[^\S\x1c-\x1f]+")


def is_non_empty(col_name: str) -> Column:
    """Return true if a string column is neither null nor empty, otherwise false."""
    return F.col(col_name).isNotNull() & (F.col(col_name) != "")


def key_or_default(col_name: str, source_type: DataType) -> Column:
    """Return the key as a string, or its default if null, empty, zero, non-finite or false."""
    key = F.col(col_name)
    key_str = key.cast("string")
    if isinstance(source_type, BooleanType):
        is_valid = key
    elif isinstance(source_type, NumericType):
        is_valid = (key != 0) & (F.abs(key.cast("double")) < float("inf"))
    else:
        is_valid = key_str != ""
    return F.when(is_valid, key_str).otherwise(KEY_DEFAULTS[col_name])


def normalize_key(key: Column) -> Column:
    """Normalize to NFC, collapse and trim whitespace, and uppercase independently of locale.

    Spark has no NFC normalization, so this runs as a Python UDF. Apply it after aggregation.
    """
    return F.arrow_udf(_normalize_key_batch, "string")(key.cast("string"))


def _normalize_key_batch(keys: pa.Array) -> pa.Array:
    encoded = keys.dictionary_encode()
    normalized = [
        _WHITE_SPACE.sub(" ", unicodedata.normalize("NFC", key)).strip(" ").upper()
        for key in encoded.dictionary.to_pylist()
    ]
    return pa.array(normalized, keys.type).take(encoded.indices)
