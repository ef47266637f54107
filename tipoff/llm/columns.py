"""Column expressions shared across operators."""

import string
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    inline,
    lit,
    make_valid_utf8,
    translate,
    try_element_at,
)


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`{}`".format(name.replace("`", "``")))


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return all columns except `names` (case-insensitive), so an operator can replace those."""
    excluded = {name.lower() for name in names}
    return [quoted_col(name) for name in df.columns if name.lower() not in excluded]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add an expensive struct's fields as columns, evaluating it once regardless of later use."""
    fields = inline(array(struct))
    return df.select(*columns_except(df, df.select(fields).columns), fields)


def sanitize_utf8(text: Column | str) -> Column:
    """Make text safe for Python: replace null with an empty string, invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def map_lookup(key: Column | str, mapping: Mapping[str, object]) -> Column:
    """Look up `key` in a small literal map, returning null if it is missing."""
    if not mapping:
        return lit(None)
    return try_element_at(
        create_map(*(lit(x) for item in mapping.items() for x in item)), key
    )
