"""Field parsing for hand-written CSV lines that Spark's CSV reader would repair or reject."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, transform, when

# Matches a field and its trailing comma: either a quoted value, which may contain commas and
# doubled quotes, or any text up to the next comma. Possessive quantifiers prevent a stack
# overflow on long fields.
_FIELD_PATTERN = r' *+("(?:[^"]++|"")*+" *+|[^,]*+),'


def _unquote(field: str) -> str:
    return f"substr(trim({field}), 2, length(trim({field})) - 2)"


def _is_quoted(field: str) -> str:
    return f"""trim({field}) LIKE '"%"'"""


def split_quoted_fields(line: str) -> Column:
    """Split a line into trimmed fields, allowing commas and doubled quotes inside quoted fields."""
    fields = f"regexp_extract_all({line} || ',', '{_FIELD_PATTERN}')"
    value_expr = (
        f"""IF({_is_quoted("f")}, replace({_unquote("f")}, '""', '"'), trim(f))"""
    )
    return expr(f"transform({fields}, f -> {value_expr})")


def split_plain_fields(line: str) -> Column:
    """Split a line on every comma, then trim each field and strip one pair of enclosing quotes."""
    value_expr = f"IF({_is_quoted('f')}, {_unquote('f')}, trim(f))"
    return expr(f"transform(split({line}, ','), f -> {value_expr})")


def missing_as_null(fields: Column, null_value: str) -> Column:
    """Replace fields that are empty or equal to `null_value` with null."""
    return transform(fields, lambda field: when(~field.isin("", null_value), field))
