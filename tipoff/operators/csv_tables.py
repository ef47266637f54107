"""Parse CSV files and infer their schemas. Files with the same name belong to one table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, expr, get, lit, when
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructType,
)

from tipoff.core.relational import aggregate, with_positional_names
from tipoff.functions.csv_fields import missing_as_null, split_quoted_fields
from tipoff.functions.text import (
    parse_bigint,
    parse_double,
    parse_iso_date,
    parse_whole_number,
)
from tipoff.sources.schemas import MISSING_TEXT

CSV_SUFFIX = ".csv"

_TYPES = {
    "bigint": LongType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "double": DoubleType(),
    "string": StringType(),
}


def parse_csv_records(lines: DataFrame) -> DataFrame:
    """Split the lines of CSV files into `fields`, which is null for a header or an empty line."""
    fields = missing_as_null(split_quoted_fields("line"), MISSING_TEXT)
    return lines.where(col("file_name").endswith(CSV_SUFFIX)).select(
        expr(f"left(file_name, length(file_name) - {len(CSV_SUFFIX)}) AS table_name"),
        "line_no",
        "header_names",
        when(expr("line_no > header_no AND line != ''"), fields).alias("fields"),
    )


def infer_column_types(records: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values per table and header name, across all files."""
    cells = records.selectExpr(
        "table_name", "fields", "posexplode(header_names) AS (place, column_name)"
    ).selectExpr("table_name", "column_name", "get(fields, place) AS value")
    value = col("value")
    narrowest_type = (
        when(parse_bigint(value).isNotNull(), "bigint")
        .when(parse_double(value).isNotNull(), "double")
        .when(parse_iso_date(value).isNotNull(), "date")
        .when(value.rlike(r"\A(?i:true|false)\z"), "boolean")
        .when(value.isNotNull(), "string")
    )
    column_key = ["table_name", "column_name"]
    type_counts = aggregate(
        cells.withColumn("kind", narrowest_type),
        [*column_key, "kind"],
        "count(value) AS n",
    )
    return aggregate(
        type_counts,
        column_key,
        "sort_array(collect_set(kind)) AS kinds",
        "sum(n) AS n_values",
    ).selectExpr(
        *column_key,
        "CASE WHEN size(kinds) = 1 THEN kinds[0]"
        " WHEN kinds = array('bigint', 'double') THEN 'double' ELSE 'string' END AS inferred_type",
        "n_values",
    )


def catalog(records: DataFrame, column_types: DataFrame) -> DataFrame:
    """Return each table's file count, row count and sorted column names."""
    counts = aggregate(
        records,
        ["table_name"],
        "count_if(line_no = 1) AS n_files",
        "count(fields) AS n_rows",
    )
    names = aggregate(
        column_types, ["table_name"], "sort_array(collect_list(column_name)) AS names"
    )
    return counts.join(names, "table_name", "left").selectExpr(
        *counts.columns, "coalesce(names, array()) AS column_names"
    )


def infer_table_schemas(records: DataFrame, column_types: DataFrame) -> DataFrame:
    """Return each table's `columns` as (name, zero-based occurrence in the header, type) structs."""
    names = (
        records.select("table_name", "header_names")
        .distinct()
        .selectExpr("*", "posexplode_outer(header_names) AS (place, column_name)")
        .selectExpr(
            "table_name",
            "column_name",
            "size(filter(header_names, (name, i) -> i < place AND name = column_name)) AS copy",
        )
    )
    column_expr = "nvl2(column_name, struct(column_name, copy, inferred_type), NULL)"
    names_with_types = names.join(column_types, ["table_name", "column_name"], "left")
    return aggregate(
        names_with_types,
        ["table_name"],
        f"sort_array(collect_set({column_expr})) AS columns",
    )


def deduplicate_column_names(names: Sequence[str], minds_case: bool) -> list[str]:
    """Append underscores to empty or duplicate names. `minds_case` enables case sensitivity."""
    normalise = str if minds_case else str.lower
    reserved_names = {"", *map(normalise, names)}
    unique_names = {}
    for name in names:
        if not name or normalise(name) in unique_names:
            while normalise(name) in reserved_names or normalise(name) in unique_names:
                name += "_"
        unique_names[normalise(name)] = name
    return list(unique_names.values())


def build_storage_schema(
    columns: Sequence[tuple[str, int, str]], minds_case: bool
) -> StructType:
    """Build the storage schema for a table's `columns`.

    The first occurrence of each name keeps the original in its `header` metadata. A stored table
    needs at least one column, so a placeholder string column is added if there are none.
    """
    schema = StructType()
    names = deduplicate_column_names([name for name, *_ in columns], minds_case)
    for (name, occurrence, type_name), unique_name in zip(columns, names):
        schema.add(
            unique_name,
            _TYPES[type_name],
            metadata={} if occurrence else {"header": name},
        )
    return schema if columns else schema.add("_", StringType())


def typed_columns(
    columns: Sequence[tuple[str, int, str]], minds_case: bool
) -> list[Column]:
    """Return expressions that cast a table's records to the schema from `build_storage_schema`.

    Fields are matched across files by header name.
    """

    def get_field(name: str, occurrence: int) -> Column:
        if occurrence == 0:
            return get("fields", array_position("header_names", name).cast("int") - 1)
        matching_fields = F.filter(
            "fields", lambda _, index: get("header_names", index) == name
        )
        return get(matching_fields, occurrence)

    values = [get_field(name, occurrence) for name, occurrence, _ in columns] or [
        lit(None)
    ]
    return [
        value.cast(field.dataType).alias(field.name, metadata=field.metadata)
        for value, field in zip(values, build_storage_schema(columns, minds_case))
    ]


def restore_header_names(table: DataFrame) -> DataFrame:
    """Select a stored table's first column for each header name and restore its original name."""
    positional = with_positional_names(table)
    return positional.select(
        [
            col(positional_name).alias(field.metadata["header"])
            for positional_name, field in zip(positional.columns, table.schema)
            if "header" in field.metadata
        ]
    )


def _resolve_header_column(table: DataFrame, header: str) -> tuple[Column, str]:
    for field in table.schema:
        if field.metadata.get("header", field.name) == header:
            return col(field.name), field.dataType.simpleString()
    return lit(None), "void"


def text_field(table: DataFrame, header: str) -> Column:
    """Return the column for `header` (a plain identifier) as a string, or null if it is missing."""
    return _resolve_header_column(table, header)[0].cast("string").alias(header)


def whole_field(table: DataFrame, header: str) -> Column:
    """Like `text_field`, but return a bigint. Non-integer or overflowing values become null."""
    value, type_name = _resolve_header_column(table, header)
    return (
        value if type_name == "bigint" else parse_whole_number(value.cast("string"))
    ).alias(header)
