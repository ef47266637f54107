"""Sorting and row numbering without moving a whole table or group into one partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, row_number

from tipoff.core.relational import aggregate
from tipoff.core.storage import checkpoint


def range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and sort `df`, adding `range_no` (the partition ID) and `row_no`.

    `row_no` is consecutive within a partition. Range boundaries are sampled, so the result is
    checkpointed: every downstream use must see the same partitioning.
    """
    return checkpoint(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .selectExpr(
            "*",
            "spark_partition_id() AS range_no",
            "monotonically_increasing_id() AS row_no",
        )
    )


def range_offset(count_col: str, by: Sequence[str]) -> Column:
    """Sum `count_col` over the group's preceding ranges. Expects one row per group and range."""
    window = (
        Window.partitionBy(*by)
        .orderBy("range_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(count_col).over(window), lit(0))


def with_position(
    df: DataFrame, order_by: Sequence[Column], by: Sequence[str] = ()
) -> DataFrame:
    """Add `position`, a 1-based row number within each group. The `by` columns must be non-null.

    `row_number` would sort a whole group in one task. Instead, each range partition is numbered
    independently, and only the per-range counts are combined.
    """
    sorted_df = range_partition_and_sort(df, [*by, *order_by])
    join_keys = [*by, "range_no"]
    ranges_df = aggregate(
        sorted_df, join_keys, "count(1) AS range_size", "min(row_no) AS first_row_no"
    )
    offsets_df = ranges_df.withColumn("rows_before", range_offset("range_size", by))
    return sorted_df.join(offsets_df, join_keys, "left").selectExpr(
        *df.columns, "rows_before + row_no - first_row_no + 1 AS position"
    )


def top_n_rows(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first `n` rows in the given order, numbered by `position`, without a full sort."""
    position = row_number().over(Window.orderBy(*order_by)).alias("position")
    return df.orderBy(*order_by).limit(n).select(position, "*")


def preview(df: DataFrame, order_by: Sequence[str], n: int) -> DataFrame:
    """Like `top_n_rows`, but optimized for a wide stored table with non-null `order_by` columns.

    Only the sort columns are scanned in full. Their top values are then pushed down as a filter,
    which lets the reader skip most of the table.
    """
    top_keys = df.select(*order_by).orderBy(*order_by).take(n)
    for name, values in zip(order_by, zip(*top_keys)):
        if isinstance(values[0], int | str):
            df = df.where(col(name).isin(*set(values)))
    return top_n_rows(df, order_by, n)
