"""Union, aggregation and join helpers that tolerate data skew."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline, struct


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_positional_names(df: DataFrame) -> DataFrame:
    """Rename the columns to `column_0`, `column_1`, etc., which are safe in any expression."""
    return df.toDF(*(f"column_{i}" for i in range(len(df.columns))))


def aggregate(df: DataFrame, by: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Apply `groupBy(by).agg(...)` with SQL expressions, such as `sum(points) AS total`."""
    return df.groupBy(*by).agg(*map(expr, agg_exprs))


def sum_propagating_nulls(
    df: DataFrame, by: Sequence[str], columns: Sequence[str], *agg_exprs: str
) -> DataFrame:
    """Like `aggregate`, but also sum each of `columns`, returning null if any input is null.

    Nulls are tracked in a bitmask. A count per column would double the shuffled row size.
    """
    null_mask_exprs, total_exprs = [], []
    for batch_index, batch in enumerate(batched(columns, 63)):
        mask = " + ".join(
            f"IF({name} IS NULL, {1 << bit}L, 0L)" for bit, name in enumerate(batch)
        )
        null_mask_exprs.append(f"bit_or({mask}) AS gaps_{batch_index}")
        total_exprs += [
            f"IF(getbit(gaps_{batch_index}, {bit}) = 0, {name}, NULL) AS {name}"
            for bit, name in enumerate(batch)
        ]
    sum_exprs = [f"sum({name}) AS {name}" for name in columns]
    aggregated_df = aggregate(df, by, *agg_exprs, *null_mask_exprs, *sum_exprs)
    return aggregated_df.selectExpr(
        *aggregated_df.columns[: len(by) + len(agg_exprs)], *total_exprs
    )


def with_computed_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like `withColumns`, but for large expressions referenced by a downstream filter or join.

    The optimizer would inline such an expression at every reference and infer a constraint for
    every combination of its inputs' aliases. Wrapping it in a generator prevents both.
    """
    struct_col = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(struct_col)))


def with_grand_total(df: DataFrame, key_col: str, *agg_exprs: str) -> DataFrame:
    """Add a grand total row with a null `key_col`, even if `df` is empty.

    `df` must have one row per key. Its other columns are summed unless SQL `agg_exprs` are given.
    """
    value_cols = [name for name in df.columns if name != key_col]
    exploded_df = df.selectExpr(
        f"explode(array({key_col}, NULL)) AS {key_col}", *value_cols
    )
    union_df = union_all(
        [exploded_df, df.sparkSession.sql(f"SELECT NULL AS {key_col}")]
    )
    return aggregate(
        union_df,
        [key_col],
        *(agg_exprs or (f"coalesce(sum({c}), 0) AS {c}" for c in value_cols)),
    )


def find_violations(df: DataFrame, **conditions: str) -> DataFrame:
    """Return each row once per SQL condition it matches, with the condition's name in `problem`."""
    violations_sql = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in conditions.items()
    )
    return df.selectExpr(
        "*", f"explode(array_compact(array({violations_sql}))) AS problem"
    )


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to `order_by`, with nulls sorting first.

    Uses an aggregation instead of a window so that duplicates are reduced before the shuffle.
    """
    latest_expr = f"max_by(struct({', '.join(df.columns)}), struct({', '.join(order_by)})) AS latest"
    return aggregate(df, key_cols, latest_expr).select("latest.*")


def allow_skew_join(lookup_df: DataFrame) -> DataFrame:
    """Rebalance an aggregated DataFrame so that joins to it can use skew join optimization.

    Adaptive query execution splits a skewed key across tasks only if both sides are shuffled for
    the join. An aggregate on the join key is already partitioned and would skip that shuffle.
    """
    return lookup_df.hint("rebalance")


def no_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join to prevent a broadcast when both sides grow with the data.

    Spark estimates table size from file size. Repetitive rows, such as those of a draw, take around
    a hundred times that in the hash table built on the driver and held by every executor.
    A sort-merge join holds one partition at a time and can spill to disk.
    """
    return df.hint("merge")


def fill_nulls_from(
    df: DataFrame, patches_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Fill nulls from `patches_df` and add `n_filled`, the number of values filled in each row.

    `patches_df` must be unique on `join_keys`. Only rows with nulls are joined, so the bulk of the
    table is never shuffled.
    """
    fill_cols = [
        name
        for name in patches_df.columns
        if name in df.columns and name not in join_keys
    ]
    has_null = expr(" OR ".join(f"{name} IS NULL" for name in fill_cols))
    flagged_df = with_computed_once(df, {"has_gap": has_null})
    renamed_df = patches_df.selectExpr(
        *join_keys, *(f"{name} AS patch_{name}" for name in fill_cols)
    )
    n_filled_expr = " + ".join(
        f"int({name} IS NULL AND patch_{name} IS NOT NULL)" for name in fill_cols
    )
    select_exprs = [
        f"coalesce({name}, patch_{name}) AS {name}" if name in fill_cols else name
        for name in df.columns
    ]
    complete_df = flagged_df.where("NOT has_gap").selectExpr(
        *df.columns, "0 AS n_filled"
    )
    filled_df = (
        flagged_df.where("has_gap")
        .join(renamed_df, list(join_keys), "left")
        .selectExpr(*select_exprs, n_filled_expr)
    )
    return complete_df.union(filled_df)
