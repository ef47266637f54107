"""Sample a token budget from a corpus according to target mixture weights.

The strata form a tree, such as domain, language and source. Each node's budget is split among its
children by weight. A child's shortfall is redistributed to its siblings, and moves to other
branches only when the siblings are also at capacity. Each leaf then samples its documents epoch by
epoch, in a different seeded order per epoch, until its budget is exhausted.

Planning shuffles only ids and token counts. The documents are just joined to one row per leaf.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    greatest,
    lag,
    least,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tipoff.core.relational import aggregate, allow_skew_join
from tipoff.core.workspace import Workspace
from tipoff.llm.columns import columns_except, map_lookup


@dataclass(frozen=True)
class MixtureLevel:
    """A level of the tree: the `key` that identifies a document's node, and that node's `weight`.

    Weights are relative among siblings and may depend on the keys of this and earlier levels.
    Nodes with a null, NaN, infinite or non-positive weight are excluded.
    """

    key: Column
    weight: Column


def weighted_level(
    key: Column | str, weights: Mapping[str, float], otherwise: float = 1.0
) -> MixtureLevel:
    """Build a level with the same weights under every parent.

    Null and unlisted keys default to the weight `otherwise`.
    """
    key = (col(key) if isinstance(key, str) else key).cast("string")
    return MixtureLevel(key, coalesce(map_lookup(key, weights), lit(otherwise)))


def _split_budgets(nodes: DataFrame) -> DataFrame:
    """Compute each `node`'s integer `budget` from its `weight`, `capacity` and `parent_budget`.

    Uses weighted water-filling, with siblings sorted by capacity-to-weight ratio. A node is
    saturated if the parent's budget covers the capacity of that node and all earlier siblings,
    plus an allocation at the node's ratio for all later siblings.
    """
    siblings = Window.partitionBy("parent")
    capacity_ratio = col("capacity") / col("weight")
    cumulative = siblings.orderBy(capacity_ratio, "node").rowsBetween(
        Window.unboundedPreceding, 0
    )
    remaining_weight = F.sum("weight").over(siblings) - F.sum("weight").over(cumulative)
    is_full = F.sum("capacity").over(
        cumulative
    ) + capacity_ratio * remaining_weight <= col("parent_budget")

    unsaturated_weight = when(col("is_full"), 0.0).otherwise(col("weight"))
    saturated_capacity = F.sum(when(col("is_full"), col("capacity")).otherwise(0)).over(
        siblings
    )
    cumulative_fraction = try_divide(
        F.sum(unsaturated_weight).over(cumulative),
        F.sum(unsaturated_weight).over(siblings),
    )
    # Round the running total rather than each share, so that the shares add up exactly.
    cumulative_budget = F.round(
        (col("parent_budget") - saturated_capacity) * cumulative_fraction
    ).cast("bigint")
    share = col("dealt") - lag("dealt", 1, 0).over(
        siblings.orderBy(capacity_ratio, "node")
    )
    budget = when(col("is_full"), col("capacity")).otherwise(least("capacity", share))
    return (
        nodes.withColumn("is_full", is_full)
        .withColumn("dealt", cumulative_budget)
        .select("node", budget.alias("budget"))
    )


def _get_nodes_at_depth(leaves: DataFrame, depth: int) -> DataFrame:
    """Return the nodes at `depth`, each with the total capacity of its leaves."""
    descendants = leaves.where("capacity > 0").selectExpr(
        "*",
        f"slice(leaf, 1, {depth}) AS node",
        f"slice(leaf, 1, {depth - 1}) AS parent",
    )
    aggregations = f"max(weights[{depth - 1}]) AS weight", "sum(capacity) AS capacity"
    return aggregate(descendants, ["parent", "node"], *aggregations)


def _allocate_leaf_budgets(leaves: DataFrame, n_levels: int, total: int) -> DataFrame:
    """Allocate the `total` budget to the leaves, top-down one level at a time."""
    budgets = _split_budgets(
        _get_nodes_at_depth(leaves, 1).withColumn("parent_budget", lit(total))
    )
    for depth in range(2, n_levels + 1):
        parents = budgets.toDF("parent", "parent_budget")
        budgets = _split_budgets(
            _get_nodes_at_depth(leaves, depth).join(parents, "parent")
        )
    return budgets.toDF("leaf", "budget")


def _find_budget_cutoff(df: DataFrame, order_col: str) -> DataFrame:
    """Find the `order_col` value at which each leaf's running token total reaches `wanted`.

    In the result, `wanted` is the number of tokens to take from the rows with that value.
    """
    totals = aggregate(df, ["leaf", "wanted", order_col], "sum(n_tokens) AS n_tokens")
    preceding_tokens = F.sum("n_tokens").over(
        Window.partitionBy("leaf").orderBy(order_col)
    ) - col("n_tokens")
    remaining = totals.withColumn("wanted", col("wanted") - preceding_tokens)
    return remaining.where("wanted BETWEEN 1 AND n_tokens").drop("n_tokens")


def _sampling_key(seed: int, epoch: Column | str, doc_id: Column | str) -> Column:
    """Return the seeded hash that orders a document within an epoch."""
    return xxhash64(lit(seed), epoch, doc_id)


def _find_partial_epoch_cutoffs(
    counts: DataFrame, budgets: DataFrame, seed: int
) -> DataFrame:
    """Find the cutoff of each leaf's partial epoch without sorting the whole leaf.

    Sampling keys are uniform, so their top bits split n documents into about sqrt(n) buckets of
    sqrt(n) each. The first pass searches the bucket totals, and the second searches within the
    bucket that contains the cutoff.
    """
    bucketed = (
        counts.join(budgets.where("wanted > 0"), "leaf")
        .withColumn("draw", _sampling_key(seed, "whole_epochs", "doc_id"))
        .withColumn("bucket", expr("shiftright(draw, 63 - int(log2(n_docs) / 2))"))
    )
    cutoff_buckets = allow_skew_join(_find_budget_cutoff(bucketed, "bucket"))
    return _find_budget_cutoff(
        bucketed.drop("wanted").join(cutoff_buckets, ["leaf", "bucket"]), "draw"
    )


@dataclass(frozen=True)
class Mixture:
    """A sampling plan returned by `plan_mixture`.

    `leaves` has one row per `leaf` (an array of level keys), with its `n_docs`, `available` tokens,
    `budget` and the number of `whole_epochs` in that budget. For a final partial epoch, `last_draw`
    is the sampling key of the last document and `last_tokens` is the token count taken from it.
    """

    leaves: DataFrame
    leaf: Column
    n_tokens: Column
    seed: int

    def select(self, docs: DataFrame) -> DataFrame:
        """Return the sampled documents, with one row for each `epoch` that includes them.

        `draw` is the sort key within an epoch. `tokens_taken` is the document's full token count,
        except for a leaf's last document, so that it sums to the budgets. Input columns with these
        names are replaced.
        """
        row = struct(*columns_except(docs, ["epoch", "draw", "tokens_taken"]))
        docs_with_plan = docs.select(
            row.alias("row"), self.leaf.alias("leaf"), self.n_tokens.alias("n_tokens")
        ).join(self.leaves.where("budget > 0"), "leaf")
        is_full_epoch = col("epoch") < col("whole_epochs")
        is_last_doc = ~is_full_epoch & (col("draw") == col("last_draw"))
        tokens_taken = least("n_tokens", when(is_last_doc, col("last_tokens")))
        return (
            docs_with_plan.withColumn(
                "epoch", expr("explode(sequence(0L, whole_epochs))")
            )
            .withColumn("draw", _sampling_key(self.seed, "epoch", "row.doc_id"))
            .where(is_full_epoch | (col("draw") <= col("last_draw")))
            .select("row.*", "epoch", "draw", tokens_taken.alias("tokens_taken"))
        )


def plan_mixture(
    docs: DataFrame,
    levels: Sequence[MixtureLevel],
    n_tokens: Column,
    total_tokens: int | None = None,
    corpus_share: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> Mixture:
    """Plan a sample of `total_tokens`, defaulting to `corpus_share` of the tokens in `docs`.

    Each leaf is capped at `max_epochs` epochs, so the mixture may be smaller than requested. A null
    key forms its own node, and null or negative token counts are treated as 0. Rows with the same
    or a null `doc_id` share a sampling key and are selected together, which can exceed a budget.
    Empty input produces a plan that selects nothing.
    """
    if not levels or max_epochs <= 0 or corpus_share < 0 or (total_tokens or 0) < 0:
        raise ValueError(
            "a mixture needs a level, a positive max_epochs and no negative size"
        )
    leaf = array(*(level.key.cast("string") for level in levels))
    weights = array(*(level.weight.cast("double") for level in levels))
    n_tokens = greatest(n_tokens.cast("bigint"), lit(0))
    has_valid_weights = (
        "forall(max(weights), w -> nvl(w > 0 AND w < double('Infinity'), false))"
    )
    with Workspace(docs.sparkSession) as workspace:
        counts = workspace.store(
            docs.select("doc_id", leaf, weights, n_tokens).toDF(
                "doc_id", "leaf", "weights", "n_tokens"
            )
        )
        leaves = workspace.store(
            aggregate(
                counts,
                ["leaf"],
                "count(1) AS n_docs",
                "sum(n_tokens) AS available",
                "max(weights) AS weights",
                f"IF({has_valid_weights}, bigint(sum(n_tokens) * {max_epochs}), 0) AS capacity",
            )
        )
        if total_tokens is None:
            total_tokens = round(
                corpus_share * (leaves.agg(F.sum("available")).first()[0] or 0)
            )
        allocations = _allocate_leaf_budgets(leaves, len(levels), total_tokens)
        budgets = workspace.store(
            leaves.join(allocations, "leaf", "left").selectExpr(
                "leaf",
                "n_docs",
                "available",
                "nvl(budget, 0) AS budget",
                "nvl(budget div available, 0) AS whole_epochs",
                "nvl(budget % available, 0) AS wanted",
            )
        )
        cutoffs = _find_partial_epoch_cutoffs(counts, budgets, seed).selectExpr(
            "leaf", "draw AS last_draw", "wanted AS last_tokens"
        )
        plan = workspace.keep(budgets.drop("wanted").join(cutoffs, "leaf", "left"))
    return Mixture(plan, leaf, n_tokens, seed)
