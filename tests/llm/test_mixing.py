"""Tests for weighted hierarchical token budgets and per-leaf prefix sampling of seeded epochs."""

import random
from collections import ChainMap, Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql.functions import col, lit, when, xxhash64

from tests.support import assert_rows, collect_sorted_rows
from tipoff.llm import queries, recipe
from tipoff.llm.mixing import MixtureLevel, plan_mixture, weighted_level


def corpus(spark, rows):
    return spark.createDataFrame(
        rows, "doc_id bigint, lang string, source string, n_tokens bigint"
    )


def collect_budgets(mixture) -> dict:
    return {tuple(row.leaf): row.budget for row in mixture.leaves.collect()}


@pytest.mark.parametrize(
    "total, expected",
    [
        (80, [10, 30, 20, 20]),
        # en/a is at capacity, so its shortfall is reallocated to its sibling only.
        (200, [20, 80, 50, 50]),
        # German gets extra budget only once every English leaf is at capacity.
        (400, [20, 100, 140, 140]),
        (5000, [20, 100, 1000, 1000]),
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_other_branches(
    spark, total, expected
):
    leaves = [("en", "a", 10), ("en", "b", 50), ("de", "a", 500), ("de", "c", 500)]
    docs = corpus(spark, [(n, *leaf) for n, leaf in enumerate(leaves)])
    levels = [weighted_level("lang", {}), weighted_level("source", {"b": 3.0})]
    mixture = plan_mixture(docs, levels, col("n_tokens"), total, max_epochs=2)
    assert collect_budgets(mixture) == {
        leaf[:2]: budget for leaf, budget in zip(leaves, expected)
    }


def reference_budgets(
    capacities: dict, weights: dict, budget: float, parent=()
) -> dict:
    """Allocate a budget by weight, capping children at capacity and redistributing the excess."""
    if parent in capacities:
        return {parent: budget}
    child_capacities, allocated = Counter(), {}
    for leaf, capacity in capacities.items():
        if leaf[: len(parent)] == parent:
            child_capacities[leaf[len(parent)]] += capacity
    while child_capacities:
        rate = (budget - sum(allocated.values())) / sum(
            map(weights.get, child_capacities)
        )
        saturated = [
            child
            for child in child_capacities
            if child_capacities[child] <= rate * weights[child]
        ]
        for child in saturated or list(child_capacities):
            allocated[child] = min(child_capacities.pop(child), rate * weights[child])
    subtree_budgets = (
        reference_budgets(capacities, weights, n, (*parent, key))
        for key, n in allocated.items()
    )
    return dict(ChainMap(*subtree_budgets))


@pytest.mark.parametrize("share", [0.3, 0.9])
def test_budgets_on_a_random_tree_match_reference(spark, share):
    rng = random.Random(6)
    sizes = {
        leaf: int(10 ** rng.uniform(1, 5)) for leaf in product("abc", "klm", "wxyz")
    }
    weights = {key: rng.uniform(0.2, 5) for key in "abcklmwxyz"}
    level_columns = ["domain", "lang", "source"]
    rows = [(n, *leaf, size) for n, (leaf, size) in enumerate(sizes.items())]
    docs = spark.createDataFrame(rows, ["doc_id", *level_columns, "n_tokens"])
    levels = [weighted_level(name, weights) for name in level_columns]
    total = int(share * sum(sizes.values()))
    budgets = collect_budgets(
        plan_mixture(docs, levels, col("n_tokens"), total, max_epochs=1)
    )
    assert budgets == pytest.approx(reference_budgets(sizes, weights, total), abs=3)
    assert sum(budgets.values()) == total


def test_rows_with_same_id_are_sampled_together_in_a_partial_epoch(spark):
    docs = corpus(spark, [(None, "en", "a", 100)] * 3)
    selected_df = plan_mixture(
        docs, [weighted_level("lang", {})], col("n_tokens"), 40
    ).select(docs)
    assert_rows(selected_df.select("epoch", "tokens_taken"), [(0, 40)] * 3)


def test_each_leaf_selects_a_token_prefix_of_its_epochs(spark):
    rng = random.Random(4)
    rows = [
        (
            n,
            rng.choice(["en", "de", None]),
            rng.choice("aaaaaaaabc"),
            rng.choice([1, 40, 90, 700]),
        )
        for n in range(3000)
    ]
    docs = corpus(spark, rows)
    language_weight = when(col("lang") == "en", 4.0).otherwise(1.5)
    levels = [
        weighted_level("source", {"a": 2.0, "b": 1.1}),
        MixtureLevel(col("lang"), language_weight),
    ]
    mixture = plan_mixture(
        docs, levels, col("n_tokens"), 500_001, max_epochs=2.5, seed=9
    )
    remaining_budgets = collect_budgets(mixture)
    assert sum(remaining_budgets.values()) == 500_001

    rows_by_leaf = defaultdict(list)
    epochs_df = docs.selectExpr("*", "explode(sequence(0L, 2L)) AS epoch")
    for row in epochs_df.orderBy(
        "epoch", xxhash64(lit(9), "epoch", "doc_id")
    ).collect():
        leaf = row.source, row.lang
        if tokens_taken := min(row.n_tokens, remaining_budgets[leaf]):
            rows_by_leaf[leaf].append((row.doc_id, row.epoch, tokens_taken))
            remaining_budgets[leaf] -= tokens_taken
    expected = [row for leaf_rows in rows_by_leaf.values() for row in leaf_rows]
    assert {epoch for _, epoch, _ in expected} == {0, 1, 2} and not any(
        remaining_budgets.values()
    )
    selected_df = mixture.select(docs.repartition(5))
    assert_rows(selected_df.select("doc_id", "epoch", "tokens_taken"), expected)


def test_handles_edge_case_rows_weights_and_column_names(spark):
    rows = [
        (1, "en", "a", 5),
        (1, "en", "a", 5),
        (None, "en", "a", 5),
        (2, "en", "a", None),
    ]
    rows += [
        (3, "en", "a", -4),
        (4, "de", "a", 9),
        (5, "fr", "a", 9),
        (6, "es", None, 0),
    ]
    docs = corpus(spark, rows).withColumns(
        {n: lit("x") for n in ("leaf", "epoch", "row", "a.b")}
    )
    levels = [weighted_level("lang", {"de": 0.0, "fr": float("nan")})]
    selected_df = plan_mixture(
        docs, levels, col("n_tokens"), 1000, max_epochs=1
    ).select(docs)
    assert_rows(
        selected_df.select("doc_id", "epoch", "tokens_taken", "leaf", "`a.b`"),
        [(doc_id, 0, max(n or 0, 0), "x", "x") for doc_id, *_, n in rows[:5]],
    )
    empty_df = corpus(spark, [])
    assert (
        plan_mixture(empty_df, levels, col("n_tokens")).select(empty_df).collect() == []
    )


def test_domain_shares_of_sample_data_match_recipe_weights(spark, ten_leagues):
    token_totals_df = (
        queries.mixed_sources(spark, ten_leagues).groupBy("source").sum("tokens_taken")
    )
    tokens_by_source = dict(collect_sorted_rows(token_totals_df))
    for domain, sources in recipe.DOMAIN_SOURCES.items():
        share = sum(tokens_by_source[source] for source in sources) / sum(
            tokens_by_source.values()
        )
        assert share == pytest.approx(recipe.DOMAIN_WEIGHTS[domain] / 100, abs=1e-5)
