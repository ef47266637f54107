"""Evaluate brackets in bulk, with pluggable rules for choosing each game's winner.

All brackets advance together, one round per step, so the number of steps depends on bracket depth
rather than the number of brackets. A slot with a missing team or outcome has no winner, and the
resulting nulls propagate to the final.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, expr, lit, when

from tipoff.core.parallel import get_shuffle_partitions, run_concurrently
from tipoff.core.relational import (
    aggregate,
    no_broadcast,
    latest_per_key,
    allow_skew_join,
    union_all,
)
from tipoff.core.storage import checkpoint, measured
from tipoff.core.workspace import Workspace
from tipoff.functions.chances import pick_favourite
from tipoff.functions.pairs import ordered_pair, pair_id
from tipoff.operators.baseline import compute_win_rates
from tipoff.operators.draws import SIDES, get_slot_sides, with_round
from tipoff.operators.features import TEAM_SEASON
from tipoff.operators.matrices import with_outcome
from tipoff.operators.winners import FORECAST_KEY, get_latest_forecasts
from tipoff.sources.schemas import TOURNAMENT_KEY

# A rule receives slots with the two entrants in `strong` and `weak` (structs with at least a
# `team_id`) and their ids in `lower_id` and `higher_id`. It adds `winner_id`, plus any columns
# that explain the outcome, and must not drop or duplicate rows.
AdvancementRule = Callable[[DataFrame], DataFrame]

MATCHUP_KEY = [*TOURNAMENT_KEY, "lower_id", "higher_id"]

_SLOT_COLUMNS = [*TOURNAMENT_KEY, "slot", "round", "strong_team_id", "weak_team_id"]

# Each task builds a hash table from one bucket's slots and probes it with the forecasts.
_SLOTS_PER_BUCKET = 500_000


class InitialBrackets(NamedTuple):
    """Brackets before any games are played, each identified by its `key` columns.

    `state` holds each slot and its seeded entrants, with one row per side its winner advances to.
    """

    state: DataFrame
    key: list[str]
    rounds: list[int]
    n_slots: int


def open_brackets(
    slots: DataFrame, seedings: DataFrame, submissions: DataFrame | None = None
) -> InitialBrackets:
    """Initialise one bracket per tournament, or per row of `submissions` if provided.

    Extra columns in `seedings` are propagated through the bracket in each team's struct.
    """
    team_fields = ", ".join(
        name for name in seedings.columns if name not in (*TOURNAMENT_KEY, "seed_code")
    )
    state = with_round(slots)
    for side in SIDES:
        seeded_teams = seedings.selectExpr(
            *TOURNAMENT_KEY,
            f"seed_code AS {side}_seed",
            f"struct({team_fields}) AS {side}",
        )
        state = state.join(
            no_broadcast(seeded_teams), [*TOURNAMENT_KEY, f"{side}_seed"], "left"
        )
        state = state.drop(f"{side}_seed")
    next_slots = get_slot_sides(slots).selectExpr(
        *TOURNAMENT_KEY,
        "seed_code AS slot",
        "slot AS next_slot",
        "seed_name AS next_side",
    )
    state = state.join(no_broadcast(next_slots), [*TOURNAMENT_KEY, "slot"], "left")
    key = TOURNAMENT_KEY
    if submissions is not None:
        key = ["submission_id"]
        state = submissions.select(*key, *TOURNAMENT_KEY).join(
            no_broadcast(state), TOURNAMENT_KEY
        )
    state = checkpoint(state)
    rounds, n_slots = aggregate(
        state, [], "sort_array(collect_set(round))", "count(1)"
    ).first()
    return InitialBrackets(state, key, rounds, n_slots)


def _advance_round(
    outcomes: DataFrame, brackets: InitialBrackets, round_num: int
) -> DataFrame:
    """Propagate `advancing` from round `round_num` to the unfilled sides of downstream slots.

    Each completed slot shares a small window partition with the slot it feeds, and a window
    function copies the winner over. Unlike a self-join, this reads the input once, so the query
    plan grows by a constant amount per round and needs no intermediate checkpoints.
    """
    columns = brackets.state.columns
    keyed_slots = outcomes.selectExpr(
        *columns,
        f"IF(round = {round_num}, coalesce(next_slot, slot), slot) AS meets_at",
        f"IF(round = {round_num}, advancing, NULL) AS advancing",
    )
    incoming_exprs = [
        f"any_value(IF(next_side = '{seed_name}', advancing, NULL), true)"
        f" OVER (PARTITION BY {', '.join(brackets.key)}, meets_at) AS arriving_{side}"
        for side, seed_name in SIDES.items()
    ]
    entrant_exprs = [
        f"coalesce({side}, IF(round > {round_num}, arriving_{side}, NULL)) AS {side}"
        for side in SIDES
    ]
    other_columns = [name for name in columns if name not in SIDES]
    return keyed_slots.selectExpr("*", *incoming_exprs).selectExpr(
        *other_columns, *entrant_exprs
    )


def propagate_rounds(
    brackets: InitialBrackets, add_advancing: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return one row per bracket and slot, with `strong` and `weak` filled from earlier rounds.

    `add_advancing` adds the `advancing` column: the value a slot propagates given its two entrants.
    It runs on every slot in every round, so it should be a projection. Use `play` for rules that
    need joins.
    """
    state = brackets.state
    for round_num in brackets.rounds[:-1]:
        state = _advance_round(add_advancing(state), brackets, round_num)
    return state.drop("next_slot", "next_side").distinct()


def _get_round_slots(
    brackets: InitialBrackets, round_num: int, prior_rounds: list[DataFrame]
) -> DataFrame:
    """Return one row per slot in a round, with its entrants and the `onward` sides it feeds.

    Seeded teams keep their sides. The remaining sides are filled by winners from `prior_rounds`.
    """
    bracket_key = list(dict.fromkeys([*brackets.key, *TOURNAMENT_KEY]))
    slots = brackets.state.selectExpr(
        "*", "string(NULL) AS side", "IF(false, strong, NULL) winner"
    )
    winner_exprs = ["advancing AS winner", "inline(onward) AS (slot, side)"]
    prior_winners = [
        with_round(games.selectExpr(*bracket_key, *winner_exprs))
        for games in prior_rounds
    ]
    entrant_exprs = [
        f"coalesce(any_value({side}, true), any_value(IF(side = '{name}', winner, NULL), true))"
        f" AS {side}"
        for side, name in SIDES.items()
    ]
    return aggregate(
        union_all([slots, *prior_winners]).where(col("round") == round_num),
        [*bracket_key, "slot", "round"],
        *entrant_exprs,
        "collect_list(struct(next_slot, next_side)) FILTER (WHERE next_slot IS NOT NULL) AS onward",
    )


def play(brackets: InitialBrackets, rule: AdvancementRule) -> DataFrame:
    """Evaluate the brackets with `rule` and return one row per bracket and slot.

    The output includes `strong_team_id`, `weak_team_id` and any columns the rule adds. The rule is
    applied only to the current round, so it sees each slot once. Each round is materialised to
    shared storage, which keeps query plans small and survives executor loss.
    """
    pair_columns = ordered_pair("strong.team_id", "weak.team_id")
    winner_expr = (
        "CASE winner_id WHEN strong.team_id THEN strong WHEN weak.team_id THEN weak END"
    )
    team_id_exprs = [f"{side}.team_id AS {side}_team_id" for side in SIDES]
    completed_rounds = []
    for round_num in brackets.rounds or [0]:
        games = rule(
            _get_round_slots(brackets, round_num, completed_rounds).withColumns(
                pair_columns
            )
        )
        outcomes = games.selectExpr(
            "* EXCEPT (strong, weak)", *team_id_exprs, f"{winner_expr} AS advancing"
        )
        completed_rounds.append(measured(outcomes))
    return union_all(completed_rounds).drop("onward", "advancing")


def _prepare_brackets_and_lookup(
    slots: DataFrame,
    seedings: DataFrame,
    submissions: DataFrame | None,
    lookup: DataFrame,
) -> list:
    """Concurrently run `open_brackets` and materialise the lookup table that every round joins."""
    init_brackets = partial(open_brackets, slots, seedings, submissions)
    return run_concurrently(
        slots.sparkSession, init_brackets, partial(measured, lookup)
    )


@contextmanager
def forecast_rule(
    brackets: InitialBrackets, chances: DataFrame
) -> Iterator[AdvancementRule]:
    """Yield a rule that advances the submission's favourite, valid only inside the `with` block.

    A bracket has about thirty forecasts per slot. They are bucketed once, so each round's join
    shuffles only the much smaller set of slots and never shuffles or sorts the forecasts.
    """
    spark = chances.sparkSession
    n_buckets = max(
        get_shuffle_partitions(spark), math.ceil(brackets.n_slots / _SLOTS_PER_BUCKET)
    )
    valid_pair_id = when(expr("lower_id < higher_id"), pair_id())
    with Workspace(spark) as workspace:
        forecasts = chances.select(*FORECAST_KEY, "model_wp")
        bucketed_forecasts = workspace.store_in_buckets(
            forecasts, FORECAST_KEY, n_buckets
        )

        def pick_by_forecast(games: DataFrame) -> DataFrame:
            keyed_games = games.withColumn("pair_id", valid_pair_id).hint(
                "shuffle_hash"
            )
            joined = keyed_games.join(bucketed_forecasts, FORECAST_KEY, "left")
            return joined.withColumn("winner_id", pick_favourite("model_wp"))

        yield pick_by_forecast


def get_latest_probabilities(forecasts: DataFrame) -> DataFrame:
    """Return the latest `model_wp` for each submission and pair."""
    return get_latest_forecasts(forecasts).selectExpr(*FORECAST_KEY, "pred AS model_wp")


def build_submission_brackets(
    slots: DataFrame, seedings: DataFrame, submissions: DataFrame, chances: DataFrame
) -> DataFrame:
    """Build each submission's bracket from its `model_wp` per `pair_id`."""
    brackets = open_brackets(slots, seedings, submissions)
    with forecast_rule(brackets, chances) as pick_by_forecast:
        outcomes = play(brackets, pick_by_forecast)
    return outcomes.selectExpr("submission_id", *_SLOT_COLUMNS, "model_wp", "winner_id")


def build_model_brackets(
    slots: DataFrame, seedings: DataFrame, chances: DataFrame
) -> DataFrame:
    """Build each tournament's bracket from a single model's `model_wp` per `pair_id`."""
    brackets, predictions = _prepare_brackets_and_lookup(
        slots, seedings, None, chances.select("pair_id", "model_wp")
    )

    # Give slots with a missing team a unique join key to avoid null-key skew.
    join_key = coalesce(pair_id(), concat_ws(" ", lit("open"), *TOURNAMENT_KEY, "slot"))

    def pick_by_model(games: DataFrame) -> DataFrame:
        scored = games.withColumn("pair_id", join_key).join(
            no_broadcast(predictions), "pair_id", "left"
        )
        return scored.withColumn("winner_id", pick_favourite("model_wp"))

    return play(brackets, pick_by_model).selectExpr(
        *_SLOT_COLUMNS, "model_wp", "winner_id"
    )


def get_latest_matchup_results(tourney_games: DataFrame) -> DataFrame:
    """Return the latest game report per tournament and team pair. Supports streaming input."""
    reports = with_outcome(tourney_games).select(
        *MATCHUP_KEY, "received_at", "game_id", "w_team_id"
    )
    return latest_per_key(reports, MATCHUP_KEY, ["received_at", "game_id"])


def actual_brackets(
    slots: DataFrame, seedings: DataFrame, results: DataFrame
) -> DataFrame:
    """Build each tournament's actual bracket from the output of `get_latest_matchup_results`."""
    brackets, results_lookup = _prepare_brackets_and_lookup(
        slots, seedings, None, results
    )

    def pick_by_result(games: DataFrame) -> DataFrame:
        joined = games.join(no_broadcast(results_lookup), MATCHUP_KEY, "left")
        return joined.withColumnRenamed("w_team_id", "winner_id")

    return play(brackets, pick_by_result).selectExpr(
        *_SLOT_COLUMNS, "game_id", "winner_id"
    )


def build_live_brackets(
    slots: DataFrame,
    seedings: DataFrame,
    submissions: DataFrame,
    chances: DataFrame,
    results: DataFrame,
) -> DataFrame:
    """Build each submission's bracket from actual results, falling back to its forecasts."""
    brackets, results_lookup = _prepare_brackets_and_lookup(
        slots, seedings, submissions, results
    )

    def pick_by_result_or_forecast(games: DataFrame) -> DataFrame:
        joined = pick_by_forecast(games).join(
            no_broadcast(results_lookup), MATCHUP_KEY, "left"
        )
        return joined.selectExpr(
            "* EXCEPT (winner_id)",
            "CASE WHEN w_team_id IS NOT NULL THEN 'result'"
            " WHEN winner_id IS NOT NULL THEN 'forecast' END AS decided_by",
            "coalesce(w_team_id, winner_id) AS winner_id",
        )

    with forecast_rule(brackets, chances) as pick_by_forecast:
        outcomes = play(brackets, pick_by_result_or_forecast)
    return outcomes.selectExpr(
        "submission_id", *_SLOT_COLUMNS, "winner_id", "decided_by"
    )


def build_baseline_brackets(
    slots: DataFrame, seedings: DataFrame, regular_games: DataFrame
) -> DataFrame:
    """Build each tournament's bracket by picking the higher win rate, or the higher id on a tie."""

    def pick_by_win_rate(games: DataFrame) -> DataFrame:
        return games.selectExpr(
            "*",
            "CASE WHEN strong.win_pct > weak.win_pct THEN strong.team_id"
            " WHEN strong.win_pct < weak.win_pct THEN weak.team_id"
            " WHEN strong.win_pct = weak.win_pct THEN higher_id END AS winner_id",
        )

    seedings_with_rates = seedings.join(
        compute_win_rates(regular_games), TEAM_SEASON, "left"
    )
    return play(open_brackets(slots, seedings_with_rates), pick_by_win_rate).selectExpr(
        *_SLOT_COLUMNS, "winner_id"
    )
