"""Compute each team's exact probability of winning each bracket slot from pairwise probabilities.

This takes two passes over the brackets. The first lists the teams that can reach each side, so a
single join can fetch all the matchup probabilities a slot needs. The second propagates each team's
probability of reaching that side. A side in round r is fed by at most 2^r seeds, so the arrays are
small regardless of the data. In a valid bracket, two teams can meet in only one slot.
"""

from pyspark.sql import DataFrame

from tipoff.core.relational import aggregate, no_broadcast
from tipoff.core.settings import small_partitions
from tipoff.core.storage import checkpoint
from tipoff.functions.pairs import ordered_pair, pair_id
from tipoff.operators.brackets import InitialBrackets, propagate_rounds, open_brackets
from tipoff.operators.draws import SIDES
from tipoff.operators.winners import FORECAST_KEY

_GAME_KEY = ["submission_id", "slot"]

# P(reaching the slot) times P(winning it), weighted over all possible opponents. `beats` is a
# row-major matrix of the probability that strong-side team i beats weak-side team j.
_WIN_PROBABILITIES_SQL = """concat(
    transform(strong, (own, i) -> own * aggregate(
        transform(weak, (other, j) -> other * beats[i * size(weak) + j]),
        0D, (total, term) -> total + term)),
    transform(weak, (own, j) -> own * aggregate(
        transform(strong, (other, i) -> other * (1 - beats[i * size(weak) + j])),
        0D, (total, term) -> total + term)))"""


def _propagate_lists(
    brackets: InitialBrackets, seeded: str, advancing: str
) -> DataFrame:
    """Fill each side with an array: `[seeded]` for a seed, or its feeder slot's `advancing`."""
    array_exprs = [
        f"IF({side} IS NULL, NULL, array({seeded.format(side)})) AS {side}"
        for side in SIDES
    ]
    initial = brackets._replace(
        state=brackets.state.selectExpr("* EXCEPT (strong, weak)", *array_exprs)
    )
    return propagate_rounds(
        initial, lambda slots: slots.selectExpr("*", f"{advancing} AS advancing")
    )


def _build_matchup_matrices(
    candidates: DataFrame, probabilities: DataFrame
) -> DataFrame:
    """Build each slot's candidate `team_ids` (strong side first) and `beats` probability matrix."""
    matchups = (
        candidates.selectExpr("*", "posexplode(strong) AS (i, strong_id)")
        .selectExpr("*", "posexplode(weak) AS (j, weak_id)")
        .withColumns(ordered_pair("strong_id", "weak_id"))
        .withColumn("pair_id", pair_id())
        .join(
            no_broadcast(probabilities.where("model_wp BETWEEN 0 AND 1")),
            FORECAST_KEY,
            "left",
        )
        .selectExpr(
            "*",
            "coalesce(IF(strong_id = lower_id, model_wp, 1 - model_wp), 0.5) AS chance",
        )
    )
    return aggregate(
        matchups,
        _GAME_KEY,
        "sort_array(collect_list(struct(i, strong_id)) FILTER (WHERE j = 0)).strong_id ||"
        " sort_array(collect_list(struct(j, weak_id)) FILTER (WHERE i = 0)).weak_id AS team_ids",
        "sort_array(collect_list(struct(i, j, chance))).chance AS beats",
    )


def compute_advancement_probabilities(
    slots: DataFrame,
    seedings: DataFrame,
    submissions: DataFrame,
    probabilities: DataFrame,
) -> DataFrame:
    """Compute the exact `win_chance` per submission, slot and possible winner, without simulation.

    `probabilities` holds `model_wp` per submission and `pair_id`. Missing or invalid probabilities
    default to 0.5.
    """
    brackets = open_brackets(slots, seedings, submissions)
    candidates = _propagate_lists(
        brackets, seeded="{}.team_id", advancing="strong || weak"
    )
    matrices = _build_matchup_matrices(
        candidates, probabilities.select(*FORECAST_KEY, "model_wp")
    )
    with small_partitions(slots.sparkSession):
        state = checkpoint(
            brackets.state.join(no_broadcast(matrices), _GAME_KEY, "left")
        )
    enriched_brackets = brackets._replace(state=state)
    outcomes = (
        _propagate_lists(
            enriched_brackets, seeded="1D", advancing=_WIN_PROBABILITIES_SQL
        )
        .selectExpr(
            "*",
            f"inline(arrays_zip(team_ids, {_WIN_PROBABILITIES_SQL})) AS (team_id, chance)",
        )
        .where("chance > 0")
    )
    return aggregate(
        outcomes, [*_GAME_KEY, "team_id", "round"], "sum(chance) AS win_chance"
    )
