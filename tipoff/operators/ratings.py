"""Win rates adjusted for strength of schedule (Colley's method, 2002).

Each league and season is one linear system, with an equation per team:

    (2 + games) * rating - sum of opponents' ratings = 1 + (wins - losses) / 2

Games are first aggregated to one row per pair of opponents. The systems are then solved by the
conjugate gradient method, with a Jacobi (diagonal) preconditioner so that a team with many games
does not slow convergence. A system within the size limit is solved in a single task. Larger
systems stay distributed, and each iteration runs as joins and aggregations.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tipoff.core.relational import aggregate
from tipoff.core.storage import measured
from tipoff.core.workspace import Workspace
from tipoff.functions.pairs import ordered_pair

MAX_PAIRS_PER_TASK = 500_000

# A system has converged when every residual is within TOLERANCE, or within ROUNDING_ERROR_PER_GAME
# times the team's game count, since double precision limits accuracy for teams with many games.
TOLERANCE = 1e-12
ROUNDING_ERROR_PER_GAME = 1e-17
MAX_ITERATIONS = 10_000

_SYSTEM_KEY = ["league_id", "season"]
_TEAM_KEY = [*_SYSTEM_KEY, "team_id"]
_RECORD_COLUMNS = [*_TEAM_KEY, "n_wins", "n_losses"]


def compute_schedule_adjusted_ratings(
    games: DataFrame, max_pairs_per_task: int = MAX_PAIRS_PER_TASK
) -> DataFrame:
    """Compute `n_wins`, `n_losses` and `rating` per league, season and team. Ratings average 0.5."""
    valid_games = games.where("w_team_id != l_team_id")
    pairs = measured(
        aggregate(
            valid_games.withColumns(ordered_pair("w_team_id", "l_team_id")),
            [*_SYSTEM_KEY, "lower_id", "higher_id"],
            "count_if(w_team_id = lower_id) AS lower_wins",
            "count_if(w_team_id = higher_id) AS higher_wins",
        )
    )
    system_sizes = aggregate(pairs, _SYSTEM_KEY, "count(1) AS n_pairs")
    large_systems = system_sizes.where(f"n_pairs > {max_pairs_per_task}")
    if large_systems.isEmpty():
        return _solve_in_tasks(pairs)
    large_systems = measured(large_systems)
    with Workspace(games.sparkSession) as workspace:
        ratings = workspace.keep(
            _solve_by_joins(
                pairs.join(large_systems, _SYSTEM_KEY, "left_semi"), workspace
            )
        )
    return _solve_in_tasks(
        pairs.join(large_systems, _SYSTEM_KEY, "left_anti")
    ).unionByName(ratings)


def _solve_in_tasks(pairs: DataFrame) -> DataFrame:
    schema = ", ".join(
        [*(f"{name} bigint" for name in _RECORD_COLUMNS), "rating double"]
    )
    return pairs.groupBy(*_SYSTEM_KEY).applyInArrow(_solve_system, schema)


def _solve_system(pairs: pa.Table) -> pa.Table:
    def concat_columns(lower_column: str, higher_column: str) -> np.ndarray:
        return np.concatenate(
            [pairs[lower_column].to_numpy(), pairs[higher_column].to_numpy()]
        )

    team_ids, team_idx = np.unique(
        concat_columns("lower_id", "higher_id"), return_inverse=True
    )
    pair_wins = concat_columns("lower_wins", "higher_wins")
    opp_idx = np.roll(team_idx, len(pairs))
    pair_losses = np.roll(pair_wins, len(pairs))
    wins = np.bincount(team_idx, pair_wins)
    losses = np.bincount(team_idx, pair_losses)
    n_games = pair_wins + pair_losses

    diagonal = 2 + wins + losses
    residual = (wins - losses) / 2
    tolerances = np.maximum(TOLERANCE, ROUNDING_ERROR_PER_GAME * diagonal)
    rating = np.full(len(team_ids), 0.5)
    direction = 0.0
    prev_error = np.inf
    for _ in range(MAX_ITERATIONS):
        if (abs(residual) <= tolerances).all():
            key_arrays = [
                pa.repeat(pairs[name][0], len(team_ids)) for name in _SYSTEM_KEY
            ]
            record_arrays = [team_ids, wins.astype(np.int64), losses.astype(np.int64)]
            return pa.table(
                [*key_arrays, *record_arrays, rating], [*_RECORD_COLUMNS, "rating"]
            )
        error = residual @ (residual / diagonal)
        direction = residual / diagonal + error / prev_error * direction
        matvec = diagonal * direction - np.bincount(
            team_idx, n_games * direction[opp_idx]
        )
        step_size = error / (direction @ matvec)
        rating = rating + step_size * direction
        residual = residual - step_size * matvec
        prev_error = error
    raise RuntimeError(f"the ratings did not settle within {MAX_ITERATIONS} steps")


def _solve_by_joins(pairs: DataFrame, workspace: Workspace) -> DataFrame:
    """Run the `_solve_system` algorithm on all given systems at once using DataFrame operations."""
    edges = workspace.store(
        pairs.selectExpr(
            *_SYSTEM_KEY,
            "stack(2, lower_id, higher_id, lower_wins, higher_id, lower_id, higher_wins)"
            " AS (team_id, opp_id, won)",
            "lower_wins + higher_wins AS n_games",
        )
    )
    static_columns = [*_RECORD_COLUMNS, "diagonal"]
    records = aggregate(
        edges, _TEAM_KEY, "sum(won) AS n_wins", "sum(n_games - won) AS n_losses"
    )
    state = records.selectExpr(
        "*",
        "2D + n_wins + n_losses AS diagonal",
        "0.5D AS rating",
        "(n_wins - n_losses) / 2 AS residual",
        "0D AS direction",
        "0D AS earlier_error",
    )
    converged_expr = f"abs(residual) <= greatest({TOLERANCE}D, {ROUNDING_ERROR_PER_GAME}D * diagonal)"
    prev_checkpoints: list[DataFrame] = []
    for _ in range(MAX_ITERATIONS):
        errors = workspace.store(
            aggregate(
                state,
                _SYSTEM_KEY,
                f"IF(bool_and({converged_expr}), 0, sum(residual * residual / diagonal)) AS error",
            )
        )
        if errors.where("error > 0").isEmpty():
            return state.select(*_RECORD_COLUMNS, "rating")
        directions = state.join(errors, _SYSTEM_KEY).selectExpr(
            *static_columns,
            "rating",
            "residual",
            "error",
            "residual / diagonal + coalesce(try_divide(error, earlier_error), 0) * direction"
            " AS direction",
        )
        opponents = directions.selectExpr(
            *_SYSTEM_KEY, "team_id AS opp_id", "direction"
        )
        opponent_sums = aggregate(
            edges.join(opponents, [*_SYSTEM_KEY, "opp_id"]),
            _TEAM_KEY,
            "sum(n_games * direction) AS pull",
        )
        matvec = workspace.store(
            directions.join(opponent_sums, _TEAM_KEY).selectExpr(
                "*", "diagonal * direction - pull AS effect"
            )
        )
        step_sizes = aggregate(
            matvec,
            _SYSTEM_KEY,
            "coalesce(try_divide(max(error), sum(direction * effect)), 0) AS step",
        )
        step_sizes = workspace.store(step_sizes)
        workspace.discard(errors, *prev_checkpoints)
        prev_checkpoints = [matvec, step_sizes]
        state = matvec.join(step_sizes, _SYSTEM_KEY).selectExpr(
            *static_columns,
            "rating + step * direction AS rating",
            "residual - step * effect AS residual",
            "direction",
            "error AS earlier_error",
        )
    raise RuntimeError(f"the ratings did not settle within {MAX_ITERATIONS} steps")
