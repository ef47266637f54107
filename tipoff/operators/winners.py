"""Derive predicted winners from contestants' forecasts and answer matchup requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tipoff.core.relational import aggregate, allow_skew_join, with_computed_once
from tipoff.functions.chances import pick_favourite
from tipoff.functions.pairs import pair_id, parse_pair_id
from tipoff.operators.lookups import join_both_teams

FORECAST_KEY = ["submission_id", "pair_id"]

_TEAM_NAME_COLUMNS = ["team_name_lower", "team_name_higher"]


def get_latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the latest forecast per submission and pair, breaking ties by the highest `pred`.

    NaN is treated as null, and a later null prediction overrides an earlier value.
    """
    deduplicated = aggregate(
        forecasts,
        FORECAST_KEY,
        "max(struct(sent_at, IF(isnan(pred), NULL, pred) AS pred)) AS standing",
        "count(1) AS n_rows",
    )
    return deduplicated.selectExpr(
        *FORECAST_KEY, "standing.pred", "standing.sent_at", "n_rows"
    )


def get_submission_probabilities(
    submissions: DataFrame, forecasts: DataFrame
) -> DataFrame:
    """Return the latest `model_wp` and `winner_id` for each valid pair of a known submission.

    A valid `pair_id` is the submission's season and two ascending team ids, in canonical decimal form.
    """
    pairs = with_computed_once(get_latest_forecasts(forecasts), parse_pair_id()).where(
        (col("pair_id") == pair_id()) & expr("lower_id < higher_id")
    )
    submission_lookup = submissions.select("submission_id", "league_id", "season")
    return (
        pairs.join(submission_lookup, ["submission_id", "season"])
        .selectExpr(
            *FORECAST_KEY, "league_id", "lower_id", "higher_id", "pred AS model_wp"
        )
        .withColumn("winner_id", pick_favourite("model_wp"))
    )


def with_winner_names(
    predictions: DataFrame, teams: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Add both team names and the winner predicted by `model_wp`, which is null at exactly 0.5."""
    pairs = predictions.selectExpr(
        *keep, "pair_id", "lower_id", "higher_id", "model_wp"
    )
    return join_both_teams(pairs, teams.select("team_id", "team_name")).withColumns(
        {
            "winner_id": pick_favourite("model_wp"),
            "winner": pick_favourite("model_wp", "team_name_lower", "team_name_higher"),
        }
    )


def symmetrize_pairs(winners: DataFrame) -> DataFrame:
    """Return two rows per pair, one from each team's perspective, as `team_id` and `opp_id`."""
    return winners.selectExpr(
        "submission_id",
        "stack(2, lower_id, higher_id, higher_id, lower_id) AS (team_id, opp_id)",
        "winner_id",
    )


def _expand_request_join_keys(requests: DataFrame, owner_column: str) -> DataFrame:
    """Expand each request into up to four team name pairs, so it can be matched with an equi-join.

    Pairing a name with itself matches two different teams that share that name.
    """
    name_pairs = ", ".join(
        f"struct({lower} AS team_name_lower, {higher} AS team_name_higher)"
        for lower in ("team_a", "team_b")
        for higher in ("team_a", "team_b")
    )
    return requests.selectExpr(
        "request_id", owner_column, f"inline(array_distinct(array({name_pairs})))"
    )


def answer_matchup_requests(
    requests: DataFrame, winners: DataFrame, owner_column: str = "submission_id"
) -> DataFrame:
    """Join each `request_id` to the rows of `winners` for its two team names, in either order.

    `owner_column` is a join key in both tables that identifies whose predictions are requested.
    """
    matches = _expand_request_join_keys(requests, owner_column).join(
        winners, [owner_column, *_TEAM_NAME_COLUMNS]
    )
    return matches.selectExpr("request_id", *winners.columns)


def count_matchup_requests(
    requests: DataFrame, winners: DataFrame, owner_column: str = "submission_id"
) -> DataFrame:
    """Return the rows of `winners` that match a request, with the request count as `n_requests`."""
    counts = aggregate(
        _expand_request_join_keys(requests, owner_column),
        [owner_column, *_TEAM_NAME_COLUMNS],
        "count(1) AS n_requests",
    )
    matches = winners.join(allow_skew_join(counts), [owner_column, *_TEAM_NAME_COLUMNS])
    return matches.selectExpr(*winners.columns, "n_requests")


def compute_consensus(predictions: DataFrame) -> DataFrame:
    """Aggregate all submissions' valid probabilities per pair into a mean and a majority vote."""
    pair_stats = aggregate(
        predictions.where("model_wp BETWEEN 0 AND 1"),
        ["league_id", "pair_id", "lower_id", "higher_id"],
        "count(1) AS n_submissions",
        "avg(model_wp) AS mean_wp",
        "min(model_wp) AS min_wp",
        "max(model_wp) AS max_wp",
        "count_if(winner_id = lower_id) AS n_lower",
        "count_if(winner_id = higher_id) AS n_higher",
    )
    majority_winner = pick_favourite("try_divide(n_lower, n_lower + n_higher)")
    return pair_stats.withColumn("winner_id", majority_winner).drop(
        "lower_id", "higher_id"
    )
