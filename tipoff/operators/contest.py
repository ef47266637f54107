"""Score submissions against actual tournament results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr

from tipoff.core.ordering import top_n_rows, with_position
from tipoff.core.relational import aggregate, latest_per_key, allow_skew_join
from tipoff.functions.chances import (
    pick_favourite,
    improvement_over_coin_flip,
    log_loss,
    lower_has_better_record,
)
from tipoff.operators.baseline import compute_win_rates
from tipoff.operators.lookups import join_both_teams
from tipoff.operators.matrices import LABEL, with_outcome
from tipoff.operators.winners import get_latest_forecasts
from tipoff.sources.schemas import TOURNAMENT_KEY

_SUBMISSION_KEY = ["submission_id", *TOURNAMENT_KEY]


def _loss_sort_order() -> list[Column]:
    """Order by log loss, then id. Rounding stops floating-point summation order breaking ties."""
    return [expr("round(log_loss, 9)"), col("submission_id")]


def get_latest_results(tourney_games: DataFrame) -> DataFrame:
    """Return the latest reported result for each game. Supports streaming input."""
    reports = with_outcome(tourney_games).selectExpr(
        "game_id",
        *TOURNAMENT_KEY,
        "pair_id",
        "lower_id",
        "higher_id",
        LABEL,
        "received_at",
    )
    return latest_per_key(reports, ["game_id"], ["received_at"])


def get_active_forecasts(submissions: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Return the latest forecasts with their submission's tournament, dropping null predictions."""
    latest_forecasts = get_latest_forecasts(forecasts).where("pred IS NOT NULL")
    active_forecasts = latest_forecasts.join(
        submissions.select(*_SUBMISSION_KEY), "submission_id"
    )
    return active_forecasts.selectExpr(*_SUBMISSION_KEY, "pair_id", "pred")


def join_forecasts_to_results(
    active_forecasts: DataFrame, results: DataFrame
) -> DataFrame:
    """Return one row per submission and played game for which it has a forecast."""
    return active_forecasts.join(results, [*TOURNAMENT_KEY, "pair_id"])


def aggregate_log_loss(scored: DataFrame) -> DataFrame:
    """Compute `n_scored` and `log_loss` per submission from `join_forecasts_to_results` output."""
    losses = scored.withColumn("loss", log_loss(LABEL, "pred"))
    return aggregate(
        losses, _SUBMISSION_KEY, "count(1) AS n_scored", "avg(loss) AS log_loss"
    )


def compute_submission_losses(
    submissions: DataFrame, scored: DataFrame, results: DataFrame
) -> DataFrame:
    """Compute each submission's tournament game count, scored game count and mean log loss."""
    game_counts = aggregate(results, TOURNAMENT_KEY, "count(1) AS n_games")
    return (
        submissions.select(*_SUBMISSION_KEY)
        .join(allow_skew_join(game_counts), TOURNAMENT_KEY, "left")
        .join(aggregate_log_loss(scored), _SUBMISSION_KEY, "left")
        .fillna(0, ["n_games", "n_scored"])
    )


def build_leaderboard(losses: DataFrame, size: int = 10) -> DataFrame:
    """Return the top `size` submissions from the output of `compute_submission_losses`.

    Only submissions that forecast every played game in their tournament are eligible.
    """
    eligible = losses.where("n_games > 0 AND n_scored = n_games").drop("n_scored")
    top_submissions = top_n_rows(eligible, _loss_sort_order(), size)
    return top_submissions.withColumn(
        "perc_gain", improvement_over_coin_flip("log_loss")
    )


def rank_tournament_submissions(losses: DataFrame) -> DataFrame:
    """Rank submissions within each tournament by most scored games, then lowest loss."""
    ranked = with_position(
        losses, [desc("n_scored"), *_loss_sort_order()], by=TOURNAMENT_KEY
    )
    return ranked.selectExpr(*losses.columns, "int(position) AS position")


def compute_calibration(scored: DataFrame, bins: int = 10) -> DataFrame:
    """Compare the mean predicted probability with the observed win rate in equal-width bins."""
    binned = scored.where("pred BETWEEN 0 AND 1").selectExpr(
        f"int(least({bins - 1}, floor({bins} * pred))) AS bin", "pred", LABEL
    )
    all_bins = scored.sparkSession.range(bins, numPartitions=1).selectExpr(
        "int(id) AS bin"
    )
    return aggregate(
        binned.unionByName(all_bins, allowMissingColumns=True),
        ["bin"],
        "count(pred) AS n",
        "avg(pred) AS mean_pred",
        f"avg({LABEL}) AS win_rate",
    )


def with_baseline_pick(results: DataFrame, regular_games: DataFrame) -> DataFrame:
    """Add `baseline_pick` once per game, before the join to submissions fans out the rows."""
    results_with_rates = join_both_teams(
        results, compute_win_rates(regular_games), on=["season"]
    )
    return results_with_rates.select(
        *results.columns, lower_has_better_record().alias("baseline_pick")
    )


def compare_to_baseline(submissions: DataFrame, scored: DataFrame) -> DataFrame:
    """Compare each submission's correct picks with the baseline's on scored games both picked."""
    correctness = scored.withColumn(
        "pick", pick_favourite("pred", "1", "0")
    ).selectExpr(
        "submission_id",
        f"pick = {LABEL} AS own",
        f"baseline_pick = {LABEL} AS baseline",
    )
    submission_ids = submissions.select("submission_id")
    return aggregate(
        correctness.unionByName(submission_ids, allowMissingColumns=True),
        ["submission_id"],
        "count(own, baseline) AS n_compared",
        "count_if(own AND baseline) AS n_both_right",
        "count_if(own AND NOT baseline) AS n_only_submission",
        "count_if(NOT own AND baseline) AS n_only_baseline",
        "count_if(NOT own AND NOT baseline) AS n_neither",
    )
