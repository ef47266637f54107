"""Baseline for model evaluation: pick the team with the better regular-season record."""

from pyspark.sql import DataFrame

from tipoff.core.relational import aggregate, allow_skew_join, with_grand_total
from tipoff.functions.chances import lower_has_better_record
from tipoff.operators.features import (
    TEAM_SEASON,
    compute_season_records,
    aggregate_wins_and_losses,
)
from tipoff.operators.lookups import join_both_teams
from tipoff.operators.matrices import LABEL, with_outcome


def compute_win_rates(regular_games: DataFrame) -> DataFrame:
    """Compute `win_pct` per season and team, prepared for joins with skewed team keys."""
    return allow_skew_join(
        compute_season_records(regular_games).select(*TEAM_SEASON, "win_pct")
    )


def _with_pick(games: DataFrame, win_rates: DataFrame, on: list[str]) -> DataFrame:
    picks = join_both_teams(games, win_rates, on).withColumn(
        "pred", lower_has_better_record()
    )
    return picks.selectExpr(f"* EXCEPT ({LABEL})", f"{LABEL} AS actual")


def compute_baseline_picks(
    regular_games: DataFrame, tourney_games: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Return the baseline pick and whether it was correct for each played game in `pairs`."""
    results = with_outcome(tourney_games).join(
        pairs.select("pair_id"), "pair_id", "left_semi"
    )
    games = results.selectExpr(
        "game_id", "pair_id", "season", "lower_id", "higher_id", LABEL
    )
    picks = _with_pick(games, compute_win_rates(regular_games), ["season"])
    return picks.selectExpr("*", "pred = actual AS correct")


def compute_confusion_counts(picks: DataFrame) -> DataFrame:
    """Compute the binary confusion matrix of `pred` against `actual`, ignoring null picks.

    All four cells are returned, including those with a count of zero.
    """
    cells = ", ".join(
        f"struct({pred} AS pred, {actual} AS actual,"
        f" count_if(pred = {pred} AND actual = {actual}) AS n)"
        for pred in (0, 1)
        for actual in (0, 1)
    )
    return aggregate(picks, [], f"array({cells}) AS cells").selectExpr("inline(cells)")


def pivot_confusion_counts(counts: DataFrame) -> DataFrame:
    """Pivot the output of `compute_confusion_counts` into `actual_0` and `actual_1` columns."""
    pivoted = counts.groupBy("pred").pivot("actual", [0, 1]).sum("n")
    return pivoted.toDF("pred", "actual_0", "actual_1")


def compute_accuracy_by_season(picks: DataFrame) -> DataFrame:
    """Compute accuracy per season, plus a grand total row with a null season.

    `accuracy` is null if any pick is missing; `accuracy_picked` excludes those games instead.
    """
    counts = aggregate(
        picks,
        ["season"],
        "count(1) AS n_games",
        "count_if(pred IS NULL) AS n_unpicked",
        "count_if(pred = actual) AS n_correct",
    )
    return with_grand_total(counts, "season").selectExpr(
        "*",
        "IF(n_unpicked = 0, try_divide(n_correct, n_games), NULL) AS accuracy",
        "try_divide(n_correct, n_games - n_unpicked) AS accuracy_picked",
    )


def compute_season_to_date_picks(games: DataFrame) -> DataFrame:
    """Compute the baseline pick for each game using only results from earlier days.

    Results are pre-aggregated by day, so the cumulative window processes one row per team and day
    regardless of how many games a team plays.
    """
    daily_totals = aggregate_wins_and_losses(games, [*TEAM_SEASON, "day_num"])
    prior_days_window = (
        "OVER (PARTITION BY season, team_id ORDER BY day_num"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    win_rates = daily_totals.selectExpr(
        *TEAM_SEASON,
        "day_num",
        f"sum(n_wins) {prior_days_window} / sum(n_wins + n_losses) {prior_days_window} AS win_pct",
    )
    pairs = with_outcome(games).selectExpr(
        "game_id", "season", "day_num", "lower_id", "higher_id", LABEL
    )
    return _with_pick(pairs, win_rates, ["season", "day_num"])
