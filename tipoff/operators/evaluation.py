"""Evaluate and tune the win-probability random forest on a training matrix.

Holdout splits are always by season, never random: a forest is tested only on tournaments that come
after all of its training data.
"""

import logging
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from tipoff.core.ordering import top_n_rows
from tipoff.core.parallel import ensure_min_partitions, run_concurrently
from tipoff.core.relational import aggregate, allow_skew_join, union_all
from tipoff.core.storage import checkpoint, new_scratch_dir
from tipoff.forest import (
    DEFAULT_LEARNER,
    DEFAULT_SETTINGS,
    Forest,
    ForestSettings,
    Tuning,
    chances_of_many_groups,
    fit_forest,
    out_of_bag_chances,
)
from tipoff.forest.tuning import FORESTS_AT_ONCE
from tipoff.functions.chances import improvement_over_coin_flip, log_loss
from tipoff.operators.matrices import (
    LABEL,
    get_feature_names,
    is_complete,
    build_scoring_matrix,
    with_split,
)

log = logging.getLogger(__name__)

GAME_COLUMNS = ["game_id", "season", "lower_id", "higher_id", LABEL]

# A backtest fits one forest per season. Exceeding this limit indicates a bad `season` column.
MAX_SEASONS = 10_000

REPORTED_SETTINGS = 10


class EmptySplitError(ValueError):
    """There are no complete rows to train on, or none to test on."""


class Holdout(NamedTuple):
    """The complete rows of a training matrix, split into train and test at a cutoff season."""

    train: DataFrame
    test: DataFrame
    features: list[str]


def split_holdout(
    training: DataFrame, cutoff: int | None, allow_empty: bool = False
) -> Holdout:
    """Drop rows with null features, split the rest at `cutoff` and log the row counts.

    If `cutoff` is None, all complete rows are used for training. Raises `EmptySplitError` if either
    split is empty, unless `allow_empty` is set.
    """
    flagged = checkpoint(with_split(training, cutoff))
    counts = aggregate(
        flagged,
        [],
        "count_if(NOT complete) AS dropped",
        "count_if(complete AND split = 'train') AS train",
        "count_if(complete AND split = 'test') AS test",
    ).first()
    log.info("%d rows dropped for null features; %d to train on, %d held out", *counts)
    for split in ("train", "test"):
        if counts[split] == 0 and not allow_empty:
            raise EmptySplitError(
                f"no complete {split} rows with cutoff season {cutoff}"
            )
    train, test = (
        flagged.where(f"complete AND split = '{split}'").drop("complete", "split")
        for split in ("train", "test")
    )
    return Holdout(train, test, get_feature_names(training))


def compute_mean_log_loss(
    scored: DataFrame, prob_column: str = "model_wp", by: Sequence[str] = ()
) -> DataFrame:
    """Return the number of scored rows (`n_scored`) and their mean `log_loss` per group."""
    losses = scored.withColumn("loss", log_loss(LABEL, prob_column))
    return aggregate(losses, by, "count(loss) AS n_scored", "avg(loss) AS log_loss")


def _report_metrics(
    scored: DataFrame, title: str, prob_column: str, by: Sequence[str] = ()
) -> DataFrame:
    scored = checkpoint(scored)
    for row in sorted(compute_mean_log_loss(scored, prob_column, by).collect()):
        log.info("%s: %s", title, row.asDict())
    return scored


def score_pairs(forest: Forest, pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Predict `model_wp` per `pair_id` and `stage`, flagging whether the features are `complete`."""
    matrix = build_scoring_matrix(ensure_min_partitions(pairs), profiles)
    flagged = matrix.withColumn("complete", is_complete(forest.features))
    return forest.score(flagged, ["pair_id", "stage", "complete"])


def predict_holdout(
    holdout: Holdout, settings: ForestSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit a forest on the train split and predict `model_wp` for the holdout games."""
    forest = fit_forest(holdout.train, holdout.features, LABEL, settings)
    return _report_metrics(
        forest.score(holdout.test, GAME_COLUMNS), "holdout", "model_wp"
    )


def predict_out_of_bag(
    holdout: Holdout, settings: ForestSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict `oob_wp` for each training game using only the trees not trained on it."""
    scored = out_of_bag_chances(
        holdout.train, holdout.features, LABEL, GAME_COLUMNS, settings
    )
    return _report_metrics(scored, "out of bag", "oob_wp")


def evaluate_forest(
    holdout: Holdout, settings: ForestSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute a forest's out-of-bag and holdout log loss. A large gap indicates drift."""
    predictions = {
        "out_of_bag": predict_out_of_bag(holdout, settings).withColumnRenamed(
            "oob_wp", "model_wp"
        ),
        "holdout": predict_holdout(holdout, settings),
    }
    losses = union_all(
        compute_mean_log_loss(games).selectExpr(f"'{name}' AS measured_on", "*")
        for name, games in predictions.items()
    )
    return losses.withColumn("perc_gain", improvement_over_coin_flip("log_loss"))


def predict_holdout_by_league(
    holdout: Holdout, settings: ForestSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score holdout games with one forest per league, fitted on its `n_train` earlier games."""
    train_counts = aggregate(holdout.train, ["league_id"], "count(1) AS n_train")
    return (
        chances_of_many_groups(
            *holdout, LABEL, "league_id", ["league_id", *GAME_COLUMNS], settings
        )
        .join(allow_skew_join(train_counts), "league_id", "left")
        .selectExpr(
            "league_id", *GAME_COLUMNS, "coalesce(n_train, 0) AS n_train", "model_wp"
        )
    )


def predict_walk_forward(
    training: DataFrame, settings: ForestSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score each season after the first with a forest fitted on the `n_train` earlier games."""
    complete_games, _, features = split_holdout(training, cutoff=None, allow_empty=True)
    season_counts = dict(complete_games.groupBy("season").count().take(MAX_SEASONS + 1))
    if len(season_counts) > MAX_SEASONS:
        raise ValueError(f"cannot backtest more than {MAX_SEASONS} seasons")

    def predict_season(season: int) -> DataFrame:
        forest = fit_forest(
            complete_games.where(f"season < {season}"), features, LABEL, settings
        )
        n_train = sum(
            count
            for train_season, count in season_counts.items()
            if train_season < season
        )
        test_games = complete_games.where(f"season = {season}").selectExpr(
            "*", f"{n_train}L AS n_train"
        )
        return checkpoint(forest.score(test_games, [*GAME_COLUMNS, "n_train"]))

    predictions = run_concurrently(
        complete_games.sparkSession,
        *(partial(predict_season, season) for season in sorted(season_counts)[1:]),
        at_once=FORESTS_AT_ONCE,
    )
    empty_df = complete_games.limit(0).selectExpr(
        *GAME_COLUMNS, "0L AS n_train", "0D AS model_wp"
    )
    return _report_metrics(
        union_all([empty_df, *predictions]), "backtest", "model_wp", by=["season"]
    )


def grid_search(
    holdout: Holdout,
    grid: Sequence[ForestSettings],
    results_dir: str | None = None,
    learner: str = DEFAULT_LEARNER,
) -> DataFrame:
    """Rank the settings in `grid` by ascending holdout log loss, breaking ties by grid order.

    Results are cached in `results_dir` (a new scratch directory by default), so completed settings
    are not refitted; see `Tuning`. The same holdout is used for selection and evaluation, so the
    best gain is slightly optimistic.
    """
    results_dir = results_dir or new_scratch_dir(holdout.test.sparkSession, "tuning")
    losses = Tuning(*holdout, LABEL, results_dir, learner).losses(grid)
    columns = {
        "grid_index": range(1, len(grid) + 1),
        "mtry": [
            settings.features_per_split(len(holdout.features)) for settings in grid
        ],
        "min_node_size": [settings.min_node_size for settings in grid],
        "with_replacement": [settings.with_replacement for settings in grid],
        "sample_fraction": [settings.sample_fraction for settings in grid],
        "n_test": [loss.n_test for loss in losses],
        "test_log_loss": [loss.test_log_loss for loss in losses],
    }
    results = holdout.test.sparkSession.createDataFrame(
        pa.table(columns),
        "grid_index int, mtry int, min_node_size int, with_replacement boolean,"
        " sample_fraction double, n_test bigint, test_log_loss double",
    ).withColumn("perc_gain", improvement_over_coin_flip("test_log_loss"))
    ranked = checkpoint(top_n_rows(results, ["test_log_loss", "grid_index"], len(grid)))
    for row in ranked.orderBy("position").take(REPORTED_SETTINGS):
        log.info("tuning: %s", row.asDict())
    return ranked.select(*results.columns, "position")
