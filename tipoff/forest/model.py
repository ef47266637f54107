"""Random forest training, scoring, feature importance and persistence."""

import json
import math
import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from typing import Any, Self

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    first,
    lead,
    posexplode_outer,
)

from tipoff.core.files import exists, join_path, read_text_file, write_note
from tipoff.core.ordering import top_n_rows
from tipoff.core.parallel import repartition_by_key
from tipoff.core.storage import staged, find_committed_path
from tipoff.forest.points import (
    MAX_TRAINING_ROWS,
    VECTOR,
    TrainingSample,
    with_feature_vector,
)
from tipoff.forest.settings import DEFAULT_SETTINGS, MAX_DEPTH, N_BINS, ForestSettings
from tipoff.forest.task_trees import TaskTrees

_DESCRIPTION = "forest.json"
_PIPELINE = "pipeline"
_TASK_TREES = "trees"
_CHANCE = "forest_chance"

# Per-task memory budget for split statistics, which limits how many nodes are split per pass.
_STATISTICS_MB = 64

# Approximate size of the hash buckets within which feature values are permuted.
_RING = 100


def build_forest_estimator() -> RandomForestRegressor:
    """Build the estimator for `TrainingSample.laid_out` data; `parameters` sets the other params.

    A regressor is used because Spark's classifier merges leaves that predict the same class,
    losing their distinct probabilities. Caching node IDs avoids sending and traversing deep trees
    on every pass. Checkpointing to the shared directory keeps that cache fault tolerant.
    """
    return RandomForestRegressor(
        featuresCol=VECTOR,
        labelCol="won",
        predictionCol=_CHANCE,
        maxDepth=MAX_DEPTH,
        maxBins=N_BINS,
        maxMemoryInMB=_STATISTICS_MB,
        cacheNodeIds=True,
        checkpointInterval=3,
    )


def parameters(
    learner: RandomForestRegressor, settings: ForestSettings, n_features: int
) -> dict:
    """Convert `settings` to a Spark ML param map."""
    return {
        learner.numTrees: settings.n_trees,
        learner.featureSubsetStrategy: str(settings.features_per_split(n_features)),
        learner.minInstancesPerNode: settings.min_node_size,
        learner.bootstrap: settings.with_replacement,
        learner.subsamplingRate: float(settings.sample_fraction),
        learner.seed: settings.seed,
    }


@dataclass(frozen=True)
class Forest:
    """A fitted random forest, with caller-defined metadata in `record` that is saved alongside it.

    For a small forest, `model` is a pipeline that assembles `features` by name into a vector with
    named attributes and applies the Spark ML trees. For a large forest, it is a `TaskTrees`. It is
    None if there were no usable training rows.
    """

    spark: SparkSession
    features: list[str]
    settings: ForestSettings
    model: PipelineModel | TaskTrees | None = None
    record: dict[str, Any] = field(default_factory=dict)

    @classmethod
    def of(
        cls,
        sample: TrainingSample,
        settings: ForestSettings,
        trees: RandomForestRegressionModel,
    ) -> Self:
        """Create a forest from `trees` fitted on `sample` using `build_forest_estimator`."""
        assembler = VectorAssembler(
            inputCols=sample.features, outputCol=VECTOR, handleInvalid="keep"
        )
        spark = sample.points.sparkSession
        return cls(spark, sample.features, settings, PipelineModel([assembler, trees]))

    @property
    def trees(self) -> RandomForestRegressionModel:
        """The final pipeline stage. Only available when `model` was fitted by Spark ML."""
        return self.model.stages[-1]

    def score(self, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the `keep` columns and `model_wp`, the predicted probability of label 1.

        The probability is null if any feature is null. Input columns may be in any order.
        Raises a `ValueError` listing any missing feature columns.
        """
        features_df = with_feature_vector(rows, self.features)
        if self.model is None:
            if not features_df.where("NOT has_gap").isEmpty():
                raise ValueError(
                    "cannot score: the forest had no complete rows to learn from"
                )
            return features_df.selectExpr(*keep, "double(NULL) AS model_wp")
        if isinstance(self.model, TaskTrees):
            points_df = features_df.selectExpr(
                *keep, f"IF(has_gap, NULL, point) AS {_CHANCE}"
            )
            return self.model.chances(points_df, "model_wp")
        input_df = features_df.select(
            *dict.fromkeys([*keep, *self.features, "has_gap"])
        )
        probability_expr = f"IF(has_gap, NULL, {_CHANCE}) AS model_wp"
        return self.model.transform(input_df).selectExpr(*keep, probability_expr)

    def _with_chance(self, rows: DataFrame, point: Column, name: str) -> DataFrame:
        scored_df = self.trees.transform(
            rows.withColumn(VECTOR, array_to_vector(point))
        )
        return scored_df.drop(VECTOR).withColumnRenamed(_CHANCE, name)

    def importance(self) -> DataFrame:
        """Rank features by normalised impurity decrease, highest first, with their split counts.

        Needs no data, but also credits splits on noise and favours high-cardinality features.
        """
        if isinstance(self.model, TaskTrees):
            return self._ranking(self.model.impurity_shares())
        return self._ranking(
            self.trees.featureImportances.toArray() if self.model else None
        )

    def reliance(self, rows: DataFrame) -> DataFrame:
        """Rank features by permutation importance, in the same format as `importance`.

        Each distinct complete row takes one feature at a time from another random row, so splits
        on noise average out. A feature's `importance` is its share of the total squared change in
        predicted probability, or null if no prediction changes.
        """
        if self.model is None:
            return self._ranking(None)
        points_df = (
            with_feature_vector(rows, self.features)
            .where("NOT has_gap")
            .select("point")
            .distinct()
        )
        deltas_df = self._changes(_with_permutation_donor(points_df))
        scores = dict(
            deltas_df.groupBy("place").agg(expr("sum(pow(change, 2))")).collect()
        )
        total = math.fsum(scores.values())
        return self._ranking(
            [scores[index] / total for index in sorted(scores)] if total else None
        )

    def _changes(self, paired_df: DataFrame) -> DataFrame:
        """Compute the `change` in probability when feature `place` takes the donor's value."""
        if isinstance(self.model, TaskTrees):
            deltas = self.model.changes(col("point"), col("lender"))
            return paired_df.select(posexplode_outer(deltas).alias("place", "change"))
        baseline_df = self._with_chance(paired_df, col("point"), "before")
        exploded_df = baseline_df.selectExpr(
            "point", "before", "posexplode(lender) AS (place, lent)"
        )
        permuted_point = expr(
            "transform(point, (own, at) -> IF(at = place, lent, own))"
        )
        rescored_df = self._with_chance(exploded_df, permuted_point, "after")
        return rescored_df.selectExpr("place", "after - before AS change")

    def _split_counts(self) -> Counter[int]:
        if isinstance(self.model, TaskTrees):
            return self.model.split_counts()
        split_counts = Counter()
        for tree in self.trees.trees if self.model else []:
            # Spark ML exposes a tree's splits to Python only through its debug string.
            split_counts.update(
                map(int, re.findall(r"If \(feature (\d+)", tree.toDebugString))
            )
        return split_counts

    def _ranking(self, scores: Sequence[float] | None) -> DataFrame:
        indices = range(len(self.features))
        split_counts = self._split_counts()
        columns = {
            "feature": self.features,
            "importance": pa.array(
                [None] * len(indices) if scores is None else scores, "double"
            ),
            "n_splits": [split_counts[index] for index in indices],
        }
        importance_df = self.spark.createDataFrame(pa.table(columns))
        return top_n_rows(
            importance_df, [desc("importance"), "feature"], len(self.features)
        )

    def save(self, folder: str) -> None:
        """Save the forest. Any previous version in `folder` stays usable until the commit."""
        metadata = {
            "features": self.features,
            "settings": asdict(self.settings),
            "record": self.record,
        }
        with staged(self.spark, folder) as staging_dir:
            if self.model:
                name = _TASK_TREES if isinstance(self.model, TaskTrees) else _PIPELINE
                self.model.save(join_path(staging_dir, name))
            write_note(
                self.spark,
                join_path(staging_dir, _DESCRIPTION),
                json.dumps(metadata, indent=2),
            )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a forest written by `save`."""
        model_dir = find_committed_path(spark, folder)
        if model_dir is None:
            raise FileNotFoundError(f"no finished forest in {folder}")
        metadata = json.loads(read_text_file(spark, join_path(model_dir, _DESCRIPTION)))
        pipeline_path = join_path(model_dir, _PIPELINE)
        trees_path = join_path(model_dir, _TASK_TREES)
        if exists(spark, trees_path):
            model = TaskTrees.load(spark, trees_path)
        else:
            model = (
                PipelineModel.load(pipeline_path)
                if exists(spark, pipeline_path)
                else None
            )
        settings = ForestSettings(**metadata["settings"])
        return cls(spark, metadata["features"], settings, model, metadata["record"])


def _with_permutation_donor(df: DataFrame) -> DataFrame:
    """Add the donor column `lender`: the next `point` in the same hash bucket, wrapping around.

    Each point is used as a donor exactly once.
    """
    n_buckets = max(1, df.count() // _RING)
    bucketed_df = df.selectExpr(
        "point", "xxhash64(point) AS key", f"pmod(key, {n_buckets}) AS ring"
    )
    window = Window.partitionBy("ring").orderBy("key")
    donor = coalesce(lead("point").over(window), first("point").over(window))
    return repartition_by_key(bucketed_df, "ring").select(
        "point", donor.alias("lender")
    )


def fit_forest(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    settings: ForestSettings = DEFAULT_SETTINGS,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> Forest:
    """Fit a forest that predicts the probability that the binary `label` is 1.

    Rows with missing features are excluded. Training uses at most `max_training_rows` distinct
    rows, which by itself bounds the model size.
    """
    sample = TrainingSample.of(rows, features, label, max_training_rows)
    if not sample.n_rows:
        return Forest(rows.sparkSession, sample.features, settings)
    if sample.is_large(settings.n_trees):
        return Forest(
            rows.sparkSession,
            sample.features,
            settings,
            TaskTrees.fit(sample, settings),
        )
    learner = build_forest_estimator()
    param_map = parameters(learner, settings, len(features))
    return Forest.of(
        sample, settings, learner.fit(sample.laid_out(settings.n_trees), param_map)
    )
