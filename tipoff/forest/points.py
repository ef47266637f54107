"""Feature assembly and size-limited training samples for random forests."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Self

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, xxhash64

from tipoff.core.relational import aggregate, with_computed_once
from tipoff.core.storage import checkpoint

# Name of the feature vector column passed to Spark ML.
VECTOR = "feature_vector"

# A tree has at most one leaf per distinct row, so this bounds the model that the driver holds and
# sends to the executors. At this limit, the default forest has about six million nodes.
MAX_TRAINING_ROWS = 100_000

# Spark ML's training time scales with the node count, which is bounded by distinct rows * trees.
# Above this threshold, whole trees are trained within individual tasks instead.
SPARK_ML_ROW_TREES = 2_000_000

# Duplicates of a row are distributed across partitions in chunks of this size.
_RUN = 1000


def with_feature_vector(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the feature array `point` and a `has_gap` flag for rows with a null or NaN feature.

    Features are resolved by name. Raises a `ValueError` listing any missing columns.
    """
    if missing_cols := sorted(set(features) - set(rows.columns)):
        raise ValueError(f"the rows lack the feature columns {', '.join(missing_cols)}")
    point = expr("array({})".format(", ".join(f"double({name})" for name in features)))
    return with_computed_once(rows, {"point": point}).selectExpr(
        "*", "array_contains(point, double('NaN')) IS NOT FALSE AS has_gap"
    )


def deduplicate_points(
    rows: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Deduplicate complete rows with a 0/1 label by feature array (`point`) and label (`won`).

    Adds the occurrence count `copies` and `key`, a hash of the feature array.
    """
    valid_df = with_feature_vector(rows, features).where(
        f"NOT has_gap AND {label} IN (0, 1)"
    )
    labelled_df = valid_df.selectExpr("point", f"int({label}) AS won")
    distinct_df = aggregate(labelled_df, ["point", "won"], "count(1) AS copies")
    return distinct_df.withColumn("key", xxhash64("point"))


@contextmanager
def persisted(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist `frame` for the duration of a `with` block."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


@dataclass(frozen=True)
class TrainingSample:
    """Training data from `deduplicate_points`.

    `n_points` is the number of distinct rows, and `n_rows` the total including duplicates.
    """

    features: list[str]
    points: DataFrame
    n_rows: int
    n_points: int

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        features: Sequence[str],
        label: str,
        max_training_rows: int = MAX_TRAINING_ROWS,
    ) -> Self:
        """Sample up to `max_training_rows` distinct labelled rows, keeping the lowest hashes."""
        count_exprs = ["count(1)", "coalesce(sum(copies), 0)"]
        points_df = checkpoint(deduplicate_points(rows, features, label))
        n_points, n_rows = aggregate(points_df, [], *count_exprs).first()
        if n_points > max_training_rows:
            # Prefilter on each hash's expected rank to avoid sorting most of the discarded rows.
            expected_rank = (col("key") / 2.0**64 + 0.5) * n_points
            candidates_df = points_df.where(
                expected_rank <= 2 * max_training_rows + 100
            )
            points_df = checkpoint(
                candidates_df.orderBy("key", "won").limit(max_training_rows)
            )
            n_points, n_rows = aggregate(points_df, [], *count_exprs).first()
        return cls(list(features), points_df, n_rows, n_points)

    def is_large(self, n_trees: int) -> bool:
        """Return whether `n_trees` trees on this sample would have too many nodes for Spark ML."""
        return self.n_points * n_trees > SPARK_ML_ROW_TREES

    def laid_out(self, n_trees: int) -> DataFrame:
        """Expand duplicates into (`key`, `VECTOR`, `won`) rows, partitioned for `n_trees` trees.

        Spark ML samples by position, so rows are partitioned and sorted deterministically by
        value. Every task emits statistics for every active node, so the partition count grows
        sublinearly with the row count.
        """
        n_partitions = math.ceil(math.sqrt(self.n_rows * n_trees) / 450) or 1
        explode_chunk_expr = (
            f"explode(sequence(first, least(first + {_RUN - 1}, copies)))"
        )
        return (
            self.points.selectExpr(
                "*", f"explode(sequence(1L, copies, {_RUN}L)) AS first"
            )
            .repartition(n_partitions, "key", "first")
            .sortWithinPartitions("key", "won")
            .selectExpr("key", "point", "won", explode_chunk_expr)
            .select("key", array_to_vector(col("point")).alias(VECTOR), "won")
        )
