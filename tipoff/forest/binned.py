"""Feature binning for tree training tasks, encoding each value as a one-byte bin index."""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tipoff.forest.settings import N_BINS, ForestSettings

# Each task trains trees in batches of about this many sampled rows, to fit in the CPU cache.
_ROWS_PER_BATCH = 60_000


class BinnedPoints(NamedTuple):
    """Points encoded as one byte per feature. `bins` has shape (n_features, n_points)."""

    bins: np.ndarray
    won: np.ndarray
    copies: np.ndarray
    key: np.ndarray


def _to_feature_matrix(points: pa.Array, n_features: int = -1) -> np.ndarray:
    return points.flatten().to_numpy().reshape(len(points), n_features).T


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Compute a feature's bin edges: all midpoints if cardinality is low, else at quantiles."""
    unique_values = np.unique(values)
    midpoints = (unique_values[:-1] + unique_values[1:]) / 2
    if len(unique_values) <= N_BINS:
        return midpoints
    quantiles = np.quantile(values, np.arange(1, N_BINS) / N_BINS, method="lower")
    return midpoints.take(unique_values.searchsorted(quantiles), mode="clip")


def assign_bins(points: pa.Array, edges: list[np.ndarray]) -> np.ndarray:
    """Return the bin index of every feature value, with shape (n_features, n_points)."""
    return np.array(
        list(map(np.searchsorted, edges, _to_feature_matrix(points, len(edges)))),
        np.uint8,
    )


def bin_points(points: pa.Table, edges: list[np.ndarray]) -> BinnedPoints:
    """Bin rows from `deduplicate_points` using the given `edges`."""
    int_columns = (
        points[name].to_numpy().astype(np.int64) for name in BinnedPoints._fields[1:]
    )
    return BinnedPoints(
        assign_bins(points["point"].combine_chunks(), edges), *int_columns
    )


def bin_sample(points: pa.Table) -> tuple[list[np.ndarray], BinnedPoints]:
    """Sort rows from `deduplicate_points` deterministically; return bin edges and binned points."""
    points = points.sort_by([("key", "ascending"), ("won", "ascending")])
    edges = list(
        map(_compute_bin_edges, _to_feature_matrix(points["point"].combine_chunks()))
    )
    return edges, bin_points(points, edges)


def trees_per_batch(sample: BinnedPoints, settings: ForestSettings) -> int:
    """Return the number of trees that a task trains in one batch."""
    return math.ceil(_ROWS_PER_BATCH / (len(sample.won) * settings.sample_fraction))


def draw(row_counts: np.ndarray, settings: ForestSettings, rng) -> np.ndarray:
    """Draw per-row sample counts for one tree, retrying until the sample is non-empty.

    Each duplicate of a row is sampled independently, as in Spark ML.
    """
    while True:
        fraction = settings.sample_fraction
        if settings.with_replacement:
            sample_counts = rng.poisson(row_counts * fraction)
        else:
            sample_counts = rng.binomial(row_counts, fraction)
        if sample_counts.any():
            return sample_counts
