"""NumPy kernels that run inside Spark tasks on pre-aggregated inputs of bounded size."""

import sys
import zlib
from collections.abc import Sequence

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def sigma_clip(
    prices: np.ndarray, weights: np.ndarray, num_sigmas: float, tolerance: float
) -> tuple[np.ndarray, int]:
    """Iteratively sigma-clip log prices. Return the inlier mask and the number of iterations that removed outliers."""
    log_prices = np.log(prices)
    is_inlier = np.ones(len(prices), dtype=bool)
    iterations = 0
    while True:
        deviation = np.abs(
            log_prices - np.average(log_prices[is_inlier], weights=weights[is_inlier])
        )
        stddev = np.sqrt(
            np.average(deviation[is_inlier] ** 2, weights=weights[is_inlier])
        )
        is_outlier = is_inlier & (deviation > num_sigmas * stddev + tolerance)
        if not is_outlier.any():
            return is_inlier, iterations
        is_inlier &= ~is_outlier
        iterations += 1


def resampled_medians(
    prices: np.ndarray,
    cumulative_counts: np.ndarray,
    size: int,
    num_resamples: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Return the medians of ``num_resamples`` bootstrap resamples of a group of ``size`` sales.

    A resample's median depends only on the middle one or two of its uniform draws, and these order
    statistics are Beta distributed. They are sampled directly, so the cost does not grow with the group size.
    ``prices`` holds the group's central prices in ascending order, aligned with ``cumulative_counts``.
    """
    median_rank = (size + 1) // 2
    lower = rng.beta(median_rank, size - median_rank + 1, num_resamples)
    upper = (
        lower
        if size % 2
        else lower + (1 - lower) * rng.beta(1, size - median_rank, num_resamples)
    )
    indices = np.searchsorted(cumulative_counts, np.stack([lower, upper]) * size).clip(
        max=len(prices) - 1
    )
    return prices[indices].mean(axis=0)


def min_component_labels(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each node with the smallest node ID in its connected component, given edges between zero-based IDs."""
    parent = np.arange(num_nodes)
    while True:
        src_root, dst_root = parent[src], parent[dst]
        if np.array_equal(src_root, dst_root):
            return parent
        np.minimum.at(
            parent, np.maximum(src_root, dst_root), np.minimum(src_root, dst_root)
        )
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent


def pairwise_correlations(
    left: np.ndarray, right: np.ndarray, min_shared: int
) -> np.ndarray:
    """Compute the Pearson correlation of each ``left`` row with each ``right`` row, excluding NaNs pairwise.

    The result is NaN if a pair shares fewer than ``min_shared`` non-NaN columns, or if either row is constant on them.
    """
    valid_x = (~np.isnan(left)).astype(float)
    valid_y = (~np.isnan(right)).astype(float).T
    x = np.nan_to_num(left - np.nanmean(left, axis=1, keepdims=True))
    y = np.nan_to_num(right - np.nanmean(right, axis=1, keepdims=True)).T
    num_shared = valid_x @ valid_y
    sum_x = x @ valid_y
    sum_y = valid_x @ y
    sum_sq_x = (x * x) @ valid_y
    sum_sq_y = valid_x @ (y * y)
    with np.errstate(divide="ignore", invalid="ignore"):
        sq_dev_x = sum_sq_x - sum_x**2 / num_shared
        sq_dev_y = sum_sq_y - sum_y**2 / num_shared
        correlations = (x @ y - sum_x * sum_y / num_shared) / np.sqrt(
            sq_dev_x * sq_dev_y
        )
    is_defined = (
        (num_shared >= min_shared)
        & (sq_dev_x > 1e-12 * sum_sq_x)
        & (sq_dev_y > 1e-12 * sum_sq_y)
    )
    return np.where(is_defined, correlations.clip(-1, 1), np.nan)


def with_penalty(
    offsets: np.ndarray, names: Sequence[str], max_penalty: float
) -> np.ndarray:
    """Append a positive penalty coordinate that increases with each row's norm, up to ``max_penalty``.

    No convex combination can then reach the origin, so the minimum-norm combination is unique. A hash of the
    name breaks ties between identical rows.
    """
    sq_norms = (offsets**2).sum(axis=1)
    tie_break = np.array([zlib.crc32(name.encode()) for name in names]) / 2**32
    return np.column_stack(
        [
            offsets,
            max_penalty * (0.5 + 0.499 * sq_norms / (1 + sq_norms) + 0.001 * tie_break),
        ]
    )


def min_norm_point(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and weights of the convex combination closest to the origin.

    Uses Wolfe's minimum-norm-point algorithm (1976). The weights are positive and sum to one. With ``d`` columns,
    the solution uses at most ``d + 1`` rows.
    """
    active = np.array([np.argmin((offsets**2).sum(axis=1))])
    weights = np.ones(1)
    while True:
        point = weights @ offsets[active]
        entering_index = np.argmin(offsets @ point)
        if (
            entering_index in active
            or point @ point - offsets[entering_index] @ point <= 1e-16
        ):
            return active, weights
        next_active, next_weights = _minimize_over_active_set(
            offsets, np.append(active, entering_index), np.append(weights, 0.0)
        )
        next_point = next_weights @ offsets[next_active]
        if next_point @ next_point >= point @ point:
            return active, weights
        active, weights = next_active, next_weights


def _minimize_over_active_set(
    offsets: np.ndarray, active: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Step towards the minimum-norm affine combination of the active rows, dropping any whose weight reaches zero."""
    while True:
        first = offsets[active[0]]
        rest = offsets[active[1:]]
        coefficients = np.linalg.lstsq((rest - first).T, -first)[0]
        affine_weights = np.concatenate([[1 - coefficients.sum()], coefficients])
        if (affine_weights > 1e-12).all():
            return active, affine_weights
        is_blocking = (affine_weights <= 1e-12) & (affine_weights < weights)
        step = np.min(
            weights[is_blocking] / (weights[is_blocking] - affine_weights[is_blocking]),
            initial=1.0,
        )
        weights = weights + step * (affine_weights - weights)
        stays_active = weights > max(weights.min(), 1e-12)
        active = active[stays_active]
        weights = weights[stays_active] / weights[stays_active].sum()
