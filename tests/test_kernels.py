"""Properties of the NumPy routines that run inside tasks."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from deedbook.operators import kernels

deterministic_settings = settings(derandomize=True, database=None, deadline=None)


def small_matrices(columns: int, *extra: float):
    """Few distinct values, so that ties, repeats and degenerate layouts are common."""
    values = st.sampled_from([-2.0, -0.5, 0.0, 0.1, 0.3, 1.0, 3.0, *extra])
    return arrays(
        float,
        st.tuples(st.integers(1, 25), st.just(columns)),
        elements=values,
        fill=st.nothing(),
    )


@deterministic_settings
@given(small_matrices(4))
def test_no_row_can_improve_the_nearest_blend(offsets):
    used, weights = kernels.min_norm_point(offsets)
    point = weights @ offsets[used]
    assert len(set(used)) == len(used)
    assert weights.min() > 0
    assert weights.sum() == pytest.approx(1)
    assert (offsets @ point).min() >= point @ point - 1e-9


@deterministic_settings
@given(
    small_matrices(7, np.nan).filter(lambda rows: not np.isnan(rows).all(axis=1).any())
)
def test_correlations_use_only_shared_columns(rows):
    for other, found in zip(
        rows,
        kernels.pairwise_correlations(rows[:1], rows, min_shared=3)[0],
        strict=True,
    ):
        shared = ~np.isnan(rows[0] + other)
        x, y = rows[0][shared], other[shared]
        is_defined = len(x) >= 3 and np.ptp(x) > 0 and np.ptp(y) > 0
        assert found == pytest.approx(
            np.corrcoef(x, y)[0, 1] if is_defined else np.nan, nan_ok=True, abs=1e-9
        )


@deterministic_settings
@given(st.lists(st.tuples(st.integers(0, 14), st.integers(0, 14)), min_size=1))
def test_least_connected_equals_flooding(edges):
    expected = list(range(15))
    for _ in expected:
        for left, right in edges:
            expected[left] = expected[right] = min(expected[left], expected[right])
    assert list(kernels.min_component_labels(*np.array(edges).T, 15)) == expected


@deterministic_settings
@given(st.dictionaries(st.integers(1, 2**31 - 1), st.integers(1, 500), min_size=1))
def test_clipping_what_was_kept_drops_nothing(counts):
    prices, weights = np.array(list(counts.items())).T
    kept, _ = kernels.sigma_clip(prices, weights, 3, 1e-9)
    assert kernels.sigma_clip(prices[kept], weights[kept], 3, 1e-9)[1] == 0


@pytest.mark.parametrize("counts", [[3, 1, 2, 1, 3], [3, 1, 2, 1, 4]])
def test_resampled_medians_are_distributed_like_those_of_real_resamples(counts):
    prices = np.array([10.0, 20, 40, 80, 160])
    random = np.random.default_rng(0)
    direct = kernels.resampled_medians(
        prices, np.cumsum(counts), sum(counts), 100_000, random
    )
    plain = np.median(
        random.choice(np.repeat(prices, counts), (100_000, sum(counts))), axis=1
    )
    for value in np.unique(plain):
        assert np.mean(direct <= value) == pytest.approx(
            np.mean(plain <= value), abs=0.01
        )
