"""Learn-then-Test selection of cutoffs that bound the false rejection rate at a given confidence level.

The training split orders the cutoffs into a sequence of increasingly strict filters. The holdout split tests them in
that order and stops at the first failure (fixed-sequence testing), so no multiple-testing correction is needed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

# Require a gain of more than one document, since a single document may be mislabelled.
_MIN_GAIN = 2


class ViolationCounts(NamedTuple):
    """Counts of good and bad documents, grouped by how many of each rule's cutoffs they violate."""

    levels: np.ndarray
    good: np.ndarray
    bad: np.ndarray

    def rejected_by(self, limits: np.ndarray) -> np.ndarray:
        """Return a mask of the groups whose level exceeds the limit for any rule."""
        return (self.levels > limits).any(axis=1)


def binomial_upper_bound(failures: int, trials: int, alpha: float) -> float:
    """Return the exact (Clopper-Pearson) upper bound on the failure rate at confidence level ``1 - alpha``."""
    if failures >= trials:
        return 1.0
    # Skip terms far below the observed count, which would underflow a double.
    min_count = max(0, failures - 40 * math.isqrt(failures) - 800)
    counts = np.arange(min_count, failures + 1)
    log_first_coeff = (
        math.lgamma(trials + 1)
        - math.lgamma(min_count + 1)
        - math.lgamma(trials - min_count + 1)
    )
    log_coeffs = np.cumsum(
        [log_first_coeff, *np.log((trials - counts[:-1]) / counts[1:])]
    )
    low, high = failures / trials, 1.0
    while high - low > 1e-12 * high:
        rate = (low + high) / 2
        cdf = np.exp(
            log_coeffs + counts * math.log(rate) + (trials - counts) * math.log1p(-rate)
        ).sum()
        low, high = (rate, high) if cdf > alpha else (low, rate)
    return high


def iter_stricter_filters(
    counts: ViolationCounts, max_levels: Sequence[int], cost: float
) -> Iterator[np.ndarray]:
    """Yield increasingly strict filters by greedily tightening the rule with the highest gain.

    Each newly rejected bad document adds 1 to the gain, and each good one subtracts ``cost``. Ties between cutoffs
    are broken by taking the middle one, which leaves a margin on both sides.
    """
    limits = np.array(max_levels)
    while True:
        group_gains = np.where(
            counts.rejected_by(limits), 0, counts.bad - cost * counts.good
        )
        level_gains = [
            np.bincount(levels, group_gains, max(max_levels) + 1)
            for levels in counts.levels.T
        ]
        gains = group_gains.sum() - np.cumsum(level_gains, axis=1)
        if gains.max() < _MIN_GAIN:
            return
        best_rule = gains.max(axis=1).argmax()
        best_levels = np.flatnonzero(gains[best_rule] == gains.max())
        limits = limits.copy()
        limits[best_rule] = best_levels[len(best_levels) // 2]
        yield limits


def select_certified_limits(
    train: ViolationCounts,
    holdout: ViolationCounts,
    max_levels: Sequence[int],
    cost: float,
    max_rate: float,
    alpha: float,
) -> tuple[np.ndarray, float]:
    """Return the limits and false rejection bound of the last filter before the bound first exceeds ``max_rate``.

    If no filter can be certified, for example with too few labels, return the filter that rejects nothing.
    """
    certified = np.array(max_levels), 0.0
    for limits in iter_stricter_filters(train, max_levels, cost):
        false_rejections = int(holdout.good[holdout.rejected_by(limits)].sum())
        upper_bound = binomial_upper_bound(
            false_rejections, int(holdout.good.sum()), alpha
        )
        if upper_bound > max_rate:
            break
        certified = limits, upper_bound
    return certified
