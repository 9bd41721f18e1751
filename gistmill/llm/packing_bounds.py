"""Bin packing lower bounds from dual-feasible functions (Fekete and Schepers, 2001)."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np

# Any combination of the two parameters gives a valid bound; trying more candidates can only tighten it.
_MAX_THRESHOLD_CANDIDATES = 512
_MAX_ROUNDING_CANDIDATES = 20


@dataclass(frozen=True)
class DualFeasibleFunction:
    """A mapping from sizes to weights such that any items that fit in one bin total at most ``bin_weight``.

    Items smaller than ``threshold`` get zero weight, and items that leave less than ``threshold`` free count as a full
    bin. If ``steps`` is nonzero, weights are then rounded to multiples of ``bin_weight / steps``.
    """

    capacity: int
    threshold: int = 0
    steps: int = 0

    @classmethod
    def tightest(cls, histogram: Sequence[tuple[int, int]], capacity: int) -> Self:
        """Return the candidate function with the highest lower bound for a ``(size, count)`` histogram."""
        sizes, counts = np.array(histogram, np.int64).reshape(-1, 2).T
        thresholds = np.unique(
            np.append(np.minimum(sizes, capacity + 1 - sizes), 0)
        ).tolist()
        candidates = (
            cls(capacity, threshold, steps)
            for threshold in thresholds[
                :: math.ceil(len(thresholds) / _MAX_THRESHOLD_CANDIDATES)
            ]
            for steps in range(_MAX_ROUNDING_CANDIDATES + 1)
        )
        return max(
            candidates,
            key=lambda candidate: candidate.weights(sizes)
            @ counts
            / candidate.bin_weight,
        )

    @property
    def bin_weight(self) -> int:
        """The maximum total weight of one bin."""
        return self.capacity * max(self.steps, 1)

    def weights(self, sizes: np.ndarray) -> np.ndarray:
        """Return the integer weight of each size."""
        thresholded = np.where(
            sizes > self.capacity - self.threshold,
            self.capacity,
            sizes * (sizes >= self.threshold),
        )
        if not self.steps:
            return thresholded
        quotient, remainder = np.divmod(thresholded * (self.steps + 1), self.capacity)
        return np.where(
            remainder == 0, thresholded * self.steps, quotient * self.capacity
        )

    def fewest_bins(self, sizes: np.ndarray) -> int:
        """Return a lower bound on the number of bins needed to pack the items."""
        return -(-int(self.weights(sizes).sum()) // self.bin_weight)
