"""Deterministic pseudorandom values derived from row keys.

``rand(seed)`` depends on partitioning and row order, so a task retry or a rerun can produce different
values. Hashing the seed with a row's key columns produces the same value every time.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    cos,
    greatest,
    lit,
    log,
    pmod,
    shiftrightunsigned,
    sqrt,
    xxhash64,
)

from barflow.functions.numeric import ColumnOrName

_FRACTION_BITS = 52


@dataclass(frozen=True)
class RandomGenerator:
    """Random generator keyed on the ``identity`` columns. Different ``stream`` names give independent samples."""

    identity: Sequence[ColumnOrName]
    seed: int = 42

    def bits(self, stream: str) -> Column:
        """Return a uniform 64-bit integer, suitable as a random sort key."""
        return xxhash64(lit(f"{self.seed}/{stream}"), *self.identity)

    def uniform(self, stream: str, low: float = 0.0, high: float = 1.0) -> Column:
        """Sample uniformly from the open interval ``(low, high)``."""
        steps = shiftrightunsigned(self.bits(stream), 64 - _FRACTION_BITS) + 0.5
        return steps * ((high - low) / 2**_FRACTION_BITS) + low

    def below(self, stream: str, upper_bound: Column | int) -> Column:
        """Sample an integer uniformly from ``[0, upper_bound)``, or return 0 if the range is empty."""
        return pmod(self.bits(stream), greatest(lit(upper_bound), lit(1)))

    def normal(self, stream: str) -> Column:
        """Sample from the standard normal distribution using the Box-Muller transform."""
        radius = sqrt(-2 * log(self.uniform(f"{stream}/radius")))
        return radius * cos(self.uniform(f"{stream}/angle", high=2 * math.pi))
