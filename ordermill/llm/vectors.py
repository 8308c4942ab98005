"""Column expressions for embedding vectors."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, forall, lit, transform, when

# Doubles of at least this magnitude have no fractional part.
INTEGRAL_DOUBLE_THRESHOLD = 2.0**52


def is_finite(vector: Column | str) -> Column:
    """Return whether a vector is non-null and has no null, infinite or NaN components."""
    return coalesce(
        forall(vector, lambda x: (x > -math.inf) & (x < math.inf)), lit(False)
    )


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component x to ``floor(scale * x)``, or return null if the vector is not finite.

    The results are doubles, which stay exact even for values that would overflow a long.
    """

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return when(
            F.abs(scaled) < INTEGRAL_DOUBLE_THRESHOLD, floor(scaled).cast("double")
        ).otherwise(scaled)

    return when(is_finite(vector), transform(vector, quantize_component))
