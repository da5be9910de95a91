"""Column expressions on embedding vectors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_finite(vector: Column | str) -> Column:
    """Check that a vector is non-null and has no null, NaN or infinite components."""
    is_finite = F.forall(
        vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))
    )
    return F.coalesce(is_finite, F.lit(False))


def quantise(vector: Column | str, scale: int) -> Column:
    """Map each component to ``floor(scale * x)`` so inner products are exact. Return null unless all are finite."""
    return F.when(
        all_finite(vector),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)),
    )
