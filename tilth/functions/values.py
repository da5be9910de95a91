"""Helpers for quoting column names and handling missing values."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def column(name: str | Column) -> Column:
    """Reference a column by its literal name, which may contain dots, spaces or brackets."""
    return F.col("`" + name.replace("`", "``") + "`") if isinstance(name, str) else name


def finite_or_null(value: str | Column) -> Column:
    """Replace NaN and infinities with null, since Spark would otherwise treat them as valid values."""
    value = column(value)
    return F.when(F.abs(value) < math.inf, value)
