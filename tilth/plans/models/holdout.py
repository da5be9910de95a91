"""Split rows into training, test and imputation sets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def role(label: str, split_key: Column, unlabelled_role: str = "impute") -> Column:
    """Assign labelled rows to ``test`` if ``split_key`` is divisible by 5, and to ``train`` otherwise.

    Rows with a null label get ``unlabelled_role``.
    """
    return (
        F.when(F.isnull(label), unlabelled_role)
        .when(split_key % 5 == 0, "test")
        .otherwise("train")
    )


def mask_holdout_labels(label: str | Column) -> Column:
    """Return the label for training rows and null for all other rows."""
    return F.when(
        F.col("role") == "train", F.col(label) if isinstance(label, str) else label
    )
