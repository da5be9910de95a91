"""Equi-joins structured so that adaptive query execution can split skewed partitions.

Spark splits a skewed join partition only if both sides come directly from a shuffle, and never on
the null-padded side of an outer join. These joins use null-safe key comparison, which gives
each side its own shuffle even right after an aggregation on the same keys, and they rewrite
outer joins as inner joins. None forces a broadcast: lookup tables grow with the data, so Spark
broadcasts one only if it is below ``spark.sql.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilth.functions.values import column
from tilth.operators.columns import union_all

_BITS_IN_MASK = 63


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on ``keys``."""
    aliases = {key: f"_key_{i}" for i, key in enumerate(keys)}
    right = right.toDF(*[aliases.get(name, name) for name in right.columns])
    conditions = [
        column(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right, conditions, how).drop(*aliases.values())


def lookup(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join a lookup table with unique keys. Rows with unmatched or null keys get nulls."""
    for key in keys:
        table = table.filter(column(key).isNotNull())
    return join_on(rows, table, keys, "left")


def outer_join(tables: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Perform a null-safe full outer join of any number of tables. Duplicate keys fan out.

    Each table is first padded with one null-filled row per missing key. An inner join then
    preserves all rows, and skew can be handled on any side.
    """
    if len(tables) > _BITS_IN_MASK:
        return outer_join(
            [outer_join(tables[:_BITS_IN_MASK], keys), *tables[_BITS_IN_MASK:]], keys
        )
    key_columns = [column(key) for key in keys]
    presence_masks = (
        union_all(
            table.select(*key_columns, F.lit(1 << bit).alias("_in"))
            for bit, table in enumerate(tables)
        )
        .groupBy(*key_columns)
        .agg(F.bit_or("_in").alias("_in"))
    )
    padded = [
        union_all(
            [
                table,
                presence_masks.filter(F.col("_in").bitwiseAND(1 << bit) == 0).drop(
                    "_in"
                ),
            ]
        )
        for bit, table in enumerate(tables)
    ]
    return functools.reduce(lambda left, right: join_on(left, right, keys), padded)


def resolve_mapping(
    entries: DataFrame, keys: Sequence[str], target: str, order: Sequence[str]
) -> DataFrame:
    """Deduplicate a mapping table, keeping the last entry per key by ``order``, even if its target is null."""
    sort_key = F.struct(*order) if len(order) > 1 else column(order[0])
    return (
        entries.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(F.max_by(target, sort_key).alias(target))
    )
