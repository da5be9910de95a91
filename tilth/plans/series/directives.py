"""Parse and apply export directives, which map value types to standard variables.

Directives are lines in a value type's comment. ``STDVAR: t_max*10, max`` means that the raw values
are ten times ``t_max``, so they are *divided* by 10, then aggregated to a daily maximum. The factor
and the aggregation are both optional.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.functions.times import micros_to_seconds
from tilth.functions.values import finite_or_null
from tilth.plans.series.rollup import (
    AGGREGATION_NAMES,
    HOLISTIC_AGGREGATIONS,
    daily_statistics,
)
from tilth.session import create_literal_dataframe

MARKER = "STDVAR:"
# Matches the text after the marker: variable, optional *factor, optional aggregation, end of line.
_DIRECTIVE_PATTERN = r"\s*([^*\n,]+)(?:\*(\d+(?:\.\d+)?))?(?:,\s*(\S+))?\s*$"
# Cap the number of directives because they are used to build query plans and are broadcast.
MAX_DIRECTIVES = 50_000


class Directive(NamedTuple):
    """A parsed directive. ``step`` is its index when sorted by value type and position."""

    step: int
    valuetype_id: int
    position: int
    variable: str
    divisor: float
    aggregation: str | None
    problem: str | None


def _build_pattern(marker: str) -> str:
    return f"(?md){re.escape(marker)}{_DIRECTIVE_PATTERN}"


def parse_directives(valuetypes: DataFrame, marker: str = MARKER) -> DataFrame:
    """Return one row per directive, with ``problem`` set if it is well-formed but cannot be applied."""
    groups = {"variable": 1, "factor": 2, "aggregation": 3}
    match_cols = [
        F.regexp_extract_all("comment", F.lit(_build_pattern(marker)), n).alias(name)
        for name, n in groups.items()
    ]
    matches = valuetypes.select("valuetype_id", *match_cols).select(
        "valuetype_id", F.posexplode(F.arrays_zip(*groups))
    )
    directives = matches.select(
        "valuetype_id",
        (F.col("pos") + 1).alias("position"),
        F.btrim("col.variable", F.lit(" \t\n\v\f\r")).alias("variable"),
        finite_or_null(F.col("col.factor").try_cast("double")).alias("factor"),
        F.nullif("col.aggregation", F.lit("")).alias("aggregation"),
    )
    is_unknown_agg = ~F.col("aggregation").isin(*AGGREGATION_NAMES)
    problem = F.when(F.col("factor") == 0, "zero_factor").when(
        is_unknown_agg, "unknown_aggregation"
    )
    return directives.withColumn("problem", problem)


def malformed_directives(valuetypes: DataFrame, marker: str = MARKER) -> DataFrame:
    """Return the ``text`` of each unparseable directive, from its marker to the end of the line."""
    unmatched_text = F.regexp_replace("comment", _build_pattern(marker), "")
    lines = F.regexp_extract_all(
        unmatched_text, F.lit(rf"{re.escape(marker)}[^\r\n]*"), 0
    )
    return valuetypes.select("valuetype_id", F.explode(lines).alias("text"))


def collect_directives(valuetypes: DataFrame, marker: str = MARKER) -> list[Directive]:
    """Collect all directives to the driver, in the order in which they are applied."""
    rows = (
        parse_directives(valuetypes, marker)
        .fillna({"factor": 1.0})
        .limit(MAX_DIRECTIVES + 1)
        .collect()
    )
    if len(rows) > MAX_DIRECTIVES:
        raise ValueError(
            f"More than {MAX_DIRECTIVES} directives: export the value types in several runs"
        )
    return [
        Directive(step, *row)
        for step, row in enumerate(sorted(rows, key=lambda row: row[:2]))
    ]


def directive_table(spark: SparkSession, directives: Sequence[Directive]) -> DataFrame:
    """Convert collected directives to a DataFrame with a broadcast hint."""
    schema = (
        "step int, valuetype_id bigint, position int, variable string, divisor double, aggregation string, "
        "problem string"
    )
    return F.broadcast(create_literal_dataframe(spark, directives, schema))


def convert_records(series: DataFrame, directives: Sequence[Directive]) -> DataFrame:
    """Convert values to standard units, returning one row per record and valid directive of its value type."""
    valid_directives = [directive for directive in directives if not directive.problem]
    joined = series.filter(_matches_valuetypes(valid_directives)).join(
        directive_table(series.sparkSession, valid_directives), "valuetype_id"
    )
    return joined.withColumn("value", finite_or_null(F.col("value") / F.col("divisor")))


def daily_variables(
    series: DataFrame,
    directives: Sequence[Directive],
    min_count: int = 0,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per ``by`` group, site, level, day and valid directive that has an aggregation.

    All directives are computed in a single aggregation. Records are duplicated only once per distinct
    factor, and a value type's directives usually share the same factor.
    """
    spark = series.sparkSession
    join_keys = ["valuetype_id", "divisor"]
    daily_directives = [
        directive
        for directive in directives
        if directive.aggregation and not directive.problem
    ]
    agg_names = sorted({directive.aggregation for directive in daily_directives})
    factors = sorted(
        {(directive.valuetype_id, directive.divisor) for directive in daily_directives}
    )
    factors = F.broadcast(
        create_literal_dataframe(spark, factors, "valuetype_id bigint, divisor double")
    )
    daily_stats = daily_statistics(
        series.filter(_matches_valuetypes(daily_directives)).join(
            factors, "valuetype_id"
        ),
        dict(zip(agg_names, agg_names)),
        [*by, *join_keys],
        divisor=F.col("divisor"),
        min_count=min_count,
        holistic_where=_matches_valuetypes(
            [
                directive
                for directive in daily_directives
                if directive.aggregation in HOLISTIC_AGGREGATIONS
            ]
        ),
    )
    value_cases = [
        F.when(F.col("aggregation") == name, F.col(name)) for name in agg_names
    ]
    joined = daily_stats.join(directive_table(spark, daily_directives), join_keys)
    return joined.withColumn(
        "value", F.coalesce(*value_cases, F.lit(None).cast("double"))
    ).drop(*agg_names)


def standard_values(
    series: DataFrame,
    directives: Sequence[Directive],
    min_count: int = 0,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the values to export, computed separately for each ``by`` group.

    The result has the ``by`` columns plus ``step``, ``site``, ``level``, ``date``, ``time_s`` and ``value``.
    Directives with an aggregation produce one row per day; those without produce one row per record.
    """
    columns = [*by, "step", "site", "level", "date", "time_s", "value"]
    values = daily_variables(series, directives, min_count, by).select(columns)
    if unaggregated := [
        directive for directive in directives if not directive.aggregation
    ]:
        records = convert_records(series.filter(F.isnotnull("site")), unaggregated)
        values = values.union(
            records.withColumn(
                "time_s", micros_to_seconds("time_us").cast("int")
            ).select(columns)
        )
    return values


def _matches_valuetypes(directives: Sequence[Directive]) -> Column:
    return F.col("valuetype_id").isin(
        sorted({directive.valuetype_id for directive in directives})
    )
