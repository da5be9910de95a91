"""Mapping from the plot codes recorded by field crews to treatment numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilth.functions.text import normalize_name
from tilth.operators.components import connected_components
from tilth.operators.joins import join_on, resolve_mapping, lookup

CODE, TREATMENT = "plot_code", "treatment_number"


def resolve_plot_map(plot_map: DataFrame) -> DataFrame:
    """Deduplicate the plot map, keeping the entry with the highest ``entry_no`` for each plot code."""
    return resolve_mapping(plot_map, [CODE], TREATMENT, ["entry_no"])


def with_treatment(
    samples: DataFrame, plot_map: DataFrame, code_column: str = CODE
) -> DataFrame:
    """Add each sample's ``treatment_number``. Rows with an unknown code are kept with a null treatment."""
    mapping = resolve_plot_map(plot_map).withColumnRenamed(CODE, code_column)
    return lookup(samples.drop(TREATMENT), mapping, [code_column])


def filter_with_treatment_and_date(
    samples: DataFrame, plot_map: DataFrame
) -> DataFrame:
    """Add treatment numbers and drop samples with a null treatment or sampling date."""
    return with_treatment(samples, plot_map).dropna(subset=[TREATMENT, "sampled_on"])


def unknown_codes(samples: DataFrame, plot_map: DataFrame) -> DataFrame:
    """Report the plot codes in ``samples`` that do not map to a treatment, with the reason for each.

    A treatment is suggested if matching the code while ignoring case and leading or trailing spaces
    yields exactly one treatment.
    """
    mapping = resolve_plot_map(plot_map)
    unique_treatment = F.when(F.min(TREATMENT) == F.max(TREATMENT), F.min(TREATMENT))
    suggestions = mapping.groupBy(normalize_name(CODE).alias("loose")).agg(
        unique_treatment.alias("suggested_treatment")
    )
    code_stats = samples.groupBy(CODE).agg(
        F.count("*").alias("n_samples"),
        F.min("sampled_on").alias("first_date"),
        F.max("sampled_on").alias("last_date"),
    )
    unmatched = lookup(
        code_stats, mapping.withColumn("listed", F.lit(True)), [CODE]
    ).filter(F.isnull(TREATMENT))
    reason = (
        F.when(F.isnull(CODE), "no_code")
        .when(F.isnull("listed"), "not_listed")
        .otherwise("null_target")
    )
    return lookup(
        unmatched.withColumn("loose", normalize_name(CODE)), suggestions, ["loose"]
    ).select(
        CODE,
        reason.alias("reason"),
        "n_samples",
        "first_date",
        "last_date",
        "suggested_treatment",
    )


def find_identity_groups(plot_map: DataFrame) -> DataFrame:
    """Find connected components of plot codes and treatments across all entries, including superseded ones.

    The ``group_id`` is the component's lowest treatment number. Each code is first collapsed into its
    lowest treatment, so only renumbered plots enter the iterative step.
    """
    edges = plot_map.select(CODE, TREATMENT).dropna().distinct()
    code_nodes = edges.groupBy(CODE).agg(F.min(TREATMENT).alias("node"))
    roots = connected_components(
        join_on(edges, code_nodes, [CODE]).select(TREATMENT, "node")
    )
    code_groups = lookup(code_nodes, roots, ["node"]).select(
        CODE, F.coalesce("root", "node").alias("group_id")
    )
    group_sizes = lookup(
        code_groups.groupBy("group_id").agg(F.count("*").alias("n_codes")),
        roots.groupBy(F.col("root").alias("group_id")).agg(
            (F.count("*") + 1).alias("n_treatments")
        ),
        ["group_id"],
    )
    return join_on(code_groups, group_sizes.fillna({"n_treatments": 1}), ["group_id"])
