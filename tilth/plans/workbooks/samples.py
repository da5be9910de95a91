"""Import each workbook's sample sheet using the mapping sheets in the same workbook."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tilth.functions.text import as_clock_seconds, as_number, is_blank, is_number
from tilth.functions.times import format_time_of_day
from tilth.functions.values import finite_or_null
from tilth.operators.columns import union_all
from tilth.operators.joins import join_on, lookup
from tilth.plans.samples.harmonise import DATE, TIME
from tilth.plans.samples.plots import TREATMENT
from tilth.plans.samples.replicates import COUNT, DEVIATION_SUFFIX
from tilth.plans.workbooks import grids, merge
from tilth.plans.workbooks.grids import SHEET
from tilth.session import cleans_up, staged
from tilth.sources.catalog import empty_table
from tilth.sources.tables import publish

SAMPLES_SHEET = "Samples"
NAMES_SHEET = "variables"
IDS_SHEET = "ids"
GROWTH_SHEET = "FINAL_GROWTH"
# Candidate merge keys and their roles, in key order. A key is used only if both sheets have the column.
_KEY_ROLES = {TREATMENT: "treatment_number", DATE: "sampled_at", "RP": "rp"}


@dataclass(frozen=True)
class SheetNames:
    """Names of the sample sheet, the target sheet, the two mapping sheets and the id column."""

    samples: str = SAMPLES_SHEET
    target: str = GROWTH_SHEET
    variables: str = NAMES_SHEET
    ids: str = IDS_SHEET
    id_column: str = "id"


def standardise_column_names(cells: DataFrame) -> DataFrame:
    """Map each sample column's ``source_name`` to its standard ``name`` using the workbook's mapping sheet.

    Mappings are applied in a single pass, so swaps work and chains are not followed. ``clash`` flags columns
    of one sheet that end up with the same name.
    """
    source_columns = grids.header_cells(
        grids.sheet_cells(cells, SAMPLES_SHEET), header_row=1
    ).withColumnRenamed("name", "source")
    renamed = lookup(
        source_columns,
        grids.read_mappings(cells, NAMES_SHEET),
        ["workbook_id", "source"],
    ).select(
        "workbook_id",
        "sheet_pos",
        "col_no",
        F.col("source").alias("source_name"),
        F.coalesce("target", "source").alias("name"),
    )
    return renamed.withColumn(
        "clash",
        F.count("*").over(Window.partitionBy("workbook_id", "sheet_pos", "name")) > 1,
    )


def build_import_plans(cells: DataFrame, target_sheet: str = GROWTH_SHEET) -> DataFrame:
    """Return the ``merge_keys``, ``data_columns`` and dropped column count of each workbook that has both sheets.

    ``merge_keys`` is null if the sheets share no treatment number column, in which case nothing can be imported.
    """
    target_columns = grids.header_cells(grids.sheet_cells(cells, target_sheet))
    target_columns = target_columns.select(
        "workbook_id", "name", F.lit(True).alias("shared")
    ).distinct()
    column_matches = lookup(
        standardise_column_names(cells).select("workbook_id", "name").distinct(),
        target_columns,
        ["workbook_id", "name"],
    )
    column_matches = column_matches.groupBy("workbook_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("shared"), F.col("name")))).alias(
            "shared"
        ),
        F.count_if(F.isnull("shared")).alias("n_dropped"),
    )
    cells_by_workbook = cells.filter(
        F.col("sheet").isin(SAMPLES_SHEET, target_sheet)
    ).groupBy("workbook_id")
    eligible_workbooks = cells_by_workbook.agg(
        F.count_distinct("sheet").alias("n_sheets")
    ).filter(F.col("n_sheets") == 2)
    candidate_keys = F.lit(list(_KEY_ROLES))
    merge_keys = F.when(
        F.array_contains("shared", TREATMENT),
        F.array_join(F.array_intersect(candidate_keys, "shared"), ","),
    )
    return eligible_workbooks.join(column_matches, "workbook_id", "left").select(
        "workbook_id",
        merge_keys.alias("merge_keys"),
        F.concat_ws(",", F.array_except("shared", candidate_keys)).alias(
            "data_columns"
        ),
        F.zeroifnull("n_dropped").alias("n_dropped"),
    )


@cleans_up
def import_own_samples(
    cells: DataFrame,
    output: str,
    names: SheetNames = SheetNames(),
    *,
    unit_factors: DataFrame | None = None,
    summarise: bool = False,
    overwrite: bool = False,
) -> DataFrame:
    """Merge every workbook's samples into its target sheet, and publish those sheets as ``<output>/cells``.

    Samples are first mapped to their workbook's standard names and treatment numbers, and multiplied by its
    ``unit_factors``. The merge keys are the treatment, plus the date (including its time) and the replicate number if
    both sheets have them. With ``summarise``, samples are instead aggregated to one row of means, standard
    deviations and a count per treatment and date.

    ``<output>/skipped_workbooks`` records why a workbook was skipped, and ``unmapped_ids`` lists the ids without a
    treatment in the remaining workbooks. Summarising also publishes the ``dropped_samples``, which lack a treatment
    or date, and the ``unreadable_cells`` excluded from the aggregates.
    """
    if unit_factors is None:
        unit_factors = empty_table(cells.sparkSession, "unit_factors")
    cells = staged(
        cells.filter(
            F.col("sheet").isin(names.samples, names.target, names.variables, names.ids)
        )
    )
    samples = grids.union_sheets(cells, names.samples, header_row=1)
    target = grids.union_sheets(cells, names.target)
    factors = (
        grids.column_factors(unit_factors)
        .filter(F.col("sheet") == names.samples)
        .drop("sheet")
    )
    merge_keys = [TREATMENT, DATE] if summarise else list(_KEY_ROLES)
    role = F.coalesce(
        *[
            F.when(F.isnotnull("source_col") & (F.col("name") == key), _KEY_ROLES[key])
            for key in merge_keys
        ]
    )
    column_mapping = staged(
        _map_columns(cells, samples, names)
        .join(grids.columns_by_name(target), ["workbook_id", "name"], "full")
        .join(factors, ["workbook_id", "name"], "full")
        .join(
            grids.sheet_cells(cells, names.samples).select("workbook_id").distinct(),
            "workbook_id",
            "right",
        )
        .withColumn("role", role)
    )
    skipped = publish(
        _find_skip_reasons(column_mapping, merge_keys if summarise else [TREATMENT]),
        f"{output}/skipped_workbooks",
    )
    column_mapping = staged(
        column_mapping.filter(F.isnotnull("col_no")).join(
            skipped, "workbook_id", "left_anti"
        )
    )

    mapped_cells = staged(_map_cells(cells, samples, column_mapping, names))
    unmapped_ids = mapped_cells.filter(F.col("by_id") & F.isnull("text")).groupBy(
        "workbook_id", "id"
    )
    publish(unmapped_ids.agg(F.count("*").alias("n_samples")), f"{output}/unmapped_ids")
    incoming = (
        _build_summary_cells(mapped_cells, column_mapping, output)
        if summarise
        else _build_replicate_cells(mapped_cells)
    )
    layout = column_mapping.select(*SHEET, "col_no", "name", "role")
    existing = staged(merge.read_existing_rows(target, layout))
    incoming = staged(merge.build_keyed_rows(incoming, ["source"]))
    return publish(
        merge.merge_rows(target, existing, incoming, layout, overwrite),
        f"{output}/cells",
    )


def extract_sheet_values(merged: DataFrame) -> DataFrame:
    """Return one row per cell of the merged sheets, including empty cells, with the merge keys of the cell's row.

    Numeric cells are returned in ``value`` and all others in ``text``.
    """
    merge_keys = TREATMENT, F.col("sampled_at").alias(DATE), "rp"
    return merge.sheet_values(merged).select(
        "workbook_id", *merge_keys, "variable", "value", "text"
    )


def _map_columns(cells: DataFrame, samples: DataFrame, names: SheetNames) -> DataFrame:
    """Map each standard ``name`` to its leftmost ``source_col``, or to the id column for a ``by_id`` treatment."""
    source_columns = grids.columns_by_name(samples, header_row=1).withColumnRenamed(
        "name", "source"
    )
    workbooks_with_ids = (
        grids.sheet_cells(cells, names.ids)
        .select("workbook_id", F.lit(True).alias("has_ids"))
        .distinct()
    )
    standard_name = F.coalesce("target", "source")
    is_id_column = F.isnotnull("has_ids") & (standard_name == names.id_column)
    return (
        lookup(
            source_columns,
            grids.read_mappings(cells, names.variables),
            ["workbook_id", "source"],
        )
        .transform(lookup, workbooks_with_ids, ["workbook_id"])
        .groupBy(
            "workbook_id",
            F.when(is_id_column, TREATMENT).otherwise(standard_name).alias("name"),
        )
        .agg(
            F.min_by("col_no", F.struct(~is_id_column, "col_no")).alias("source_col"),
            F.bool_or(is_id_column).alias("by_id"),
        )
    )


def _find_skip_reasons(
    column_mapping: DataFrame, required_keys: list[str]
) -> DataFrame:
    is_shared = F.isnotnull("source_col") & F.isnotnull("col_no")
    reason = F.when(F.count("col_no") == 0, "no_target_sheet")
    for key in required_keys:
        reason = reason.when(
            ~F.bool_or(is_shared & (F.col("name") == key)), f"no_shared_{key}"
        )
    reason = reason.when(
        F.bool_or(F.isnotnull("factor") & ~is_shared), "factor_for_unshared_column"
    )
    return column_mapping.groupBy("workbook_id").agg(reason.alias("reason")).dropna()


def _map_cells(
    cells: DataFrame, samples: DataFrame, column_mapping: DataFrame, names: SheetNames
) -> DataFrame:
    """Return sample cells with their ``source`` row and matching target column, if any, mapping ids to treatments."""
    sample_cells = grids.data_cells(samples, header_row=1)
    sample_cells = sample_cells.selectExpr(
        "workbook_id", "row_no AS source", "col_no AS source_col", "text"
    )
    id_mapping = grids.read_mappings(cells, names.ids, withdrawable=True).toDF(
        "workbook_id", "text", "target"
    )
    sample_cells = join_on(
        sample_cells, column_mapping.select(SHEET).distinct(), ["workbook_id"]
    )
    mapped_cells = join_on(
        sample_cells, column_mapping, [*SHEET, "source_col"], "left"
    ).fillna({"by_id": False})
    treatment_cells = lookup(
        mapped_cells.filter("by_id"),
        id_mapping.filter(~is_blank("target")),
        ["workbook_id", "text"],
    )
    return union_all(
        [
            mapped_cells.filter("NOT by_id"),
            treatment_cells.withColumnsRenamed({"text": "id", "target": "text"}),
        ]
    )


def _build_replicate_cells(mapped_cells: DataFrame) -> DataFrame:
    """Apply unit factors. Cells without a target column are kept with null text, so every sample still yields a row."""
    needs_conversion = F.isnull("role") & F.isnotnull("factor") & is_number("text")
    converted_text = F.when(
        needs_conversion,
        finite_or_null(as_number("text") * F.col("factor")).cast("string"),
    )
    return mapped_cells.withColumn(
        "text", converted_text.when(F.isnotnull("col_no"), F.col("text"))
    )


def _build_summary_cells(
    mapped_cells: DataFrame, column_mapping: DataFrame, output: str
) -> DataFrame:
    """Aggregate per treatment and date. Standard deviations and the count override sample columns of the same name."""
    row_keys = ["workbook_id", "source"]
    group_keys = ["workbook_id", TREATMENT, "sampled_at"]
    name_col = F.col("name")
    sample_keys = staged(
        merge.parse_row_keys(mapped_cells, row_keys).select(*row_keys, *group_keys[1:])
    )
    dropped_samples = sample_keys.filter(F.isnull(TREATMENT) | F.isnull("sampled_at"))
    publish(
        dropped_samples.withColumnRenamed("source", "row_no"),
        f"{output}/dropped_samples",
    )

    is_measure = F.isnotnull("source_col") & ~name_col.isin(*_KEY_ROLES)
    parsed_value = F.when(name_col == TIME, as_clock_seconds("text")).otherwise(
        as_number("text") * F.nvl("factor", F.lit(1))
    )
    measurements = mapped_cells.filter(is_measure).withColumn(
        "value", finite_or_null(parsed_value)
    )
    unreadable_cells = measurements.filter(F.isnull("value")).selectExpr(
        "workbook_id", "source row_no", "name variable", "text"
    )
    publish(unreadable_cells, f"{output}/unreadable_cells")

    def build_cell(rank: int, column_name: Column, text: Column) -> Column:
        return F.struct(
            F.lit(rank).alias("rank"),
            column_name.alias("name"),
            text.cast("string").alias("text"),
        )

    sample_keys = sample_keys.dropna()
    source = F.struct(*group_keys[1:]).alias("source")
    agg_exprs = (
        F.avg("value").alias("mean"),
        F.stddev("value").alias("stdev"),
        F.count("value").alias("n"),
    )
    statistics = (
        measurements.join(sample_keys, row_keys)
        .groupBy(*group_keys, "name")
        .agg(*agg_exprs)
    )
    is_leftmost = F.col("source_col") == F.min("source_col").over(
        Window.partitionBy("workbook_id")
    )
    measure_columns = column_mapping.filter(is_measure).select(
        "workbook_id", "name", is_leftmost.alias("counted")
    )
    summary_cells = F.array(
        build_cell(0, F.lit(TREATMENT), F.col(TREATMENT)),
        build_cell(
            0,
            F.lit(DATE),
            F.regexp_replace(F.col("sampled_at").cast("string"), " 00:00:00", ""),
        ),
        build_cell(0, F.when(F.col("counted"), COUNT), F.zeroifnull("n")),
        build_cell(
            0,
            F.when(name_col != TIME, F.concat(name_col, F.lit(DEVIATION_SUFFIX))),
            finite_or_null("stdev"),
        ),
        build_cell(
            1,
            name_col,
            F.when(name_col == TIME, format_time_of_day(F.floor("mean"))).otherwise(
                finite_or_null("mean").cast("string")
            ),
        ),
    )
    return (
        join_on(
            sample_keys.select(group_keys).distinct(),
            measure_columns,
            ["workbook_id"],
            "left",
        )
        .join(statistics, [*group_keys, "name"], "left")
        .select("workbook_id", source, F.inline(summary_cells))
        .transform(join_on, column_mapping, ["workbook_id", "name"])
        .groupBy(*SHEET, "source", "col_no", "role")
        .agg(F.min_by("text", "rank").alias("text"))
        .dropna(subset=["text"])
    )
