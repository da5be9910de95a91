"""Cell-level upserts into a sheet.

Rows are matched with a null-safe full outer join: duplicate keys fan out, and unmatched rows from both
sides are kept. By default, incoming values only fill null cells; with ``overwrite`` they replace existing
values. An incoming null never overwrites a value. The result has exactly the sheet's columns.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    NullType,
    NumericType,
)

from tilth.functions.values import column
from tilth.operators.columns import (
    select_common_columns,
    computed_once,
    normalise_missing,
    require_columns,
)
from tilth.operators.joins import outer_join

# A step's values may be collected into an array if it has at most this many per key.
_MAX_GATHERED = 100
_STEP_VALUES_TYPE = "array<struct<step: int, value: double>>"


def upsert(
    sheet: DataFrame, incoming: DataFrame, keys: Sequence[str], overwrite: bool = False
) -> DataFrame:
    """Upsert ``incoming`` into ``sheet``, dropping columns that are not in the sheet."""
    incoming = _cast_to_sheet_types(select_common_columns(incoming, sheet), sheet)
    update_columns = {
        name: [f"_new_{i}"]
        for i, name in enumerate(incoming.columns)
        if name not in keys
    }
    incoming = incoming.toDF(
        *[
            update_columns[name][0] if name in update_columns else name
            for name in incoming.columns
        ]
    )
    return _merge(sheet, [incoming], keys, update_columns, overwrite)


class StepwiseUpsert:
    """Merge a long-format table of ``keys``, ``step`` and ``value``, equivalent to one upsert per step.

    The steps are pivoted in a single aggregation to avoid joining the sheet once per step. Values
    are counted first, because a step with too many values for one key needs a separate join.
    ``values`` is read several times.
    """

    def __init__(self, values: DataFrame, keys: Sequence[str]):
        self._values = normalise_missing(values)
        self._keys = [column(key) for key in keys]
        self._key_names = list(keys)
        self._most_per_key = dict(
            self._counts().groupBy("step").max("n_values").collect()
        )

    @property
    def steps(self) -> list[int]:
        """The non-empty steps, in merge order."""
        return sorted(self._most_per_key)

    def multiplying_keys(self) -> DataFrame:
        """Return the step and key combinations with multiple rows, which will fan out in the merge."""
        steps = [
            step for step, max_count in self._most_per_key.items() if max_count > 1
        ]
        return self._counts().filter(
            F.col("step").isin(steps) & (F.col("n_values") > 1)
        )

    def merge_into(
        self, sheet: DataFrame, targets: Mapping[int, str], overwrite: bool = False
    ) -> DataFrame:
        """Merge each step into the sheet column given by ``targets[step]``."""
        update_columns = {
            name: [f"_new_{step}" for step in self.steps if targets[step] == name]
            for name in sheet.columns
        }
        sources = [
            _cast_to_sheet_types(source, sheet)
            for source in self._sides(self._side_by_side)
        ]
        return _merge(sheet, sources, self._key_names, update_columns, overwrite)

    def offers(self) -> DataFrame:
        """Return the merge source rows: the keys and an ``offers`` array of ``step`` and non-null ``value`` structs."""
        sources = self._sides(self._listed)
        wide = (
            outer_join(sources, self._key_names)
            if len(sources) > 1
            else (sources or [self._values])[0]
        )
        pivoted_steps = [step for step in self.steps if f"_new_{step}" in wide.columns]
        updates = F.array(
            *[
                F.struct(F.lit(step), F.col(f"_new_{step}").alias("value"))
                for step in pivoted_steps
            ]
        ).cast(_STEP_VALUES_TYPE)
        if "_listed" in wide.columns:
            updates = F.concat(
                updates,
                F.coalesce(
                    F.col("_listed").cast(_STEP_VALUES_TYPE),
                    F.array().cast(_STEP_VALUES_TYPE),
                ),
            )
        non_null_updates = F.filter(updates, lambda update: update["value"].isNotNull())
        return wide.select(*self._keys, F.sort_array(non_null_updates).alias("offers"))

    def _sides(
        self, aggregate_steps: Callable[[Sequence[int]], DataFrame]
    ) -> list[DataFrame]:
        small_steps = [
            step for step in self.steps if self._most_per_key[step] <= _MAX_GATHERED
        ]
        sources = [aggregate_steps(small_steps)] if small_steps else []
        for step in sorted(set(self.steps) - set(small_steps)):
            step_df = self._values.filter(F.col("step") == step)
            sources.append(
                step_df.select(*self._keys, F.col("value").alias(f"_new_{step}"))
            )
        return sources

    def _counts(self) -> DataFrame:
        return self._values.groupBy("step", *self._keys).agg(
            F.count("*").alias("n_values")
        )

    def _repeating(self, steps: Sequence[int]) -> list[int]:
        return [step for step in steps if self._most_per_key[step] > 1]

    def _listed(self, steps: Sequence[int]) -> DataFrame:
        """Collect each key's values into an array. Steps that can fan out are pivoted only for keys with duplicates."""
        fanout_steps = self._repeating(steps)
        by_key = self._values.filter(F.col("step").isin(steps)).groupBy(*self._keys)
        wide = by_key.agg(F.collect_list(F.struct("step", "value")).alias("_listed"))
        has_duplicates = F.size(F.array_distinct("_listed.step")) < F.size("_listed")
        wide = computed_once(wide, _multiplied=F.when(has_duplicates, F.col("_listed")))

        def filter_by_steps(selected_steps: Sequence[int]) -> Column:
            return F.filter(
                "_multiplied", lambda update: update["step"].isin(selected_steps)
            )

        pivot_columns = {
            f"_new_{step}": filter_by_steps([step])["value"] for step in fanout_steps
        }
        other_updates = filter_by_steps(sorted(set(steps) - set(fanout_steps)))
        wide = wide.select(
            *self._keys,
            "_multiplied",
            F.coalesce(other_updates, "_listed").alias("_listed"),
        )
        wide = wide.withColumns(pivot_columns).drop("_multiplied")
        for name in pivot_columns:
            wide = wide.withColumn(name, F.explode_outer(name))
        return wide

    def _side_by_side(self, steps: Sequence[int]) -> DataFrame:
        fanout_steps = self._repeating(steps)

        def aggregate_step(step: int) -> Column:
            if step in fanout_steps:
                # collect_list drops nulls, so wrap values in a struct to preserve rows with a null value.
                return F.collect_list(F.when(F.col("step") == step, F.struct("value")))[
                    "value"
                ]
            return F.max(F.when(F.col("step") == step, F.col("value")))

        by_key = self._values.filter(F.col("step").isin(steps)).groupBy(*self._keys)
        wide = by_key.agg(
            *[aggregate_step(step).alias(f"_new_{step}") for step in steps]
        )
        for step in fanout_steps:
            wide = wide.withColumn(f"_new_{step}", F.explode_outer(f"_new_{step}"))
        return wide


def find_duplicate_keys(sheet: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys that would fan out in a merge, with their total and distinct row counts."""
    return (
        sheet.groupBy(*map(column, sheet.columns))
        .agg(F.count("*").alias("_copies"))
        .groupBy(*map(column, keys))
        .agg(F.sum("_copies").alias("n_rows"), F.count("*").alias("n_variants"))
        .filter(F.col("n_rows") > 1)
    )


def _merge(
    sheet: DataFrame,
    sources: Sequence[DataFrame],
    keys: Sequence[str],
    update_columns: Mapping[str, Sequence[str]],
    overwrite: bool,
) -> DataFrame:
    if not keys:
        raise ValueError("A merge needs at least one key column")
    require_columns(sheet, keys, "sheet")
    for source in sources:
        require_columns(source, keys, "incoming table")

    def merge_column(name: str) -> Column:
        oldest_first = [column(name), *map(F.col, update_columns.get(name, ()))]
        return F.coalesce(
            *(reversed(oldest_first) if overwrite else oldest_first)
        ).alias(name)

    joined = outer_join([normalise_missing(table) for table in (sheet, *sources)], keys)
    return joined.select(*map(merge_column, sheet.columns))


def _cast_to_sheet_types(incoming: DataFrame, sheet: DataFrame) -> DataFrame:
    sheet_types = {field.name: field.dataType for field in sheet.schema}

    def cast_column(name: str, source_type: DataType) -> Column:
        target_type = sheet_types.get(name, source_type)
        would_truncate = isinstance(source_type, FractionalType) and isinstance(
            target_type, IntegralType
        )
        if (
            source_type == target_type
            or isinstance(target_type, NullType)
            or would_truncate
        ):
            return column(name)
        if isinstance(source_type, NullType) or (
            isinstance(source_type, NumericType)
            and isinstance(target_type, NumericType)
        ):
            return column(name).cast(target_type).alias(name)
        raise TypeError(
            f"Column {name!r} is {source_type.simpleString()}, but {target_type.simpleString()} in the sheet"
        )

    return incoming.select(
        *[cast_column(field.name, field.dataType) for field in incoming.schema]
    )
