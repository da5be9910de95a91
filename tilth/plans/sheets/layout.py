"""Typed sheets and the key columns that identify each measurement's location and time."""

from __future__ import annotations

import functools
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, NullType

from tilth.functions.text import as_clock_seconds, as_date
from tilth.functions.values import column
from tilth.operators.columns import require_columns


@dataclass(frozen=True)
class KeyColumns:
    """Column names for site, date, time of day (in seconds) and level. A sheet may omit some of them."""

    site: str = "sampling_location_number"
    date: str = "date_of_measurement"
    time_s: str | None = "time_of_measurement"
    level: str | None = None

    @property
    def by_role(self) -> dict[str, str]:
        """The configured column names, keyed by role (``site``, ``date``, ``time_s`` or ``level``)."""
        return {role: name for role, name in asdict(self).items() if name}


SAMPLING_POINT_COLUMNS = KeyColumns()
STATION_COLUMNS = KeyColumns(site="weather_station_id")
SOIL_COLUMNS = KeyColumns(level="me_soil_layer_top_depth")
WEATHER_COLUMNS = KeyColumns(site="weather_station_id", date="weather_date")
WEATHER_KEYS = [WEATHER_COLUMNS.site, WEATHER_COLUMNS.date]


@dataclass(frozen=True)
class Sheet:
    """A target sheet for exports.

    Rows are merged on ``merge_on`` if given, otherwise on all key columns present in the sheet. Excluding
    the time column from the merge keys keeps one row per day when later readings shift its mean time.
    """

    name: str
    rows: DataFrame
    key_columns: KeyColumns = SAMPLING_POINT_COLUMNS
    merge_on: Sequence[str] | None = None

    def __post_init__(self) -> None:
        require_columns(self.rows, self.merge_on or (), f"sheet {self.name}")
        if invalid_keys := [
            name
            for name in self.merge_on or ()
            if name not in self.key_columns.by_role.values()
        ]:
            raise ValueError(
                f"{invalid_keys[0]!r} is not the site, date, time or level column of {self.name}"
            )

    @property
    def keys(self) -> dict[str, str]:
        """The merge key column names, keyed by role (``site``, ``date``, ``time_s`` or ``level``)."""
        candidate_cols = self.merge_on or self.rows.columns
        return {
            role: name
            for role, name in self.key_columns.by_role.items()
            if name in candidate_cols
        }

    @property
    def measures(self) -> list[str]:
        """The non-key columns that can store measured values."""
        numeric_cols = [
            f.name
            for f in self.rows.schema
            if isinstance(f.dataType, (FractionalType, NullType))
        ]
        return [
            name
            for name in numeric_cols
            if name not in self.key_columns.by_role.values()
        ]

    @property
    def typed_rows(self) -> DataFrame:
        """The rows with date and time keys parsed from strings or timestamps into comparable types."""
        return self.rows.withColumns(self._key_readings())

    @functools.cached_property
    def has_unreadable_keys(self) -> bool:
        """Whether any non-null date or time key fails to parse and would become null in :attr:`typed_rows`."""
        parse_failures = [
            column(name).isNotNull() & parsed.isNull()
            for name, parsed in self._key_readings().items()
        ]
        return (
            bool(parse_failures)
            and not self.rows.filter(
                F.array_contains(F.array(*parse_failures), True)
            ).isEmpty()
        )

    def filled_cells(self) -> DataFrame:
        """Unpivot non-null measures into ``variable`` and ``value``, with the merge keys renamed to their roles."""
        keys = [*map(column, self.keys.values())]
        measures = [*map(column, self.measures)]
        cells = self.rows.unpivot(keys, measures, "variable", "value").toDF(
            *self.keys, "variable", "value"
        )
        return cells.filter(F.isnotnull("value"))

    def _key_readings(self) -> dict[str, Column]:
        parsers = {
            self.key_columns.date: as_date,
            self.key_columns.time_s: as_clock_seconds,
        }
        unparsed_cols = [
            name
            for name, dtype in self.rows.dtypes
            if dtype in ("string", "timestamp", "timestamp_ntz")
        ]
        return {
            name: parsers[name](column(name).cast("string"))
            for name in unparsed_cols
            if name in parsers
        }
