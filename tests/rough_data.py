"""Write dirty or empty copies of a data folder. All data quality issues are synthetic."""

from __future__ import annotations

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tilth.sources.catalog import SCHEMAS

NON_NULLABLE_COLUMNS = {
    "records": ["dataset_id", "time", "stored_at"],
    "logger_files": ["received_at"],
    "workbook_cells": ["workbook_id", "sheet_pos", "sheet", "row_no", "col_no"],
    "workbook_files": ["path"],
    "draft_cells": ["workbook_id", "sheet_pos", "sheet", "row_no", "col_no"],
}
TABLES_WITH_IDS = (
    "datasets",
    "valuetypes",
    "logger_files",
    "channel_map",
    "field_samples",
    "plot_map",
    "workbook_files",
)
TABLES_WITH_IDS += ("export_requests", "unit_factors")
EDGE_CASE_NUMBERS = [None, None, math.nan, math.inf, -math.inf, 0.0, -0.0, -9999.0]
EDGE_CASE_STRINGS = [
    None,
    None,
    "",
    " ",
    " 7 ",
    "1e3",
    "1d",
    "2026-02-30",
    "7:05:00",
    "24:00:00",
    'a,"b"\\\r\nc',
    "größe 🌱",
]
EDGE_CASE_STRINGS += ["NA", "1e999"]
EXTRA_DIRECTIVES = {
    1: "\nSTDVAR: t_max*5, last\nSTDVAR: soil_temperature*10, nunique",
    10: "\nSTDVAR: soil_water*50, median\nSTDVAR: soil_conductivity*30, prod",
}


def write_dirty_copy(source: str, target: Path, seed: int = 0) -> str:
    """Copy every table, injecting nulls, non-finite numbers, edge-case strings, duplicate keys and duplicate rows."""
    rng = random.Random(seed)
    for name in SCHEMAS:
        original = pq.read_table(f"{source}/{name}.parquet")
        rows, id_columns = original.to_pylist(), (
            original.column_names[:1] if name in TABLES_WITH_IDS else []
        )
        if not name.endswith("_cells"):
            duplicates = [dict(row) for row in rng.choices(rows, k=len(rows) // 8 + 2)]
            rows += [
                row | dict.fromkeys(id_columns, 10**9 + i)
                for i, row in enumerate(duplicates)
            ]
        for field in original.schema:
            if field.name not in id_columns + NON_NULLABLE_COLUMNS.get(name, []):
                _inject_dirty_values(
                    rows[original.num_rows :] if name == "channel_map" else rows,
                    field,
                    rng,
                )
        if name == "records":
            for row in rng.sample(rows, len(rows) // 20):
                other_row = rng.choice(rows)
                row.update(dataset_id=other_row["dataset_id"], time=other_row["time"])
        if name == "valuetypes":
            for row in rows:
                if row["valuetype_id"] in EXTRA_DIRECTIVES:
                    row["comment"] = (row["comment"] or "") + EXTRA_DIRECTIVES[
                        row["valuetype_id"]
                    ]
        pq.write_table(
            pa.Table.from_pylist(rows, original.schema), target / f"{name}.parquet"
        )
    return str(target)


def _inject_dirty_values(rows: list[dict], field: pa.Field, rng: random.Random) -> None:
    edge_cases = {pa.float64(): EDGE_CASE_NUMBERS, pa.string(): EDGE_CASE_STRINGS}.get(
        field.type, [None]
    )
    for row in rows:
        draw = rng.random()
        if draw < 0.04:
            row[field.name] = rng.choice(edge_cases)
        elif draw < 0.08:
            row[field.name] = rng.choice(rows)[field.name]


def write_empty_copy(source: str, target: Path) -> str:
    """Write an empty copy of every table, preserving its schema."""
    for name in SCHEMAS:
        pq.write_table(
            pq.read_schema(f"{source}/{name}.parquet").empty_table(),
            target / f"{name}.parquet",
        )
    return str(target)
