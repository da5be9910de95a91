"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from tilth.session import new_work_dir
from tilth.sources.catalog import SCHEMAS
from tilth.sources.tables import Table

at = dt.datetime.fromisoformat
day = dt.date.fromisoformat


def rows_of(table: DataFrame | pa.Table | list) -> list[tuple]:
    """Return the rows as tuples, sorted in an order that is robust to floating-point error."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = list(zip(*(values.to_pylist() for values in table.columns)))

    def sort_key(row: tuple) -> tuple:
        non_float_key = tuple(
            "" if isinstance(cell, float) else repr(cell) for cell in row
        )
        # The irrational offset keeps short decimals away from the rounding boundaries.
        return non_float_key, tuple(
            float(f"{cell + math.pi:.7g}") for cell in row if isinstance(cell, float)
        )

    return sorted(map(tuple, table), key=sort_key)


def assert_rows_equal(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual = rows_of(actual)
    expected = rows_of(expected)

    def values_match(a, b) -> bool:
        both_floats = isinstance(a, float) and isinstance(b, float)
        return (
            math.isclose(a, b, rel_tol=tolerance, abs_tol=1e-9)
            if both_floats
            else a == b
        )

    for got, want in zip(actual, expected):
        assert len(got) == len(want) and all(
            map(values_match, got, want)
        ), f"{got} instead of {want}"
    assert len(actual) == len(expected)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(sql).to_arrow_table()


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def _capture_spark_events(spark: SparkSession) -> Iterator[list[dict]]:
    """Capture the Spark event log for all jobs run in the block. The yielded list is populated on exit."""
    jvm = spark._jvm
    sc = spark.sparkContext._jsc.sc()
    events = []
    log_dir = Path(new_work_dir(spark, "events"))
    log_dir.mkdir()
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "log", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), log_conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        with settings(spark, {"spark.sql.maxMetadataStringLength": 1_000}):
            yield events
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    events += map(json.loads, (log_dir / "log").read_bytes().splitlines())


def _get_row_count_metric_ids(
    events: list[dict], predicate: Callable[[dict], bool]
) -> set[int]:
    """Return the row count metric ids of plan nodes matching ``predicate``. A node without one uses its children's."""

    def get_metric_ids(node: dict) -> set[int]:
        ids = {
            m["accumulatorId"]
            for m in node["metrics"]
            if m["name"] in ("number of output rows", "records read")
        }
        return ids or ids.union(*map(get_metric_ids, node["children"]))

    def walk_plan(node: dict) -> set[int]:
        return (get_metric_ids(node) if predicate(node) else set()).union(
            *map(walk_plan, node["children"])
        )

    return set().union(
        *(
            walk_plan(event["sparkPlanInfo"])
            for event in events
            if "sparkPlanInfo" in event
        )
    )


@contextmanager
def counting_rows(spark: SparkSession, table: str = "records") -> Iterator[Counter]:
    """Count the rows ``scanned`` (from ``table`` only), ``shuffled`` and ``written`` by jobs run in the block.

    The yielded counter is populated on exit.
    """
    counts, updates = Counter(), Counter()
    with _capture_spark_events(spark) as events:
        yield counts
    scan_ids = _get_row_count_metric_ids(
        events, lambda node: f"/{table}.parquet" in node["metadata"].get("Location", "")
    )
    for event in events:
        if "Task Metrics" in event:
            counts["shuffled"] += event["Task Metrics"]["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            counts["written"] += event["Task Metrics"]["Output Metrics"][
                "Records Written"
            ]
            updates.update(
                {
                    a["ID"]: int(a["Update"])
                    for a in event["Task Info"]["Accumulables"]
                    if a["ID"] in scan_ids
                }
            )
    counts["scanned"] = updates.total()


@contextmanager
def most_rows(spark: SparkSession) -> Iterator[dict[str, int]]:
    """Track the peak row count of any single ``broadcast`` and of any task's sort or aggregation (``held``).

    The yielded dict is populated on exit.
    """
    peak_rows = {}
    broadcast_counts = [0]
    task_counts = [0]
    with _capture_spark_events(spark) as events:
        yield peak_rows
    broadcast_ids = _get_row_count_metric_ids(
        events, lambda node: node["nodeName"] == "BroadcastExchange"
    )
    sort_agg_ids = _get_row_count_metric_ids(
        events, lambda node: node["nodeName"].endswith(("Aggregate", "Sort"))
    )
    for event in events:
        broadcast_counts += [
            count
            for metric_id, count in event.get("accumUpdates", ())
            if metric_id in broadcast_ids
        ]
        if "Task Metrics" in event:
            task_counts += [
                int(a["Update"])
                for a in event["Task Info"]["Accumulables"]
                if a["ID"] in sort_agg_ids
            ]
    peak_rows.update(broadcast=max(broadcast_counts), held=max(task_counts))


@contextmanager
def stopping_at_write(table: str, after: bool = False) -> Iterator[None]:
    """Inject a failure just before (or ``after``) the write to ``table`` and assert that the block raises it."""
    original_write = Table._write

    def failing_write(self: Table, *args) -> None:
        if after or not self.path.endswith(table):
            original_write(self, *args)
        if self.path.endswith(table):
            raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Table, "_write", failing_write)
        yield
