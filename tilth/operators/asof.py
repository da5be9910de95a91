"""As-of join: match each timestamp to the latest observation at or before it."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilth.functions.times import to_calendar_date, interval_lit
from tilth.operators.columns import union_all
from tilth.operators.joins import join_on
from tilth.operators.ordered import OrderedGroups


def asof_join(
    requests: DataFrame,
    observations: DataFrame,
    keys: Sequence[str],
    group_by: Sequence[str],
    tolerance: dt.timedelta,
) -> DataFrame:
    """Return the latest observation of each series for every distinct ``keys`` and ``time`` in ``requests``.

    A series is identified by ``keys`` and ``group_by`` and has at most one ``value`` per ``time``.
    The result has the series keys, the requested ``time``, ``observed_at`` and ``value``. A series
    with no observation within ``tolerance`` before the requested time produces no row.

    Requests and observations are sorted together and the last observation is forward-filled. The work
    is linear, whereas a range join would pair every request with every observation on the same day.
    """
    series_keys = [*keys, *group_by]
    covered_days = F.sequence(
        "_day", F.date_add("_day", math.ceil(tolerance / dt.timedelta(days=1)))
    )
    series_days = observations.select(
        *series_keys, to_calendar_date("time").alias("_day")
    ).distinct()
    series_days = series_days.withColumn("_day", F.explode(covered_days)).distinct()
    request_times = (
        requests.select(*keys, "time", to_calendar_date("time").alias("_day"))
        .dropna()
        .distinct()
    )
    observation = F.struct(F.col("time").alias("observed_at"), "value").alias(
        "_observation"
    )
    timeline = union_all(
        [
            observations.select(
                *series_keys, "time", F.lit(False).alias("_asks"), observation
            ),
            join_on(request_times, series_days, [*keys, "_day"]).select(
                *series_keys, "time", F.lit(True).alias("_asks")
            ),
        ]
    )
    return (
        OrderedGroups(timeline, series_keys, ["time", "_asks"])
        .with_running_max(timeline, "_latest", F.col("_observation"))
        .filter("_asks")
        .select(*series_keys, "time", "_latest.*")
        .filter(
            F.col("observed_at")
            >= F.col("time") - interval_lit(seconds=tolerance.total_seconds())
        )
    )
