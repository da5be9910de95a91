"""Soil profile water storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tilth.plans.store.records import get_current_readings

# Millimetres of water per percent of volumetric water content per metre of depth.
_MM_PER_PERCENT_METRE = 10


def compute_water_storage(soil_water: DataFrame, depth_m: float = 1.0) -> DataFrame:
    """Compute daily water storage in millimetres per site, down to ``depth_m``.

    ``soil_water`` is a series table in percent by volume. Each probe represents the layer from its level
    down to the next probe with data that day. Soil above the shallowest probe is excluded.
    """
    level = F.col("level")
    profile_records = soil_water.filter(
        F.isnotnull("site") & (level >= 0) & (level < depth_m)
    )
    valid_readings = get_current_readings(
        profile_records, "site", "level", "date"
    ).filter(F.col("value").between(0, 100))
    layers = valid_readings.groupBy("site", "date", "level").agg(
        F.avg("value").alias("percent")
    )
    layer_bottom = F.lead("level", default=depth_m).over(
        Window.partitionBy("site", "date").orderBy("level")
    )
    return (
        layers.withColumn(
            "mm", F.col("percent") * (layer_bottom - level) * _MM_PER_PERCENT_METRE
        )
        .groupBy("site", "date")
        .agg(
            F.count("*").alias("n_layers"),
            F.min("level").alias("top_level"),
            F.sum("mm").alias("storage_mm"),
        )
    )
