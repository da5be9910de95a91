"""Time series: selection, unit conversion, daily rollups and resampling."""
