"""Harmonise field-trial measurements, logger downloads and template workbooks on Spark."""

__version__ = "0.1.0"
