"""Workbook collections represented as a single cell table."""
