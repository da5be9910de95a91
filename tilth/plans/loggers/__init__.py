"""Convert logger downloads to records, load them and run data quality checks."""
