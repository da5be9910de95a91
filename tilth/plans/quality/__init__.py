"""Data quality checks that detect faulty sensors and readings before export."""
