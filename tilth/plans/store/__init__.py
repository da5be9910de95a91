"""The measurement store: an append-only table of records."""
