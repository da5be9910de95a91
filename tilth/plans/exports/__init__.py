"""Export stored series to template sheets."""
