"""Models for sensor calibration, growth curves, imputation and series classification."""
