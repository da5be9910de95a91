"""The jobs, one subpackage per subject.

A subpackage's modules take and return DataFrames. Its ``queries`` module runs each job with the
season's usual settings over a data folder, and the ``.sql`` files beside it state the same results
in DuckDB SQL for the tests.
"""
