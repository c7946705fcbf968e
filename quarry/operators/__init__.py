"""Reusable DataFrame operators. Each takes and returns DataFrames and is built
from Spark's own aggregates, joins and windows."""
