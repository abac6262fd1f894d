"""Reusable DataFrame operators: windows, dense keys, joins, checks, cohorts, sketches."""
