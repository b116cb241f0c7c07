"""Reusable DataFrame operators: filters, joins, aggregations, windows, percentiles and forecast folds."""
