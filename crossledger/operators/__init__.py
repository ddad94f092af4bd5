"""Reusable DataFrame operators: filters, joins, aggregates, windows and ordering."""
