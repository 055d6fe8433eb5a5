"""Reusable DataFrame operators: reshaping, code joins, keys, aggregates, checks."""
