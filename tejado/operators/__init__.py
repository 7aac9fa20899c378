"""Reusable DataFrame operators: spatial index joins, rule checks, dedup, graphs."""
