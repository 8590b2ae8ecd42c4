"""Reusable DataFrame operators: load steps and skew-tolerant joins, ranking, medians and graph algorithms."""
