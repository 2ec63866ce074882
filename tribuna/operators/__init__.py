"""Reusable DataFrame operators: statistics, keys, history, graphs and layouts."""
