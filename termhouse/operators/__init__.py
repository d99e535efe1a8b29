"""Domain-agnostic DataFrame operators.

Each is designed for skewed data, where a single key may hold a large share of all rows.
"""
