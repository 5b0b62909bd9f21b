"""Generic DataFrame operators, independent of the electricity and weather domains.

All of them assume skewed data, where a single key may hold a large share of the rows.
"""
