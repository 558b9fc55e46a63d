"""Domain-agnostic DataFrame operators.

All operators are designed for skewed inputs, where one key may hold a third of the rows. Each group
is aggregated map-side, bounded by the date range or split into slices before it reaches one task.
"""
