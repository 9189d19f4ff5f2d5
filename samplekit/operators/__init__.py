"""Domain-independent DataFrame-to-DataFrame operators.

All are exact and skew-safe: none sends all rows of one key, stratum or value to a single task.
"""
