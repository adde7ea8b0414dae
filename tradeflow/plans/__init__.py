"""The analyses: extraction, export shares, hierarchical allocation, case studies and risk.

Each function maps DataFrames to a DataFrame and can be chained with ``df.transform``.
"""
