"""Transformations: each takes DataFrames and returns a DataFrame.

Most are lazy. Those that iterate or reuse an intermediate result eagerly materialize it as a
scratch table.
"""
