"""Entry points that run each job and report against a folder of input tables.

Each query takes a session and that folder and returns a DataFrame. The folder is read-only: a
query that runs a job gives it a new workspace in the shared scratch space and returns the
output written there.

A constant named after a query, with an ``_SQL`` suffix, holds the equivalent DuckDB SQL over
views of the input tables. The tests compare the two results.
"""
