"""Spark jobs that turn raw stock quotes and news pages into clean tables and analytics."""
