"""Batch jobs: each reads its inputs, applies operators and writes to given locations."""
