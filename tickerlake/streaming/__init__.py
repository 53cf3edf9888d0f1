"""Structured Streaming jobs that incrementally update tables as data arrives.

Both feeds deliver late, duplicate and out-of-order records. No data may be lost, so the jobs do not
use watermarks. Each job produces the same final tables regardless of input order and batching.
"""
