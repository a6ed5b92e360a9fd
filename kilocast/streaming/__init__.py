"""Structured Streaming jobs that keep Parquet tables up to date.

Restatements can arrive arbitrarily late and must still be applied, so no watermark could safely evict state.
These jobs keep state in tables of deltas instead of a state store: each micro-batch appends its own rows and the
results they change. All writes are idempotent, which together with the query checkpoint gives exactly-once results
across restarts.

Each job is a class that owns one directory: ``start`` returns the running query and ``read`` the current result.
"""
