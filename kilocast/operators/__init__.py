"""Reusable DataFrame transformations. They take column names as parameters and are independent of storage paths."""
