"""Operational analytics queries that take the store's tables and return a DataFrame.

``messages`` and ``counts`` are the fact tables of a `StarSchema`; ``hosts``, ``apps``,
``facilities`` and ``severities`` are its dimension tables. Windows are partitioned by a key only
after pre-aggregating to a few rows per day, hour or minute; all other order-dependent operations
use `OrderedRows`.
"""
