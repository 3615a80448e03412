"""Reusable table operators.

``transforms`` (conforming, stamping, predicates, sorts), ``joins`` (clash-free
equi-joins, size-checked cross join), ``profiling`` (row counts, column
profiles), ``dedupe`` (one row per key by a rule), ``quantiles`` (exact medians
over distinct values) and ``graph`` (components and shortest paths as
iterative DataFrame jobs).
"""
