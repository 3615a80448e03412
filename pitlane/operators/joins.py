"""Joins that settle column-name clashes before they happen.

Two tables often share column names (``name``, ``circuit_id``, audit
columns). Instead of selecting ``df["name"]`` from an ambiguous result, each
side's clashing columns get a prefix before the join, so the result can be
written and compared. The join strategy is left to Spark: adaptive execution
broadcasts a side only when its measured size is under the broadcast
threshold, and otherwise shuffles both sides on the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

JOIN_TYPES = ("inner", "left", "right", "full", "left_semi", "left_anti")


def prefix_clashes(
    left: DataFrame,
    right: DataFrame,
    left_prefix: str,
    right_prefix: str,
    keep: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Prefix the columns both sides share, except those in ``keep``."""
    clash = (set(left.columns) & set(right.columns)) - set(keep)
    left = left.withColumnsRenamed({c: left_prefix + c for c in clash if c in left.columns})
    right = right.withColumnsRenamed({c: right_prefix + c for c in clash if c in right.columns})
    return left, right


def join_on_key(
    left: DataFrame,
    right: DataFrame,
    key: str | Sequence[str],
    how: str = "inner",
    left_prefix: str = "left_",
    right_prefix: str = "right_",
) -> DataFrame:
    """Equi-join on same-named key columns; other shared names get prefixes.

    ``how`` is one of inner, left, right, full, left_semi or left_anti. NULL
    keys never match. Semi and anti joins return only the left side's columns.
    """
    if how not in JOIN_TYPES:
        raise ValueError(f"unknown join type {how!r}")
    keys = [key] if isinstance(key, str) else list(key)
    if how in ("left_semi", "left_anti"):
        return left.join(right.select(*keys), keys, how)
    left, right = prefix_clashes(left, right, left_prefix, right_prefix, keep=keys)
    return left.join(right, keys, how)


def cross_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Every row of ``left`` paired with every row of ``right``.

    The output has ``|left| * |right|`` rows, so this is meant for sides of
    bounded size. Spark picks the strategy by their measured size. Column names
    must not clash (see ``prefix_clashes``).
    """
    clash = set(left.columns) & set(right.columns)
    if clash:
        raise ValueError(f"cross join sides share columns {sorted(clash)}")
    return left.crossJoin(right)
