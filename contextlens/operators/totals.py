"""Attaching one-row aggregates (totals) to the rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame


def with_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """``df`` with every column of the one-row aggregate ``totals`` added to each row.

    Each column is a scalar subquery: the aggregate runs once (Spark merges the
    subqueries over one aggregate into a single one) and its values reach every
    task as constants, so ``df`` is neither joined nor shuffled.
    """
    return df.select("*", *[totals.select(c).scalar().alias(c) for c in totals.columns])
