"""Control over where and how often an expression is evaluated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add ``expr`` as column ``name``, evaluated exactly once per row.

    A plain projection followed by a filter on it lets the optimizer copy the
    expression into the filter, so an expensive regex would run twice per row.
    A one-element generator is a boundary the optimizer does not push filters
    through, and it stays inside generated code. The value is finished before it
    gets there, because parts that repeat within a generator are not shared.
    """
    finished = df.select("*", expr.alias("_finished"))
    return finished.select("*", F.explode(F.array("_finished")).alias(name)).drop("_finished")
