"""Choosing whole rows of a document table by id and text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def row_key(id_value: Column, text: Column) -> Column:
    """A 128-bit name for a document's id and text together; an id may be null, and a null text is an empty one.

    The id's length keeps it apart from the text.
    """
    name = id_value.cast("string")
    length = F.coalesce(F.char_length(name).cast("string"), F.lit("none"))
    return F.md5(F.concat(length, F.lit(":"), F.coalesce(name, F.lit("")), F.coalesce(text, F.lit(""))))


def keep_rows(docs: DataFrame, key: Column, stay: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose key is in the only column of ``stay``, one for each key."""
    once = F.row_number().over(Window.partitionBy("_key").orderBy("_key"))
    rows = docs.select(key.alias("_key"), F.struct(*docs.columns).alias("_row")).join(stay.toDF("_key").hint("merge"), "_key", "left_semi")
    return rows.withColumn("_once", once).filter("_once = 1").select("_row.*")


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, how: str = "inner", spread: int = 1000) -> DataFrame:
    """Join every row to the one row of ``groups`` with its key, without a key that burdens a single task.

    The column ``size`` of ``groups`` counts the rows that have each key. Fewer
    than ``spread`` keys can have more than one in ``spread`` of these rows, so
    their groups fit into every task, and their rows stay where they are. The
    other rows are shuffled to their groups. Both tables are read several times.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    hot = groups.filter(F.col(size) * spread > total)
    others = rows.join(F.broadcast(hot.select(key)), key, "left_anti")
    return rows.join(F.broadcast(hot), key).unionByName(others.join(groups.filter(F.col(size) * spread <= total).hint("merge"), key, how))
