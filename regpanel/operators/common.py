"""Small building blocks shared by the metric operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from regpanel import schema as S


def total_volume(df: DataFrame) -> Column:
    """The sum of registrations of ``df`` as a scalar subquery, evaluated once per query."""
    return df.select(F.sum(S.REGISTRATIONS)).scalar()


def with_position(df: DataFrame, *order: Column, name: str = "position") -> DataFrame:
    """Numbers rows from 1 in ``order``.

    Only for inputs whose size is bounded by a parameter or a fixed domain (top-k
    results, categories, years): the numbering runs in a single task.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def grouped(df: DataFrame, by: Sequence[str]) -> GroupedData:
    """``df.groupBy(*by)``: a global aggregate (always exactly one row) when ``by`` is empty."""
    return df.groupBy(*by)


def first_in_group(
    df: DataFrame, by: Sequence[str], value_cols: Sequence[str], order: Sequence[Column], name: str
) -> DataFrame:
    """Per group of ``by``, the struct of ``value_cols`` of the row that sorts first by ``order``.

    Implemented as ``min(struct(order..., values...))``: a partial aggregate with no
    global sort, and ties broken by the later order keys.
    """
    keys = [o.alias(f"_k{i}") for i, o in enumerate(order)]
    packed = F.struct(*keys, *[F.col(c) for c in value_cols])
    agg = grouped(df, by).agg(F.min(packed).alias("_first"))
    return agg.select(*by, F.struct(*[F.col(f"_first.{c}").alias(c) for c in value_cols]).alias(name))
