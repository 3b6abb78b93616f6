"""Computing expensive columns once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns through a one-row generator so each expression runs once per row.

    Catalyst pushes a filter below the projection that defines the columns
    it tests and inlines their expressions, and a filter gets no common
    subexpression elimination, so parsing or regular expressions would run
    again inside the filter.  Columns produced by a generator cannot be
    inlined, so a later filter on them stays cheap.
    """
    packed = F.array(F.struct(*[expr.alias(name) for name, expr in columns.items()]))
    return df.select("*", F.inline(packed))
