"""Reshaping and joining helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def unpivot(df: DataFrame, keep: Sequence[str], columns: Sequence[str], name_col: str = "column_name",
            value_col: str = "value", value_type: str | None = "double") -> DataFrame:
    """Wide to long: one row per input row and listed column, in a single projection."""
    def val(c: str) -> Column:
        return F.col(c).cast(value_type) if value_type else F.col(c)
    pairs = F.array(*[F.struct(F.lit(c).alias(name_col), val(c).alias(value_col)) for c in columns])
    return df.select(*keep, F.explode(pairs).alias("_kv")).select(*keep, f"_kv.{name_col}", f"_kv.{value_col}")


def one_row(df: DataFrame) -> dict:
    """The single row of a global aggregate as a dict of plain values."""
    row = df.first()
    return {} if row is None else row.asDict()
