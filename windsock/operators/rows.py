"""Row selection on derived columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def where_derived(rows: DataFrame, condition: Column) -> DataFrame:
    """Rows meeting a condition on columns derived by earlier projections.

    A plain ``where`` is pushed below the projections that derive its
    columns, so their expressions (JSON parsing included) are copied into
    the filter and computed twice, once outside generated code.  Selecting
    the rows through a generator keeps the condition on top of the
    projections, where each derived column is computed once.
    """
    packed = F.when(condition, F.array(F.struct(*[F.col(f"`{c}`") for c in rows.columns])))
    return rows.select(F.explode(packed).alias("_row")).select("_row.*")
