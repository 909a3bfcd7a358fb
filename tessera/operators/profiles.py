"""What the columns of a table hold."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HIDDEN = "****"


def column_profile(table: DataFrame, hidden: Collection[str] = (), precision: int = 14) -> DataFrame:
    """(column_name, row_count, missing, distinct_values, smallest, largest), a row for each column of ``table``.

    All columns are profiled in one pass. Different values are estimated from summaries of a fixed size, whose
    error at ``precision`` 14 is about 1%. Values are compared by their own type and then written as text;
    those of ``hidden`` columns are not shown. A column without values has no smallest and no largest.
    """
    rows = []
    for name, kind in table.dtypes:
        column = F.col(f"`{name}`")
        value = column + 0 if kind in ("double", "float") else column  # so that 0 and -0 are one value
        text = F.concat(F.lit("="), value.cast("string"))  # summaries leave out empty text
        ends = [F.lit(HIDDEN)] * 2 if name in hidden else [end(column).cast("string") for end in (F.min, F.max)]
        rows.append(F.struct(
            F.lit(name).alias("column_name"), F.count(F.lit(1)).alias("row_count"),
            F.count_if(column.isNull()).alias("missing"),
            F.hll_sketch_estimate(F.hll_sketch_agg(text, precision)).cast("double").alias("distinct_values"),
            ends[0].alias("smallest"), ends[1].alias("largest"),
        ))
    return table.agg(F.array(*rows).alias("columns")).select(F.inline("columns"))
