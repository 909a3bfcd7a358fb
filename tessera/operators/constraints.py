"""Key and column rules checked as queries that return the violations.

Files carry no constraints, so these jobs play the part of a database's primary-key, unique,
foreign-key, NOT NULL and length checks. A clean table gives no violation rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def primary_key_violations(df: DataFrame, cols: Sequence[str], name: str = "row_count") -> DataFrame:
    """Key values present in more than one row, plus keys with a NULL part (one row each)."""
    counts = df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))
    has_null = F.lit(False)
    for c in cols:
        has_null = has_null | F.col(c).isNull()
    return counts.filter((F.col(name) > 1) | has_null)


def unique_violations(
    df: DataFrame, cols: Sequence[str], name: str = "row_count", distinct_of: str | None = None
) -> DataFrame:
    """Values (single or composite) found in more than one row; rows with a NULL part are exempt.

    With ``distinct_of``, also counts the distinct values of that column among the offending rows.
    """
    aggs = [F.count(F.lit(1)).alias(name)]
    if distinct_of:
        aggs.append(F.countDistinct(distinct_of).alias("distinct_" + distinct_of))
    return df.na.drop(subset=list(cols)).groupBy(*cols).agg(*aggs).filter(F.col(name) > 1)


def foreign_key_violations(
    child: DataFrame, parent: DataFrame, child_key: str, parent_key: str, name: str = "row_count"
) -> DataFrame:
    """Non-NULL child keys with no parent row, and how many child rows carry each."""
    counts = child.filter(F.col(child_key).isNotNull()).groupBy(child_key).agg(
        F.count(F.lit(1)).alias(name)
    )
    parents = parent.select(F.col(parent_key).alias(child_key)).filter(F.col(child_key).isNotNull())
    return counts.join(parents, child_key, "left_anti")


def column_rule_violations(
    df: DataFrame,
    required: Sequence[str] = (),
    max_lengths: Mapping[str, int] | None = None,
    empty_is_missing: Sequence[str] = (),
) -> DataFrame:
    """One row per rule with the number of rows breaking it, in a single pass over the data.

    ``required`` columns must not be NULL (nor empty text, for ``empty_is_missing``); columns in
    ``max_lengths`` must not be longer than the limit, counted in Unicode characters.
    """
    max_lengths = dict(max_lengths or {})
    rules = []
    for c in required:
        broken = F.col(c).isNull()
        if c in empty_is_missing:
            broken = broken | (F.col(c) == "")
        rules.append((c, "required", broken))
    for c, limit in max_lengths.items():
        rules.append((c, "max_length", F.char_length(F.col(c)) > limit))
    totals = df.agg(
        *[F.count_if(F.coalesce(expr, F.lit(False))).alias(f"r{i}") for i, (_, _, expr) in enumerate(rules)]
    )
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("rule_column"), F.lit(r).alias("rule"), F.col(f"r{i}").alias("violations"))
                for i, (c, r, _) in enumerate(rules)
            ]
        )
    )
    return totals.select(stacked.alias("v")).select("v.*")


def mark_later_holders(df: DataFrame, cols: Sequence[str], id_col: str, competing: Column, name: str) -> DataFrame:
    """Add a boolean column ``name``: true if a ``competing`` row with a lower ``id_col`` has the same ``cols``.

    Rows with a NULL in ``cols`` and rows that do not compete get false. The lowest ids come from an aggregate
    and are joined back together with the id, so a value that very many rows share is spread over all tasks.
    """
    complete = F.lit(True)
    for c in cols:
        complete = complete & F.col(c).isNotNull()
    competing = competing & complete
    first = df.where(competing).groupBy(*cols).agg(F.min(id_col).alias(id_col)).withColumn("_first", F.lit(True))
    marked = df.join(first, [*cols, id_col], "left").withColumn(name, competing & F.col("_first").isNull())
    return marked.select(*df.columns, name)
