"""Equi-joins and the strategies Spark can run them with.

Every join here is an equi-join on columns that share a name, so the key appears once in the output.
Strategy helpers only change how Spark executes a join, never which rows it returns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.workspace import run_dir, write_and_reload


def _keys(on) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def join_small_side(fact: DataFrame, dim: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join with a dimension that Spark copies to every executor while it is small.

    Spark compares the dimension's size in bytes with ``spark.sql.autoBroadcastJoinThreshold``, again
    at run time; beyond it the join shuffles both sides, with adaptive skew handling.
    """
    return fact.join(dim, _keys(on), how)


def join_sort_merge(left: DataFrame, right: DataFrame, on, how: str = "inner") -> DataFrame:
    """Both sides shuffled by key and sorted: the strategy that scales to two large inputs."""
    return left.join(right.hint("merge"), _keys(on), how)


def join_shuffle_hash(left: DataFrame, right: DataFrame, on, how: str = "inner") -> DataFrame:
    """Both sides shuffled by key; the right side is hashed per partition instead of sorted."""
    return left.join(right.hint("shuffle_hash"), _keys(on), how)


def heavy_keys(fact: DataFrame, on: str) -> DataFrame:
    """The keys that hold more than one shuffle partition's even share of the rows, as a stored table.

    With p shuffle partitions these keys hold more than 1/p of the rows each, so there are fewer than p
    of them and no cap is needed. Storing them fixes the list: every use sees the same keys.
    """
    parts = int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = fact.filter(F.col(on).isNotNull()).groupBy(on).count()
    total = fact.select(F.count(F.lit(1))).scalar()
    heavy = counts.filter(F.col("count") * parts > total).select(on)
    return write_and_reload(heavy, run_dir(fact.sparkSession, "heavy_keys"))


def salt_column(df: DataFrame, n: int, hot: Column | None = None) -> Column:
    """A salt in ``0..n-1`` computed from the row's own values, so every retry gives the same salt.

    ``df`` must hold a column that tells rows of one key apart, such as a row id. With ``hot``, only rows
    where it is true are spread; all others get salt 0.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(n)).cast("int")
    return salt if hot is None else F.when(hot, salt).otherwise(F.lit(0))


def join_salted(
    fact: DataFrame,
    dim: DataFrame,
    on: str,
    n: int = 8,
    how: str = "inner",
    hot_keys: DataFrame | Sequence | None = None,
) -> DataFrame:
    """Shuffle join that spreads heavy keys over ``n`` salt values.

    Fact rows get a salt hashed from their own values (see ``salt_column``); the matching dimension rows
    are copied once per salt, and the join runs on ``(key, salt)``. With ``hot_keys`` (a list of key
    values, or a stored table holding the key column, such as that of ``heavy_keys``), only those keys
    are salted and only their dimension rows are copied, so the dimension grows by
    ``(n - 1) * len(hot_keys)`` rows instead of ``n`` times. The result equals the plain join; the salt
    column is dropped.
    """
    if how not in ("inner", "left"):
        raise ValueError("a salted join supports inner and left joins")
    if hot_keys is None:
        fact_hot = F.lit(True)
        dim_hot = F.lit(True)
        fact_in, dim_in = fact, dim
    elif isinstance(hot_keys, DataFrame):
        marks = hot_keys.select(on).distinct().withColumn("_hot", F.lit(True))
        fact_in = fact.join(marks, on, "left")
        dim_in = dim.join(marks, on, "left")
        fact_hot = F.coalesce(F.col("_hot"), F.lit(False))
        dim_hot = fact_hot
    else:
        values = list(hot_keys)
        fact_in, dim_in = fact, dim
        fact_hot = F.coalesce(F.col(on).isin(values), F.lit(False))
        dim_hot = fact_hot
    fact_salted = fact_in.withColumn("_salt", salt_column(fact, n, fact_hot))
    salts = F.when(dim_hot, F.sequence(F.lit(0), F.lit(n - 1))).otherwise(F.array(F.lit(0)))
    dim_salted = dim_in.withColumn("_salt", F.explode(salts))
    out = fact_salted.join(dim_salted.hint("merge"), [on, "_salt"], how)
    return out.drop("_salt", "_hot")


def join_hot_key_split(
    fact: DataFrame,
    dim: DataFrame,
    on: str,
    hot_keys: Sequence,
    how: str = "inner",
) -> tuple[DataFrame, DataFrame]:
    """Join the hot keys and the rest separately; returns ``(hot_part, rest_part)``.

    The hot part joins against only the hot keys' dimension rows. While those are small, Spark copies
    them to every executor and the heavy keys are not shuffled; the rest is an ordinary join. The union
    of both parts equals the plain join.
    """
    values = list(hot_keys)
    is_hot = F.col(on).isin(values)
    hot_part = fact.filter(is_hot).join(dim.filter(is_hot), on, how)
    rest_part = fact.filter(~F.coalesce(is_hot, F.lit(False))).join(
        dim.filter(~F.coalesce(is_hot, F.lit(False))), on, how
    )
    return hot_part, rest_part


def _suffixed(df: DataFrame, on: Sequence[str], suffix: str) -> list[Column]:
    return [F.col(c).alias(c + suffix) for c in df.columns if c not in on]


def join_pairs_suffixed(
    left: DataFrame, right: DataFrame, on, suffixes: tuple[str, str] = ("_x", "_y")
) -> DataFrame:
    """Many-to-many inner join; non-key columns are renamed with the left and right suffixes."""
    keys = _keys(on)
    lhs = left.select(*keys, *_suffixed(left, keys, suffixes[0]))
    rhs = right.select(*keys, *_suffixed(right, keys, suffixes[1]))
    return lhs.join(rhs, keys, "inner")


def join_outer_indicator(
    left: DataFrame,
    right: DataFrame,
    on,
    suffixes: tuple[str, str] = ("_x", "_y"),
    indicator: str = "_merge",
    null_safe: bool = False,
) -> DataFrame:
    """Full outer join with an indicator column: ``both``, ``left_only`` or ``right_only``.

    Built as a left join (``both`` and ``left_only``) plus an anti-join (rows of the right side whose key
    has no partner), stacked. Each part is a join that adaptive execution can split when one key is
    heavy, which a single full outer join is not. Keys compare with SQL equality, so a NULL key matches
    nothing and its rows come out as ``left_only`` / ``right_only``; with ``null_safe`` NULL keys
    match each other.
    """
    keys = _keys(on)
    lhs = left.select(*keys, *_suffixed(left, keys, suffixes[0])).alias("_l")
    rhs = right.select(*keys, *_suffixed(right, keys, suffixes[1])).alias("_r")
    left_cols = [c for c in lhs.columns if c not in keys]
    right_cols = [c for c in rhs.columns if c not in keys]
    cond = None
    for k in keys:
        a, b = F.col(f"_l.{k}"), F.col(f"_r.{k}")
        part = a.eqNullSafe(b) if null_safe else a == b
        cond = part if cond is None else cond & part
    marked = rhs.withColumn("_found", F.lit(True)).alias("_r")
    with_left = lhs.join(marked, cond, "left").select(
        *[F.col(f"_l.{k}").alias(k) for k in keys],
        *[F.col(f"_l.{c}").alias(c) for c in left_cols],
        *[F.col(f"_r.{c}").alias(c) for c in right_cols],
        F.when(F.col("_r._found"), "both").otherwise("left_only").alias(indicator),
    )
    right_only = rhs.join(lhs, cond, "left_anti").select(
        *keys, *[F.lit(None).cast(lhs.schema[c].dataType).alias(c) for c in left_cols], *right_cols,
        F.lit("right_only").alias(indicator),
    )
    return with_left.unionByName(right_only)
