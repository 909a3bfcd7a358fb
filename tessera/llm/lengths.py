"""Exact token counts: a histogram of encoded lengths answers every question about context limits.

Documents are encoded once and counted by length. Sums over all longer lengths then give, for every limit,
how many documents fit, how many tokens remain when longer documents are cut there, and any quantile.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tessera.llm.tokens import word_ids
from tessera.workspace import run_dir, write_and_reload

ID_BYTES = 4
SPAN = 1024


def length_histogram(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """(tokens, documents): number of documents by encoded length of the whole ``text``; null text has none."""

    @F.arrow_udf("long")
    def tokens(texts: pa.Array) -> pa.Array:
        encode = word_ids(tokenizer_dir).encode
        return pa.array([len(encode(text.as_py())) // ID_BYTES for text in texts], pa.int64())

    return docs.select(tokens(F.col("text")).alias("tokens")).groupBy("tokens").agg(F.count("tokens").alias("documents"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """For each length that occurs, taken as the context limit, what the corpus comes to.

    - documents: documents of exactly this length
    - longer_documents: documents that this limit cuts
    - longer_tokens: all tokens of those documents
    - kept_tokens: tokens of the corpus when every longer document is cut to this length
    - fitting_share: share of documents that fit whole; the q-quantile of the length is the first limit
      whose share is at least q

    Between two lengths that occur, kept_tokens rises by longer_documents for each token of the limit, so
    these rows answer every limit. Empty input gives no rows. Sums run inside spans of ``SPAN`` lengths and
    over one row for each span, so no task sees the whole histogram.
    """
    rows = write_and_reload(histogram, run_dir(histogram.sparkSession, "lengths"))
    rows = rows.withColumn("span", F.floor(F.col("tokens") / SPAN)).withColumn("sum", F.col("tokens") * F.col("documents"))
    above = Window.orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    spans = rows.groupBy("span").agg(F.sum("documents").alias("d"), F.sum("sum").alias("t"))
    spans = spans.select(
        "span",
        F.coalesce(F.sum("d").over(above), F.lit(0)).alias("documents_above"),
        F.coalesce(F.sum("t").over(above), F.lit(0)).alias("tokens_above"),
        F.sum("d").over(everything).alias("all_documents"),
        F.sum("t").over(everything).alias("all_tokens"),
    )
    longer = Window.partitionBy("span").orderBy(F.desc("tokens")).rowsBetween(Window.unboundedPreceding, -1)
    out = rows.join(spans, "span").select(
        "tokens",
        "documents",
        (F.col("documents_above") + F.coalesce(F.sum("documents").over(longer), F.lit(0))).alias("longer_documents"),
        (F.col("tokens_above") + F.coalesce(F.sum("sum").over(longer), F.lit(0))).alias("longer_tokens"),
        "all_documents",
        "all_tokens",
    )
    kept = F.col("all_tokens") - F.col("longer_tokens") + F.col("longer_documents") * F.col("tokens")
    return out.select(
        "tokens",
        "documents",
        "longer_documents",
        "longer_tokens",
        kept.alias("kept_tokens"),
        (1 - F.col("longer_documents") / F.col("all_documents")).alias("fitting_share"),
    )
