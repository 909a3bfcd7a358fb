"""Quality by importance resampling: keep the documents that look most like a target text.

Two bags of hashed n-grams are counted, one over the target documents and one over the whole corpus. The
ratio of their frequencies says how much likelier an n-gram is in good text. A document's importance is the
sum of these log ratios; adding Gumbel noise and keeping the k highest draws k documents without
replacement in proportion to their importance.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tessera.workspace import run_dir, write_and_reload

_TOKEN = re.compile(r"\w+|[^\w\s]+")
REMEMBERED = 400_000
BINS_PER_UNIT = 256


class TokenHashes(dict):
    """Hash of each token; at most ``REMEMBERED`` are kept."""

    def __missing__(self, token: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[token] = zlib.crc32(token.encode("utf-8", "surrogatepass"))
        return value


_HASHES = TokenHashes()


def ngram_buckets(text: str | None, buckets: int) -> np.ndarray:
    """The buckets of all single tokens and pairs of neighbouring tokens of a whole text."""
    tokens = _TOKEN.findall(text or "")
    single = np.fromiter(map(_HASHES.__getitem__, tokens), np.int64, len(tokens))
    pairs = (single[:-1] * 1_000_003 + single[1:]) & 0x7FFFFFFF
    return np.concatenate((single, pairs)) % buckets


def ngram_counts(docs: DataFrame, buckets: int) -> np.ndarray:
    """How many n-grams of all texts fall in each bucket; each task sends one count for each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(ngram_buckets(text.as_py(), buckets), minlength=buckets)
        used = np.nonzero(total)[0]
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    rows = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(buckets)
    for row in rows.collect():  # at most one row for each bucket
        counts[row["bucket"]] = row["n"]
    return counts


def log_ratios(target: np.ndarray, raw: np.ndarray, smoothing: float = 1.0) -> np.ndarray:
    """By bucket, the log of how much likelier it is in the target than in the raw text."""
    if not target.any():
        return np.zeros(len(raw))
    target, raw = target + smoothing, raw + smoothing
    return np.log(target / target.sum()) - np.log(raw / raw.sum())


def importance(ratios: np.ndarray, evidence: int) -> Column:
    """A column function: mean log ratio of a text's n-grams, times ``evidence``."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        found = (ngram_buckets(text.as_py(), len(ratios)) for text in texts)
        return pa.array([float(ratios[x].mean()) * evidence if len(x) else float(ratios.min()) * evidence for x in found])

    return score(F.col("text"))


def gumbel(seed: int, *columns: Column) -> Column:
    """Gumbel noise drawn from a hash of ``columns``, so that a task that runs again draws the same."""
    uniform = (F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return -F.log(-F.log(uniform))


def highest(rows: DataFrame, k: int, key: str = "key") -> Column:
    """Whether a row of the stored table ``rows`` has one of the ``k`` highest keys; ties with the last are in.

    A histogram of the keys finds the bin of the k-th; only that bin is sorted.
    """
    if k <= 0:
        return F.lit(False)
    place = F.floor(F.col(key) * BINS_PER_UNIT)
    bins = rows.groupBy(place.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    above = F.sum("n").over(Window.orderBy(F.desc("bin")))
    last = bins.withColumn("above", above).where(F.col("above") >= k).orderBy(F.desc("bin")).first()
    if last is None:
        return F.lit(True)
    left = k - (last["above"] - last["n"])
    kth = rows.where(place == last["bin"]).orderBy(F.desc(key)).select(key).limit(left).agg(F.min(key)).first()[0]
    return F.col(key) >= kth


def resample(
    docs: DataFrame, target: DataFrame, share: float, buckets: int = 20_000, evidence: int = 100, seed: int = 42
) -> DataFrame:
    """Draw ``share`` of ``docs`` (doc_id, text) by their likeness to the texts of ``target``.

    Returns for each row its doc_id, its importance (log weight), its key (importance plus Gumbel noise) and
    whether it is kept: the rows with the highest keys are. The importance is that of ``evidence`` n-grams
    like those of the text, so that long and short texts compete on equal terms. Null and empty texts have no
    n-grams; they weigh as little as the least likely n-gram. Rows that repeat draw the same noise and are
    kept or left together. With an empty ``target`` all texts weigh the same.
    """
    ratios = log_ratios(ngram_counts(target, buckets), ngram_counts(docs, buckets))
    weighed = docs.select("doc_id", importance(ratios, evidence).alias("importance"))
    drawn = weighed.withColumn("key", F.col("importance") + gumbel(seed, F.col("doc_id")))
    drawn = write_and_reload(drawn, run_dir(docs.sparkSession, "resample"))
    return drawn.withColumn("kept", highest(drawn, round(share * drawn.count())))
