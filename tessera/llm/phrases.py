"""Phrases whose words occur together more often than their parts would by chance.

Only the longest windows are counted: each word with the two that follow it, null past the end of its
piece of text. A ROLLUP over those counts then sums them to all shorter prefixes, and so gives the counts
of two-word phrases, words and whole languages without making rows for them from the text again.

Most windows of a text occur once. Two passes before find the hashes of pairs and of three words in a row
that can be frequent at all; other windows are cut short, so that few different ones are left to shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.arrays import joint_numbers, slices
from tessera.workspace import run_dir, write_and_reload

PIECE_END = r"[.,;:!?\x0A-\x0D]+"
BLANKS = r"[\x20\x09]+"
#: Counts as exact numbers of 18 digits: their products stay within Spark's 38 digits.
COUNT = "decimal(18,0)"
#: Bytes of text that are split at once, and bits of the largest bitmap of frequent phrases (128 MB).
AT_ONCE, MOST_BITS = 1 << 20, 1 << 30


class Words:
    """The words of some texts in order: word, language and piece of each as numbers."""

    def __init__(self, texts: pa.Array, langs: pa.Array):
        pieces = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), PIECE_END)
        text_of = pc.list_parent_indices(pieces).to_numpy()
        words = pc.split_pattern_regex(pc.list_flatten(pieces), BLANKS)
        flat, piece = pc.list_flatten(words), pc.list_parent_indices(words)
        real = pc.not_equal(flat, "")
        coded, langs = flat.filter(real).dictionary_encode(), pc.fill_null(langs, "und").dictionary_encode()
        self.words, self.langs = coded.dictionary, langs.dictionary
        self.word = coded.indices.to_numpy().astype(np.int64)
        self.piece = piece.filter(real).to_numpy()
        self.lang = langs.indices.to_numpy().astype(np.int64)[text_of[self.piece]]

    def pair_hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Where a word is followed by another in its piece, and a hash of language and both words there."""
        word, lang = (hash_array(x.to_numpy(zero_copy_only=False), categorize=False) for x in (self.words, self.langs))
        at = np.flatnonzero(self.piece[1:] == self.piece[:-1])
        return at, _mixed(word[self.word[at]], word[self.word[at + 1]] ^ lang[self.lang[at]])

    def triple_hashes(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same for three words in a row, where ``pairs`` rules out neither of their two pairs."""
        at, hashes = self.pair_hashes()
        possible = is_set(pairs, hashes)
        at, hashes = at[possible], hashes[possible].astype(np.uint64)
        both = np.flatnonzero(at[1:] == at[:-1] + 1)
        return at[both], _mixed(hashes[both], hashes[both + 1])


def _mixed(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A 40-bit hash of two 64-bit ones, in order."""
    mixed = (first * np.uint64(0x9E3779B97F4A7C15) + second) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed >> np.uint64(24)).astype(np.int64)


def is_set(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether ``bitmap`` has the bit of each hash."""
    bit = hashes % (len(bitmap) * 32)
    return (bitmap[bit >> 5] >> (bit & 31).astype(np.uint32)) & 1 == 1


def frequent_hashes(docs: DataFrame, min_count: int, pairs: np.ndarray | None = None) -> np.ndarray:
    """A bitmap by hash, set for all pairs of words that occur ``min_count`` times or more in a language;
    given that of ``pairs``, one for three words in a row.

    Phrases that share a hash are counted together, so a frequent one is never missed. The bitmap has about
    64 bits for each frequent phrase and at most ``MOST_BITS``; beyond that more rare phrases pass, which
    costs time but changes no result.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch["text"], AT_ONCE):
                words = Words(batch["text"][rows], batch["lang"][rows])
                _, hashes = words.pair_hashes() if pairs is None else words.triple_hashes(pairs)
                hashes, counts = np.unique(hashes, return_counts=True)
                yield pa.record_batch({"hash": hashes, "n": counts})

    counted = docs.select("text", "lang").mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
    frequent = write_and_reload(counted.where(F.col("n") >= min_count).select("hash"), run_dir(docs.sparkSession, "frequent-phrases"))
    bits = min(MOST_BITS, max(1 << 16, 1 << (64 * frequent.count()).bit_length()))
    bit = frequent.select(F.pmod("hash", F.lit(bits)).alias("bit"))
    packed = bit.groupBy(F.shiftright("bit", 5).alias("at")).agg(F.expr("bit_or(shiftleft(1L, int(bit & 31)))").alias("set"))
    packed = packed.toArrow()  # at most one row for each 32 bits
    bitmap = np.zeros(bits // 32, np.uint32)
    bitmap[packed["at"].to_numpy()] = packed["set"].to_numpy()
    return bitmap


def word_windows(docs: DataFrame, pairs: np.ndarray, triples: np.ndarray) -> DataFrame:
    """(lang, w1, w2, w3, count): each word of each text with the two words after it in the same piece.

    A window ends early where ``pairs`` or ``triples`` say that it is not frequent as a whole. Equal windows
    of neighbouring texts are counted before they leave the task.
    """

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch["text"], AT_ONCE):
                words = Words(batch["text"][rows], batch["lang"][rows])
                none, key, bound = len(words.words), words.lang, max(1, len(words.langs))
                columns = [words.word]
                for shift, bitmap, (at, hashes) in ((1, pairs, words.pair_hashes()), (2, triples, words.triple_hashes(pairs))):
                    at = at[is_set(bitmap, hashes)]
                    columns.append(np.full(len(words.word), none))
                    columns[-1][at] = words.word[at + shift]
                for column in columns:
                    key, bound = joint_numbers(key, bound, column, none + 1)
                _, first, counts = np.unique(key, return_index=True, return_counts=True)
                texts = [words.words.take(pa.array(x[first], mask=x[first] == none)) for x in columns]
                yield pa.record_batch([words.langs.take(pa.array(words.lang[first])), *texts, counts], ["lang", "w1", "w2", "w3", "count"])

    return docs.select("text", "lang").mapInArrow(windows, "lang string, w1 string, w2 string, w3 string, count long")


def phrase_counts(docs: DataFrame, min_count: int) -> DataFrame:
    """(lang, w1, w2, w3, words, count): occurrences of every phrase of up to 3 ``words`` with ``min_count``
    of them or more, and of all words of a language (``words`` = 0)."""
    pairs = frequent_hashes(docs, min_count)
    windows = word_windows(docs, pairs, frequent_hashes(docs, min_count, pairs))
    sums = windows.rollup("lang", "w1", "w2", "w3").agg(F.sum("count").alias("count"), F.grouping_id().alias("summed"))
    # grouping_id has a bit for each column that was summed over; a null word elsewhere is the end of a piece
    words = F.when(F.col("summed") == 0, 3).when(F.col("summed") == 1, 2).when(F.col("summed") == 3, 1).when(F.col("summed") == 7, 0)
    last = F.when(words == 3, F.col("w3")).when(words == 2, F.col("w2")).otherwise("")
    return (
        sums.withColumn("words", words)
        .where(words.isNotNull() & last.isNotNull() & ((words == 0) | (F.col("count") >= min_count)))
        .drop("summed")
    )


def _cut_score(together: Column, first: Column, rest: Column) -> Column:
    """floor(1,000,000 * together^2 / (first * rest)), without rounding on the way."""
    above = F.lit(1_000_000).cast("decimal(7,0)") * (together.cast(COUNT) * together.cast(COUNT)).cast("decimal(31,0)")
    below = first.cast(COUNT) * rest.cast(COUNT)
    return F.call_function("div", above, below)


def collocations(docs: DataFrame, min_count: int = 10, covered_percent: int = 50, k: int = 2000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``k`` best phrases of 2 or 3 words of each language.

    ``docs`` has text and lang; null texts are empty, and a null lang counts as ``und``. A phrase that occurs
    ``a`` times is cut after the word where its first part (``l`` times) and the rest (``r`` times) are least
    bound to each other; that cut gives its score. Two-word phrases are left out if one longer phrase holds
    them in ``covered_percent`` of their occurrences or more. ``n`` is the number of words of the language.
    Exact for phrases with up to 10^15 occurrences.
    """
    counts = phrase_counts(docs, min_count)
    counts = write_and_reload(counts, run_dir(docs.sparkSession, "phrase-counts"))

    def part(words: int, name: str, *columns: str) -> DataFrame:
        """Counts of phrases of ``words`` words under the column names that a join needs."""
        named = [F.col(f"w{i + 1}").alias(column) for i, column in enumerate(columns)]
        return counts.where(F.col("words") == words).select("lang", *named, F.col("count").alias(name))

    triples = part(3, "a", "w1", "w2", "w3")
    pairs = part(2, "a", "w1", "w2")
    halves = [triples.select("lang", F.col(x).alias("w1"), F.col(y).alias("w2"), "a") for x, y in (("w1", "w2"), ("w2", "w3"))]
    longer = halves[0].union(halves[1]).groupBy("lang", "w1", "w2").agg(F.max("a").alias("longer"))
    pairs = pairs.join(longer, ["lang", "w1", "w2"], "left")
    pairs = pairs.where(F.coalesce(100 * F.col("longer") < covered_percent * F.col("a"), F.lit(True)))
    pairs = pairs.join(part(1, "l", "w1"), ["lang", "w1"]).join(part(1, "r", "w2"), ["lang", "w2"])
    pairs = pairs.withColumns({"score": _cut_score(F.col("a"), F.col("l"), F.col("r")), "w3": F.lit(None).cast("string")})

    triples = triples.join(part(2, "l2", "w1", "w2"), ["lang", "w1", "w2"]).join(part(2, "r1", "w2", "w3"), ["lang", "w2", "w3"])
    triples = triples.join(part(1, "l1", "w1"), ["lang", "w1"]).join(part(1, "r2", "w3"), ["lang", "w3"])
    cuts = [
        F.struct(_cut_score(F.col("a"), F.col(f"l{i}"), F.col(f"r{i}")).alias("score"), F.lit(i), F.col(f"l{i}").alias("l"), F.col(f"r{i}").alias("r"))
        for i in (1, 2)
    ]
    triples = triples.withColumn("cut", F.least(*cuts)).select("lang", "w1", "w2", "w3", "a", "cut.l", "cut.r", "cut.score")

    phrases = pairs.drop("longer").unionByName(triples).withColumn("phrase", F.concat_ws(" ", "w1", "w2", "w3"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = phrases.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.join(part(0, "n"), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
