"""Fuzzy line de-duplication over a whole corpus.

Lines are normalised (lower case, everything but letters and digits is one space). Lines that are equal then
are one class. Each class gets a SimHash made of five blocks. A word votes on the bits of one block only, which
its hash chooses, so a changed word touches two blocks at most and leaves the other three exactly as they were.
Classes that share enough blocks are linked if their edit similarity is high enough. Of each connected group
the first occurrence stays.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.groups import group_alike, shared_keys
from tessera.llm.simhash import HASH_SEED
from tessera.workspace import run_dir, write_and_reload

BLOCKS = 5
#: Bits that a fingerprint keeps of each block in one 64-bit integer; it has two such integers.
WIDTH = 12
#: Bits of one counter of votes; three counters lie side by side in an integer.
COUNTER = 20
#: Lines of fewer words must share three blocks, longer ones two; lines between the two numbers do both.
SHORT_BELOW, LONG_FROM = 16, 12
#: Most bits, of 120, in which lines are compared as texts. A fifth of the words changed makes about 24 differ.
MAX_BITS = 32
#: Bytes of text whose lines are fingerprinted at once, about.
MOST_BYTES = 2_000_000
#: The constants of XXH64.
PRIMES = np.array(
    [0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5], np.uint64
)
#: Normalises ASCII bytes; line feeds and the bytes of other letters stay.
ASCII_NORMAL = bytes(i if i >= 128 or i == 10 or chr(i).isalnum() else 32 for i in range(256)).lower()
#: Letters of scripts that put no spaces between words.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}]"


def normalised(text: Column) -> Column:
    """``text`` with its line feeds kept and each line normalised, but for spaces at its ends."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n]+", " ")


def spaced(text: Column) -> Column:
    """``text`` with each two letters in a row as a word, in scripts without spaces; null if it has no letters like these."""
    pairs = F.regexp_replace(text, f"({UNSPACED})(?=({UNSPACED}))", "$1$2 ")
    return F.when((F.octet_length(text) > F.length(text)) & text.rlike(r"[\x{E00}-\x{10FFFF}]"), pairs)


def _turned(x: np.ndarray, bits: int) -> np.ndarray:
    return x << np.uint64(bits) | x >> np.uint64(64 - bits)


def _mixed(x: np.ndarray) -> np.ndarray:
    """The last step of XXH64, which lets each bit depend on all."""
    x = (x ^ x >> np.uint64(33)) * PRIMES[1]
    x = (x ^ x >> np.uint64(29)) * PRIMES[2]
    return x ^ x >> np.uint64(32)


def word_hashes(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """XXH64 of the words of ``text`` between ``starts`` and ``ends``, all at once but for words of 32 bytes or more."""
    from xxhash import xxh64_intdigest

    p1, p2, p3, p4, p5 = PRIMES
    eights = np.ndarray(len(text), "<u8", text + bytes(8), strides=(1,))  # the eight bytes from each place on
    at, left = starts.copy(), ends - starts
    hashes = left.astype(np.uint64) + p5 + np.uint64(HASH_SEED)
    long = np.flatnonzero(left >= 32)
    left[long] = 0
    while len(some := np.flatnonzero(left >= 8)):
        part = _turned(eights[at[some]] * p2, 31) * p1
        hashes[some] = _turned(hashes[some] ^ part, 27) * p1 + p4
        at[some] += 8
        left[some] -= 8
    some = np.flatnonzero(left >= 4)
    hashes[some] = _turned(hashes[some] ^ (eights[at[some]] & np.uint64(0xFFFFFFFF)) * p1, 23) * p2 + p3
    at[some] += 4
    left[some] -= 4
    while len(some := np.flatnonzero(left > 0)):
        hashes[some] = _turned(hashes[some] ^ (eights[at[some]] & np.uint64(255)) * p5, 11) * p1
        at[some] += 1
        left[some] -= 1
    hashes = _mixed(hashes)
    hashes[long] = [xxh64_intdigest(text[starts[i] : ends[i]], HASH_SEED) for i in long]
    return hashes


def words_by_line(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Line number, start and end of each word of normalised ``text``."""
    data = np.frombuffer(text, np.uint8)
    edges = np.flatnonzero(np.diff(data > 32, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    before = np.searchsorted(starts, np.flatnonzero(data == 10))
    counts = np.diff(before, prepend=0, append=len(starts))
    return np.repeat(np.arange(len(counts)), counts), starts, ends


def simhashes(lines: np.ndarray, hashes: np.ndarray, n_lines: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``votes``, ``high`` and ``low`` of each line, from the line number (ascending) and hash of each word.

    ``votes`` holds the number of different words of each block (4095 at most), ``high`` and ``low`` 12 bits of
    each block. A bit is cleared if more than half of the block's words have it. A repeated word votes once, or it
    would outvote all others of its block and make unlike lines meet. One sum counts the votes on three bits.
    """
    votes, high, low = np.zeros((3, n_lines), np.int64)
    most, byte, counter = (1 << WIDTH) - 1, np.uint64(255), np.uint64((1 << COUNTER) - 1)
    for first in range(0, n_lines, 1 << 22):
        a, b = np.searchsorted(lines, (first, first + (1 << 22)))
        # From the top: 22 bits of line number, 3 of block, 15 that only tell words apart, 24 that vote.
        words = (lines[a:b] - first).astype(np.uint64) << np.uint64(42)
        words |= (hashes[a:b].view(np.int64) % BLOCKS).astype(np.uint64) << np.uint64(39)
        words |= (hashes[a:b] >> np.uint64(48) & np.uint64((1 << 15) - 1)) << np.uint64(24)
        for k in range(3):
            words |= (hashes[a:b] >> np.uint64(COUNTER * k) & byte) << np.uint64(8 * k)
        words.sort()
        words = words[np.diff(words, prepend=~words[:1]) != 0]
        groups = (words >> np.uint64(39)).astype(np.int64)
        starts = np.flatnonzero(np.diff(groups, prepend=-1))
        n, bits = np.diff(starts, append=len(groups)), np.zeros(len(starts), np.int64)
        for i in range(8):
            ones = sum((words >> np.uint64(8 * k + i) & np.uint64(1)) << np.uint64(COUNTER * k) for k in range(3))
            sums = np.add.reduceat(ones, starts) if len(starts) else ones
            for k in range(3):
                few = (sums >> np.uint64(COUNTER * k) & counter).astype(np.int64) <= n // 2
                bits |= few.astype(np.int64) << 8 * k + 7 - i
        line, block = first + (groups[starts] >> 3), groups[starts] & 7
        for column, part in ((votes, np.minimum(n, most)), (high, bits >> WIDTH), (low, bits & most)):
            np.add.at(column, line, part << WIDTH * block)
    return votes, high, low


def fingerprinted(docs: DataFrame) -> DataFrame:
    """(row, at, class, size, votes, high, low) of the lines with a letter or digit in ``docs`` (row, text).

    ``class`` is a hash of the normalised line and ``size`` its length; the rest is its SimHash (see ``simhashes``).
    Texts in ASCII, which need no tables of letters, are normalised here as bytes.
    """

    def prints(rows: list[int], texts: list[bytes], pairs: list[bytes | None]) -> pa.RecordBatch:
        text = b"\n".join(texts).translate(ASCII_NORMAL)
        lines, starts, ends = words_by_line(text)
        hashes = word_hashes(text, starts, ends)
        firsts = np.flatnonzero(np.diff(lines, prepend=-1))
        found, n_words = lines[firsts], np.diff(firsts, append=len(lines))
        place = np.arange(len(lines)) - np.repeat(firsts, n_words)
        letters = np.cumsum(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)  # bytes that start a letter
        letters = letters[ends - 1] - letters[starts] + 1
        classes, sizes = _mixed(hashes + place.astype(np.uint64) * PRIMES[3]), letters
        if len(firsts):
            classes, sizes = np.add.reduceat(classes, firsts), np.add.reduceat(letters, firsts) + n_words - 1
        counts = np.array([x.count(b"\n") + 1 for x in texts])
        if any(x is not None for x in pairs):
            text = b"\n".join(x if y is None else y for x, y in zip(texts, pairs)).translate(ASCII_NORMAL)
            lines, starts, ends = words_by_line(text)
            hashes = word_hashes(text, starts, ends)
        columns = [x[found] for x in simhashes(lines, hashes, int(counts.sum()))]
        row = np.repeat(np.array(rows, np.int64), counts)[found]
        at = (np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts))[found].astype(np.int32)
        columns = [row, at, classes.view(np.int64), sizes.astype(np.int32), *columns]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["row", "at", "class", "size", "votes", "high", "low"])

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for doc in zip(*(column.to_pylist() for column in batch.columns)):
                waiting.append(doc)
                size += len(doc[1])
                if size > MOST_BYTES:
                    yield prints(*zip(*waiting))
                    waiting, size = [], 0
        if waiting:
            yield prints(*zip(*waiting))

    text = F.when(F.octet_length("text") == F.length("text"), F.col("text")).otherwise(normalised(F.col("text")))
    texts = docs.where("text is not null").select("row", text.alias("text"))
    texts = texts.select("row", F.col("text").cast("binary"), spaced(F.col("text")).cast("binary").alias("pairs"))
    return texts.mapInArrow(compute, "row long, at int, class long, size int, votes long, high long, low long")


def block_keys(classes: DataFrame, min_words: int) -> DataFrame:
    """(key, node) of fingerprinted lines: their blocks by threes, by twos, or both; none below ``min_words`` words.

    Keys of fewer than three words (two in lines of fewer than eight) are left out, since they would bring
    together all lines that have the same common words.
    """
    most = (1 << WIDTH) - 1

    def words(votes: Column) -> Column:
        each = [F.shiftrightunsigned(votes, WIDTH * block).bitwiseAND(F.lit(most).cast("long")) for block in range(BLOCKS)]
        return sum(each[1:], each[0])

    choices = [
        F.struct(F.lit(shared).alias("shared"), F.lit(10 * shared + i).alias("id"), F.lit(sum(most << WIDTH * block for block in blocks)).cast("long").alias("mask"))
        for shared in (3, 2)
        for i, blocks in enumerate(combinations(range(BLOCKS), shared))
    ]
    lines = classes.select("class", "votes", "high", "low", words(F.col("votes")).alias("n")).where(F.col("n") >= min_words)
    lines = lines.select("*", F.inline(F.array(*choices)))
    applies = F.when(F.col("shared") == 3, F.col("n") < SHORT_BELOW).otherwise(F.col("n") >= LONG_FROM)
    votes, high, low = (F.col(c).bitwiseAND(F.col("mask")) for c in ("votes", "high", "low"))
    enough = words(votes) >= F.when(F.col("n") < 8, 2).otherwise(3)
    return lines.where(applies & enough).select(F.xxhash64(high, low, "id").alias("key"), F.col("class").alias("node"))


def edit_distance(a: Sequence, b: Sequence) -> int:
    """Insertions, deletions and replacements that make ``a`` into ``b``; each step handles a whole column as bits."""
    if not a or not b:
        return len(a) + len(b)
    places: dict = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    distance, end = len(a), len(a) - 1
    every = (1 << len(a)) - 1
    up, down = every, 0  # where the distance grows or shrinks from one row to the next
    for x in b:
        same = places.get(x, 0)
        level = (((same & up) + up) ^ up) | same
        right, left = down | (every & ~(level | up)), up & level
        distance += (right >> end & 1) - (left >> end & 1)
        right, same = right << 1 | 1, same | down
        up = (left << 1 | ~(same | right)) & every
        down = right & same & every
    return distance


def within_edits(a: str, b: str, most: int) -> bool:
    """Whether the edit distance of two normalised lines is at most ``most``.

    The words that both start and end with are cut off first, which does not change the distance. A changed word
    costs no more edits than it has letters, and a space, so a few changed words settle most near copies.
    """
    if abs(len(a) - len(b)) > most:
        return False
    x, y = a.split(" "), b.split(" ")
    for _ in range(2):  # the second time from the end
        same = next((i for i, (v, w) in enumerate(zip(x, y)) if v != w), min(len(x), len(y)))
        x, y = x[same:][::-1], y[same:][::-1]
    changed = edit_distance(x, y)
    if sum(sorted(map(len, x + y), reverse=True)[:changed]) + changed <= most:
        return True
    return edit_distance("".join(f"{word} " for word in x), "".join(f"{word} " for word in y)) <= most


def edit_similar(pairs: DataFrame, a: str, b: str, similarity: float) -> DataFrame:
    """The rows of ``pairs``, without their lines ``a`` and ``b``, whose edit distance is at most (1 - similarity) of the longer."""

    @F.pandas_udf("boolean")
    def close(a_lines: pd.Series, b_lines: pd.Series) -> pd.Series:
        most = (int(max(len(x), len(y)) * (1 - similarity) + 1e-9) for x, y in zip(a_lines, b_lines))
        return pd.Series([within_edits(*pair) for pair in zip(a_lines, b_lines, most)], dtype=bool)

    return pairs.where(close(a, b)).drop(a, b)


def dedup_lines(docs: DataFrame, min_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``docs`` without the lines that repeat an earlier one, and removed_lines with their number.

    A line repeats another if both are equal when normalised, or if they are connected by links of edit
    similarity ``similarity`` or more between normalised lines that share a key. Of each group the occurrence
    in the earliest row of ``docs`` stays. Lines of fewer than ``min_words`` words (in scripts without spaces,
    of about as many letters) only repeat lines equal to them. Lines without letters and digits stay. Lines end at
    line feeds, and the lines that remain keep their text and order. Null texts stay null; all rows and
    columns stay, also rows that repeat (all but one of them lose their lines). A column removed_lines is
    replaced.

    The rows are stored with their numbers before anything else, so that later steps and repeated tasks see
    the same ones.
    """
    columns = [c for c in docs.columns if c != "removed_lines"]
    folder = run_dir(docs.sparkSession, "lines")
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*columns).alias("doc"))
    numbered = write_and_reload(numbered, f"{folder}/numbered")
    lines = write_and_reload(fingerprinted(numbered.select("row", F.col("doc.text").alias("text"))), f"{folder}/lines")

    prints = [F.min(c).alias(c) for c in ("size", "votes", "high", "low")]
    classes = lines.groupBy("class").agg(F.min(F.struct("row", "at")).alias("first"), F.count(F.lit(1)).alias("n"), *prints)
    classes = write_and_reload(classes, f"{folder}/classes")
    values = classes.select(F.col("class").alias("node"), "first", F.struct("size", "high", "low").alias("value"))
    members = write_and_reload(shared_keys(block_keys(classes, min_words)).join(values, "node"), f"{folder}/members")
    firsts = members.groupBy(F.col("node").alias("class")).agg(F.min("first").alias("first")).select("class", "first.*")
    # Only the lines that are compared are normalised again.
    split = numbered.select("row", F.posexplode(F.split("doc.text", "\n")).alias("at", "line"))
    texts = split.join(firsts, ["row", "at"]).select("class", F.trim(normalised(F.col("line"))).alias("line"))
    texts = write_and_reload(texts, f"{folder}/texts")

    def similar_texts(pairs: DataFrame) -> DataFrame:
        both = pairs.join(texts.toDF("a", "a_line"), "a").join(texts.toDF("b", "b_line"), "b")
        return edit_similar(both, "a_line", "b_line", similarity).select(*pairs.columns)

    def may_be_similar(a: Column, b: Column) -> Column:
        bits = [F.bit_count(a[c].bitwiseXOR(b[c])) for c in ("high", "low")]
        sizes = F.abs(a["size"] - b["size"]) <= F.greatest(a["size"], b["size"]) * (1 - similarity) + 1e-9
        return sizes & (bits[0] + bits[1] <= MAX_BITS)

    groups = group_alike(members, may_be_similar, similar_texts)
    groups = groups.toDF("class", "component")
    repeated = classes.join(groups, "class", "left").where("n > 1 or component is not null")
    repeated = repeated.withColumn("component", F.coalesce("component", "class"))
    stays = repeated.groupBy("component").agg(F.min("first").alias("stays"))
    repeated = write_and_reload(repeated.join(stays, "component").select("class", "stays"), f"{folder}/repeated")
    removed = lines.join(repeated, "class").where(F.struct("row", "at") != F.col("stays"))
    removed = removed.groupBy("row").agg(F.collect_list("at").alias("removed"))

    def kept(all_lines: Column) -> Column:
        places = F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), F.col("removed"))
        return F.array_join(F.transform(places, lambda i: F.get(all_lines, i)), "\n")

    # An array of one array of lines: its element is split once, not again for each line.
    left = F.get(F.transform(F.array(F.split("doc.text", "\n")), kept), F.lit(0))
    text = F.when(F.col("removed").isNull(), F.col("doc.text")).otherwise(left)
    return numbered.join(removed, "row", "left").select(
        *[text.alias(c) if c == "text" else F.col("doc").getField(c).alias(c) for c in columns],
        F.coalesce(F.size("removed"), F.lit(0)).alias("removed_lines"),
    )
