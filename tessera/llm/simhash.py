"""SimHash near-duplicates: fingerprints of word shingles, found through Golay-code keys.

A fingerprint is 64 bits wide. Two fingerprints that differ in at most ``d`` bits are found like this:

* The 64 bits are cut into ``d + 2`` blocks. At least two of them are equal in both fingerprints.
* The remaining bits are cut into two words of at most 23 bits. At least one word differs in at most
  ``d // 2`` bits, that is, two at most for ``d`` up to 5.
* The binary Golay code gives each 23-bit word exactly one codeword within three bits. A word is filed
  under the codewords of itself and of its 23 one-bit neighbours (one to six of them). Two words that
  differ in two bits have a common neighbour, so they share a codeword.

A key is two equal blocks plus one codeword: about 33 bits, so few unlike fingerprints meet. Fingerprints
that share a key are compared bit by bit.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.groups import group_alike, shared_keys
from tessera.workspace import run_dir, write_and_reload

BITS = 64
WORD_BITS = 23
#: Generator polynomial of the binary Golay code: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GOLAY_POLYNOMIAL = 0b101011100011
HASH_SEED = 42


def _remainders(words: np.ndarray) -> np.ndarray:
    """Remainder of each 23-bit word divided by the generator polynomial."""
    left = words.copy()
    for shift in range(WORD_BITS - 12, -1, -1):
        left = np.where(left >> (shift + 11) & 1 == 1, left ^ (GOLAY_POLYNOMIAL << shift), left)
    return left


@functools.lru_cache(maxsize=1)
def _errors() -> np.ndarray:
    """By remainder, the only pattern of at most three wrong bits that leaves it."""
    patterns = [sum(1 << bit for bit in bits) for n in range(4) for bits in combinations(range(WORD_BITS), n)]
    patterns = np.array(patterns, np.int64)
    errors = np.zeros(1 << 11, np.int64)
    errors[_remainders(patterns)] = patterns
    return errors


def codewords_near(words: np.ndarray) -> np.ndarray:
    """12-bit indices of the codewords of each word and of its one-bit neighbours; -1 in place of repeats."""
    flips = np.array([0, *(1 << bit for bit in range(WORD_BITS))], np.int64)
    near = words[:, None] ^ flips
    indices = np.sort((near ^ _errors()[_remainders(near)]) >> 11, axis=1)
    indices[:, 1:][indices[:, 1:] == indices[:, :-1]] = -1
    return indices


def fingerprint_keys(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``prints`` (unsigned 64-bit) and keys; fingerprints up to ``max_bits`` apart share a key."""
    edges = np.linspace(0, BITS, max_bits + 3).astype(int)
    blocks = [(int(a), int(b - a)) for a, b in zip(edges, edges[1:])]
    positions, keys = [], []
    for n, (low, high) in enumerate(combinations(blocks, 2)):
        rest, equal = prints, np.zeros(len(prints), np.uint64)
        for start, width in (high, low):  # the higher block first, so that the lower one has not moved
            equal = equal << np.uint64(width) | rest >> np.uint64(start) & np.uint64((1 << width) - 1)
            above = rest >> np.uint64(start + width) if start + width < BITS else np.zeros_like(rest)
            rest = rest & np.uint64((1 << start) - 1) | above << np.uint64(start)
        left = BITS - low[1] - high[1]
        half = (left + 1) // 2
        for side, word in enumerate((rest & np.uint64((1 << half) - 1), rest >> np.uint64(half))):
            near = codewords_near(word.astype(np.int64))
            rows, columns = np.nonzero(near >= 0)
            tag = (n * 2 + side) << 12
            keys.append(equal[rows].astype(np.int64) << 20 | (tag | near[rows, columns]))
            positions.append(rows)
    return np.concatenate(positions), np.concatenate(keys)


def simhash(text: bytes | None, shingle_words: int) -> int:
    """Unsigned 64-bit fingerprint of UTF-8 text; zero without words.

    A bit is 1 if more than half of the shingles' hashes have it. A-Z count as a-z, and only ASCII white
    space parts words. Fewer words than a shingle has: the whole sequence is the only shingle.
    """
    from xxhash import xxh64_intdigest

    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    n = max(1, len(words) - shingle_words + 1)
    starts = np.concatenate(([0], ends[: n - 1] + 1)).tolist()
    stops = ends[-n:].tolist()
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(starts, stops)), np.uint64, n)
    ones = np.zeros(BITS, np.int64)
    for part in range(0, n, 65536):  # bounds the memory that a very long text takes
        bits = np.unpackbits(hashes[part : part + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_column: str = "doc_id") -> DataFrame:
    """(id, print): the SimHash of each row's whole ``text`` as a signed 64-bit integer."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([simhash(text.as_py(), shingle_words) for text in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["id", "print"])

    kind = docs.schema[id_column].dataType.simpleString()
    narrow = docs.select(F.col(id_column).alias("id"), F.col("text").cast("binary").alias("text"))
    return narrow.mapInArrow(compute, f"id {kind}, print long")


def linked_prints(prints: DataFrame, max_bits: int) -> DataFrame:
    """(node, component) of distinct fingerprints (print) that another one is within ``max_bits`` bits of."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            for part in range(0, len(nodes), 2000):
                some = nodes[part : part + 2000]
                rows, keys = fingerprint_keys(some.view(np.uint64), max_bits)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(some[rows])], ["key", "node"])

    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    prints = prints.repartition(tasks)  # a fingerprint is small, but its keys are many
    members = shared_keys(prints.mapInArrow(keyed, "key long, node long"))
    return group_alike(
        members.withColumn("value", F.col("node")), lambda a, b: F.bit_count(a.bitwiseXOR(b)) <= max_bits
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_column: str = "doc_id"
) -> DataFrame:
    """Each row's fingerprint (16 hex digits) and group: the smallest id that links of at most ``max_bits`` reach.

    Returns (id column, fingerprint, component_id), a row for each row of ``docs``. Exact copies have one
    fingerprint and are compared once, however many they are. Null and empty texts and texts without words
    have fingerprint zero and are linked like any other. Rows with a null id are kept; their group is the
    smallest id that is not null, or null. ``max_bits`` is at most 5.
    """
    if not 0 <= max_bits <= 5:
        raise ValueError("the Golay keys find fingerprints that differ in at most 5 bits")
    folder = run_dir(docs.sparkSession, "simhash")
    prints = write_and_reload(fingerprints(docs, shingle_words, id_column), f"{folder}/prints")
    classes = prints.groupBy("print").agg(F.min("id").alias("low"))
    links = linked_prints(classes.select("print"), max_bits).toDF("print", "component")
    classes = classes.join(links, "print", "left").withColumn("component", F.coalesce("component", "print"))
    classes = write_and_reload(classes, f"{folder}/classes")
    lowest = classes.groupBy("component").agg(F.min("low").alias("component_id"))
    groups = classes.join(lowest, "component").select("print", "component_id")
    return prints.join(groups, "print").select(
        F.col("id").alias(id_column),
        F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
        "component_id",
    )
