"""Packing token sequences as vector bins: limits on tokens, segments and loss-bearing tokens at once.

Full-length pieces of long texts are sequences of their own. The shorter pieces wait in a pool, from which
sequences are filled one at a time: the next piece is the one whose needs (tokens, a segment, loss-bearing
tokens) point most in the direction of the room that is left, measured by their dot product. When no piece
fits any more, one is cut to fill the sequence. A sequence that stays short is cut back to a power of two.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tokens import word_ids

ID_BYTES = 4
END_OF_TEXT = b"\0" * ID_BYTES
POOL = 128


@dataclass(frozen=True)
class Limits:
    """Most tokens, segments and loss-bearing tokens of one sequence."""

    tokens: int = 1024
    segments: int = 128
    loss_tokens: int = 1024

    def __post_init__(self) -> None:
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("every limit must be at least 1")


@dataclass(frozen=True)
class Piece:
    """Ids ``start`` to ``start + length`` of a text whose first ``prompt`` ids bear no loss."""

    text: tuple  # (id, all ids as bytes, number of ids)
    start: int
    length: int
    prompt: int

    @property
    def loss(self) -> int:
        return max(0, self.start + self.length - max(self.start, self.prompt))

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return (
            Piece(self.text, self.start, length, self.prompt),
            Piece(self.text, self.start + length, self.length - length, self.prompt),
        )

    def fitting(self, tokens: int, loss: int) -> int:
        """How many of the first ids fit into this room."""
        free = max(0, self.prompt - self.start)
        return min(self.length, tokens, free + loss)


def fill(pool: list[Piece], limits: Limits) -> list[Piece]:
    """Take one sequence's pieces out of ``pool``."""
    needs = np.array([(p.length, 1, p.loss) for p in pool], float)
    whole = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
    room, waiting, taken = whole.copy(), np.ones(len(pool), bool), []
    while room[0] and room[1] and waiting.any():
        fits = waiting & (needs <= room).all(axis=1)
        if not fits.any():
            break
        best = int(np.where(fits, (needs / whole) @ (room / whole), -1).argmax())
        waiting[best] = False
        room -= needs[best]
        taken.append(pool[best])
    rest = [pool[i] for i in np.nonzero(waiting)[0]]
    if room[0] and room[1] and rest:
        sizes = [p.fitting(int(room[0]), int(room[2])) for p in rest]
        if size := max(sizes):
            head, tail = rest.pop(sizes.index(size)).cut(size)
            taken.append(head)
            rest.append(tail)
            room[0] -= size
    spare = (used := limits.tokens - int(room[0])) - (1 << used.bit_length() - 1) if room[0] else 0
    while spare:  # back to a power of two, which needs no padding
        last = taken.pop()
        if last.length > spare:
            head, last = last.cut(last.length - spare)
            taken.append(head)
        rest.append(last)
        spare -= last.length
    pool[:] = rest
    return taken


def sequences(texts: Iterator[tuple], limits: Limits) -> Iterator[list[Piece]]:
    """The pieces of each sequence; ``texts`` gives (id, ids as bytes, ids without loss)."""
    pool: list[Piece] = []
    longest = min(limits.tokens, limits.loss_tokens)
    for key, ids, prompt in texts:
        count = len(ids) // ID_BYTES
        rest = Piece((key, ids, count), 0, count, prompt)
        while rest.length >= limits.tokens and longest == limits.tokens:
            head, rest = rest.cut(limits.tokens)
            yield [head]
        while rest.length > longest:
            head, rest = rest.cut(longest)
            pool.append(head)
        if rest.length:
            pool.append(rest)
        while len(pool) > POOL:
            yield fill(pool, limits)
    while pool:
        yield fill(pool, limits)


def pack(docs: DataFrame, limits: Limits = Limits(), tokenizer_dir: str | None = None) -> DataFrame:
    """Pack every row's whole ``text``, and an id 0 after it, into sequences within ``limits``.

    Returns a row for each piece: doc_id, start (ids of its text before it), length, ids_crc32 (of its ids as
    little-endian 32-bit integers), doc_tokens (all ids of its text), loss_tokens, sequence_id and offset
    (its place in the sequence, without gaps). Null and empty texts consist of the id 0. If ``docs`` has an
    integer column prompt_chars, the ids of that many first characters bear no loss; otherwise all do. Rows
    that repeat are packed each time. Other columns are ignored.

    Each input partition is packed where it lies, without a shuffle; only its last sequences can be short.
    """
    prompt = F.col("prompt_chars") if "prompt_chars" in docs.columns else F.lit(0)
    rows = docs.select("doc_id", "text", F.coalesce(prompt.cast("int"), F.lit(0)).alias("prompt"))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encode = word_ids(tokenizer_dir).encode
        for batch in batches:
            for key, text, prompt in zip(*batch.columns):
                text, prompt = text.as_py() or "", prompt.as_py()
                yield key, encode(text) + END_OF_TEXT, len(encode(text[:prompt])) // ID_BYTES if prompt > 0 else 0

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 33
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "loss_tokens", "sequence_id", "offset"]
        keys: list = []
        rows: list[tuple] = []

        def table() -> pa.RecordBatch:
            values = np.array(rows, np.int64).reshape(-1, 7).T
            columns = [pa.array([k.as_py() for k in keys], id_type), *map(pa.array, values)]
            return pa.RecordBatch.from_arrays(columns, names)

        id_type = None
        for number, pieces in enumerate(sequences(encoded(batches), limits)):
            offset = 0
            for p in pieces:
                key, ids, count = p.text
                id_type = key.type
                crc = zlib.crc32(memoryview(ids)[p.start * ID_BYTES : (p.start + p.length) * ID_BYTES])
                keys.append(key)
                rows.append((p.start, p.length, crc, count, p.loss, first + number, offset))
                offset += p.length
            if len(rows) >= 10_000:
                yield table()
                keys.clear()
                rows.clear()
        if rows:
            yield table()

    return rows.mapInArrow(
        packed,
        f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, loss_tokens long, "
        "sequence_id long, offset long",
    )
