"""Ranked lexical search: Block-Max MaxScore over an inverted index kept in segments.

``index_documents`` turns the documents of each task into segments. A segment has one row for each term,
with the documents that hold it packed into blocks, and for each block the highest count of the term and
the length of its shortest document. From these two follows a ceiling for every score in the block, which
stays right however many documents are added later.

``search`` sends each query's lists to the segments. There the lists whose highest ceilings together cannot
reach the k-th best score so far are not essential: documents that only they hold are never looked at.
Documents met in the essential lists are given up as soon as the ceilings of their blocks in the other
lists cannot lift them to the k-th score, before those blocks are unpacked. The best documents of all
segments are ranked at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Characters that part terms: all of ASCII but digits and letters.
SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Documents in a block, blocks in a segment, and blocks that a search scores at once.
BLOCK, BLOCKS, AT_ONCE = 256, 256, 16

INDEX_SCHEMA = (
    "segment long, term string, documents long, blocks binary, sizes array<int>, most array<int>, shortest array<long>, "
    "offsets binary, counts binary, doc_ids array<long>, lengths array<long>"
)


def terms_of(text: Column) -> Column:
    """The terms of a text in order, with repeats; A-Z lower-cased, other letters as they are."""
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(f"[^{SEPARATORS}]+"), F.lit(0))


def _term_counts(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct terms, and for each pair of term and text: term number, text number, occurrences."""
    words = pc.split_pattern_regex(pc.ascii_lower(texts), f"[{SEPARATORS}]+")
    terms, rows = pc.list_flatten(words), pc.list_parent_indices(words)
    real = pc.not_equal(terms, "")
    coded = terms.filter(real).dictionary_encode()
    pairs = coded.indices.to_numpy().astype(np.int64) * len(texts) + rows.filter(real).to_numpy()
    pairs, counts = np.unique(pairs, return_counts=True)
    return coded.dictionary, pairs // max(1, len(texts)), pairs % max(1, len(texts)), counts


def _lists(values: np.ndarray, ends: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(values, kind))


def _blobs(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    ends = np.append(0, ends).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(values.tobytes())])


def _segment(number: int, parts: list[tuple]) -> pa.Table:
    """The rows of one segment: a row for each term, and one with the ids and lengths of its documents."""
    doc_ids, lengths = (np.concatenate([part[i] for part in parts]) for i in (0, 1))
    coded = pa.chunked_array([part[2] for part in parts]).combine_chunks().dictionary_encode()
    codes, shifts = coded.indices.to_numpy(), np.cumsum([0] + [len(part[2]) for part in parts])
    firsts = np.cumsum([0] + [len(part[0]) for part in parts])
    term = np.concatenate([codes[part[3] + shift] for part, shift in zip(parts, shifts)]).astype(np.int64)
    doc = np.concatenate([part[4] + first for part, first in zip(parts, firsts)])
    count = np.concatenate([part[5] for part in parts])
    order = np.argsort(term * len(doc_ids) + doc)
    term, doc, count = term[order], doc[order], count[order]

    block = term * BLOCKS + doc // BLOCK
    starts = np.flatnonzero(np.append(True, block[1:] != block[:-1]))
    sizes = np.diff(np.append(starts, len(block)))
    n_terms = len(coded.dictionary)
    block_ends, posting_ends = (np.cumsum(np.bincount(x, minlength=n_terms)) for x in (term[starts], term))
    most = np.maximum.reduceat(count, starts)
    highest = np.zeros(n_terms, np.int64)
    np.maximum.at(highest, term[starts], most)
    width = np.where(highest < 1 << 8, 1, np.where(highest < 1 << 16, 2, 4))  # bytes for each count of a list
    packed = count.astype("<u4").view(np.uint8).reshape(-1, 4)[np.arange(4) < width[term][:, None]]

    none = pa.nulls(n_terms, pa.list_(pa.int64()))
    columns = [
        pa.array(np.full(n_terms, number)), coded.dictionary, pa.array(np.diff(np.append(0, posting_ends))),
        _blobs((block[starts] % BLOCKS).astype(np.uint8), block_ends), _lists(sizes, block_ends, pa.int32()),
        _lists(most, block_ends, pa.int32()), _lists(np.minimum.reduceat(lengths[doc], starts), block_ends, pa.int64()),
        _blobs((doc % BLOCK).astype(np.uint8), posting_ends),
        _blobs(packed, np.cumsum(np.bincount(term, minlength=n_terms) * width)), none, none,
    ]
    names = [field.split()[0] for field in INDEX_SCHEMA.split(", ")]
    lists = pa.table(dict(zip(names, columns)))
    documents = {"segment": [number], "doc_ids": [doc_ids], "lengths": [lengths]}
    documents = pa.table({f.name: pa.array(documents.get(f.name, [None]), f.type) for f in lists.schema})
    return pa.concat_tables([documents, lists])


def index_documents(docs: DataFrame, segment_pairs: int = 2_000_000) -> DataFrame:
    """An inverted index of ``docs`` (doc_id, text), to be stored before it is searched.

    A segment ends at 65,536 documents or at about ``segment_pairs`` pairs of term and document. Documents
    without a term (null and empty texts among them) or without an id are left out.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, parts, documents, pairs = TaskContext.get().partitionId() << 32, [], 0, 0
        for whole in batches:
            for start in range(0, len(whole), BLOCK * 8):
                batch = whole.slice(start, BLOCK * 8)
                terms, term, row, count = _term_counts(batch["text"])
                if not len(term):
                    continue
                lengths = np.bincount(row, count, len(batch)).astype(np.int64)
                held = lengths > 0
                if documents + held.sum() > BLOCK * BLOCKS or (parts and pairs + len(term) > segment_pairs):
                    yield from _segment(number, parts).to_batches(20_000)
                    number, parts, documents, pairs = number + 1, [], 0, 0
                ids = batch["doc_id"].to_numpy(zero_copy_only=False)[held].astype(np.int64)
                parts.append((ids, lengths[held], terms, term, (np.cumsum(held) - 1)[row], count))
                documents, pairs = documents + len(ids), pairs + len(term)
        if parts:
            yield from _segment(number, parts).to_batches(20_000)

    rows = docs.where("doc_id is not null and text is not null")
    return rows.select(F.col("doc_id").cast("long"), "text").mapInArrow(build, INDEX_SCHEMA)


class TermList:
    """One term's list in a segment: unpacked block by block, with a ceiling for the scores of each."""

    def __init__(self, row: dict, damping: np.ndarray, least_damping: np.ndarray):
        """``damping`` is that of every document of the segment, ``least_damping`` the lowest of each block."""
        blocks = np.frombuffer(row["blocks"], np.uint8)
        self.ceilings = np.zeros(BLOCKS, np.int64)
        self.ceilings[blocks] = row["weight"] * partial_score(np.asarray(row["most"], np.int64), least_damping)
        sizes = np.zeros(BLOCKS, np.int64)
        sizes[blocks] = row["sizes"]
        self.starts = np.append(0, np.cumsum(sizes))
        self.offsets = np.frombuffer(row["offsets"], np.uint8)
        self.counts = np.frombuffer(row["counts"], f"<u{len(row['counts']) // len(self.offsets)}")
        self.weight, self.damping = row["weight"], damping

    def add(self, scores: np.ndarray, first: int, wanted: np.ndarray | None = None) -> None:
        """Add this term's part to ``scores`` of the documents from block ``first`` on, in ``wanted`` blocks."""
        bounds = self.starts[first : first + AT_ONCE + 1]
        start, end = bounds[0], bounds[-1]
        if start == end:
            return
        block = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        offsets, counts = self.offsets[start:end], self.counts[start:end]
        if wanted is not None:
            chosen = wanted[block]
            block, offsets, counts = block[chosen], offsets[chosen], counts[chosen]
        at = block * BLOCK + offsets
        scores[at] += self.weight * partial_score(counts.astype(np.int64), self.damping[first * BLOCK + at])


def partial_score(count: np.ndarray, damping: np.ndarray) -> np.ndarray:
    """What a term adds to a document's score, before its weight: more for more occurrences, less for long texts."""
    return 1_000_000_000 * count // (1000 * count + 20 * damping)


def length_damping(length: np.ndarray, documents: int, terms: int) -> np.ndarray:
    """100 for a document of mean length, half of it fixed and half in proportion to the length."""
    return 50 + 50 * length * documents // terms


def best_documents(lists: list[TermList], doc_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` documents of a segment with the highest score above 0, ties to the smaller id."""
    lists = sorted(lists, key=lambda x: x.ceilings.max())
    ceilings = np.stack([x.ceilings for x in lists])
    reach, block_reach = np.cumsum(ceilings.max(axis=1)), np.cumsum(ceilings, axis=0)
    top_ids, top_scores, least = doc_ids[:0], doc_ids[:0], 1
    for first in range(0, -(-len(doc_ids) // BLOCK), AT_ONCE):
        essential = int(np.searchsorted(reach, least))  # the lists before this one together stay below ``least``
        scores = np.zeros(AT_ONCE * BLOCK, np.int64)
        for x in lists[essential:]:
            x.add(scores, first)
        found = np.flatnonzero(scores)
        for i in range(essential - 1, -1, -1):
            found = found[scores[found] + block_reach[i, first + found // BLOCK] >= least]
            if not len(found):
                break
            wanted = np.zeros(AT_ONCE, bool)
            wanted[found // BLOCK] = True
            lists[i].add(scores, first, wanted)
        found = found[scores[found] >= least]
        if len(found):
            top_ids = np.append(top_ids, doc_ids[first * BLOCK + found])
            top_scores = np.append(top_scores, scores[found])
            best = np.lexsort((top_ids, -top_scores))[:k]
            top_ids, top_scores = top_ids[best], top_scores[best]
            if len(best) == k:
                least = int(top_scores[-1])  # an equal score can still win by a smaller id
    return top_ids, top_scores


def search(index: DataFrame, queries: DataFrame, k: int = 50, block_queries: int = 256) -> DataFrame:
    """(item_id, rank, doc_id, score): for each query (item_id, text) the ``k`` best documents with a score above 0.

    ``index`` is a stored result of ``index_documents``. A term counts once in a query. An item_id that
    repeats asks for the terms of all its rows; rows without an id or without a known term find nothing.
    A doc_id that repeats is ranked once for each of its rows.
    """
    totals = index.where("doc_ids is not null").select(
        F.size("doc_ids").cast("long").alias("documents"),
        F.aggregate("lengths", F.lit(0).cast("long"), lambda total, x: total + x).alias("terms"),
    )
    documents, terms = totals.agg(F.sum("documents"), F.sum("terms")).first()
    asked = queries.where("item_id is not null").select("item_id", F.explode(F.array_distinct(terms_of(F.col("text")))).alias("term"))
    asked = asked.distinct()
    items = asked.agg(F.count_distinct("item_id")).first()[0]
    blocks = max(1, -(-items // block_queries))
    part = F.pmod(F.xxhash64("item_id"), F.lit(blocks))

    holders = index.join(asked.select("term").distinct(), "term").groupBy("term").agg(F.sum("documents").alias("holders"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * (documents or 0) + 2) / (2 * F.col("holders") + 1)))
    asked = asked.join(holders, "term").groupBy("term", part.alias("part")).agg(
        F.first(weight).alias("weight"), F.collect_list("item_id").alias("items")  # at most block_queries ids
    )
    lists = index.drop("doc_ids", "lengths").join(asked, "term")
    held = index.where("doc_ids is not null").select(F.col("segment").alias("held_in"), "doc_ids", "lengths")
    held = held.withColumn("for_part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))

    def find(lists: pa.Table, held: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if len(lists):
            doc_ids, lengths = (held[x].combine_chunks().flatten().to_numpy() for x in ("doc_ids", "lengths"))
            damping = length_damping(lengths, documents, terms)
            asking: dict[int, list[TermList]] = {}
            for row in lists.to_pylist():
                term = TermList(row, damping, length_damping(np.asarray(row["shortest"], np.int64), documents, terms))
                for item in row["items"]:
                    asking.setdefault(item, []).append(term)
            for item, its_lists in asking.items():
                ids, scores = best_documents(its_lists, doc_ids, k)
                found.append((np.full(len(ids), item), ids, scores))
        columns = [np.concatenate(x) for x in zip(*found)] or [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("item_id", "doc_id", "score"), (pa.array(x, pa.int64()) for x in columns))))

    best = (
        lists.groupBy("segment", "part")
        .cogroup(held.groupBy("held_in", "for_part"))
        .applyInArrow(find, "item_id long, doc_id long, score long")
    )
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
