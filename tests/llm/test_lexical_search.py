"""Ranked search equals a plain scoring of every document for every query."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from tessera.llm.lexical_search import index_documents, search
from tessera.workspace import run_dir, write_and_reload

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(docs, items, k):
    counted = [(i, Counter(terms(text))) for i, text in docs if i is not None and terms(text)]
    n, total = len(counted), sum(sum(c.values()) for _, c in counted)
    holders = Counter(term for _, c in counted for term in c)
    asked = {}
    for item, text in items:
        if item is not None:
            asked.setdefault(item, set()).update(terms(text))
    out = []
    for item, words in asked.items():
        scores = []
        for i, counts in counted:
            m = 50 + 50 * sum(counts.values()) * n // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * holders[w] + 1))) * (10**9 * counts[w] // (1000 * counts[w] + 20 * m))
                for w in words if counts[w]
            )
            if score > 0:
                scores.append((-score, i))
        out += [(item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k])]
    return sorted(out)


def found(spark, docs, items, k, **sizes):
    table = spark.createDataFrame([(i, text, 0) for i, text in docs], "doc_id long, text string, segment int").repartition(3)
    index = write_and_reload(index_documents(table, **sizes), run_dir(spark, "test-index"))
    queries = spark.createDataFrame([(i, text, "x") for i, text in items], "item_id long, text string, term string")
    return sorted(map(tuple, search(index, queries, k=k, block_queries=4).collect()))


@pytest.mark.parametrize("k", [3, 40])
def test_equals_plain_scoring(spark, k):
    draw = np.random.default_rng(5)
    words = [f"w{int(x)}" for x in np.minimum(draw.pareto(0.6, 400_000), 3000)]
    docs, at = [], 0
    for i in range(14_000):
        size = int(draw.integers(1, 40))
        docs.append((i, " ".join(words[at : at + size])))
        at += size
    docs = docs + docs[:50]  # repeated rows
    items = [(i, " ".join(draw.choice(words, 12))) for i in range(9)]
    assert found(spark, docs, items, k, segment_pairs=60_000) == brute_force(docs, items, k)


def test_odd_texts(spark):
    docs = [
        (1, None), (2, ""), (3, " .,; "), (4, "Grün grün GRÜN"), (5, "a" * 300), (6, "deep sea"), (6, "deep sea"), (None, "deep sea"),
        (7, "deep " * 70_000), (8, "sea " * 300 + "ship"), (9, "𝔘nicode ½ deep"), (10, "nul\x00byte"), (-3, "deep sea"),
    ]
    items = [(1, "Deep sea ship, deep!"), (2, "grün"), (3, None), (4, "unknown"), (None, "sea"), (5, "𝔘nicode byte"), (5, "sea")]
    assert found(spark, docs, items, 5) == brute_force(docs, items, 5)


def test_no_documents_or_queries(spark):
    assert found(spark, [(1, None)], [(1, "sea")], 5) == []
    assert found(spark, [(1, "sea")], [(1, None)], 5) == []
