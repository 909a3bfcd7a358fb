"""Phrases, counts and scores equal those of plain counting."""

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tessera.llm.phrases import _cut_score, collocations


def brute_force(docs, min_count, k):
    counts, totals = {}, Counter()
    for text, lang in docs:
        lang = "und" if lang is None else lang
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = [w for w in re.split("[ \t]+", piece) if w]
            totals[lang] += len(words)
            for size in (1, 2, 3):
                counts.setdefault(lang, Counter()).update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        rows = []
        for p, a in candidates.items():
            longer = (c for q, c in candidates.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q))))
            if any(100 * c >= 50 * a for c in longer):
                continue
            score, cut = min((10**6 * a * a // (f[p[:i]] * f[p[i:]]), i) for i in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:k])]
    return sorted(out)


def found(spark, docs, min_count, k):
    table = spark.createDataFrame([(text, lang, 1, "clash") for text, lang in docs], "text string, lang string, count int, w1 string")
    return sorted(map(tuple, collocations(table, min_count=min_count, k=k).collect()))


def test_equals_plain_counting(spark):
    draw = np.random.default_rng(2)
    words = np.array(["The", "sea", "of", "a", "grün", "GRÜN", "x-1", "ship y", "deep", "é"])
    ends = np.array([" ", "  ", "\t", " ", " ", " ", ", ", ".\n", "\r\n", "?!"])
    docs = []
    for i in range(300):
        size = int(draw.integers(0, 60))
        picked = words[np.minimum(draw.pareto(1.2, size).astype(int), 9)]
        docs.append(("".join(w + e for w, e in zip(picked, draw.choice(ends, size))), ("en", "de", None, "und")[i % 4]))
    docs += [(None, "en"), ("", None), (" . ", "fr"), ("new york city " * 5000, "en"), *[("once more with feeling", "es")] * 12]
    for k in (5, 2000):
        assert found(spark, docs, 10, k) == brute_force(docs, 10, k)


def test_no_documents(spark):
    assert found(spark, [(None, None)], 10, 5) == []


def test_scores_past_64_bits_are_exact(spark):
    rows = [(10**14 + 7, 10**15 - 1, 10**14 + 9), (3, 7, 5), (10**15, 10**15, 10**15), (123456789012, 987654321098, 123456789013)]
    table = spark.createDataFrame(rows, "a long, l long, r long")
    scores = [r[0] for r in table.select(_cut_score(F.col("a"), F.col("l"), F.col("r"))).collect()]
    assert scores == [10**6 * a * a // (l * r) for a, l, r in rows]
