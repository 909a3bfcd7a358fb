"""Counts equal plain counting, trees keep to their trends, and held-out labels are met."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tessera.llm.document_rules import FEATURES, count_texts, fit_trees, judge_documents
from tessera.llm.jobs import held_out
from tessera.sources.tables import read_table


def plain_counts(text):
    words = re.findall("[^\x20\x09-\x0d]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(3)}
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return [len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)]


def test_counts_equal_plain_counting():
    draw = np.random.default_rng(1)
    words = ["a", "b", "ß|", "c#", " ", "𝔘", "\x00", "D!"]
    ends = [" ", " ", "\n", "\t", "\r\n", "  ", "\n\n", "\x1c"]
    texts = [None, "", " \n ", "a a a a", "x y z x y z", "a b\na b\n\na b "]
    texts += ["".join(w + e for w, e in zip(draw.choice(words, n), draw.choice(ends, n))) for n in range(150)]
    texts.append("same words again " * 5000)
    assert count_texts(pa.array(texts))[:, :5].tolist() == [plain_counts(t) for t in texts]
    assert count_texts(pa.array(["z", *texts]).slice(1))[:, :5].tolist() == [plain_counts(t) for t in texts]
    assert count_texts(pa.array([None, ""]))[:, :5].tolist() == [[0] * 5] * 2


def test_trees_keep_to_their_trends():
    draw = np.random.default_rng(4)
    rows = draw.random((4000, 3))
    good = ((rows[:, 0] < 0.6) ^ (draw.random(4000) < 0.1)) * 1.0
    good[(rows[:, 0] > 0.9) & (rows[:, 1] > 0.5)] = 1  # against the trend
    trees = fit_trees(rows, good, (-1, 1, 0))
    assert np.mean((trees.score(rows) > 0) == good) > 0.82
    for feature, trend in ((0, -1), (1, 1)):
        steps = []
        for value in np.linspace(0, 1, 60):
            moved = rows[:300].copy()
            moved[:, feature] = value
            steps.append(trees.score(moved))
        assert (np.diff(steps, axis=0) * trend >= -1e-12).all()


def test_held_out_labels(spark, mid_dir):
    docs, labels = read_table(spark, mid_dir, "documents"), read_table(spark, mid_dir, "labels")
    judged = judge_documents(docs, labels.where(~held_out(F.col("doc_id"))))
    assert judged.count() == docs.count()
    tried = judged.where("not base_failed").select("doc_id", "kept").join(labels.where(held_out(F.col("doc_id"))), "doc_id")
    kept = {r[0]: r[1] for r in tried.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()}
    assert kept[1] > 0.97 and kept[0] < 0.2


def test_odd_rows(spark):
    good = " ".join(f"word{i}" for i in range(60))
    docs = [(1, None, 0), (2, "", 0), (3, good, 0), (3, good, 0), (None, good, 1), (4, "again and again " * 30, 0)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, quality int")
    labels = spark.createDataFrame([(3, None, 1), (None, 0, 1), (9, 0, 1)], "doc_id long, quality int, kept int")
    rows = judge_documents(docs, labels).collect()
    assert sorted((r["doc_id"] or 0, r["base_failed"], r["kept"]) for r in rows) == [
        (0, False, True), (1, True, False), (2, True, False), (3, False, True), (3, False, True), (4, True, False),
    ]
    assert judge_documents(docs.limit(0), labels.limit(0)).count() == 0
    assert len(FEATURES) == 7
