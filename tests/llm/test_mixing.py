"""Mixtures: windows of the schedule, deviation from the weights, and whole output."""

from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.llm.mixing import mix_sources, schedule


@settings(deadline=None)
@given(st.lists(st.floats(0.0001, 1), min_size=1, max_size=30))
def test_every_source_is_less_than_one_block_from_its_share(weights):
    length, total = 5000, sum(weights)
    slots = schedule({str(i): w for i, w in enumerate(weights)}, {str(i): length for i in range(len(weights))})
    first = sorted(x for v in slots.values() for x in v if x < length)
    assert first == list(range(length))
    for i, w in enumerate(weights):
        placed = np.searchsorted(np.array(slots[str(i)]), np.arange(length), side="right")
        assert np.abs(placed - w / total * np.arange(1, length + 1)).max() < 1 + 1e-9


def test_blocks_follow_the_weights(spark):
    rows = [(i, "x" * 10, "a" if i % 3 else "b", 0) for i in range(3000)] + [(None, None, None, 0), (1, "x" * 10, "a", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, mix_slot int")
    out = mix_sources(docs, {"a": 3, "b": 1, None: 1}, block_chars=100, group_rows=200).collect()
    assert len(out) == len(rows)
    sizes = Counter((r["source"], r["mix_block"]) for r in out)
    assert max(sizes.values()) <= 11
    slots = {(r["mix_slot"], r["source"]) for r in out}
    assert len(slots) == len({slot for slot, _ in slots}) == len(sizes)  # one block in each slot
    for n in (50, 200, 400):
        early = Counter(source for slot, source in slots if slot < n)
        assert abs(early["a"] - n * 3 / 5) < 1 or early["a"] == 201
        assert abs(early["b"] - n / 5) < 1


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mix_sources(docs).columns == ["doc_id", "text", "source", "mix_block", "mix_slot"]
    assert mix_sources(docs).count() == 0


def test_more_than_a_thousand_sources(spark):
    docs = spark.createDataFrame([(i, "t", str(i)) for i in range(1500)], "doc_id long, text string, source string")
    assert sorted(r["mix_slot"] for r in mix_sources(docs).collect()) == list(range(1500))
