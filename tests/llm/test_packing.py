"""Packed sequences: every id once, all limits kept, hardly any padding."""

import zlib
from collections import defaultdict

import pytest

from tessera.llm.packing import Limits, pack
from tessera.llm.tokens import word_ids
from tessera.sources.tables import read_table


def check(rows, texts, limits):
    """``texts`` by doc_id; asserts that ``rows`` hold each of their ids once and keep ``limits``."""
    by_text, by_sequence = defaultdict(list), defaultdict(list)
    for row in rows:
        by_text[row["doc_id"]].append(row)
        by_sequence[row["sequence_id"]].append(row)
    assert set(by_text) == set(texts)
    for key, pieces in by_text.items():
        ids, at = word_ids().encode(texts[key]) + bytes(4), 0
        for p in sorted(pieces, key=lambda p: p["start"]):
            assert p["start"] == at and p["length"] > 0 and p["doc_tokens"] == len(ids) // 4
            assert p["ids_crc32"] == zlib.crc32(ids[4 * at : 4 * (at + p["length"])])
            at += p["length"]
        assert at == len(ids) // 4
    for pieces in by_sequence.values():
        at = 0
        for p in sorted(pieces, key=lambda p: p["offset"]):
            assert p["offset"] == at
            at += p["length"]
        assert at <= limits.tokens and len(pieces) <= limits.segments
        assert sum(p["loss_tokens"] for p in pieces) <= limits.loss_tokens
        assert at == limits.tokens or at & (at - 1) == 0  # no padding


@pytest.mark.parametrize("limits", [Limits(), Limits(256, 3, 100)])
def test_documents(spark, small_dir, limits):
    docs = read_table(spark, small_dir, "documents").select("doc_id", "text")
    check(pack(docs, limits).collect(), dict(map(tuple, docs.collect())), limits)


def test_prompts_bear_no_loss(spark):
    rows = [(i, f"question {i} answer " + "word " * i, 11, "x") for i in range(60)] + [(60, None, None, "x"), (61, "", 4, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, prompt_chars int, length string").coalesce(1)
    limits = Limits(64, 8, 16)
    out = pack(docs, limits).collect()
    check(out, {r[0]: r[1] for r in rows}, limits)
    loss = sum(r["loss_tokens"] for r in out if r["doc_id"] == 5)
    assert loss == (len(word_ids().encode(rows[5][1])) - len(word_ids().encode(rows[5][1][:11]))) // 4 + 1


def test_no_documents_and_bad_limits(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    with pytest.raises(ValueError):
        Limits(tokens=0)
