"""Fingerprints and their groups, against a comparison of all pairs."""

import re
from collections import Counter

import numpy as np
from xxhash import xxh64_intdigest

from tessera.llm.simhash import fingerprint_keys, near_duplicate_groups


def fingerprint(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    counts = Counter(b for s in shingles for b in range(64) if xxh64_intdigest(s.encode(), 42) >> b & 1)
    return sum(1 << b for b, c in counts.items() if 2 * c > len(shingles))


def groups(prints, max_bits):
    """Smallest position that each position reaches, by comparing all pairs again and again."""
    low = list(range(len(prints)))
    while True:
        new = [min(low[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= max_bits) for p in prints]
        if new == low:
            return low
        low = new


def test_equal_to_all_pairs(spark):
    draw = np.random.default_rng(5)
    words = [f"w{i}" for i in range(50)]
    texts = [None, "", " \t\n", "One", "one", "a b", "É É é é A b c", "x " * 30_000]
    for _ in range(40):
        base = [str(draw.choice(words)) for _ in range(60)]
        texts.append(" ".join(base))
        for _ in range(3):
            base[int(draw.integers(60))] = "changed"
            texts.append(" ".join(base))
    texts += texts[10:20]
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, print string")
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in near_duplicate_groups(rows).collect()}
    prints = [fingerprint(t, 4) for t in texts]
    assert len(got) == len(texts)
    assert [got[i][0] for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    expected = groups(prints, 4)
    assert [got[i][1] for i in range(len(texts))] == expected
    assert len(set(expected)) < len(texts) - 20


def test_close_fingerprints_share_a_key():
    draw = np.random.default_rng(7)
    prints = draw.integers(0, 1 << 63, 400, np.int64).view(np.uint64) * np.uint64(2)
    for bits in range(6):
        flips = np.array([sum(1 << int(b) for b in draw.choice(64, bits, replace=False)) for _ in prints], np.uint64)
        sides = [set(zip(*(x.tolist() for x in fingerprint_keys(side, bits)))) for side in (prints, prints ^ flips)]
        assert len({i for i, _ in sides[0] & sides[1]}) == len(prints)


def test_missing_ids_and_empty_table(spark):
    rows = [(None, "a b c d e"), (7, "a b c d e"), (7, "a b c d e"), (None, "entirely different words in this one")]
    out = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r["doc_id"]), str(r["component_id"])) for r in out) == [
        ("7", "7"), ("7", "7"), ("None", "7"), ("None", "None")
    ]
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
