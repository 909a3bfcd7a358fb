"""Line de-duplication on small made-up documents."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tessera.llm.lines import dedup_lines, edit_distance, edit_similar, simhashes, word_hashes, words_by_line

SCHEMA = "doc_id long, text string, row int, removed_lines string"
LONG = " ".join(f"word{i}" for i in range(200))


@pytest.fixture(scope="module")
def cleaned(spark):
    texts = [
        "The quick brown fox jumps over it.\nshort line\nOnly here, in this very document.",
        "the quick   BROWN fox: jumps over it\nshort line\nSomething else stands in this document.",
        LONG,
        LONG.replace("word17 ", "wordx "),  # one word of two hundred differs
        " ".join(reversed(LONG.split())),  # the same words, but far from the same text
        None,
        "",
        "\n\n",
        "The quick brown fox jumps over it.\nThe quick brown fox jumps over it.",
        LONG,
    ]
    rows = spark.createDataFrame([(i, t, 5, "x") for i, t in enumerate(texts)], SCHEMA).coalesce(1)
    out = dedup_lines(rows)
    assert out.columns == ["doc_id", "text", "row", "removed_lines"]
    return texts, {r["doc_id"]: (r["text"], r["removed_lines"]) for r in out.collect()}


def test_first_occurrence_stays(cleaned):
    texts, out = cleaned
    assert len(out) == len(texts)
    assert out[0] == (texts[0], 0)
    assert out[1] == ("Something else stands in this document.", 2)
    assert out[8] == ("", 2)
    assert out[9] == ("", 1)


def test_edit_similarity_decides(cleaned):
    texts, out = cleaned
    assert out[2] == (texts[2], 0)
    assert out[4] == (texts[4], 0)


def test_null_and_blank_texts_stay(cleaned):
    texts, out = cleaned
    assert [out[i] for i in (5, 6, 7)] == [(None, 0), ("", 0), ("\n\n", 0)]


def test_fuzzy_lines_are_linked(spark):
    """Of 100 lines of each length with one changed word each, nearly all are found, and no other line goes."""
    draw, sizes = random.Random(3), (8, 12, 20, 50, 300)
    base = [["".join(draw.choices("abcdefghij", k=6)) for _ in range(size)] for size in sizes for _ in range(100)]
    changed = [[*words[: i % len(words)], "changed", *words[i % len(words) + 1 :]] for i, words in enumerate(base)]
    rows = spark.createDataFrame(list(enumerate(map(" ".join, base + changed))), "doc_id long, text string").coalesce(1)
    removed = [r["doc_id"] - len(base) for r in dedup_lines(rows).where("removed_lines = 1").collect()]
    assert min(removed) >= 0
    found = {size: sum(i // 100 == k for i in removed) for k, size in enumerate(sizes)}
    assert min(found.values()) >= 90, found


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_edit_similarity_equals_the_plain_distance(spark):
    draw = random.Random(5)
    pairs = [("a b c", "a b"), ("a b", "b"), ("a a b", "a b"), ("x", "y"), ("a", "a"), ("a b c d e", "a b c d e f")]
    for size in (4, 8, 30, 200):
        for edits in (1, 1, size // 8 + 1, size // 5 + 1, size // 4 + 1, size):
            a = draw.choices(["the", "of", "river", "stone", "é", "window", "lamp"], k=size)
            b = list(a)
            for _ in range(edits):
                i = draw.randrange(len(b))
                b[i : i + draw.randrange(2)] = draw.choices(["hill", "of", "cloud"], k=draw.randrange(1, 3))
            pairs.append((" ".join(a), " ".join(b)))
    rows = spark.createDataFrame([(i, *pair) for i, pair in enumerate(pairs)], "i int, a string, b string")
    got = {r["i"] for r in edit_similar(rows, "a", "b", 0.8).collect()}
    expected = {i for i, (a, b) in enumerate(pairs) if distance(a, b) <= int(max(len(a), len(b)) * 0.2 + 1e-9)}
    assert got == expected
    assert 5 < len(got) < len(pairs) - 5


def test_edit_distance_equals_the_plain_distance():
    draw = random.Random(7)
    for _ in range(300):
        a, b = ("".join(draw.choices("abc", k=draw.randrange(90))) for _ in range(2))
        assert edit_distance(a, b) == distance(a, b)


def test_hashes_and_votes_of_all_words_at_once_equal_those_of_each_word():
    """Words of every length up to 40 bytes, repeated words, lines without words; votes are counted one by one."""
    draw = random.Random(11)
    words = ["".join(draw.choices("abcé", k=draw.randrange(1, 36))).encode()[:40] for _ in range(300)]
    lines = [draw.choices(words, k=draw.choice([0, 1, 7, 60])) for _ in range(80)] + [[]]
    text = b"\n".join(b" ".join(line) for line in lines)
    at, starts, ends = words_by_line(text)
    hashes = word_hashes(text, starts, ends)
    assert hashes.tolist() == [xxh64_intdigest(word, 42) for line in lines for word in line]
    assert at.tolist() == [i for i, line in enumerate(lines) for _ in line]
    votes, high, low = simhashes(at, hashes, len(lines))
    for i, line in enumerate(lines):
        blocks = [[] for _ in range(5)]
        for word in set(line):
            value = xxh64_intdigest(word, 42)
            blocks[(value - (value >> 63 << 64)) % 5].append(value)
        bits = [
            sum((2 * sum(h >> 20 * k + b & 1 for h in block) <= len(block)) << 8 * k + 7 - b for k in range(3) for b in range(8)) if block else 0
            for block in blocks
        ]
        assert votes[i] == sum(len(block) << 12 * b for b, block in enumerate(blocks))
        assert (high[i], low[i]) == (sum((x >> 12) << 12 * b for b, x in enumerate(bits)), sum((x & 4095) << 12 * b for b, x in enumerate(bits)))
    assert [len(x) for x in words_by_line(b"")] == [0, 0, 0]
    assert np.concatenate(simhashes(at[:0], hashes[:0], 1)).tolist() == [0, 0, 0]


@pytest.mark.parametrize("text", [None, "", "\n", "!?"])
def test_only_texts_without_words(spark, text):
    docs = spark.createDataFrame([(1, text), (2, text)], "doc_id long, text string")
    assert [(r["text"], r["removed_lines"]) for r in dedup_lines(docs).collect()] == [(text, 0)] * 2


def test_short_lines_and_text_without_spaces(spark):
    chinese = "我们今天在图书馆里学习新的语言和历史知识然后一起回家吃晚饭"
    texts = ["All rights reserved", chinese, "再见", "all rights reserved.", chinese, chinese.replace("历", "地"), "再见", "再会", "All rights"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    assert sorted(r["doc_id"] for r in dedup_lines(rows).where("removed_lines = 1").collect()) == [3, 4, 5, 6]


def test_no_documents(spark):
    assert dedup_lines(spark.createDataFrame([], SCHEMA)).count() == 0
