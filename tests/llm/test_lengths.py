"""Token ids and length histograms against the tokenizers library and plain sums."""

import os

import numpy as np
from tokenizers import Tokenizer

from tessera.llm.lengths import context_limits, length_histogram
from tessera.llm.tokens import WordIds, word_ids
from tessera.sources.tables import read_table

ODD = ["a  b", "a \n b", "  lead", " a", "a ", "x<|endoftext|>y", "a <|endoftext|> b", "<|endoftext|><|endoftext|>", "<|endoftext", "é ü  k", "a\x00b c", "don't  it's", "", "a  b", "1 22,333"]


def test_ids_equal_the_tokenizer_file(spark, small_dir):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [r["text"] for r in read_table(spark, small_dir, "documents").select("text").collect() if r["text"]]
    for text in texts + ODD:
        ids = np.frombuffer(word_ids().encode(text), "<u4").tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_long_texts_without_spaces_are_not_remembered():
    memory = WordIds(os.environ["TOKENIZER_DIR"])
    text = "中文" * 5000 + " short"
    assert memory.encode(text) and list(memory) == [" short"]


def test_limits_answer_every_context_length(spark):
    lengths = [0, 3, 3, 5, 1030, 1030, 5000]
    rows = spark.createDataFrame([(n, lengths.count(n)) for n in set(lengths)], "tokens long, documents long")
    out = {r["tokens"]: r for r in context_limits(rows).collect()}
    assert set(out) == set(lengths)
    for limit, row in out.items():
        longer = [n for n in lengths if n > limit]
        assert (row["longer_documents"], row["longer_tokens"]) == (len(longer), sum(longer))
        assert row["kept_tokens"] == sum(min(n, limit) for n in lengths)
        assert abs(row["fitting_share"] - (1 - len(longer) / len(lengths))) < 1e-12


def test_null_text_and_no_documents(spark):
    rows = spark.createDataFrame([(None, 1), ("", 2), ("a b", 3)], "text string, tokens int")
    assert sorted(map(tuple, length_histogram(rows).collect())) == [(0, 2), (2, 1)]
    assert context_limits(length_histogram(rows.limit(0))).count() == 0
