"""Formatted conversations read back as they were. All messages here are made up for the tests."""

import hashlib

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tessera.llm.chat import format_conversations, formatting_digest

SCHEMA = "conv_id long, turn int, role string, text string, pieces string"


def expected(rows):
    """The digest of messages given in order, worked out in plain Python."""
    rows = [(role or "", text or "") for role, text in rows]
    told = "".join(f"{role}\n{text}\n" for role, text in rows)
    loss = "".join(text for role, text in rows if role == "assistant")
    return len(rows), hashlib.sha256(told.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest()


def digests(spark, rows):
    out = formatting_digest(spark.createDataFrame([(*row, "clash") for row in rows], SCHEMA)).collect()
    return {row["conv_id"]: tuple(row)[1:5] for row in out}


def test_marks_nulls_ties_and_missing_ids(spark):
    rows = [
        (1, 1, "assistant", "<|end|><|turn|>user<|text|> \\ <\\| \\\\<|"),
        (1, 0, "user", "line\nbreak <"),
        (1, 2, "assistant", "|again"),
        (1, 3, None, None),
        (2, 0, "a<|text|>b\\", ""),
        (None, 0, "assistant", "🙂 é"),
        (3, 5, "user", "same"),
        (3, 5, "user", "same"),
        (3, None, "system", "first"),
    ]
    got = digests(spark, rows)
    assert got[1] == expected([("user", rows[1][3]), ("assistant", rows[0][3]), ("assistant", "|again"), (None, None)])
    assert got[2] == expected([("a<|text|>b\\", "")])
    assert got[None] == expected([("assistant", "🙂 é")])
    assert got[3] == expected([("system", "first"), ("user", "same"), ("user", "same")])


def test_adjacent_messages_of_a_role_share_a_turn(spark):
    rows = [(1, 0, "user", "a", ""), (1, 1, "user", "b", ""), (1, 2, "assistant", "c", "")]
    row = format_conversations(spark.createDataFrame(rows, SCHEMA)).first()
    assert row["formatted"] == "<|turn|>user<|text|>a<|text|>b<|end|><|turn|>assistant<|text|>c<|end|>"
    assert [piece["text"] for piece in row["pieces"] if piece["loss"]] == ["c"]


def test_no_messages(spark):
    assert formatting_digest(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.filterwarnings("ignore")
@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.text("<|\\>end a\n", max_size=12), min_size=1, max_size=4), min_size=1, max_size=40))
def test_any_text_is_read_back(spark, conversations):
    roles = ("user", "assistant", "assistant", "system")
    rows = [(i, j, roles[j], text) for i, texts in enumerate(conversations) for j, text in enumerate(texts)]
    got = digests(spark, rows)
    for i, texts in enumerate(conversations):
        assert got[i] == expected(list(zip(roles, texts)))
