"""Chat formatting: conversations as one training text each, with the spans that bear loss.

A conversation is written as ``<|turn|>role``, then ``<|text|>text`` for each message of that turn, then
``<|end|>``. Adjacent messages of one role share a turn. Inside roles and texts ``\\`` is written ``\\\\`` and
``<|`` is written ``<\\|``, so no message can imitate a mark and every message can be read back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
_NO_TURNS = "cast(array() as array<struct<role: string, texts: array<string>>>)"


def escape(text: Column) -> Column:
    """``text`` with the marks' opening characters made harmless."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _add_message(turns: Column, message: Column) -> Column:
    """``turns`` with ``message`` in the last turn if the role is the same, else in a new turn."""
    last = F.get(turns, F.size(turns) - 1)
    longer = F.struct(last["role"].alias("role"), F.array_append(last["texts"], message["text"]).alias("texts"))
    new = F.struct(message["role"].alias("role"), F.array(message["text"]).alias("texts"))
    return F.when(
        last["role"] == message["role"], F.array_append(F.slice(turns, 1, F.size(turns) - 1), longer)
    ).otherwise(F.array_append(turns, new))


def _pieces(turn: Column, loss_role: str) -> Column:
    """A turn as (text, loss) pieces: marks bear no loss, messages of ``loss_role`` do."""

    def piece(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    no = F.lit(False)
    messages = F.transform(
        turn["texts"],
        lambda text: F.array(piece(F.lit(TEXT), no), piece(escape(text), turn["role"] == loss_role)),
    )
    head = piece(F.concat(F.lit(TURN), escape(turn["role"])), no)
    return F.concat(F.array(head), F.flatten(messages), F.array(piece(F.lit(END), no)))


def format_conversations(messages: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """(conv_id, formatted, pieces): each conversation's training text, whole and as (text, loss) pieces.

    ``messages`` has conv_id, turn, role and text; other columns are ignored. Messages are ordered by turn,
    then role, then text (nulls first), so ties and repeated rows always come out alike; none is dropped.
    Null roles and texts count as empty. Messages with a null conv_id form one conversation. The pieces,
    joined, are the formatted text; those with ``loss`` are the messages to learn.
    """
    message = F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    collected = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(message)).alias("messages"))
    turns = collected.select("conv_id", F.aggregate("messages", F.expr(_NO_TURNS), _add_message).alias("turns"))
    pieces = F.flatten(F.transform("turns", lambda turn: _pieces(turn, loss_role)))
    return turns.select("conv_id", pieces.alias("pieces")).select(
        "conv_id", F.array_join(F.transform("pieces", lambda x: x["text"]), "").alias("formatted"), "pieces"
    )


def read_messages(formatted: Column) -> Column:
    """The (role, text) messages of a formatted conversation, as they were before formatting."""

    def messages(turn: Column) -> Column:
        fields = F.split(F.left(turn, F.length(turn) - len(END)), rf"\Q{TEXT}\E")
        role = unescape(fields[0])
        return F.transform(
            F.slice(fields, 2, F.size(fields)), lambda x: F.struct(role.alias("role"), unescape(x).alias("text"))
        )

    turns = F.split(formatted, rf"\Q{TURN}\E")
    return F.flatten(F.transform(F.slice(turns, 2, F.size(turns)), messages))


def formatting_digest(messages: DataFrame) -> DataFrame:
    """What the formatted conversations hold, read back from them: counts and SHA-256 digests.

    Per conversation: its messages and their digest (role, line feed, text, line feed for each), the length
    and digest of all text that bears loss, and the length of the formatted text.
    """
    formatted = format_conversations(messages)
    loss = F.transform(F.filter("pieces", lambda x: x["loss"]), lambda x: unescape(x["text"]))
    line = F.lit("\n")
    read = formatted.select(
        "conv_id",
        read_messages(F.col("formatted")).alias("messages"),
        F.array_join(loss, "").alias("loss"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    told = F.array_join(F.transform("messages", lambda x: F.concat(x["role"], line, x["text"], line)), "")
    return read.select(
        "conv_id",
        F.size("messages").cast("long").alias("n_turns"),
        F.sha2(told.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
