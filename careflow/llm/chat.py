"""Chat formatting: every assistant reply becomes a training example of its own.

An example is the conversation up to and including that reply in ChatML form. Only
the reply's text is trained on. Control strings inside texts are escaped, so they
never read as turn marks, and ``read_turns`` gives back the exact texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
#: What marks and escapes start with, and what stands for it in a text. A role also hides its line breaks.
ESCAPES = (("<\\", "<\\\\"), ("<|", "<\\|"))
ROLE_ESCAPES = (*ESCAPES, ("\n", "<\\n"))


def escape(text: Column, escapes: tuple[tuple[str, str], ...] = ESCAPES) -> Column:
    """The text without any turn mark in it."""
    for plain, escaped in escapes:
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape(text: Column, escapes: tuple[tuple[str, str], ...] = ESCAPES) -> Column:
    """The text that ``escape`` was given."""
    for plain, escaped in reversed(escapes):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def reply_examples(conversations: DataFrame) -> DataFrame:
    """One row for every assistant turn of ``conversations`` (conv_id, turn, role, text).

    Returns conv_id, example (its number in the conversation, from 0), text, and
    loss_start and loss_chars: the code points of ``text`` to train on. Turns after the last
    reply come as one more example with nothing to train on, so the examples
    always hold the whole conversation.

    Null roles and texts are empty. Equal or missing turn numbers are ordered by role
    and text, repeated rows stay, and a row without a conv_id is a conversation of its
    own. Other columns are ignored. No rows give no examples.
    """
    role, text = F.coalesce("role", F.lit("")), escape(F.coalesce("text", F.lit("")))
    marked = conversations.select(
        "conv_id",
        F.struct(
            "turn",
            role.alias("role"),
            F.concat(F.lit(START), escape(role, ROLE_ESCAPES), F.lit("\n"), text, F.lit(END)).alias("marked"),
            F.char_length(text).alias("chars"),
        ).alias("turn"),
    )
    turns = (
        marked.filter("conv_id is not null")
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
        .unionByName(marked.filter("conv_id is null").select("conv_id", F.array("turn").alias("turns")))
    )
    each = turns.select("conv_id", "turns", F.posexplode("turns").alias("at", "last"))
    reply = F.col("last.role") == "assistant"
    examples = each.filter(reply | (F.col("at") == F.size("turns") - 1)).select(
        "conv_id",
        "at",
        F.array_join(F.slice("turns.marked", F.lit(1), F.col("at") + 1), "").alias("text"),
        F.when(reply, F.col("last.chars")).otherwise(0).alias("loss_chars"),
        # Replies before this one, which number the examples.
        F.size(F.filter(F.slice("turns.role", F.lit(1), F.col("at")), lambda r: r == "assistant")).alias("example"),
    )
    loss_start = F.char_length("text") - len(END) - F.col("loss_chars")
    return examples.select("conv_id", "example", "text", loss_start.alias("loss_start"), "loss_chars")


def read_turns(text: Column) -> Column:
    """The turns of a formatted text: an array of (role, text)."""
    parts = F.split(text, r"<\|im_start\|>")
    return F.transform(
        F.slice(parts, F.lit(2), F.size(parts) - 1),
        lambda part: F.struct(
            unescape(F.substring_index(part, "\n", 1), ROLE_ESCAPES).alias("role"),
            unescape(
                F.substring(
                    part,
                    F.instr(part, "\n") + 1,
                    F.char_length(part) - F.instr(part, "\n") - len(END),
                )
            ).alias("text"),
        ),
    )


def trained_text(text: Column, loss_start: Column, loss_chars: Column) -> Column:
    """The text that an example trains on, as it was before formatting."""
    return unescape(F.substring(text, loss_start + 1, loss_chars))
