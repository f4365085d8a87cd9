"""Relational chat formatting: one training string per conversation, with the spans that carry loss.

Turns are collected as structs, sorted, merged where the role repeats, and
joined by Spark expressions alone. The template is::

    <|im_start|>ROLE\\nTEXT<|im_end|>\\n

A message of several turns has ``<|turn|>`` between their texts. Inside roles
and texts the pair ``<|`` is escaped, so a text can never end its message or
open another, and the output reads back to exactly the turns that went in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.llm.line_cleaning import let

START, NEXT, END = "<|im_start|>", "<|turn|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """Write backslash as ``\\b``, line feed in roles as ``\\n`` and ``<|`` as ``<\\p``."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\b")), F.lit("<|"), F.lit("<\\p"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\p"), F.lit("<|")), F.lit("\\b"), F.lit("\\"))


def _role(role: Column) -> Column:
    return F.replace(escape(role), F.lit("\n"), F.lit("\\n"))


def format_chats(
    turns: DataFrame, conversation: str = "conv_id", order: str = "turn", role: str = "role", text: str = "text",
    learn: str = "assistant",
) -> DataFrame:
    """One row per conversation: its id, ``formatted`` and ``loss_spans``.

    ``loss_spans`` holds the start and end (code points, end excluded) of
    every text said by ``learn`` inside ``formatted``. Turns sort by
    ``order``, ties by role and text; repeated rows are repeated turns. Null
    texts and roles count as empty. Rows with a null conversation id form one
    conversation. Other columns are ignored.
    """
    collected = turns.groupBy(F.col(conversation)).agg(F.sort_array(F.collect_list(F.struct(
        F.col(order).alias("at"),
        F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    ))).alias("turns"))

    def merged(all_turns: Column) -> Column:
        """Adjacent turns of one role as one message with all their texts."""
        firsts = F.filter(
            F.sequence(F.lit(0), F.size(all_turns) - 1),
            lambda i: (i == 0) | (F.get(all_turns, i)["role"] != F.get(all_turns, i - 1)["role"]),
        )
        return let(firsts, lambda f: F.transform(f, lambda i, k: F.struct(
            F.get(all_turns, i)["role"].alias("role"),
            F.transform(
                F.slice(all_turns, i + 1, F.coalesce(F.get(f, k + 1), F.size(all_turns)) - i), lambda t: escape(t["text"])
            ).alias("texts"),
        )))

    messages = collected.select(F.col(conversation), let(F.col("turns"), merged).alias("messages"))
    head = lambda m: F.concat(F.lit(START), _role(m["role"]), F.lit("\n"))
    written = F.transform("messages", lambda m: F.concat(head(m), F.array_join(m["texts"], NEXT), F.lit(END + "\n")))
    # Each text with what stands before it, so that a running sum gives its place.
    pieces = F.flatten(F.transform("messages", lambda m: F.transform(m["texts"], lambda t, i: F.struct(
        (m["role"] == learn).alias("learn"),
        F.when(i == 0, F.length(head(m))).otherwise(len(NEXT)).alias("before"),
        F.length(t).alias("chars"),
        F.when(i == F.size(m["texts"]) - 1, len(END) + 1).otherwise(0).alias("after"),
    ))))
    none = F.array().cast("array<struct<start:int,end:int>>")
    spans = F.aggregate(
        pieces, F.struct(F.lit(0).alias("at"), none.alias("spans")),
        lambda a, p: F.struct(
            (a["at"] + p["before"] + p["chars"] + p["after"]).alias("at"),
            F.when(p["learn"], F.concat(a["spans"], F.array(F.struct(
                (a["at"] + p["before"]).alias("start"), (a["at"] + p["before"] + p["chars"]).alias("end")
            )))).otherwise(a["spans"]).alias("spans"),
        ),
        lambda a: a["spans"],
    )
    return messages.select(F.col(conversation), F.array_join(written, "").alias("formatted"), spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``role`` and ``text``."""
    blocks = F.slice(F.split(formatted, r"<\|im_start\|>"), 2, 1 << 30)

    def turns(block: Column) -> Column:
        role = F.substring_index(block, "\n", 1)
        body = F.substring_index(F.substr(block, F.length(role) + 2), END, 1)
        named = unescape(F.replace(role, F.lit("\\n"), F.lit("\n")))
        return F.transform(F.split(body, r"<\|turn\|>"), lambda t: F.struct(named.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def read_loss(formatted: Column, spans: Column) -> Column:
    """All text under the loss spans, unescaped, in order and with nothing between."""
    return F.array_join(F.transform(
        spans, lambda s: unescape(F.substr(formatted, s["start"] + 1, s["end"] - s["start"]))
    ), "")


def chat_digests(chats: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """What a reader gets back from each formatted conversation, as counts and SHA-256 digests."""
    read = chats.select(
        conversation, "formatted", read_turns(F.col("formatted")).alias("turns"),
        read_loss(F.col("formatted"), F.col("loss_spans")).alias("loss"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        conversation,
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
