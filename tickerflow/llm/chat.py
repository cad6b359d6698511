"""Chat formatting: turns become one marked-up text per conversation, by Spark expressions alone.

A conversation reads ``<|role|>user<|text|>Hello<|end|>`` block by block; adjacent
turns of one role share a block. Control strings inside a text, the template's own
and those of other common chat templates, get a tilde after their first character,
and one more if they had some, so every text can be read back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerflow.llm.columns import let

ROLE, TEXT, END = "<|role|>", "<|text|>", "<|end|>\n"
# What may follow "<" or "[" in a control string: |...|>, <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>.
CONTROL = r"(\||/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(~*)" + CONTROL, "$1~$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])~(~*)" + CONTROL, "$1$2$3")


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``formatted`` text and ``loss_spans``, the places to train on.

    Turns are ordered by number, then role and text, nulls first; repeated rows stay
    repeated. Null roles and texts are empty. ``loss_spans`` are (start, size) in code
    points of each escaped text of ``trained_role``. Other columns are ignored.
    """
    rows = turns.select("conv_id", F.struct(
        F.col("turn"), F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")).alias("t"))
    ordered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))

    def pieces(t: Column) -> Column:
        def opening(x: Column, i: Column) -> Column:
            first = F.concat(F.when(i > 0, F.lit(END)).otherwise(F.lit("")), F.lit(ROLE), escape(x["role"]), F.lit(TEXT))
            return F.when(F.get(t, i - 1)["role"] == x["role"], F.lit(TEXT)).otherwise(first)

        return F.transform(t, lambda x, i: F.struct(
            opening(x, i).alias("mark"), escape(x["text"]).alias("text"), (x["role"] == trained_role).alias("trained")))

    def written(p: Column) -> Column:
        text = F.concat(F.array_join(F.transform(p, lambda x: F.concat(x["mark"], x["text"])), ""), F.lit(END))
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,size:int>>").alias("spans"))
        spans = F.aggregate(p, start, lambda acc, x: let(
            acc["at"] + F.length(x["mark"]), lambda at: F.struct(
                (at + F.length(x["text"])).alias("at"),
                F.when(x["trained"], F.concat(acc["spans"], F.array(F.struct(
                    at.alias("start"), F.length(x["text"]).alias("size"))))).otherwise(acc["spans"]).alias("spans"))))
        return F.struct(text.alias("formatted"), spans["spans"].alias("loss_spans"))

    return ordered.select("conv_id", let(pieces(F.col("turns")), written).alias("w")).select(
        "conv_id", "w.formatted", "w.loss_spans")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text)."""
    body = F.substring(formatted, len(ROLE) + 1, F.length(formatted) - len(ROLE) - len(END))
    blocks = F.split(body, r"<\|end\|>\n<\|role\|>", -1)
    return F.flatten(F.transform(blocks, lambda block: let(F.split(block, r"<\|text\|>", -1), lambda p: F.transform(
        F.slice(p, 2, F.size(p) - 1),
        lambda text: F.struct(unescape(F.get(p, 0)).alias("role"), unescape(text).alias("text"))))))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats all conversations and digests what can be read back from the formatted texts."""
    loss = F.array_join(F.transform("loss_spans", lambda s: unescape(
        F.substring(F.col("formatted"), s["start"] + 1, s["size"]))), "")
    read = format_conversations(turns).select(
        "conv_id", read_turns(F.col("formatted")).alias("turns"), loss.alias("loss"), F.length("formatted").alias("size"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.col("size").cast("long").alias("formatted_chars"))
