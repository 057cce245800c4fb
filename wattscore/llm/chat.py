"""Conversations as training text with a loss mask, by Spark expressions only.

A conversation becomes blocks ``<|start|>role<|message|>text<|end|>``.
Adjacent turns of one role share a block, with ``<|next|>`` between their
texts.  Control strings inside texts and roles get a backslash after their
first character, and one more if they have some already, so the conversation
can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MESSAGE, NEXT, END = "<|start|>", "<|message|>", "<|next|>", "<|end|>"
#: What follows the first character of a control string: marks of this template, and those of others that tokenizers know.
_REST = r"(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _REST, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _REST, "$1$2$3")


def format_conversations(turns: DataFrame, trained: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_mask``.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``.  ``loss_mask`` lists
    the stretches of UTF-8 bytes, ``start`` and ``length``, that hold the
    texts of the role ``trained``, one for each turn.

    Turns are ordered by ``turn``, null first; ties by role and text, so any
    order of the rows gives one result, and repeated rows are repeated turns.
    Null roles and texts count as empty.  Turns without a ``conv_id`` form one
    conversation.  An empty table gives no rows.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_ = turns.select("conv_id", turn.alias("t")).groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    changes = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda k: (k == 1) | (F.get("turns", k - 1).role != F.get("turns", k - 2).role))
    starts = sorted_.withColumn("starts", F.concat(changes, F.array(F.size("turns") + 1)))
    merged = F.transform(F.slice("starts", 1, F.size("starts") - 1), lambda first, k: F.struct(
        escape(F.get("turns", first - 1).role).alias("role"),
        F.transform(F.slice("turns", first, F.get("starts", k + 1) - first), lambda t: escape(t.text)).alias("texts")))
    blocks = starts.select("conv_id", merged.alias("blocks"))
    # Pieces alternate between marks and texts.
    lost = lambda block: block.role == trained
    pieces = F.flatten(F.transform("blocks", lambda block: F.concat(
        F.flatten(F.transform(block.texts, lambda text, k: F.array(
            _piece(F.when(k == 0, F.concat(F.lit(START), block.role, F.lit(MESSAGE))).otherwise(F.lit(NEXT)), F.lit(False)),
            _piece(text, lost(block))))),
        F.array(_piece(F.lit(END), F.lit(False))))))
    laid = blocks.select("conv_id", pieces.alias("pieces"))
    mask = F.aggregate(
        "pieces", F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:long,length:long>>").alias("mask")),
        lambda done, p: F.struct(
            (done["at"] + F.octet_length(p.text)).alias("at"),
            F.when(p.loss, F.concat(done["mask"], F.array(F.struct(done["at"].alias("start"), F.octet_length(p.text).cast("long").alias("length")))))
            .otherwise(done["mask"]).alias("mask")),
        lambda done: done["mask"])
    return laid.select("conv_id", F.array_join("pieces.text", "").alias("formatted"), mask.alias("loss_mask"))


def read_conversations(formatted: DataFrame, *keep: str) -> DataFrame:
    """Turns and trained texts back from formatted text: ``conv_id``, ``turns`` (role and text) and ``trained``, texts.

    ``keep`` names further columns to return.  A null text gives null turns; an empty table gives no rows.
    """
    blocks = F.slice(F.split("formatted", r"<\|start\|>"), 2, F.length("formatted"))
    turns = F.flatten(F.transform(blocks, lambda b: F.transform(
        F.split(F.element_at(F.split(F.regexp_replace(b, r"<\|end\|>$", ""), r"<\|message\|>"), 2), r"<\|next\|>"),
        lambda text: F.struct(unescape(F.element_at(F.split(b, r"<\|message\|>"), 1)).alias("role"), unescape(text).alias("text")))))
    whole = F.col("formatted").cast("binary")
    trained = F.transform("loss_mask", lambda m: unescape(F.substring(whole, (m.start + 1).cast("int"), m.length.cast("int")).cast("string")))
    return formatted.select("conv_id", turns.alias("turns"), trained.alias("trained"), *keep)


def _piece(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))
