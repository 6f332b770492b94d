"""Preference pairs as text: one prompt and two completions in a chat format."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MESSAGE_START, MESSAGE_END = "<|im_start|>", "<|im_end|>"


def rendered(messages: Column) -> Column:
    """All messages, each as its role, a line feed and its content between the marks."""
    one = F.transform(messages, lambda m: F.concat(
        F.lit(MESSAGE_START), m["role"], F.lit("\n"), m["content"], F.lit(f"{MESSAGE_END}\n")))
    return F.array_join(one, "")


def reject_reason() -> Column:
    """Why a pair cannot be rendered; null if it can."""
    sides = ("chosen", "rejected")
    missing = [F.coalesce(F.exists(side, lambda m: m["role"].isNull() | m["content"].isNull()), F.lit(True)) for side in sides]
    marked = [
        F.exists(side, lambda m: reduce(Column.__or__, (m[part].contains(mark) for part in ("role", "content")
                                                       for mark in (MESSAGE_START, MESSAGE_END))))
        for side in sides
    ]
    return F.when(missing[0] | missing[1], "missing text").when(marked[0] | marked[1], "control mark in text")


def split_pairs(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(pair_id, prompt, chosen, rejected)`` and the rejects ``(pair_id, reason)`` of ``pairs``
    (``pair_id`` and two arrays of messages, ``chosen`` and ``rejected``).

    The prompt holds the messages that both conversations open with and ends where the
    assistant is to go on. Pairs that share no message, or of which a side does not go on
    with the assistant, have nothing to compare and are left out. A null list, message, role
    or content, and a control mark inside a text, make a reject. Repeated pairs are kept.
    """
    judged = pairs.select("pair_id", "chosen", "rejected", reject_reason().alias("reason"))
    equal = F.zip_with("chosen", "rejected", lambda a, b: a.eqNullSafe(b))
    first = F.array_position(equal, False).cast("int")
    opening = F.lit(f"{MESSAGE_START}assistant\n")
    good = judged.where("reason is null").withColumn("first", first).where("first > 1")
    for side in ("chosen", "rejected"):
        good = good.where(F.get(side, F.col("first") - 1)["role"] == "assistant")

    def completion(side: str) -> Column:
        rest = rendered(F.slice(side, F.col("first"), F.size(side)))
        return F.substring(rest, F.length(opening) + 1, F.length(rest)).alias(side)

    prompt = F.concat(rendered(F.slice("chosen", F.lit(1), F.col("first") - 1)), opening)
    texts = good.select("pair_id", prompt.alias("prompt"), completion("chosen"), completion("rejected"))
    return texts, judged.where("reason is not null").select("pair_id", "reason")
