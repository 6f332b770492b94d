"""Preference data in chat format: one shared prompt, two completions with a loss mask.

The turns that a chosen and a rejected conversation have in common from the start are
the prompt and are rendered once. The turns from the first difference on are the two
completions; only what the assistant says in them is to be learned.

The result has one row per rendered turn instead of one per pair, so a conversation of
any length is spread over tasks like all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Which of the two conversations hold a turn.
CHOSEN, REJECTED, BOTH = 1, 2, 3
ROLE_START, ROLE_END, TURN_END = "<|", "|>\n", "<|end|>\n"


def preference_format(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """``(pair_id, part, turn, role, rendered, loss_from)`` from two tables of turns
    ``(pair_id, turn, role, text)``.

    ``part`` is ``prompt``, ``chosen`` or ``rejected``; read in the order of ``turn``,
    prompt and completion join to the whole conversation. ``loss_from`` is the offset
    in ``rendered`` (code points) from which tokens are learned, null if none are.

    Rows repeated within a conversation count once. A null turn stands after all
    others, a null role reads as ``user`` and a null text as empty. Two equal
    conversations are all prompt; one without a counterpart has no prompt.
    """
    sides = [t.select("pair_id", "turn", "role", "text", F.lit(side).alias("side"))
             for t, side in ((chosen, CHOSEN), (rejected, REJECTED))]
    turns = (
        sides[0].unionByName(sides[1])
        .withColumns({
            "turn": F.coalesce(F.col("turn").cast("long"), F.lit((1 << 63) - 1)),
            "role": F.coalesce("role", F.lit("user")),
            "text": F.coalesce("text", F.lit("")),
        })
        .groupBy("pair_id", "turn", "role", "text")
        .agg(F.bit_or("side").alias("side"))
    )
    parting = turns.where(F.col("side") != BOTH).groupBy("pair_id").agg(F.min("turn").alias("first"))
    parting = parting.withColumnRenamed("pair_id", "parted")
    placed = turns.join(parting, F.col("pair_id").eqNullSafe(F.col("parted")), "left")
    completions = F.filter(
        F.array(*(F.when(F.col("side").bitwiseAND(side) > 0, F.lit(part)) for part, side in (("chosen", CHOSEN), ("rejected", REJECTED)))),
        lambda part: part.isNotNull(),
    )
    common = F.col("first").isNull() | (F.col("turn") < F.col("first"))
    opening = F.concat(F.lit(ROLE_START), "role", F.lit(ROLE_END))
    learned = (F.col("part") != "prompt") & (F.col("role") == "assistant")
    return placed.withColumn("part", F.explode(F.when(common, F.array(F.lit("prompt"))).otherwise(completions))).select(
        "pair_id", "part", "turn", "role",
        F.concat(opening, "text", F.lit(TURN_END)).alias("rendered"),
        F.when(learned, F.length(opening)).alias("loss_from"),
    )
