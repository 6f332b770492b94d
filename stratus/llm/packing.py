"""Packing documents into training sequences of several permitted lengths.

Documents are placed longest first, each into the open sequence with the least room
that still holds it. If none does, a new sequence opens with the length that promises the
least cost per token, given the pieces still to come; in the end every sequence shrinks
to the shortest permitted length that holds its contents.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.llm.rank_tokenizer import encoder
from stratus.sources.storage import saved

LENGTHS = (2048, 4096, 8192)
#: Pieces packed together, on average. Larger groups waste less room but take longer.
GROUP = 20_000


def token_count(path: str, text: str = "text") -> Column:
    """Number of tokens of each whole text in the rank file ``path``; 0 for null."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        encode = encoder(path)
        return pd.Series([len(encode(t or "")) for t in texts], dtype="int64")

    return count(F.col(f"`{text}`"))


def cheapest_opening(size: int, costs: dict[int, float], left: list[int], present: int) -> int:
    """The length that a piece of ``size`` best opens: each permitted one is filled up with
    the largest pieces that fit, and the least cost per token wins. ``left`` counts the pieces
    still to come by size; bit n of ``present`` is set if there are any of size n."""

    def cost_per_token(length: int) -> tuple[float, int]:
        room, sizes = length - size, present
        while fitting := sizes & ((2 << room) - 2):
            largest = fitting.bit_length() - 1
            room -= largest * min(left[largest], room // largest)
            sizes = fitting ^ (1 << largest)
        used = length - room
        return min(costs[n] for n in costs if n >= used) / max(used, 1), length

    return min(cost_per_token(length) for length in costs if length >= size)[1]


def best_fit(sizes: list[int], costs: dict[int, float], opened: int | None = None) -> list[tuple[int, list[int]]]:
    """Sequences as ``(length, places of their pieces)``. ``sizes`` descend and fit the
    longest of the lengths in ``costs``. New sequences open with the length that promises
    the least cost, or with ``opened`` tokens wherever the piece fits in."""
    lengths = sorted(costs)
    bins: list[tuple[int, list[int]]] = []
    with_room: list[list[int]] = [[] for _ in range(lengths[-1] + 1)]
    rooms = 0  # bit r is set if an open sequence has room for exactly r tokens
    left = [0] * (lengths[-1] + 1)
    for size in sizes:
        left[size] += 1
    present = sum(1 << size for size, count in enumerate(left) if count)
    for place, size in enumerate(sizes):
        left[size] -= 1
        present ^= 0 if left[size] else 1 << size
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            number = with_room[room].pop()
            rooms ^= 0 if with_room[room] else 1 << room
        else:
            if opened is None:
                room = cheapest_opening(size, costs, left, present)
            else:
                room = next(n for n in lengths if n >= max(size, opened))
            number = len(bins)
            bins.append((room, []))
        bins[number][1].append(place)
        with_room[room - size].append(number)
        rooms |= 1 << (room - size)
    used = [sum(sizes[p] for p in places) for _, places in bins]
    return [(next(n for n in lengths if n >= total), places) for total, (_, places) in zip(used, bins)]


def pack(sizes: list[int], costs: dict[int, float]) -> list[tuple[int, list[int]]]:
    """Lengths chosen sequence by sequence, or one opening length for all where that happens to
    be cheaper; on ties the packing with fewer sequences."""
    packings = [best_fit(sizes, costs, opened) for opened in (None, *sorted(costs))]
    return min(packings, key=lambda bins: (sum(costs[length] for length, _ in bins), len(bins)))


def packed_sequences(docs: DataFrame, costs: dict[int, float] | None = None) -> DataFrame:
    """Every token of ``docs`` (``doc_id``, ``tokens``) in one of the sequences returned:
    ``(sequence_id, length, n_tokens, doc_ids, pieces)``, pieces being ``(doc_id, start,
    end)`` in tokens, end exclusive.

    ``costs`` gives each permitted length and what a sequence of it costs, its length if
    not stated. Documents above the longest are cut into pieces of it and a shorter
    rest. A document without tokens (null counts as none) takes an empty piece.
    """
    costs = costs or {n: float(n) for n in LENGTHS}
    longest = max(costs)
    tokens = F.coalesce("tokens", F.lit(0)).cast("long")
    last = F.greatest(tokens - 1, F.lit(0))
    starts = F.sequence(F.lit(0).cast("long"), last, F.lit(longest).cast("long"))
    pieces = saved(
        docs.select("doc_id", tokens.alias("tokens"), F.explode(starts).alias("start")).select(
            "doc_id", "start", F.least(F.col("start") + longest, "tokens").alias("end")
        ),
        "packing-pieces",
    )
    groups = -(-pieces.count() // GROUP) or 1

    def packed(group: pd.DataFrame) -> pd.DataFrame:
        group = group.assign(size=group["end"] - group["start"])
        group = group.sort_values(["size", "doc_id", "start"], ascending=[False, True, True], ignore_index=True)
        rows = []
        ids = [None if pd.isna(id) else int(id) for id in group["doc_id"]]
        starts, ends = group["start"].tolist(), group["end"].tolist()
        for number, (length, places) in enumerate(pack(group["size"].tolist(), costs)):
            rows.append((
                f"{group['slot'].iloc[0]}-{number}", length, sum(ends[p] - starts[p] for p in places),
                [ids[p] for p in places],
                [{"doc_id": ids[p], "start": starts[p], "end": ends[p]} for p in places],
            ))
        return pd.DataFrame(rows, columns=["sequence_id", "length", "n_tokens", "doc_ids", "pieces"])

    slot = F.pmod(F.xxhash64("doc_id", "start", "end"), F.lit(groups))
    return pieces.withColumn("slot", slot).groupBy("slot").applyInPandas(
        packed,
        "sequence_id string, length long, n_tokens long, doc_ids array<long>, "
        "pieces array<struct<doc_id:long,start:long,end:long>>",
    )
