"""SimHash near-duplicates: fingerprints, a binary-trie self-join within a Hamming
distance, and the groups that the links form.

Two 64-bit fingerprints that differ in at most three bits agree on one of four
16-bit bands, and the 48 bits left agree on one of four 12-bit bands. Each distinct
fingerprint is therefore sent to the 16 groups named by such a pair of bands.
A group's fingerprints form a binary trie; pairs of its nodes are walked down
together, adding up the bits in which they part, and a pair is dropped as soon as
it exceeds the distance. Exact copies share one fingerprint and never meet in the
join, and each group passes on stars instead of all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stratus.llm.components import connected_components, local_stars
from stratus.sources.storage import saved

SEED = 42
#: Node pairs walked at once; a wider front is walked in halves.
FRONT = 1 << 18
TOP_BIT = np.uint64(1 << 63)


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text's word shingles: each bit is set if it is set in over half
    of their XXH64 values. ASCII letters are lower-cased and words end at ASCII white
    space. A text of fewer words is one shingle; a text without words gives zero."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority).view(np.uint64)[0])


def trie_links(starts: np.ndarray, values: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of values within ``distance`` bits in the same group.

    ``values`` are distinct and sorted in each group; groups begin at ``starts``.
    A trie node is a range of values with a common prefix, so a node pair is two
    ranges and the number of bits in which their prefixes differ.
    """
    ends = np.append(starts[1:], len(values))
    shared = ends - starts > 1
    root = (starts[shared], ends[shared])
    stack = [(63, np.stack([*root, *root, np.zeros(len(root[0]), np.int64)]))]
    while stack:
        bit, front = stack.pop()
        while bit >= 0 and 0 < front.shape[1] <= FRONT:
            zeros = np.concatenate([[0], np.cumsum((values >> np.uint64(bit)) & np.uint64(1) == 0)])
            lo, hi, lo2, hi2, apart = front
            mid, mid2 = lo + zeros[hi] - zeros[lo], lo2 + zeros[hi2] - zeros[lo2]
            other = lo != lo2  # a node paired with itself has only one mixed pair of children
            front = np.concatenate(
                [
                    np.stack([lo, mid, lo2, mid2, apart]),
                    np.stack([mid, hi, mid2, hi2, apart]),
                    np.stack([lo, mid, mid2, hi2, apart + 1]),
                    np.stack([mid, hi, lo2, mid2, apart + 1])[:, other],
                ],
                axis=1,
            )
            lo, hi, lo2, hi2, apart = front
            alone = (lo == lo2) & (hi - lo < 2)
            front = front[:, (hi > lo) & (hi2 > lo2) & ~alone & (apart <= distance)]
            bit -= 1
        if front.shape[1] and bit < 0:
            yield front[0], front[2]
        elif front.shape[1]:
            stack += [(bit, half) for half in np.array_split(front, 2, axis=1)]


def group_links(batches: Iterator[pd.DataFrame], distance: int) -> Iterator[pd.DataFrame]:
    """Links of each whole group in batches sorted by ``band`` and ``value``; a group
    that a batch cuts is carried on to the next."""
    rest = None
    for batch in chain(batches, [None]):
        if batch is None:
            frame, rest = rest, None
        else:
            frame = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            cut = int(np.searchsorted(frame["band"].to_numpy(), frame["band"].iloc[-1]))
            frame, rest = frame.iloc[:cut], frame.iloc[cut:]
        if frame is None or len(frame) < 2:
            continue
        bands, values = frame["band"].to_numpy(), frame["value"].to_numpy()
        starts = np.flatnonzero(np.append(True, bands[1:] != bands[:-1]))
        for left, right in trie_links(starts, values.view(np.uint64) ^ TOP_BIT, distance):
            a, b = local_stars(values[left], values[right])
            yield pd.DataFrame({"a": a, "b": b})


def band_keys(value: str, distance: int) -> list:
    """One group key for each choice of a band and, in the bits left, a second band.
    Values within ``distance`` bits share at least one key."""
    bands = distance + 1
    width = 64 // bands
    rest = 64 - width
    narrow = rest // bands
    keys = []
    for i in range(bands):
        turned = f"(shiftleft({value}, {i * width}) | shiftrightunsigned({value}, {64 - i * width}))" if i else value
        for j in range(bands):
            first = F.expr(f"shiftleft(shiftrightunsigned({turned}, {rest}), {narrow})")
            second = F.expr(f"shiftrightunsigned({turned}, {j * narrow}) & {(1 << narrow) - 1}L")
            name = (i * bands + j) << (width + narrow)
            keys.append(first.bitwiseOR(second).bitwiseOR(F.lit(name).cast("long")))
    return keys


def links_within(values: DataFrame, distance: int) -> DataFrame:
    """Links ``(a, b)`` that connect the distinct 64-bit ``value`` rows as all pairs
    within ``distance`` (1 to 7) bits would."""
    keyed = values.select(F.explode(F.array(*band_keys("value", distance))).alias("band"), "value")
    return (
        keyed.repartition("band")
        .sortWithinPartitions("band", "value")
        .mapInPandas(lambda batches: group_links(batches, distance), "a long, b long")
    )


def near_duplicates(
    docs: DataFrame, id: str = "doc_id", text: str = "text", shingle_words: int = 3, distance: int = 3
) -> DataFrame:
    """One row ``(doc_id, fingerprint, component_id)`` per row of ``docs``.

    Documents whose fingerprints differ in at most ``distance`` bits are linked;
    ``component_id`` is the smallest id reachable over links. Null and empty texts
    have fingerprint zero and are linked like any others. Rows that repeat an id
    each get a row. A null id never names a group unless all its ids are null.
    """

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        prints = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64)
        return pd.Series(prints.view(np.int64))

    prints = saved(docs.select(F.col(f"`{id}`").alias("doc_id"), simhash(f"`{text}`").alias("value")), "simhash")
    first = prints.groupBy("value").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(links_within(first.select("value"), distance))
    rooted = first.join(roots, F.col("value") == F.col("node"), "left").select(
        "value", "first_id", F.coalesce("root", "value").alias("root")
    )
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(lowest, "root").select("value", "component_id")
    return prints.join(groups, "value").select(
        "doc_id", F.lower(F.lpad(F.hex("value"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` (with ``doc_id`` and ``text``) without near-duplicates: of each group the
    document with the smallest id stays. Rows without an id all stay."""
    copies = near_duplicates(docs, shingle_words=shingle_words, distance=distance)
    copies = copies.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti")
