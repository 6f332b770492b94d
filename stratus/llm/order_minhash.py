"""Order MinHash fingerprints, whose likeness follows edit distance.

The k-mers of a text are numbered by occurrence, so that a repeated k-mer counts
each time. For each of many hash functions the smallest few are selected, put in
the order in which they stand in the text, and hashed together. Two texts agree on
an entry only if they share the selected k-mers and their order, so moved or
rewritten passages lower the likeness where a plain MinHash would not notice.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

KMER, SELECTED, ENTRIES = 12, 2, 64
#: Hex digits of an entry.
DIGITS = 4
#: Hash values held at once; long texts take fewer functions at a time.
CELLS = 1 << 17
ODD = np.uint64(0x9E3779B97F4A7C15)
_random = np.random.default_rng(7)
MASKS = _random.integers(1 << 32, size=(ENTRIES, 1), dtype=np.uint32)
FACTORS = _random.integers(1 << 31, size=(ENTRIES, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def numbered_kmers(text: str) -> np.ndarray:
    """A 32-bit hash of each k-mer together with its occurrence number, in text order.
    A text shorter than a k-mer is one k-mer."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    size = min(KMER, len(codes))
    count = len(codes) - size + 1
    hashes = np.zeros(count, np.uint64)
    for i in range(size):
        hashes += codes[i : i + count]
        hashes *= ODD
    # Sorting hash and position in one integer brings equal k-mers together in text order.
    bits = np.uint64(count.bit_length())
    keys = np.sort((hashes >> bits << bits) | np.arange(count, dtype=np.uint64))
    positions = (keys & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    new = np.append(True, keys[1:] >> bits != keys[:-1] >> bits)
    at = np.arange(count)
    occurrence = np.empty(count, np.uint64)
    occurrence[positions] = at - np.maximum.accumulate(np.where(new, at, 0))
    mixed = (hashes ^ (hashes >> np.uint64(29)) ^ occurrence) * ODD
    return (mixed >> np.uint64(32)).astype(np.uint32)


def order_minhash(text: str | None) -> str:
    """The fingerprint of a whole text in hex; a null or empty text has all zeros."""
    if not text:
        return "0" * (ENTRIES * DIGITS)
    kmers = numbered_kmers(text)
    step = max(1, CELLS // len(kmers))
    chosen = np.empty((ENTRIES, SELECTED), np.int64)
    for i in range(0, ENTRIES, step):
        ranks = (kmers ^ MASKS[i : i + step]) * FACTORS[i : i + step]
        rows = np.arange(len(ranks))
        for j in range(SELECTED):
            chosen[i : i + step, j] = smallest = ranks.argmin(axis=1)
            ranks[rows, smallest] = np.iinfo(np.uint32).max
    chosen.sort(axis=1)
    entries = np.zeros(ENTRIES, np.uint64)
    for j in range(SELECTED):
        entries = (entries + kmers[chosen[:, j]] + np.uint64(1)) * ODD
    return (entries >> np.uint64(64 - 4 * DIGITS)).astype(">u2").tobytes().hex()


@F.pandas_udf(StringType())
def order_fingerprint(texts: pd.Series) -> pd.Series:
    return pd.Series([order_minhash(t) for t in texts], dtype=object)


def likeness(a: str, b: str) -> Column:
    """Share of entries on which two fingerprints agree, 0 to 1."""
    entry = lambda column, i: F.substring(F.col(column), i * DIGITS + 1, F.lit(DIGITS))
    same = F.filter(F.sequence(F.lit(0), F.lit(ENTRIES - 1)), lambda i: entry(a, i) == entry(b, i))
    return F.size(same) / ENTRIES
