"""Byte-level BPE encoding and decoding with a published tokenizer file.

A text is cut at the file's special tokens, then into words by the byte-level
split pattern. In each word the bytes form a doubly linked symbol list; a
priority queue hands out the lowest merge rank first (leftmost on ties) and
entries whose symbols have since been merged are skipped as stale. Decoding
concatenates the vocabulary's byte strings and reads them as UTF-8.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
from collections.abc import Callable
from functools import cache
from itertools import chain

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Unicode white space, as the split pattern's ``\s`` means it.
SPACE = "\t-\r \x85\xa0" + "".join(
    map(chr, [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)
#: Runs the split pattern never joins across; each is split further on its own.
CHUNK = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: Byte-level pieces: contractions, letters, numbers, other marks, white space.
PIECE = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+"
)
#: Room of one half of a memory of encoded words, counted as one per character and token and a
#: fixed part per word, all of about eight bytes.
REMEMBERED, PER_WORD = 1 << 24, 32
#: Room for an id or a position beside another number in one integer.
PAIR_BITS = 32
POSITION = (1 << PAIR_BITS) - 1
#: Above the rank of any merge.
NO_MERGE = 1 << 59


def byte_symbols() -> list[str]:
    """The printable stand-in of each byte in vocabulary files: printable Latin-1
    characters stand for themselves, the other bytes for characters from 256 on."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b if b in own else next(others)) for b in range(256)]


class Remembered(dict):
    """Ids by word, encoded when first asked for. A full memory becomes the older half and a new
    one starts; words asked for again move over, the others go with the next change. Words that
    take over a hundredth of the room are never stored, so the size is bounded for any text."""

    def __init__(self, encode: Callable[[str], tuple[int, ...]], room: int = REMEMBERED):
        self.encode, self.room, self.free, self.older = encode, room, room, {}

    def __missing__(self, word: str) -> tuple[int, ...]:
        ids = self.older.get(word)
        if ids is None:
            ids = self.encode(word)
        size = len(word) + len(ids) + PER_WORD
        if 100 * size <= self.room:
            if size > self.free:
                self.older, self.free = dict(self), self.room
                self.clear()
            self.free -= size
            self[word] = ids
        return ids


class BytePairTokenizer:
    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, vocab = spec["model"], spec["model"]["vocab"]
        splitter = spec["pre_tokenizer"]
        if model["type"] != "BPE" or splitter["type"] != "ByteLevel" or splitter["add_prefix_space"]:
            raise ValueError(f"{path} is not a byte-level BPE file without prefix space")
        added = {t["content"]: t for t in spec["added_tokens"]}
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added.values()):
            raise ValueError(f"{path} has special tokens that absorb their surroundings")
        symbols = byte_symbols()
        byte_of = {c: b for b, c in enumerate(symbols)}
        self.byte_ids = [vocab[c] for c in symbols]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        # Each mergeable pair of ids, as one integer, to its rank; the merged id by rank.
        self.merges: dict[int, int] = {}
        self.merged: list[int] = []
        for rank, (a, b) in enumerate(pairs):
            self.merges[vocab[a] << PAIR_BITS | vocab[b]] = rank << PAIR_BITS
            self.merged.append(vocab[a + b])
        self.strings = {i: bytes(byte_of[c] for c in token) for token, i in vocab.items() if token not in added}
        self.special = {content: t["id"] for content, t in added.items()}
        self.strings |= {i: content.encode() for content, i in self.special.items()}
        names = sorted(map(re.escape, self.special), key=len, reverse=True)
        self.special_pattern = re.compile(f"({'|'.join(names)})") if names else None
        self.piece_ids = Remembered(self._piece_ids).__getitem__
        self.chunk_ids = Remembered(self._chunk_ids).__getitem__

    def _piece_ids(self, piece: str) -> tuple[int, ...]:
        """Merge one piece's bytes. A queue entry is a rank and the position of the
        pair's left symbol in one integer, so entries sort by rank, then position."""
        rank, merged = self.merges.get, self.merged
        symbols = [self.byte_ids[b] for b in piece.encode()]
        end = len(symbols)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        # The entry of the pair that now begins at each position.
        current = [rank(a << PAIR_BITS | b, NO_MERGE) + i for i, (a, b) in enumerate(zip(symbols, symbols[1:]))]
        current.append(NO_MERGE)
        queue = [entry for entry in current if entry < NO_MERGE]
        heapq.heapify(queue)
        while queue:
            entry = heapq.heappop(queue)
            i = entry & POSITION
            if current[i] != entry:
                continue  # stale: one of the two symbols has been merged already
            j = after[i]
            symbols[i] = symbol = merged[entry >> PAIR_BITS]
            symbols[j], current[j] = -1, NO_MERGE
            after[i] = k = after[j]
            current[i] = NO_MERGE
            if k < end:
                before[k] = i
                current[i] = entry = rank(symbol << PAIR_BITS | symbols[k], NO_MERGE) + i
                if entry < NO_MERGE:
                    heapq.heappush(queue, entry)
            h = before[i]
            if h >= 0:
                current[h] = entry = rank(symbols[h] << PAIR_BITS | symbol, NO_MERGE) + h
                if entry < NO_MERGE:
                    heapq.heappush(queue, entry)
        return tuple([s for s in symbols if s >= 0])

    def _chunk_ids(self, chunk: str) -> tuple[int, ...]:
        return tuple(chain.from_iterable(map(self.piece_ids, PIECE.findall(chunk))))

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        for part in self.special_pattern.split(text) if self.special_pattern else [text]:
            if part in self.special:
                ids.append(self.special[part])
            else:
                ids.extend(chain.from_iterable(map(self.chunk_ids, CHUNK.findall(part))))
        return ids

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.strings.__getitem__, ids)).decode("utf-8", errors="replace")


@cache
def tokenizer(path: str) -> BytePairTokenizer:
    return BytePairTokenizer(path)


def encode_texts(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """``docs`` with a column ``token_ids`` (array of int): the ids of each whole
    text, empty for a null or empty text. ``path`` must be readable on every
    executor; each Python worker loads it once."""

    @F.pandas_udf("array<int>")
    def ids(texts: pd.Series) -> pd.Series:
        encode = tokenizer(path).encode
        return pd.Series([encode(t or "") for t in texts])

    return docs.withColumn("token_ids", ids(text))


def round_trip(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """``docs`` with digests of each text's encoding and decoding, made in one pass
    so that the ids stay in the worker: ``n_tokens``, ``ids_sha256`` (of the decimal
    ids joined by commas) and ``decoded_sha256`` (of the decoded text in UTF-8)."""

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        model, rows = tokenizer(path), []
        for text in texts:
            ids = model.encode(text or "")
            decimal = ",".join(map(str, ids)).encode()
            decoded = model.decode(ids).encode()
            rows.append((len(ids), hashlib.sha256(decimal).hexdigest(), hashlib.sha256(decoded).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.withColumn("digest", digests(text)).select(
        *(F.col(f"`{c}`") for c in docs.columns), "digest.*"
    )
