"""Byte-level tokenizers stored as ranks, safe for texts of any length."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable
from functools import cache

import tiktoken

#: Split pattern of byte-level vocabularies that are stored as ranks.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Longer white space overflows the stack of the split pattern's lookahead. The pattern's
#: own white space leaves out the four separators that Python's includes.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{10000,}")


@cache
def encoding(path: str, split: str = SPLIT) -> tiktoken.Encoding:
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=split, mergeable_ranks=ranks, special_tokens={})


@cache
def encoder(path: str) -> Callable[[str], list[int]]:
    """The function from a text to its token ids under the rank file ``path``."""
    words, whole = encoding(path).encode_ordinary, encoding(path, r"(?s).+").encode_ordinary

    def encode(text: str) -> list[int]:
        ids, at = [], 0
        for space in LONG_SPACE.finditer(text) if len(text) >= 10000 else ():
            # White space is one piece, but for its last character if a word follows.
            end = space.end() - (space.end() < len(text))
            ids += words(text[at : space.start()]) + whole(text[space.start() : end])
            at = end
        return ids + words(text[at:])

    return encode
