"""Alignment of two tokenizers over a corpus.

Both tokenizers cut a text into byte ranges. Where ranges of both end together the text
falls into groups, and the two tokens that end there are linked. How often a pair of token
ids is linked over the whole corpus tells which tokens of the one vocabulary stand for a
token of the other.

Linked tokens end together, so the bytes of one end with the bytes of the other. The
vocabularies alone therefore bound the number of distinct pairs, whatever the corpus: at
most one pair for each ending of each entry, some hundred thousand in all. That makes it
safe to hash the pairs and to hold their counts in one vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame

from stratus.llm.perfect_hash import PerfectHash
from stratus.llm.rank_tokenizer import encoder, encoding
from stratus.sources.storage import saved

#: Links gathered before equal ones are added up.
PORTION = 1_000_000


def piece_bytes(pieces: sentencepiece.SentencePieceProcessor, id: int) -> bytes:
    """The bytes that a piece stands for: one byte for ``<0xHH>``, text for the others."""
    piece = pieces.id_to_piece(id)
    return bytes([int(piece[3:5], 16)]) if pieces.is_byte(id) else piece.replace("▁", " ").encode()


@dataclass(frozen=True)
class Alignment:
    """Token ids of one text in both vocabularies, and the places of the linked tokens."""

    a: np.ndarray
    b: np.ndarray
    linked_a: np.ndarray
    linked_b: np.ndarray

    def groups(self, names_a: np.ndarray, names_b: np.ndarray) -> str:
        """``a1,a2|b1;a3|b2,b3``: the tokens of each group. ``names_*`` holds each id's text
        followed by a comma, and in its second row by what closes its side of a group."""
        ends_a, ends_b = np.zeros(len(self.a), int), np.zeros(len(self.b), int)
        ends_a[self.linked_a] = ends_b[self.linked_b] = 1
        group_a, group_b = np.cumsum(ends_a) - ends_a, np.cumsum(ends_b) - ends_b
        parts = np.empty(len(self.a) + len(self.b), object)
        parts[np.arange(len(self.a)) + np.append(0, self.linked_b + 1)[group_a]] = names_a[ends_a, self.a]
        parts[np.arange(len(self.b)) + self.linked_a[group_b] + 1] = names_b[ends_b, self.b]
        return "".join(parts.tolist())[:-1]


class Aligner:
    """``ranks`` is the file of a byte-level vocabulary (A), ``pieces`` that of a
    sentence-piece one (B), which puts a space before every text."""

    def __init__(self, ranks: str, pieces: str):
        self.encode_a, self.decode_a = encoder(ranks), encoding(ranks).decode_bytes
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=pieces)
        self.bytes_b = [piece_bytes(self.pieces, id) for id in range(self.pieces.get_piece_size())]
        bytes_a = {id: len(encoding(ranks).decode_single_token_bytes(id)) for id in range(encoding(ranks).n_vocab)}
        self.length_a = np.array(list(bytes_a.values()))
        self.length_b = np.array([len(b) for b in self.bytes_b])
        self.names_a, self.names_b = (
            np.array([[f"{id}{end}" for id in range(count)] for end in ends], object)
            for count, ends in ((len(self.length_a), ",|"), (len(self.length_b), ",;"))
        )

    def align(self, text: str | None) -> Alignment | None:
        """None for a null or empty text and for one that a tokenizer does not give back
        byte for byte."""
        if not text:
            return None
        spaced = " " + text
        a, b = self.encode_a(spaced), self.pieces.encode(text)
        whole = spaced.encode()
        if self.decode_a(a) != whole or b"".join([self.bytes_b[id] for id in b]) != whole:
            return None
        a, b = np.array(a), np.array(b)
        ends_a, ends_b = np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b])
        place = np.searchsorted(ends_a, ends_b)
        linked_b = np.flatnonzero(ends_a[place] == ends_b)
        return Alignment(a, b, place[linked_b], linked_b)

    def pairs(self, alignment: Alignment) -> np.ndarray:
        """One number for the two ids of each link."""
        return alignment.a[alignment.linked_a] * len(self.length_b) + alignment.b[alignment.linked_b]


@cache
def aligner(ranks: str, pieces: str) -> Aligner:
    return Aligner(ranks, pieces)


def _added_up(pairs: list[np.ndarray], counts: list[np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    distinct, at = np.unique(np.concatenate(pairs), return_inverse=True)
    total = np.zeros(len(distinct), np.int64)
    np.add.at(total, at, np.concatenate(counts))
    return [distinct], [total]


@dataclass(frozen=True)
class LinkCounts:
    """How many links of a corpus hold each pair of ids, and the highest count of each B id."""

    pairs: PerfectHash
    counts: np.ndarray
    highest: np.ndarray

    def of(self, pairs: np.ndarray) -> np.ndarray:
        """0 for pairs that the corpus does not hold."""
        places = self.pairs.places(pairs)
        return np.where(places >= 0, self.counts[places], 0) if len(self.counts) else np.zeros(len(pairs), np.int64)


def count_links(docs: DataFrame, ranks: str, pieces: str, text: str = "text") -> LinkCounts:
    """Counts the links of every whole text of ``docs``.

    Each task adds up its own links; the distinct pairs are hashed, each task's sums become
    a vector with one count per pair, and the vectors are added up in a tree.
    """

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, counts, gathered = [np.empty(0, np.int64)], [np.empty(0, np.int64)], 0
        align = aligner(ranks, pieces)
        for batch in batches:
            for alignment in filter(None, map(align.align, batch["text"])):
                found.append(align.pairs(alignment))
                counts.append(np.ones(len(found[-1]), np.int64))
                gathered += len(found[-1])
                if gathered >= PORTION:
                    (found, counts), gathered = _added_up(found, counts), 0
        (found,), (counts,) = _added_up(found, counts)
        yield pd.DataFrame({"pair": found, "n": counts})

    def vector(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(hashed), np.int64)
        for batch in batches:
            np.add.at(total, hashed.places(batch["pair"].to_numpy()), batch["n"].to_numpy())
        yield pd.DataFrame({"counts": [total.tobytes()]})

    links = saved(docs.selectExpr(f"`{text}` as text").mapInPandas(linked, "pair long, n long"), "token-links")
    hashed = PerfectHash(links.select("pair").distinct().toPandas()["pair"].to_numpy())
    counts = np.zeros(0, np.int64)
    if len(hashed):
        vectors = links.mapInPandas(vector, "counts binary").rdd
        counts = vectors.map(lambda row: np.frombuffer(row["counts"], np.int64)).treeReduce(np.add)
    vocabulary = len(aligner(ranks, pieces).length_b)
    highest = np.zeros(vocabulary, np.int64)
    np.maximum.at(highest, hashed.keys % vocabulary, counts)
    return LinkCounts(hashed, counts, highest)


def aligned(docs: DataFrame, ranks: str, pieces: str, counts: LinkCounts) -> DataFrame:
    """Aligns every whole text of ``docs`` (``doc_id``, ``text``) and looks its links up in
    ``counts``: ``(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups)``.

    ``n_best`` counts links whose count is the highest of their B id, ``count_sum`` adds the
    counts up over the links, and ``groups`` lists the ids as ``a1,a2|b1;a3|b2,b3``. A text
    that is null, empty or not given back byte for byte by a tokenizer has zeros and empty
    groups. Repeated rows and null ids are kept; other columns are ignored.
    """

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        align = aligner(ranks, pieces)
        for batch in batches:
            found = []
            for alignment in map(align.align, batch["text"]):
                if alignment is None:
                    found.append((0, 0, 0, 0, 0, 0, ""))
                    continue
                n = counts.of(align.pairs(alignment))
                best = n == counts.highest[alignment.b[alignment.linked_b]]
                found.append((
                    len(alignment.a), len(alignment.b), len(n), len(n), int(best.sum()), int(n.sum()),
                    alignment.groups(align.names_a, align.names_b),
                ))
            columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
            result = pd.DataFrame(found, columns=columns)
            result.insert(0, "doc_id", batch["doc_id"].array)
            yield result

    return docs.select("doc_id", "text").mapInPandas(
        rows, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
    )
