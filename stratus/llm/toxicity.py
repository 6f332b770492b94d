"""Toxicity by nearest labelled examples.

A bounded sample of labelled texts is turned into TF-IDF vectors over all their words,
each word weighted by how much its use depends on the label, and put in an inverted
index. A text's most similar examples by exact cosine vote with their similarity; the
toxic ones among them are returned as evidence.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W_]+")
#: Weight of a word whose use tells nothing about the label.
LEAST = 1e-6
#: Examples in a block of the inverted index.
BLOCK = 64
#: Sums over the inverted index are this exact at least.
SLACK = 1e-5


def word_counts(text: str | None) -> Counter:
    return Counter(WORD.findall((text or "").lower()))


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places of all ranges, one range after the other."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


class ExampleIndex:
    """``vectors`` gives each example's counts of the words numbered by ``words``, ``idf``
    the weight of each word.

    The inverted index lists, for each word, the examples that hold it, those with the
    greatest weight first, in blocks that know their greatest weight. Next to it stand the
    vectors themselves.
    """

    def __init__(self, words: dict[str, int], idf: np.ndarray, vectors: Iterable[dict[int, int]],
                 ids: np.ndarray, toxic: np.ndarray, rate_without_words: float):
        self.words, self.idf, self.rate_without_words = words, idf, rate_without_words
        self.ids, self.toxic = ids, toxic
        self.rate = float(toxic.mean()) if len(ids) else rate_without_words
        weighted = [self._weights(counts) for counts in vectors]
        self.sizes = np.array([len(own) for own, _ in weighted], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.held = np.concatenate([np.empty(0, np.int64), *(own for own, _ in weighted)]).astype(np.int32)
        self.weights = np.concatenate([np.empty(0), *(w for _, w in weighted)])
        order = np.lexsort([-self.weights, self.held])
        self.places = np.repeat(np.arange(len(weighted), dtype=np.int32), self.sizes)[order]
        self.listed = self.weights[order].astype(np.float32)
        postings = np.bincount(self.held, minlength=len(words))
        self.n_blocks = -(-postings // BLOCK)
        self.first_block = np.cumsum(self.n_blocks) - self.n_blocks
        ends = np.repeat(np.cumsum(postings), self.n_blocks)
        within = np.arange(len(ends)) - np.repeat(self.first_block, self.n_blocks)
        self.block_starts = np.repeat(np.cumsum(postings) - postings, self.n_blocks) + within * BLOCK
        self.block_sizes = np.minimum(BLOCK, ends - self.block_starts)

    def _weights(self, counts: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
        """Words and their TF-IDF weights, scaled to a vector of length one."""
        words = np.fromiter(counts, np.int64, len(counts))
        weights = (1 + np.log(np.fromiter(counts.values(), float, len(counts)))) * self.idf[words]
        return words, weights / np.linalg.norm(weights)

    def _possible(self, words: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
        """Examples that may be among the ``k`` most similar ones.

        Blocks are read in the order of the most that they can add. What the next unread block
        of each word can add bounds what any example still lacks; once that leaves few
        examples that can reach the k-th best, the other blocks are skipped.
        """
        counts = self.n_blocks[words]
        blocks, weight = spread(self.first_block[words], counts), np.repeat(weights, counts)
        most = weight * self.listed[self.block_starts[blocks]]
        following = np.append(most[1:], 0)
        following[np.cumsum(counts) - 1] = 0
        order = np.argsort(-most, kind="stable")
        lacking = np.maximum(np.cumsum((most - following)[order][::-1])[::-1] - (most - following)[order], 0)
        sums, read = np.zeros(len(self.ids)), 0
        for share in (0.1, 0.03, 0.01, 0.003, 0):
            until = min(np.searchsorted(-lacking, -share * lacking[0]) + 1, len(order)) if share else len(order)
            new = order[read:until]
            sizes = self.block_sizes[blocks[new]]
            at = spread(self.block_starts[blocks[new]], sizes)
            sums += np.bincount(self.places[at], self.listed[at] * np.repeat(weight[new], sizes), len(sums))
            read = max(read, until)
            kth = np.partition(sums, -k)[-k] if k < len(sums) else 0
            possible = np.flatnonzero((sums + lacking[read - 1] >= kth - SLACK) & ((sums > 0) | (read < len(order))))
            if len(possible) <= 4 * k:
                break
        return possible

    def nearest(self, counts: dict[int, int], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the ``k`` most similar examples, ties to the smaller id."""
        words, weights = self._weights(counts)
        found = self._possible(words, weights, k)
        query = np.zeros(len(self.words))
        query[words] = weights
        at = spread(self.starts[found], self.sizes[found])
        parts = self.weights[at] * query[self.held[at]]
        cosines = np.bincount(np.repeat(np.arange(len(found)), self.sizes[found]), parts, len(found))
        best = np.lexsort([self.ids[found], -cosines.round(12)])[:k]
        return found[best], cosines[best]

    def score(self, text: str | None, k: int) -> tuple[float, list[int]]:
        """Chance that the text is toxic, and the ids of the toxic examples that say so.
        One vote goes to the examples' overall rate. A text without any of the words gets
        the rate of the examples that have none either."""
        counts = {self.words[w]: n for w, n in word_counts(text).items() if w in self.words}
        if not counts:
            return self.rate_without_words, []
        places, cosines = self.nearest(counts, k)
        toxic = self.toxic[places]
        return float((cosines @ toxic + self.rate) / (cosines.sum() + 1)), self.ids[places[toxic > 0]].tolist()


def dependence(texts: np.ndarray, toxic_texts: np.ndarray, rate: float) -> np.ndarray:
    """Log-likelihood ratio of words in so many texts, so many of them toxic, against use
    at the overall ``rate``."""
    parts = [(toxic_texts, texts * rate), (texts - toxic_texts, texts * (1 - rate))]
    ratios = [np.where(seen > 0, seen, 1) / np.where(seen > 0, expected, 1) for seen, expected in parts]
    return 2 * sum(seen * np.log(ratio) for (seen, _), ratio in zip(parts, ratios))


def learn_examples(labelled: DataFrame, docs: DataFrame, examples: int = 10_000) -> ExampleIndex:
    """An index over every word of at most ``examples`` rows of ``labelled`` (``doc_id``,
    ``toxic`` 0 or 1), picked by a hash of the id, with their texts in ``docs``."""
    picked = labelled.where("toxic is not null and doc_id is not null").select("doc_id", "toxic")
    picked = picked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples)

    def terms(batches):
        for batch in batches:
            counted = [word_counts(text) for text in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "toxic": batch["toxic"],
                "words": [" ".join(counts) for counts in counted],
                "counts": [list(counts.values()) for counts in counted],
            })

    texts = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    rows = texts.mapInPandas(terms, "doc_id long, toxic long, words string, counts array<int>").collect()
    rows = list({row.doc_id: row for row in sorted(rows)}.values())
    if not rows:
        return ExampleIndex({}, np.empty(0), [], np.empty(0, np.int64), np.empty(0), 0.0)
    rate = sum(row.toxic for row in rows) / len(rows)
    wordless = [row.toxic for row in rows if not row.words]
    rows = [row for row in rows if row.words]
    numbered: dict[str, int] = {}
    held = [np.array([numbered.setdefault(w, len(numbered)) for w in row.words.split(" ")]) for row in rows]
    toxic = np.array([row.toxic for row in rows], float)
    every = np.concatenate([np.empty(0, np.int64), *held])
    frequency = np.bincount(every, minlength=len(numbered)).astype(float)
    toxic_texts = np.bincount(every, np.repeat(toxic, [len(own) for own in held]), len(numbered))
    # Squared, as a long text has hundreds of words that depend on the label by chance alone.
    telling = dependence(frequency, toxic_texts, rate) ** 2 + LEAST
    return ExampleIndex(
        numbered, np.log(1 + len(rows) / frequency) * telling,
        (dict(zip(own.tolist(), row.counts)) for own, row in zip(held, rows)),
        np.array([row.doc_id for row in rows], np.int64), toxic, (sum(wordless) + rate) / (len(wordless) + 1),
    )


def toxicity(index: ExampleIndex, text: str = "text", k: int = 25) -> Column:
    """A struct ``(score, evidence)`` for each whole text: its chance of being toxic and
    the ids of the toxic examples among its ``k`` nearest. Null counts as empty."""
    @F.pandas_udf("score double, evidence array<long>")
    def scored(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([index.score(t, k) for t in texts], columns=["score", "evidence"])

    return scored(F.col(f"`{text}`"))
