"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of plus and minus ones. A letter n-gram binds
its letters: their vectors, each turned by its distance from the end, are multiplied
component by component. A text bundles the vectors of all its n-grams, a language
those of its example texts, and a text gets the language whose profile has the
greatest cosine with it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache, lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DIMENSIONS, NGRAM = 512, 3
#: Texts whose distinct n-grams are gathered, and n-grams bound together at once.
TEXTS, BOUND = 64, 1 << 15
#: Bits of a code point in an n-gram's integer code.
BITS = 21
UNDETERMINED = "und"


@cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


@lru_cache(1 << 13)
def letter_vector(code: int) -> np.ndarray:
    return np.random.default_rng(code).choice(np.array([-1, 1], np.float32), DIMENSIONS)


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of a whole text's letter n-grams, lower-cased. Each run of other
    characters, and either end of the text, counts as one word boundary. A text without
    letters has none."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le"), np.uint32).astype(np.int64)
    letters = _is_letter()[codes]
    if not letters.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    codes = np.concatenate([[0], np.where(letters, codes, 0), [0]])
    codes = codes[(codes > 0) | np.append(True, codes[:-1] > 0)]
    count = len(codes) - NGRAM + 1
    ngrams = np.zeros(count, np.int64)
    for i in range(NGRAM):
        ngrams = ngrams << BITS | codes[i : i + count]
    return np.unique(ngrams, return_counts=True)


def ngram_vectors(ngrams: np.ndarray) -> np.ndarray:
    """One row per n-gram: its letters' vectors, turned by place and multiplied."""
    bound = np.ones((len(ngrams), DIMENSIONS), np.float32)
    for place in range(NGRAM):
        codes, at = np.unique(ngrams >> (BITS * place) & ((1 << BITS) - 1), return_inverse=True)
        bound *= np.roll([letter_vector(int(c)) for c in codes], place, axis=1)[at]
    return bound


def text_vectors(texts: pd.Series) -> np.ndarray:
    """One row of length one per text; zeros for a text without letters."""
    rows = np.zeros((len(texts), DIMENSIONS), np.float32)
    for start in range(0, len(texts), TEXTS):
        counted = [ngram_counts(t) for t in texts.iloc[start : start + TEXTS]]
        ngrams = np.unique(np.concatenate([c[0] for c in counted]))
        for first in range(0, len(ngrams), BOUND):
            part = ngrams[first : first + BOUND]
            bound = ngram_vectors(part)
            for i, (own, counts) in enumerate(counted, start):
                here = slice(*np.searchsorted(own, [part[0], part[-1] + 1]))
                rows[i] += counts[here].astype(np.float32) @ bound[np.searchsorted(part, own[here])]
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@dataclass(frozen=True)
class LanguageProfiles:
    languages: list[str]
    vectors: np.ndarray


def learn_profiles(docs: DataFrame, per_language: int = 400) -> LanguageProfiles:
    """Profiles from ``docs`` (``doc_id``, ``text``, ``lang``) with a language: at most
    ``per_language`` texts of each, picked by a hash of the id."""
    ids = docs.where("lang is not null").select("lang", "doc_id")
    # Hashes as evenly spread numbers from 0 to 1: a cut at four times the share needed
    # leaves enough texts, and few enough to rank those of one language in one task.
    spot = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / float(1 << 53)
    sizes = ids.groupBy("lang").agg(F.count("*").alias("texts"))
    few = ids.withColumn("spot", spot).join(F.broadcast(sizes), "lang").where(F.col("spot") * F.col("texts") < 4 * per_language)
    order = Window.partitionBy("lang").orderBy("spot", "doc_id")
    picked = few.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language)
    examples = docs.select("doc_id", "text").join(F.broadcast(picked.select("doc_id", "lang")), "doc_id")

    def bundle(batches):
        for batch in batches:
            vectors = text_vectors(batch["text"])
            for lang, at in batch.groupby("lang").indices.items():
                yield pd.DataFrame({"lang": [lang], "vector": [vectors[at].sum(axis=0)]})

    sums: dict[str, np.ndarray] = {}
    # At most one short row per example text.
    for row in examples.mapInPandas(bundle, "lang string, vector array<float>").collect():
        sums[row.lang] = sums.get(row.lang, 0) + np.asarray(row.vector, np.float32)
    languages = sorted(sums)
    vectors = np.array([sums[lang] for lang in languages], np.float32).reshape(-1, DIMENSIONS)
    return LanguageProfiles(languages, vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9))


def language(profiles: LanguageProfiles, text: str = "text") -> Column:
    """A struct ``(lang_pred, score)``: the nearest profile's language and the cosine,
    negative ones as zero. Texts without letters, nulls included, and all texts when no
    language was learned are ``und`` with score 0."""

    @F.pandas_udf("lang_pred string, score double")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        vectors = text_vectors(texts)
        cosines = np.column_stack([vectors @ profiles.vectors.T, np.zeros(len(texts))])
        known = vectors.any(axis=1) & (len(profiles.languages) > 0)
        best = np.where(known, cosines[:, :-1].argmax(axis=1) if profiles.languages else 0, -1)
        names = np.array([*profiles.languages, UNDETERMINED], object)
        return pd.DataFrame(
            {"lang_pred": names[best], "score": np.clip(cosines[np.arange(len(best)), best], 0, 1).astype(float)}
        )

    return nearest(F.col(f"`{text}`"))
