"""Text quality by rules that vote.

Each rule looks at one ratio of a text and votes for it, against it or not at all. How far
a rule can be trusted is not set by hand: expectation-maximisation over the votes of the
whole corpus estimates how often its votes are right on good and on bad texts. A text's
votes then give the probability that it is good, so one weak rule cannot reject it alone.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.sources.storage import saved

#: The characters between words.
SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
SENTENCE_ENDS = ".!?…。！？\"'”’»)"

COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_ended_lines",
    "n_letters", "n_capitals", "n_distinct_words", "n_echoed_words",
)


@cache
def _kinds() -> np.ndarray:
    """For each code point: 0 other, 1 between words, 2 symbol, 3 letter, 4 capital letter."""
    letters = [chr(c) if c < 0xD800 or c > 0xDFFF else " " for c in range(0x110000)]
    kinds = np.array([3 * c.isalpha() + (c.isalpha() and c.isupper()) for c in letters], np.uint8)
    for kind, characters in enumerate((SPACE, SYMBOLS), 1):
        kinds[[ord(c) for c in characters]] = kind
    return kinds


def repeated_words(words: np.ndarray, n_distinct: int) -> int:
    """Words, given as numbers below ``n_distinct``, that stand in a run of three words
    found twice or more."""
    if len(words) < 4:
        return 0
    pairs = np.unique(words[:-1] * n_distinct + words[1:], return_inverse=True)[1]
    _, run, times = np.unique(pairs[:-1] * n_distinct + words[2:], return_inverse=True, return_counts=True)
    repeated, covered = times[run] > 1, np.zeros(len(words), bool)
    for offset in range(3):
        covered[offset : len(words) - 2 + offset] |= repeated
    return int(covered.sum())


def counted(text: str | None) -> tuple[int, ...]:
    """The ``COUNTS`` of a whole text; all 0 for null."""
    if not text:
        return (0,) * len(COUNTS)
    encoded = text.encode()
    kinds = np.bincount(_kinds()[np.frombuffer(text.encode("utf-32-le"), np.uint32)], minlength=5).tolist()
    numbers: dict[bytes, int] = {}
    words = np.array([numbers.setdefault(word, len(numbers)) for word in encoded.split()], np.int64)
    lines = [line for line in text.split("\n") if line.strip(SPACE)]
    ended = sum(line.rstrip(SPACE)[-1] in SENTENCE_ENDS for line in lines)
    return (
        len(words), len(text) - kinds[1], kinds[2], len(lines) - len(set(lines)), repeated_words(words, len(numbers)),
        len(lines), ended, kinds[3] + kinds[4], kinds[4], len(numbers), int((words[1:] == words[:-1]).sum()),
    )


def text_counts(text: str = "text") -> Column:
    """A struct of the ``COUNTS`` of each whole text."""

    @F.pandas_udf(", ".join(f"{name} long" for name in COUNTS))
    def count(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([counted(t) for t in texts], columns=COUNTS, dtype="int64")

    return count(F.col(f"`{text}`"))


@dataclass(frozen=True)
class Rule:
    """Votes for a text whose ``ratio`` lies in ``good``, against it outside ``fair``, and
    abstains between the two or where the ratio is null."""

    ratio: Callable[[Column], Column]
    good: tuple[float, float]
    fair: tuple[float, float]

    def vote(self, counts: Column) -> Column:
        ratio = self.ratio(counts)
        return F.when(ratio.between(*self.good), 1).when(~ratio.between(*self.fair), -1).otherwise(0)


def _share(part: str, whole: str, least: int = 1, most: int = 2**62) -> Callable[[Column], Column]:
    """``part`` per ``whole``; null where there are fewer than ``least`` or over ``most``."""
    return lambda counts: F.when(counts[whole].between(least, most), counts[part] / counts[whole])


RULES = {
    "word_length": Rule(_share("word_chars", "n_words"), (3.5, 8), (3, 10)),
    "symbols": Rule(_share("n_symbols", "n_words"), (0, 0.02), (0, 0.1)),
    "letters": Rule(_share("n_letters", "word_chars"), (0.85, 1), (0.7, 1)),
    "capitals": Rule(_share("n_capitals", "n_letters"), (0, 0.15), (0, 0.4)),
    "sentence_ends": Rule(_share("n_ended_lines", "n_lines"), (0.7, 1), (0.1, 1)),
    "equal_lines": Rule(_share("n_dup_lines", "n_lines", least=10), (0, 0.1), (0, 0.3)),
    "equal_runs": Rule(_share("n_repeat_words", "n_words"), (0, 0.2), (0, 0.5)),
    "echoes": Rule(_share("n_echoed_words", "n_words"), (0, 0.03), (0, 0.15)),
    # Long texts repeat their words by nature.
    "variety": Rule(_share("n_distinct_words", "n_words", least=50, most=2000), (0.4, 1), (0.2, 1)),
}


def votes(counts: Column) -> Column:
    """An array with each rule's vote: 1, -1 or 0."""
    return F.array(*(rule.vote(counts) for rule in RULES.values()))


@dataclass(frozen=True)
class RuleAccuracies:
    """How often each rule votes against texts of each class, where it votes: good texts
    first, then one class for each kind of fault. ``shares`` are those of the classes."""

    shares: np.ndarray
    against: np.ndarray

    def odds(self, vote: int) -> np.ndarray:
        """What such a vote adds to the log odds of each class against good texts, per rule."""
        chance = self.against if vote < 0 else 1 - self.against
        return np.log(chance / chance[0])

    def probability(self, votes: Column) -> Column:
        """Chance that a text with these votes is good."""
        faulty = []
        for share, up, down in zip(np.log(self.shares / self.shares[0]), self.odds(1), self.odds(-1)):
            parts = [
                F.when(votes[rule] == 1, float(u)).when(votes[rule] == -1, float(d)).otherwise(0.0)
                for rule, (u, d) in enumerate(zip(up, down))
            ]
            faulty.append(F.exp(reduce(Column.__add__, parts, F.lit(float(share)))))
        return 1 / reduce(Column.__add__, faulty)


def fit_accuracies(patterns: np.ndarray, texts: np.ndarray, strictness: float = 0.01, rounds: int = 200) -> RuleAccuracies:
    """Accuracies that explain best how many ``texts`` show each row of votes in ``patterns``.

    Texts fail in different ways, and rules that catch the same fault vote alike. So there
    is one class of faulty texts per rule, which starts as those that this rule catches, and
    the rounds find out which other rules catch them too. Its own rule always catches half
    of them at least, so that no class fills up with texts that nothing speaks against.

    A rule faults at most the share ``strictness`` of good texts and never fewer of the faulty
    ones, so that a vote against a text cannot speak for it. A few added votes keep chances
    off 0 and 1.
    """
    for_it, against = (patterns == 1).astype(float), (patterns == -1).astype(float)
    rules = patterns.shape[1]
    shares = np.append(0.8, np.full(rules, 0.2 / rules))
    chances = np.vstack([np.full(rules, strictness), np.where(np.eye(rules) == 1, 0.9, 0.1)])
    own = np.vstack([np.zeros(rules), 0.5 * np.eye(rules)])
    for _ in range(rounds):
        fit = np.log(shares) + for_it @ np.log(1 - chances).T + against @ np.log(chances).T
        members = np.exp(fit - fit.max(axis=1, keepdims=True))
        members *= (texts / members.sum(axis=1))[:, None]
        shares = (members.sum(axis=0) + 1) / (texts.sum() + rules + 1)
        chances = (members.T @ against + 0.1) / (members.T @ (for_it + against) + 1)
        chances[0] = np.minimum(chances[0], strictness)
        chances = np.maximum(np.maximum(chances, chances[0]), own)
    return RuleAccuracies(shares, chances)


def learn_accuracies(voted: DataFrame, column: str = "votes") -> RuleAccuracies:
    """Accuracies from the votes of all rows of ``voted``. Only the number of texts per row of
    votes reaches the driver, at most three to the power of the number of rules."""
    seen = voted.groupBy(column).count().orderBy(column).collect()
    patterns = np.array([row[column] for row in seen]).reshape(-1, len(RULES))
    return fit_accuracies(patterns, np.array([row["count"] for row in seen], float))


def quality(docs: DataFrame) -> DataFrame:
    """Judges every whole text of ``docs`` (``doc_id``, ``text``) by rules weighed on all of
    them: ``(doc_id, votes, quality)`` and the ``COUNTS``.

    ``quality`` is the chance that the text is good. A null text counts as empty; rules
    abstain on it, so that it has the overall share of good texts. Repeated rows and null
    ids are kept, other columns are ignored. Texts are read once; the counts are written
    and serve both the estimate and the verdict.
    """
    counts = saved(docs.select("doc_id", text_counts().alias("counts")), "text-counts")
    voted = counts.withColumn("votes", votes(F.col("counts")))
    accuracies = learn_accuracies(voted)
    return voted.select("doc_id", "votes", accuracies.probability(F.col("votes")).alias("quality"), "counts.*")
