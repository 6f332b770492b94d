"""Counts against a plain version, accuracies on made-up votes, verdicts against labels."""

import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from stratus.llm import queries
from stratus.llm.quality_votes import COUNTS, RULES, counted, fit_accuracies, quality


@settings(deadline=None)
@given(st.text(alphabet=" \n\t\x1c\xa0#|<aAé.!", max_size=60))
def test_counts_equal_a_plain_count(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    runs = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + o for i, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for o in range(3)}
    counts = dict(zip(COUNTS, counted(text)))
    assert counts["n_words"] == len(words)
    assert counts["word_chars"] == sum(map(len, words))
    assert counts["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
    assert counts["n_dup_lines"] == sum(line in lines[:i] for i, line in enumerate(lines))
    assert counts["n_repeat_words"] == len(repeated)
    assert counts["n_letters"] == sum(map(str.isalpha, text))
    assert counts["n_distinct_words"] == len(set(words))
    assert counts["n_echoed_words"] == sum(a == b for a, b in zip(words, words[1:]))


def test_accuracies_of_made_up_votes_are_found():
    """Two faults in a tenth of the texts each: rules 0 and 1 catch the first, rule 2 the
    second, rule 3 votes at random on one text in two hundred."""
    rng = np.random.default_rng(5)
    fault = rng.choice(3, 20_000, p=[0.8, 0.1, 0.1])
    chance = np.array([[0.002, 0.002, 0.002, 0.005], [0.9, 0.8, 0.002, 0.005], [0.002, 0.002, 0.95, 0.005]])
    votes = np.where(rng.random((20_000, 4)) < chance[fault], -1, 1)
    votes[rng.random(votes.shape) < 0.2] = 0
    patterns, texts = np.unique(votes, axis=0, return_counts=True)
    model = fit_accuracies(patterns, texts.astype(float))
    assert abs(model.shares[0] - 0.8) < 0.03
    assert abs(model.against[1, 1] - 0.8) < 0.1 and abs(model.against[3, 2] - 0.95) < 0.1
    assert (model.against >= model.against[0]).all() and model.against[0].max() <= 0.01


def test_odd_rows(spark):
    rows = [(1, None, "x"), (1, None, "x"), (None, "", "y"), (2, "word " * 300_000, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words string")
    found = quality(docs).orderBy("n_words").collect()
    assert [r.n_words for r in found] == [0, 0, 0, 300_000]
    assert found[0].votes == [0] * len(RULES) and all(0 <= r.quality <= 1 for r in found)
    assert quality(docs.limit(0)).count() == 0


def test_agrees_with_labels_that_it_never_saw(spark, sf_dir):
    judged = queries.document_quality(spark, sf_dir).where("not base_failed")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    rates = {}
    for r in judged.drop("quality").join(labels, "doc_id").groupBy("quality", "kept").count().collect():
        rates.setdefault(r.quality, Counter())[r.kept] = r["count"]
    assert rates[1][True] >= 0.99 * rates[1].total()
    assert rates[0][False] >= 0.9 * rates[0].total()
