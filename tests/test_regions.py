"""Neighbouring cities: gaps filled from them, and keys that mean one place."""

import random

import numpy as np
import pytest

from stratus.operators import gaps
from stratus.plans import bronze
from tests.compare import assert_same_rows, rows_of


def km(a, b):
    (lat1, lon1), (lat2, lon2) = np.radians(a), np.radians(b)
    h = np.sin((lat2 - lat1) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    return float(2 * 6371 * np.arcsin(np.sqrt(h)))


def test_days_with_few_reports_look_further(spark, small_dir, monkeypatch):
    gold = bronze.combined_gold(spark, small_dir)
    expected = rows_of(gaps.filled_gaps(gold))
    monkeypatch.setattr(gaps, "LOOK_AT", 2)
    assert_same_rows(rows_of(gaps.filled_gaps(gold)), expected)


def test_neighbours_beat_the_plain_mean(spark, sf_dir):
    error = gaps.held_out_error(bronze.combined_gold(spark, sf_dir)).first()
    assert error.n_days > 100 and error.neighbour_error < error.mean_error


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a == b or (len(b) - len(a) <= 1 and a[at + (len(a) == len(b)):] == b[at + 1:])
