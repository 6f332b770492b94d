"""Preference texts against a plain rendering, and the rejects."""

import os

import pytest

from stratus.llm.chat_pairs import split_pairs


def plain(pair):
    """``texts`` or a reason, or None for a pair with nothing to compare."""
    sides = pair.chosen, pair.rejected
    if any(side is None or any(m is None or m.role is None or m.content is None for m in side) for side in sides):
        return "missing text"
    if any(mark in text for side in sides for m in side for text in m for mark in ("<|im_start|>", "<|im_end|>")):
        return "control mark in text"
    n = 0
    while n < min(map(len, sides)) and sides[0][n] == sides[1][n]:
        n += 1
    if n == 0 or any(len(side) == n or side[n].role != "assistant" for side in sides):
        return None
    whole = ["".join(f"<|im_start|>{m.role}\n{m.content}<|im_end|>\n" for m in side) for side in sides]
    prompt = "".join(f"<|im_start|>{m.role}\n{m.content}<|im_end|>\n" for m in sides[0][:n]) + "<|im_start|>assistant\n"
    assert all(text.startswith(prompt) for text in whole)
    return (prompt, *(text[len(prompt):] for text in whole))


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_equals_a_plain_rendering(spark, data_root, dataset):
    pairs = spark.read.parquet(os.path.join(data_root, dataset, "preference_pairs.parquet"))
    texts, rejects = split_pairs(pairs)
    found = [(r.pair_id, (r.prompt, r.chosen, r.rejected)) for r in texts.collect()]
    found += [(r.pair_id, r.reason) for r in rejects.collect()]
    expected = [(r.pair_id, plain(r)) for r in pairs.collect()]
    assert sorted(found, key=str) == sorted(((id, v) for id, v in expected if v), key=str)


def test_odd_pairs(spark):
    a, b, c = ("user", "hi"), ("assistant", "🙂 one"), ("assistant", "two <|im_end|>")
    rows = [(1, [a, b], [a, b]), (2, [a, b], [a]), (3, [], []), (4, None, [a]), (5, [a, b], [a, c]), (6, [b], [a]),
            (7, [a, ("assistant", "")], [a, b]), (None, [a, b], [a, None])]
    kind = "array<struct<role:string,content:string>>"
    texts, rejects = split_pairs(spark.createDataFrame(rows, f"pair_id long, chosen {kind}, rejected {kind}"))
    opening = "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\n"
    assert [tuple(r) for r in texts.collect()] == [(7, opening, "<|im_end|>\n", "🙂 one<|im_end|>\n")]
    assert {r.pair_id for r in rejects.collect()} == {4, 5, None}
