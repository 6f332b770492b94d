"""Token alignment against a plain count over byte offsets, and the hash under it."""

import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stratus.llm.perfect_hash import PerfectHash
from stratus.llm.rank_tokenizer import encoder
from stratus.llm.token_alignment import aligned, count_links

FOLDER = os.environ["TOKENIZER_DIR"]
TOKENIZER = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
TOKENIZER.encode_special_tokens = True
RANKS, PIECES = (os.path.join(FOLDER, name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))

TEXTS = [
    "The cat sat on the mat.", "The cat sat on the mat.", "An unbelievable, unbelievable tokenization!",
    None, "", " ", "  two  spaces\n\nand lines\t", "ñandú 東京 🦜", "▁ is not given back", "<s> stays text </s> <|endoftext|>",
    "x" * 3000, "end \x00 of \x1c line",
]


@given(st.lists(st.integers(-2**63, 2**63 - 1), max_size=300), st.lists(st.integers(-2**63, 2**63 - 1), max_size=20))
def test_hash_gives_each_key_its_own_place_and_knows_strangers(keys, others):
    hashed = PerfectHash(np.array(keys, np.int64))
    distinct = sorted(set(keys))
    assert sorted(hashed.places(np.array(distinct, np.int64)).tolist()) == list(range(len(distinct)))
    strangers = [k for k in others if k not in set(keys)]
    assert (hashed.places(np.array(strangers, np.int64)) == -1).all()


@settings(deadline=None)
@given(st.text(alphabet=" \n\x1c ab!", max_size=40), st.sampled_from([" ", "\n", " \n"]), st.text(alphabet="\x1c a\n", max_size=3))
def test_long_white_space_is_encoded_as_the_library_does(start, space, end):
    text = start + space * 10_000 + end
    assert encoder(RANKS)(text) == TOKENIZER.encode(text, add_special_tokens=False).ids


def test_white_space_beyond_the_stack_of_the_split_pattern():
    assert len(encoder(RANKS)("a" + " " * 2_000_000 + "b")) == 2_000_001


def plain_alignment(text):
    """Groups of (A ids, B ids) by walking both token lists offset by offset."""
    pieces = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    to_byte = {c: b for b, c in byte_letters().items()}
    a = [(i, bytes(to_byte[c] for c in TOKENIZER.id_to_token(i)))
         for i in TOKENIZER.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i)
          else pieces.id_to_piece(i).replace("▁", " ").encode()) for i in pieces.encode(text)]
    whole = (" " + text).encode()
    if not text or any(b"".join(t for _, t in side) != whole for side in (a, b)):
        return None
    ends = [{}, {}]
    for side, tokens in enumerate((a, b)):
        at = 0
        for id, token in tokens:
            at += len(token)
            ends[side][at] = id
    groups, last = [], 0
    for cut in sorted(ends[0].keys() & ends[1].keys()):
        groups.append(tuple([id for end, id in side.items() if last < end <= cut] for side in ends))
        last = cut
    return groups


def byte_letters():
    """The letter that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + n) for n, b in enumerate(hidden)}


def test_equals_a_plain_alignment(spark):
    docs = spark.createDataFrame(
        [(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a string").repartition(3)
    rows = {r.doc_id: r for r in aligned(docs, RANKS, PIECES, count_links(docs, RANKS, PIECES)).collect()}
    plain = [plain_alignment(t) if t else None for t in TEXTS]
    links = [[(a[-1], b[-1]) for a, b in groups or []] for groups in plain]
    counts = Counter(link for own in links for link in own)
    highest = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    assert plain[8] is None and sum(groups is not None for groups in plain) >= 7
    for id, (groups, own) in enumerate(zip(plain, links)):
        r = rows[id]
        assert r.groups == ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups or [])
        assert (r.n_a, r.n_b) == tuple(sum(len(g[side]) for g in groups or []) for side in (0, 1))
        assert (r.n_groups, r.n_links) == (len(groups or []), len(own))
        assert r.n_best == sum(counts[link] == highest[link[1]] for link in own)
        assert r.count_sum == sum(counts[link] for link in own)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_tables_without_text(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = aligned(docs, RANKS, PIECES, count_links(docs, RANKS, PIECES)).collect()
    assert [r.count_sum for r in rows] == [0] * len(texts)
