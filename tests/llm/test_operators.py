"""Each text operator against a brute-force version, an exact round trip or held-out
accuracy, on small rows built here. All texts, credentials included, are made up."""

import itertools
import os
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stratus.llm import byte_pair, language_id, order_minhash, packing, page_text, preferences, secret_scan, simhash, toxicity
from stratus.llm.nearest_vectors import nearest, scaled

SCHEMA = "doc_id long, text string, lang string, score double, component_id string"
ODD = [None, "", " \n\t", "a", "x" * 50_000, "word " * 20_000, "漢字 🙂 é́", "same text here", "same text here"]


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, long and repeated texts beside columns whose names results use too."""
    return spark.createDataFrame([(i, t, None, 0.5, "c") for i, t in enumerate(ODD)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_byte_pair_equals_the_published_tokenizer(odd, empty):
    path = tokenizer_file("byte_bpe_50k.json")
    known, own = Tokenizer.from_file(path), byte_pair.BytePairTokenizer(path)
    letters = "ab  \n\t'stdll0½é漢🙂_-.\u0085 \x1c"
    picks = random.Random(3)
    texts = ["".join(picks.choices(letters, k=picks.randrange(30))) for _ in range(3000)]
    for text in [*texts, *(t or "" for t in ODD), "a<|endoftext|> b"]:
        ids = own.encode(text)
        assert ids == known.encode(text, add_special_tokens=False).ids
        assert own.decode(ids) == text
    encoded = {r.doc_id: r.token_ids for r in byte_pair.encode_texts(odd, path).collect()}
    assert encoded[0] == encoded[1] == [] and len(encoded) == len(ODD)
    assert byte_pair.round_trip(empty, path).count() == 0


def test_simhash_groups_equal_brute_force(spark):
    picks = np.random.default_rng(5)
    base = picks.integers(-(2**63), 2**63, 60)
    flips = [np.bitwise_xor.reduce(np.int64(1) << picks.integers(0, 63, n)) for n in picks.integers(1, 6, 240)]
    values = np.unique(np.concatenate([base, np.tile(base, 4) ^ np.array(flips)]))
    root = np.arange(len(values))
    close = np.bitwise_count(values[:, None].view(np.uint64) ^ values.view(np.uint64)) <= 3
    for _ in values:
        root = np.where(close, root, len(values)).min(axis=1)
    links = simhash.links_within(spark.createDataFrame([(int(v),) for v in values], "value long"), 3)
    found = {r.node: r.root for r in simhash.connected_components(links).collect()}
    assert [found.get(v, v) for v in values.tolist()] == values[root].tolist()


def test_near_duplicates_of_odd_texts(odd, empty):
    groups = {r.doc_id: r for r in simhash.near_duplicates(odd).collect()}
    assert {groups[i].fingerprint for i in (0, 1, 2)} == {"0" * 16}
    assert groups[8].component_id == groups[7].component_id == 7 and groups[2].component_id == 0
    assert len(groups) == len(ODD)
    kept = simhash.keep_one_per_group(odd)
    assert kept.columns == odd.columns and {r.doc_id for r in kept.collect()} == {g.component_id for g in groups.values()}
    assert simhash.near_duplicates(empty).count() == 0


def test_nearest_vectors_equal_brute_force(spark):
    picks = np.random.default_rng(2)
    vectors = picks.normal(0, 0.3, (300, 8))
    vectors[:100] = vectors[0]  # many ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [1.0, None] * 4), (902, [float("nan")] * 8)]
    table = spark.createDataFrame(rows, "id long, x array<double>").select("id", scaled("x", 64).alias("vector"))
    found = nearest(table, table.where("id % 20 = 0"), 7).collect()
    whole = np.floor(vectors * 64).astype(int)
    expected = set()
    for query in range(0, 300, 20):
        scores = whole @ whole[query]
        order = [i for i in np.lexsort([np.arange(300), -scores]) if i != query][:7]
        expected |= {(query, rank, int(i), int(scores[i])) for rank, i in enumerate(order, 1)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert nearest(table.limit(0), table.limit(0), 7).count() == 0


def test_order_minhash_follows_edits(odd):
    text = " ".join(f"word{i * i % 997}" for i in range(600))
    words = text.split()
    moved = " ".join(words[300:] + words[:300])
    other = " ".join(f"term{i * 7 % 991}" for i in range(600))

    def alike(a, b):
        a, b = order_minhash.order_minhash(a), order_minhash.order_minhash(b)
        return sum(a[i : i + 4] == b[i : i + 4] for i in range(0, len(a), 4)) / order_minhash.ENTRIES

    assert alike(text, text) == 1 and alike(text, other) < 0.1
    assert alike(text, text[:-200] + other[-200:]) > alike(text, moved) > alike(text, other)
    prints = odd.select(order_minhash.order_fingerprint("text").alias("a")).withColumn("b", F.col("a"))
    assert {r[0] for r in prints.select(order_minhash.likeness("a", "b")).collect()} == {1.0}


def test_toxicity_finds_labelled_likes(spark, odd, empty):
    picks = random.Random(1)
    plain = [f"w{i}" for i in range(40)]
    rows = [(i, " ".join(picks.choices(plain, k=30) + ["vile"] * (i % 4 == 0)), None, None, None) for i in range(400)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("long").alias("toxic"))
    index = toxicity.learn_examples(labels.where("doc_id < 300"), docs)
    scored = docs.where("doc_id >= 300").select("doc_id", toxicity.toxicity(index).alias("t")).collect()
    assert all((r.t.score >= 0.5) == (r.doc_id % 4 == 0) for r in scored)
    assert all(e % 4 == 0 for r in scored for e in r.t.evidence)
    assert odd.select(toxicity.toxicity(index)["score"].alias("s")).where("s between 0 and 1").count() == len(ODD)
    none = toxicity.learn_examples(labels.limit(0), empty)
    assert {r[0] for r in odd.select(toxicity.toxicity(none)["score"]).collect()} == {0.0}


def test_block_max_search_is_exact():
    picks = np.random.default_rng(4)
    vectors = [{int(w): int(picks.integers(1, 4)) for w in picks.choice(30, picks.integers(1, 6), False)} for _ in range(700)]
    ids = picks.permutation(700)
    index = toxicity.ExampleIndex({str(w): w for w in range(30)}, picks.uniform(0.5, 3, 30), vectors, ids, ids % 2.0, 0.1)
    dense = np.zeros((30, 700))
    for place, counts in enumerate(vectors):
        words, weights = index._weights(counts)
        dense[words, place] = weights
    for query in vectors[:100]:
        words, weights = index._weights(query)
        cosines = (weights @ dense[words]).round(12)
        expected = [i for i in np.lexsort([index.ids, -cosines])[:25] if cosines[i] > 0]
        assert index.nearest(query, 25)[0].tolist() == expected


def test_toxicity_scores_are_calibrated(spark):
    """Made-up texts: rude ones are toxic seven times in ten, the others once in ten."""
    picks, rows = random.Random(8), []
    for id in range(3000):
        rude = picks.random() < 0.4
        words = picks.choices([f"w{i}" for i in range(60)], k=20) + ["rude"] * rude
        rows.append((id, " ".join(words), None, float(picks.random() < (0.7 if rude else 0.1)), str(rude)))
    docs = spark.createDataFrame(rows, SCHEMA)
    index = toxicity.learn_examples(docs.where("doc_id < 2000").selectExpr("doc_id", "int(score) as toxic"), docs)
    scored = docs.where("doc_id >= 2000").withColumn("chance", toxicity.toxicity(index)["score"])
    for r in scored.groupBy("component_id").agg(F.avg("chance").alias("said"), F.avg("score").alias("true")).collect():
        assert abs(r.said - r.true) < 0.08


def test_languages_are_told_apart(spark, odd, empty):
    picks = random.Random(7)
    syllables = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "ein", "ber"], "cc": ["eau", "oux", "tre", "ille"]}
    rows = [
        (i, " ".join("".join(picks.choices(syllables[lang], k=3)) for _ in range(20)), lang, None, None)
        for i, lang in enumerate(picks.choices(list(syllables), k=300))
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    profiles = language_id.learn_profiles(docs.where("doc_id < 200"))
    wrong = docs.where("doc_id >= 200").where(language_id.language(profiles)["lang_pred"] != F.col("lang"))
    assert wrong.count() == 0
    named = [r[0] for r in odd.orderBy("doc_id").select(language_id.language(profiles)["lang_pred"]).collect()]
    assert named[:3] == ["und"] * 3 and "und" not in named[3:]
    nothing = language_id.learn_profiles(empty)
    assert {r[0] for r in odd.select(language_id.language(nothing)["lang_pred"]).collect()} == {"und"}


def test_secrets(spark, odd):
    hexes = ["%040x" % random.Random(i).getrandbits(160) for i in range(200)]
    rows = [(i, f'the day {i}55512345 was token = "{h}" and more', None, None, None) for i, h in enumerate(hexes)]
    tagger = secret_scan.learn_tagger(spark.createDataFrame(rows, SCHEMA))
    assert secret_scan.pattern_spans("secret:token:abcdef PassWord=abc12 api_key: 'ABCDEF'") == [("assign", 35, 51)]
    assert secret_scan.pattern_spans("ſecret=abcdefg AKIA" + "Z" * 15) == []
    upper = f"with token {hexes[0].upper()} here"
    assert tagger.spans(upper) == [("tagged", 11, 51)] and tagger.spans("on day 955512345 was") == []
    assert secret_scan.redact(upper, tagger.spans(upper)) == "with token [secret] here"
    cleaned = {r[0]: r[1] for r in odd.select("doc_id", secret_scan.redacted(tagger)).collect()}
    assert cleaned == dict(enumerate(ODD))


def test_packing_keeps_every_token(spark, odd, empty):
    picks = random.Random(9)
    sizes = [None, 0, 0, 25_000, *(int(picks.expovariate(1 / 900)) for _ in range(800))]
    docs = spark.createDataFrame(list(enumerate(sizes)), "doc_id long, tokens long")
    packed = packing.packed_sequences(docs).collect()
    held = {}
    for r in packed:
        used = sum(p.end - p.start for p in r.pieces)
        assert r.n_tokens == used <= r.length and r.length == min(n for n in packing.LENGTHS if n >= used)
        for p in r.pieces:
            held.setdefault(p.doc_id, []).append((p.start, p.end))
    for id, size in enumerate(sizes):
        ends = sorted(held[id])
        assert ends[0][0] == 0 and ends[-1][1] == (size or 0) and all(a[1] == b[0] for a, b in zip(ends, ends[1:]))
    assert sum(r.length for r in packed) < 1.05 * sum(s or 0 for s in sizes)
    counted = odd.select("doc_id", packing.token_count(tokenizer_file("byte_bpe_50k.tiktoken")).alias("tokens"))
    assert {i for r in packing.packed_sequences(counted).collect() for i in r.doc_ids} == set(range(len(ODD)))
    assert packing.packed_sequences(docs.limit(0)).count() == 0


def test_preferences_share_one_prompt(spark):
    schema = "pair_id long, turn int, role string, text string"
    common = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi"), (2, 0, None, None)]
    chosen = [*common, (1, 1, "user", "Hi"), (1, 2, "assistant", "Hello!"), (1, 3, "user", "Bye"), (3, 0, "user", "Alone")]
    rejected = [*common, (1, 2, "assistant", "No."), (1, 3, "user", "Bye")]
    rows = preferences.preference_format(*(spark.createDataFrame(r, schema) for r in (chosen, rejected))).collect()

    def text(pair, part):
        return "".join(r.rendered for r in sorted(rows, key=lambda r: r.turn) if (r.pair_id, r.part) == (pair, part))

    assert text(1, "prompt") == "<|system|>\nBe brief.<|end|>\n<|user|>\nHi<|end|>\n"
    assert text(1, "rejected") == "<|assistant|>\nNo.<|end|>\n<|user|>\nBye<|end|>\n"
    assert text(1, "chosen") == "<|assistant|>\nHello!<|end|>\n<|user|>\nBye<|end|>\n"
    assert text(2, "prompt") == "<|user|>\n<|end|>\n" and text(3, "chosen") == "<|user|>\nAlone<|end|>\n"
    learned = {r.rendered[r.loss_from :] for r in rows if r.loss_from is not None}
    assert learned == {"Hello!<|end|>\n", "No.<|end|>\n"}


def test_page_template_is_deduced_without_telling_names(spark):
    def page(i):
        links = "".join(f"<a href='/{j}'>place {j}</a> " for j in range(3 + i % 3))
        return (f"<html><head><title>t</title></head><body><div class=x1>{links}</div><div class=x2>We value you.</div>"
                f"<div class=x3><h1>Title {i}</h1><p>Text &amp; more {i}<br>on  it<p>Last {i}</div>"
                f"<div class='comments'>Nice {i}</div></body></html>")

    rows = [(i, "http://h.example/p", page(i)) for i in range(30)] + [(90, None, None), (91, "x", ""), (92, "x", "<p>a<!-- b"), (92, "x", "<p>a<!-- b")]
    texts = [(r.page_id, r.text) for r in page_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()]
    expected = [(i, f"Title {i}\n\nText & more {i} on it\n\nLast {i}") for i in range(30)]
    assert sorted(texts) == [*expected, (90, ""), (91, ""), (92, "a"), (92, "a")]


def extracted(spark, htmls):
    """Texts of made-up pages of one host, in their order."""
    rows = [(i, "http://h.example/p", html) for i, html in enumerate(htmls)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    return [r.text for r in page_text.extract_pages(pages).orderBy("page_id").collect()]


def test_rare_layouts_and_elements_keep_their_text(spark):
    def page(i):
        if i % 10 == 3:
            return f"<body><div class=x2>We value you.</div><div class=y><h2>Story {i}</h2><div class=z>Told {i}</div></div></body>"
        quote = f"<blockquote>Said {i}</blockquote>" if i % 10 == 5 else ""
        return f"<body><div class=x2>We value you.</div><div class=x3>By<h1>Title {i}</h1>{quote}<p>Text {i}</p></div></body>"

    def text(i):
        if i % 10 == 3:
            return f"Story {i}\n\nTold {i}"
        return f"Title {i}\n\n" + (f"Said {i}\n\n" if i % 10 == 5 else "") + f"Text {i}"

    assert extracted(spark, map(page, range(100))) == [text(i) for i in range(100)]


def test_only_ordered_classes_of_several_tokens_make_slots(spark):
    def page(i):  # a lone element of few texts, and two blocks that change places
        mood = f"<div class=m>Mood {i % 40 // 20}</div>" if i % 2 else ""
        blocks = ["<div class=p>Much the same</div>", f"<div class=q>Size {i}</div>"]
        return f"<body><div class=x>Text {i}{mood}</div>{''.join(blocks[:: 1 if i % 4 else -1])}</body>"

    def text(i):
        mood = [f"Mood {i % 40 // 20}"] if i % 2 else []
        return "\n\n".join([f"Text {i}", *mood, *["Much the same", f"Size {i}"][:: 1 if i % 4 else -1]])

    assert extracted(spark, map(page, range(100))) == [text(i) for i in range(100)]


def test_notices_of_small_hosts_go(spark):
    def page(i):
        return f"<body><div class=x2>We value you.</div><div class=x3><h1>Title {i}</h1><p>Text {i}</p></div></body>"

    assert extracted(spark, [page(1), page(2)]) == ["Title 1\n\nText 1", "Title 2\n\nText 2"]
    assert extracted(spark, [page(1), page(1)]) == ["We value you.\n\nTitle 1\n\nText 1"] * 2


def test_toxicity_learns_rare_words_of_small_languages(spark):
    picks = random.Random(6)  # made-up texts: a large language, and a small one with few examples
    large, small = [f"w{i}" for i in range(40)], [f"v{i}" for i in range(40)]
    rows = [(i, " ".join(picks.choices(large, k=30) + ["vile"] * (i % 10 == 0)), None, None, None) for i in range(400)]
    rows += [(i, " ".join(picks.choices(small, k=30) + ["infame"] * (i % 2)), None, None, None) for i in range(401, 421)]
    docs = spark.createDataFrame(rows, SCHEMA)
    label = F.when(F.col("doc_id") > 400, F.col("doc_id") % 2).otherwise((F.col("doc_id") % 10 == 0).cast("long"))
    index = toxicity.learn_examples(docs.where("doc_id < 411").select("doc_id", label.alias("toxic")), docs)
    scored = docs.where("doc_id >= 411").select("doc_id", toxicity.toxicity(index)["score"].alias("score")).collect()
    assert all((r.score >= 0.5) == (r.doc_id % 2 == 1) for r in scored)


def test_secrets_of_any_letters_are_tagged_whole(spark):
    rows = [(i, f'the day was token = "{random.Random(i).getrandbits(160):040x}" and more', None, None, None) for i in range(200)]
    tagger = secret_scan.learn_tagger(spark.createDataFrame(rows, SCHEMA))

    def cleaned(text):
        return secret_scan.redact(text, tagger.spans(text))

    # Credentials made up for the test.
    assert cleaned('login_pass = "opensesame"') == 'login_pass = "[secret]"'
    assert cleaned("and passphrase: bluebird then") == "and passphrase: [secret] then"
    assert cleaned("root_password = S3cr@t! here") == "root_password = [secret] here"
    assert cleaned('password = "abcdefg!hij klm"') == '[secret]"'
    for plain in ("author = Miller", 'city: "New York"', "a password change page", "the token was lost"):
        assert cleaned(plain) == plain


def test_credential_words_stand_alone():
    """Made-up lines; a word that only ends like a credential is none."""
    near = secret_scan.CREDENTIAL.search
    assert not near("a compass: north") and not near("bypass: the old road")
    assert all(map(near, ("pass: x", "client_pass = x", "dbpassword: x", "PASS_PHRASE x")))


def test_labels_equal_a_search_over_all_sequences():
    picks = np.random.default_rng(4)
    for spread in (0.3, 3.0):
        transitions = picks.normal(0, 1, (3, 3))
        transitions[secret_scan.OUTSIDE, secret_scan.INSIDE] = -np.inf
        tagger = secret_scan.SecretTagger({}, transitions)
        for _ in range(60):
            emissions = picks.normal(0, spread, (6, 3)) + [0, 0, spread]
            padded = [[2, *labels, 2] for labels in itertools.product(range(3), repeat=6)]
            scores = [
                sum(emissions[range(6), p[1:-1]]) + sum(transitions[a, b] for a, b in zip(p, p[1:])) for p in padded
            ]
            assert tagger.labels(emissions).tolist() == padded[int(np.argmax(scores))][1:-1]


def test_every_token_is_tagged_whole(spark):
    """Credentials made up for the test."""
    rows = [(i, f'the day was token = "{random.Random(i).getrandbits(160):040x}" and more', None, None, None) for i in range(200)]
    tagger = secret_scan.learn_tagger(spark.createDataFrame(rows, SCHEMA))
    long = "qR!7" * 2_000
    assert secret_scan.redact(f"password: {long} end", tagger.spans(f"password: {long} end")) == "password: [secret] end"
    for plain in ("a compass: north", "=" * 200_000, "a=" * 100_000, "it's a key point", "İ: " * 50):
        assert secret_scan.redact(plain, tagger.spans(plain)) == plain
    # The features summed for decoding are those that the field learns from.
    text = "user's token: 'abc d' x9=1\nİ next"
    found = secret_scan.tokens(text)
    named = [sum(tagger.weights.get(f, np.zeros(3)) for f in found.features(i)) for i in range(len(found.words))]
    assert np.allclose(tagger.emissions(found), named)


def test_long_texts_in_many_letters_are_bound_in_parts(monkeypatch):
    picks = random.Random(8)
    texts = pd.Series(["".join(chr(picks.randrange(0x4E00, 0x9000)) for _ in range(3_000)), "plain words here", None, "42"])
    whole = language_id.text_vectors(texts)
    monkeypatch.setattr(language_id, "BOUND", 100)
    assert np.allclose(language_id.text_vectors(texts), whole, atol=1e-5)
    # The plain profile: letter vectors turned by place, multiplied and summed.
    letters = [0, *map(ord, "plain"), 0, *map(ord, "words"), 0, *map(ord, "here"), 0]
    plain = sum(
        np.prod([np.roll(language_id.letter_vector(c), 2 - i) for i, c in enumerate(letters[at : at + 3])], axis=0)
        for at in range(len(letters) - 2)
    )
    assert np.allclose(whole[1], plain / np.linalg.norm(plain), atol=1e-5) and not whole[2:].any()


def test_nearest_with_repeated_rows_and_short_vectors(spark):
    rows = [(i, [i % 7, 1, i]) for i in range(40)] + [(3, [3, 1, 3])] * 4 + [(50, [9]), (51, [2, 2])]
    table = spark.createDataFrame(rows, "id long, vector array<long>")
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in nearest(table, table.where("id in (3, 50)"), 5).collect()}
    vectors = {i: np.array([*v, 0, 0][:3]) for i, v in rows}
    for query in (3, 50):
        scores = sorted((-int(v @ vectors[query]), i) for i, v in vectors.items() if i != query)[:5]
        assert [found[query, rank] for rank in range(1, 6)] == [(i, -score) for score, i in scores]
    assert len(found) == 10
