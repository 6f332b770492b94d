"""Secrets in texts: fixed patterns, and a linear-chain conditional random field that
tags what they miss.

The field labels every token of a text as the beginning of a secret, its inside, or
outside. Tokens are runs without white space, quotes, brackets and assignment marks.
Features are a token's shape, the words and marks beside it, what it is assigned to, and
what kind of file it stands in. Viterbi finds the best labels of the whole text; tokens
that cannot be part of a secret whatever their neighbours are, are settled first, so only
the short stretches between them are searched. The field learns from what the patterns
find in a bounded sample and from a few written examples of what they miss, and carries
it over to secrets of other forms in like surroundings.
"""

from __future__ import annotations

import re
from ast import literal_eval
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.sources.storage import saved

ASSIGN = re.compile(
    r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Kinds of spans, in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "tagged")

CREDENTIAL = re.compile(
    r"pass(?:w|phrase|code|key)|(?<![a-z])pass(?:\b|_)|pwd|secret|token|credential|(?:api|access|private)_?key",
    re.IGNORECASE | re.ASCII,
)
#: Each credential word holds one of these.
STEMS = ("pass", "pwd", "secret", "token", "credential", "key")
BEGIN, INSIDE, OUTSIDE = range(3)
#: Kinds of characters: those of tokens, white space, and those between tokens.
IN_TOKEN, SPACE, BETWEEN = range(3)
KIND = np.array(
    [SPACE if c.isspace() else BETWEEN if c in "\"'`=:,;()<>[]{}|" else IN_TOKEN for c in map(chr, range(1 << 16))], np.int8
)
#: Tokens of a training example: half before the one in its middle, half after it.
WINDOW = 9
#: One bit per kind of character that a token's shape tells apart.
BITS = np.full(129, 32, np.uint8)
for _bit, _characters in enumerate(("ghijklmnopqrstuvwxyz", "abcdef", "GHIJKLMNOPQRSTUVWXYZ", "ABCDEF", "0123456789")):
    BITS[[ord(c) for c in _characters]] = 1 << _bit
BITS[128] = 64
#: Features that are small numbers, with how many values each has, and those that are words.
CODES = {"kinds": 128, "length": 9, "digits": 5, "role": 6, "near": 4, "before": 129, "after": 129, "file": 4}
WORDS = ("first", "second", "next")
#: Made-up lines with their secrets in double brackets, for forms that no pattern labels,
#: and their share of the weight of all examples.
WRITTEN, SHARE = (
    'client_pass = "[[letmeinplease]]"', "passphrase: [[swordfish]]", "db_password=[[P@ssw0rd!]]", "pwd: [[Hunter2]]",
    'auth_secret: "[[correct horse battery]]"', 'admin_pass = "[[blue river]]"', "master_pwd: '[[seven! old stones]]'",
    'login_password = "[[gate4 lamp]]"', "passcode = '[[Up!down hill]]'", 'token = "[[abc.def ghi]]"', "user_token: '[[abc]]'",
    "the password is [[sunfl0wer!]] now", "the token [[Zk4Xw9QpL2mN8rTv6BsD]] was used",
    "vault_password: [[" + "aZ!9" * 12 + "]]", "by secret [[9F86D081884C7D659A2FEAA0C55AD015]] only",
    "title = Report", 'name: "Johnson"', "note: the day was long", "time: 10:30", "see http://host.example/page",
    "count = 1234567", 'color = "dark blue"', "write to ann.lee7@post.example today", "mail: info.24@post1.example",
    "the password reset page is here", "a token of thanks to all", "the secret garden was closed",
    "forgot your password again and again", "the password is required for this",
), 0.5
SPAN = "array<struct<kind:string,start:int,end:int>>"


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the fixed patterns as ``(kind, start, end)`` in code points, by start and
    then by kind. An assigned value needs six characters to count."""
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def values(text: str) -> list[tuple[int, int]]:
    """Where the secrets themselves stand in the spans of the fixed patterns."""
    found = [m.span(2) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    return found + [m.span() for pattern in (ACCESS, HEX) for m in pattern.finditer(text)]


@dataclass(frozen=True)
class Tokens:
    """The tokens of a text: where they stand, their lower-cased words, and one number per
    token for each feature of ``CODES``."""

    starts: np.ndarray
    ends: np.ndarray
    words: list[str]
    codes: dict[str, np.ndarray]

    def features(self, i: int) -> tuple[str, ...]:
        """Names of the features of token ``i``; its words are the two before and the next."""
        around = (self.words[j] if 0 <= j < len(self.words) else "" for j in (i - 1, i - 2, i + 1))
        return (*(f"{name} {self.codes[name][i]}" for name in CODES), *(f"{side} {word}" for side, word in zip(WORDS, around)))


def tokens(text: str) -> Tokens:
    """Splits a text. A token's ``role`` tells what its value is assigned to: 0 nothing, 1 a
    name, 2 a credential, and 3 more if the value began with an earlier token. ``near`` tells
    how many tokens back a credential is named on the same line, 0 if not within three."""
    codes = np.frombuffer(f"\n{text}\n".encode("utf-32-le", "surrogatepass"), np.uint32)
    kind = KIND[np.minimum(codes, 0xFFFF)]
    characters = np.minimum(codes, 128).astype(np.uint8)
    marks = np.flatnonzero(characters == ord("'"))
    kind[marks[(kind[marks - 1] == IN_TOKEN) & (kind[marks + 1] == IN_TOKEN)]] = IN_TOKEN
    steps = np.flatnonzero(np.diff(kind == IN_TOKEN))  # places in ``text``
    starts, ends = steps[::2], steps[1::2]
    if not len(starts):
        return Tokens(starts, ends, [], {})
    other = np.flatnonzero(kind == BETWEEN)
    found = characters[other]
    assign = np.searchsorted(starts, other[(found == ord("=")) | (found == ord(":"))])
    quotes = other[(found == ord('"')) | (found == ord("'")) | (found == ord("`"))]
    lines = np.flatnonzero(characters == ord("\n"))
    line = np.searchsorted(lines, starts + 1)
    n = len(starts)
    marked = np.bincount(assign, minlength=n + 1)[:n]
    seen = np.searchsorted(quotes, starts + 1)
    unquoted = np.diff(seen, prepend=0) == 0
    same_line = np.diff(line, prepend=0) == 0
    quoted = (seen - np.searchsorted(quotes, lines)[line - 1]) % 2 == 1
    assigned = (marked > 0) & same_line
    # A colon or equals sign without white space inside an assigned value belongs to it.
    tight = assigned & (starts - np.append(0, ends[:-1]) == marked) & np.append(False, assigned[:-1])
    continued = same_line & unquoted & (quoted & ~assigned | tight)
    credential = np.zeros(n, bool)
    lower = text.lower()
    if any(stem in lower for stem in STEMS):
        credential[np.searchsorted(ends, [m.start() for m in CREDENTIAL.finditer(text)], "right").astype(int)] = True
    first = np.maximum.accumulate(np.where(continued, 0, np.arange(n)))
    role = assigned[first] * (1 + credential[first - 1])
    near = np.zeros(n, np.int8)
    for back in (3, 2, 1):
        near[back:][credential[:-back] & (line[back:] == line[:-back])] = back
    length = ends - starts
    digits = np.flatnonzero(characters - np.uint8(ord("0")) < 10)
    # Some letters grow when lower-cased; then words keep their case.
    lower = lower if len(lower) == len(text) else text
    return Tokens(starts, ends, [lower[a:b] for a, b in zip(starts.tolist(), ends.tolist())], {
        "kinds": np.bitwise_or.reduceat(BITS[characters], np.stack([starts + 1, ends + 1], 1).ravel())[::2],
        "length": np.minimum(length // 4, 8),
        "digits": (np.searchsorted(digits, ends + 1) - np.searchsorted(digits, starts + 1)) * 4 // length,
        "role": role + 3 * (continued & (role > 0)), "near": near,
        "before": characters[starts], "after": characters[ends + 1],
        "file": np.full(n, min(int(assigned.sum()) * 8 // (n + 1), 3)),
    })


class SecretTagger:
    """Weights of each feature for the three labels, and of each label after another.
    Either end of a text counts as a token outside."""

    def __init__(self, weights: dict[str, np.ndarray], transitions: np.ndarray):
        self.weights, self.transitions = weights, transitions
        none = np.zeros(3)
        self.codes = {name: np.array([weights.get(f"{name} {c}", none) for c in range(size)]) for name, size in CODES.items()}
        words = ["", *sorted({word for side, _, word in (f.partition(" ") for f in weights) if side in WORDS and word})]
        self.places = {word: i for i, word in enumerate(words)}
        self.words = {side: np.array([*(weights.get(f"{side} {word}", none) for word in words), none]) for side in WORDS}
        # The least that turning a begin or inside into an outside wins by transitions, the
        # next label being kept, or turned from inside into begin.
        t, labels = transitions, range(3)
        before = np.array([min(t[a, OUTSIDE] - t[a, y] for a in labels if np.isfinite(t[a, y])) for y in (BEGIN, INSIDE)])
        self.kept = before + [min(t[OUTSIDE, b] - t[y, b] for b in (BEGIN, OUTSIDE)) for y in (BEGIN, INSIDE)]
        after = min(t[BEGIN, c] - t[INSIDE, c] for c in labels)
        self.turned = before + [t[OUTSIDE, BEGIN] - t[y, INSIDE] + after for y in (BEGIN, INSIDE)]

    def __reduce__(self):
        return SecretTagger, (self.weights, self.transitions)

    def emissions(self, found: Tokens) -> np.ndarray:
        """One row per token: the summed weights of its features for each label."""
        total = sum(table[found.codes[name]] for name, table in self.codes.items())
        place, unknown = self.places.get, len(self.places)
        at = np.array([0, 0, *[place(word, unknown) for word in found.words], 0])
        return total + self.words["first"][at[1:-2]] + self.words["second"][at[:-3]] + self.words["next"][at[3:]]

    def decode(self, emissions: np.ndarray) -> list[int]:
        """The best labels of tokens that stand between two outside ones (Viterbi)."""
        best, back = emissions[0] + self.transitions[OUTSIDE], []
        for emission in emissions[1:]:
            scores = best[:, None] + self.transitions
            back.append(scores.argmax(axis=0))
            best = scores.max(axis=0) + emission
        labels = [int((best + self.transitions[:, OUTSIDE]).argmax())]
        for step in reversed(back):
            labels.append(int(step[labels[-1]]))
        return labels[::-1]

    def labels(self, emissions: np.ndarray) -> np.ndarray:
        """The best labels of a whole text. A token is outside in them if turning it so
        raises the score of any labels; what stands between such tokens is decoded."""
        labels = np.full(len(emissions), OUTSIDE)
        lead = emissions[:, [OUTSIDE]] - emissions[:, :OUTSIDE]
        turn = np.append(emissions[1:, BEGIN] - emissions[1:, INSIDE], np.inf)[:, None]
        open_ = np.flatnonzero((np.minimum(lead + self.kept, lead + self.turned + turn) <= 0).any(axis=1))
        for run in np.split(open_, np.flatnonzero(np.diff(open_) > 1) + 1) if len(open_) else ():
            labels[run] = self.decode(emissions[run])
        return labels

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """All spans of a text: those of the patterns, and tagged ones that reach beyond them."""
        spans, found = pattern_spans(text), tokens(text)
        if not found.words:
            return spans
        labels = self.labels(self.emissions(found))
        tagged: list[tuple[str, int, int]] = []
        for i in np.flatnonzero(labels != OUTSIDE).tolist():
            first = tagged.pop()[1] if labels[i] == INSIDE else int(found.starts[i])
            tagged.append(("tagged", first, int(found.ends[i])))
        new = [t for t in tagged if not any(s[1] <= t[1] and t[2] <= s[2] for s in spans)]
        return sorted(spans + new, key=lambda s: (s[1], KINDS.index(s[0])))


def examples(text: str, secrets: list[tuple[int, int]] | None = None, most: int = 2) -> list[tuple[str, tuple, tuple]]:
    """Stretches of ``WINDOW`` tokens as ``(class, features, labels)``, labelled by the places
    of ``secrets``, those of the fixed patterns if not given. The token in the middle begins a
    secret (``secret``), is assigned, near a credential or holds a digit (``marked``), or is
    any other (``plain``); at most ``most`` of each class, evenly spread over the text."""
    found = tokens(text)
    if not found.words:
        return []
    labels = np.full(len(found.words), OUTSIDE)
    for start, end in values(text) if secrets is None else secrets:
        first, last = np.searchsorted(found.ends, start, "right"), np.searchsorted(found.starts, end)
        labels[first:last] = INSIDE
        labels[first : first + 1] = BEGIN
    marked = (found.codes["role"] > 0) | (found.codes["near"] > 0) | (found.codes["digits"] > 0)
    half, taken = WINDOW // 2, []
    for kind, here in (("secret", labels == BEGIN), ("marked", marked & (labels == OUTSIDE)), ("plain", ~marked & (labels == OUTSIDE))):
        places = np.flatnonzero(here)
        for i in places[np.unique(np.linspace(0, len(places) - 1, most).astype(int))] if len(places) else ():
            part = range(max(0, i - half), min(i + half + 1, len(labels)))
            own = labels[part].tolist()
            if own[0] == INSIDE:
                own[0] = BEGIN
            taken.append((kind, tuple(map(found.features, part)), tuple(own)))
    return taken


def written_examples() -> list[tuple[str, tuple, tuple]]:
    """Labelled stretches of the written lines, every token once in the middle."""
    found = []
    for line in WRITTEN:
        before, _, rest = line.partition("[[")
        secret, _, after = rest.partition("]]")
        found += examples(before + secret + after, [(len(before), len(before) + len(secret))] if secret else [], most=WINDOW)
    return found


def fit(stretches: list[tuple[tuple, tuple, float]], rounds: int = 60, rate: float = 0.3, decay: float = 1e-3) -> SecretTagger:
    """Maximum conditional likelihood of ``(features, labels, weight)`` by gradient steps of
    adapted size. Marginals come from the forward-backward recursion, run over all
    stretches at once; shorter ones are filled up with tokens known to be outside."""
    names = {f: i for i, f in enumerate(sorted({f for part, _, _ in stretches for token in part for f in token}))}
    width, length = len(stretches[0][0][0]), WINDOW + 2
    found = np.full((len(stretches), length, width), len(names))  # the last row of the weights stays zero
    labels = np.full((len(stretches), length), OUTSIDE)
    fixed = np.zeros((len(stretches), length, 3))
    fixed[:, :, :OUTSIDE] = -1e6
    for i, (part, own, _) in enumerate(stretches):
        found[i, 1 : len(part) + 1] = [[names[f] for f in token] for token in part]
        labels[i, 1 : len(part) + 1] = own
        fixed[i, 1 : len(part) + 1] = 0
    share = np.array([weight for _, _, weight in stretches])
    weights, transitions = np.zeros((len(names) + 1, 3)), np.zeros((3, 3))
    transitions[OUTSIDE, INSIDE] = -np.inf
    squares = [np.full_like(weights, 1e-6), np.full((3, 3), 1e-6)]
    truth = np.eye(3)[labels]
    for _ in range(rounds):
        scores = weights[found].sum(axis=2) + fixed
        forward, backward = scores.copy(), np.zeros_like(scores)
        for i in range(1, length):
            forward[:, i] += np.logaddexp.reduce(forward[:, i - 1, :, None] + transitions, axis=1)
            j = length - 1 - i
            backward[:, j] = np.logaddexp.reduce(transitions + (scores[:, j + 1] + backward[:, j + 1])[:, None], axis=2)
        whole = np.logaddexp.reduce(forward[:, -1], axis=1)
        miss = (truth - np.exp(forward + backward - whole[:, None, None])) * share[:, None, None]
        slope = np.stack([
            np.bincount(found.ravel(), np.repeat(miss[:, :, label].ravel(), width), len(names) + 1) for label in range(3)
        ], axis=1) - decay * weights
        slope[-1] = 0
        pairs = forward[:, :-1, :, None] + transitions + (scores + backward)[:, 1:, None] - whole[:, None, None, None]
        actual = truth[:, :-1, :, None] * truth[:, 1:, None]
        turn = ((actual - np.exp(pairs)) * share[:, None, None, None]).sum(axis=(0, 1))
        for parameter, step, square in zip((weights, transitions), (slope, turn), squares):
            square += step**2
            parameter += rate * step / np.sqrt(square)
    return SecretTagger({f: weights[i] for f, i in names.items()}, transitions)


def learn_tagger(docs: DataFrame, sample: int = 20_000, kept: int = 4_000) -> SecretTagger:
    """A tagger fitted on at most ``sample`` texts of ``docs`` (``doc_id``, ``text``), picked
    by a hash of the id, and on at most ``kept`` stretches of each class from them."""
    picked = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def labelled(batches):
        for batch in batches:
            rows = [(kind, repr((part, own))) for text in batch["text"] for kind, part, own in examples(text or "")]
            yield pd.DataFrame(rows, columns=["class", "example"])

    texts = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    found = saved(texts.mapInPandas(labelled, "class string, example string"), "secret-examples")
    by_class: dict[str, list] = {}
    for kind in ("secret", "marked", "plain"):
        rows = found.where(F.col("class") == kind).orderBy(F.xxhash64("example"), "example").limit(kept).collect()
        by_class[kind] = [literal_eval(row.example) for row in rows]
    written: dict[str, list] = {}
    for kind, part, own in written_examples():
        written.setdefault(kind, []).append((part, own))
    total = 1000.0
    stretches = []
    for kind, learned in by_class.items():
        for source, share in ((learned, 1 - SHARE), (written[kind], SHARE)):
            stretches += [(part, own, total * share / len(source)) for part, own in source]
    return fit(stretches)


def secret_spans(tagger: SecretTagger, text: str = "text") -> Column:
    """All secrets of each whole text as an array of ``(kind, start, end)`` in code points,
    end exclusive, by start and then by kind; empty for a null or empty text."""

    @F.pandas_udf(SPAN)
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end"), s)) for s in tagger.spans(t or "")] for t in texts])

    return spans(F.col(f"`{text}`"))


def redact(text: str, spans: list[tuple[str, int, int]], mark: str = "[secret]") -> str:
    """``text`` with every stretch covered by spans replaced by ``mark``."""
    parts, at = [], 0
    for _, start, end in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redacted(tagger: SecretTagger, text: str = "text") -> Column:
    """The whole text without its secrets; null stays null."""

    @F.pandas_udf("string")
    def cleaned(texts: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else redact(t, tagger.spans(t)) for t in texts], dtype=object)

    return cleaned(F.col(f"`{text}`"))
