"""Secrets in text: fixed patterns, and a linear-chain conditional random field for the rest."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkledger.llm.common import Places, map_columns
from sparkledger.session import materialize

KINDS = ("assign", "access", "hex", "tagged")


class Span(NamedTuple):
    """Characters ``start`` to ``end`` (exclusive) of a text hold a secret found this way."""

    kind: str
    start: int
    end: int


ASSIGN = re.compile(
    r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]"""
    r"""|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]++")
HEX_PART = re.compile(r"[0-9a-f]{32}")


def plain_spans(text: str) -> list[Span]:
    """Assignments to a secret's name, access keys and long hexadecimal strings, by place."""
    found = []
    if "=" in text or ":" in text:
        found = [Span("assign", *m.span()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 8]
    if "AKIA" in text:
        found += [Span("access", *m.span()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    at = HEX_PART.search(text)
    while at:
        run = HEX.match(text, at.start())
        found.append(Span("hex", *run.span()))
        at = HEX_PART.search(text, run.end())
    return in_order(found)


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind)))


# --- sequences of tokens ---------------------------------------------------------------------

#: Such runs can hold a secret: 16 or more key characters, letters and digits among them, and whatever is
#: given to a name that hints at one, or follows "bearer". Every other token is outside by
#: definition, so chains decode exactly without the text between.
RUN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
GIVEN = re.compile(r"""[:=]\x20*["'`]?([^\s"'`,;(){}<>\[\]]{6,})""")
BEARER = re.compile(r"[Bb]earer\x20+([^\s\"'`,;(){}<>\[\]]{6,})")
DIGIT, LETTER = re.compile("[0-9]"), re.compile("[A-Za-z]")
PART = re.compile(r"[A-Za-z0-9]+|[^A-Za-z0-9]")
WORD_BEFORE = re.compile(r"([^\W_]+)[^\w]*$")
WORD_AFTER = re.compile(r"^[^\w]*([^\W_]+)")
HINTS = frozenset("password passwd pwd secret token key apikey api auth bearer credential credentials private access".split())
CODE_SIGNS = re.compile(r"""["'][:=]|[=:] ?["']|[{};]""")
NEAR = 40


class Chain(NamedTuple):
    """One run of key characters as tokens: where each lies and which features it has."""

    spans: list[tuple[int, int]]
    features: list[list[str]]
    given: bool = False  # whether only what stands before it makes it a candidate


def shape(token: str) -> list[str]:
    """Features of a token by itself: character classes, length and variety."""
    kinds = "".join(k for k, test in zip("ulds", (str.isupper, str.islower, str.isdigit, lambda c: not c.isalnum()), strict=True) if any(map(test, token)))
    digits = sum(map(str.isdigit, token))
    changes = sum(a.isdigit() != b.isdigit() for a, b in zip(token, token[1:], strict=False))
    return [
        f"kinds={kinds}", f"length={min(len(token), 48) // 8}", f"digits={4 * digits // len(token)}",
        f"changes={min(8, 16 * changes // len(token))}", f"variety={4 * len(set(token)) // len(token)}",
        f"hex={not token.strip('0123456789abcdefABCDEF')}",
    ]


def candidates(text: str, a_word: bool) -> Iterator[tuple[int, int, bool]]:
    """Where runs that may hold secrets start and end, and whether only what stands before them tells."""
    runs = []
    for run in RUN.finditer(text):
        if DIGIT.search(run[0]) and LETTER.search(run[0]):
            runs.append(run.span())
        elif a_word:
            runs.append(run.span())
            a_word = False
    taken = Places(runs)
    for m in GIVEN.finditer(text) if "=" in text or ":" in text else ():
        word = WORD_BEFORE.search(text[max(0, m.start() - NEAR) : m.start()])
        if word and word[1].lower() in HINTS and not taken.overlap(*m.span(1)):
            yield *m.span(1), True
    for m in BEARER.finditer(text) if "earer " in text else ():
        if not taken.overlap(*m.span(1)):
            yield *m.span(1), True
    yield from ((*run, False) for run in runs)


def chains(text: str, a_word: bool = False) -> Iterator[Chain]:
    """The runs of a text that may hold secrets, with features of shape, neighbours and the file.

    With ``a_word``, the first run without digits comes too, as an example of an ordinary long word.
    """
    file = None
    for start, end, given in sorted(candidates(text, a_word)):
        if file is None:
            file = [f"file_code={min(3, len(CODE_SIGNS.findall(text)) * 500 // len(text))}", f"file_lines={text.count(chr(10)) > 0}"]
        before, after = text[max(0, start - NEAR) : start], text[end : end + NEAR]
        word, following = WORD_BEFORE.search(before), WORD_AFTER.search(after)
        near = [
            f"hint={bool(word) and word[1].lower() in HINTS}", f"next_hint={bool(following) and following[1].lower() in HINTS}",
            f"quoted={before[-1:] in ('"', chr(39), '`')}", f"given={before.rstrip(' ' + chr(34) + chr(39))[-1:] in ('=', ':')}",
            f"path={before[-1:] in './@' if before else False}",
        ]
        parts = [m.span() for m in PART.finditer(text, start, end)]
        own = [shape(text[a:b]) for a, b in parts]
        features = []
        for i, mine in enumerate(own):
            beside = ["first"] if i == 0 else [f"before:{own[i - 1][0]}", f"before:{own[i - 1][1]}"]
            beside += ["last"] if i == len(own) - 1 else [f"after:{own[i + 1][0]}"]
            features.append(["all", *mine, *beside, *near, *file])
        yield Chain(parts, features, given)


# --- the conditional random field ------------------------------------------------------------

OUTSIDE, BEGIN, INSIDE = range(3)


class Field(NamedTuple):
    """A trained field: a weight per feature and tag, per pair of tags, and per first tag."""

    features: dict[str, int]
    weights: np.ndarray
    moves: np.ndarray

    def tags(self, chain: Chain) -> list[int]:
        """The most likely tags (Viterbi)."""
        scores = np.zeros((len(chain.features), 3))
        for i, names in enumerate(chain.features):
            scores[i] = self.weights[[self.features[n] for n in names if n in self.features]].sum(axis=0)
        best, back = scores[0] + FIRST, []
        for row in scores[1:]:
            paths = best[:, None] + self.moves + ALLOWED
            back.append(paths.argmax(axis=0))
            best = paths.max(axis=0) + row
        tags = [int(best.argmax())]
        for step in reversed(back):
            tags.append(int(step[tags[-1]]))
        return tags[::-1]


#: Inside follows only begin or inside.
FIRST = np.array([0.0, 0.0, -1e4])
ALLOWED = np.array([[0.0, 0.0, -1e4], [0.0, 0.0, 0.0], [0.0, 0.0, 0.0]])


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


def fit_field(examples: list[tuple[list[list[str]], list[int]]], steps: int = 150, rate: float = 0.1, decay: float = 1e-3) -> Field:
    """Fit by gradient ascent on the conditional likelihood, all chains at once."""
    names = {n: i for i, n in enumerate(sorted({n for features, _ in examples for token in features for n in token}))}
    count, longest = len(examples), max(len(tags) for _, tags in examples)
    dense = np.zeros((count, longest, len(names)), np.float32)
    gold = np.zeros((count, longest, 3))
    live = np.zeros((count, longest, 1))
    for i, (features, tags) in enumerate(examples):
        for j, (token, tag) in enumerate(zip(features, tags, strict=True)):
            dense[i, j, [names[n] for n in token]] = 1
            gold[i, j, tag], live[i, j] = 1, 1
    flat = dense.reshape(-1, len(names))
    gold_moves = np.einsum("nta,ntb->ab", gold[:, :-1], gold[:, 1:])
    weights, moves = np.zeros((len(names), 3)), np.zeros((3, 3))
    speed = [np.zeros_like(weights) + 1e-8, np.zeros_like(moves) + 1e-8]
    for _ in range(steps):
        scores = (flat @ weights).reshape(count, longest, 3)
        links = moves + ALLOWED
        forward, backward = [scores[:, 0] + FIRST], [np.zeros((count, 3))]
        for t in range(1, longest):
            step = log_sum(forward[-1][:, :, None] + links, 1) + scores[:, t]
            forward.append(np.where(live[:, t] > 0, step, forward[-1]))
        for t in range(longest - 1, 0, -1):
            step = log_sum(links + (scores[:, t] + backward[-1])[:, None, :], 2)
            backward.append(np.where(live[:, t] > 0, step, backward[-1]))
        backward.reverse()
        total = log_sum(forward[-1], 1)[:, None]
        chance = np.exp(np.stack(forward, 1) + np.stack(backward, 1) - total[:, :, None]) * live
        pairs = np.zeros((3, 3))
        for t in range(1, longest):
            both = forward[t - 1][:, :, None] + links + (scores[:, t] + backward[t])[:, None, :] - total[:, :, None]
            pairs += (np.exp(both) * live[:, t, :, None]).sum(axis=0)
        slopes = [
            flat.T @ (gold * live - chance).reshape(-1, 3) / count - decay * weights,
            (gold_moves - pairs) / count - decay * moves,
        ]
        for value, slope, past in zip((weights, moves), slopes, speed, strict=True):
            past += slope**2
            value += rate * slope / np.sqrt(past)
    return Field(names, weights, moves)


#: Runs that the field is fitted on, at most, of each label, and their longest length in tokens.
SAMPLE_RUNS = 2000
SAMPLE_TOKENS = 40

#: Ordinary text with runs that only look like keys, as further examples of the outside tag.
ORDINARY = (
    "published 2024-01-31T12-00-00Z by the editors", "the covid-19-vaccination campaign", "encoding ISO-8859-1-windows",
    "see page /articles/2019/summer-holiday-guide for more", "model iphone-12-pro-max-case in black",
    "chapter_03_section_02_figure_01 shows", "released as version-2-release-candidate-1", "the 1990s-era-architecture",
    "the key: remember everything", "password: required", "access: restricted", "token = expired", "auth: disabled by default", "private: members only",
    "the secret: patience", "key = value", "a bearer certificate", "credentials: missing", "api: documentation",
    "id = image_2023_holiday_photo", "class = col-md-12-offset-2-wide", "a 14th-century-manuscript of the abbey",
)


def short_secrets(count: int = 200) -> list[tuple[list[list[str]], list[int]]]:
    """Random short values given to names that hint at secrets, as the patterns' spans are mostly long keys."""
    rng = random.Random(0)
    examples = []
    for i in range(count):
        letters = rng.choice((string.ascii_lowercase, string.ascii_letters)) + string.digits * 2 + rng.choice(("", "", "!$@#%*_-."))
        value = rng.choice(string.ascii_letters) + "".join(rng.choices(letters, k=rng.randint(5, 14))) + rng.choice(string.digits)
        text = rng.choice(("pwd={}", "the password: {} is new", "token = '{}'", "key: {}", 'secret="{}"', "Bearer {}")).format(value)
        for chain in chains(text):
            examples.append((chain.features, [BEGIN] + [INSIDE] * (len(chain.spans) - 1)))
    return examples


def labelled(text: str) -> Iterator[tuple[list[list[str]], list[int], bool]]:
    """Features and tags of a text's runs, labelled by the fixed patterns."""
    found = None
    for chain in chains(text, a_word=True):
        found = Places((s.start, s.end) for s in plain_spans(text)) if found is None else found
        inside = [found.hold(a, b) for a, b in chain.spans]
        if chain.given and not any(inside):
            continue  # the patterns don't know every name, so they can't say that this is no secret
        tags = [(INSIDE if i and inside[i - 1] else BEGIN) if x else OUTSIDE for i, x in enumerate(inside)]
        if len(tags) <= SAMPLE_TOKENS:
            yield chain.features, tags, any(inside)


def train(docs: DataFrame) -> Field | None:
    """Fit the field on runs of key characters in the corpus, labelled by the fixed patterns.

    Takes at most ``SAMPLE_RUNS`` distinct runs inside and as many outside the patterns' spans, from all
    documents in the order of a hash. None if the patterns find nothing to learn from.
    """

    def start():
        def work(texts: list) -> dict:
            rows = [row for text in texts for row in labelled(text or "")]
            return dict(zip(("features", "tags", "secret"), zip(*rows, strict=True) if rows else [[]] * 3, strict=True))

        return work

    runs = map_columns(docs.select("text"), "features array<array<string>>, tags array<int>, secret boolean", start)
    runs = materialize(runs.withColumn("place", F.xxhash64("features", "tags")).dropDuplicates(["place"]))
    sample = [r for part in ("secret", "not secret") for r in runs.where(part).orderBy("place").limit(SAMPLE_RUNS).collect()]
    if not any(r["secret"] for r in sample):
        return None
    # Once more without the name and sign before them, which the patterns know already.
    unnamed = [([[f for f in token if not f.startswith(("hint", "given"))] for token in r["features"]], r["tags"]) for r in sample if r["secret"]]
    ordinary = [(chain.features, [OUTSIDE] * len(chain.spans)) for text in ORDINARY for chain in chains(text)]
    more = (short_secrets() + ordinary * 10) * (1 + len(sample) // 500)
    return fit_field([(r["features"], r["tags"]) for r in sample] + unnamed + more)


def tagged_spans(text: str, field: Field, plain: list[Span]) -> list[Span]:
    """Secrets that the field tags and no fixed pattern found."""
    found: list[Span] = []
    taken = Places((s.start, s.end) for s in plain)
    for chain in chains(text):
        if taken.overlap(chain.spans[0][0], chain.spans[-1][1]):
            continue
        for tag, (start, end) in zip(field.tags(chain), chain.spans, strict=True):
            if tag == BEGIN:
                found.append(Span("tagged", start, end))
            elif tag == INSIDE:
                found[-1] = found[-1]._replace(end=end)
    return found


def find_secrets(docs: DataFrame, field: Field | None) -> DataFrame:
    """Find secrets in every whole text.

    Returns one row per row of ``docs``: doc_id and two arrays of (kind, start, end) in code points,
    ``plain`` by the fixed patterns and ``tagged`` by the field (none without a field). A NULL or empty
    text has none; repeated rows are each answered; an empty table gives no rows; other columns are ignored.
    """
    span = "array<struct<kind: string, start: bigint, end: bigint>>"

    def start():
        def work(ids: list, texts: list) -> dict:
            plain = [plain_spans(t or "") for t in texts]
            more = [tagged_spans(t or "", field, p) if field else [] for t, p in zip(texts, plain, strict=True)]
            rows = lambda found: [[s._asdict() for s in spans] for spans in found]
            return {"doc_id": ids, "plain": rows(plain), "tagged": rows(more)}

        return work

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_columns(docs.select("doc_id", "text"), f"doc_id {id_type}, plain {span}, tagged {span}", start)
