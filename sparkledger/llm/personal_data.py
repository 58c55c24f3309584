"""Personal data in text, also when disguised, as spans of the original characters."""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import DataFrame

from sparkledger.llm.common import Places, map_columns, map_texts
from sparkledger.llm.domains import TOP_LEVEL_DOMAINS

KINDS = ("email", "ip", "card", "phone")


class Span(NamedTuple):
    """Characters ``start`` to ``end`` (exclusive) of a text hold data of this kind."""

    kind: str
    start: int
    end: int


# --- plain identifiers -----------------------------------------------------------------------

EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
EMAIL_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOTTED_NUMBERS = re.compile(r"[0-9]++(?:\.[0-9]++)+")
DIGIT_GROUPS = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
NOT_DIGITS = re.compile(r"[^0-9]+")


def emails(text: str) -> list[Span]:
    """Leftmost e-mail addresses. Each ``@`` is tried once with the name that runs up to it."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in EMAIL_LOCAL:
            start -= 1
        domain = EMAIL_DOMAIN.match(text, at) if start < at else None
        if domain:
            free = domain.end()
            found.append(Span("email", start, free))
        at = text.find("@", max(at + 1, free))
    return found


def ip_addresses(text: str) -> list[Span]:
    """Four dotted numbers up to 255. A longer run of dotted numbers is read four at a time."""
    found = []
    for run in DOTTED_NUMBERS.finditer(text):
        start, parts = run.start(), run[0].split(".")
        for i in range(0, len(parts) - 3, 4):
            four = parts[i : i + 4]
            end = start + sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in four):
                found.append(Span("ip", start, end))
            start = end + 1
    return found


def passes_luhn(digits: str) -> bool:
    """The check digit of a card number fits."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def cards(text: str) -> list[Span]:
    """Card numbers: 16 to 19 digits, single blanks or hyphens between, with a right check digit."""
    found = []
    for m in DIGIT_GROUPS.finditer(text):
        if m.end() - m.start() >= 16:
            digits = NOT_DIGITS.sub("", m[0])
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(Span("card", *m.span()))
    return found


def phones(text: str) -> list[Span]:
    """International phone numbers: a plus and 8 to 15 digits."""
    return [Span("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(NOT_DIGITS.sub("", m[0])) <= 15]


def plain_spans(text: str) -> list[Span]:
    """All identifiers written openly, by kind and then by place."""
    found = emails(text) if "@" in text else []
    if DIGIT.search(text):
        found += ip_addresses(text) + cards(text)
        if "+" in text:
            found += phones(text)
    return found


# --- disguises -------------------------------------------------------------------------------

#: Characters that look like Latin letters, digits or signs. An empty value drops the character.
HOMOGLYPHS = {
    **{chr(c + 0xFEE0): chr(c) for c in range(0x21, 0x7F)},  # full-width forms
    **dict(zip("аеорсухіјѕԁһԛԝ", "aeopcyxijsdhqw", strict=True)),  # Cyrillic small letters
    **dict(zip("АВЕКМНОРСТХІЈЅ", "ABEKMHOPCTXIJS", strict=True)),  # Cyrillic capitals
    **dict(zip("ονΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "ovABEZHIKMNOPTYX", strict=True)),  # Greek letters
    **dict(zip("﹫․。‐‑‒–−", "@..-----", strict=True)),  # signs
    **dict.fromkeys("​‌‍⁠﻿­", ""),  # invisible characters
}

#: Digits as words in English, German, French and Spanish.
SPELLED_DIGITS = {
    word: str(digit)
    for words in (
        "zero one two three four five six seven eight nine",
        "null eins zwei drei vier fünf sechs sieben acht neun",
        "zéro un deux trois quatre cinq six sept huit neuf",
        "cero uno dos tres cuatro cinco seis siete ocho nueve",
    )
    for digit, word in enumerate(words.split())
}

#: Words before "at" in ordinary prose, as in "available at example.com". They name no mailbox.
BEFORE_AT = frozenset(
    """
    i me you he him she her it we us they them this that these those one ones all both each everyone someone anyone
    here there now then today tonight tomorrow yesterday again also always even ever first just later maybe more most
    much never not off often on once only out over soon still too up down back in is am are was were be been being
    and or but as if than so aim aimed aiming arrive arrived arriving available bought buy buying call check click
    comes crash directly download downloaded downloads error event exclusively find free found go going hosted
    information join joined laugh laughed launched learn learned line listed live lived lives living located login look
    looked looking looks meet meeting met online open order ordered page pages people play played playing point pointed
    pointing post posted posts price prices product products published read reading register registered sale see seen
    shop shopping shout shouted site sign sit smile smiled sold speak speaking spoke stare stared start started starting
    stay stayed staying stop stopped store study studied studying visit visited visiting wait waited waiting watch
    watched watching website work worked working works written wrote
    """.split()
)

#: Words after "at" that begin no site's name, and endings that are common words too.
AFTER_AT = frozenset("the a an this that these those each every any some his her its my our your their www".split())
WORD_ENDINGS = frozenset("am as be by do in is me my no so to how new now one you".split())

LOOKALIKE = re.compile("[" + "".join(map(re.escape, HOMOGLYPHS)) + "]")
WORD_DIGIT = "(?:" + "|".join(sorted(SPELLED_DIGITS, key=len, reverse=True)) + ")"
SPELLED_RUN = re.compile(rf"(?i)\b(?:plus[ -])?{WORD_DIGIT}(?:(?:[ -]|, | dot | punkt | point | punto ){WORD_DIGIT}\b){{3,}}")
SPELLED_PART = re.compile(r"(?i)[a-zäöüßéè]+|[ ,-]+")
BRACKETED = re.compile(r"(?i) ?(?:\[ ?(at|@|dot|\.) ?\]|\( ?(at|@|dot|\.) ?\)|\{ ?(at|@|dot|\.) ?\}|< ?(at|dot) ?>) ?")
SAID_SITE = re.compile(r" (?i:at) (?=([A-Za-z0-9-]+(?:(?: (?i:dot) |\.| ?[\[({<] ?(?:(?i:dot)|\.) ?[\])}>] ?)[A-Za-z0-9-]+)+))")
NOT_LABEL = re.compile(r"(?i) dot |[^a-z0-9-]+(?:dot[^a-z0-9-]+)?")
LAST_WORD = re.compile(r"[A-Za-z0-9._%+-]*$")
SAID_DOT = re.compile(r"(?i)(?<=[a-z0-9]) dot (?=[a-z0-9])")

Edit = tuple[int, int, str]


def lookalike_edits(text: str) -> list[Edit]:
    """Replace characters that only look like ASCII ones."""
    return [] if text.isascii() else [(m.start(), m.end(), HOMOGLYPHS[m[0]]) for m in LOOKALIKE.finditer(text)]


def spelled_edits(text: str) -> list[Edit]:
    """Write runs of spelled digits as digits."""
    edits = []
    for run in SPELLED_RUN.finditer(text):
        for part in SPELLED_PART.finditer(text, *run.span()):
            word = part[0].lower()
            new = SPELLED_DIGITS.get(word) or ("+" if word == "plus" else "." if word[0].isalpha() else "")
            edits.append((*part.span(), new))
    return edits


def says_address(text: str, site: re.Match) -> bool:
    """Whether " at " stands between a mailbox and a site with a registered ending, and not in ordinary prose."""
    name = LAST_WORD.search(text, max(0, site.start() - 64), site.start())[0].lower()
    labels = NOT_LABEL.split(site[1])
    if not name or not name[-1].isalnum() or labels[0].lower() in AFTER_AT:
        return False
    known = [x for x in labels[1:] if x.lower() in TOP_LEVEL_DOMAINS]
    if not known:
        return False
    written = "." in site[1] and " " not in site[1]
    if written and (known[-1] != labels[-1] or not (known[-1].islower() or site[1].isupper()) or text[site.end(1) : site.end(1) + 1] == "/"):
        return False  # a file, two sentences without a blank between, or a page
    ordinary = name in BEFORE_AT or name.isdigit()
    return not (ordinary and (written or len(known[-1]) > 4 or known[-1].lower() in WORD_ENDINGS))


def sign_edits(text: str) -> list[Edit]:
    """Write ``(at)``, ``[dot]``, "name at site dot com" and "name at site.com" with their signs."""
    edits = []
    for m in BRACKETED.finditer(text):
        edits.append((*m.span(), "@" if (m[1] or m[2] or m[3] or m[4]).lower() in ("at", "@") else "."))
    edits += [(*m.span(), "@") for m in SAID_SITE.finditer(text) if says_address(text, m)]
    edits += [(*m.span(), ".") for m in SAID_DOT.finditer(text)]
    return sorted(edits)


def rewrite(text: str, sources: list[int] | range, edits: list[Edit]) -> tuple[str, list[int], list[bool]]:
    """Apply edits and keep, for each new character (and the end), the source offset it stands for."""
    parts: list[str] = []
    offsets: list[int] = []
    changed: list[bool] = []
    at = 0
    for start, end, new in edits:
        if start < at:
            continue
        parts += (text[at:start], new)
        offsets += sources[at:start]
        offsets += [sources[start]] * len(new)
        changed += [False] * (start - at) + [True] * len(new)
        at = end
    parts.append(text[at:])
    offsets += sources[at:]
    return "".join(parts), offsets, changed + [False] * (len(text) - at + 1)


def disguised_spans(text: str, plain: list[Span]) -> list[Span]:
    """Identifiers that show only once disguises are undone, as spans of the source text.

    Three transducers run in turn (look-alike characters, spelled digits, spelled signs). A finding
    counts if an undone disguise is part of it and no openly written identifier overlaps it.
    """
    new, offsets, touched = text, range(len(text) + 1), None
    for transducer in (lookalike_edits, spelled_edits, sign_edits):
        if edits := transducer(new):
            before = touched
            old_offsets = offsets
            new, offsets, changed = rewrite(new, old_offsets, edits)
            if before is not None:
                known = {o for o, t in zip(old_offsets, before, strict=True) if t}
                changed = [c or o in known for c, o in zip(changed, offsets, strict=True)]
            touched = changed
    if touched is None:
        return []
    taken = Places((s.start, s.end) for s in plain)
    found = []
    for kind, start, end in plain_spans(new):
        if any(touched[start:end]):
            # The last character's source ends where the next kept character's source begins.
            span = Span(kind, offsets[start], source_end(text, offsets, end))
            if not taken.overlap(span.start, span.end):
                found.append(span)
                taken.add(span.start, span.end)
    return found


def source_end(text: str, offsets: list[int], end: int) -> int:
    """Source offset after the normalised character before ``end``, without trailing blanks."""
    stop = offsets[end]
    while stop > offsets[end - 1] + 1 and (text[stop - 1].isspace() or text[stop - 1] in ",-"):
        stop -= 1
    return stop


def by_kind(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (KINDS.index(s.kind), s.start))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Find personal data in every whole text.

    Returns one row per row of ``docs``: doc_id and two arrays of (kind, start, end) in code points,
    ``plain`` for identifiers written openly and ``disguised`` for those found behind look-alike
    characters, spelled digits or spelled signs. A NULL or empty text has none; repeated rows are
    each answered; an empty table gives no rows; other columns are ignored.
    """
    span = "array<struct<kind: string, start: bigint, end: bigint>>"

    def start():
        def work(ids: list, texts: list) -> dict:
            plain = [by_kind(plain_spans(t or "")) for t in texts]
            hidden = [by_kind(disguised_spans(t or "", p)) for t, p in zip(texts, plain, strict=True)]
            rows = lambda spans: [[s._asdict() for s in x] for x in spans]
            return {"doc_id": ids, "plain": rows(plain), "disguised": rows(hidden)}

        return work

    return map_columns(docs.select("doc_id", "text"), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, plain {span}, disguised {span}", start)


def redact(text: str) -> str | None:
    """The text with each identifier replaced by its kind, such as ``<EMAIL>``; None if it has none."""
    plain = plain_spans(text)
    spans = sorted(plain + disguised_spans(text, plain), key=lambda s: (s.start, -s.end))
    if not spans:
        return None
    parts, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            parts += (text[at:start], f"<{kind.upper()}>")
        at = max(at, end)
    return "".join(parts) + text[at:]


def redact_documents(docs: DataFrame) -> DataFrame:
    """The same table with the personal data in ``text`` replaced; every row and column stays."""

    def start():
        return lambda texts: ([True] * len(texts), [redact(t) for t in texts])

    return map_texts(docs, start)
