"""Text quality from tokenizer fertility: how well public vocabularies fit a text."""

from __future__ import annotations

import functools
import os
from array import array
from typing import NamedTuple

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkledger.llm.common import SPLIT_PATTERN, join_ids, map_columns, map_texts, rank_encoding, token_ids, tokenizer_dir

#: Byte-level vocabularies: one made for English, one for many languages.
VOCABULARIES = ("byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken")

MIN_WORDS = 50
BLANKS = " \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"


class WordCounts(NamedTuple):
    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int

    def fails(self) -> bool:
        """Under 50 words, or more than half of the words lie in repeated three-word windows."""
        return self.n_words < MIN_WORDS or 2 * self.n_repeat_words > self.n_words


def repeated_words(words: list[bytes]) -> int:
    """Words in three-word windows that occur twice or more in the text."""
    if len(words) < 4:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    factor = np.uint64(0x9E3779B97F4A7C15)
    windows = (codes[:-2] * factor + codes[1:-1]) * factor + codes[2:]
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    hits = np.isin(windows, twice)
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : shift + len(hits)] |= hits
    return int(covered.sum())


def count_words(text: str) -> WordCounts:
    """Words are runs of characters other than ASCII white space."""
    data = text.encode()
    words = data.split()  # splits bytes at ASCII white space only
    lines = data.split(b"\n")
    repeated = 0
    if len(set(lines)) < len(lines):
        seen: set[bytes] = set()
        for line in lines:
            repeated += line in seen and bool(line.strip())
            seen.add(line)
    return WordCounts(
        len(words),
        len(text) - sum(map(text.count, BLANKS)),
        sum(map(text.count, SYMBOLS)),
        repeated,
        repeated_words(words),
    )


class Fertility(NamedTuple):
    """How a vocabulary cuts a text."""

    chars_per_token: float
    byte_share: float  # tokens that are no whole characters
    entropy: float  # of the tokens, over the most that so many tokens can have


#: Pieces of text whose tokens are remembered, at most, and the characters of the longest one.
KNOWN_PIECES = 300_000
LONGEST_PIECE = 40


class PieceTokens(dict):
    """Tokens of a piece of text by all vocabularies, as bytes. Ids of later vocabularies follow those of the first.

    All vocabularies split texts alike, so a text is split once and each frequent piece is cut once.
    """

    def __init__(self, paths: tuple[str, ...]):
        self.encodings = [rank_encoding(path) for path in paths]
        self.firsts = np.cumsum([0, *(e.n_vocab for e in self.encodings)]).tolist()
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.parts = np.zeros(self.firsts[-1], bool)  # tokens whose bytes are not whole UTF-8 characters
        for first, encoding in zip(self.firsts, self.encodings, strict=False):
            for token in range(encoding.n_vocab):
                try:
                    encoding.decode_single_token_bytes(token).decode()
                except UnicodeDecodeError:
                    self.parts[first + token] = True

    def __missing__(self, piece: str) -> bytes:
        pairs = zip(self.firsts, self.encodings, strict=False)
        if len(piece) > LONGEST_PIECE:
            return b"".join((token_ids(e, piece) + first).astype(np.uint32).tobytes() for first, e in pairs)
        if len(self) >= KNOWN_PIECES:
            self.clear()
        self[piece] = found = array("I", [first + token for first, e in pairs for token in e.encode_ordinary(piece)]).tobytes()
        return found

    def measure(self, text: str) -> list[Fertility]:
        """Fertility of a text under each vocabulary; zeros for an empty text."""
        if not text:
            return [Fertility(0.0, 0.0, 0.0)] * len(self.encodings)
        ordered = np.sort(np.frombuffer(b"".join(map(self.__getitem__, self.split(text))), np.uint32))
        starts = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
        tokens, counts = ordered[starts], np.diff(starts, append=len(ordered))
        partial, weighted = counts * self.parts[tokens], counts * np.log2(counts)
        ends = np.searchsorted(tokens, self.firsts)
        found = []
        for i, (a, b) in enumerate(zip(ends, ends[1:], strict=False)):
            total = int(counts[a:b].sum())
            most = np.log2(min(total, self.encodings[i].n_vocab))
            entropy = np.log2(total) - float(weighted[a:b].sum()) / total
            found.append(Fertility(len(text) / total, int(partial[a:b].sum()) / total, float(entropy / most) if most else 1.0))
        return found


piece_tokens = functools.lru_cache(maxsize=2)(PieceTokens)


class Band(NamedTuple):
    """Lowest and highest fertility of natural text."""

    least: Fertility
    most: Fertility

    def holds(self, measured: Fertility) -> bool:
        return all(a <= x <= b for a, x, b in zip(self.least, measured, self.most, strict=True))


#: Bands by script, for languages without labelled texts. Byte-level vocabularies cut far scripts
#: into parts of characters, so their band is wide.
SCRIPT_BANDS = {
    "latin": Band(Fertility(1.2, 0.0, 0.35), Fertility(9.0, 0.35, 1.0)),
    "other": Band(Fertility(0.25, 0.0, 0.2), Fertility(9.0, 1.0, 1.0)),
}

#: Share of the good texts that may lie beyond either end of a band.
BEYOND = 0.002

#: Languages with fewer labelled good texts keep to the band of their script.
LEAST_TEXTS = 50


def band_of(text: str, lang: str | None, bands: dict[str, Band]) -> Band:
    if lang in bands:
        return bands[lang]
    return SCRIPT_BANDS["latin" if len(text.encode()) < 1.3 * len(text) else "other"]


def best_fit(text: str, paths: list[str]) -> Fertility:
    """Fertility under the vocabulary that needs the fewest tokens, as that one was made for such text."""
    return max(piece_tokens(tuple(paths)).measure(text))


def paths_of(vocabularies: tuple[str, ...], folder: str | None) -> list[str]:
    return [os.path.join(tokenizer_dir(folder), name) for name in vocabularies]


def fit_bands(
    docs: DataFrame, labels: DataFrame, folder: str | None = None, vocabularies: tuple[str, ...] = VOCABULARIES
) -> dict[str, Band]:
    """Bands per language from all texts labelled as good (quality 1)."""
    texts = join_ids(docs.select("doc_id", "text", "lang").where("lang is not null"), labels.where("quality = 1"), "left_semi")

    def start():
        paths = paths_of(vocabularies, folder)

        def work(ids: list, texts: list, langs: list) -> dict:
            good = [(lang, *best_fit(t, paths)) for t, lang in zip(texts, langs, strict=True) if t and not count_words(t).fails()]
            return dict(zip(("lang", *Fertility._fields), zip(*good, strict=True) if good else [[]] * 4, strict=True))

        return work

    measured = map_columns(texts, "lang string, chars_per_token double, byte_share double, entropy double", start)
    # Exact percentiles count equal values; small steps, outwards, keep those few however many texts there are.
    at = "percentile_disc({}) WITHIN GROUP (ORDER BY {}({} * 16384) / 16384)"
    ends = [F.array(F.expr(at.format(BEYOND, "floor", c)), F.expr(at.format(1 - BEYOND, "ceil", c))).alias(c) for c in Fertility._fields]
    rows = measured.groupBy("lang").agg(F.count("*").alias("texts"), *ends).where(F.col("texts") >= LEAST_TEXTS).collect()
    return {r["lang"]: Band(*(Fertility(*(r[c][end] for c in Fertility._fields)) for end in (0, 1))) for r in rows}


def judge_quality(
    docs: DataFrame, bands: dict[str, Band], folder: str | None = None, vocabularies: tuple[str, ...] = VOCABULARIES
) -> DataFrame:
    """Judge every whole text by word counts and tokenizer fertility.

    Returns doc_id, the word counts, base_failed (too few or too many repeated words), the fertility
    of the best-fitting vocabulary (zeros where the counts fail, as such texts aren't tokenized) and
    kept: the counts pass and the fertility lies in the band of the row's language, or of its script
    where lang is NULL or has no band. A NULL text has no words and fails. Repeated rows are each
    judged; an empty table gives no rows; other columns are ignored. ``folder`` holds the rank files;
    it defaults to the environment's TOKENIZER_DIR.
    """
    schema = (
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words bigint, word_chars bigint, n_symbols bigint, "
        "n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean, chars_per_token double, "
        "byte_share double, entropy double"
    )
    names = [field.split()[0] for field in schema.split(", ")]

    def start():
        paths = paths_of(vocabularies, folder)

        def judge(text: str, lang: str | None) -> tuple:
            counts = count_words(text)
            if counts.fails():
                return (*counts, True, False, 0.0, 0.0, 0.0)
            measured = best_fit(text, paths)
            return (*counts, False, band_of(text, lang, bands).holds(measured), *measured)

        def work(ids: list, texts: list, langs: list) -> dict:
            rows = [judge(t or "", lang) for t, lang in zip(texts, langs, strict=True)]
            return dict(zip(names, [ids, *zip(*rows, strict=True)], strict=True))

        return work

    return map_columns(docs.select("doc_id", "text", "lang"), schema, start)


def keep_readable(
    docs: DataFrame, bands: dict[str, Band], folder: str | None = None, vocabularies: tuple[str, ...] = VOCABULARIES
) -> DataFrame:
    """The rows of ``docs`` that pass :func:`judge_quality`, with all their columns."""

    def start():
        paths = paths_of(vocabularies, folder)

        def good(text: str, lang: str | None) -> bool:
            return not count_words(text).fails() and band_of(text, lang, bands).holds(best_fit(text, paths))

        return lambda texts, langs: ([good(*x) for x in zip(texts, langs, strict=True)], [None] * len(texts))

    return map_texts(docs, start, "lang")
