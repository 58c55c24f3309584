"""Benchmark items in documents, found by latent semantic retrieval and confirmed word by word."""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkledger.llm.common import join_ids, map_columns, mix, packed, pieces, sum_arrays
from sparkledger.session import materialize, scratch_path

#: Words of a passage, and the step from one passage to the next.
PASSAGE = 32
STEP = 16

#: Items that one pass over the documents looks for; more items take more passes.
ITEMS_AT_ONCE = 2000

#: Rows of the random sketch of all passages, and dimensions of the latent space.
SKETCH_ROWS = 64
DIMENSIONS = 64

#: Power of the inverse passage frequency; above 1, rare words tell items apart more sharply.
RARITY = 2

#: Least cosine of a candidate, least share of an item's words that a document has in the same order,
#: least share of its telling words, and words that must agree at least. Of an item with fewer words than
#: that, all but one must agree.
LEAST_COSINE = 0.6
LEAST_COMMON = 0.6
LEAST_TELLING = 0.5
LEAST_WORDS = 8

#: Words of the shortest items whose paraphrases are looked for.
LEAST_PARAPHRASED = 6

#: Words by which exact copies are looked up, at most. Items of fewer than LEAST_EXACT words are no
#: sentences, so only a text that has no other words is a copy of them.
OPENING = 8
LEAST_EXACT = 3

EDGES = b""".,;:!?"'()[]{}<>|*#$%&-_/\\="""


def words_of(text: str) -> list[int]:
    """Checksums of a text's words in lower case, without signs at either end."""
    words = (w.strip(EDGES) for w in text.lower().encode().split())
    return [zlib.crc32(w) for w in words if w]


def store_words(docs: DataFrame) -> DataFrame:
    """The words of every document as bytes, written once so that later passes needn't read the texts."""
    path = scratch_path(docs.sparkSession, "words")

    def start():
        return lambda ids, texts: {"doc_id": ids, "words": [np.array(words_of(t or ""), "<u4").tobytes() for t in texts]}

    id_type = docs.schema["doc_id"].dataType.simpleString()
    map_columns(docs.select("doc_id", "text"), f"doc_id {id_type}, words binary", start).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def stored(words: bytes) -> np.ndarray:
    return np.frombuffer(words, "<u4").astype(np.int64)


class Item(NamedTuple):
    """A passage of a benchmark item: all of it, or PASSAGE words of a longer one."""

    item_id: int
    words: list[int]
    answer: list[int] | None


def passages_of(item_id: int, text: str, answer: str | None) -> Iterator[Item]:
    words, answers = words_of(text), words_of(answer) if answer else None
    starts = [0] if len(words) <= PASSAGE + STEP else [*range(0, len(words) - PASSAGE, STEP), len(words) - PASSAGE]
    for start in starts:
        part = words[start : start + PASSAGE + STEP] if len(starts) == 1 else words[start : start + PASSAGE]
        if part:
            yield Item(item_id, part, answers)


def runs_of(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` words in a row."""
    count = max(0, len(hashes) - size + 1)
    runs = np.zeros(count, np.uint64)
    for shift in range(size):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + hashes[shift : shift + count].astype(np.uint64)
    return runs


class Openings(NamedTuple):
    """Items that open with the same number of words, up to OPENING, by the hash of these words."""

    size: int
    hashes: np.ndarray
    items: dict[int, list[Item]]

    def copies(self, words: np.ndarray) -> Iterator[Item]:
        """Items that stand word for word in a text."""
        runs = runs_of(words, self.size)
        at = np.minimum(np.searchsorted(self.hashes, runs), len(self.hashes) - 1)
        for start in np.flatnonzero(self.hashes[at] == runs).tolist():
            for item in self.items[int(runs[start])]:
                size = len(item.words)
                if words[start : start + size].tolist() == item.words and (size >= LEAST_EXACT or size == len(words)):
                    yield item


def openings_of(items: list[Item]) -> list[Openings]:
    found: dict[int, dict[int, list[Item]]] = {}
    for item in items:
        size = min(OPENING, len(item.words))
        found.setdefault(size, {}).setdefault(int(runs_of(np.array(item.words[:size]), size)[0]), []).append(item)
    return [Openings(size, np.array(sorted(each), np.uint64), each) for size, each in found.items()]


class Terms(NamedTuple):
    """The words of a set of items, as sorted hashes. Other words can't add to a match."""

    hashes: np.ndarray

    def columns(self, hashes: np.ndarray) -> np.ndarray:
        """Column of each word's hash, or the number of columns for words that no item has."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, at, len(self.hashes))


def sketch_passages(words: DataFrame, terms: Terms) -> tuple[np.ndarray, np.ndarray, int]:
    """Random projection of the matrix of all passages by terms, with how many passages hold each term.

    Every passage is added to one random row of the sketch, with a random sign, so one pass over the
    words is enough and its rows span nearly what the leading singular vectors do. Tasks send sums
    whose size depends on the items only, and draw random numbers of their own.
    """
    width = len(terms.hashes)
    size = (SKETCH_ROWS + 1) * width + 1

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, task = np.zeros(size), np.uint64(TaskContext.get().partitionId() << 40)
        for batch in batches:
            for piece in pieces(batch):
                texts = piece.column(0).to_pylist()
                lengths = np.array([len(t) // 4 for t in texts])
                passages = -(-lengths // PASSAGE)
                within = np.arange(lengths.sum()) - np.repeat(lengths.cumsum() - lengths, lengths)
                number = within // PASSAGE + np.repeat(passages.cumsum() - passages, lengths)
                column = terms.columns(stored(b"".join(texts)))
                passage, column = np.divmod(np.unique((number * width + column)[column < width]), width)
                chance = mix(passage.astype(np.uint64) + np.uint64(int(sums[-1]) + 1) + task)
                row, sign = (chance % np.uint64(SKETCH_ROWS)).astype(np.int64), np.where(chance >> np.uint64(63), 1.0, -1.0)
                sums[: SKETCH_ROWS * width] += np.bincount(row * width + column, sign, SKETCH_ROWS * width)
                sums[SKETCH_ROWS * width : -1] += np.bincount(column, minlength=width)
                sums[-1] += passages.sum()
        yield pa.RecordBatch.from_pydict({"sums": [packed(sums)]})

    total = sum_arrays(words.select("words").mapInArrow(add_up, "sums binary"), size)
    return total[: SKETCH_ROWS * width].reshape(SKETCH_ROWS, width), total[SKETCH_ROWS * width : -1], int(total[-1])


class Space(NamedTuple):
    """The latent space of a set of items: a vector per term, and the items' passages in it."""

    terms: Terms
    vectors: np.ndarray
    items: list[Item]
    places: np.ndarray
    telling: list[frozenset[int]]
    by_length: tuple[np.ndarray, np.ndarray]  # numbers of the items of up to STEP words, and of the others

    def candidates(self, columns: np.ndarray) -> Iterator[tuple[int, int]]:
        """Pairs of an item and the word where a similar passage of a document begins.

        Works through long texts in stretches that overlap by a passage.
        """
        for begin in range(0, max(1, len(columns) - STEP), STRETCH):
            part = columns[begin : begin + STRETCH + STEP]
            starts = np.arange(0, len(part), STEP // 2)
            sums = np.add.reduceat(self.vectors[part], starts)
            known = np.add.reduceat(part < len(self.terms.hashes), starts, dtype=np.int64)
            step = STEP // 2
            for numbers in self.by_length:  # items of up to STEP words in windows of STEP words, others of PASSAGE words
                sums, known = (np.concatenate((x[:-1] + x[1:], x[-1:])) for x in (sums, known))
                if len(numbers):
                    rows = np.flatnonzero(known >= LEAST_WORDS // 2)
                    near = unit(sums[rows]) @ self.places[numbers].T >= LEAST_COSINE
                    for row, item in zip(*np.nonzero(near), strict=True):
                        yield int(numbers[item]), begin + int(rows[row]) * step
                sums, known, step = sums[::2], known[::2], 2 * step


STRETCH = 100_000 // STEP * STEP


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def build_space(words: DataFrame, items: list[Item]) -> Space:
    """Decompose the TF-IDF matrix of all passages, of documents and items, over the items' terms.

    The sketch of the documents' passages and the items' own passages weigh the same in it, so the
    space holds both what passages have in common and what tells the items apart.
    """
    terms = Terms(np.unique([w for item in items for w in item.words]))
    sketch, holding, passages = sketch_passages(words, terms)
    weights = (np.log((1.0 + passages) / (1.0 + holding)) + 0.02) ** RARITY
    own = np.zeros((len(items), len(terms.hashes)))
    for row, item in zip(own, items, strict=True):
        np.add.at(row, terms.columns(np.array(item.words)), 1.0)
    sketch, own = sketch * weights, own * weights
    energy = np.linalg.norm(sketch)
    both = np.vstack([sketch * (np.linalg.norm(own) / energy if energy else 0.0), own])
    _, values, axes = np.linalg.svd(both, full_matrices=False)
    kept = min(DIMENSIONS, int((values > 1e-6 * values[0]).sum()))
    vectors = np.zeros((len(terms.hashes) + 1, kept), np.float32)  # the last row is for all other words
    vectors[:-1] = (axes[:kept] / np.sqrt(values[:kept, None])).T * weights[:, None]
    places = np.stack([vectors[terms.columns(np.array(item.words))].sum(axis=0) for item in items])
    short = np.array([len(item.words) <= STEP for item in items])
    telling = [telling_words(item, terms, weights) for item in items]
    return Space(terms, vectors, items, unit(places), telling, (np.flatnonzero(short), np.flatnonzero(~short)))


def common_words(a: list, b: list) -> int:
    """Length of the longest common subsequence, with one bit per word of ``a``."""
    places: dict = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    whole = (1 << len(a)) - 1
    free = whole
    for word in b:
        if match := places.get(word, 0) & free:
            free = (free + match | free - match) & whole
    return len(a) - free.bit_count()


def telling_words(item: Item, terms: Terms, weights: np.ndarray) -> frozenset[int]:
    """The answer's words, or without an answer the half of the item's words that fewest passages hold."""
    if item.answer:
        return frozenset(item.answer)
    distinct = sorted(set(item.words))
    order = np.argsort(-weights[terms.columns(np.array(distinct))], kind="stable")
    return frozenset(distinct[i] for i in order[: (len(distinct) + 1) // 2])


def confirm(item: Item, telling: frozenset[int], words: list[int]) -> float | None:
    """Share of an item's words in the same order in a stretch of a document, if the item is there.

    All words of the answer must be there too or, without an answer, half of the telling words.
    """
    if len(telling.intersection(words)) < len(telling) * (1 if item.answer else LEAST_TELLING):
        return None
    common = common_words(item.words, words)
    return common / len(item.words) if common >= max(min(LEAST_WORDS, len(item.words) - 1), LEAST_COMMON * len(item.words)) else None


def search(words: DataFrame, items: list[Item]) -> DataFrame:
    """Copied and confirmed items of every document: doc_id, item_id and the share of common words."""
    long = [item for item in items if len(item.words) >= LEAST_PARAPHRASED]
    shared = words.sparkSession.sparkContext.broadcast((openings_of(items), build_space(words, long) if long else None))

    def start():
        openings, own = shared.value

        def work(ids: list, texts: list) -> dict:
            best: dict[tuple[int, int], float] = {}
            for row, text in enumerate(map(stored, texts)):
                best.update({(row, item.item_id): 1.0 for each in openings for item in each.copies(text)})
                if len(text) < LEAST_PARAPHRASED - 1 or not own:
                    continue
                for number, begin in own.candidates(own.terms.columns(text)):
                    item = own.items[number]
                    if best.get((row, item.item_id), 0) < 1:
                        near = text[max(0, begin - len(item.words)) : begin + PASSAGE + len(item.words)].tolist()
                        if share := confirm(item, own.telling[number], near):
                            best[row, item.item_id] = max(share, best.get((row, item.item_id), 0))
            return {"doc_id": [ids[r] for r, _ in best], "item_id": [i for _, i in best], "common": list(best.values())}

        return work

    id_type = words.schema["doc_id"].dataType.simpleString()
    return map_columns(words, f"doc_id {id_type}, item_id bigint, common double", start)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find the documents that hold a benchmark item, word for word or paraphrased.

    ``benchmark`` has item_id, text and perhaps answer. Returns doc_id, item_id and common, the largest
    share of the item's words (or of a passage of a long item) that the document has in the same order.
    A copy word for word counts by itself; a paraphrase needs the answer, if there is one, and most words in
    common, for short items all but one. An item of one or two words is found only where it is the whole text. Rows with a NULL text hold
    nothing; repeated rows and repeated items count once; without documents or items there are no rows;
    other columns are ignored.
    """
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long"), "text", answer.cast("string").alias("answer"))
    # No local rows: they would start Python workers of another kind on every executor.
    found = docs.select("doc_id", F.lit(0).cast("long").alias("item_id"), F.lit(0.0).alias("common")).where("false")
    rows = items.distinct().orderBy("item_id", "text").toLocalIterator()
    words = None
    while block := list(itertools.islice(rows, ITEMS_AT_ONCE)):
        words = words or store_words(docs)
        if items := [item for row in block for item in passages_of(*row)]:
            found = found.unionByName(search(words, items))
    return materialize(found.groupBy("doc_id", "item_id").agg(F.max("common").alias("common")))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns."""
    return join_ids(docs, find_leaks(docs, benchmark), "left_anti")
