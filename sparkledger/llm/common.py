"""Arrow batches as plain columns, tokenizer vocabularies and stable hashes for the text operators."""

from __future__ import annotations

import base64
import bisect
import functools
import os
import re
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Texts of one Arrow batch are worked on in pieces of about this many bytes.
PIECE_BYTES = 2_000_000

#: Split pattern that belongs to the byte-level rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Ten thousand white-space characters; what splits there stays one token run on either side.
LONG_BLANKS = re.compile(r"(\s{10000})")

#: ASCII white space.
BLANKS = " \t\n\x0b\f\r"

Columns = dict[str, "list | np.ndarray"]


def pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` small enough to turn into Python objects at once.

    Then gives unused memory back, as Python workers outlive their tasks.
    """
    step = max(1, batch.num_rows * PIECE_BYTES // max(1, batch.nbytes))
    for start in range(0, batch.num_rows, step):
        yield batch.slice(start, step)
    pa.default_memory_pool().release_unused()


def map_columns(df: DataFrame, schema: str, start: Callable[[], Callable[..., Columns]]) -> DataFrame:
    """Apply a function to the columns of ``df``, batch by batch.

    ``start()`` runs once per task and returns the function, so models and vocabularies load once.
    The function gets one Python list per column of ``df`` and returns the columns of ``schema``.
    """
    result = StructType.fromDDL(schema)
    layout = to_arrow_schema(result)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for piece in pieces(batch):
                yield pa.RecordBatch.from_pydict(work(*(c.to_pylist() for c in piece.columns)), schema=layout)

    return df.mapInArrow(run, result)


def map_texts(docs: DataFrame, change: Callable[[], Callable[..., tuple[list, list]]], *others: str) -> DataFrame:
    """Filter and rewrite whole rows of a table with a ``text`` column, keeping its columns.

    ``change()`` runs once per task and returns a function from texts (NULL as empty), and the other
    columns named, to a list of flags, whether to keep the row, and a list of new texts; None leaves
    a text as it was.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = change()
        for batch in batches:
            at = batch.schema.get_field_index("text")
            for piece in pieces(batch):
                old = piece.column(at).to_pylist()
                keep, new = work([t or "" for t in old], *(piece.column(c).to_pylist() for c in others))
                if any(t is not None for t in new):
                    texts = [o if n is None else n for o, n in zip(old, new, strict=True)]
                    piece = piece.set_column(at, piece.schema.field(at), pa.array(texts, piece.schema.field(at).type))
                yield piece.filter(pa.array(keep, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


#: Ids that are sent whole to every executor, at most; more ids are joined by a shuffle.
BROADCAST_IDS = 2_000_000


def join_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Keep (``left_semi``) or drop (``left_anti``) the documents whose doc_id is in ``ids``.

    The ids are counted first: up to ``BROADCAST_IDS`` of them spare the texts a shuffle.
    """
    ids = ids.select("doc_id").distinct()
    few = ids.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS
    return docs.join(F.broadcast(ids) if few else ids, "doc_id", how).select(docs.columns)


#: A group counts as hot from this share of all rows on, so there are at most 1000 hot groups.
HOT_SHARE = 0.001


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Left-join what is known of each group to its rows; NULL keys match each other.

    ``groups`` has one row per ``key``, with its number of rows in ``size``. The few hot groups are
    broadcast and their rows stay where they are; all others are joined by a shuffle, in which no key
    holds more than a thousandth of the rows. Both tables are read twice, so pass stored ones.
    """
    groups = groups.withColumnRenamed(key, "_group")
    same = F.col(key).eqNullSafe(F.col("_group"))
    total = groups.agg(F.sum(size)).first()[0] or 0
    is_hot = F.col(size) >= total * HOT_SHARE
    hot = F.broadcast(groups.where(is_hot))
    others = rows.join(hot, same, "left_anti").join(groups.where(~is_hot), same, "left")
    return rows.join(hot, same).unionByName(others).drop("_group")


def packed(counts: np.ndarray) -> bytes:
    """An array of whole numbers as compressed bytes; one with many zeros takes little space. Makes no copy of integers."""
    return zlib.compress(np.ascontiguousarray(counts, np.int64), 1)


def sum_arrays(parts: DataFrame, size: int) -> np.ndarray:
    """Sum of :func:`packed` arrays, one a row. Executors add them up in two steps; the driver gets one array."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for value in batch.column(0):
                part = np.frombuffer(zlib.decompress(value.as_py()), np.int64)
                total = part.copy() if total is None else np.add(total, part, out=total)
        if total is not None:
            yield pa.RecordBatch.from_pydict({"part": [packed(total)]})

    some = parts.repartition(64).mapInArrow(add, "part binary")
    row = some.repartition(1).mapInArrow(add, "part binary").first()
    return np.frombuffer(zlib.decompress(row["part"]), np.int64) if row else np.zeros(size, np.int64)


class Places:
    """The stretches of a text that spans take up, in order, so that looking one up is quick."""

    def __init__(self, spans: Iterable[tuple[int, int]]):
        self.starts: list[int] = []
        self.ends: list[int] = []
        for start, end in sorted(spans):
            if self.ends and start < self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], end)
            else:
                self.starts.append(start)
                self.ends.append(end)

    def overlap(self, start: int, end: int) -> bool:
        i = bisect.bisect_left(self.starts, end) - 1
        return i >= 0 and self.ends[i] > start

    def hold(self, start: int, end: int) -> bool:
        i = bisect.bisect_right(self.starts, start) - 1
        return i >= 0 and end <= self.ends[i]

    def add(self, start: int, end: int) -> None:
        """Take up a stretch that overlaps no other."""
        i = bisect.bisect_left(self.starts, start)
        self.starts.insert(i, start)
        self.ends.insert(i, end)


def tokenizer_dir(folder: str | None = None) -> str:
    """The folder of tokenizer files: ``folder``, or what the environment names."""
    return folder or os.environ["TOKENIZER_DIR"]


@functools.lru_cache(maxsize=4)
def rank_encoding(path: str):
    """A byte-level BPE encoding from a rank file."""
    import tiktoken

    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def token_ids(encoding, text: str) -> np.ndarray:
    """Token ids of a text by a rank file's encoding."""
    try:
        return encoding.encode_to_numpy(text, disallowed_special=())
    except ValueError:  # the split pattern can't pass very long white space in one go
        parts = LONG_BLANKS.split(text)
        return np.concatenate([encoding.encode_to_numpy(part, disallowed_special=()) for part in parts])


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values (the finaliser of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
