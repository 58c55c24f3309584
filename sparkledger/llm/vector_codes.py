"""Product quantisation of vectors: short codes for vectors, with nearest entries found through fixed pivots."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkledger.llm.common import join_groups, packed, sum_arrays
from sparkledger.session import materialize

#: Steps per unit of a vector's components.
SCALE = 1024

#: Fixed points per part position, to which every part's distance is stored.
PIVOTS = 8

#: Share of two distances that a bound leaves for rounding.
ROUNDING = 1e-6

#: Parts that are compared with a codebook at once.
PARTS_AT_ONCE = 4096


def whole(vectors: np.ndarray, width: int) -> np.ndarray:
    """Components in whole steps, at most so large that a squared distance fits 64 bits."""
    most = int(np.sqrt(2**62 / max(1, width)) / 2)
    return np.clip(np.floor(vectors.astype(np.float64) * SCALE), -most, most).astype(np.int64)


def to_parts(vectors: np.ndarray, parts: int) -> np.ndarray:
    """Cut vectors into equal parts, the last filled up with zeros: vector, part, component."""
    return np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % parts))).reshape(len(vectors), parts, -1)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distance of every row of ``a`` to every row of ``b``."""
    return np.sqrt(np.stack([((a - row) ** 2).sum(1) for row in b], 1).astype(np.float64))


def choose_pivots(entries: np.ndarray) -> np.ndarray:
    """Entries that lie far apart: each is the one with the greatest total distance to those before."""
    chosen, total = [0], np.zeros(len(entries))
    while len(chosen) < min(PIVOTS, len(entries)):
        total += distances(entries, entries[chosen[-1:]])[:, 0]
        total[chosen] = -1
        chosen.append(int(total.argmax()))
    return entries[chosen]


def nearest(parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each part, ties to the lower index, and its squared distance.

    By the triangle inequality, a part is at least as far from an entry as their distances to a pivot
    differ. Entries are compared exactly in the order of that bound, until it exceeds the best distance.
    """
    near = distances(entries, pivots)
    bound = np.zeros((len(parts), len(entries)))
    for p in range(len(pivots)):
        a, b = to_pivots[:, p : p + 1], near[:, p]
        np.maximum(bound, np.abs(a - b) - ROUNDING * (a + b), out=bound)
    order = bound.argsort(1)
    best = np.full(len(parts), np.iinfo(np.int64).max)
    index = np.full(len(parts), len(entries))
    open_rows = np.arange(len(parts))
    for k in range(len(entries)):
        entry = order[open_rows, k]
        still = bound[open_rows, entry] ** 2 <= best[open_rows]
        open_rows, entry = open_rows[still], entry[still]
        if not len(open_rows):
            break
        found = ((parts[open_rows] - entries[entry]) ** 2).sum(1)
        better = (found < best[open_rows]) | ((found == best[open_rows]) & (entry < index[open_rows]))
        best[open_rows[better]], index[open_rows[better]] = found[better], entry[better]
    return index, best


class Assignment:
    """Codes of stored vectors by one state of the codebooks, an array of part, entry and component."""

    def __init__(self, codebooks: np.ndarray, pivots: np.ndarray):
        self.codebooks, self.pivots = codebooks, pivots

    def read(self, batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
        """Rows with their parts, codes and squared distances, some thousand at a time."""
        positions, _, width = self.codebooks.shape
        for start in range(0, batch.num_rows, PARTS_AT_ONCE):
            rows = batch.slice(start, PARTS_AT_ONCE)
            parts = np.frombuffer(b"".join(rows.column("parts").to_pylist()), np.int64).reshape(-1, positions, width)
            far = np.frombuffer(b"".join(rows.column("to_pivots").to_pylist()), np.float32).reshape(len(parts), positions, -1)
            found = [nearest(parts[:, p], far[:, p], self.codebooks[p], self.pivots[p]) for p in range(positions)]
            yield rows, parts, np.stack([f[0] for f in found], 1), np.stack([f[1] for f in found], 1)

    def sums(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sum and number of the parts of each entry, as one row a task."""
        positions, entries, width = self.codebooks.shape
        total = np.zeros((positions, entries, width + 1), np.int64)
        for batch in batches:
            for _, parts, codes, _ in self.read(batch):
                for p in range(positions):
                    np.add.at(total[p, :, :width], codes[:, p], parts[:, p])
                    total[p, :, width] += np.bincount(codes[:, p], minlength=entries)
        yield pa.RecordBatch.from_pydict({"part": [packed(total)]})

    def codes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Code of each vector, two hex digits a part or more for large codebooks, and its total squared distance."""
        digits = max(2, len(f"{self.codebooks.shape[1] - 1:x}"))
        for batch in batches:
            for rows, _, codes, squares in self.read(batch):
                text = ["".join(f"{c:0{digits}x}" for c in row) for row in codes.tolist()]
                yield pa.RecordBatch.from_arrays([rows.column("vec_id"), rows.column("label"), pa.array(text), pa.array(squares.sum(1))], ["vec_id", "label", "code", "error"])


def encode_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> DataFrame:
    """Code each vector by the nearest codebook entries of its parts, from ``vec_id``, ``embedding`` and ``label``.

    The codebooks start as the parts of the vectors with the smallest ids and move to the mean of what is
    assigned to them, ``rounds`` times, in whole numbers throughout. Every part's distances to a few fixed
    pivots are computed once and stored; each round uses them to skip most comparisons.

    Returns ``vec_id``, ``code``, ``error`` (squared distance of all parts), ``label_error`` (its sum over all
    vectors of the label, NULL being one) and ``codebooks_sha256``. Left out are vectors that are NULL or
    empty, that hold a NULL or non-finite component, or whose length isn't that of the vector with the
    smallest id. Repeated rows count as often as they occur. Huge components count as the largest
    possible. Other columns are ignored.
    """
    spark = vectors.sparkSession
    sound = vectors.where("size(embedding) > 0").where(~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    sound = sound.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    ranked = sound.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").select("embedding")
    first = ranked.first()
    kinds = {f.name: f.dataType.simpleString() for f in sound.schema}
    if not first:
        return spark.createDataFrame([], f"vec_id {kinds['vec_id']}, code string, error bigint, label_error bigint, codebooks_sha256 string")
    length = len(first[0])
    width = -(-length // parts)
    start = np.array([r[0] for r in ranked.where(F.size("embedding") == length).limit(entries).collect()])
    codebooks = to_parts(whole(start, width), parts).transpose(1, 0, 2)
    pivots = np.stack([choose_pivots(book) for book in codebooks])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = to_parts(whole(batch.column("embedding").flatten().to_numpy(zero_copy_only=False).reshape(-1, length), width), parts)
            far = np.stack([distances(own[:, p], pivots[p]) for p in range(parts)], 1).astype(np.float32)
            columns = [pa.array([row.tobytes() for row in array], pa.binary()) for array in (own, far)]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), *columns], ["vec_id", "label", "parts", "to_pivots"])

    layout = f"vec_id {kinds['vec_id']}, label {kinds['label']}"
    stored = materialize(sound.where(F.size("embedding") == length).mapInArrow(measure, f"{layout}, parts binary, to_pivots binary"))
    for _ in range(rounds):
        total = sum_arrays(stored.mapInArrow(Assignment(codebooks, pivots).sums, "part binary"), 0)
        total = total.reshape(*codebooks.shape[:2], width + 1)
        sums, counts = total[..., :width], total[..., width:]
        codebooks = np.where(counts > 0, sums // np.maximum(counts, 1), codebooks)
    coded = materialize(stored.mapInArrow(Assignment(codebooks, pivots).codes, f"{layout}, code string, error bigint"))
    labels = materialize(coded.groupBy("label").agg(F.sum("error").alias("label_error"), F.count("*").alias("vectors")))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return join_groups(coded, labels, "label", "vectors").select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
