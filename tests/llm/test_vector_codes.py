"""Vector codes against comparing every part with every entry."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from sparkledger.llm import vector_codes
from sparkledger.session import read_table

LAYOUT = "vec_id bigint, embedding array<float>, label int"


def plain(rows: list[tuple], parts: int = 4, entries: int = 256, rounds: int = 4) -> list[tuple]:
    """The same codes by comparing all, for vectors of one length that the parts divide."""
    sound = sorted((r for r in rows if r[1] and all(x is not None and np.isfinite(x) for x in r[1])), key=lambda r: r[0])
    vectors = np.floor(1024 * np.array([r[1] for r in sound], np.float64)).astype(np.int64).reshape(len(sound), parts, -1)
    books = vectors[:entries].transpose(1, 0, 2).copy()
    for step in range(rounds + 1):
        squares = [((vectors[:, p, None] - books[p][None]) ** 2).sum(2) for p in range(parts)]
        codes = np.stack([s.argmin(1) for s in squares], 1)
        for p in range(parts) if step < rounds else []:
            for k in set(codes[:, p].tolist()):
                members = vectors[codes[:, p] == k, p]
                books[p, k] = members.sum(0) // len(members)
    errors = np.sum([s.min(1) for s in squares], 0)
    digest = hashlib.sha256(",".join(str(x) for x in books.ravel()).encode()).hexdigest()
    of_label: dict = {}
    for r, error in zip(sound, errors, strict=True):
        of_label[r[2]] = of_label.get(r[2], 0) + int(error)
    return sorted((r[0], "".join(f"{c:02x}" for c in code), int(e), of_label[r[2]], digest) for r, code, e in zip(sound, codes, errors, strict=True))


def test_whole_table(spark, medium):
    vectors = read_table(spark, medium, "embeddings").select("vec_id", "embedding", "label")
    assert sorted(map(tuple, vector_codes.encode_vectors(vectors).collect())) == plain([tuple(r) for r in vectors.collect()])


@pytest.mark.parametrize("entries", [1, 3, 16])
def test_ties_repeats_and_unsound_vectors(spark, entries):
    """Few different whole numbers give many ties; some vectors are NULL or hold what isn't a number."""
    r = random.Random(entries)
    rows = [(i, [r.choice([-0.002, 0.0, 0.001, 0.5]) for _ in range(8)], r.choice([None, 1, 2])) for i in range(200)]
    rows += [(500, None, 1), (501, [], 1), (502, [0.1] * 7 + [None], 1), (503, [0.1] * 7 + [float("nan")], None), (504, [float("inf")] * 8, 2), rows[7]]
    df = spark.createDataFrame(rows, LAYOUT).selectExpr("*", "1 as parts", "'x' as code").repartition(3)
    assert sorted(map(tuple, vector_codes.encode_vectors(df, entries=entries).collect())) == plain(rows, entries=entries)


def test_odd_lengths_and_huge_components(spark):
    rows = [(1, [0.5] * 6, 1), (2, [1e30] * 6, 1), (3, [0.5] * 5, 1), (None, [0.25] * 6, 1)]
    found = {r["vec_id"]: r["error"] for r in vector_codes.encode_vectors(spark.createDataFrame(rows, LAYOUT), entries=2).collect()}
    assert found.keys() == {1, 2, None} and found[2] == 0


def test_no_sound_vector(spark):
    df = spark.createDataFrame([(1, None, 1)], LAYOUT)
    assert vector_codes.encode_vectors(df).collect() == [] and vector_codes.encode_vectors(df.limit(0)).collect() == []


def test_bounds_spare_comparisons():
    """Parts near an entry are compared with few others."""
    r = np.random.default_rng(1)
    entries = r.integers(-1000, 1000, (256, 4))
    parts = entries[r.integers(0, 256, 500)] + r.integers(-5, 6, (500, 4))
    pivots = vector_codes.choose_pivots(entries)
    compared = []

    class Counted(np.ndarray):
        def __getitem__(self, key):
            if isinstance(key, np.ndarray):
                compared.append(len(key))
            return super().__getitem__(key)

    index, best = vector_codes.nearest(parts, vector_codes.distances(parts, pivots), entries.view(Counted), pivots)
    squares = ((parts[:, None] - entries[None]) ** 2).sum(2)
    assert (index == squares.argmin(1)).all() and (best == squares.min(1)).all()
    assert sum(compared) < 500 * 256 / 20
