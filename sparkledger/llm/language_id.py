"""Language identification by string kernels: n-gram presence, Nyström landmarks, ridge regression."""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import numpy as np
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkledger.llm.common import map_columns

#: Character n-grams of these lengths, blended in one spectrum of this many hashed places.
LENGTHS = (1, 2, 3, 4)
PLACES = 1 << 15

#: Labelled texts per language to fit on, and the landmarks among them.
TEXTS_PER_LANGUAGE = 400
LANDMARKS_PER_LANGUAGE = 50

#: Labels that are learnt, the most frequent ones. It only matters if the labels aren't languages.
MOST_LANGUAGES = 10_000

RIDGE = 1e-2
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
BATCH = 64

#: Rows of presence bits that are unpacked at a time while fitting.
ROWS_AT_ONCE = 500


def presence(text: str, out: np.ndarray) -> None:
    """Mark the places of the n-grams that occur in a text, in lower case; how often doesn't matter."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    grams = np.zeros(len(codes) + 1, np.uint32)
    for length in range(1, max(LENGTHS) + 1):
        if len(codes) < length:
            return
        grams = (grams[:-1] + np.uint32(length)) * np.uint32(0x9E3779B1) ^ codes[length - 1 :] * np.uint32(0x85EBCA6B)
        if length in LENGTHS:
            out[(grams * np.uint32(0xC2B2AE35)) >> np.uint32(17)] = 1


def presence_matrix(texts: list[str]) -> np.ndarray:
    """One row of unit length per text, so that products of rows are normalised kernel values."""
    rows = np.zeros((len(texts), PLACES), np.float32)
    for row, text in zip(rows, texts, strict=True):
        presence(text, row)
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


def kernel_rows(bits: np.ndarray) -> np.ndarray:
    """Rows of unit length from rows of packed presence bits."""
    rows = np.unpackbits(bits, axis=1).astype(np.float32)
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


def kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Kernel values between rows of packed bits, of which only some are unpacked at a time."""
    out = np.empty((len(a), len(b)), np.float64)
    for j in range(0, len(b), ROWS_AT_ONCE):
        right = kernel_rows(b[j : j + ROWS_AT_ONCE]).T
        for i in range(0, len(a), ROWS_AT_ONCE):
            out[i : i + ROWS_AT_ONCE, j : j + ROWS_AT_ONCE] = kernel_rows(a[i : i + ROWS_AT_ONCE]) @ right
    return out


class LanguageModel(NamedTuple):
    """One weight per n-gram place and language, folded from the landmarks' weights."""

    languages: list[str]
    weights: np.ndarray

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Best language and a score from 0 to 1 for each text."""
        if not texts:
            return [], np.zeros(0)
        margins = presence_matrix(texts) @ self.weights
        best = margins.argmax(axis=1)
        return [self.languages[i] for i in best], np.clip((margins.max(axis=1) + 1) / 2, 0, 1)


def packed_presence(texts: list[str]) -> np.ndarray:
    """One row of presence bits per text."""
    rows = np.zeros((len(texts), PLACES), np.uint8)
    for row, text in zip(rows, texts, strict=True):
        presence(text, row)
    return np.packbits(rows, axis=1)


def fit(bits: np.ndarray, langs: list[str]) -> LanguageModel:
    """One-versus-rest kernel ridge regression in the space that the landmarks span.

    ``bits`` has a row of :func:`packed_presence` per text. The first texts of each language are landmarks.
    With C the kernel between texts and landmarks and W the kernel among landmarks, the Nyström features
    are C W^(-1/2). As the kernel is a product of presence rows, the fitted weights fold back into one
    weight per n-gram.
    """
    languages = sorted(set(langs))
    places = {lang: [i for i, x in enumerate(langs) if x == lang][:LANDMARKS_PER_LANGUAGE] for lang in languages}
    landmarks = bits[[i for lang in languages for i in places[lang]]]
    values, vectors = np.linalg.eigh(kernel(landmarks, landmarks))
    real = values > 1e-6 * values.max()
    root = vectors[:, real] / np.sqrt(values[real])
    features = kernel(bits, landmarks) @ root
    targets = np.where(np.array(langs)[:, None] == np.array(languages), 1.0, -1.0)
    counts = Counter(langs)
    share = np.array([counts[lang] for lang in langs], float)[:, None]  # each language weighs the same
    gram = features.T @ (features / share) + RIDGE / len(landmarks) * np.eye(features.shape[1])
    of_landmark = root @ np.linalg.solve(gram, features.T @ (targets / share))
    weights = np.zeros((PLACES, len(languages)))
    for i in range(0, len(landmarks), ROWS_AT_ONCE):
        weights += kernel_rows(landmarks[i : i + ROWS_AT_ONCE]).T @ of_landmark[i : i + ROWS_AT_ONCE]
    return LanguageModel(languages, weights.astype(np.float32))


def train(docs: DataFrame, labelled: Column) -> LanguageModel | None:
    """Fit on at most ``TEXTS_PER_LANGUAGE`` texts of each language among the rows where ``labelled`` holds.

    Takes the distinct texts of each language with the smallest hashes. Tasks read them whole and send only
    which n-grams they hold, 4 kB a text. None if no row has a language and text.
    """
    known = docs.where(labelled & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = known.groupBy("lang").agg(F.count("*").alias("rows"), F.approx_count_distinct("text").alias("texts"))
    common = sizes.orderBy(F.desc("rows"), "lang").limit(MOST_LANGUAGES).select("lang", "texts")
    # Only hashes small enough to be among the first are ranked, so a common language fits in one task.
    small = F.col("place") / 2.0**64 + 0.5 <= 4.0 * TEXTS_PER_LANGUAGE / F.col("texts")
    chosen = known.select("lang", "text", F.xxhash64("text").alias("place")).join(F.broadcast(common), "lang").where(small)

    def start():
        return lambda langs, texts, places: {"lang": langs, "place": places, "bits": [row.tobytes() for row in packed_presence(texts)]}

    ranked = F.row_number().over(Window.partitionBy("lang").orderBy("place"))
    sample = (
        map_columns(chosen.select("lang", "text", "place"), "lang string, place bigint, bits binary", start)
        .dropDuplicates(["lang", "place"])
        .withColumn("rank", ranked)
        .where(F.col("rank") <= TEXTS_PER_LANGUAGE)
        .orderBy("lang", "rank")
        .collect()
    )
    return fit(np.stack([np.frombuffer(r["bits"], np.uint8) for r in sample]), [r["lang"] for r in sample]) if sample else None


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Predict the language of every whole text.

    Returns doc_id, lang_pred and score, from 0 to 1. Texts that are NULL or have no letter, and all
    texts without a model, get ``und`` and 0. Repeated rows are each answered; an empty table gives no
    rows; only the text decides, and other columns are ignored.
    """

    def start():
        def work(ids: list, texts: list) -> dict:
            langs, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
            with_letters = [i for i, t in enumerate(texts) if t and LETTER.search(t)] if model else []
            for at in range(0, len(with_letters), BATCH):
                rows = with_letters[at : at + BATCH]
                found, scores[rows] = model.predict([texts[i] for i in rows])
                for i, lang in zip(rows, found, strict=True):
                    langs[i] = lang
            return {"doc_id": ids, "lang_pred": langs, "score": scores}

        return work

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_columns(docs.select("doc_id", "text"), f"doc_id {id_type}, lang_pred string, score double", start)
