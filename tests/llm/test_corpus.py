"""Quality, language, shards, packing, joins and leaks against brute force, round trips and held-out rows."""

from __future__ import annotations

import itertools
import os
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkledger.llm import decontamination, fertility, jaccard_join, language_id, queries, sharding
from sparkledger.llm.common import packed, rank_encoding, sum_arrays, token_ids
from sparkledger.llm.components import connected_components
from sparkledger.session import read_table


@pytest.fixture(scope="module")
def texts(small, spark):
    return {r["doc_id"]: r["text"] for r in read_table(spark, small, "documents").collect()}


def simple_counts(text: str) -> tuple:
    words = text.encode().split()
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:], strict=False)) if windows[w] > 1 for k in range(3)}
    lines = text.split("\n")
    repeated = sum(bool(line.encode().split()) and line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text), repeated, len(covered)


def test_word_counts(texts):
    for text in [*texts.values(), "", "a b a b a b", "x\n\nx\n \n \nx", "é è x"]:
        assert tuple(fertility.count_words(text)) == simple_counts(text)


def test_fertility_rejects_more_bad_than_good_texts(spark, medium):
    judged = queries.run_tokenizer_fertility(spark, medium).join(read_table(spark, medium, "labels"), "doc_id")
    kept = {r["quality"]: r["kept"] for r in judged.where("not base_failed").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[1] > 0.97 and kept[0] < 0.8


def test_fertility_does_not_depend_on_the_language_label(spark, medium):
    docs, labels = read_table(spark, medium, "documents"), read_table(spark, medium, "labels")
    bands = fertility.fit_bands(docs, labels)
    found = [
        fertility.judge_quality(docs.withColumn("lang", F.lit(lang)), bands).select("doc_id", *fertility.Fertility._fields)
        for lang in (next(iter(bands)), "unknown")
    ]
    assert sorted(found[0].collect()) == sorted(found[1].collect())


def test_bands_are_fitted_on_all_labelled_texts(spark):
    docs = spark.range(9000).selectExpr(
        "id as doc_id", "if(id % 180 = 0, 'rare', 'common') as lang", "array_join(transform(sequence(1, 60), i -> concat('w', i + if(id % 180 = 0, 0, id))), ' ') as text"
    )
    bands = fertility.fit_bands(docs, docs.selectExpr("doc_id", "1 as quality"))
    assert set(bands) == {"common", "rare"}  # all fifty texts of the rare one are needed for its band
    assert fertility.judge_quality(docs.where("lang = 'rare'"), bands).where("kept").count() == 50  # equal texts lie at both ends of their band


def test_fertility_equals_cutting_whole_texts(texts):
    paths = fertility.paths_of(fertility.VOCABULARIES, None)
    for text in [*texts.values(), "x", "it's  a\n\n b ", "東京都は日本の首都です。" * 20, "a" + " " * 25_000 + "b"]:
        for path, found in zip(paths, fertility.piece_tokens(tuple(paths)).measure(text), strict=True):
            encoding = rank_encoding(path)
            ids = token_ids(encoding, text).tolist()
            counts = np.array(list(Counter(ids).values()))
            whole = {i for i in set(ids) if "\ufffd" not in encoding.decode([i])}
            entropy = -(counts / len(ids) * np.log2(counts / len(ids))).sum() / np.log2(len(ids)) if len(ids) > 1 else 1.0
            assert found == pytest.approx((len(text) / len(ids), sum(i not in whole for i in ids) / len(ids), entropy))


def test_language_of_held_out_texts(spark, medium):
    found = queries.run_language_id(spark, medium).where("held_out").join(read_table(spark, medium, "documents"), "doc_id")
    assert found.select(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.98


def test_many_languages_and_the_regression():
    """Sixty made-up languages, each with letters of its own, and weights that equal solving with all rows at once."""
    rng = random.Random(8)
    texts, langs = [], []
    for lang in range(60):
        letters = rng.sample("abcdefghijklmnopqrstuvwxyz", 6)
        for _ in range(12):
            texts.append(" ".join("".join(rng.choices(letters, k=5)) for _ in range(40)))
            langs.append(f"l{lang:02d}")
    model = language_id.fit(language_id.packed_presence(texts), langs)
    assert model.predict(texts)[0] == langs
    rows = language_id.presence_matrix(texts).astype(np.float64)  # every text is a landmark
    targets = np.where(np.array(langs)[:, None] == np.array(model.languages), 1.0, -1.0)
    plain = np.linalg.solve(rows @ rows.T + language_id.RIDGE / len(texts) * 12 * np.eye(len(texts)), targets)
    assert np.allclose(rows @ model.weights, rows @ rows.T @ plain, atol=1e-3)


def test_digits_and_fractions_are_no_letters(spark):
    docs = spark.createDataFrame([(0, "½ ² 12"), (1, "the cat"), (2, None)], "doc_id bigint, text string")
    model = language_id.fit(language_id.packed_presence(["the cat sat", "le chat noir"]), ["en", "fr"])
    assert {r["doc_id"]: r["lang_pred"] for r in language_id.identify(docs, model).collect()} == {0: "und", 1: "en", 2: "und"}


def test_string_kernel_equals_shared_ngrams():
    a, b = "the cat", "a cat"
    spectrum = lambda t: {t[i : i + n] for n in language_id.LENGTHS for i in range(len(t) - n + 1)}
    rows = language_id.presence_matrix([a, b])
    expected = len(spectrum(a) & spectrum(b)) / np.sqrt(len(spectrum(a)) * len(spectrum(b)))
    assert rows[0] @ rows[1] == pytest.approx(expected, abs=0.02)


def test_one_more_shard_takes_rows_only_into_itself(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    rows = sharding.assign_shards(docs, 40).collect()
    assert all(r["grown_shard"] in (r["shard"], 40) for r in rows)
    moved = sum(r["grown_shard"] == 40 for r in rows)
    assert 0.7 < moved * 41 / len(rows) < 1.3
    slots = Counter((r["shard"], r["slot"]) for r in rows)
    sizes = Counter(r["shard"] for r in rows)
    assert set(slots) == {(shard, slot) for shard, n in sizes.items() for slot in range(n)} and len(sizes) == 40


def test_near_copies_with_repeated_ids(spark):
    a, b = "one two three four five six seven eight", "an altogether different text of some more words than that"
    docs = spark.createDataFrame([(0, a), (1, a), (1, b), (1, b), (None, a), (2, None)], "doc_id bigint, text string")
    kept = sorted(map(tuple, jaccard_join.drop_near_copies(docs).collect()), key=str)
    assert kept == sorted([(0, a), (1, b), (None, a), (2, None)], key=str)


def similar_groups(texts: dict, size: int, percent: int) -> dict:
    """Groups by comparing every pair."""

    def shingles(text: str) -> set:
        words = (text or "").encode().lower().split()
        return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()

    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    for a, b in itertools.combinations(sorted(texts), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return group


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80)])
def test_join_equals_comparing_every_pair(spark, size, percent):
    rng = random.Random(size)
    words = [f"w{i}" for i in range(400)]
    hot = rng.choices(words, k=60)
    texts = {}
    for _ in range(12):  # chains of copies, each a little further from the first, so some link only through others
        text = rng.choices(words, k=rng.randint(3, 120)) + (hot if rng.random() < 0.5 else [])
        for _ in range(20):
            texts[len(texts)] = " ".join(text)
            for _ in range(rng.randint(0, 2)):
                text = list(text)
                text[rng.randrange(len(text))] = rng.choice(words)
    texts |= {1000: "One two", 1001: "one TWO", 1002: "two one", 1003: "", 1004: None}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").repartition(5)
    got = {r["doc_id"]: r["component_id"] for r in jaccard_join.link_documents(docs, size, percent).collect()}
    assert got == similar_groups(texts, size, percent)


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 160)] + [(300, 299), (299, 300), (5, 5)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {**{i: 0 for i in range(61)}, **{i: 100 for i in range(100, 160)}, 299: 299, 300: 299}


def test_leaks_word_for_word_and_paraphrased(spark):
    # Made-up words; a fifth of a paraphrased item's words are others.
    rng = random.Random(9)
    words = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in ("la", "ren", "mo", "tis", "", "ka")]
    rare = [w + x for w in words for x in ("zan", "pul", "dor")]
    prose = lambda n: [rng.choice(words if rng.random() < 0.5 else rare) for _ in range(n)]
    items = {i: prose(rng.randint(20, 45)) for i in range(20)}
    docs, leaks = [(1000 + i, " ".join(prose(300))) for i in range(100)], set()
    for i, item in items.items():
        other = [rng.choice(rare) if rng.random() < 0.2 else w for w in item]
        docs += [(i, " ".join(prose(50) + item + prose(70))), (100 + i, " ".join(prose(33) + other + prose(10)))]
        leaks |= {(i, i), (100 + i, i)}
    benchmark = spark.createDataFrame([(i, " ".join(x).capitalize() + ".") for i, x in items.items()], "item_id bigint, text string")
    got = {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(spark.createDataFrame(docs, "doc_id bigint, text string"), benchmark).collect()}
    assert got <= leaks and {(i, i) for i in items} <= got and len(got) >= 0.9 * len(leaks)


def test_paraphrase_needs_the_answer_and_a_copy_does_not(spark):
    text = "which river flows through the old town of the northern valley before it reaches the sea"
    benchmark = spark.createDataFrame([(1, text, "Vardal")], "item_id bigint, text string, answer string")
    docs = spark.createDataFrame([(1, f"{text} it is the Vardal of course"), (2, f"{text} nobody knows")], "doc_id bigint, text string")
    assert sorted(r["doc_id"] for r in decontamination.find_leaks(docs, benchmark).collect()) == [1, 2]
    [item] = decontamination.passages_of(1, text, "Vardal")
    other = text.replace("old", "small").replace("reaches", "meets")
    confirm = lambda found: decontamination.confirm(item, frozenset(item.answer), decontamination.words_of(found))
    assert confirm(f"{other} nobody knows") is None and confirm(f"{other} it is the Vardal") > 0.8


def test_short_items_are_found_word_for_word(spark):
    # Made-up questions; the texts around them are random words.
    rng = random.Random(3)
    words = [a + b for a in ("ba", "de", "gi", "ko", "lu", "ma") for b in ("ren", "tis", "mol", "zan", "pul", "dor")]
    prose = lambda: " ".join(rng.choices(words, k=80))
    items = ["Who wrote Hamlet?", "What is the capital of France?", "Hamlet", "How many moons does the planet Mars have today?"]
    docs = [(i, f"{prose()} {item} {prose()}") for i, item in enumerate(items)] + [(4, "Hamlet."), (5, "who wrote the play Hamlet")]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    got = {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(spark.createDataFrame(docs, "doc_id bigint, text string"), benchmark).collect()}
    assert got == {(0, 0), (1, 1), (3, 3), (4, 2)}


@pytest.mark.parametrize("size", [8, 10, 16])
def test_short_paraphrases_are_found_among_the_items_words(spark, size):
    # Made-up words; all of them occur in items, so the words around a paraphrase count too.
    rng = random.Random(9)
    words = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in ("la", "ren", "mo", "tis")]
    prose = lambda n: rng.choices(words, k=n)
    items = {i: prose(size) for i in range(100)}
    docs = [(1000 + i, " ".join(prose(300))) for i in range(100)]
    docs += [(i, " ".join(prose(rng.randint(40, 60)) + item[:5] + ["other"] + item[6:] + prose(70))) for i, item in items.items()]
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in items.items()], "item_id bigint, text string")
    got = {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(spark.createDataFrame(docs, "doc_id bigint, text string"), benchmark).collect()}
    assert got <= {(i, i) for i in items} and len(got) >= 0.9 * len(items)


def test_sketch_energy_does_not_depend_on_the_tasks(spark):
    """The same passages in one task or in many cancel alike."""
    texts = spark.createDataFrame([(i, " ".join(f"w{j}" for j in range(32))) for i in range(640)], "doc_id bigint, text string")
    terms = decontamination.Terms(np.unique(decontamination.words_of(texts.first()["text"])))
    energy = []
    for tasks in (1, 16):
        sketch, holding, passages = decontamination.sketch_passages(decontamination.store_words(texts).repartition(tasks), terms)
        assert passages == 640 and (holding == 640).all()
        energy.append((sketch**2).sum() / passages / 32)
    assert all(0.5 < e < 2 for e in energy)


def test_leak_search_starts_no_workers_for_local_rows(spark):
    docs = spark.createDataFrame([(1, "a text")], "doc_id bigint, text string")
    none = spark.range(0).selectExpr("id AS item_id", "'' AS text")
    jobs = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("leaks", "")
    try:
        assert decontamination.find_leaks(docs, none).count() == 0
        stages = [jobs.getStageInfo(s) for j in jobs.getJobIdsForGroup("leaks") for s in jobs.getJobInfo(j).stageIds]
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert sum(s.numTasks for s in stages if s) <= 3


def test_arrays_are_packed_without_copies_and_summed(spark):
    counts = np.zeros(1 << 20, np.int64)
    counts[7] = 3
    tracemalloc.start()
    part = packed(counts)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < counts.nbytes / 4
    rows = spark.createDataFrame([(bytearray(part),), (bytearray(packed(counts + 0.5)),), (bytearray(part),)], "part binary")
    assert sum_arrays(rows, 0).tolist() == (3 * counts).tolist()


def test_longest_common_subsequence():
    def simple(a: list, b: list) -> int:
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, j in itertools.product(range(len(a)), range(len(b))):
            table[i + 1][j + 1] = table[i][j] + 1 if a[i] == b[j] else max(table[i][j + 1], table[i + 1][j])
        return table[-1][-1]

    rng = random.Random(4)
    for _ in range(300):
        a, b = (rng.choices([b"a", b"b", b"c", b"d"], k=rng.randint(0, 20)) for _ in range(2))
        assert decontamination.common_words(a, b) == simple(a, b)


def test_pipeline_stages(spark, small, texts):
    import corpus_pipeline

    packed = corpus_pipeline.run(spark, small)
    assert 0.5 * len(texts) < packed.select("doc_id").distinct().count() < len(texts)
