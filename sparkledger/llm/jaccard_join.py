"""Exact similarity join of documents on word n-grams, with groups of linked documents."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkledger.llm.common import join_ids, map_columns, mix, packed, pieces, sum_arrays
from sparkledger.llm.components import connected_components
from sparkledger.session import materialize

#: Places of the sketch that counts how common n-grams are.
LOAD_BITS = 22


def shingle_set(text: str, size: int) -> np.ndarray:
    """Sorted hashes of a text's distinct ``size``-word shingles; a shorter text is one shingle.

    A-Z count as a-z and words are runs of characters other than ASCII white space.
    """
    words = text.encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    length = min(size, len(words))
    grams = np.full(len(words) - length + 1, length, np.uint64)
    for i in range(length):
        grams = mix(grams + codes[i : i + len(grams)])
    return np.unique(grams)


def prefix_length(n: int, percent: int) -> int:
    """Shingles of a set of ``n`` among which every similar set has at least one, in any common order."""
    return n - -(-percent * n // 100) + 1


def describe_sets(docs: DataFrame, size: int) -> DataFrame:
    """Per document the number of shingles and an id of the set; per task how common shingles are.

    The last row of a task has ``load`` only: compressed counts of all its shingles in 2^LOAD_BITS
    hashed places. Any order that all documents share gives a right join; this one puts rare shingles
    first, so passages found in many documents bring few documents together.
    """
    result = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n bigint, set_id bigint, load binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        load, ids = np.zeros(1 << LOAD_BITS, np.int64), None
        for batch in batches:
            for piece in pieces(batch):
                sets = [shingle_set(t or "", size) for t in piece.column(1).to_pylist()]
                np.add.at(load, (np.concatenate(sets) >> np.uint64(64 - LOAD_BITS)).astype(np.int64), 1)
                ids = piece.column(0)
                names = np.array([xxhash.xxh3_64_intdigest(s.tobytes()) for s in sets], np.uint64).view(np.int64)
                nothing = pa.nulls(len(sets), pa.binary())
                yield pa.record_batch([ids, pa.array([len(s) for s in sets], pa.int64()), pa.array(names), nothing], ["doc_id", "n", "set_id", "load"])
        if ids is not None:
            nothing = pa.nulls(1, pa.int64())
            yield pa.record_batch([pa.nulls(1, ids.type), nothing, nothing, pa.array([packed(load)], pa.binary())], ["doc_id", "n", "set_id", "load"])

    return docs.select("doc_id", "text").mapInArrow(run, result)


def common_order(described: DataFrame) -> np.ndarray:
    """How common the shingles of each hashed place are, over all documents."""
    total = sum_arrays(described.where("load is not null").select("load"), 1 << LOAD_BITS)
    return np.minimum(total, 65535).astype(np.uint16)


def list_prefixes(docs: DataFrame, size: int, percent: int, load: np.ndarray) -> DataFrame:
    """Entries of the inverted index: each document's rarest shingles with their position in its order."""
    shared = docs.sparkSession.sparkContext.broadcast(load)

    def start():
        rarity = shared.value

        def work(texts: list) -> dict:
            tokens, names, sizes, positions = [np.zeros(0, np.int64)], [], [], []
            for text in texts:
                grams = shingle_set(text or "", size)
                if len(grams):
                    count = prefix_length(len(grams), percent)
                    order = np.argsort(rarity[grams >> np.uint64(64 - LOAD_BITS)], kind="stable")[:count]
                    tokens.append(grams[order].view(np.int64))
                    names.append(np.uint64(xxhash.xxh3_64_intdigest(grams.tobytes())).astype(np.int64))
                    sizes.append(len(grams))
                    positions.append(np.arange(count))
            counts = [len(p) for p in positions]
            return {
                "token": np.concatenate(tokens), "set_id": np.repeat(np.array(names, np.int64), counts),
                "n": np.repeat(np.array(sizes, np.int64), counts), "position": np.concatenate([np.zeros(0, np.int64), *positions]),
            }

        return work

    return map_columns(docs.select("text"), "token bigint, set_id bigint, n int, position int", start)


def least_overlap(a: Column, b: Column, percent: int) -> Column:
    """Common shingles that sets of these sizes need."""
    return F.ceil(percent * (a + b) / F.lit(100.0 + percent) - 1e-9)


def may_be_similar(n_a: Column, position_a: Column, n_b: Column, position_b: Column, percent: int) -> Column:
    """Whether two sets can be similar whose first common shingle lies at these positions."""
    enough = least_overlap(n_a, n_b, percent)
    return (F.least(n_a, n_b) >= enough) & (F.least(n_a - position_a, n_b - position_b) >= enough)


def in_order(a: str, n_a: str, b: str, n_b: str, rows: DataFrame) -> DataFrame:
    """Distinct pairs of sets with their sizes, the smaller id first."""
    first, second = F.struct(F.col(a).alias("id"), F.col(n_a).alias("n")), F.struct(F.col(b).alias("id"), F.col(n_b).alias("n"))
    both = rows.select(F.least(first, second).alias("x"), F.greatest(first, second).alias("y"))
    return both.select(F.col("x.id").alias("a"), F.col("y.id").alias("b"), F.col("x.n").alias("n_a"), F.col("y.n").alias("n_b")).distinct()


def verify(pairs: DataFrame, docs: DataFrame, members: DataFrame, size: int) -> DataFrame:
    """Count the common shingles of pairs ``a``, ``b`` of sets, reading only the documents they need."""
    needed = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    first = members.join(needed, "set_id", "left_semi").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))

    def start():
        def work(texts: list) -> dict:
            sets = [shingle_set(t or "", size) for t in texts]
            names = np.array([xxhash.xxh3_64_intdigest(s.tobytes()) for s in sets], np.uint64).view(np.int64)
            return {"set_id": names, "grams": [s.view(np.int64) for s in sets]}

        return work

    sets = map_columns(join_ids(docs.select("doc_id", "text"), first, "left_semi").select("text"), "set_id bigint, grams array<bigint>", start)
    with_a = pairs.join(sets.select(F.col("set_id").alias("a"), F.col("grams").alias("grams_a")), "a")
    with_both = with_a.join(sets.select(F.col("set_id").alias("b"), F.col("grams").alias("grams_b")), "b")
    return with_both.select("a", "b", "n_a", "n_b", F.size(F.array_intersect("grams_a", "grams_b")).alias("common")).distinct()


def link_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents that are linked by similar sets of ``size``-word shingles.

    Two documents link when they share at least ``percent`` of the shingles that either has. Returns
    doc_id, n_shingles and component_id, the smallest doc_id reachable by links. A text that is NULL or
    has no word has no shingles and links with nothing; rows without a doc_id get no group; rows that
    repeat an id count as one document; an empty table gives no rows; other columns are ignored.

    Equal sets are joined by their id alone. The others meet in an inverted index over each set's rarest
    shingles, whose lists are cut into blocks of similar sizes. Two kinds of work are skipped. First, every
    set of a block is compared with one pivot only. Second, what is known about the pivot answers for the
    others: sets already linked need no comparison, and sets whose similarity to the pivot differs too
    much can't be similar. Only the pairs left over are compared, so no link between different groups
    is missed.
    """
    described = materialize(describe_sets(docs, size))
    members = described.where("n is not null and doc_id is not null")
    # A little wider than the similarity, so that similar sizes are in the same block or the next.
    width = -math.log(percent / 100 - 0.001)
    block = F.floor(F.log("n") / width).cast("int")
    entries = list_prefixes(docs.where("doc_id is not null"), size, percent, common_order(described))
    of_token, of_block = Window.partitionBy("token"), Window.partitionBy("token", "block")
    # Most shingles are in one set only; they go before anything else is done. The pivot of a block is the
    # set where the shingle comes earliest: a changed copy has rare shingles of its own before it.
    index = (
        entries.repartition("token")
        .withColumns({"least": F.min("set_id").over(of_token), "most": F.max("set_id").over(of_token)})
        .where("least <> most")
        .select("token", block.alias("block"), "set_id", "n", "position")
        .distinct()
        .withColumn("pivot", F.min(F.struct("position", "set_id", "n")).over(of_block))
        .select("token", "block", "set_id", "n", "position", *(F.col(f"pivot.{c}").alias(f"pivot_{c}") for c in ("set_id", "n", "position")))
    )
    index = materialize(index)
    can_link = may_be_similar(*(F.col(c) for c in ("pivot_n", "pivot_position", "n", "position")), percent)
    pairs = index.where("set_id <> pivot_set_id").where(can_link)
    pairs = pairs.select(F.col("pivot_set_id").alias("a"), F.col("set_id").alias("b"), F.col("pivot_n").alias("n_a"), F.col("n").alias("n_b")).distinct()
    similar = F.col("common") >= least_overlap(F.col("n_a"), F.col("n_b"), percent)
    known = materialize(verify(materialize(pairs), docs, members, size))
    groups = connected_components(known.where(similar).select("a", "b"))

    # What each set is known to be: its group, and its likeness to the pivots it was compared with.
    likeness = F.col("common") / (F.col("n_a") + F.col("n_b") - F.col("common"))
    answers = known.groupBy(F.col("b").alias("set_id")).agg(F.map_from_entries(F.collect_list(F.struct("a", likeness))).alias("likeness"))
    answers = answers.join(groups.withColumnRenamed("node", "set_id"), "set_id", "full")
    rows = index.join(answers, "set_id", "left").select(
        "token", "block", "set_id", "n", "position", "pivot_set_id", F.coalesce("component", "set_id").alias("component"),
        F.when(F.col("set_id") == F.col("pivot_set_id"), 1.0).otherwise(F.try_element_at("likeness", "pivot_set_id")).alias("likeness"),
    )
    # The largest group of each list needs no comparison within itself: only the other rows look for partners.
    group_size = F.count("*").over(Window.partitionBy("token", "component"))
    main = F.max(F.struct("group_size", "component")).over(of_token)
    rows = rows.repartition("token").withColumn("group_size", group_size).withColumns({"main": main, "entries": F.count("*").over(of_token)})
    rows = rows.where("main.group_size < entries").withColumn("main", F.col("main.component"))
    x, y = rows.where("component <> main").alias("x"), rows.alias("y")
    too_far = (F.col("x.pivot_set_id") == F.col("y.pivot_set_id")) & (F.abs(F.col("x.likeness") - F.col("y.likeness")) > 1 - percent / 100 + 1e-9)
    left_over = (
        x.join(y, F.col("x.token") == F.col("y.token"))
        .where("abs(x.block - y.block) <= 1 and x.component <> y.component and (y.component = y.main or x.set_id < y.set_id)")
        .where(may_be_similar(*(F.col(c) for c in ("x.n", "x.position", "y.n", "y.position")), percent))
        .where(~F.coalesce(too_far, F.lit(False)))
    )
    left_over = in_order("x.set_id", "x.n", "y.set_id", "y.n", left_over)
    left_over = left_over.join(in_order("a", "n_a", "b", "n_b", known), ["a", "b"], "left_anti")
    more = verify(materialize(left_over), docs, members, size).where(similar).select("a", "b")
    groups = connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))

    firsts = members.where("n > 0").groupBy("set_id").agg(F.min("doc_id").alias("first"))
    of_group = firsts.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").select("set_id", "first", F.coalesce("component", "set_id").alias("component"))
    smallest = of_group.groupBy("component").agg(F.min("first").alias("component_id"))
    answers = of_group.join(smallest, "component").select("set_id", "component_id")
    everyone = described.where("n is not null")
    return everyone.join(answers, "set_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )


def drop_near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near copies, the one with the smallest doc_id, with all columns.

    Documents without words or without an id stay. Rows that repeat an id with another text are other
    documents; of rows that repeat both, one stays.
    """
    tagged = docs.withColumns({"doc_id": F.struct("doc_id", F.xxhash64("text").alias("text")), "_doc_id": F.col("doc_id")})
    linked = materialize(link_documents(tagged.where("_doc_id is not null"), size, percent))
    others = linked.where("doc_id <> component_id").select("doc_id")
    repeated = linked.groupBy("doc_id").count().where("count > 1").select("doc_id").join(others, "doc_id", "left_anti")
    if repeated.isEmpty():
        kept = join_ids(tagged, others, "left_anti")
    else:
        single = join_ids(tagged, repeated, "left_semi").dropDuplicates(["doc_id"])
        kept = join_ids(tagged, others.unionByName(repeated), "left_anti").unionByName(single)
    return kept.withColumn("doc_id", F.col("_doc_id")).select(docs.columns)
