"""Keyword and phrase search over documents through a stored inverted index, ranked by BM25."""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sparkledger.session import read_table, scratch_path

#: A word is an unbroken run of letters and decimal digits, in lower case.
WORD = regex.compile(r"[\p{L}\p{Nd}]+")

#: Folders of the index. A search reads only the folders of its words.
BUCKETS = 16

#: How soon further occurrences of a word stop counting, and how much long documents are held back.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


#: Rows that a task passes back to Spark at once.
ROWS_AT_ONCE = 10_000


def words_of(text: str) -> list[str]:
    return [word.lower() for word in WORD.findall(text)]


def bucket_of(word: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(buckets)).cast("int")


def postings(docs: DataFrame) -> DataFrame:
    """One row per document and word: its positions, and the document's number of words."""
    schema = StructType.fromDDL(f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, word string, positions array<int>, length int")
    fields = to_arrow_schema(schema)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for doc_id, text in zip(*batch.columns, strict=True):
                words, places = words_of(text.as_py() or ""), {}
                for i, word in enumerate(words):
                    places.setdefault(word, []).append(i)
                yield from ((doc_id.as_py(), word, positions, len(words)) for word, positions in places.items())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in itertools.batched(rows(batches), ROWS_AT_ONCE):
            yield pa.RecordBatch.from_pydict(dict(zip(fields.names, map(list, zip(*some, strict=True)), strict=True)), fields)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def build_index(docs: DataFrame, path: str, buckets: int = BUCKETS) -> None:
    """Write the inverted index of ``docs`` (doc_id, text) to ``path``; documents without words are left out.

    Each word's documents lie together, sorted, so that a search skips all other words. Very common
    words are split over several files.
    """
    rows = postings(docs).withColumn("bucket", bucket_of(F.col("word"), buckets))
    rows.hint("rebalance", "bucket").sortWithinPartitions("bucket", "word", "doc_id").write.partitionBy("bucket").parquet(f"{path}/words")
    first_words = docs.sparkSession.read.parquet(f"{path}/words").where(F.col("positions")[0] == 0)  # one a document
    totals = first_words.agg(F.count("*").alias("documents"), F.avg("length").alias("mean_length"), F.lit(buckets).alias("buckets"))
    totals.write.parquet(f"{path}/totals")


def search(spark: SparkSession, path: str, queries: Sequence[str]) -> DataFrame:
    """Documents that hold at least one word of a query, with their BM25 score: ``query``, ``doc_id``, ``score``.

    A query in double quotes is a phrase: its words must follow each other. Queries without words find nothing.
    """
    totals = spark.read.parquet(f"{path}/totals").first()
    terms = [(q, i, word, len(words)) for q in dict.fromkeys(queries) for words in [words_of(q)] for i, word in enumerate(words)]
    wanted = spark.createDataFrame(terms, "query string, place int, word string, places int")
    every = sorted({word for _, _, word, _ in terms})
    folders = [r[0] for r in spark.createDataFrame([(w,) for w in every], "word string").select(bucket_of(F.col("word"), totals["buckets"])).distinct().collect()]
    rows = spark.read.parquet(f"{path}/words").where(F.col("bucket").isin(folders) & F.col("word").isin(every))
    holding = rows.groupBy("word").agg(F.count("*").alias("holding"))
    times, relative = F.size("positions"), F.col("length") / F.lit(totals["mean_length"])
    rarity = F.log(1 + (F.lit(totals["documents"]) - F.col("holding") + 0.5) / (F.col("holding") + 0.5))
    weight = rarity * (SATURATION + 1) * times / (times + SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * relative))
    # A phrase begins where all its words would if each were moved back by its place in it.
    starts = F.transform("positions", lambda p: p - F.col("place"))
    repeated = F.row_number().over(Window.partitionBy("query", "word").orderBy("place")) > 1
    wanted = wanted.withColumn("repeated", repeated)
    hits = rows.join(F.broadcast(holding), "word").join(F.broadcast(wanted), "word")
    found = hits.groupBy("query", "doc_id").agg(
        F.sum(F.when(~F.col("repeated"), weight)).alias("score"), F.first("places").alias("places"),
        F.collect_list(F.when(F.col("query").startswith('"'), starts)).alias("starts"),  # one a word of the query
    )
    common = F.aggregate("starts", F.col("starts")[0], F.array_intersect)
    is_phrase = F.col("query").startswith('"') & F.col("query").endswith('"')
    return found.where(~is_phrase | ((F.size("starts") == F.col("places")) & (F.size(common) > 0))).select("query", "doc_id", "score")


def run_document_search(spark: SparkSession, folder: str) -> DataFrame:
    path = scratch_path(spark, "document-index")
    build_index(read_table(spark, folder, "documents"), path)
    return search(spark, path, ["license", "from under", '"in the"'])
