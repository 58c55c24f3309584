"""The corpus operators as jobs over a folder of tables, each with a short digest of its result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkledger.llm import (
    decontamination,
    exact_copies,
    fertility,
    jaccard_join,
    language_id,
    personal_data,
    secret_scan,
    sharding,
    url_filter,
    vector_codes,
)
from sparkledger.session import read_table

SHARDS = 40

#: Which hosts and paths of the crawl to keep.
CRAWL_RULES = [
    url_filter.Rule("block", "net", "/"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
]


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def ordered(spans: Column, kinds: tuple[str, ...], by_kind: bool) -> Column:
    """Spans in the order of kind and start, or of start and kind."""
    rank = F.array(*map(F.lit, kinds))

    def key(s: Column) -> Column:
        kind = F.array_position(rank, s["kind"]).cast("long")
        return F.struct(*((kind, s["start"]) if by_kind else (s["start"], kind)), s.alias("span"))

    return F.transform(F.array_sort(F.transform(spans, key)), lambda x: x["span"])


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def run_url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the URL of every crawled page."""
    pages = read_table(spark, folder, "pages")
    return url_filter.filter_urls(pages, CRAWL_RULES, url_filter.has_unwanted_word(F.col("url")))


def run_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents: counts and a digest of the openly written, and all spans."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents"))
    every = ordered(F.concat("plain", "disguised"), personal_data.KINDS, by_kind=True)
    return found.select(
        "doc_id",
        *(count_kind(F.col("plain"), kind) for kind in personal_data.KINDS),
        F.sha2(listed(F.col("plain")), 256).alias("base_sha256"),
        listed(every).alias("spans"),
    )


def run_secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents: counts and a digest of those by fixed patterns, and all spans."""
    docs = read_table(spark, folder, "documents")
    found = secret_scan.find_secrets(docs, secret_scan.train(docs))
    every = ordered(F.concat("plain", "tagged"), secret_scan.KINDS, by_kind=False)
    return found.select(
        "doc_id",
        *(count_kind(F.col("plain"), kind) for kind in ("assign", "access", "hex")),
        F.sha2(listed(F.col("plain")), 256).alias("base_sha256"),
        listed(every).alias("spans"),
    )


def run_tokenizer_fertility(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts, tokenizer fertility and the verdict on all documents."""
    docs = read_table(spark, folder, "documents")
    return fertility.judge_quality(docs, fertility.fit_bands(docs, read_table(spark, folder, "labels")))


def run_jump_hash_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in forty shards, by document id."""
    placed = sharding.assign_shards(read_table(spark, folder, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("long"), "grown_shard"
    )


def run_benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, also paraphrased, with the items they hold."""
    docs, benchmark = read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    return decontamination.find_leaks(docs, benchmark)


def run_language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Language of all documents; a third of them is held out from the fit."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = language_id.train(docs, ~held_out)
    return language_id.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def run_ngram_jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of all documents linked by 85 % common four-word shingles."""
    return jaccard_join.link_documents(read_table(spark, folder, "documents"), size=4, percent=85)


def run_vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of four bytes for all vectors."""
    return vector_codes.encode_vectors(read_table(spark, folder, "embeddings"))


def run_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of all documents whose texts are equal but for white space."""
    return exact_copies.group_copies(read_table(spark, folder, "documents"))
