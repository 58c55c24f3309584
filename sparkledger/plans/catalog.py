"""XML catalog documents: typed book records, path queries, nested movie catalogs, edits and
XML round trips.

Documents are parsed with ``from_xml`` against declared schemas; a document that is not
well-formed XML lands in the corrupt-record column and is quarantined instead of parsed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkledger.functions import nested, text
from sparkledger.schemas import CATALOG_DOCS
from sparkledger.session import read_table, scratch_path
from sparkledger.sources import files

CATALOG_TABLE = "catalog_docs"
XML_OPTIONS = {"columnNameOfCorruptRecord": "_corrupt_record", "ignoreSurroundingSpaces": "false"}

BOOK = "_category string, title struct<_VALUE string, _lang string>, author string, year string, price string"
BOOKSTORE = f"book array<struct<{BOOK}>>, _corrupt_record string"
MOVIE = (
    "_favorite string, _title string, format struct<_VALUE string, _multiple string>, year string,"
    " rating string, description string"
)
COLLECTION = f"genre array<struct<_category string, decade array<struct<_years string, movie array<struct<{MOVIE}>>>>>>, _corrupt_record string"


def read_docs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CATALOG_TABLE, CATALOG_DOCS)


def single_root(xml: Column, root: str) -> Column:
    """One root element with nothing but comments and white space around it, which the parser lets pass."""
    around = r"(?:\s|<!--(?:(?!--).)*-->|<\?(?:(?!\?>).)*\?>|<!DOCTYPE[^>]*>)*+"
    closed_once = F.regexp_count(xml, F.lit(rf"</{root}\s*>")) <= 1
    return closed_once & xml.rlike(rf"(?s)\A\x{{FEFF}}?{around}<{root}(?:\s[^>]*)?(?:/>|>.*</{root}\s*>){around}\z")


def parse_docs(docs: DataFrame, kind: str, schema: str) -> DataFrame:
    """Documents of one kind with their parsed tree ``p`` and a ``well_formed`` flag."""
    parsed = docs.where(F.col("kind") == kind).withColumn("p", F.from_xml("xml", schema, XML_OPTIONS))
    return parsed.withColumn("well_formed", F.col("p").isNotNull() & F.col("p._corrupt_record").isNull() & single_root(F.col("xml"), kind))


def quarantined_docs(docs: DataFrame, kind: str, schema: str) -> DataFrame:
    return parse_docs(docs, kind, schema).where(~F.col("well_formed")).select("doc_id", "kind", "xml")


def book_structs_to_records(parsed: DataFrame) -> DataFrame:
    rows = parsed.select("doc_id", F.posexplode("p.book").alias("pos", "b"))
    return rows.select(
        "doc_id", (F.col("pos") + 1).cast("int").alias("pos"), F.col("b._category").alias("category"),
        F.col("b.title._VALUE").alias("title"), F.col("b.title._lang").alias("lang"), F.col("b.author").alias("author"),
        F.col("b.year").try_cast("int").alias("year"), F.col("b.price").try_cast("decimal(8,2)").alias("price"),
    )


def read_book_records(docs: DataFrame) -> DataFrame:
    """One typed row per book child of the root of each well-formed bookstore document."""
    parsed = parse_docs(docs, "bookstore", BOOKSTORE).where("well_formed")
    return book_structs_to_records(parsed)


def book_titles_by_path(docs: DataFrame) -> DataFrame:
    """Per well-formed bookstore document: titles of books in category 'children' (document
    order, entities decoded) and the number of title elements anywhere with lang 'fr'."""
    parsed = parse_docs(docs, "bookstore", BOOKSTORE).where("well_formed")
    return parsed.select(
        "doc_id",
        nested.xpath_texts(F.col("xml"), "/bookstore/book[@category='children']/title/text()").alias("children_titles"),
        nested.xpath_count(F.col("xml"), "//title[@lang='fr']").alias("french_titles"),
    )


def flatten_movie_catalog(docs: DataFrame) -> DataFrame:
    """One row per movie under collection/genre/decade with its ancestors' attributes.

    The nested lists are flattened into one ordered list per document before exploding, so
    the document-order position needs no window or shuffle.
    """
    parsed = parse_docs(docs, "collection", COLLECTION).where("well_formed")
    flat = F.flatten(
        F.transform(
            F.coalesce("p.genre", F.array()),
            lambda g: F.flatten(
                F.transform(
                    F.coalesce(g["decade"], F.array()),
                    lambda d: F.transform(
                        F.coalesce(d["movie"], F.array()),
                        lambda m: F.struct(g["_category"].alias("genre"), d["_years"].alias("decade"), m.alias("m")),
                    ),
                )
            ),
        )
    )
    rows = parsed.select("doc_id", F.posexplode(flat).alias("pos", "x"))
    return rows.select(
        "doc_id", (F.col("pos") + 1).cast("int").alias("pos"), "x.genre", "x.decade",
        F.col("x.m._title").alias("title"), F.col("x.m._favorite").alias("favorite"),
        F.col("x.m.format._VALUE").alias("formats"), F.col("x.m.format._multiple").alias("multiple"),
        F.col("x.m.year").try_cast("int").alias("year"), F.col("x.m.rating").alias("rating"),
        F.col("x.m.description").alias("description"),
    )


def title_word_arrays(books: DataFrame) -> DataFrame:
    """Titles as word lists: split at single spaces, sorted, stably sorted by length, reversed,
    and edited ('The' inserted first, 'Edition' appended, first copy of the last word removed)."""
    rows = books.where(F.col("title").isNotNull()).withColumn("words", F.split("title", " ", -1))
    words = F.col("words")
    by_length = nested.stable_sort_by(words, F.length)
    grown = F.array_append(nested.insert_at(words, 0, "The"), F.lit("Edition"))
    edited = nested.remove_first(grown, F.element_at(words, -1))
    return rows.select(
        "doc_id", "pos", "words", F.array_sort("words").alias("sorted_words"), by_length.alias("by_length"),
        F.reverse("words").alias("reversed_words"), edited.alias("edited"),
    )


def reprice_documents(docs: DataFrame, factor: str = "1.1") -> DataFrame:
    """Edited bookstore documents as XML text: web prices times ``factor`` rounded half up to
    cents, lang 'en' on the first titled book lacking one, and an 'Appendix' book appended."""
    parsed = parse_docs(docs, "bookstore", BOOKSTORE).where("well_formed")
    books = F.transform(
        F.coalesce("p.book", F.array()),
        lambda b: b.withField(
            "price",
            F.when(
                (b["_category"] == "web") & b["price"].try_cast("decimal(8,2)").isNotNull(),
                F.round(b["price"].try_cast("decimal(8,2)") * F.lit(factor).cast("decimal(4,2)"), 2).cast("decimal(8,2)").cast("string"),
            ).otherwise(b["price"]),
        ),
    )
    needs_lang = F.transform(books, lambda b: b["title"].isNotNull() & b["title"]["_lang"].isNull())
    first = F.array_position(needs_lang, True)
    books = F.transform(
        books,
        lambda b, i: F.when((i + 1) == first, b.withField("title", b["title"].withField("_lang", F.lit("en")))).otherwise(b),
    )
    appendix = F.struct(
        F.lit("web").alias("_category"),
        F.struct(F.lit("Appendix").alias("_VALUE"), F.lit(None).cast("string").alias("_lang")).alias("title"),
        F.lit("Staff").alias("author"), F.lit("2024").alias("year"), F.lit("0.00").alias("price"),
    )
    books = F.concat(books, F.array(appendix))
    xml = F.to_xml(F.struct(books.alias("book")), {"rowTag": "bookstore"})
    return parsed.select("doc_id", "kind", xml.alias("xml"))


def reprice_books(docs: DataFrame, folder: str) -> DataFrame:
    """Write the edited documents as XML text under ``folder`` and read their books back."""
    edited = reprice_documents(docs)
    edited.write.mode("overwrite").parquet(folder)
    return read_book_records(docs.sparkSession.read.schema(CATALOG_DOCS).parquet(folder))


def export_books_xml(books: DataFrame, folder: str) -> DataFrame:
    """Write books as XML (root 'bookstore', one 'book' per row; category and lang as
    attributes, absent values left out) and read them back with the same schema."""
    rows = books.select(
        F.col("category").alias("_category"), "doc_id", "pos",
        F.when(F.col("title").isNotNull() | F.col("lang").isNotNull(),
               F.struct(F.col("title").alias("_VALUE"), F.col("lang").alias("_lang"))).alias("title"),
        "author", "year", "price",
    )
    files.write_xml(rows, folder, root_tag="bookstore", row_tag="book")
    schema = StructType.fromDDL(
        "_category string, doc_id bigint, pos int, title struct<_VALUE string, _lang string>, author string, year int, price decimal(8,2)"
    )
    back = files.read_xml(books.sparkSession, folder, "book", schema)
    return back.select(
        "doc_id", "pos", F.col("_category").alias("category"), F.col("title._VALUE").alias("title"),
        F.col("title._lang").alias("lang"), "author", "year", "price",
    )


def run_read_book_records(spark: SparkSession, folder: str) -> DataFrame:
    """Books of the well-formed documents; the others are stored in a new shared folder."""
    docs = read_docs(spark, folder)
    quarantined_docs(docs, "bookstore", BOOKSTORE).write.parquet(scratch_path(spark, "malformed-docs"))
    return read_book_records(docs)


def run_book_titles_by_path(spark: SparkSession, folder: str) -> DataFrame:
    return book_titles_by_path(read_docs(spark, folder))


def run_flatten_movie_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return flatten_movie_catalog(read_docs(spark, folder))


def run_title_word_arrays(spark: SparkSession, folder: str) -> DataFrame:
    return title_word_arrays(read_book_records(read_docs(spark, folder)))


def run_reprice_books(spark: SparkSession, folder: str) -> DataFrame:
    return reprice_books(read_docs(spark, folder), scratch_path(spark, "repriced-books"))


def run_export_books_xml(spark: SparkSession, folder: str) -> DataFrame:
    return export_books_xml(read_book_records(read_docs(spark, folder)), scratch_path(spark, "books-xml"))


def keyword_search(books: DataFrame, term: str) -> DataFrame:
    """Books whose title or author contains ``term``, both lower-cased (accents still count)."""
    t = F.lit(term.lower())
    hit = F.coalesce(F.lower("title").contains(t), F.lit(False)) | F.coalesce(F.lower("author").contains(t), F.lit(False))
    return books.where(hit).select("doc_id", "pos", "title", "author")


def title_regex(books: DataFrame, pattern: str = "Bel[a-z]+") -> DataFrame:
    """Books whose title contains a match of a case-sensitive pattern."""
    return books.where(F.coalesce(F.col("title").rlike(pattern), F.lit(False))).select("doc_id", "pos", "title")


def run_book_keyword_search(spark: SparkSession, folder: str, term: str = "mar") -> DataFrame:
    return keyword_search(read_book_records(read_docs(spark, folder)), term)


def run_book_title_regex(spark: SparkSession, folder: str) -> DataFrame:
    return title_regex(read_book_records(read_docs(spark, folder)))


def title_edits_by_position(books: DataFrame) -> DataFrame:
    """Titles with a first capital only, and their word lists with elements set, deleted, taken out,
    appended and counted by position."""
    words = F.col("words")
    rows = books.where(F.col("title").isNotNull()).withColumn("words", F.split("title", " ", -1))
    return rows.select(
        "doc_id", "pos", text.capitalize_first("title").alias("capitalized"),
        nested.set_at(words, 3, "splinter").alias("fourth_set"), nested.delete_at(words, 0).alias("first_deleted"),
        nested.element(words, 1).alias("taken"), nested.delete_at(words, 1).alias("rest"),
        F.concat(words, F.coalesce(F.split("author", " ", -1), F.array().cast("array<string>"))).alias("extended"),
        nested.count_value(words, F.element_at(words, -1)).alias("last_word_count"),
    )


def run_title_edits_by_position(spark: SparkSession, folder: str) -> DataFrame:
    return title_edits_by_position(read_book_records(read_docs(spark, folder)))
