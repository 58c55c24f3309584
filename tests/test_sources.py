"""Round trips through every file format, JDBC and workbooks with awkward values."""

from __future__ import annotations

import io
import json
import os
import uuid
import zipfile

from sparkledger.plans import catalog, orders, passengers
from sparkledger.schemas import CALL_LIST, CATALOG_DOCS, ORDER_LINES_TEXT, PASSENGERS
from sparkledger.sources import workbooks

AWKWARD = [
    (1, "Ana;María", 'O"Neil', "123|456|7890", "1 Main St, Town", "Yes", None, ""),
    (2, "Zoë", "Smith  ", None, "line one\nline two", "", "N", "note"),
    (3, "  lead", "trail\t", "(123) 456-7890", None, None, None, None),
]


def test_order_lines_round_trip_one_file_per_source(spark, scratch):
    lines = [
        ("1", "Desk Lamp", "1", "9.99 ", "04/19/19 08:46", "1 A St, Town, ST 12345", "orders_2019_04.csv"),
        ("Order ID", "Product", "Quantity Ordered", "Price Each", "Order Date", "Purchase Address", "orders_2019_04.csv"),
        (None, None, None, None, None, None, "orders_2019_05.csv"),
        ("2", 'Cable "USB-C"', "two", "11.95", "05/01/19 10:00", "2 B St, City, ST 54321", "orders_2019_05.csv"),
    ]
    df = spark.createDataFrame(lines, ORDER_LINES_TEXT)
    back = orders.order_lines_csv_round_trip(df, scratch)
    sub = sorted(d for d in os.listdir(scratch) if d.startswith("file="))
    assert sub == ["file=orders_2019_04.csv", "file=orders_2019_05.csv"]
    norm = lambda rows: sorted(tuple("" if v is None else v for v in r) for r in rows)
    assert norm(back.collect()) == norm(lines)
    loaded = orders.load_order_lines(df).collect()
    assert [(r["order_id"], str(r["total_price"])) for r in loaded] == [(1, "9.99")]


def test_json_lines_keep_null_fields(spark, scratch):
    rows = [(1, 0, 3, "Doe, Mr. John", "male", None, 0, 0, "A/5", 7.25, None, "S")]
    df = spark.createDataFrame(rows, PASSENGERS)
    back = passengers.export_json_round_trip(df, scratch)
    text = "".join(open(os.path.join(scratch, f)).read() for f in os.listdir(scratch) if f.endswith(".json"))
    assert '"cabin":null' in text and '"age":null' in text
    assert [tuple(r) for r in back.collect()] == rows


BOOKSTORE = (
    '<?xml version="1.0"?>\n<bookstore>\n<book category="web"><title lang="en">Tom &amp; Jerry</title><author>Ann</author>'
    "<year>2001</year><price>10.05</price></book>\n"
    '<book category="children"><title>Belinda</title><author>Bo</author><year>1999</year></book>\n'
    '<book category="web"><title>Plain</title><author>Cy</author><year>2010</year><price>2.25</price></book>\n</bookstore>'
)


def test_xml_books_round_trip_and_edits(spark, scratch):
    docs = spark.createDataFrame([(1, "bookstore", BOOKSTORE), (2, "bookstore", "<bookstore><book>")], CATALOG_DOCS)
    books = catalog.read_book_records(docs)
    assert [(r["pos"], r["title"], r["lang"], r["price"] is None) for r in books.orderBy("pos").collect()] == [
        (1, "Tom & Jerry", "en", False), (2, "Belinda", None, True), (3, "Plain", None, False),
    ]
    back = catalog.export_books_xml(books, f"{scratch}/xml")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, books.collect()))
    edited = {r["pos"]: r for r in catalog.reprice_books(docs, f"{scratch}/edited").collect()}
    assert str(edited[1]["price"]) == "11.06" and str(edited[3]["price"]) == "2.48"
    assert edited[2]["lang"] == "en" and edited[3]["lang"] is None
    assert (edited[4]["title"], edited[4]["author"], edited[4]["year"], str(edited[4]["price"])) == ("Appendix", "Staff", 2024, "0.00")
    paths = {r["doc_id"]: r["children_titles"] for r in catalog.book_titles_by_path(docs).collect()}
    assert paths == {1: ["Belinda"]}


def _workbook(rows):
    sheet = "".join(
        f'<row r="{i}">' + "".join(f'<c r="{chr(65 + j)}{i}" t="inlineStr"><is><t>{v}</t></is></c>' for j, v in enumerate(r) if v is not None) + "</row>"
        for i, r in enumerate(rows, start=1)
    )
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} xmlns:r="{rel}"><sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="rId1" Type="{rel}/worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData>{sheet}</sheetData></worksheet>")
    return buf.getvalue()


def test_workbooks_first_sheet_by_header_name(spark, scratch):
    os.makedirs(scratch, exist_ok=True)
    with open(f"{scratch}/a.xlsx", "wb") as fh:
        fh.write(_workbook([["Customer_ID", "Last_Name", "First_Name"], ["7", "Doe", "Jo"], ["8", None, "Al"]]))
    with open(f"{scratch}/b.xlsx", "wb") as fh:
        fh.write(_workbook([["first_name", "customer_id"], ["Mo", "9"]]))
    got = workbooks.read_workbooks(spark, f"{scratch}/*.xlsx", CALL_LIST).select("customer_id", "first_name", "last_name").collect()
    assert sorted(map(tuple, got)) == [(7, "Jo", "Doe"), (8, "Al", None), (9, "Mo", None)]
