"""Jobs without reference SQL, checked against plain-Python readings of the same tables."""

from __future__ import annotations

import json
import math
import re
import xml.etree.ElementTree as ET
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from sparkledger.plans import accounts, calls, catalog, feeds
from tests.compare import normalize, same_rows
LIMITS = {"Application_ID": 20, "Education": 50, "Property_Area": 20, "Income": 20, "Application_Status": 5}


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def assert_same(spark_rows, expected):
    got, want = normalize(spark_rows), normalize(expected)
    assert same_rows(got, want), (
        f"{sum(got.values())} vs {sum(want.values())}; missing {list((want - got).elements())[:3]}; "
        f"extra {list((got - want).elements())[:3]}"
    )


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


# Loans -------------------------------------------------------------------------------------


def _distinct_fetches(folder):
    seen = {}
    for r in table(folder, "loan_feed"):
        seen.setdefault(r["fetch_seq"], r)
    return list(seen.values())


def _parse_object(body):
    try:
        obj = json.loads(body)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


# Landed pages ------------------------------------------------------------------------------


def _attempts(folder):
    seen = {}
    for r in table(folder, "api_pages"):
        seen.setdefault((r["feed"], r["page"], r["fetched_at"]), r)
    return list(seen.values())


def _good(folder, feed):
    for r in _attempts(folder):
        if r["feed"] == feed and r["http_status"] == 200:
            obj = _parse_object(r["body"])
            if obj is not None:
                yield r, obj


def _clinic_records(folder):
    out = []
    for r, obj in _good(folder, "clinic"):
        data = obj.get("data") or []
        for pos, rec in enumerate(data):
            g = lambda o, *path: None if o is None else (o.get(path[0]) if len(path) == 1 else g(o.get(path[0]), *path[1:]))
            out.append([r["page"], r["fetched_at"], pos, g(rec, "id"), g(rec, "diagnosis", "id"), g(rec, "diagnosis", "name"),
                        g(rec, "doctor", "name"), g(rec, "vitals", "bodyTemperature"), g(rec, "userId")])
    return out


def test_flatten_clinic_pages(spark, folder):
    assert_same(feeds.run_flatten_clinic_pages(spark, folder).collect(), _clinic_records(folder))


def test_body_temperature_range(spark, folder):
    groups = defaultdict(list)
    for rec in _clinic_records(folder):
        groups[(rec[6], rec[4])].append(rec[7])
    expected = []
    for (doctor, diag), temps in groups.items():
        t = [x for x in temps if x is not None]
        expected.append([doctor, diag, math.trunc(min(t)) if t else None, math.trunc(max(t)) if t else None])
    assert_same(feeds.run_body_temperature_range(spark, folder).collect(), expected)


def _characters(folder):
    for _, obj in _good(folder, "characters"):
        for c in obj.get("results") or []:
            yield c


def test_episode_count_range(spark, folder):
    groups = defaultdict(list)
    for c in _characters(folder):
        if "species" in c:
            groups[(c["species"], c.get("status"))].append(len(c.get("episode") or []))
    expected = [[s, st, len(v), min(v), max(v)] for (s, st), v in groups.items()]
    assert_same(feeds.run_episode_count_range(spark, folder).collect(), expected)


def test_find_character_by_name(spark, folder):
    best = {}
    for c in _characters(folder):
        if c.get("name") is None:
            continue
        key = c["name"].lower()
        if key not in best or c["id"] < best[key]["id"]:
            best[key] = c
    expected = [[k, c["id"], c["name"], c.get("status")] for k, c in best.items()]
    assert_same(feeds.run_find_character_by_name(spark, folder).collect(), expected)


# XML catalog -------------------------------------------------------------------------------


def _docs(folder, kind):
    for r in table(folder, "catalog_docs"):
        if r["kind"] != kind:
            continue
        try:
            yield r, ET.fromstring(r["xml"].encode("utf-8"))
        except ET.ParseError:
            continue


def _books(folder):
    out = []
    for r, root in _docs(folder, "bookstore"):
        for pos, b in enumerate(root.findall("book"), start=1):
            title = b.find("title")
            text = lambda tag: None if b.find(tag) is None else b.find(tag).text
            year = text("year")
            price = text("price")
            out.append([r["doc_id"], pos, b.get("category"), None if title is None else title.text,
                        None if title is None else title.get("lang"), text("author"),
                        int(year) if year and year.strip().lstrip("-").isdigit() else None,
                        round(float(price), 2) if price else None])
    return out


def test_read_book_records(spark, folder):
    assert_same(catalog.run_read_book_records(spark, folder).collect(), _books(folder))


def test_book_titles_by_path(spark, folder):
    expected = []
    for r, root in _docs(folder, "bookstore"):
        children = [b.find("title").text for b in root.findall("book") if b.get("category") == "children" and b.find("title") is not None]
        french = sum(1 for t in root.iter("title") if t.get("lang") == "fr")
        expected.append([r["doc_id"], children, french])
    assert_same(catalog.run_book_titles_by_path(spark, folder).collect(), expected)


def test_flatten_movie_catalog(spark, folder):
    expected = []
    for r, root in _docs(folder, "collection"):
        pos = 0
        for g in root.findall("genre"):
            for d in g.findall("decade"):
                for m in d.findall("movie"):
                    pos += 1
                    f = m.find("format")
                    t = lambda tag: None if m.find(tag) is None else m.find(tag).text
                    expected.append([r["doc_id"], pos, g.get("category"), d.get("years"), m.get("title"), m.get("favorite"),
                                     None if f is None else f.text, None if f is None else f.get("multiple"),
                                     int(t("year")) if t("year") else None, t("rating"), t("description")])
    assert_same(catalog.run_flatten_movie_catalog(spark, folder).collect(), expected)


def test_title_word_arrays(spark, folder):
    expected = []
    for doc_id, pos, _, title, *_ in _books(folder):
        if title is None:
            continue
        words = title.split(" ")
        edited = ["The"] + words + ["Edition"]
        edited.remove(words[-1])
        expected.append([doc_id, pos, words, sorted(words), sorted(words, key=len), words[::-1], edited])
    assert_same(catalog.run_title_word_arrays(spark, folder).collect(), expected)


def test_keyword_and_regex_search(spark, folder):
    books = _books(folder)
    hits = [[b[0], b[1], b[3], b[5]] for b in books
            if (b[3] is not None and "mar" in b[3].lower()) or (b[5] is not None and "mar" in b[5].lower())]
    assert_same(catalog.run_book_keyword_search(spark, folder).collect(), hits)
    rx = [[b[0], b[1], b[3]] for b in books if b[3] is not None and re.search("Bel[a-z]+", b[3])]
    assert_same(catalog.run_book_title_regex(spark, folder).collect(), rx)


# Text and arrays ---------------------------------------------------------------------------


def test_name_slices(spark, folder):
    rows = {r["customer_id"]: r for r in table(folder, "call_list")}
    expected = []
    for cid, r in rows.items():
        n = r["first_name"]
        if n is None:
            expected.append([cid, None, None, None, None, None])
        else:
            expected.append([cid, n[:1], n[-3:], n[::2], n[::-1], n.replace("a", "A", 1)])
    assert_same(calls.run_name_slices(spark, folder).collect(), expected)


def test_spend_type_map(spark, folder):
    loaded = accounts._loaded(spark, folder).select("cust_ssn", "transaction_type").collect()
    per = defaultdict(Counter)
    for r in loaded:
        if r["transaction_type"] is not None:
            per[r["cust_ssn"]][r["transaction_type"]] += 1
    expected = []
    for ssn, counts in per.items():
        ranked = sorted(counts, key=lambda t: (-counts[t], t))
        expected.append([ssn, dict(counts), ranked, ranked[0], "Test" in counts])
    assert_same(accounts.run_spend_type_map(spark, folder).collect(), expected)


def test_approx_quantiles_stay_within_the_rank_bound(spark, folder):
    loaded = accounts._loaded(spark, folder).where("transaction_value is not null")
    values = defaultdict(list)
    for r in loaded.select("transaction_type", "transaction_value").collect():
        values[r[0]].append(r[1])
    for r in accounts.run_approx_value_quantiles(spark, folder).collect():
        vals = sorted(values[r["transaction_type"]])
        n = len(vals)
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_approx_distinct_cards_within_bound(spark, folder):
    exact = {r["branch_code"]: r["distinct_cards"] for r in accounts.run_distinct_cards_per_branch(spark, folder).collect()}
    for r in accounts.run_approx_distinct_cards_per_branch(spark, folder).collect():
        e = exact[r["branch_code"]]
        assert r["approx_cards"] >= 1
        assert abs(r["approx_cards"] - e) <= (2 if e < 20 else 0.1 * e)
