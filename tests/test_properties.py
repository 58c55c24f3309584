"""Properties: nothing is lost between accepted and rejected, results do not depend on the
partitioning, and text functions agree with plain Python on generated strings."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sparkledger.functions import text
from sparkledger.plans import accounts, cards


def test_every_transaction_row_is_loaded_or_quarantined(spark, medium):
    raw = cards.read_transaction_feed(spark, medium)
    status = cards.transaction_status(raw)
    assert status.agg(F.sum("input_rows")).first()[0] == raw.count()
    assert status.where("reason is null").count() == cards.loaded_transactions(raw).count()


def test_results_do_not_depend_on_partitioning(spark, medium):
    raw = cards.read_transaction_feed(spark, medium)
    cust = cards.read_customer_feed(spark, medium)
    for parts in (1, 7):
        r, c = raw.repartition(parts), cust.repartition(parts)
        got = (
            sorted(map(tuple, cards.loaded_transactions(r).collect())),
            sorted(map(tuple, accounts.monthly_bill(cards.loaded_transactions(r)).collect())),
            sorted(map(tuple, cards.current_customers(c).collect())),
        )
        if parts == 1:
            first = got
        else:
            assert got == first


ALPHABET = st.sampled_from(list("abAB aé\tñ xyz-'_0\n"))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(ALPHABET, max_size=12), min_size=1, max_size=8))
def test_text_slices_match_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string").orderBy("i")
    rows = df.select(
        text.every_other_char("v"), text.last_chars("v", 3), F.reverse("v"), text.replace_first("v", "a", "A"),
        text.split_words("v"), text.strip_whitespace("v"), text.char_at("v", 1),
    ).collect()
    for v, r in zip(values, rows):
        assert tuple(r) == (v[::2], v[-3:], v[::-1], v.replace("a", "A", 1), v.split(), v.strip(), v[:1])
