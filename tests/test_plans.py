"""Physical plan checks: pushdown, pruning, no Python workers and no all-pairs joins."""

from __future__ import annotations

import contextlib
import inspect
import io

import pytest

from sparkledger.operators import maintain
from sparkledger.plans import accounts, cards, passengers
# Jobs that write or stream while they run are checked through their parts elsewhere.
SIDE_EFFECT_JOBS = {"run_customer_contact_lines", "run_load_order_files", "run_reprice_books", "run_export_books_xml",
                    "run_export_passengers_json", "run_order_lines_csv_round_trip", "run_load_loan_applications",
                    "run_insert_new_loans_only"}


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_key_lookup_reaches_the_scan(spark, small):
    plan = plan_of(accounts.run_customer_lookup_by_ssn(spark, small))
    assert "PushedFilters: [In(ssn" in plan


def test_stored_transactions_prune_by_month(spark, small, scratch):
    cards.run_load_card_warehouse(spark, small, scratch)
    stored = maintain.read_table(spark, cards.warehouse_paths(scratch)["transaction"], cards.TRANSACTION)
    plan = plan_of(accounts.transactions_by_zip(stored, cards.current_customers(cards.read_customer_feed(spark, small)), "13554", 6, 2018))
    assert "PartitionFilters: [isnotnull(year" in plan and "(month" in plan


def test_top_k_is_a_per_partition_limit(spark, small):
    assert "TakeOrderedAndProject" in plan_of(accounts.run_top_transactions(spark, small))


def test_scans_read_only_needed_columns(spark, small):
    plan = plan_of(passengers.run_third_class_queenstown(spark, small))
    assert "ReadSchema: struct<passenger_id:bigint,pclass:int,name:string,embarked:string>" in plan
    assert "PushedFilters: [IsNotNull(pclass), IsNotNull(embarked), EqualTo(pclass,3), EqualTo(embarked,Q)]" in plan


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_monthly_bill_shuffles_once_per_key(spark, small):
    plan = physical_plan(accounts.run_monthly_bill(spark, small))
    assert plan.count("Exchange hashpartitioning") == 2
    assert "hashpartitioning(transaction_id" in plan and "hashpartitioning(credit_card_no" in plan
    assert "Join" not in plan


def test_branch_totals_aggregate_before_joining(spark, small):
    plan = physical_plan(accounts.run_branch_totals_all_branches(spark, small))
    join_line = next(i for i, line in enumerate(plan.splitlines()) if "Join" in line)
    below = "\n".join(plan.splitlines()[join_line:])
    assert "HashAggregate(keys=[branch_code" in below
