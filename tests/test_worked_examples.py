"""Tests for complex jobs using small synthetic inputs and hand-calculated expected results."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tests.awkward_tables import write_tables
from tests.support import assert_same_rows
from tieout.plans.accounts import jobs as accounts
from tieout.plans.matching import jobs as matching
from tieout.plans.reconciliation import summaries


def day(month: int, day_of_month: int) -> date:
    return date(2025, month, day_of_month)


def money(amount) -> Decimal | None:
    return None if amount is None else Decimal(str(amount))


def line(name, reference, txn_date, amount, **overrides) -> dict:
    fields = {
        "transaction_id": name,
        "reference_number": reference,
        "transaction_date": txn_date,
        "amount": money(amount),
    }
    return {**fields, "currency": "USD", **overrides}


def posting(name, reference, posting_date, debit, credit=0, **overrides) -> dict:
    fields = {
        "gl_transaction_id": name,
        "reference_number": reference,
        "posting_date": posting_date,
    }
    return {
        **fields,
        "debit_amount": money(debit),
        "credit_amount": money(credit),
        "currency": "USD",
        **overrides,
    }


def make_account_lines(*rows: tuple) -> list[dict]:
    """Build statement lines from (account, line number, reference, date, amount, balance) tuples in issue order."""
    return [
        line(
            None,
            reference,
            txn_date,
            amount,
            record_no=record_no,
            account_no=account,
            line_no=line_no,
            balance=money(balance),
        )
        for record_no, (
            account,
            line_no,
            reference,
            txn_date,
            amount,
            balance,
        ) in enumerate(rows)
    ]


def make_account_postings(*rows: tuple) -> list[dict]:
    """Build postings from (account, reference, date, debit, credit) tuples, numbered from 1."""
    return [
        posting(None, *row, posting_no=n, account_no=account)
        for n, (account, *row) in enumerate(rows, 1)
    ]


@pytest.fixture
def tables(tmp_path, small_data):
    return lambda **rows_by_table: write_tables(tmp_path, small_data, rows_by_table)


def test_multi_pass_matching_excludes_rows_matched_in_earlier_passes(spark, tables):
    lines = [
        line("t1", "A", day(3, 1), -10),
        line("t2", "A", day(3, 2), 10),
        line("t3", "B", day(3, 1), 10),
    ]
    lines += [
        line("t4", None, day(3, 1), 20),
        line("t5", "C", day(3, 1), 30),
        line("t6", "D", day(3, 1), 40),
    ]
    postings = [posting("g1", "A", day(3, 9), 10), posting("g2", "X", day(3, 2), 0, 10)]
    postings += [posting("g3", None, day(3, 4), 20), posting("g4", "C", day(3, 1), 31)]
    postings += [
        posting("g5", "Y", day(3, 5), 40),
        posting("g6", "Z", day(3, 1), 40, currency="EUR"),
    ]
    result_df = matching.multi_pass_matching(
        spark, tables(bank_statement=lines, general_ledger=postings)
    )
    expected = [
        (1, "t1", "g1", "A", "A", 10),
        (2, "t2", "g2", "A", "X", 10),
        (5, "t4", "g3", None, None, 20),
    ]
    assert_same_rows(result_df, expected)


def test_posting_lag_uses_smallest_absolute_lag_and_prefers_positive_on_tie(
    spark, tables
):
    lines = [
        line(None, reference, day(3, 10), 1, channel="ATM") for reference in "ABBCD"
    ]
    lines += [line(None, "B", day(3, 10), 1), line(None, "B", None, 1)]
    posting_days = [("A", 8), ("A", 12), ("B", 9), ("B", 15), ("C", 10)]
    postings = [
        posting(None, reference, day(3, day_of_month), 1)
        for reference, day_of_month in posting_days
    ]
    result_df = summaries.posting_lag(
        spark, tables(bank_statement=lines, general_ledger=postings)
    )
    assert_same_rows(
        result_df,
        [
            ("ATM", -1, 2, 0.5),
            ("ATM", 0, 1, 0.75),
            ("ATM", 2, 1, 1.0),
            (None, -1, 1, 1.0),
        ],
    )


def test_control_totals_carry_late_posting_into_next_month(spark, tables):
    lines = [
        line(None, "A", day(1, 31), -100),
        line(None, "B", day(1, 5), 30),
        line(None, "C", None, 7),
    ]
    postings = [posting(None, "A", day(2, 1), 60), posting(None, "A", day(2, 2), 0, 40)]
    postings += [posting(None, None, day(2, 3), 5), posting(None, "C", day(2, 3), None)]
    assert_same_rows(
        summaries.control_totals(
            spark, tables(bank_statement=lines, general_ledger=postings)
        ),
        [
            ("2025-01", "USD", 130, 30, 0, 0, 100, 100),
            ("2025-02", "USD", 0, 0, 105, 5, -100, 0),
            (None, "USD", 7, 0, 0, 0, 7, 7),
        ],
    )


def test_candidates_are_ranked_by_amount_diff_then_date_diff_then_id(spark, tables):
    lines = [
        line("t1", "A", day(3, 1), -10),
        line("t2", None, day(3, 2), 10.02),
        line("t3", "P", day(3, 1), 10),
    ]
    candidates = [
        ("g1", 1, 10.01),
        ("g3", 4, 10),
        ("g2", 4, 10),
        ("g4", 5, 10),
        ("g5", 2, 10.02),
        ("g6", 3, 10.01),
    ]
    postings = [
        posting(gl_id, None, day(3, day_of_month), amount)
        for gl_id, day_of_month, amount in candidates
    ]
    data_dir = tables(
        bank_statement=lines,
        general_ledger=[*postings, posting("g0", "P", day(3, 1), 10)],
    )
    result_df = matching.amount_date_candidates(spark, data_dir).drop(
        "reference_number", "transaction_date", "amount"
    )
    assert_same_rows(result_df, [("t1", 4, "g2", 0, 3), ("t2", 2, "g5", 0, 0)])


def test_corrections_resolve_and_introduce_exceptions(spark, tables):
    txn_date = day(3, 1)
    lines = [line(None, reference, txn_date, 10) for reference in "AABCDE"]
    postings = [
        posting("g1", "A", txn_date, 11),
        posting("g2", "B", txn_date, 10),
        posting("g3", "E", txn_date, 10),
    ]
    corrections = [("g1", "A", 12), ("g1", "A", 10), ("g2", "C", 99), (None, "D", 10)]
    entries = [
        posting(gl_id, ref, txn_date, debit, entry_no=n)
        for n, (gl_id, ref, debit) in enumerate(corrections)
    ]
    data_dir = tables(
        bank_statement=lines, general_ledger=postings, manual_entries=entries[::-1]
    )
    assert_same_rows(
        summaries.recon_after_corrections(spark, data_dir),
        [
            ("discrepant", "agreed", 2),
            ("agreed", "missing", 1),
            ("missing", "discrepant", 1),
            ("missing", "agreed", 1),
            ("agreed", "agreed", 1),
        ],
    )


def test_balance_continuity_flags_incorrect_balance_twice_and_line_gap_once(
    spark, tables, either_size
):
    original = [
        (1, 100, 100),
        (2, -10, None),
        (3, 5, 95),
        (4, 5, 1000),
        (5, 1, 101),
        (6, None, None),
        (9, 2, 50),
    ]
    reissued = [(10, 7, 0), (10, 7, 57)]
    rows = [
        (1, line_no, None, None, amount, balance)
        for line_no, amount, balance in original + reissued
    ]
    lines = make_account_lines(*rows, (2, 11, None, None, 1, 5))
    assert_same_rows(
        accounts.balance_continuity(spark, tables(account_statement=lines * 2)).drop(
            "account_no", "transaction_date"
        ),
        [
            (4, 1000, 3, 100, 900, 0, 0),
            (5, 101, 4, 1001, -900, 0, 0),
            (9, 50, 5, 103, -53, 2, 1),
        ],
    )


def test_reversal_pairs_match_open_debits_and_credits_in_date_order(
    spark, tables, tmp_path
):
    lines = make_account_lines(
        (1, 1, "old", None, 1, None),
        (1, 1, "seen", None, 1, None),
        (2, 1, "x", None, 1, None),
    )
    postings = make_account_postings(
        (1, "old", day(1, 20), 25, 0),
        (1, "x", day(1, 5), 25, 0),
        (1, None, day(1, 1), 0, 25),
        (1, "", day(2, 1), -25, 0),
        (1, None, day(2, 2), 0, 25),
        (1, "seen", day(1, 1), 25, 0),
        (2, None, day(1, 1), 25, 0),
        (2, None, None, 0, 25),
    )
    pairs_df = accounts.reversal_pairs(
        spark,
        tables(account_statement=lines, account_ledger=postings * 2),
        tmp_path / "o",
    )
    assert_same_rows(
        pairs_df,
        [
            (1, 2, 3, 25, day(1, 5), day(1, 1), 4),
            (1, 1, 4, 25, day(1, 20), day(2, 1), 12),
        ],
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/o/exceptions").select("posting_no"),
        [(5,), (7,), (8,)],
    )


def test_items_are_outstanding_until_recorded_in_both_statement_and_ledger(
    spark, tables, tmp_path
):
    lines = make_account_lines(
        (1, 1, "open", day(1, 1), 100, 100),
        (1, 2, "fee", day(1, 31), -3, 97),
        (1, 3, "cheque", day(2, 1), -40, 57),
        (1, 4, None, day(2, 2), 1, None),
        (1, 5, "deposit", None, 20, 999),
    )
    postings = make_account_postings(
        (1, "open", day(1, 1), 0, 100),
        (1, "cheque", day(1, 30), 40, 0),
        (1, "deposit", day(1, 30), 0, 20),
        (2, "fee", day(7, 1), 3, 0),
    )
    data_dir = tables(account_statement=lines, account_ledger=postings * 2)
    month_ends = [day(1, 31), day(2, 28)]
    assert_same_rows(
        accounts.month_end_statement(
            spark, data_dir, tmp_path / "o", month_ends=month_ends
        ),
        [
            (1, month_ends[0], 97, 80, 20, -40, -3, 3, 0),
            (1, month_ends[1], 57, 80, 20, 0, -2, 3, -1),
            *[(2, month_end, None, 0, 0, 0, 0, 0, None) for month_end in month_ends],
        ],
    )
    outstanding_df = spark.read.parquet(f"{tmp_path}/o/outstanding_items").where(
        "month_end = '2025-02-28'"
    )
    assert_same_rows(
        outstanding_df.select("side", "item_no"),
        [("bank", 2), ("bank", 4), ("books", 3)],
    )


def test_split_payments_with_same_payee_and_date_match_disjoint_postings(spark, tables):
    txn_date = day(3, 3)
    overrides = {"description": "Oak Mills wire"}
    lines = [
        line(f"t{amount}", f"r{amount}", txn_date, -amount, **overrides)
        for amount in (100, 55)
    ]
    postings = [
        posting(f"g{amount}", None, txn_date, amount, **overrides)
        for amount in (60, 40, 30, 25)
    ]
    result_df = matching.split_payment_search(
        spark, tables(bank_statement=lines, general_ledger=postings)
    )
    expected = [("t100", "g60"), ("t100", "g40"), ("t55", "g30"), ("t55", "g25")]
    assert_same_rows(result_df.select("transaction_id", "gl_transaction_id"), expected)
