"""Small synthetic test tables that combine many edge cases.

Values are sampled from low-cardinality pools, so ties, duplicates and near matches are common. One reference is a hot
key covering a third of both sides, others are hot on one side only, and the audit log has cycles, missing parents and
malformed payloads.
"""

from __future__ import annotations

import json
import random
import shutil
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

PASSTHROUGH_TABLES = ("validation_rules", "column_mappings", "uploads", "match_reviews")

TEXTS = [
    "Rent",
    "rent",
    " Rent ",
    "",
    None,
    'say "hi", then\nleave',
    "back\\slash\\",
    "a\r\nb\rc",
    "#é😀",
    "e\u0301",
]
AMOUNTS = [
    None,
    *map(Decimal, "0 10 10.01 10.02 9.99 15 20 500 60000 9999999999999999.99".split()),
]
FLOATS = [
    None,
    0.0,
    -0.0,
    100.0,
    -100.0,
    100.01,
    1000.0,
    1000.01,
    1e300,
    float("nan"),
    float("inf"),
]
DAYS = [
    None,
    date(1970, 1, 1),
    date(2099, 12, 31),
    *[date(2025, 5, 29) + timedelta(days=n) for n in range(5)] * 3,
]
CURRENCIES = ["USD"] * 5 + ["EUR", "usd", None]


def write_tables(
    output_dir: Path, template_dir: str, tables: dict[str, list[dict]]
) -> str:
    """Write ``tables`` using the schemas in ``template_dir``, and copy any passthrough tables not provided."""
    for name in set(PASSTHROUGH_TABLES) - set(tables):
        shutil.copyfile(
            f"{template_dir}/{name}.parquet", output_dir / f"{name}.parquet"
        )
    for name, rows in tables.items():
        schema = pq.read_schema(f"{template_dir}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    statement = _with_duplicates(rng, [_random_statement_line(rng) for _ in range(420)])
    ledger = _with_duplicates(rng, [_random_posting(rng) for _ in range(380)])
    entries = [{**_random_posting(rng), "entry_no": entry_no} for entry_no in range(40)]
    return {
        "bank_statement": statement
        + [{**row, "received_at": _random_arrival_time(rng)} for row in statement[:25]],
        "general_ledger": ledger
        + [{**row, "received_at": _random_arrival_time(rng)} for row in ledger[:25]],
        "manual_entries": entries + entries[:15],
        "cash_statement": _with_duplicates(
            rng, [_random_cash_entry(rng, "transaction_id") for _ in range(150)]
        ),
        "cash_book": _with_duplicates(
            rng, [_random_cash_entry(rng, "account") for _ in range(150)]
        ),
        "lineage_log": _with_duplicates(
            rng, [_random_event(rng, index) for index in range(220)]
        ),
    }


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * 30
    rng.shuffle(rows)
    return rows


def _random_arrival_time(rng: random.Random) -> datetime:
    offset = timedelta(
        days=rng.choice([-40, -7, -7, -1, 0, 0, 7, 14]),
        microseconds=rng.choice([-1, 0, 0, 1]),
    )
    return datetime(2025, 6, 1, tzinfo=timezone.utc) + offset


def _reference(rng: random.Random, hot_key: str, other_side_key: str) -> str | None:
    random_key = "".join(rng.choices("aAb-😀", k=rng.randint(0, 4)))
    pool = [
        "CROWDED",
        hot_key,
        other_side_key,
        f"only {hot_key}",
        None,
        random_key,
        f"REF{rng.randrange(120)}",
    ]
    return rng.choices(pool, [33, 6, 1, 5, 8, 22, 25])[0]


def _random_id(rng: random.Random, prefix: str) -> str | None:
    return rng.choices(
        [None, prefix, f"{prefix}0", "x", f"{prefix}{rng.randrange(3000)}"],
        [8, 2, 3, 1, 86],
    )[0]


def _random_statement_line(rng: random.Random) -> dict:
    amount = rng.choice(AMOUNTS)
    return {
        "transaction_id": _random_id(rng, "TXN"),
        "transaction_date": rng.choice(DAYS),
        "description": rng.choice(TEXTS + ["Rent"] * 8),
        "amount": amount and amount * rng.choice([-1, -1, 1]),
        "balance": rng.choice(AMOUNTS),
        "reference_number": _reference(rng, "CARDS", "POOLED"),
        "transaction_type": rng.choice(["DEBIT"] * 4 + ["CREDIT", "debit", None]),
        "channel": rng.choice(["ATM"] * 5 + ["10.01", "it's", None]),
        "currency": rng.choice(CURRENCIES),
        "received_at": _random_arrival_time(rng),
    }


def _random_posting(rng: random.Random) -> dict:
    debit, credit = rng.sample([rng.choice(AMOUNTS), Decimal(0)], 2)
    return {
        "gl_transaction_id": _random_id(rng, "GL"),
        "posting_date": rng.choice(DAYS),
        "account_code": rng.choice(["0010", "5210", "n/a", None]),
        "account_name": rng.choice(["DEBIT", "Wages", None]),
        "debit_amount": debit,
        "credit_amount": credit,
        "description": rng.choice(TEXTS + ["Rent"] * 8),
        "reference_number": _reference(rng, "POOLED", "CARDS"),
        "currency": rng.choice(CURRENCIES),
        "source_document": rng.choice(["ATM", "MANUAL_ENTRY", None]),
        "received_at": _random_arrival_time(rng),
    }


def _random_cash_entry(rng: random.Random, extra_column: str) -> dict:
    return {
        extra_column: rng.choice(["a", "b", None]),
        "entry_date": rng.choice(DAYS[:2] + DAYS[3:4] * 6),
        "amount": rng.choice(FLOATS),
        "description": rng.choice(TEXTS[:5]),
        "reference": _reference(rng, extra_column, "neither"),
    }


def _random_event(rng: random.Random, index: int) -> dict:
    event_type = rng.choice(
        [
            "SOURCE",
            "TRANSFORMATION",
            "VALIDATION",
            "RECONCILIATION",
            "RECONCILIATION",
            "other",
        ]
    )
    parents = [f"e{index - 1}", f"e{rng.randrange(240)}", f"e{index}", "e3", None]
    counts = [0, 0, 1, 2, "1", 1.5, True, None, [1], 2**40]
    result = {
        "rule_name": rng.choice(["a", "b", None]),
        "passed": rng.choice([True, False, None]),
    }
    results = [
        result
        | {"violations": rng.choice([0, 3, None]), "error": rng.choice([None, "bad"])},
        result,
        {},
    ]
    payload = json.dumps(
        {
            "source_path": rng.choice(["in/é.csv", 5]),
            "source_type": rng.choice(["csv", "excel", None]),
            "column_count": rng.choice(counts),
            "rule": rng.choice([{"name": "r"}, "r"]),
            "validation_results": {
                "failed_rules": rng.choice(counts),
                "rule_results": results[: rng.randrange(4)],
            },
            "match_results": {
                "match_rate": rng.choice(
                    [0.5, 0.5, 0.8999999999999999, 0.9, 1, 1e-7, "0.5", None]
                ),
                "total_records_source1": rng.choice(counts),
                "total_records_source2": rng.choice(counts),
            },
        }
    )
    malformed = [
        None,
        "",
        payload[:-1],
        payload + "}",
        payload + " {}",
        payload + ",1]",
        "[]",
        "null",
        "{'a': 1}",
    ]
    return {
        "event_id": f"e{index}",
        "run_id": rng.choice(["big", f"run{index // 8}"]),
        "seq": rng.randint(1, 9),
        "event_type": event_type,
        "event_ts": _random_arrival_time(rng),
        "parent_ids": rng.choices(
            parents, [24, 2, 1, 2, 1], k=rng.choice([0, 1, 1, 1, 1, 1, 2, 2, 3])
        ),
        "dataset": rng.choice(["big"] * 3 + ["small", f"feed{index}", None]),
        "record_count": rng.choice([0, 1, 2, None]),
        "payload": payload if rng.random() < 0.8 else rng.choice(malformed),
    }
