"""Incrementally maintained tables: the reconciliation state per reference, and the audit table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    timestamp_micros,
    to_date,
    trunc,
    unix_micros,
    when,
)

from tieout.frames import union_by_name
from tieout.functions.columns import holds
from tieout.functions.dates import format_month, to_utc_date
from tieout.functions.money import sum_money, net_amount
from tieout.operators.books import JOIN_KEY, Books
from tieout.operators.reconciliation import pairing_status
from tieout.sources.schemas import AUDIT_EVENT_SCHEMA, LEDGER, STATEMENT
from tieout.sources.stored import StoredTable

_STATE_SCHEMA = (
    "reference_number string, bank_rows bigint, ledger_rows bigint, bank_total decimal(38,2), "
    "ledger_total decimal(38,2), bank_since date, ledger_since date"
)


def get_monthly_progress(
    timestamp_col: str, *tables: DataFrame
) -> dict[str, list[int]]:
    """Return the progress of each UTC month with rows in any table, keyed by ``yyyy-MM`` in ascending order.

    Progress is a flat list of each table's row count and high-water mark (latest timestamp in microseconds).
    """
    timestamps = union_by_name(
        table.select(timestamp_col, lit(i).alias("dataset"))
        for i, table in enumerate(tables)
    )
    by_month = timestamps.dropna().groupBy(
        trunc(to_utc_date(timestamp_col), "month").alias("month")
    )
    stats = by_month.agg(
        *_progress_aggregates(timestamp_col, range(len(tables)))
    ).withColumn("month", format_month("month"))
    return {month: progress for month, *progress in sorted(stats.collect())}


class ReconciliationState:
    """Cumulative bank and ledger totals per reference. Unmatched references stay open until the other side arrives."""

    def __init__(self, spark: SparkSession, folder: str):
        self.references = StoredTable(spark, f"{folder}/references", _STATE_SCHEMA)
        self.unreferenced = StoredTable(spark, f"{folder}/unreferenced")

    def apply(
        self, month: str, books: Books, progress: list[int] | None = None
    ) -> None:
        """Idempotently merge the new rows from a full snapshot of one ``yyyy-MM`` month.

        A month can be reapplied after more rows arrive. Each side then resumes from its high-water mark, and
        ``ValueError`` is raised if its row count up to that mark has changed.

        Pass this month's ``get_monthly_progress`` result for statement and ledger as ``progress`` to avoid a scan.
        """
        sides = {STATEMENT: books.statement, LEDGER: books.ledger}
        df = union_by_name(
            side.withColumn("dataset", lit(dataset)) for dataset, side in sides.items()
        )
        progress = progress or _compute_progress(df)
        # Each table tracks its own progress, so a failure between the two writes cannot lose or duplicate rows.
        if increment := _get_next_increment(self.unreferenced, month, df, progress):
            load_name, new_rows = increment
            self.unreferenced.append(load_name, new_rows.where(isnull(JOIN_KEY)))
        if increment := _get_next_increment(self.references, month, df, progress):
            load_name, new_rows = increment
            self.references.upsert(
                load_name,
                _merge_states(_to_state_deltas(new_rows, month)),
                [JOIN_KEY],
                _merge_states,
            )

    def read(self) -> DataFrame:
        """Return one row per reference with its row counts, totals, status, first month and matched month."""
        has_both_sides = (col("bank_rows") > 0) & (col("ledger_rows") > 0)
        return self.references.current([JOIN_KEY]).select(
            JOIN_KEY,
            "bank_rows",
            "ledger_rows",
            "bank_total",
            "ledger_total",
            pairing_status(col("bank_rows") > 0, col("ledger_rows") > 0).alias(
                "status"
            ),
            format_month(least("bank_since", "ledger_since")).alias("first_month"),
            format_month(
                when(has_both_sides, greatest("bank_since", "ledger_since"))
            ).alias("matched_month"),
        )


def _progress_aggregates(
    timestamp_col: str, datasets: Iterable[str | int]
) -> list[Column]:
    """Build aggregates for each dataset in order: row count and high-water mark in microseconds (0 if empty)."""
    timestamps = [
        when(col("dataset") == dataset, unix_micros(timestamp_col))
        for dataset in datasets
    ]
    return [
        coalesce(agg_func(ts), lit(0))
        for ts in timestamps
        for agg_func in (count, F.max)
    ]


def _compute_progress(df: DataFrame) -> list[int]:
    return list(
        df.agg(*_progress_aggregates("received_at", (STATEMENT, LEDGER))).first()
    )


def _get_next_increment(
    table: StoredTable, month: str, df: DataFrame, progress: list[int]
) -> tuple[str, DataFrame] | None:
    """Return the next load name and the month's unapplied rows, or None if this progress was already applied.

    Progress is encoded in the load name so that it is committed atomically with the data.
    """
    loads = table.loads()
    checkpoints = [
        list(map(int, name.split("_")[2:]))
        for name in loads
        if name.split("_")[1] == month
    ]
    if progress in checkpoints:
        return None
    if checkpoints:
        bank_count, bank_max_ts, ledger_count, ledger_max_ts = checkpoints[-1]
        cutoff = when(col("dataset") == STATEMENT, bank_max_ts if bank_count else None)
        is_applied = holds(
            unix_micros("received_at")
            <= cutoff.otherwise(ledger_max_ts if ledger_count else None)
        )
        if _compute_progress(df.where(is_applied)) != checkpoints[-1]:
            raise ValueError(
                f"Rows of {month} that were already applied have changed; build the state anew"
            )
        df = df.where(~is_applied)
    return "_".join([f"{len(loads):06d}", month, *map(str, progress)]), df


def _to_state_deltas(df: DataFrame, month: str) -> DataFrame:
    is_bank = col("dataset") == STATEMENT
    month_start = to_date(lit(f"{month}-01"))
    return df.where(isnotnull(JOIN_KEY)).select(
        JOIN_KEY,
        is_bank.cast("long").alias("bank_rows"),
        (~is_bank).cast("long").alias("ledger_rows"),
        col("amount").alias("bank_total"),
        net_amount().alias("ledger_total"),
        when(is_bank, month_start).alias("bank_since"),
        when(~is_bank, month_start).alias("ledger_since"),
    )


def _merge_states(states: DataFrame) -> DataFrame:
    return states.groupBy(JOIN_KEY).agg(
        *[F.sum(name).alias(name) for name in ("bank_rows", "ledger_rows")],
        *[sum_money(name).alias(name) for name in ("bank_total", "ledger_total")],
        *[F.min(name).alias(name) for name in ("bank_since", "ledger_since")],
    )


def audit_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the persistent, append-only audit event table at ``path``."""
    return StoredTable(spark, path, AUDIT_EVENT_SCHEMA)


def merge_events(table: StoredTable, events: DataFrame) -> None:
    """Deduplicate events and append those not yet in the audit table. Existing events are never updated."""
    min_ts, max_ts = events.agg(
        unix_micros(F.min("event_ts")), unix_micros(F.max("event_ts"))
    ).first()
    if min_ts is None:
        return
    # Duplicate events share a timestamp, so file statistics can be used to skip files outside this range.
    in_range = col("event_ts").between(
        timestamp_micros(lit(min_ts)), timestamp_micros(lit(max_ts))
    )
    existing_ids = table.read().where(in_range).select("event_id")
    new_events = (
        events.select(*AUDIT_EVENT_SCHEMA.names)
        .dropDuplicates(["event_id"])
        .join(existing_ids, "event_id", "left_anti")
    )
    table.append(len(table.loads()), new_events)
