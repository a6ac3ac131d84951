"""Streaming jobs that validate statement lines, deduplicate them and check them against the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    sequence,
    size,
)
from pyspark.sql.streaming import StreamingQuery

from tieout.frames import with_row_id
from tieout.functions.dates import to_utc_date
from tieout.operators.books import JOIN_KEY, STANDARD_COMPARISONS, Books
from tieout.operators.key_index import KeyIndex
from tieout.operators.reconciliation import EXPECTED_MATCH_RATE, flag_unmatched, verdict
from tieout.operators.validation import RowRules
from tieout.sources.schemas import STATEMENT_FILE_SCHEMA
from tieout.sources.staging import materialize
from tieout.sources.stored import StoredTable
from tieout.streaming.runner import (
    deduplicate_and_flag_new,
    make_stateful_writer,
    start_stream,
)


class StreamingValidator:
    """Routes incoming lines to ``accepted`` or ``quarantine`` and tracks data quality counts per business day."""

    LATE_AFTER_DAYS = 3
    _COUNTS = "transaction_date date, total_rows bigint, rejected_rows bigint, violations bigint, late_rows bigint"

    def __init__(self, spark: SparkSession, folder: str, rules: RowRules):
        self.folder, self.rules = folder, rules
        self.accepted = StoredTable(spark, f"{folder}/accepted")
        self.quarantine = StoredTable(spark, f"{folder}/quarantine")
        self._counts = StoredTable(spark, f"{folder}/daily_counts", self._COUNTS)

    def start(self, lines: DataFrame, every: str | None = None) -> StreamingQuery:
        return start_stream(
            self.rules.tag(lines), self.folder, self._write, every=every
        )

    def daily_counts(self) -> DataFrame:
        """Return the counts of total, rejected and late rows and of rule violations per ``transaction_date``."""
        return self._counts.current(["transaction_date"])

    def _write(self, tagged: DataFrame, batch_id: int) -> None:
        failure_count = size("failed_rule_ids")
        is_late = (
            datediff(to_utc_date("received_at"), "transaction_date")
            > self.LATE_AFTER_DAYS
        )
        counts = tagged.groupBy("transaction_date").agg(
            count("*").alias("total_rows"),
            count_if(failure_count > 0).alias("rejected_rows"),
            F.sum(failure_count).alias("violations"),
            count_if(is_late).alias("late_rows"),
        )
        tagged.persist()
        try:
            self.accepted.append(
                batch_id, tagged.where(failure_count == 0).drop("failed_rule_ids")
            )
            self.quarantine.append(batch_id, tagged.where(failure_count > 0))
            self._counts.add_up(batch_id, counts, ["transaction_date"])
        finally:
            tagged.unpersist()


class StreamingDeduplicator:
    """Appends the first occurrence of each line to ``lines`` and drops duplicates, however late they arrive."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.lines = StoredTable(spark, f"{folder}/lines", STATEMENT_FILE_SCHEMA)

    def start(self, lines: DataFrame, every: str | None = None) -> StreamingQuery:
        deduplicated = deduplicate_and_flag_new(
            lines.select(*STATEMENT_FILE_SCHEMA.names)
        )
        write_batch = make_stateful_writer(self.lines, self._write)
        return start_stream(
            deduplicated, self.folder, write_batch, every=every, output_mode="update"
        )

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.lines.append(batch_id, batch_df.where("is_new").drop("is_new"))


class LedgerLookup:
    """Records in ``verdicts`` whether each incoming line matches, differs from or is missing from the static ledger."""

    _SHOWN = ["transaction_id", JOIN_KEY, "received_at"]
    _COMPARED = [
        "debit_amount",
        "credit_amount",
        "currency",
        "description",
        "posting_date",
    ]
    _VERDICT = (
        "transaction_id string, reference_number string, received_at timestamp, ledger_rows bigint, "
        "discrepant_pairs bigint, status string"
    )

    def __init__(self, spark: SparkSession, folder: str, ledger: DataFrame):
        self.folder, self.ledger = folder, KeyIndex(
            ledger.select(JOIN_KEY, *self._COMPARED), JOIN_KEY
        )
        self.verdicts = StoredTable(spark, f"{folder}/verdicts", self._VERDICT)

    def start(self, lines: DataFrame, every: str | None = None) -> StreamingQuery:
        projected = lines.select(
            *self._SHOWN, *[comparison.left for comparison in STANDARD_COMPARISONS]
        )
        return start_stream(projected, self.folder, self._write, every=every)

    def _write(self, lines: DataFrame, batch_id: int) -> None:
        reconciliation = Books(
            with_row_id(lines, "line_no"), materialize(self.ledger.rows_for(lines))
        ).reconcile()
        counts = reconciliation.count_flagged(
            {"discrepant_pairs": reconciliation.comparisons},
            ["line_no", *self._SHOWN],
            "left",
        )
        status = verdict("matched_records", "discrepant_pairs").alias("status")
        ledger_rows = col("matched_records").alias("ledger_rows")
        self.verdicts.append(
            batch_id,
            counts.select(*self._SHOWN, ledger_rows, "discrepant_pairs", status),
        )


class MatchRateMonitor:
    """Tracks the match rate per channel over sliding arrival-time windows that start at each UTC midnight.

    Counts accumulate in a stored table rather than in watermarked state, so late lines are never dropped.
    """

    _KEYS = ["window_start", "channel"]
    _COUNTS = "window_start date, channel string, bank_rows bigint, matched_rows bigint"

    def __init__(
        self, spark: SparkSession, folder: str, ledger: DataFrame, window_days: int = 7
    ):
        self.folder = folder
        self.ledger = KeyIndex(ledger.select(JOIN_KEY), JOIN_KEY)
        self.window_days = window_days
        self._counts = StoredTable(spark, f"{folder}/windows", self._COUNTS)

    def start(self, lines: DataFrame, every: str | None = None) -> StreamingQuery:
        return start_stream(
            lines.select(JOIN_KEY, "channel", "received_at"),
            self.folder,
            self._write,
            every=every,
        )

    def windows(self, expected_rate: float = EXPECTED_MATCH_RATE) -> DataFrame:
        """Return the match rate per window and channel, with ``alert`` set where it is below ``expected_rate``."""
        match_rate = col("matched_rows") / col("bank_rows")
        return self._counts.current(self._KEYS).withColumns(
            {"matched_share": match_rate, "alert": match_rate < expected_rate}
        )

    def _write(self, lines: DataFrame, batch_id: int) -> None:
        flagged = flag_unmatched(lines, self.ledger.rows_for(lines), [JOIN_KEY])
        daily = flagged.groupBy(to_utc_date("received_at").alias("day"), "channel")
        daily = daily.agg(
            count("*").alias("bank_rows"),
            count_if(~col("is_open")).alias("matched_rows"),
        )
        # Aggregate by day before exploding into windows to avoid replicating individual lines.
        window_starts = explode(sequence(date_sub("day", self.window_days - 1), "day"))
        windows = daily.withColumn("window_start", window_starts).groupBy(*self._KEYS)
        counts = windows.agg(
            *[F.sum(name).alias(name) for name in ("bank_rows", "matched_rows")]
        )
        self._counts.add_up(batch_id, counts, self._KEYS)
