"""Reconcile two feeds with a stream-stream join. A row is "missing" if no match arrives in time."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    isnotnull,
    isnull,
    lit,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from tieout.frames import create_local_frame, materialise, union_by_name
from tieout.functions.dates import to_utc_date
from tieout.operators.books import JOIN_KEY, Books
from tieout.operators.reconciliation import (
    MISSING_IN_SOURCE1,
    MISSING_IN_SOURCE2,
    pairing_status,
)
from tieout.operators.skew import (
    add_salt,
    broadcast_join,
    find_hot_keys,
    get_hot_key_threshold,
    lookup_join,
    get_max_slices,
    build_salt_layout,
)
from tieout.sources.staging import materialize
from tieout.sources.stored import StoredTable
from tieout.streaming.runner import make_stateful_writer, start_stream

_HEARTBEAT_SCHEMA = (
    "reference_number string, received_at timestamp, _left_salt int, _right_salt int"
)
_SALT_LAYOUT_SCHEMA = (
    "reference_number string, _slices int, _left_copy boolean, _right_copy boolean"
)
_RESULT_SCHEMA = (
    "status string, reference_number string, transaction_id string, gl_transaction_id string, "
    "bank_received_at timestamp, ledger_received_at timestamp"
)
_RESULT_COLUMNS = [field.split()[0] for field in _RESULT_SCHEMA.split(", ")]

_MAX_TIMESTAMP = datetime(9999, 1, 1, tzinfo=timezone.utc)


class StreamingReconciliation:
    """Matches rows with the same reference that arrive at most ``max_wait`` apart, in either order.

    Matches are appended to ``results`` immediately. An unmatched row is emitted and evicted from the join state once
    both feeds pass its wait window. Each feed must be ordered by ``received_at``, to within ``watermark_delay``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_wait: timedelta = timedelta(hours=168),
        watermark_delay: timedelta = timedelta(hours=1),
    ):
        self.spark = spark
        self.folder = folder
        self.max_wait = max_wait
        self.disorder = watermark_delay
        self.results = StoredTable(spark, f"{folder}/results", _RESULT_SCHEMA)
        self._heartbeats = StoredTable(spark, f"{folder}/heartbeats", _HEARTBEAT_SCHEMA)
        self._layout = StoredTable(
            spark, f"{folder}/hot_references", _SALT_LAYOUT_SCHEMA
        )

    def start(
        self, feeds: Books, history: Books | None = None, every: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Hot keys in ``history`` are salted to spread their state across tasks.

        The salt layout is fixed on the first start because the checkpointed state depends on it.
        """
        if not self._layout.has(0):
            hot_keys = (
                None
                if history is None
                else find_hot_keys([JOIN_KEY], history.statement, history.ledger)
            )
            self._layout.append(
                0,
                (
                    self._layout.read()
                    if hot_keys is None
                    else build_salt_layout(hot_keys, [JOIN_KEY])
                ),
            )
        salt_layout = materialise(self._layout.read())
        lines = feeds.statement.select(
            JOIN_KEY, "transaction_id", col("received_at").alias("bank_received_at")
        )
        postings = feeds.ledger.select(
            JOIN_KEY,
            "gl_transaction_id",
            col("received_at").alias("ledger_received_at"),
        )
        # Rows with a null join key can never match, so report them immediately.
        null_key_dfs = [
            df.where(isnull(JOIN_KEY)).withColumn("status", lit(status))
            for df, status in (
                (lines, MISSING_IN_SOURCE2),
                (postings, MISSING_IN_SOURCE1),
            )
        ]
        results = union_by_name(
            [self._join(lines, postings, salt_layout), *null_key_dfs]
        )
        write_batch = make_stateful_writer(
            self.results, partial(self._write, salt_layout)
        )
        return start_stream(results, self.folder, write_batch, every=every)

    def heartbeat(self, timestamp: datetime) -> None:
        """Mark both feeds complete up to ``timestamp``, so that rows expire even while a feed is idle."""
        # Negative salts ensure that heartbeats never match in the join.
        heartbeat_df = create_local_frame(
            self.spark, [("", timestamp, -1, -2)], _HEARTBEAT_SCHEMA
        )
        self._heartbeats.append(_format_heartbeat_name(timestamp), heartbeat_df)

    def close(self) -> None:
        """Mark both feeds as ended. Subsequent batches flush all remaining unmatched rows."""
        self.heartbeat(_MAX_TIMESTAMP)

    def replay(self, books: Books, *, close: bool = True) -> None:
        """Replay stored tables through the join as two feeds in arrival order, in batches of whole days.

        A later call resumes from the last replayed timestamp, even if the settings have changed. If ``close`` is
        false, the feeds stay open for rows added later. Raises ``ValueError`` if new rows fall in a period that was
        already replayed, or if there are any new rows after the feeds were closed.
        """
        lines = books.statement.select(
            JOIN_KEY, "transaction_id", "received_at", lit(True).alias("is_line")
        )
        postings = books.ledger.select(
            JOIN_KEY, "gl_transaction_id", "received_at", lit(False).alias("is_line")
        )
        arrivals = union_by_name([lines, postings])
        micros = unix_micros("received_at")
        # Write both sides of a period in one load, so an interruption can't leave one side ahead of the other.
        feed = StoredTable(self.spark, f"{self.folder}/replayed", arrivals.schema)
        replayed_count, last_replayed_micros = (
            feed.read().agg(count("*"), F.max(micros)).first()
        )
        pending = (
            arrivals.where(micros > last_replayed_micros)
            if replayed_count
            else arrivals
        )
        periods = _split_arrival_periods(
            pending, get_hot_key_threshold(self.spark) * get_max_slices(self.spark)
        )
        if (
            replayed_count
            and arrivals.where(micros <= last_replayed_micros).count() != replayed_count
        ):
            raise ValueError(
                "The tables have changed in a period that was already replayed; use a new folder"
            )
        if periods and self._heartbeats.has(_format_heartbeat_name(_MAX_TIMESTAMP)):
            raise ValueError(
                "The tables have new rows, but the feeds are closed; use a new folder"
            )

        def process_available() -> None:
            feeds = Books(
                feed.stream().where("is_line"), feed.stream().where("NOT is_line")
            )
            self.start(feeds, books).awaitTermination()

        if len(periods) > 1:
            # Range-partition by arrival time so that each period can skip the other periods' files.
            pending = materialize(
                pending.withColumn("micros", micros).repartitionByRange("micros")
            )
            micros = col("micros")
        for start_micros, end_micros in periods:
            feed.append(
                len(feed.loads()),
                pending.where(micros.between(start_micros, end_micros)).drop("micros"),
            )
            process_available()
        if close:
            self.close()
        if feed.loads() and (close or not periods):
            process_available()

    def _join(
        self, lines: DataFrame, postings: DataFrame, salt_layout: DataFrame
    ) -> DataFrame:
        left = self._clocked(lines, salt_layout, "left", "bank_received_at").alias(
            "line"
        )
        right = self._clocked(
            postings, salt_layout, "right", "ledger_received_at"
        ).alias("posting")
        interval = f"INTERVAL {self.max_wait.total_seconds():.0f} SECONDS"
        condition = (
            f"line.{JOIN_KEY} = posting.{JOIN_KEY} AND line._salt = posting._salt "
            f"AND ledger_received_at >= bank_received_at - {interval} AND ledger_received_at <= bank_received_at + {interval}"
        )
        return left.join(right, expr(condition), "full").select(
            pairing_status(
                isnotnull("bank_received_at"), isnotnull("ledger_received_at")
            ).alias("status"),
            *[
                coalesce(f"line.{name}", f"posting.{name}").alias(name)
                for name in (JOIN_KEY, "_salt")
            ],
            *_RESULT_COLUMNS[2:],
        )

    def _clocked(
        self, df: DataFrame, salt_layout: DataFrame, side: str, time_column: str
    ) -> DataFrame:
        """Salt one side of the join and add a watermark that both its rows and the heartbeats advance."""
        salted = add_salt(
            df.where(isnotnull(JOIN_KEY)), [JOIN_KEY], salt_layout, side
        ).drop(f"_{side}_copy")
        # Avoid literals here: they would make the state schema depend on which source had rows in the first batch.
        heartbeats = self._heartbeats.stream().selectExpr(
            JOIN_KEY, f"received_at AS {time_column}", f"_{side}_salt AS _salt"
        )
        return union_by_name([salted, heartbeats]).withWatermark(
            time_column, f"{self.disorder.total_seconds():.0f} seconds"
        )

    def _write(self, salt_layout: DataFrame, joined: DataFrame, batch_id: int) -> None:
        results = joined.where("_salt IS NULL OR _salt >= 0")
        if not salt_layout.isEmpty():
            results = _deduplicate_salted_rows(
                broadcast_join(results, salt_layout, [JOIN_KEY])
            )
        self.results.append(batch_id, results.select(*_RESULT_COLUMNS))


def _deduplicate_salted_rows(batch_df: DataFrame) -> DataFrame:
    """Report a replicated row as missing once, and only if no replica matched. All replicas expire in one batch."""
    is_unmatched_replica = expr(
        f"(status = '{MISSING_IN_SOURCE2}' AND _left_copy OR status = '{MISSING_IN_SOURCE1}' AND _right_copy) IS TRUE"
    )
    # A stateful batch must be computed only once. Unmatched replicas are read repeatedly, so materialize them too.
    observation = Observation()
    staged = materialize(
        batch_df.observe(
            observation, bool_or(is_unmatched_replica).alias("lone_copies")
        )
    )
    unmatched_replicas = (
        materialize(staged.where(is_unmatched_replica))
        if observation.get["lone_copies"]
        else staged.limit(0)
    )
    all_unmatched = (count_distinct("_salt") == F.max("_slices")).alias("all_lone")
    missing = (
        unmatched_replicas.groupBy(*_RESULT_COLUMNS)
        .agg(all_unmatched)
        .where("all_lone")
    )
    deduplicated = lookup_join(
        unmatched_replicas.where("_salt = 0"),
        missing,
        _RESULT_COLUMNS,
        "left_semi",
        null_is_value=True,
    )
    return union_by_name([staged.where(~is_unmatched_replica), deduplicated])


def _format_heartbeat_name(timestamp: datetime) -> str:
    return f"{timestamp:%Y%m%dT%H%M%S%f}"


def _split_arrival_periods(
    arrivals: DataFrame, rows_per_period: int
) -> list[tuple[int, int]]:
    """Group UTC days into periods of about ``rows_per_period`` rows and return inclusive bounds in microseconds."""
    micros = unix_micros("received_at")
    daily_stats = arrivals.groupBy(to_utc_date("received_at")).agg(
        F.min(micros), F.max(micros), count("*")
    )
    periods, period_row_count = [], rows_per_period
    for _, start_micros, end_micros, row_count in sorted(daily_stats.collect()):
        if period_row_count >= rows_per_period:
            periods.append((start_micros, end_micros))
            period_row_count = 0
        periods[-1] = (periods[-1][0], end_micros)
        period_row_count += row_count
    return periods
