"""Run load, validation and reconciliation steps, recording an audit event for each."""

from __future__ import annotations

import json
import logging
import uuid
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tieout.frames import create_local_frame, materialise, union_by_name
from tieout.operators.incremental import audit_table
from tieout.operators.reconciliation import (
    SUMMARY_COUNTS,
    Comparisons,
    Reconciliation,
    with_match_rate,
)
from tieout.operators.rules import Rule
from tieout.operators.validation import Rules, validate_all
from tieout.sources.files import detect_format, load_data
from tieout.sources.schemas import AUDIT_EVENT_SCHEMA
from tieout.sources.staging import materialize

logger = logging.getLogger(__name__)

SOURCE = "SOURCE"
TRANSFORMATION = "TRANSFORMATION"
VALIDATION = "VALIDATION"
RECONCILIATION = "RECONCILIATION"
RULE_CREATION = "RULE_CREATION"

FULL_RECONCILIATION = "full_reconciliation"

# Payload key that holds a copy of the row count, by event type.
_COUNT_KEYS = {SOURCE: "row_count", TRANSFORMATION: "output_row_count"}


def utc_now() -> datetime:
    return datetime.now(timezone.utc)


def new_run_id() -> str:
    """Generate a unique run ID that sorts by start time."""
    return f"run-{utc_now():%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


@dataclass(frozen=True)
class Tracked:
    """A DataFrame linked to the audit event that produced it."""

    rows: DataFrame
    dataset: str
    event_id: str


@dataclass
class _Event:
    event_type: str
    event_ts: datetime
    parent_ids: list[str]
    dataset: str
    payload: dict[str, Any]
    record_count: int | None = None
    rows: DataFrame | None = field(default=None, repr=False)


class AuditedRun:
    """A pipeline run that logs the lineage and metrics of each step.

    Auditing adds little overhead: validations and reconciliations already count their inputs, and the input events
    reuse those counts. Any missing row counts are computed when the events are requested.
    """

    def __init__(
        self,
        spark: SparkSession,
        run_id: str | None = None,
        clock: Callable[[], datetime] = utc_now,
    ):
        """Start a run. Event IDs are derived from ``run_id``, so a rerun with the same ID logs the same events."""
        self.spark = spark
        self.run_id = run_id or new_run_id()
        self.clock = clock
        self._events: dict[str, _Event] = {}

    @property
    def event_ids(self) -> list[str]:
        """The IDs of the events logged so far, in order."""
        return list(self._events)

    def load(
        self,
        path: str,
        file_format: str = "auto",
        schema: StructType | str | None = None,
        dataset: str | None = None,
        **options: Any,
    ) -> Tracked:
        """Call ``load_data`` with the given options and log a SOURCE event. ``dataset`` defaults to the file name.

        CSV and JSON inputs are materialized so that later steps don't parse them again.
        """
        file_format = (
            detect_format(self.spark, path) if file_format == "auto" else file_format
        )
        dataset = dataset or str(path).rstrip("/").rpartition("/")[2].partition(".")[0]
        df = load_data(self.spark, path, file_format, schema, **options)
        if file_format in ("csv", "json"):
            df = materialize(df)
        return self.source(df, dataset, str(path), file_format)

    def source(
        self, rows: DataFrame, dataset: str, path: str, source_type: str
    ) -> Tracked:
        """Log a SOURCE event for an already loaded DataFrame."""
        payload = {
            "source_path": path,
            "source_type": source_type,
            "column_count": len(rows.columns),
            "metadata": {"columns": dict(rows.dtypes)},
        }
        return Tracked(
            rows, dataset, self._log(SOURCE, [], dataset, payload, rows=rows)
        )

    def transform(
        self, parent: Tracked, transformation_type: str, rows: DataFrame, **details: Any
    ) -> Tracked:
        """Log a TRANSFORMATION event with ``parent`` as its input and ``rows`` as its output."""
        payload = {
            "transformation_type": transformation_type,
            "transformation_details": details,
        }
        return Tracked(
            rows,
            parent.dataset,
            self._log(TRANSFORMATION, [parent], parent.dataset, payload, rows=rows),
        )

    def create_rules(self, rules: Rules, dataset: str) -> None:
        """Log a RULE_CREATION event for each rule."""
        for rule in rules:
            self._log(
                RULE_CREATION,
                [],
                dataset,
                {"rule": {**Rule.of(rule).as_dict(), "dataset": dataset}},
            )

    def validate(self, table: Tracked, rules: Rules) -> DataFrame:
        """Eagerly validate a table, log a VALIDATION event and return the results."""
        return self.validate_all([table], {table.dataset: rules})

    def validate_all(
        self, tables: Sequence[Tracked], rules: Mapping[str, Rules]
    ) -> DataFrame:
        """Validate several tables at once against their dataset's rules and log a VALIDATION event for each."""
        rules = {
            table.dataset: [Rule.of(rule) for rule in rules.get(table.dataset, ())]
            for table in tables
        }
        results = materialise(
            validate_all({table.dataset: table.rows for table in tables}, rules)
        )
        result_rows = sorted(results.collect(), key=lambda row: row.rule_id)
        for table in tables:
            self._log_validation(
                table,
                rules[table.dataset],
                [row for row in result_rows if row.dataset == table.dataset],
            )
        return results

    def reconcile(
        self,
        source1: Tracked,
        source2: Tracked,
        keys: Sequence[str] | str,
        comparisons: Comparisons = (),
        **options,
    ) -> tuple[Reconciliation, DataFrame]:
        """Eagerly reconcile two sources, log a RECONCILIATION event and return the reconciliation and its summary."""
        reconciliation = Reconciliation(
            source1.rows, source2.rows, keys, comparisons, **options
        )
        counts = reconciliation.summary().first().asDict()
        self.set_count(source1, counts["total_records_source1"])
        self.set_count(source2, counts["total_records_source2"])
        return reconciliation, self.log_reconciliation(source1, source2, counts)

    def log_reconciliation(
        self,
        source1: Tracked,
        source2: Tracked,
        counts: Mapping[str, int],
        **details: Any,
    ) -> DataFrame:
        """Log a RECONCILIATION event from the matched, missing and discrepancy counts, and return its summary."""
        totals = {
            "total_records_source1": self.count(source1),
            "total_records_source2": self.count(source2),
        }
        metrics = {name: {**counts, **totals}[name] for name in SUMMARY_COUNTS}
        schema = ", ".join(f"{name} bigint" for name in metrics)
        summary = with_match_rate(
            create_local_frame(self.spark, [metrics.values()], schema)
        )
        payload = {
            "reconciliation_type": FULL_RECONCILIATION,
            "match_results": summary.first().asDict(),
            **details,
        }
        self._log(
            RECONCILIATION,
            [source1, source2],
            source1.dataset,
            payload,
            metrics["matched_records"],
        )
        return summary

    def set_count(self, table: Tracked, row_count: int) -> None:
        """Cache a known row count to avoid recomputing it."""
        self._events[table.event_id].record_count = row_count

    def count(self, table: Tracked) -> int:
        """Return the row count, computing it at most once per run."""
        if self._events[table.event_id].record_count is None:
            self.set_count(table, table.rows.count())
        return self._events[table.event_id].record_count

    def events(self) -> DataFrame:
        """Return the events logged so far, using the audit table schema."""
        self._count_the_rest()
        rows = []
        for seq, (event_id, event) in enumerate(self._events.items(), 1):
            count_field = (
                {_COUNT_KEYS[event.event_type]: event.record_count}
                if event.event_type in _COUNT_KEYS
                else {}
            )
            payload = _to_json({**event.payload, **count_field})
            event_fields = (
                event.event_type,
                event.event_ts,
                event.parent_ids,
                event.dataset,
                event.record_count,
            )
            rows.append((event_id, self.run_id, seq, *event_fields, payload))
        return create_local_frame(self.spark, rows, AUDIT_EVENT_SCHEMA)

    def report(self) -> dict[str, Any]:
        """Log and return event counts by type and the latest event. Timestamp ties resolve to the first one logged."""
        latest_id = max(
            self._events,
            key=lambda event_id: self._events[event_id].event_ts,
            default=None,
        )
        summary = {
            "events": dict(
                Counter(event.event_type for event in self._events.values())
            ),
            "latest_event_id": latest_id,
            "latest_event_type": latest_id and self._events[latest_id].event_type,
            "latest_event_ts": latest_id and self._events[latest_id].event_ts,
        }
        logger.info("Run %s: %s", self.run_id, _to_json(summary))
        return summary

    def save(self, path: str) -> DataFrame:
        """Finish the run: append its events to the audit table (idempotent per run ID) and return the stored events."""
        table = audit_table(self.spark, path)
        table.append(self.run_id, self.events().coalesce(1))
        self.report()
        return table.read_load(self.run_id)

    def _log_validation(
        self, table: Tracked, rules: Sequence[Rule], result_rows: Sequence[Row]
    ) -> None:
        if result_rows:
            self.set_count(table, result_rows[0].total_rows)
        fields = ("rule_name", "rule_type", "passed", "violations", "error")
        results = {
            "total_rows": self.count(table),
            "passed_rules": sum(row.passed for row in result_rows),
            "failed_rules": sum(not row.passed for row in result_rows),
            "rule_results": [
                {name: row[name] for name in fields} | {"column": row.target_column}
                for row in result_rows
            ],
        }
        payload = {
            "validation_rules": [rule.as_dict() for rule in rules],
            "validation_results": results,
        }
        self._log(VALIDATION, [table], table.dataset, payload, results["total_rows"])

    def _log(
        self,
        event_type: str,
        parents: Sequence[Tracked],
        dataset: str,
        payload: dict[str, Any],
        record_count: int | None = None,
        rows: DataFrame | None = None,
    ) -> str:
        event_id = str(
            uuid.uuid5(uuid.NAMESPACE_OID, f"{self.run_id}/{len(self._events) + 1}")
        )
        parent_ids = [parent.event_id for parent in parents]
        self._events[event_id] = _Event(
            event_type, self.clock(), parent_ids, dataset, payload, record_count, rows
        )
        return event_id

    def _count_the_rest(self) -> None:
        counts = [
            event.rows.agg(lit(event_id).alias("event_id"), F.count("*").alias("rows"))
            for event_id, event in self._events.items()
            if event.rows is not None and event.record_count is None
        ]
        for event_id, row_count in union_by_name(counts).collect() if counts else ():
            self._events[event_id].record_count = row_count


def _to_json(payload: Mapping[str, Any]) -> str:
    """Serialize to strict JSON, encoding dates, decimals and non-finite floats as strings."""
    return json.dumps(json.loads(json.dumps(payload, default=str), parse_constant=str))
