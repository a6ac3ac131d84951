"""Audit events for uploaded files and their batches, built as DataFrame rows because there is one per file.

Each batch is a separate run, ``<run_id>-batch-<batch_id>``. An event starts as a draft with a ``step`` (its depth in
the run's lineage) and a ``label`` that distinguishes it from other events at that step. Its ID is derived from these.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    expr,
    floor,
    isnotnull,
    lit,
    md5,
    regexp_replace,
    size,
    struct,
    to_json,
    transform,
    when,
)

from tieout.frames import union_by_name
from tieout.functions.columns import total
from tieout.operators.audit import (
    FULL_RECONCILIATION,
    RECONCILIATION,
    SOURCE,
    TRANSFORMATION,
    VALIDATION,
)
from tieout.operators.ordering import OrderedGroups
from tieout.operators.reconciliation import SUMMARY_COLUMNS
from tieout.operators.skew import lookup_join
from tieout.sources.schemas import AUDIT_EVENT_SCHEMA, LEDGER, STATEMENT
from tieout.sources.staging import materialize
from tieout.sources.uploads import LOADED

# A side with more files than this is aggregated through a tree of events to keep the size of each event bounded.
MAX_PARENTS = 1_000

_BATCH_DATASET_KEYS = ["batch_id", "dataset"]


def set_aside(files: DataFrame) -> DataFrame:
    """Return the files that could not be loaded, each with its rejection ``reason``."""
    rejected = files.where(isnotnull("problem"))
    return rejected.select(
        "upload_id",
        "batch_id",
        "dataset",
        "file_name",
        "status",
        col("problem").alias("reason"),
    )


def source_events(files: DataFrame, run_id: str, logged_at: datetime) -> DataFrame:
    """Build one SOURCE event per loaded file."""
    return _finalize_events(_draft_source_events(files), run_id, logged_at)


def validation_events(
    files: DataFrame, results: DataFrame, run_id: str, logged_at: datetime
) -> DataFrame:
    """Build a SOURCE and a VALIDATION event per loaded file, joining ``results`` on ``upload_id``."""
    result_struct = expr(
        "struct(rule_id, rule_name, rule_type, target_column AS column, passed, violations, error)"
    )
    results_by_file = results.groupBy("upload_id").agg(
        array_sort(collect_list(result_struct)).alias("outcomes")
    )
    outcomes = coalesce("outcomes", array())
    passed_count = size(F.filter(outcomes, lambda outcome: outcome["passed"]))
    metrics = struct(
        col("record_count").alias("total_rows"),
        passed_count.alias("passed_rules"),
        (size(outcomes) - passed_count).alias("failed_rules"),
        outcomes.alias("rule_results"),
    )
    rule_fields = {"name": "rule_name", "type": "rule_type", "column": "column"}
    rules = transform(
        outcomes,
        lambda rule: struct(
            *[rule[field].alias(name) for name, field in rule_fields.items()]
        ),
    )
    sources = _draft_source_events(files)
    source_results = sources.join(results_by_file, "upload_id", "left").withColumn(
        "parent_ids", array(_event_id(run_id))
    )
    validations = _draft_events(
        source_results,
        VALIDATION,
        1,
        validation_rules=rules,
        validation_results=metrics,
    )
    return _finalize_events(
        union_by_name([sources, validations.drop("outcomes")]), run_id, logged_at
    )


def batch_events(
    files: DataFrame, summaries: DataFrame, run_id: str, logged_at: datetime
) -> DataFrame:
    """Build the SOURCE events, one TRANSFORMATION per side of each batch, and one RECONCILIATION per batch.

    A side's event records its total row count and descends from all its files. It is logged even if the side has no
    files, so a reconciliation always has two parents: the statement side, then the ledger side.
    """

    def aggregate_events(
        input_events: DataFrame, step: int, label: Column
    ) -> DataFrame:
        parent_ids = array_sort(
            collect_list(when(isnotnull("step"), _event_id(run_id)))
        )
        groups = input_events.groupBy(
            *_BATCH_DATASET_KEYS, label.cast("long").alias("label")
        )
        events = groups.agg(
            parent_ids.alias("parent_ids"), total("record_count").alias("record_count")
        )
        details = {
            "transformation_type": lit("combine_files"),
            "output_row_count": col("record_count"),
        }
        return _draft_events(
            events,
            TRANSFORMATION,
            step,
            transformation_details=struct("batch_id"),
            **details,
        )

    drafts = [_draft_source_events(files)]
    pending = (
        drafts[0]
        .where(col("dataset").isin(STATEMENT, LEDGER))
        .select(*_BATCH_DATASET_KEYS, "step", "label", "record_count")
    )
    while not (
        oversized_groups := pending.groupBy(*_BATCH_DATASET_KEYS)
        .count()
        .where(col("count") > MAX_PARENTS)
    ).isEmpty():
        ranked = (
            OrderedGroups(
                lookup_join(
                    pending, oversized_groups, _BATCH_DATASET_KEYS, "left_semi"
                ),
                _BATCH_DATASET_KEYS,
                ["label"],
            )
            .position("place")
            .rows
        )
        drafts.append(
            materialize(
                aggregate_events(
                    ranked, len(drafts), floor((col("place") - 1) / MAX_PARENTS)
                )
            )
        )
        pending = union_by_name(
            [
                lookup_join(
                    pending, oversized_groups, _BATCH_DATASET_KEYS, "left_anti"
                ),
                drafts[-1].select(*pending.columns),
            ]
        )
    step = len(drafts)
    both_sides = summaries.select(
        "batch_id", explode(lit([STATEMENT, LEDGER])).alias("dataset")
    )
    side_events = aggregate_events(union_by_name([pending, both_sides]), step, lit(0))
    parent_ids = array(
        *[
            _event_id(run_id, lit(step), lit(dataset), lit(0))
            for dataset in (STATEMENT, LEDGER)
        ]
    )
    matched_count = col("matched_records")
    event_columns = {
        "dataset": lit(STATEMENT),
        "label": lit(0),
        "parent_ids": parent_ids,
        "record_count": matched_count,
    }
    payload = {
        "reconciliation_type": lit(FULL_RECONCILIATION),
        "match_results": struct(*SUMMARY_COLUMNS),
    }
    reconciliations = _draft_events(
        summaries.withColumns(event_columns), RECONCILIATION, step + 1, **payload
    )
    return _finalize_events(
        union_by_name([*drafts, side_events, reconciliations]),
        run_id,
        logged_at,
        keys_like=files,
    )


def _draft_source_events(files: DataFrame) -> DataFrame:
    event_columns = {
        "label": col("upload_id"),
        "parent_ids": array().cast("array<string>"),
    }
    return _draft_events(
        files.where(col("status") == LOADED).withColumns(event_columns),
        SOURCE,
        0,
        source_path=col("path" if "path" in files.columns else "file_name"),
        source_type=col("file_format"),
        column_count=col("column_count"),
        row_count=col("record_count"),
        metadata=struct("upload_id", "batch_id", col("header").alias("columns")),
    )


def _draft_events(
    rows: DataFrame, event_type: str, step: int, **payload: Column
) -> DataFrame:
    payload_json = to_json(
        struct(*[value.alias(name) for name, value in payload.items()])
    )
    return rows.withColumns(
        {"event_type": lit(event_type), "step": lit(step), "payload": payload_json}
    )


def _event_id(run_id: str, *key_columns: Column) -> Column:
    """Return the ID of the current draft event, or of the event in its batch with the given step, dataset and label."""
    digest = md5(
        concat_ws(
            "/", lit(run_id), "batch_id", *(key_columns or ("step", "dataset", "label"))
        )
    )
    return regexp_replace(digest, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5")


def _finalize_events(
    drafts: DataFrame,
    run_id: str,
    logged_at: datetime,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    ordered_events = OrderedGroups(
        drafts, ["batch_id"], ["step", "label", "dataset"], keys_like=keys_like
    ).position("seq")
    batch_run_id = concat(lit(f"{run_id}-batch-"), col("batch_id").cast("string"))
    audit_columns = {
        "event_id": _event_id(run_id),
        "run_id": batch_run_id,
        "event_ts": lit(logged_at),
    }
    return ordered_events.rows.withColumns(audit_columns).select(
        *AUDIT_EVENT_SCHEMA.names
    )
