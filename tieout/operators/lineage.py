"""Audit log queries: event summaries, dataset trends, lineage tracing and integrity checks.

A log may contain duplicate events; every function counts each event once. Payloads can be large, so the required
fields are extracted before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    try_add,
    try_divide,
    try_variant_get,
    unix_micros,
    when,
)

from tieout.frames import union_by_name
from tieout.functions.columns import holds, labels_where, total
from tieout.functions.payloads import (
    is_json_object,
    parse_payload,
    get_payload_json,
    get_payload_value,
)
from tieout.operators.audit import RECONCILIATION, SOURCE, VALIDATION
from tieout.operators.graph import shortest_hops
from tieout.operators.ordering import OrderedGroups
from tieout.operators.reconciliation import EXPECTED_MATCH_RATE
from tieout.operators.skew import lookup_join
from tieout.sources.exports import export_results
from tieout.sources.staging import materialize

# Timestamp ties are broken by the order in which the events were logged.
LOG_ORDER = ["event_ts", "run_id", "seq", "event_id"]


def parse_events(log: DataFrame, event_type: str | None = None) -> DataFrame:
    """Parse payloads into the variant column ``document`` (null if malformed), optionally filtering by event type."""
    events = log if event_type is None else log.where(col("event_type") == event_type)
    return events.withColumn("document", parse_payload(log.sparkSession))


def payload_field(path: str, data_type: str) -> Column:
    """Extract a field from a parsed payload, aliased to the last segment of its dotted path."""
    return get_payload_value("document", path, data_type).alias(path.rpartition(".")[2])


def is_failed_validation() -> Column:
    """Return whether a parsed event is a validation with at least one failed rule."""
    return holds(
        (col("event_type") == VALIDATION)
        & (payload_field("validation_results.failed_rules", "double") > 0)
    )


def flatten_events(log: DataFrame) -> DataFrame:
    """Return one row per event with its ``step_no`` within the run, first two parents and main payload fields."""
    detail_cols = [
        get("parent_ids", 0).alias("first_parent"),
        get("parent_ids", 1).alias("second_parent"),
        payload_field("source_path", "string"),
        payload_field("column_count", "int"),
        payload_field("transformation_type", "string"),
        payload_field("validation_results.failed_rules", "int"),
        payload_field("match_results.match_rate", "double"),
        payload_field("rule.name", "string").alias("rule_name"),
    ]
    events = (
        parse_events(log)
        .select("event_id", "run_id", "event_type", "event_ts", "seq", *detail_cols)
        .distinct()
    )
    steps = (
        OrderedGroups(events, ["run_id"], ["seq", "event_id"], keys_like=log)
        .position("step")
        .rows
    )
    return (
        steps.withColumn("seq", col("step").cast("int"))
        .withColumnRenamed("seq", "step_no")
        .drop("step")
    )


def summarize_event_types(log: DataFrame) -> DataFrame:
    """Return the event count and latest event per type, plus a total row (null type) even for an empty log."""
    events = log.select("event_type", *LOG_ORDER).distinct()
    per_type = events.groupBy("event_type").agg(
        count("*").alias("events"), F.min(_latest_first_sort_key()).alias("latest")
    )
    overall = per_type.agg(
        total("events").alias("events"), F.min("latest").alias("latest")
    )
    return union_by_name([per_type, overall]).selectExpr(
        "event_type",
        "events",
        "latest.event_id AS latest_event_id",
        "latest.event_ts AS latest_ts",
    )


def get_latest_event(log: DataFrame) -> DataFrame:
    """Return the event with the latest timestamp. Ties go to the event logged first."""
    return log.orderBy(desc("event_ts"), *LOG_ORDER[1:]).limit(1)


def export_events(log: DataFrame, path: str) -> DataFrame:
    """Write deduplicated events as JSON Lines, overwriting any previous export, and return the data read back.

    An empty log writes nothing, leaving any previous export in place.
    """
    return log if log.isEmpty() else export_results(log.distinct(), path, "json")


def rule_history(log: DataFrame) -> DataFrame:
    """Return check, failure, error and violation counts and the latest outcome for each dataset and rule."""
    results = try_variant_get(
        "document", "$.validation_results.rule_results", "array<variant>"
    )
    exploded = parse_events(log, VALIDATION).select(
        "dataset", *LOG_ORDER, posexplode(results).alias("place", "result")
    )
    checks = exploded.select(
        "dataset",
        *LOG_ORDER,
        "place",
        get_payload_value("result", "rule_name", "string").alias("rule_name"),
        get_payload_value("result", "passed", "boolean").alias("passed"),
        get_payload_value("result", "violations", "bigint").alias("violations"),
        get_payload_json("result", "error").isNotNull().alias("has_error"),
    ).distinct()
    latest_check = F.min(_latest_first_sort_key("place", "passed"))
    return checks.groupBy("dataset", "rule_name").agg(
        count("*").alias("checks"),
        count_if(~col("passed")).alias("failures"),
        count_if("has_error").alias("errors"),
        total("violations").alias("total_violations"),
        F.max("event_ts").alias("last_checked_at"),
        latest_check["passed"].alias("last_passed"),
    )


def match_rate_trend(
    log: DataFrame, expected_rate: float = EXPECTED_MATCH_RATE
) -> DataFrame:
    """Return each dataset's match rate history, with the previous rate and the streak below ``expected_rate``."""
    rates = parse_events(log, RECONCILIATION).select(
        "dataset", *LOG_ORDER, payload_field("match_results.match_rate", "double")
    )
    # Materialize to block predicate pushdown, which would cause each payload to be parsed several times.
    rates = materialize(rates).where("dataset IS NOT NULL AND match_rate IS NOT NULL")
    by_dataset = (
        OrderedGroups(rates.distinct(), ["dataset"], LOG_ORDER, keys_like=rates)
        .position("place")
        .previous("previous", ["match_rate"])
        .group_sum("events", lit(1))
        .running_max(
            "last_good", when(col("match_rate") >= expected_rate, col("place"))
        )
    )
    return by_dataset.rows.selectExpr(
        "event_id",
        "dataset",
        "event_ts",
        "match_rate",
        "previous.match_rate AS previous_rate",
        "place - coalesce(last_good, 0) AS runs_below",
        "place = events AS is_latest",
    )


def detect_source_drift(log: DataFrame) -> DataFrame:
    """Compare each load with the dataset's previous load. A drop in row count may indicate a truncated file."""
    drift_flags = {"column_count": "columns_changed", "source_type": "format_changed"}
    loads = parse_events(log.where(isnotnull("dataset")), SOURCE)
    load_stats = loads.select(
        "dataset",
        *LOG_ORDER,
        "record_count",
        *[get_payload_json("document", key).alias(key) for key in drift_flags],
    )
    by_dataset = OrderedGroups(
        load_stats.distinct(), ["dataset"], LOG_ORDER, keys_like=loads
    )
    with_previous = by_dataset.previous(
        "previous", ["event_id", "record_count", *drift_flags]
    ).rows.where(isnotnull("previous"))
    return with_previous.select(
        "event_id",
        "dataset",
        col("previous.event_id").alias("previous_event_id"),
        "record_count",
        col("previous.record_count").alias("previous_count"),
        try_divide("record_count", "previous.record_count").alias("count_ratio"),
        *[
            (col(key) != col(f"previous.{key}")).alias(name)
            for key, name in drift_flags.items()
        ],
    )


def check_log_integrity(log: DataFrame) -> DataFrame:
    """Run integrity checks on the log and return one row per event and ``finding``.

    * ``unknown_parent``: a parent is missing from the log.
    * ``before_parent``: the event is older than a parent.
    * ``bad_payload``: the payload is not a valid JSON object.
    * ``seq_gap``: the previous sequence number is missing from the run.
    * ``count_mismatch``: a reconciliation's total for a source differs from that parent's row count.
    """
    findings = [
        _check_parent_integrity(log),
        parse_events(log)
        .where(~is_json_object("document"))
        .select("event_id", lit("bad_payload").alias("finding")),
        _find_sequence_gaps(log).select("event_id", lit("seq_gap").alias("finding")),
    ]
    return union_by_name(findings).distinct()


def find_upstream_sources(log: DataFrame) -> DataFrame:
    """Return every SOURCE upstream of each reconciliation, at any depth and across runs, with the minimum ``hops``."""
    sources = log.where(col("event_type") == SOURCE).selectExpr(
        "event_id AS node", "dataset AS source_dataset"
    )
    reachable = shortest_hops(_parent_edges(log), sources).toDF(
        "event_id", "source_event_id", "hops"
    )
    reconciliations = (
        log.where(col("event_type") == RECONCILIATION).select("event_id").distinct()
    )
    upstream = lookup_join(reachable, reconciliations, ["event_id"], "left_semi")
    datasets = sources.withColumnRenamed("node", "source_event_id").distinct()
    with_dataset = lookup_join(
        upstream, datasets, ["source_event_id"], keys_like=reachable
    )
    return with_dataset.select("event_id", "source_event_id", "source_dataset", "hops")


def trace_failure_impact(log: DataFrame) -> DataFrame:
    """Return events whose data failed validation (suspects) and their descendants, each with its nearest suspect."""
    events = log.select("event_id", "event_type").distinct()
    failed_ids = (
        parse_events(log, VALIDATION)
        .where(is_failed_validation())
        .select(explode("parent_ids").alias("event_id"))
    )
    suspects = failed_ids.distinct().join(events, "event_id", "left_semi").toDF("node")
    nearest = shortest_hops(_parent_edges(log), suspects, nearest_only=True)
    impacted = nearest.toDF("event_id", "suspect_event_id", "hops")
    return events.join(impacted, "event_id").select(
        "event_id", "event_type", "hops", "suspect_event_id"
    )


def _latest_first_sort_key(*extra_cols: str) -> Column:
    """Build a struct that sorts the latest event first. Ties go to the event logged first."""
    return struct((-unix_micros("event_ts")).alias("age"), *LOG_ORDER, *extra_cols)


def _parent_edges(log: DataFrame) -> DataFrame:
    return log.select(
        col("event_id").alias("node"), explode("parent_ids").alias("next")
    )


def _check_parent_integrity(log: DataFrame) -> DataFrame:
    # Only reconciliation payloads need to be parsed.
    parsed = log.withColumn(
        "document",
        when(col("event_type") == RECONCILIATION, parse_payload(log.sparkSession)),
    )
    totals = array(
        *[
            payload_field(f"match_results.total_records_source{side}", "double")
            for side in (1, 2)
        ]
    )
    exploded_parents = posexplode("parent_ids").alias("place", "parent")
    edges = parsed.select(
        "event_id", "event_ts", totals.alias("totals"), exploded_parents
    )
    parents = log.selectExpr(
        "event_id AS parent", "event_ts AS parent_ts", "record_count AS parent_count"
    ).distinct()
    checks = {
        "unknown_parent": isnull("parent_ts"),
        "before_parent": col("event_ts") < col("parent_ts"),
        "count_mismatch": get("totals", col("place")) != col("parent_count"),
    }
    finding = explode(labels_where(checks.items()))
    return lookup_join(edges, parents, ["parent"]).select(
        "event_id", finding.alias("finding")
    )


def _find_sequence_gaps(log: DataFrame) -> DataFrame:
    successors = log.select("run_id", try_add("seq", lit(1)).alias("seq")).distinct()
    return lookup_join(
        log.select("event_id", "run_id", "seq").where("seq > 1"),
        successors,
        ["run_id", "seq"],
        "left_anti",
    )
