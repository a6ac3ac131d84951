"""Configuration-driven validation and reconciliation of any two inputs."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field, fields
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tieout.frames import run_concurrently, union_by_name
from tieout.operators.audit import AuditedRun
from tieout.operators.reconciliation import (
    EXPECTED_MATCH_RATE,
    SUMMARY_COLUMNS,
    Comparisons,
    Reconciliation,
)
from tieout.operators.rules import Rule, load_stored_rules
from tieout.operators.validation import REQUIRED_PASS_RATE, Rules
from tieout.plans.common import (
    CASH_BOOK,
    CASH_KEY,
    CASH_STATEMENT,
    MANUAL_ENTRIES,
    RULES,
    resolve_output_dir,
)
from tieout.sources.exports import export_results
from tieout.sources.schemas import LEDGER
from tieout.sources.tables import read_table, get_table_path

SOURCES = ("source1", "source2")


@dataclass(frozen=True)
class RunSettings:
    """Validation and reconciliation settings. ``rules`` and ``schemas`` are keyed by source1 and source2.

    Schemas are DDL strings. An input without one uses its embedded schema or falls back to schema inference.
    """

    keys: Sequence[str]
    comparisons: Comparisons = ()
    rules: dict[str, Rules] = field(default_factory=dict)
    schemas: dict[str, str] = field(default_factory=dict)
    validation_threshold: float = REQUIRED_PASS_RATE
    match_threshold: float = EXPECTED_MATCH_RATE

    def __post_init__(self):
        if isinstance(self.keys, str) or not self.keys:
            raise ValueError("The keys must be a list of one or more column names")
        if unknown_sources := {*self.rules, *self.schemas} - set(SOURCES):
            raise ValueError(
                f"Rules and schemas go under source1 and source2, not {sorted(unknown_sources)}"
            )

    @classmethod
    def read(cls, path: str) -> RunSettings:
        """Load settings from a JSON file keyed by field name, with rules and comparisons in serialized form."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if unknown_keys := set(config) - {setting.name for setting in fields(cls)}:
            raise ValueError(f"Unknown settings in {path}: {sorted(unknown_keys)}")
        return cls(**{"keys": (), **config})


def reconcile_by_settings(
    spark: SparkSession,
    source1_path: str,
    source2_path: str,
    settings: RunSettings,
    output_dir: str,
) -> DataFrame:
    """Load, validate and reconcile two inputs in any supported format, and return a single-row report.

    Rule failures do not abort the run or drop rows, but a missing join key column raises an error. Overwrites
    ``rule_results``, ``exceptions`` (missing records and discrepancies) and ``report``, and logs events to ``audit``.
    """
    run = AuditedRun(spark)
    inputs = [
        run.load(
            path,
            schema=settings.schemas.get(source),
            dataset=source,
            required=settings.keys,
        )
        for source, path in zip(SOURCES, (source1_path, source2_path))
    ]
    prefixes = tuple(f"{source}_" for source in SOURCES)
    recon = Reconciliation(
        *[tracked.rows for tracked in inputs],
        settings.keys,
        settings.comparisons,
        prefixes=prefixes,
    )
    rule_results_df = run.validate_all(inputs, settings.rules)
    export_results(rule_results_df.coalesce(1), f"{output_dir}/rule_results")
    classified_df, observation = recon.observed()
    export_results(recon.exceptions(classified_df), f"{output_dir}/exceptions")
    summary_df = run.log_reconciliation(
        *inputs, observation.get, keys=list(settings.keys)
    )
    run.save(f"{output_dir}/audit")

    rule_results = rule_results_df.collect()
    pass_flags_by_source = [
        [row.passed for row in rule_results if row.dataset == source]
        for source in SOURCES
    ]
    pass_rates = [
        sum(pass_flags) / max(len(pass_flags), 1) for pass_flags in pass_flags_by_source
    ]
    report_df = summary_df.select(
        *[
            lit(rate).alias(f"{source}_pass_rate")
            for source, rate in zip(SOURCES, pass_rates)
        ],
        lit(min(pass_rates) >= settings.validation_threshold).alias(
            "validation_passed"
        ),
        *SUMMARY_COLUMNS[2:],
        (col("match_rate") >= settings.match_threshold).alias("match_passed"),
    )
    return export_results(report_df, f"{output_dir}/report", "json")


def configured_reconciliation_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the same reconciliation with two configurations: cash statement vs. cash book, and ledger vs. journal."""
    not_null_rules = [
        Rule("not_null", name) for name in (CASH_KEY, "amount", "entry_date")
    ]
    cash_settings = RunSettings(
        [CASH_KEY], ["amount", "entry_date"], dict.fromkeys(SOURCES, not_null_rules)
    )
    journal_settings = RunSettings(
        ["gl_transaction_id", "currency"],
        ["debit_amount", "credit_amount"],
        dict(
            zip(
                SOURCES,
                load_stored_rules(
                    read_table(spark, data_dir, RULES), LEDGER, MANUAL_ENTRIES
                ).values(),
            )
        ),
        validation_threshold=0.70,
    )
    output_root = resolve_output_dir(spark, output_dir)

    def run_reconciliation(name: str, settings: RunSettings, *tables: str) -> DataFrame:
        paths = [get_table_path(data_dir, table) for table in tables]
        report_df = reconcile_by_settings(
            spark, *paths, settings, f"{output_root}/{name}"
        )
        return report_df.select(lit(name).alias("run_name"), "*")

    runs = [
        ("cash", cash_settings, CASH_STATEMENT, CASH_BOOK),
        ("journal", journal_settings, LEDGER, MANUAL_ENTRIES),
    ]
    return union_by_name(
        run_concurrently(
            spark, [partial(run_reconciliation, *run_args) for run_args in runs]
        )
    )
