"""Rule-based table validation and key-based reconciliation on Spark, with an audit trail for both."""

from tieout.operators.audit import AuditedRun, Tracked
from tieout.operators.books import Books
from tieout.operators.comparisons import Comparison, UnusableComparison
from tieout.operators.reconciliation import Reconciliation, with_gate
from tieout.operators.rules import Rule
from tieout.operators.validation import RowRules, scorecard, validate, validate_all
from tieout.session import build_session
from tieout.sources.exports import export_results, read_export
from tieout.sources.files import load_data
from tieout.sources.stored import StoredTable

__all__ = [
    "AuditedRun",
    "Books",
    "Comparison",
    "Reconciliation",
    "RowRules",
    "Rule",
    "StoredTable",
    "Tracked",
    "UnusableComparison",
    "build_session",
    "export_results",
    "load_data",
    "read_export",
    "scorecard",
    "validate",
    "validate_all",
    "with_gate",
]
