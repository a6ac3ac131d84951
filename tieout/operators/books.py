"""A container for a bank statement and a general ledger, with their default reconciliation settings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.functions.money import CENT, net_amount
from tieout.operators.comparisons import Comparison
from tieout.operators.preparation import with_net_amount
from tieout.operators.reconciliation import Comparisons, Reconciliation, unpaired

JOIN_KEY = "reference_number"

# Compare absolute amounts because some branches omit the sign of a debit.
STANDARD_COMPARISONS = (
    Comparison("amount", "net_amount", "abs", CENT),
    Comparison("currency"),
    Comparison("description"),
    Comparison("transaction_date", "posting_date", name="date"),
)


@dataclass(frozen=True)
class Books:
    """The statement (source 1) and the ledger (source 2), using the schemas in ``tieout.sources.schemas``."""

    statement: DataFrame
    ledger: DataFrame

    def reconcile(
        self, comparisons: Comparisons = STANDARD_COMPARISONS, **options
    ) -> Reconciliation:
        """Add ``net_amount`` to the ledger, then reconcile the statement against it by reference number."""
        return Reconciliation(
            self.statement,
            with_net_amount(self.ledger),
            JOIN_KEY,
            comparisons,
            **options,
        )

    def open(self) -> Books:
        """Return each side's open items: rows whose reference is null or missing from the other side."""
        return Books(
            unpaired(self.statement, self.ledger, [JOIN_KEY]),
            unpaired(self.ledger, self.statement, [JOIN_KEY]),
        )

    def items(self) -> tuple[DataFrame, DataFrame]:
        """Project both sides to one schema: ``id``, ``day``, unsigned ``magnitude``, the join key and ``currency``."""
        bank_lines = self.statement.select(
            "transaction_id", "transaction_date", F.abs("amount"), JOIN_KEY, "currency"
        )
        postings = self.ledger.select(
            "gl_transaction_id",
            "posting_date",
            F.abs(net_amount()),
            JOIN_KEY,
            "currency",
        )
        return tuple(
            df.toDF("id", "day", "magnitude", JOIN_KEY, "currency")
            for df in (bank_lines, postings)
        )
