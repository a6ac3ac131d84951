"""Money is exact: decimal(18,2) for single amounts and decimal(38,2) for totals."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, log2

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(38,2)"
CENT = Decimal("0.01")


def net_amount(
    debit_column: str = "debit_amount", credit_column: str = "credit_amount"
) -> Column:
    """Return a posting's signed amount (debit minus credit), or null if either is null."""
    return col(debit_column) - col(credit_column)


def sum_money(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL_TYPE)


def magnitude_bucket(amount: Column) -> Column:
    """Assign an amount to an integer bucket by its absolute value on a log2 scale."""
    return floor(log2(F.abs(amount) + 1))
