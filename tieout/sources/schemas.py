"""Schemas of the files and tables shared between jobs."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STATEMENT = "bank_statement"
LEDGER = "general_ledger"

_STRING = StringType()
_MONEY = DecimalType(18, 2)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


STATEMENT_FILE_SCHEMA = _build_schema(
    transaction_id=_STRING,
    transaction_date=DateType(),
    description=_STRING,
    amount=_MONEY,
    balance=_MONEY,
    reference_number=_STRING,
    transaction_type=_STRING,
    channel=_STRING,
    currency=_STRING,
)

LEDGER_FILE_SCHEMA = _build_schema(
    gl_transaction_id=_STRING,
    posting_date=DateType(),
    account_code=_STRING,
    account_name=_STRING,
    debit_amount=_MONEY,
    credit_amount=_MONEY,
    description=_STRING,
    reference_number=_STRING,
    currency=_STRING,
    source_document=_STRING,
)

FILE_SCHEMAS = {STATEMENT: STATEMENT_FILE_SCHEMA, LEDGER: LEDGER_FILE_SCHEMA}

# Stored tables extend the file schema with an arrival timestamp.
TABLE_SCHEMAS = {
    dataset: StructType([*schema, StructField("received_at", TimestampType())])
    for dataset, schema in FILE_SCHEMAS.items()
}

AUDIT_EVENT_SCHEMA = _build_schema(
    event_id=_STRING,
    run_id=_STRING,
    seq=LongType(),
    event_type=_STRING,
    event_ts=TimestampType(),
    parent_ids=ArrayType(_STRING),
    dataset=_STRING,
    record_count=LongType(),
    payload=_STRING,
)
