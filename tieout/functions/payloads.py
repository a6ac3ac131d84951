"""Typed access to audit event JSON payloads, which may be missing, truncated or contain unexpected types."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    get,
    lit,
    nullif,
    schema_of_variant,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

# Maps each SQL type to a regex for the JSON types it accepts, using Spark's variant type names.
_JSON_TYPES = {
    "string": "^STRING",
    "boolean": "^BOOLEAN",
    "int": "^BIGINT",
    "bigint": "^BIGINT",
    "double": "^(BIGINT|DECIMAL|DOUBLE)",
}


def parse_payload(spark: SparkSession, payload_column: str = "payload") -> Column:
    """Parse the payload as a variant, returning null unless it is exactly one JSON value.

    Enables ``spark.sql.variant.allowDuplicateKeys`` on the session, since JSON allows duplicate keys but Spark
    rejects them by default. The last value of a duplicate key is kept.

    Spark's parser ignores trailing content after the first value. To detect it, the payload is wrapped in a JSON
    array with its own hash appended as a sentinel. The sentinel is at index 1 only if the payload is a single value.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    sentinel = xxhash64(payload_column)
    wrapped = try_parse_json(
        concat(lit("["), payload_column, lit(","), sentinel.cast("string"), lit("]"))
    )
    validated = F.filter(
        array(wrapped),
        lambda parsed: try_variant_get(parsed, "$[1]", "bigint") == sentinel,
    )
    return try_variant_get(get(validated, 0), "$[0]", "variant")


def get_payload_value(payload: Column | str, path: str, data_type: str) -> Column:
    """Extract the value at a dotted path, or null if missing or of another JSON type (``"3"`` is not a number)."""
    value = try_variant_get(payload, f"$.{path}", "variant")
    return when(
        schema_of_variant(value).rlike(_JSON_TYPES[data_type]),
        value.try_cast(data_type),
    )


def get_payload_json(payload: Column | str, path: str) -> Column:
    """Extract a value of any type at a dotted path as a JSON string, or null if it is missing or JSON null."""
    return nullif(
        to_json(try_variant_get(payload, f"$.{path}", "variant")), lit("null")
    )


def is_json_object(payload: Column | str) -> Column:
    """Check whether a parsed payload is a JSON object."""
    return try_variant_get(payload, "$", "map<string, variant>").isNotNull()
