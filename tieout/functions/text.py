"""Text normalisation for references and descriptions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    trim,
    upper,
)


def clean_key(reference: Column | str) -> Column:
    """Strip everything except ASCII letters and digits from a reference and convert it to uppercase."""
    return upper(regexp_replace(reference, "[^A-Za-z0-9]+", ""))


def normalise_text(text: Column | str) -> Column:
    """Lowercase the text, collapse each run of punctuation and whitespace to a single space, and trim it."""
    return trim(regexp_replace(lower(text), r"[^\p{L}\p{M}\p{N}]+", " "))


def payee(description: Column | str) -> Column:
    """Extract the full, normalised counterparty name from a payment description.

    Expects a capitalised name followed by a lowercase payment purpose. If the description doesn't match this
    format, the entire description is used as the name.
    """
    return normalise_text(
        regexp_replace(description, r"(?s)^(\P{L}*+\P{Ll}.*?)\s\p{Ll}\P{Lu}*$", "$1")
    )


def words(text: Column | str) -> Column:
    """Split text into lowercase words. Numbers are excluded because invoice numbers don't identify a payee."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(r"[\p{L}\p{M}]+"), 0)
