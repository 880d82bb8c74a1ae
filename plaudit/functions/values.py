"""Parsing of exported strings into typed values. Malformed values become null and never raise."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_match(raw: Column, pattern: str) -> Column:
    """Return the value if it fully matches ``pattern``, otherwise null."""
    return F.when(raw.rlike(rf"\A(?:{pattern})\z"), raw)


def plain_decimal(raw: Column) -> Column:
    """Parse a number such as ``-12.5``. Exponents, decimal commas, spaces and ``NaN`` yield null."""
    return full_match(raw, r"-?[0-9]+(?:\.[0-9]+)?").cast("double")


def whole_count(raw: Column) -> Column:
    """Parse a non-negative integer of at most 18 digits, which always fits in a long."""
    return full_match(raw, "[0-9]{1,18}").cast("long")


def parse_term_score(raw: Column) -> Column:
    """Parse a lexicon score: an optional sign and up to nine digits, which always fits in an int."""
    return full_match(raw, "[+-]?[0-9]{1,9}").cast("int")


def parse_categories(categories: Column | str) -> Column:
    """Split a comma-separated list, trimming spaces and dropping empty and duplicate items."""
    items = F.split(F.trim(categories), " *, *")
    return F.array_distinct(F.array_remove(items, ""))


def row_digest(columns: Sequence[str]) -> Column:
    """Compute a 32-byte SHA-256 hash of string columns for comparing rows.

    Each value is length-prefixed, so nulls and column boundaries are encoded unambiguously.
    """
    prefixed_values = (
        f"coalesce(concat(octet_length({name}), ':', {name}), '-')" for name in columns
    )
    return F.expr(f"unhex(sha2(concat({', '.join(prefixed_values)}), 256))")


def is_malformed(raw: Column, parsed: Column) -> Column:
    """Return whether a non-null raw value failed to parse."""
    return raw.isNotNull() & parsed.isNull()


def assert_valid_row(
    is_invalid: Column, error_message: str, row_id: Column | str
) -> Column:
    """Build a filter predicate that passes valid rows and fails the job on the first invalid row.

    As a filter, the check runs even if the checked column is pruned from the result.
    """
    message = F.concat_ws(" ", F.lit(error_message), row_id)
    return F.assert_true(~is_invalid, message).isNull()


def with_pushdown_barrier(expression: Column) -> Column:
    """Wrap an expensive expression so that downstream filters reuse its result.

    Catalyst inlines a projected expression into each filter that it pushes down, but does not push
    filters into a generator.
    """
    return F.explode(F.array(expression))
