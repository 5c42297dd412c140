"""Column expressions shared by the operators: parsing, defaults, keys and rounding."""

from ledgerwatch.functions.expressions import (
    default_category,
    event_time_from_text,
    positive,
    round_half_up,
    strict_event_time_from_text,
    transaction_key,
    trim_space,
)

__all__ = [
    "default_category",
    "event_time_from_text",
    "positive",
    "round_half_up",
    "strict_event_time_from_text",
    "transaction_key",
    "trim_space",
]
