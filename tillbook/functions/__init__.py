"""Reusable column helpers: display text, labels, lenient parsing, LIKE analysis."""

from tillbook.functions.formatting import (
    balance_status,
    date_text,
    deposit_type,
    stored_length,
    time_text,
)
from tillbook.functions.parsing import lenient_amount, lenient_id, strict_id

__all__ = [
    "balance_status",
    "date_text",
    "deposit_type",
    "lenient_amount",
    "lenient_id",
    "stored_length",
    "strict_id",
    "time_text",
]
