"""Structured Streaming jobs over the request tables."""

from tillbook.streaming.jobs import (
    stream_budget_balances,
    stream_category_posts,
    stream_category_spend,
    stream_deposit_balances,
    stream_expense_posts,
    stream_sign_in_budgets,
    stream_signups,
)

__all__ = [
    "stream_budget_balances",
    "stream_category_posts",
    "stream_category_spend",
    "stream_deposit_balances",
    "stream_expense_posts",
    "stream_sign_in_budgets",
    "stream_signups",
]
