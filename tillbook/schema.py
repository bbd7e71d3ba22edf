"""Fixed schemas, keys and rules of the budget ledger and its request tables.

The ledger is an ownership tree in which every edge cascades on delete::

    users 1--0..1 budgets 1--* categories 1--* expenses
                          1--* deposits

Money is DECIMAL(12,2), times are zoneless timestamps, ids are BIGINT.  The
request tables hold raw form posts exactly as typed; amounts and category ids
in them are text and are read by the lenient rules in
:mod:`tillbook.functions.parsing`.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
MONEY_SUM = T.DecimalType(22, 2)

# Largest magnitude a DECIMAL(12,2) column can hold is just below 10^10.
MONEY_LIMIT = 10**10


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LEDGER_SCHEMAS: dict[str, T.StructType] = {
    "users": _schema(
        ("id", T.LongType()),
        ("username", T.StringType()),
        ("password", T.StringType()),
        ("date_time", T.TimestampNTZType()),
    ),
    "budgets": _schema(
        ("id", T.LongType()),
        ("user_id", T.LongType()),
        ("title", T.StringType()),
        ("balance", MONEY),
    ),
    "categories": _schema(
        ("id", T.LongType()),
        ("budget_id", T.LongType()),
        ("name", T.StringType()),
        ("amount", MONEY),
    ),
    "expenses": _schema(
        ("id", T.LongType()),
        ("category_id", T.LongType()),
        ("description", T.StringType()),
        ("amount", MONEY),
        ("date", T.TimestampNTZType()),
    ),
    "deposits": _schema(
        ("id", T.LongType()),
        ("budget_id", T.LongType()),
        ("amount", MONEY),
        ("date_time", T.TimestampNTZType()),
    ),
}

LEDGER_TABLES: tuple[str, ...] = ("users", "budgets", "categories", "expenses", "deposits")

_POST = (("seq", T.LongType()), ("posted_at", T.TimestampNTZType()))

REQUEST_SCHEMAS: dict[str, T.StructType] = {
    "sign_ins": _schema(*_POST, ("username", T.StringType())),
    "signups": _schema(
        *_POST,
        ("username", T.StringType()),
        ("password", T.StringType()),
        ("budget_title", T.StringType()),
    ),
    "budget_posts": _schema(*_POST, ("user_id", T.LongType()), ("title", T.StringType())),
    "category_posts": _schema(
        *_POST,
        ("action", T.StringType()),
        ("category_id", T.StringType()),
        ("budget_id", T.LongType()),
        ("category_name", T.StringType()),
        ("category_amount", T.StringType()),
    ),
    "expense_posts": _schema(
        *_POST,
        ("category_id", T.StringType()),
        ("description", T.StringType()),
        ("amount", T.StringType()),
    ),
    "deposit_posts": _schema(
        *_POST,
        ("action", T.StringType()),
        ("budget_id", T.LongType()),
        ("deposit_amount", T.StringType()),
    ),
    "removals": _schema(*_POST, ("budget_id", T.LongType()), ("user_id", T.LongType())),
}

SEQ_SCHEMA = _schema(("seq", T.LongType()))

REQUEST_TABLES: tuple[str, ...] = tuple(REQUEST_SCHEMAS)

# Columns declared NOT NULL, per table (the id is always present).
REQUIRED: dict[str, tuple[str, ...]] = {
    "users": ("username", "password"),
    "budgets": ("user_id", "title", "balance"),
    "categories": ("budget_id", "name", "amount"),
    "expenses": ("category_id", "description", "amount"),
    "deposits": ("budget_id", "amount", "date_time"),
}

# Columns declared UNIQUE besides the id.  Category names are unique across
# all budgets, not per budget.
UNIQUE: dict[str, tuple[str, ...]] = {
    "users": ("username", "password"),
    "budgets": ("user_id", "title"),
    "categories": ("name",),
    "expenses": (),
    "deposits": (),
}

# Character limits of varchar columns.
TEXT_LIMITS: dict[str, dict[str, int]] = {"users": {"username": 24, "password": 50}}

# Foreign keys: child table -> (column, parent table).
PARENTS: dict[str, tuple[str, str]] = {
    "budgets": ("user_id", "users"),
    "categories": ("budget_id", "budgets"),
    "expenses": ("category_id", "categories"),
    "deposits": ("budget_id", "budgets"),
}

# Column defaults of inserts.  ``None`` stands for the time of the insert.
# Only an omitted column takes its default; an explicit NULL stays NULL.
DEFAULTS: dict[str, dict[str, object]] = {
    "users": {"date_time": None},
    "budgets": {"balance": "0.00"},
    "categories": {},
    "expenses": {"description": "", "amount": "0.00", "date": None},
    "deposits": {"amount": "0.00", "date_time": None},
}

REJECT_SCHEMA = _schema(
    ("seq", T.LongType()),
    ("table", T.StringType()),
    ("rule", T.StringType()),
    ("column", T.StringType()),
)


@dataclass(frozen=True)
class Ledger:
    """The five ledger tables as one immutable value.

    ``high_water`` holds, per table, the largest id ever handed out when it is
    known (ids are never reused, so a deleted top id must not come back).
    ``folder`` is where the tables were read from; marks stored there are
    read only when an id is needed.  Missing marks fall back to ``max(id)``.
    """

    users: DataFrame
    budgets: DataFrame
    categories: DataFrame
    expenses: DataFrame
    deposits: DataFrame
    high_water: dict[str, int] = field(default_factory=dict)
    folder: str | None = None

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in LEDGER_TABLES}

    def with_tables(self, **tables: DataFrame) -> "Ledger":
        return replace(self, **tables)

    def with_high_water(self, **marks: int) -> "Ledger":
        merged = dict(self.high_water)
        merged.update(marks)
        return replace(self, high_water=merged)
