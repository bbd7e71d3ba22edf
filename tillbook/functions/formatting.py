"""Column helpers that turn stored values into the text and labels pages show.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none goes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels of a deposit row.  The pages' own spelling of the negative
# label is kept by default; the corrected spelling is available on request.
DEPOSIT_LABEL = "Deposit"
WITHDRAWAL_LABEL = "Withrawl"
WITHDRAWAL_LABEL_CORRECTED = "Withdrawal"

# Three-way sign of a budget balance.
SURPLUS, DEFICIT, EVEN = "surplus", "deficit", "even"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_text(ts: Column | str) -> Column:
    """Calendar date of a zoneless timestamp as ``MM/DD/YYYY``; NULL stays NULL.

    Built from the date fields rather than ``date_format`` so the session time
    zone never shifts the value.
    """
    ts = _col(ts)
    return F.when(
        ts.isNotNull(),
        F.format_string("%02d/%02d/%04d", F.month(ts), F.dayofmonth(ts), F.year(ts)),
    )


def time_text(ts: Column | str) -> Column:
    """Time of day as 24-hour ``HH:MM:SS``, fraction dropped (not rounded)."""
    ts = _col(ts)
    return F.when(
        ts.isNotNull(),
        F.format_string("%02d:%02d:%02d", F.hour(ts), F.minute(ts), F.floor(F.second(ts)).cast("int")),
    )


def deposit_type(amount: Column | str, corrected: bool = False) -> Column:
    """``Deposit`` for a positive amount, otherwise the withdrawal label (0.00 too)."""
    other = WITHDRAWAL_LABEL_CORRECTED if corrected else WITHDRAWAL_LABEL
    return F.when(_col(amount) > 0, F.lit(DEPOSIT_LABEL)).otherwise(F.lit(other))


def balance_status(balance: Column | str) -> Column:
    """``surplus`` above zero, ``deficit`` below, ``even`` at exactly zero."""
    b = _col(balance)
    return F.when(b > 0, F.lit(SURPLUS)).when(b < 0, F.lit(DEFICIT)).otherwise(F.lit(EVEN))


def stored_length(text: Column | str) -> Column:
    """Length in code points after dropping trailing U+0020 spaces only.

    This is how a ``varchar(n)`` column measures a value: excess trailing
    spaces are trimmed, while tabs and other white space count.
    """
    return F.char_length(F.rtrim(_col(text)))
