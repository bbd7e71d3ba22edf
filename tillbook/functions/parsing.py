"""Reading typed form text into amounts and ids.

Form posts carry amounts and ids as raw text.  The forms read them
leniently: skip leading white space, take the longest numeric prefix, and
treat anything without such a prefix as zero.  ``1,200.50`` therefore reads as
1 and ``$5`` as 0.  Paths in URLs, on the other hand, must be whole integers.

Every reader is a chain of built-in expressions (``regexp_extract``,
``regexp_replace``, ``try_cast``) so it runs in the JVM with code generation;
``try_cast`` turns an overflow into NULL rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.schema import MONEY

# Longest numeric prefix of an amount: optional sign; digits or a point and
# digits; digit runs joined by single underscores; an optional fraction; an
# optional exponent.  Leading ASCII white space is skipped.  Java's \d and \s
# are ASCII-only here, so non-ASCII digits do not count.
AMOUNT_PREFIX = r"^\s*([+-]?(?:\d+(?:_\d+)*(?:\.\d+(?:_\d+)*)?|\.\d+(?:_\d+)*)(?:[eE][+-]?\d+)?)"

# Longest integer prefix of an id: optional sign, digit runs joined by single
# underscores.
ID_PREFIX = r"^\s*([+-]?\d+(?:_\d+)*)"

# A whole integer id: optional sign and ASCII digits, surrounded only by
# white space.
STRICT_ID = r"^\s*([+-]?\d+)\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _prefix(text: Column, pattern: str) -> Column:
    found = F.regexp_extract(F.coalesce(text, F.lit("")), pattern, 1)
    found = F.regexp_replace(found, "_", "")
    return F.when(found == "", F.lit("0")).otherwise(found)


def lenient_amount(text: Column | str) -> Column:
    """Numeric prefix rounded half away from zero to cents; no prefix reads 0.00.

    NULL text reads 0.00.  The result is NULL when the rounded value does not
    fit DECIMAL(12,2), i.e. its magnitude reaches 10^10.
    """
    found = _prefix(_col(text), AMOUNT_PREFIX)
    # Zero and numbers far below a cent, whose exponents a cast may not take.
    tiny = found.rlike(r"^[+-]?[0.]+([eE].*)?$") | found.rlike(r"[eE]-0*[1-9]\d{3,}$")
    return F.when(tiny, F.lit("0")).otherwise(found).try_cast(MONEY)


def lenient_id(text: Column | str) -> Column:
    """Integer prefix of the text; no prefix, empty or NULL reads 0.

    NULL when the integer lies outside the 64-bit signed range.
    """
    return _prefix(_col(text), ID_PREFIX).try_cast("bigint")


def strict_id(text: Column | str) -> Column:
    """A whole integer after trimming white space, else NULL (a format error)."""
    found = F.regexp_extract(_col(text), STRICT_ID, 1)
    return F.when(_col(text).isNotNull() & (found != ""), found.try_cast("bigint"))
