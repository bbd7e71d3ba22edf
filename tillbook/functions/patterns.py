"""SQL LIKE patterns typed as user names, analysed with built-in expressions.

Sign-in and sign-up look names up with ``LIKE``: ``%`` matches any run of
characters, ``_`` exactly one, and a backslash makes the next character
literal.  A pattern that ends in a lone backslash matches nothing.

Spark's own ``LIKE`` refuses a backslash before an ordinary character, so
:func:`canonical_pattern` first drops such backslashes (the character was
literal anyway).  The other helpers describe a pattern so a join can find
candidate names by equality before the exact ``LIKE`` test runs:

* its literal runs (the text between wildcards, escapes removed),
* its literal prefix and suffix,
* whether it has a ``%`` and how many ``_`` it has, which bound the length of
  any matching name.

Lengths and substrings are counted in code points, as ``LIKE`` counts them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ESCAPE = "\\"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ends_in_lone_escape(pattern: Column | str) -> Column:
    """True when the pattern ends with an odd run of backslashes."""
    return _col(pattern).rlike(r"(?s)(^|[^\\])(\\\\)*\\\z")


def canonical_pattern(pattern: Column | str) -> Column:
    """Drop backslashes that escape ordinary characters; keep ``\\%``, ``\\_``, ``\\\\``."""
    return F.regexp_replace(_col(pattern), r"(?s)(\\[%_\\])|\\(.)", "$1$2")


def literal_runs(canonical: Column | str) -> Column:
    """Array of the literal runs between wildcards, with escapes removed."""
    runs = F.regexp_extract_all(_col(canonical), F.lit(r"(?s)((?:\\.|[^%_\\])+)"), 1)
    return F.transform(runs, lambda r: F.regexp_replace(r, r"(?s)\\(.)", "$1"))


def wildcards(canonical: Column | str) -> Column:
    """The pattern's unescaped wildcards only, in order (e.g. ``%_%``)."""
    return F.regexp_replace(_col(canonical), r"(?s)\\.|[^%_]", "")


def starts_with_wildcard(canonical: Column | str) -> Column:
    return _col(canonical).rlike(r"^[%_]")


def ends_with_wildcard(canonical: Column | str) -> Column:
    return _col(canonical).rlike(r"(?s)(^|[^\\])(\\\\)*[%_]$")


def like(text: Column | str, canonical: Column | str) -> Column:
    """Exact, case-sensitive ``LIKE`` of a text against a canonical pattern."""
    return F.like(_col(text), _col(canonical), F.lit(ESCAPE))
