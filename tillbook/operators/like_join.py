"""Joining typed name patterns to stored names by SQL ``LIKE``, without a cross join.

Names typed at sign-in act as ``LIKE`` patterns, so ``a_b`` can find ``axb``.
Testing every pattern against every name costs patterns x names.  Instead each
pattern gets one *candidate key*, a condition every matching name must meet
and that can be tested by equality, and each name is indexed under every key
it could meet:

==========  ==================================  ===============================
kind        pattern side                        name side
==========  ==================================  ===============================
``eq``      no wildcard: the text itself        the name
``gap``     only ``_``: all literal characters  the name without the characters at
            and the places of the wildcards     those places, if its length fits
``p1-p3``   literal prefix: its first k chars   first k chars of the name
``s1-s3``   literal suffix: its last k chars    last k chars of the name
``g1-g3``   a literal run inside: k chars of it every distinct k-gram of the name
``len``     wildcards only: each allowed length the name's length
==========  ==================================  ===============================

(k is the run length capped at 3.)  The equi-join on ``(kind, key)`` yields a
superset of the matches, and the exact ``LIKE`` test then filters it, so the
result is exact.  The name side only builds the index kinds some pattern
needs.  User names often hold an underscore, which makes them patterns; under
``gap`` each meets only the names that differ at that place, so the candidates
grow with the names.  Hot keys (many names starting with ``a``) are handled by adaptive
execution, which broadcasts a small pattern side at run time or splits skewed
partitions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillbook.functions.patterns import (
    canonical_pattern,
    ends_in_lone_escape,
    ends_with_wildcard,
    like,
    literal_runs,
    starts_with_wildcard,
    wildcards,
)
from tillbook.session import materialize

_CANON = "_like_canon"
_KIND = "_like_kind"
_KEY = "_like_key"
_MIN = "_like_min_len"
_ANY = "_like_open"  # pattern has a % so longer names can match
_GAPS = "_like_gaps"  # places of the pattern's _ wildcards, from 1
_DESCRIPTION = (_KIND, _KEY, _CANON, _MIN, _ANY, _GAPS)


def _gap_key(gaps: Column, literals: Column) -> Column:
    return F.concat(F.array_join(gaps.cast("array<string>"), ","), F.lit(":"), literals)


def describe_patterns(patterns: DataFrame, pattern_col: str, gaps: bool = True) -> DataFrame:
    """Add the canonical pattern and its candidate key; drop patterns matching nothing.

    Without ``gaps``, patterns are keyed as a prebuilt :class:`NameIndex` holds the names.
    """
    p = F.col(pattern_col)
    valid = patterns.where(p.isNotNull() & ~ends_in_lone_escape(p))
    d = valid.withColumn(_CANON, canonical_pattern(p))
    runs = literal_runs(_CANON)
    wild = wildcards(_CANON)
    n_under = F.length(wild) - F.length(F.regexp_replace(wild, "_", ""))
    run_chars = F.aggregate(runs, F.lit(0), lambda acc, r: acc + F.char_length(r))
    prefix = F.when(~starts_with_wildcard(_CANON), F.try_element_at(runs, F.lit(1)))
    suffix = F.when(~ends_with_wildcard(_CANON), F.try_element_at(runs, F.lit(-1)))
    longest = F.try_element_at(
        F.array_sort(
            F.transform(runs, lambda r: F.struct((-F.char_length(r)).alias("l"), r.alias("r")))
        ),
        F.lit(1),
    ).getField("r")

    def keyed(text: Column, kind: str, from_end: bool = False) -> tuple[Column, Column]:
        k = F.least(F.lit(3), F.char_length(text))
        key = F.substring(text, -k, k) if from_end else F.substring(text, F.lit(1), k)
        return F.concat(F.lit(kind), k.cast("string")), key

    pk, pkey = keyed(prefix, "p")
    sk, skey = keyed(suffix, "s", from_end=True)
    gk, gkey = keyed(longest, "g")
    characters = F.regexp_extract_all(F.col(_CANON), F.lit(r"(?s)(\\.|.)"), 1)
    places = F.filter(F.sequence(F.lit(1), F.greatest(F.size(characters), F.lit(1))),
                      lambda i: F.get(characters, i - 1) == "_")
    no_wild = F.length(wild) == 0
    has_prefix = F.coalesce(F.char_length(prefix), F.lit(0)) > 0
    has_suffix = F.coalesce(F.char_length(suffix), F.lit(0)) > 0
    has_run = F.size(runs) > 0
    has_gaps = F.lit(gaps) & has_run & (F.instr(wild, "%") == 0)

    kind = (
        F.when(no_wild, F.lit("eq"))
        .when(has_gaps, F.lit("gap"))
        .when(has_prefix, pk)
        .when(has_suffix, sk)
        .when(has_run, gk)
        .otherwise(F.lit("len"))
    )
    key = (
        F.when(no_wild, F.coalesce(F.try_element_at(runs, F.lit(1)), F.lit("")))
        .when(has_gaps, _gap_key(places, F.array_join(runs, "")))
        .when(has_prefix, pkey)
        .when(has_suffix, skey)
        .when(has_run, gkey)
    )
    return (
        d.withColumn(_KIND, kind)
        .withColumn(_KEY, key)
        .withColumn(_MIN, run_chars + n_under)
        .withColumn(_ANY, F.instr(wild, "%") > 0)
        .withColumn(_GAPS, places)
    )


def _tagger(kind: str):
    def tag(x: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), x.alias("key"))

    return tag


def _name_index(texts: DataFrame, text_col: str, kinds: set[str]) -> DataFrame:
    """One row per (name, kind, key) for the index kinds in ``kinds``."""
    t = F.col(text_col)
    n = F.char_length(t)
    entries: list[Column] = []
    for kind in sorted(kinds):
        if kind == "eq":
            entries.append(F.array(F.struct(F.lit(kind).alias("kind"), t.alias("key"))))
        elif kind == "len":
            entries.append(F.array(F.struct(F.lit(kind).alias("kind"), n.cast("string").alias("key"))))
        else:
            k = int(kind[1:])
            if kind[0] == "p":
                keys = F.array(F.substring(t, 1, k))
            elif kind[0] == "s":
                keys = F.array(F.substring(t, -k, k))
            else:
                keys = F.array_distinct(
                    F.transform(F.sequence(F.lit(1), n - k + 1), lambda i: F.substring(t, i, k))
                )
            keys = F.when(n >= k, keys).otherwise(F.array().cast("array<string>"))
            entries.append(F.transform(keys, _tagger(kind)))
    indexed = texts.withColumn("_like_entry", F.explode(F.flatten(F.array(*entries))))
    return indexed.withColumn(_KIND, F.col("_like_entry.kind")).withColumn(
        _KEY, F.col("_like_entry.key")
    ).drop("_like_entry")


def _gap_index(texts: DataFrame, text_col: str, described: DataFrame) -> DataFrame:
    """Every name under each set of wildcard places that some pattern of its length has."""
    t = F.col(text_col)
    places = described.where(F.col(_KIND) == "gap").select(F.col(_MIN).alias("_length"), _GAPS).distinct()
    met = texts.join(places, F.char_length(t) == F.col("_length"))
    literals = F.transform(
        F.sequence(F.lit(1), F.char_length(t)),
        lambda i: F.when(F.array_contains(_GAPS, i), "").otherwise(F.substring(t, i, F.lit(1))))
    return (met.withColumn(_KIND, F.lit("gap")).withColumn(_KEY, _gap_key(F.col(_GAPS), F.array_join(literals, "")))
            .drop("_length", _GAPS))


def _length_keys(described: DataFrame, max_len: int) -> DataFrame:
    """Wildcard-only patterns expanded to every name length they allow."""
    upper = F.when(F.col(_ANY), F.greatest(F.lit(max_len), F.col(_MIN))).otherwise(F.col(_MIN))
    return described.withColumn(
        _KEY, F.explode(F.transform(F.sequence(F.col(_MIN), upper), lambda x: x.cast("string")))
    )


def _kinds(described: DataFrame) -> set[str]:
    """Candidate-key kinds present among the patterns (a handful of values)."""
    return {r[0] for r in described.select(_KIND).distinct().collect()}


def candidate_pairs(described: DataFrame, kinds: set[str], texts: DataFrame, text_col: str,
                    index: "NameIndex | None" = None) -> DataFrame:
    """Pairs of described patterns and texts that share a candidate key."""
    texts = texts.where(F.col(text_col).isNotNull())
    keyed = described
    if "len" in kinds:
        max_len = index.max_len if index else (texts.agg(F.max(F.char_length(text_col))).first()[0] or 0)
        keyed = described.where(F.col(_KIND) != "len").unionByName(
            _length_keys(described.where(F.col(_KIND) == "len"), int(max_len))
        )
    if index is not None:
        entries = index.entries.where(F.col(_KIND).isin(sorted(kinds)))
    elif kinds == {"gap"}:
        entries = _gap_index(texts, text_col, described)
    else:
        entries = _name_index(texts, text_col, kinds - {"gap"})
        if "gap" in kinds:
            entries = entries.unionByName(_gap_index(texts, text_col, described))
    return keyed.join(entries, [_KIND, _KEY], "inner")


def _pairs(described: DataFrame, kinds: set[str], texts: DataFrame, text_col: str,
           index: "NameIndex | None" = None) -> DataFrame:
    """Matching (pattern, text) rows for already described patterns."""
    pairs = candidate_pairs(described, kinds, texts, text_col, index)
    return pairs.where(like(text_col, _CANON)).drop(*_DESCRIPTION)


ALL_KINDS = frozenset({"eq", "p1", "p2", "p3", "s1", "s2", "s3", "g1", "g2", "g3", "len"})


@dataclass(frozen=True)
class NameIndex:
    """Every candidate key of a fixed set of names, built once and probed many times.

    ``entries`` holds the names exploded under all key kinds; ``per_length``
    the lowest id per name length, for wildcard-only patterns.
    """

    entries: DataFrame
    per_length: DataFrame
    max_len: int


def build_name_index(texts: DataFrame, text_col: str, id_col: str) -> NameIndex:
    """Index ``texts`` (``id_col``, ``text_col``) under every key kind, written once."""
    names = texts.select(id_col, text_col).where(F.col(text_col).isNotNull())
    entries = materialize(_name_index(names, text_col, set(ALL_KINDS)))
    per_length = materialize(
        names.groupBy(F.char_length(text_col).cast("string").alias(_KEY)).agg(F.min(id_col).alias(id_col))
    )
    max_len = per_length.agg(F.max(F.col(_KEY).cast("int"))).first()[0] or 0
    return NameIndex(entries=entries, per_length=per_length, max_len=int(max_len))


def like_matches(patterns: DataFrame, pattern_col: str, texts: DataFrame, text_col: str) -> DataFrame:
    """All (pattern row, text row) pairs where the text matches the pattern by ``LIKE``.

    Column names of the two inputs must not overlap.  The key kinds present
    are read with one small query before the join is planned, so the name
    side only builds the index entries some pattern can use.
    """
    described = describe_patterns(patterns, pattern_col)
    kinds = _kinds(described)
    if not kinds:
        return _empty_pairs(patterns, texts)
    return _pairs(described, kinds, texts, text_col)


def first_match(
    patterns: DataFrame, pattern_col: str, texts: DataFrame, text_col: str, id_col: str,
    index: NameIndex | None = None,
) -> DataFrame:
    """``(pattern, lowest id)`` over texts matching each distinct pattern.

    Wildcard-only patterns (``%``, ``__``) depend on length alone, so they are
    answered from the lowest id per length instead of from every pair.  A
    prebuilt ``index`` of ``texts`` (see :func:`build_name_index`) is probed
    instead of indexing the names again.
    """
    distinct = patterns.select(pattern_col).where(F.col(pattern_col).isNotNull()).distinct()
    described = describe_patterns(distinct, pattern_col, gaps=index is None)
    kinds = _kinds(described)
    spark = patterns.sparkSession
    result = spark.createDataFrame([], T.StructType([
        patterns.schema[pattern_col], T.StructField(id_col, texts.schema[id_col].dataType, True),
    ]))
    keyed_kinds = kinds - {"len"}
    if keyed_kinds:
        matched = _pairs(described.where(F.col(_KIND) != "len"), keyed_kinds,
                         texts.select(id_col, text_col), text_col, index)
        result = result.unionByName(matched.groupBy(pattern_col).agg(F.min(id_col).alias(id_col)))
    if "len" in kinds:
        if index is not None:
            per_len, max_len = index.per_length, index.max_len
        else:
            per_len = texts.where(F.col(text_col).isNotNull()).groupBy(
                F.char_length(text_col).cast("string").alias(_KEY)
            ).agg(F.min(id_col).alias(id_col))
            max_len = per_len.agg(F.max(F.col(_KEY).cast("int"))).first()[0] or 0
        by_len = (
            _length_keys(described.where(F.col(_KIND) == "len"), int(max_len))
            .join(per_len, _KEY, "inner")
            .groupBy(pattern_col)
            .agg(F.min(id_col).alias(id_col))
        )
        result = result.unionByName(by_len)
    return result


def _empty_pairs(patterns: DataFrame, texts: DataFrame) -> DataFrame:
    spark = patterns.sparkSession
    schema = patterns.schema
    for field in texts.schema.fields:
        schema = schema.add(field)
    return spark.createDataFrame([], schema)
