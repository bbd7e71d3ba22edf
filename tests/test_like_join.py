"""LIKE-pattern joins checked against a brute-force Python matcher."""

import itertools
import random
import re

from tillbook.operators.like_join import candidate_pairs, describe_patterns, first_match, like_matches


def _regex(pattern):
    """Brute-force reading of a LIKE pattern with backslash escapes; None matches nothing."""
    out, i = [], 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "\\":
            if i + 1 == len(pattern):
                return None
            out.append(re.escape(pattern[i + 1]))
            i += 2
            continue
        out.append(".*" if ch == "%" else "." if ch == "_" else re.escape(ch))
        i += 1
    return re.compile("".join(out), re.S)


# Made-up user names for the test, including wildcard characters, case and
# spacing variants, a decomposed accent and an empty name.
NAMES = ["axb", "a_b", "a b", "ab", "AXB", "a%b", "a\\b", "anna", "annabel", "bob", "bo", "",
         "zoe ", "zoe", "éva", "éva", "x_y_z", "aaa", "100%", "mia_lee"]
PATTERNS = ["a_b", "a\\_b", "axb", "%", "_", "__", "%_%", "a%", "%b", "%nn%", "a\\b", "a\\", "a\\\\b",
            "_x%", "%a_", "", "bo%", "zoe", "zoe_", "\\%", "100\\%", "%\\%", "_́va", "%_y_%", "aa%a"]


def test_like_matches_equal_brute_force(spark):
    users = spark.createDataFrame(list(enumerate(NAMES, start=1)), "uid bigint, name string")
    pats = spark.createDataFrame([(p,) for p in PATTERNS], "pattern string")
    got = {(r.pattern, r.uid) for r in like_matches(pats, "pattern", users, "name").collect()}
    expected = set()
    for p, (uid, name) in itertools.product(PATTERNS, enumerate(NAMES, start=1)):
        rx = _regex(p)
        if rx is not None and rx.fullmatch(name):
            expected.add((p, uid))
    assert got == expected


def test_first_match_takes_lowest_id(spark):
    rng = random.Random(3)
    names = ["".join(rng.choice("ab_%") for _ in range(rng.randint(0, 4))) for _ in range(80)]
    users = spark.createDataFrame(list(enumerate(names, start=1)), "uid bigint, name string")
    pats = spark.createDataFrame([(p,) for p in set(names)], "pattern string")
    got = {r.pattern: r.uid for r in first_match(pats, "pattern", users, "name", "uid").collect()}
    expected = {}
    for p in set(names):
        rx = _regex(p)
        hits = [uid for uid, n in enumerate(names, start=1) if rx is not None and rx.fullmatch(n)]
        if hits:
            expected[p] = min(hits)
    assert got == expected


def test_prebuilt_index_gives_the_same_matches(spark):
    from tillbook.operators.like_join import build_name_index

    users = spark.createDataFrame(list(enumerate(NAMES, start=1)), "uid bigint, name string")
    pats = spark.createDataFrame([(p,) for p in PATTERNS], "pattern string")
    index = build_name_index(users, "name", "uid")
    direct = {tuple(r) for r in first_match(pats, "pattern", users, "name", "uid").collect()}
    probed = {tuple(r) for r in first_match(pats, "pattern", users, "name", "uid", index).collect()}
    assert probed == direct


def test_candidates_grow_with_the_names(spark):
    # Made-up names that all start alike and hold an underscore, so each is a pattern.
    def candidates(n):
        names = spark.range(n).selectExpr("format_string('ada_lum%05d', id) as name")
        described = describe_patterns(names.withColumnRenamed("name", "pattern"), "pattern")
        return candidate_pairs(described, {"gap"}, names, "name").count()

    assert (candidates(200), candidates(2000)) == (200, 2000)
