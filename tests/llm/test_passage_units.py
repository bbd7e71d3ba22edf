"""Repeated passages against a search of all earlier texts, clause by clause."""

import random

from tillbook.llm import passages


def repeats(texts, min_words):
    """Runs of clauses that an earlier text, or an earlier place, holds: ``{text: [(start, end, words)]}``."""
    seen, found = {}, {}
    for doc, text in enumerate(texts):
        run = None
        for at, clause in enumerate(passages.CLAUSE.finditer(text or "")):
            words = tuple(clause[0].lower().split())
            first = seen.setdefault(words, (doc, at))
            if first == (doc, at):
                run = None
            elif run is None:
                run = [clause.start(), clause.end(), len(words)]
                found.setdefault(doc, []).append(run)
            else:
                run[1:] = clause.end(), run[2] + len(words)
    found = {doc: [tuple(r) for r in runs if r[2] >= min_words] for doc, runs in found.items()}
    return {doc: runs for doc, runs in found.items() if runs}


def test_passages_equal_a_search_of_all_earlier_texts(spark):
    draw = random.Random(8)
    pool = [" ".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=draw.randint(5, 12))) for _ in range(150)]
    texts = [". ".join(draw.choices(pool, k=draw.randint(1, 9))) + "." for _ in range(60)] + [None, "", "..."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {}
    for row in passages.repeated_passages(docs).orderBy("doc_id", "start").collect():
        got.setdefault(row.doc_id, []).append((row.start, row.end, row.n_words))
        assert row.first_doc_id <= row.doc_id
    assert got == repeats(texts, 20) and len(got) > 10
