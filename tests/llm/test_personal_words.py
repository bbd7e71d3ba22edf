"""Which words disclose a shared mail domain or network, against plain counts."""

import math
import random
from collections import Counter, defaultdict

from tillbook.llm import personal


def told(texts, threshold):
    """The disclosing words by the definition, one text and one entity at a time."""
    held = {t: {n for kind, a, b in personal.find_base(t) for n in personal.named(kind, t[a:b])} for t in set(texts)}
    words = {t: {w.lower() for w in personal.WORD.findall(t)} for t in held}
    copies, found = Counter(texts), set()
    word_count, entity_count, both = Counter(), Counter(), defaultdict(list)
    for t, n in copies.items():
        word_count.update({w: n for w in words[t]})
        entity_count.update({e: n for e in held[t]})
        for entity in held[t]:
            for word in words[t]:
                both[entity, word].append(n)
    for (entity, word), counts in both.items():
        chance = entity_count[entity] / len(texts)
        share = (sum(counts) - max(counts) + chance) / (word_count[word] - max(counts) + 1)
        gain, pairs = math.log(share / chance), sum(len(c) > 1 for c in both.values())
        proven = (sum(counts) - max(counts)) * gain >= math.log(pairs)
        if len(counts) > 1 and chance < 0.5 and gain >= -threshold * math.log(chance) and proven:
            found.add(word)
    return found


def test_words_that_tell_a_domain_or_network_equal_plain_counts(spark):
    # Invented contact details.
    draw, names = random.Random(4), ["".join(p) for p in zip("abcdefghijklmnop" * 9, "qrstuvwxyz" * 15, "lmnopqrstuv" * 14)]
    texts = []
    for i in range(400):
        text = " ".join(draw.choices(names, k=8)) + " Common"
        if i % 9 == 0:
            text += f" guild{'abc'[i % 3]}master u{i}@club{i % 3}.example.com"
        if i % 20 == 0:
            text += f" rackroom 10.1.2.{i % 250}"
        texts += [text] * (1 + 4 * (i % 50 == 0))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = told(texts, 0.8)
    assert "rackroom" in want and "common" not in want
    for at_once in (200_000, 5):
        rows = personal.find_personal_data(docs, words_at_once=at_once).collect()
        assert len(rows) == len(texts)
        for row in rows:
            text = texts[row.doc_id]
            spans = [(m.start(), m.end()) for m in personal.WORD.finditer(text) if m[0].lower() in want
                     and not any(s.start < m.end() and m.start() < s.end for s in row.spans)]
            assert [(s.start, s.end) for s in row.words] == spans
