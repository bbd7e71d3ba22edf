"""Each corpus operator on small made-up rows, against plain Python or a stated result."""

import os
import random

import numpy as np
import pytest

import corpus_pipeline
from tillbook.llm import bpe, fingerprints, lines, mixing, near_text, passages, personal, sharding, toxicity, vectors

WORDS = [f"w{i}" for i in range(400)]
# A clashing column name stands for extra columns that the operators must ignore.
DOCS = "doc_id long, text string, source string, size string"


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    near = prose(2, 200).split()
    near[100] = "changed"
    rows = [(1, prose(1, 50), "a"), (2, prose(2, 200), "a"), (3, " ".join(near), "b"), (4, prose(2, 200), "b"),
            (5, None, None), (6, "", "b"), (7, "one", "a"), (8, "long " * 20_000, None), (9, prose(9, 60), "c"),
            (9, prose(9, 60), "c")]
    return spark.createDataFrame([(*r, "x") for r in rows], DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_shards_are_gapless_and_grow_only_into_the_new_shard(spark, docs, none):
    many = spark.range(3000).selectExpr("id as doc_id", "cast(id as string) as text")
    rows = sharding.shard_documents(many, 7).toPandas()
    assert rows.groupby("shard").slot.apply(lambda s: sorted(s) == list(range(len(s)))).all()
    assert ((rows.grown_shard == rows.shard) | (rows.grown_shard == 7)).all()
    grown = sharding.shard_documents(many, 8).toPandas().set_index("doc_id").shard
    assert (rows.set_index("doc_id").grown_shard.sort_index() == grown.sort_index()).all()
    assert sharding.shard_documents(docs, 3).count() == 10 and sharding.shard_documents(none, 3).count() == 0


def test_mix_meets_its_targets_and_repeats_at_most_three_times(docs, none):
    rows = mixing.mix_documents(docs, block_words=1).toPandas()
    assert (rows.taken <= 3 * rows["size"]).all()
    sums = rows.groupby(["source_size", "target"]).taken.sum().reset_index()
    assert (abs(sums.taken - sums.target) <= 1).all() and abs(sums.target.sum() - rows["size"].sum()) < 1e-6
    assert mixing.mix_documents(none).count() == 0


def test_shared_lines_stay_in_the_newest_document_only(spark):
    line = "This line is long enough to be compared, at forty letters."
    texts = [(i, f"own {i}\n{line.upper() if i % 2 else '  ' + line}\n") for i in range(6)] + [(9, None), (10, "")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    kept = {r.doc_id: (r.text, r.gone) for r in lines.keep_lines(
        docs, lines.shared_line_bitmaps(docs), dropped_as="gone").collect()}
    assert all(kept[i] == (f"own {i}\n", 1) for i in range(5))
    assert kept[5] == (texts[5][1], 0) and kept[9] == (None, 0) and kept[10] == ("", 0)


def test_toxicity_learns_marked_words_and_scores_held_out_texts(spark, docs, none):
    # Invented insults stand for toxic words.
    rows = [(prose(i, 40) + (" blargface snotbeak" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(200)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows[:150], "text string, toxic int"))
    new = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(rows[150:])], "doc_id long, text string")
    scored = {r.doc_id: r for r in toxicity.score_documents(new, model).collect()}
    assert all((scored[i].score >= 0.5) == bool(y) for i, (_, y) in enumerate(rows[150:]))
    worst = next(r for r in scored.values() if r.score >= 0.5)
    passage = worst.passages[0]
    assert rows[150 + worst.doc_id][0][passage.start:passage.end] == "blargface snotbeak"
    assert toxicity.score_documents(docs, model).count() == 10 and toxicity.score_documents(none, model).count() == 0


def test_maximal_segments_match_the_recursive_definition():
    def best(scores, low, high):
        spans = [(sum(scores[a:b]), -a, -b) for a in range(low, high) for b in range(a + 1, high + 1)]
        if not spans or max(spans)[0] <= 1e-9:
            return []
        total, a, b = max(spans, key=lambda s: (round(s[0], 9), -s[2] + s[1] < 0, s[1]))
        return [*best(scores, low, -a), (-a, -b - 1, round(total, 6)), *best(scores, -b, high)]

    for seed in range(60):
        draw = random.Random(seed)
        scores = [draw.uniform(0.6, 3) if draw.random() < 0.4 else -toxicity.GAP_COST for _ in range(14)]
        hits = [(i, s) for i, s in enumerate(scores) if s > 0]
        assert [(a, b, round(s, 6)) for a, b, s in toxicity.maximal_segments(hits)] == best(scores, 0, 14)


def test_repeated_passages_are_cut_from_later_documents(spark, none):
    shared = ". ".join(prose(i, 12) for i in range(5))
    docs = spark.createDataFrame([(1, "Start of one. " + shared + ". Its end."), (2, prose(77, 30) + ". " + shared + "."),
                                  (3, prose(78, 60)), (4, None)], "doc_id long, text string")
    found = passages.repeated_passages(docs)
    row, = found.collect()
    text = docs.where("doc_id = 2").first().text
    assert (row.doc_id, row.first_doc_id, row.n_words) == (2, 1, 60) and text[row.start:row.end].strip() == shared
    kept = {r.doc_id: r.text for r in passages.without_passages(docs, found).collect()}
    assert kept[2] == text[:row.start] + text[row.end:] and kept[4] is None and kept[3] == prose(78, 60)
    assert passages.repeated_passages(none).count() == 0


def test_passages_of_short_clauses_are_found(spark):
    shout = "! ".join(prose(5, 40).split()) + "!"
    talk = "Yes. No, never. " + prose(6, 17) + ". Not now."
    texts = [shout, shout, prose(7, 9) + ". " + talk + " " + prose(8, 9), prose(9, 9) + ". " + talk + " " + prose(10, 9),
             "ha! " * 50]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in passages.repeated_passages(docs).collect()}
    assert {i: (r.first_doc_id, r.n_words) for i, r in found.items()} == {1: (0, 40), 3: (2, 22), 4: (4, 46)}
    assert texts[3][found[3].start:found[3].end].strip() == talk.rstrip(".")


def test_fingerprints_tell_shared_text_and_find_the_next_document(docs, none):
    shown = docs.where("doc_id in (2, 3, 4, 9)").dropDuplicates(["doc_id"]).withColumn(
        "print", fingerprints.fingerprint(docs["text"]))
    rows = fingerprints.with_next(shown, "doc_id", ["doc_id", "print"]).withColumn(
        "near", fingerprints.likeness(shown["print"], fingerprints.F.col("next_print"))).collect()
    near = {(r.doc_id, r.next_doc_id): r.near for r in rows}
    assert set(near) == {(9, 4), (4, 3), (3, 2), (2, 9)}
    assert near[3, 2] > 0.8 and near[4, 3] > 0.8 and near[9, 4] < 0.1
    assert fingerprints.with_next(none, "doc_id", ["text"]).count() == 0


def test_fingerprints_of_long_texts_place_a_short_shared_passage(spark):
    passage = prose(90, 60)
    texts = [f"{prose(91, 5000)} {passage} {prose(92, 5000)}", f"{prose(93, 3000)} {passage} {prose(94, 4000)}"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    left, right = ({a["hash"]: a["at"] for a in r.print} for r in rows.select(
        fingerprints.fingerprint(rows["text"]).alias("print")).collect())
    shared = left.keys() & right.keys()
    assert len(shared) > 10 and {left[h] - right[h] for h in shared} == {2000}


def test_tokens_equal_those_of_the_tokenizers_library(docs, none):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    definition, library = bpe.read_definition(path), Tokenizer.from_file(path)
    odd = ["", " ", "It's 12 o'CLOCK!", "ΣΑΣ İ é é", "x\x1cy\x85z", "a<|endoftext|>B", "</w>", "日本語 text", "a" * 5000]
    codec = bpe.BpeCodec(definition)
    for text in odd:
        want = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(codec.encode(text), "<u4").tolist() == want
        assert codec.decode(codec.encode(text)) == library.decode(want, skip_special_tokens=False)
    assert bpe.encode_documents(docs, definition, decode=True).count() == 10
    assert bpe.encode_documents(none, definition).count() == 0


def test_vector_links_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    base = draw.normal(size=(40, 16))
    points = [*(b + draw.normal(size=16) * 0.03 for b in base for _ in range(4)), *draw.normal(size=(100, 16))]
    rows = [(i, [float(x) for x in p], i % 2) for i, p in enumerate(points)]
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 1), (903, rows[0][1], None)]
    found = vectors.near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int"))
    got = {r.vec_id: r.n_links for r in found.collect()}
    units = np.stack(points) / np.linalg.norm(np.stack(points), axis=1, keepdims=True)
    label = np.arange(len(points)) % 2
    links = ((units @ units.T >= 0.98) & (label[:, None] == label)).sum(axis=1) - 1
    assert [got[i] for i in range(len(points))] == links.tolist() and all(got[i] == 0 for i in range(900, 904))


def test_near_copies_form_one_component(docs, none):
    rows = {r.doc_id: (r.component_id, r.kept) for r in near_text.near_duplicates(docs).collect()}
    assert rows == {1: (1, True), 2: (2, True), 3: (2, False), 4: (2, False), 5: (5, True), 6: (6, True),
                    7: (7, True), 8: (8, True), 9: (9, True)}
    assert near_text.near_duplicates(none).count() == 0


def test_rows_without_an_id_and_repeated_rows_pass_dedup_and_mix(spark):
    texts = [prose(i, 64) for i in range(4)]
    rows = [(None, texts[0]), (None, texts[1]), (3, texts[2]), (3, texts[2]), (4, texts[3]), (None, texts[3])]
    docs = spark.createDataFrame([(*r, "a") for r in rows], "doc_id long, text string, source string")
    unique = corpus_pipeline.drop_near_copies(spark, docs, "")
    want = sorted([(texts[0], None), (texts[1], None), (texts[2], 3), (texts[3], 4)])
    assert sorted((r.text, r.doc_id) for r in unique.collect()) == want
    assert sorted((r.text, r.doc_id) for r in corpus_pipeline.draw_mix(spark, unique, "").collect()) == want


def test_personal_data_and_the_words_that_disclose_it(spark, none):
    # Invented contact details.
    days = ["monday", "tuesday", "friday", "saturday", "sunday"]
    texts = [f"{prose(i, 6)} on {day} zebrafan wrote zed@mail.example.com" for i, day in enumerate(days)]
    texts += [f"call us at +1 (555) 555-01{i} or 10.0.0.{i} today" for i in range(10, 40)]
    texts += ["card 4111 1111 1111 1111 and 999.1.1.1", None, "@" * 2000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = personal.find_personal_data(docs)
    rows = {r.doc_id: r for r in found.collect()}
    words = {texts[0][s.start:s.end] for s in rows[0].words}
    assert [s.kind for s in rows[0].spans] == ["email"] and "zebrafan" in words
    assert [s.kind for s in rows[5].spans] == ["ip", "phone"] and not rows[5].words
    assert [s.kind for s in rows[35].spans] == ["card"] and not rows[36].spans and not rows[37].spans
    clean = {r.doc_id: r.text for r in personal.sanitised(docs, found).collect()}
    assert "zed@" not in clean[0] and "[email]" in clean[0] and clean[36] is None
    assert clean[5] == "call us at [phone] or [ip] today"
    assert personal.find_personal_data(none).count() == 0


def test_disclosing_words_are_marked_wherever_they_stand(spark):
    # Invented contact details.
    far = " filler" * 40
    texts = [f"zebrafan{far} {i} zed@mail.example.com" for i in "abcd"] + ["only zebrafan came"]
    texts += [f"filler text {i}" for i in range(60)] + ["soloword sole@mail.example.com"] * 5
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    words = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.words]
             for r in personal.find_personal_data(docs).collect()}
    assert words == {i: ["zebrafan"] if i < 5 else [] for i in range(len(texts))}


def test_hashes_do_not_depend_on_where_words_stand():
    words = near_text.word_hashes("Again, the SAME the same")
    assert words[1] == words[3] and words[2] == words[4] and len(near_text.shingles(words, 9)) == 1
    assert (near_text.sketch(words) != 0).all()


def test_near_copies_of_one_text_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    base = [f"w{i}" for i in range(120)]
    texts = []
    for i in range(90):  # made-up copies with up to ten words changed
        words = list(base)
        for at in rng.choice(len(base), i % 11, replace=False):
            words[at] = f"x{rng.integers(10**6)}"
        texts.append(" ".join(words))
    sets = [{tuple(t.split()[i:i + 4]) for i in range(117)} for t in texts]
    low = list(range(len(sets)))
    for _ in sets:  # spread the lowest id over the links
        low = [min(low[j] for j, other in enumerate(sets) if 100 * len(own & other) >= 80 * len(own | other))
               for own in sets]
    found = near_text.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), words=4)
    assert {r.doc_id: r.component_id for r in found.collect()} == dict(enumerate(low))
    assert 1 < len(set(low)) < len(low)


def test_only_texts_that_share_a_band_are_moved_for_comparison(spark, monkeypatch):
    texts = [" ".join(f"w{i}x{j}" for j in range(60)) for i in range(300)]
    texts.append(texts[7] + " end")
    moved, similar = [], near_text.similar
    monkeypatch.setattr(near_text, "similar", lambda pairs, docs, *more: moved.append(docs) or similar(pairs, docs, *more))
    found = near_text.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id for r in found.where("not kept").collect()} == {300}
    assert sorted((r.doc, r.text) for r in moved[0].collect()) == [(7, texts[7]), (300, texts[300])]


def test_texts_of_marked_ids_are_all_found(spark):
    docs = spark.range(-20000, 20000).selectExpr("id AS doc", "concat('text ', id) AS text")
    ids = docs.where("doc % 40 = 0").select("doc")
    found = near_text.texts_of(docs.union(docs.where("doc = 80")), ids)
    assert found.join(ids, "doc", "leftsemi").count() == 1001 and found.count() < 1100
    names = docs.selectExpr("text AS doc", "text")
    assert near_text.texts_of(names, names.where("doc = 'text 5'").select("doc")).where("doc = 'text 5'").count() == 1
