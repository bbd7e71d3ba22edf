"""Aligned tokens of two tokenizers against a plain walk over both of their lists."""

import collections
import hashlib
import os

import numpy as np
import pytest
import sentencepiece
import tokenizers

from tillbook.llm import alignment, jobs

TEXTS = ["The quick brown fox, unbelievably, jumps.", "the same words the same words", "", None, "naïve café 東京 🙂\n\n  tab\t",
         " <|endoftext|> </s> ", "x" * 3000, "word " * 20_000, "the same words the same words", "a\x1cb \x00", "   "]


def test_common_ends_do_not_depend_on_the_piece_size():
    rng = np.random.default_rng(5)
    for n, m, top in ((0, 4, 9), (5, 0, 9), (1, 1, 1), (40, 60, 90), (300, 20, 400), (200, 200, 220)):
        a, b = (np.sort(rng.choice(np.arange(max(top, k)), k, replace=False)) for k in (n, m))
        _, expected_a, expected_b = np.intersect1d(a, b, return_indices=True)
        for piece in (1, 2, 3, 7, 1000):
            at_a, at_b = alignment.common_ends(a, b, piece)
            assert at_a.tolist() == expected_a.tolist() and at_b.tolist() == expected_b.tolist()
            i, j = alignment.split_points(a, b, piece)
            work = np.diff(i) + np.diff(j)
            assert (work[:-1] == piece).all() and work.sum() == n + m


def plainly_aligned(texts, folder):
    """Ids, groups and digests made one token at a time with the tokenizers' own libraries."""
    first = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters = {c: b for b, c in alignment.byte_letters().items()}
    size_a = {i: len([letters[c] for c in t]) for t, i in first.get_vocab().items() if i < 50256}
    found = []
    for text in texts:
        groups, a_end, b_end = [([], [])], 0, 0
        b = iter(second.encode(text) if text else [])
        for i in first.encode(" " + text, add_special_tokens=False).ids if text else []:
            groups[-1][0].append(i)
            a_end += size_a[i]
            while b_end < a_end:
                piece = next(b)
                groups[-1][1].append(piece)
                b_end += 1 if second.is_byte(piece) else len(second.id_to_piece(piece).replace("▁", " ").encode())
            if a_end == b_end:
                groups.append(([], []))
        found.append(groups[:-1])
    return found


def test_documents_are_aligned_and_their_links_counted(spark, tmp_path):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(None, TEXTS[0], None), (1, TEXTS[1], None)]
    spark.createDataFrame(rows, "doc_id long, text string, pairs string").write.parquet(str(tmp_path / "documents.parquet"))
    found = jobs.align_tokenizers(spark, str(tmp_path)).collect()

    expected = plainly_aligned([t for _, t, _ in rows], os.environ["TOKENIZER_DIR"])
    links = [collections.Counter((a, b) for x, y in groups for a in x for b in y) for groups in expected]
    documents = collections.Counter(pair for counted in links for pair in counted)
    most = collections.Counter()
    for (a, _), n in documents.items():
        most[a] = max(most[a], n)
    wanted = []
    for (key, _, _), groups, counted in zip(rows, expected, links):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        wanted.append((key, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(counted.values()),
                       sum(n for p, n in counted.items() if documents[p] == most[p[0]]),
                       sum(n * documents[p] for p, n in counted.items()),
                       hashlib.sha256(text.encode()).hexdigest() if groups else ""))
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, wanted))


def test_links_of_large_groups_are_counted_in_slices(monkeypatch):
    found = alignment.Aligned(np.array([1, 2, 1, 5]), np.array([7, 7, 8, 9]), np.array([3, 4]), np.array([3, 4]), np.array([0, 1]))
    monkeypatch.setattr(alignment, "LINKS", 4)
    owner, pair, links = alignment.linked_ids(found)
    total = collections.Counter()
    for o, p, n in zip(owner.tolist(), pair.tolist(), links.tolist()):
        total[o, p >> 32, p & 0xFFFFFFFF] += n
    assert total == {(0, 1, 7): 4, (0, 1, 8): 2, (0, 2, 7): 2, (0, 2, 8): 1, (1, 5, 9): 1}
    assert len(pair) == len(total)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_nothing_to_align(spark, tmp_path, rows):
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert [tuple(r) for r in jobs.align_tokenizers(spark, str(tmp_path)).collect()] == [(1, 0, 0, 0, 0, 0, 0, "")] * len(rows)
