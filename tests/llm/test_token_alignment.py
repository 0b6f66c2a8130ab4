"""Token alignment against a version that compares every A token with every B token, over whole texts."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from storelens.llm import token_alignment


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


TEXTS = ["plain words, and more words.", "plain words, and more words.", None, "", " ", "  two  spaces \n\n end ", "\n  indented\t x", "a <|endoftext|> b</s>c <s>",
         "it's 12345 o'clock — naïve café 漢字かな交じり 😀😀", "marker ▁ inside", "\x00 \x1c x\x1cy 　z", "x" * 3000, "漢字 混じり文" * 700,
         "unbelievably straightforward internationalisation " * 40, "end. ", "ﬁ Ａ ½ é"]  # made up, odd characters included


def plain_alignment(text, files):
    """Lists of A ids, B ids, links and groups, from whole encodings and all overlaps."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    library, model = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    library.encode_special_tokens = True
    spaced = " " + (text or "")
    alphabet = token_alignment.byte_alphabet()
    a = [(i, bytes(alphabet[c] for c in library.id_to_token(i))) for i in library.encode(spaced, add_special_tokens=False).ids]
    b = [(i, bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()) for i in model.encode(text or "")]
    if not text or any(b"".join(s for _, s in side) != spaced.encode() for side in (a, b)):
        return [], [], [], []
    a_ends, b_ends = (np.cumsum([len(s) for _, s in side]).tolist() for side in (a, b))
    links = []
    for i, end in enumerate(a_ends):
        links += [(a[i][0], b[j][0]) for j in range(len(b)) if b_ends[j] > end - len(a[i][1]) and b_ends[j] - len(b[j][1]) < end]
    groups, start = [], 0
    for cut in sorted({*a_ends} & {*b_ends}):
        groups.append("|".join(",".join(str(i) for (i, _), e in zip(side, ends) if start < e <= cut) for side, ends in ((a, a_ends), (b, b_ends))))
        start = cut
    return a, b, links, groups


@pytest.mark.parametrize("held_pairs", [token_alignment.HELD_PAIRS, 150])
def test_alignment_matches_all_overlaps(spark, files, monkeypatch, held_pairs):
    monkeypatch.setattr(token_alignment, "HELD_PAIRS", held_pairs)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)] + [(3, "", "x")], "doc_id long, text string, pair string")
    want = [plain_alignment(t, files) for t in TEXTS]
    counts = Counter(link for _, _, links, _ in want for link in links)
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(most.get(b, 0), n)
    got = token_alignment.align_tokens(docs, *files).collect()
    assert len(got) == len(TEXTS) + 1 and sum(not a for a, *_ in want) == 3
    for row in got:
        a, b, links, groups = want[row.doc_id]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (len(a), len(b), len(groups), len(links)), TEXTS[row.doc_id]
        assert (row.n_best, row.count_sum) == (sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links))
        assert row.groups_sha256 == (hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")


def test_long_parts_are_walked_from_several_places(monkeypatch):
    pick = np.random.default_rng(1)
    a, b = (np.union1d(pick.choice(9000, n, replace=False), [3000, 9000]) for n in (2500, 1800))
    starts = np.array([0, np.searchsorted(a, 3000) + 1])
    found = []
    for tokens in (7, 10_000):
        monkeypatch.setattr(token_alignment, "WALKED_TOKENS", tokens)
        found.append(sorted(zip(*(column.tolist() for column in token_alignment.merge_tokens(a, b, starts)))))
    assert found[0] == found[1] and len(found[0]) == len(a) + len(b) - len(np.intersect1d(a, b))


def test_alignment_of_an_empty_table(spark, files):
    assert token_alignment.align_tokens(spark.createDataFrame([], "doc_id string, text string"), *files).count() == 0
