"""Token alignment on made-up texts, compared with a plain walk over the libraries' tokens."""

import os
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from streamworks.llm import token_alignment as alignment

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES, PIECES = (os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
DOCS = "doc_id long, text string, row long, links string, id string"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: words, white space of all kinds, markers of special tokens, and characters that a piece stands for."""
    rng = random.Random(3)
    made = ["".join(rng.choice(["a", "tion", " ", "  ", "\n", "\t", "é", "日", "<", "7", ",", " the"])
                    for _ in range(rng.randrange(40))) for _ in range(150)]
    return [*made, None, "", " ", "x▁y", "ｆｕｌｌ ½", "<|endoftext|> a </s>", "a\0b", "word " * 3000, "b" * 20000, made[0]]


def _walk(text):
    """``(a ids, b ids, groups, links)`` by stepping through both token lists."""
    byte_level, pieces = Tokenizer.from_file(BYTES), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    byte_level.encode_special_tokens = True
    a, b = byte_level.encode(f" {text}", add_special_tokens=False), pieces.encode(text)
    names = [pieces.id_to_piece(i) for i in b]
    joined = [bytes([int(n[3:5], 16)]) if pieces.is_byte(i) else n.replace("▁", " ").encode() for i, n in zip(b, names)]
    if not text or b"".join(joined) != f" {text}".encode():
        return [], [], [], []
    # Letters of the byte-level vocabulary stand for one byte each.
    a_ends, b_ends = list(accumulate(len(t) for t in a.tokens)), list(accumulate(map(len, joined)))
    groups, opened = [], (0, 0)
    for end in sorted(set(a_ends) & set(b_ends)):
        closed = a_ends.index(end) + 1, b_ends.index(end) + 1
        groups.append((a.ids[opened[0]:closed[0]], b[opened[1]:closed[1]]))
        opened = closed
    return a.ids, b, groups, [(x[-1], y[-1]) for x, y in groups]


def test_documents_equal_a_walk_over_both_token_lists(spark, texts):
    docs = spark.createDataFrame([(i, t, 0, "", "") for i, t in enumerate(texts)], DOCS).repartition(3)
    aligned = alignment.aligned_documents(docs, BYTES, PIECES).cache()
    found = {r.id: r for r in alignment.rated_documents(aligned, alignment.link_counts(aligned)).collect()}
    walked = {i: _walk(t or "") for i, t in enumerate(texts)}
    counts = Counter(link for *_, links in walked.values() for link in links)
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    assert len(found) == len(texts)
    for i, (a, b, groups, links) in walked.items():
        row = found[i]
        listed = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        assert (row.n_a, row.n_b, row.n_groups, row.groups) == (len(a), len(b), len(groups), listed)
        assert [tuple(link) for link in row.links] == links
        assert row.count_sum == sum(counts[link] for link in links)
        assert row.n_best == sum(counts[link] == best[link[1]] for link in links)


def test_an_empty_table_has_no_rows(spark):
    aligned = alignment.aligned_documents(spark.createDataFrame([], DOCS), BYTES, PIECES)
    assert alignment.rated_documents(aligned, alignment.link_counts(aligned)).count() == 0


def _dense(matrix):
    out = np.zeros((len(matrix.starts) - 1, matrix.width), int)
    for row in range(len(out)):
        for place in range(matrix.starts[row], matrix.starts[row + 1]):
            out[row, matrix.columns[place]] += matrix.values[place]
    return out


def test_sparse_products_equal_dense_ones():
    rng = np.random.default_rng(1)
    for shape in ((5, 7, 6), (1, 1, 1), (4, 0, 3), (8, 9, 2)):
        dense = [rng.integers(0, 3, shape[i:i + 2]) for i in (0, 1)]
        sparse = [alignment.Csr(np.concatenate([[0], np.cumsum((d != 0).sum(axis=1))]), np.nonzero(d)[1], d[d != 0],
                                d.shape[1]) for d in dense]
        assert (_dense(alignment.multiply(*sparse)) == dense[0] @ dense[1]).all()
        assert (_dense(sparse[0].transposed()) == dense[0].T).all()


def test_overlaps_and_shared_groups():
    found = alignment.align(np.array([2, 3, 1]), np.array([1, 1, 2, 2]))
    assert list(zip(found.a, found.b, found.shared)) == [(0, 0, 1), (0, 1, 1), (1, 2, 2), (1, 3, 1), (2, 3, 1)]
    assert _dense(found.group_links()).tolist() == [[1, 1, 0, 0], [0, 0, 1, 1], [0, 0, 1, 1]]
