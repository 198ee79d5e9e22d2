"""Aligned tokens of two vocabularies against a plain alignment of whole texts."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
import sentencepiece
import tokenizers

from tiffin.llm.bpe import byte_characters
from tiffin.llm.token_alignment import Aligner, align_documents, link_counts, with_link_counts

# Made up for these tests: blanks of all kinds, characters of several bytes, token names as text.
ODD = [None, "", " ", "  ", "a", "a ", " a", "two  blanks  ", "x \n y\n", "don't 'll we'RE", "👩‍👩‍👧 é", "日本 語　 文", "x▁y",
       "<s> <0x0A> <|endoftext|>", "a\x1c b\x85 c", "  b", "=" * 300 + " " * 50 + "end", "x" * 3000, "12.5 ² ①", "\x00 z", "﻿ q", "ﬁ ｆ"]


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def plain(paths):
    """Groups of a whole text from the byte length of every token."""
    left, right = tokenizers.Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    left.encode_special_tokens = True
    byte_of = {c: b for b, c in enumerate(byte_characters())}

    def groups(text):
        a, b = left.encode(" " + (text or ""), add_special_tokens=False), right.encode(text or "")
        a = [(i, bytes(byte_of[c] for c in t)) for i, t in zip(a.ids, a.tokens)]
        b = [(i, bytes([int(right.id_to_piece(i)[3:5], 16)]) if right.is_byte(i) else right.id_to_piece(i).replace("▁", " ").encode()) for i in b]
        if not text or any(b"".join(t for _, t in side) != (" " + text).encode() for side in (a, b)):
            return []
        out, own, other, at = [], [], [], 0
        reached = 0
        for i, token in a:
            own.append(i)
            reached += len(token)
            while at < reached and b:
                other.append(b[0][0])
                at += len(b.pop(0)[1])
            if at == reached:
                out.append((own, other))
                own, other = [], []
        return out

    return groups


def test_groups_and_counts_equal_a_plain_alignment(spark, paths, plain):
    rng = random.Random(5)
    pieces = ["word", " ", "\n", "  ", "é", "don't", " a", ".", "日本", "👩", "Ünder", " the", "\t", " ", "123", "’s", "ﬃ"]
    texts = ODD + ODD[:6] + ["".join(rng.choices(pieces, k=rng.randint(1, 60))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "kept", 1) for i, t in enumerate(texts)], "doc_id long, text string, links string, n_best int")
    rows = with_link_counts(align_documents(docs, *paths)).collect()
    assert len(rows) == len(texts)
    expected = [plain(t) for t in texts]
    links = [Counter((a[-1], b[-1]) for a, b in groups) for groups in expected]
    counts = sum(links, Counter())
    most = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    for row in rows:
        assert [(g.a, g.b) for g in row.groups] == expected[row.doc_id], texts[row.doc_id]
        assert row.written == ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in expected[row.doc_id])
        assert (row.n_a, row.n_b) == tuple(sum(len(g[side]) for g in row.groups) for side in range(2))
        own = links[row.doc_id]
        assert {(x.a, x.b): x.n for x in row.links} == own
        assert row.count_sum == sum(n * counts[pair] for pair, n in own.items())
        assert row.n_best == sum(n for pair, n in own.items() if counts[pair] == most[pair[1]])


def test_characters_shared_by_tokens_are_cut_by_their_bytes(paths):
    with open(paths[0], encoding="utf-8") as left, open(paths[1], "rb") as right:
        aligner = Aligner(left.read(), right.read())
    found = aligner.align_pieces(["👩"])
    # One side cuts the character after three bytes, as the other does after every byte.
    assert found.a_sizes.tolist() == [1, 1] and found.b_sizes.tolist() == [4, 1]


def test_empty_table(spark, paths):
    aligned = align_documents(spark.createDataFrame([], "doc_id long, text string"), *paths)
    assert with_link_counts(aligned).count() == 0 and link_counts(aligned).count() == 0
