"""Token ids, decoding and edit-aware counts against the tiktoken library."""

from __future__ import annotations

import random

from tiffin.llm.bpe import decode_text, decode_udf, encode_documents, spans_udf
from tiffin.llm.token_counts import apply_edits, count_tokens

# Made up for these tests: blanks of all kinds, signs, long runs and several scripts.
ODD = [None, "", " ", "\n", "a", "  two  blanks ", " \n x", "a\x1c b", "x\x85 y  z", "don't  'll we'RE",
       "²³ ① 12.5", "日本 語　 文", "👩‍👩‍👧 é", "=" * 700 + " " * 900 + "end", "word " * 3000, "x" * 20000,
       "<|endoftext|> is text", "\t\tdef f():\r\n\treturn  1\n\n"]


def test_ids_equal_tiktoken_and_decode_to_the_text(spark, ranks_path, plain_encoding):
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(ODD + ODD)], "doc_id long, text string, decoded string")
    rows = encode_documents(docs, ranks_path).collect()
    assert len(rows) == 2 * len(ODD)
    for row in rows:
        assert row.token_ids == plain_encoding.encode_ordinary(row.text or "")
        assert bytes(row.decoded).decode() == (row.text or "")
    assert encode_documents(docs.limit(0), ranks_path).count() == 0


def test_characters_split_over_tokens(spark, ranks_path):
    docs = spark.createDataFrame([("a 👩 z",)], "text string")
    row = encode_documents(docs, ranks_path).withColumn("spans", spans_udf(ranks_path)("text", "token_ids")).first()
    assert row.spans[0].first == 0 and row.spans[-1].last == len("a 👩 z") - 1
    assert all(a.last in (b.first, b.first - 1) for a, b in zip(row.spans, row.spans[1:]))
    parts = spark.createDataFrame([(row.token_ids[:k],) for k in range(len(row.token_ids) + 1)], "ids array<int>")
    joined = [bytes(r[0]) for r in parts.select(decode_udf(ranks_path)("ids")).collect()]
    assert joined == [row.decoded[:len(j)] for j in joined]
    assert any("�" in decode_text(j) for j in joined) and decode_text(joined[-1]) == "a 👩 z"


def test_counts_after_random_edits_equal_a_full_count(spark, ranks_path, plain_encoding):
    rng = random.Random(3)
    pieces = ["word", " ", "\n", "  ", "é", "don't", " a", ".", "日本", "x" * 40]
    rows = []
    for i in range(150):
        text = rng.choice(["", None, "".join(rng.choices(pieces, k=rng.randint(1, 900)))])
        marks = sorted(rng.sample(range(len(text or "") + 1), min(len(text or ""), 2 * rng.randint(0, 4)) // 2 * 2))
        edits = [(a, b, rng.choice(["", " ", "\n\n", "new text", " y", "z " * 800])) for a, b in zip(marks[::2], marks[1::2])]
        rows.append((i, text, edits or None))
    docs = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start:int,stop:int,replacement:string>>")
    for row in apply_edits(count_tokens(docs, ranks_path), ranks_path).collect():
        _, text, edits = rows[row.doc_id]
        for start, stop, new in reversed(edits or []):
            text = text[:start] + new + text[stop:]
        assert row.text == text
        assert row.tree_tokens[1] == len(plain_encoding.encode_ordinary(text or "")), (text, edits)
        assert row.tree_chars[1] == len(text or "")


def test_a_small_edit_encodes_a_small_part(spark, ranks_path):
    docs = spark.createDataFrame([("some words here. " * 5000, [(40_000, 40_004, "other")])],
                                 "text string, edits array<struct<start:int,stop:int,replacement:string>>")
    assert apply_edits(count_tokens(docs, ranks_path), ranks_path).first().chars_encoded < 2000
