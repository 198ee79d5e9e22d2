"""Near-duplicate groups and repeated passages against plain loops over small tables."""

from __future__ import annotations

import random
import re

import numpy as np

from tiffin.llm import shingle_join
from tiffin.llm.components import components
from tiffin.llm.shingle_join import keep_one_of_each, near_duplicates, part_hashes
from tiffin.llm.substrings import remove_repeats

SCHEMA = "doc_id long, text string, kept string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def corpus(seed: int, n: int) -> list[tuple]:
    """Made-up texts: originals, exact copies, edited copies, shared passages, repeated and odd rows."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(60)] + ["É", "the", "The"]
    passage = " ".join(rng.choices(vocabulary, k=70))
    texts: list = [None, "", "  \n", "one", "one", "two words", "TWO words", "a b c", "x " * 300]
    while len(texts) < n:
        kind, base = rng.random(), rng.choice(texts) or "seed text"
        if kind < 0.35:
            texts.append(rng.choice([" ", "\n", "\t "]).join(rng.choices(vocabulary, k=rng.randint(1, 250))))
        elif kind < 0.5:
            texts.append(base)
        elif kind < 0.85:
            words = base.split(" ")
            for _ in range(rng.randint(1, 4)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(" ".join(words))
        else:
            texts.append(f"{base} {passage}\n{rng.choice(vocabulary)}")
    rows = [(i * 3, t, "extra") for i, t in enumerate(texts)]
    return [*rows, rows[12], rows[12], (None, texts[20], None), (30, "another text under a used id", None)]


def test_components(spark):
    rng = random.Random(5)
    chain = [(i, i + 1) for i in range(100, 140)]
    pairs = chain + [(rng.randrange(60), rng.randrange(60)) for _ in range(40)] + [(7, 7)]
    root = {n: n for pair in pairs for n in pair}
    for _ in root:
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    got = {r.node: r.root for r in components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {n: r for n, r in root.items() if n != r}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def brute_groups(rows, size, percent):
    sets = []
    for _, text, _ in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    return sets, root


def test_near_duplicates_equal_all_pairs(spark):
    for seed, size, percent in ((1, 4, 85), (2, 5, 80)):
        rows = corpus(seed, 220)
        sets, root = brute_groups(rows, size, percent)
        least = {r: min((row[0] for row, x in zip(rows, root) if x == r and row[0] is not None), default=None) for r in root}
        expected = sorted(((r[0], len(s), least[g]) for r, s, g in zip(rows, sets, root)), key=str)
        docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
        got = near_duplicates(docs, size, percent)
        assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in got.collect()), key=str) == expected
        kept = keep_one_of_each(docs, size, percent)
        assert kept.columns == docs.columns and kept.count() == len(set(root))
    assert near_duplicates(docs.limit(0), 5, 80).count() == 0


def test_similar_sets_have_a_part_in_common():
    rng = np.random.default_rng(4)
    for percent in (80, 85):
        for size in [*range(2, 40), 150, 600] * 4:
            a = np.unique(rng.integers(1 << 61, size=size, dtype=np.uint64))
            gone = rng.integers(0, (100 - percent) * size // 100 + 1)  # what the other set lacks; the rest may be new in it
            new = (100 * (size - gone)) // percent - size
            b = np.unique(np.concatenate([rng.permutation(a)[gone:], rng.integers(1 << 61, size=max(0, new), dtype=np.uint64)]))
            shared = len(np.intersect1d(a, b))
            assert 100 * shared >= percent * (len(a) + len(b) - shared)
            assert len(a) == shared == len(b) or len(np.intersect1d(part_hashes(a, percent), part_hashes(b, percent)))


def test_texts_with_few_common_words_are_not_compared(spark, monkeypatch):
    """Every word occurs in two texts, as most do in a large corpus, but no two texts have more than one in common."""
    searched = []
    search = shingle_join._search
    monkeypatch.setattr(shingle_join, "_search", lambda classes, percent: searched.append(classes.count()) or search(classes, percent))
    texts = [" ".join(f"{min(i, j)}-{max(i, j)}" for j in range(151) if j != i) for i in range(151)]
    docs = spark.createDataFrame([*enumerate(texts), (151, texts[7] + " end")], "doc_id long, text string")
    assert near_duplicates(docs, 1, 85).where("kept").count() == 151
    assert searched == [2]


def test_removed_passages_equal_a_plain_search(spark):
    rows = corpus(3, 160)
    first: dict = {}
    for doc_id, text, _ in rows:
        words = WORD.findall(text or "")
        for i in range(len(words) - 49):
            key = tuple(words[i:i + 50])
            first[key] = min(first.get(key, float("inf")), float("inf") if doc_id is None else doc_id)
    expected = []
    for doc_id, text, _ in rows:
        words = WORD.findall(text or "")
        gone = {j for i in range(len(words) - 49) for j in range(i, i + 50)
                if first[tuple(words[i:i + 50])] < (float("inf") if doc_id is None else doc_id)}
        expected.append((doc_id, len(words), len(gone), [w for j, w in enumerate(words) if j not in gone]))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = [(r.doc_id, r.n_words, r.n_removed, WORD.findall(r.text or "")) for r in remove_repeats(docs).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert sum(e[2] for e in expected) > 500
    assert remove_repeats(docs.limit(0)).count() == 0
