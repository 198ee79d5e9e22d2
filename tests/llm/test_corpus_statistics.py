"""Language-model scores, source mixing and language identification on small made-up tables."""

from __future__ import annotations

import math
import random
from collections import Counter

from pyspark.sql import functions as F

from tiffin.llm import language, mixing, ngram_scores
from tiffin.llm.mixing import mix, mixed_documents


def test_scores_equal_plain_counting(spark, monkeypatch):
    monkeypatch.setattr(ngram_scores, "CHUNK_WORDS", 500)
    rng = random.Random(4)
    texts = [None, "", " ", "lonely"] + [" ".join(rng.choices("a b c d e The the of É zz".split(), k=rng.randint(1, 60))) for _ in range(80)]
    texts += ["once upon a time"] * 2
    for order in (1, 2, 3):
        grams = [Counter(tuple(w[i:i + n]) for n in range(1, order + 1) for i in range(len(w) - n + 1))
                 for w in ((t or "").replace("The", "the").split() for t in texts)]
        every = sum(grams, Counter())
        words = sum(c for g, c in every.items() if len(g) == 1)
        expected = {}
        for doc_id, text in enumerate(texts):
            own, score = (text or "").replace("The", "the").split(), 0.0
            rest = lambda *g: every[g] - grams[doc_id][g]
            for i in range(len(own)):
                run, cost = own[max(0, i - order + 1):i + 1], 1.0
                while len(run) > 1 and not rest(*run):
                    run, cost = run[1:], cost * 0.4
                score += math.log(cost * (rest(*run) / rest(*run[:-1]) if len(run) > 1 else max(rest(*run), 0.5) / (words - len(own))))
            expected[doc_id] = (len(own), score)
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        got = {r.doc_id: r for r in ngram_scores.score(docs, order).collect()}
        assert len(got) == len(texts)
        assert all(got[i].n_words == n and abs(got[i].log_score - s) < 1e-6 for i, (n, s) in expected.items())
    assert ngram_scores.score(docs.limit(0)).count() == 0


def test_runs_of_three_words_count(spark):
    """Both texts have equally common words and pairs, but only the second stands elsewhere as a whole."""
    texts = ["a b c", "d e f", "a b", "b c", "d e f", "e"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.log_score for r in ngram_scores.score(docs).collect()}
    assert abs(got[1] - got[0] - math.log(1 / (0.4 * 1 / 2))) < 1e-9


def test_mix_meets_its_targets(spark):
    rng = random.Random(6)
    rows = [(i, "w " * rng.randint(0, 400), rng.choice(["big"] * 6 + ["é", "z", "mid", None]), "x") for i in range(600)]
    rows += [(900, None, "big", None), (901, "one two", "tiny", None), rows[5], rows[5]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target string").repartition(3)
    got = mix(docs).collect()
    assert len(got) == len(rows)
    assert all(0 <= r.taken <= 3 * r["size"] for r in got)
    taken, goal, size = Counter(), {}, Counter()
    for r in got:
        taken[r.source] += r.taken
        size[r.source] += r["size"]
        goal[r.source] = r.target
    weight = dict(zip(["big", "mid", "tiny", "z", "é", None], [1, 2, 3, 1, 2, 3]))
    capped: set = set()
    while True:  # share by weight, fill what is over its limit, share the rest again
        left = sum(size.values()) - sum(3 * size[s] for s in capped)
        plan = {s: 3 * size[s] if s in capped else left * w / sum(weight[x] for x in weight if x not in capped) for s, w in weight.items()}
        over = {s for s in plan if plan[s] > 3 * size[s]}
        if not over:
            break
        capped |= over
    assert capped and all(abs(goal[s] - plan[s]) < 1e-6 and abs(taken[s] - plan[s]) <= 1 for s in plan)
    again = {(r.doc_id, r.taken, r.first_slot) for r in mix(docs.repartition(7)).collect()}
    assert again == {(r.doc_id, r.taken, r.first_slot) for r in got}
    copies = mixed_documents(docs)
    assert copies.columns == docs.columns
    assert max(r["count"] for r in copies.where("doc_id <> 5").groupBy("doc_id").count().collect()) <= 3
    assert mix(docs.limit(0)).count() == 0 and mixed_documents(docs.limit(0)).count() == 0


def test_every_stretch_of_the_mix_has_its_proportions(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SLOT_WORDS", 10)
    rows = [(i, f"{i}" + " w" * 9, "a" if i % 4 else "b") for i in range(800)]  # b is read more than twice
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    got = [(r.doc_id, r.source) for r in mixed_documents(docs).collect()]
    copies = {r.doc_id: round(r.taken / r["size"]) for r in mix(docs).collect()}
    assert Counter(doc_id for doc_id, _ in got) == Counter(copies)
    share = sum(source == "b" for _, source in got) / len(got)
    assert share > 0.6
    stretches = [sum(source == "b" for _, source in got[i:i + 40]) for i in range(0, len(got) - 40, 10)]
    assert all(abs(n - 40 * share) <= 4 for n in stretches), stretches


def test_language_of_held_out_texts(spark):
    """Made-up words from the letter pairs of three invented languages."""
    rng = random.Random(8)
    parts = {"aa": "ka lo mi nu".split(), "bb": "str ent ung ich".split(), "cc": "çe ão nh lh".split()}
    text = lambda lang: " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(40))
    known = [(i, text(lang), lang) for i, lang in enumerate(rng.choices(list(parts), k=300))]
    model = language.train(spark.createDataFrame([*known, (1, None, "aa"), (2, "x", None)], "id long, text string, language string"))
    new = [(i, text(lang), lang, None if i % 3 else "aa", f"h{i % 5}") for i, lang in enumerate(rng.choices(list(parts), k=200))]
    odd = [(900, None, None, "aa", None), (901, " 12 !", None, "aa", "h1"), (902, "wqx zzkq vvjj qqpp xyxy gwgw " * 9, "und", None, None)]
    rows = spark.createDataFrame(new + odd, "id long, text string, truth string, confidence string, host string")
    found = language.identify(rows, model, F.col("text"), F.col("confidence"), F.col("host"), F.lit(None).cast("string")).collect()
    assert len(found) == len(new) + len(odd)
    assert all(r.language == r.truth for r in found)
    # A text that fits two languages alike goes with its host.
    hosted = [(i, text("bb"), "b.org") for i in range(20)] + [(50, "o", "b.org")]
    pages = spark.createDataFrame(hosted, "id long, text string, host string")
    got = language.identify(pages, model, F.col("text"), F.lit(None).cast("string"), F.col("host"), F.lit("org"))
    assert got.where("id = 50").first().language == "bb"


def test_without_labelled_texts_no_language_is_known(spark):
    rows = spark.createDataFrame([(1, "some text", None), (2, None, None), (3, "12 34", None)], "id long, text string, lang string")
    model = language.train(rows.select("text", F.col("lang").alias("language")))
    got = language.identify(rows, model, F.col("text"), F.col("lang"), F.lit("host"), F.lit(None).cast("string")).collect()
    assert {r.id: r.language for r in got} == {1: language.UNKNOWN, 2: None, 3: None}
